"""Strict parsers for the statistics office's JSON and CSV lines, with a quarantine for malformed records.

The input has ``line_id``, ``file_name`` and ``raw_line``. The parsers keep these columns and add ``is_valid`` and the
parsed fields, which are all null on an invalid line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    schema_of_variant,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from zoneflow.functions.text import is_blank
from zoneflow.operators.tables import with_columns_evaluated_once
from zoneflow.schemas import (
    DOUBLE,
    INCOME_SERIES,
    LONG,
    PRICE_MEASURES,
    TEXT,
    build_schema,
)
from zoneflow.sources.parquet import replace_table

# Source field names: the price CSV header and the income JSON name field, whose trailing space is intentional.
PRICE_HEADER = (
    "Any,Codi_Districte,Nom_Districte,Codi_Barri,Nom_Barri,Preu_mitja_habitatge,Valor"
)
NEIGHBORHOOD_FIELD = "neigh_name "

LINE_COLUMNS = ("line_id", "file_name", "raw_line")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def build_income_document_schema(name_type: DataType = TEXT) -> StructType:
    """Build the income document schema with the source field names, in ``INCOME_SERIES`` order."""
    entries_type = ArrayType(build_schema(year=LONG, pop=LONG, RFD=DOUBLE))
    return build_schema(
        _id=LONG,
        **{NEIGHBORHOOD_FIELD: name_type},
        district_id=LONG,
        district_name=name_type,
        info=entries_type,
    )


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def parse_income_documents(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a row. A valid line is a single JSON object whose known fields match the schema.

    Spark's parser is lenient in two ways that matter here. It ignores text after the first value, so each line is
    parsed in an array between two sentinel objects, which keep their positions only if they enclose exactly one value.
    It also coerces any value to a string, so names are read as variants and type-checked.
    """
    line_hash = xxhash64("raw_line")
    sentinel = concat(lit('{"_id":'), line_hash.cast("string"), lit("}"))
    envelope = concat(
        lit('{"documents":['), concat_ws(",", sentinel, "raw_line", sentinel), lit("]}")
    )
    schema = build_schema(
        documents=ArrayType(build_income_document_schema(VariantType())), broken=TEXT
    )
    parsed_df = with_columns_evaluated_once(
        lines_df.filter(~is_blank("raw_line")),
        envelope=from_json(envelope, schema, _STRICT_JSON_OPTIONS),
    )
    flattened_df = parsed_df.select(*LINE_COLUMNS, "envelope.*")
    start_sentinel, document, end_sentinel = (
        get("documents", position) for position in range(3)
    )
    is_valid = (
        col("broken").isNull()
        & start_sentinel["_id"].eqNullSafe(line_hash)
        & end_sentinel["_id"].eqNullSafe(line_hash)
        & document.isNotNull()
        & _is_string_or_null(document[NEIGHBORHOOD_FIELD])
        & _is_string_or_null(document["district_name"])
    )
    validated_df = flattened_df.withColumn("is_valid", is_valid)
    typed_df = validated_df.withColumn(
        "document", when(col("is_valid"), document.cast(INCOME_SERIES))
    )
    return typed_df.select(*LINE_COLUMNS, "is_valid", "document.*")


def explode_income_entries(documents_df: DataFrame) -> DataFrame:
    """Explode yearly entries into rows with a 1-based ``entry_no``. A document without entries keeps one row."""
    entries_df = documents_df.select(
        "*", posexplode_outer("info").alias("position", "entry")
    )
    return entries_df.select(
        "*", (col("position") + 1).alias("entry_no"), "entry.*"
    ).drop("info", "position", "entry")


def parse_price_rows(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank, non-header line into a row. A valid line has seven properly quoted fields.

    Spark's CSV parser pads short lines and tolerates unescaped quotes, so lines are validated with a regex.
    Fields remain strings, and empty fields become null.
    """
    line = col("raw_line")
    is_valid = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(PRICE_MEASURES) - 1}}}\z"
    )
    validated_df = lines_df.filter(~is_blank(line) & (line != PRICE_HEADER)).select(
        *LINE_COLUMNS, is_valid.alias("is_valid")
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1),
        unquote,
    )
    columns = [
        get("fields", index).alias(name)
        for index, name in enumerate(PRICE_MEASURES.names)
    ]
    return validated_df.withColumn("fields", when(col("is_valid"), fields)).select(
        *LINE_COLUMNS, "is_valid", *columns
    )


def quarantine_invalid(parsed_df: DataFrame, path: str) -> None:
    """Write invalid lines to ``path`` with their file name and raw text, so that corrections can be requested."""
    replace_table(parsed_df.filter(~col("is_valid")).select(*LINE_COLUMNS), path)
