"""CSV readers and writers that round-trip data losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, collect_set, lit, regexp_count
from pyspark.sql.types import StructField, StructType

from zoneflow.operators.tables import cast_columns
from zoneflow.schemas import TEXT
from zoneflow.sources import files

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep exported files small.
ROWS_PER_FILE = 1_000_000


def build_csv_reader(
    spark: SparkSession, *, multi_line: bool = True
) -> DataFrameReader:
    """Build a reader that parses an empty field as null and ``""`` as an empty string."""
    # Spark reads both empty fields and fields equal to nullValue as null. A random token never matches real data.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size into string columns named by the header.

    A file is split across tasks unless one of its lines has an odd number of quotes. Only those files can contain
    multiline values, so each of them is read in full by a single task.
    """
    file_path = col("_metadata.file_path")
    escaped_path = files.literal(path)
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    (multiline_files,) = (
        spark.read.text(escaped_path)
        .filter(has_unbalanced_quotes)
        .agg(collect_set(file_path))
        .first()
    )
    df = build_csv_reader(spark, multi_line=False).csv(
        escaped_path, enforceSchema=False
    )
    if not multiline_files:
        return df
    multiline_df = (
        build_csv_reader(spark)
        .csv(escaped_path, df.schema, enforceSchema=False)
        .filter(file_path.isin(multiline_files))
    )
    return df.filter(~file_path.isin(multiline_files)).union(multiline_df)


def replace_csv(table: DataFrame, folder: str, codec: str | None = None) -> None:
    """Overwrite a directory with CSV files, each with a header."""
    files.require_safe_to_overwrite(table.sparkSession, folder)
    writer = table.write.options(
        **_CSV_OPTIONS,
        **files.SUCCESS_MARKER_OPTIONS,
        lineSep="\n",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.csv(folder, mode="overwrite", compression=codec)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export, applying ``schema`` by column position or inferring types if it is omitted."""
    return build_csv_reader(spark).csv(
        files.literal(folder), schema=schema, inferSchema=schema is None, lineSep="\n"
    )


def read_csv_inferred(
    spark: SparkSession, folder: str, string_columns: Collection[str] = ()
) -> DataFrame:
    """Read a CSV export with inferred types. ``string_columns`` stay strings, so ``007`` does not become 7."""
    inferred_schema = read_csv(spark, folder).schema
    fields = [
        StructField(field.name, TEXT) if field.name in string_columns else field
        for field in inferred_schema
    ]
    return read_csv(spark, folder, StructType(fields))


def read_csv_and_cast(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a CSV export with inferred types, then cast it to ``schema``, matching columns by name."""
    inferred_df = read_csv_inferred(
        spark, folder, [field.name for field in schema if field.dataType == TEXT]
    )
    return cast_columns(
        inferred_df, {field.name: field.dataType for field in schema}
    ).select(*schema.names)
