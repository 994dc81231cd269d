"""DataFrame helpers for projection, reshaping and aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from zoneflow.functions.rows import fingerprint, quoted, struct_to_json
from zoneflow.session import get_shuffle_partitions

ROW_FINGERPRINT = "row_print"


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local aggregates, such as model coefficients, without needing a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _conform_value_expr(path: str, source_type: DataType, target_type: DataType) -> str:
    if source_type == target_type:
        return path
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = ", ".join(_conform_field_exprs(source_type, target_type, f"{path}."))
        return f"IF({path} IS NULL, NULL, struct({fields}))"
    return f"try_cast({path} AS {target_type.simpleString()})"


def _match_fields(
    source: StructType, target: StructType
) -> list[tuple[StructField, StructField | None]]:
    """Pair each target field with the source field of the same exact or normalized name, or ``None``."""
    by_name = {
        **{_normalize_name(field.name): field for field in source},
        **{field.name: field for field in source},
    }
    return [
        (field, by_name.get(field.name) or by_name.get(_normalize_name(field.name)))
        for field in target
    ]


def _conform_field_exprs(
    source: StructType, target: StructType, prefix: str = ""
) -> list[str]:
    expressions = []
    for field, source_field in _match_fields(source, target):
        if source_field is None:
            value_expr = f"CAST(NULL AS {field.dataType.simpleString()})"
        else:
            value_expr = _conform_value_expr(
                prefix + quoted(source_field.name),
                source_field.dataType,
                field.dataType,
            )
        expressions.append(f"{value_expr} AS {quoted(field.name)}")
    return expressions


def _cast_failure_conditions(
    source: StructType, target: StructType, prefix: str = ""
) -> dict[str, Column]:
    """Map the path of each field whose cast can fail to a predicate that detects the failure."""
    conditions = {}
    for field, source_field in _match_fields(source, target):
        if source_field is None or field.dataType in (
            source_field.dataType,
            StringType(),
        ):
            continue
        path = prefix + quoted(source_field.name)
        if isinstance(source_field.dataType, StructType) and isinstance(
            field.dataType, StructType
        ):
            conditions |= _cast_failure_conditions(
                source_field.dataType, field.dataType, f"{path}."
            )
        else:
            conditions[path] = (
                col(path).isNotNull() & col(path).try_cast(field.dataType).isNull()
            )
    return conditions


def count_cast_failures(table: DataFrame, schema: StructType) -> dict[str, int]:
    """Count the values per field that :func:`conform` would set to null. Only fields with type drift are read."""
    if not (conditions := _cast_failure_conditions(table.schema, schema)):
        return {}
    counts = table.agg(*map(count_if, conditions.values())).first()
    return {
        path: count for path, count in zip(conditions, counts, strict=True) if count
    }


def conform(table: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly.

    Columns and struct fields are matched by name, so that ``propertyCode`` also matches ``property_code``. Missing
    fields are filled with null, extra fields are dropped, and values that cannot be cast become null.
    """
    return table.selectExpr(*_conform_field_exprs(table.schema, schema))


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_conformed(tables: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Union tables with schema drift by conforming each to ``schema`` first."""
    return union_all([conform(table, schema) for table in tables])


def select_renamed(table: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return table.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items()]
    )


def cast_columns(table: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns. Values that cannot be cast become null."""
    return table.withColumns(
        {
            name: col(quoted(name)).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def sentinel_to_null(table: DataFrame, sentinel: str) -> DataFrame:
    """Replace exact matches of ``sentinel`` with null in every string column."""
    string_columns = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    return table.withColumns(
        {name: nullif(col(quoted(name)), lit(sentinel)) for name in string_columns}
    )


def structs_to_json(table: DataFrame) -> DataFrame:
    """Serialize top-level struct columns to JSON strings so they can be written to CSV files and databases."""
    struct_columns = [
        field.name for field in table.schema if isinstance(field.dataType, StructType)
    ]
    return table.withColumns(
        {name: struct_to_json(quoted(name)) for name in struct_columns}
    )


def with_columns_evaluated_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot inline them into downstream filters."""
    return table.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def repartition_for_fan_out(table: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before a fan-out. Spark sizes tasks by their input and would otherwise launch too few."""
    return table.repartition(get_shuffle_partitions(table.sparkSession), key)


def filter_non_empty_keys(table: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose string keys are neither null nor empty."""
    return table.where(reduce(and_, [col(key) != "" for key in keys]))


def unfold(table: DataFrame, list_column: str) -> DataFrame:
    """Explode an array of structs into one row per non-null element and flatten its fields into top-level columns."""
    exploded = table.withColumn(list_column, explode(list_column)).where(
        col(list_column).isNotNull()
    )
    return exploded.select("*", f"{list_column}.*").drop(list_column)


def pivot_labels(
    table: DataFrame,
    keys: Sequence[str],
    label_column: str,
    value: Column,
    labels: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, taking the maximum value per label. ``labels`` maps output column names to labels.

    Conditional aggregation needs one shuffle where ``pivot`` needs two. Keys with only unmapped labels still get a row.
    """
    measures = [
        F.max(when(col(label_column) == label, col("_value"))).alias(name)
        for name, label in labels.items()
    ]
    return table.withColumn("_value", value).groupBy(*keys).agg(*measures)


def mean_by(
    table: DataFrame, keys: Sequence[Column | str], value_column: str
) -> DataFrame:
    """Compute the unweighted mean of the non-null values per key. Null keys form their own group."""
    return table.groupBy(*keys).agg(avg(value_column).alias(value_column))


def union_with_priority(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same schema, adding each table's 1-based position as ``priority``."""
    return union_all(
        [
            table.withColumn("priority", lit(rank))
            for rank, table in enumerate(tables, start=1)
        ]
    )


def first_by_priority(tables: Sequence[DataFrame], key: str, value: str) -> DataFrame:
    """Return each key's value from the first table containing the key. Break ties by smallest value, not row order."""
    return (
        union_with_priority(tables)
        .groupBy(key)
        .agg(F.min(struct("priority", value))[value].alias(value))
    )


def select_with_fingerprint(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and hash all remaining columns into ``row_print``.

    Distinct rows stay distinct, so ``distinct`` removes the same duplicates while shuffling a fraction of the bytes.
    ``columns`` should include the table's key; see :func:`zoneflow.functions.rows.fingerprint`.
    """
    remaining_fields = [field for field in table.schema if field.name not in columns]
    return table.select(*columns, fingerprint(remaining_fields).alias(ROW_FINGERPRINT))


def top_per_group(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit before the
    shuffle as well, so even a very large group shuffles only ``count`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return table.withColumn(rank_column, rank).where(col(rank_column) <= count)


def preview(table: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows, sorted by all columns so that the preview is deterministic."""
    return table.orderBy(*map(quoted, table.columns)).limit(count)
