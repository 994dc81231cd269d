"""Parquet table I/O: reads, full overwrites, partition overwrites and appends."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zoneflow.functions.rows import quoted
from zoneflow.operators.tables import summary_table
from zoneflow.sources import files

# Pass as ``codec`` when writing large, string-heavy tables, which Spark's default codec compresses poorly.
COMPRESSION_CODEC = "zstd"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, returning all columns, including partition columns, in schema order."""
    df = spark.read.schema(schema).parquet(files.literal(path))
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an incrementally loaded table, or return an empty DataFrame if it does not exist yet."""
    return (
        read_table(spark, path, schema)
        if files.exists(spark, path)
        else summary_table(spark, [], schema)
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partitions: Iterable[str]
) -> DataFrame:
    """Read the given partitions, such as ``year=2021/month=3``, without listing any other directory."""
    partition_dirs = [
        partition_dir
        for name in partitions
        if files.exists(spark, partition_dir := files.join_path(path, name))
    ]
    if not partition_dirs:
        return summary_table(spark, [], schema)
    df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*map(files.literal, partition_dirs))
    )
    return df.selectExpr(*map(quoted, schema.names))


def rebalance_by(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to write few files per partition. Unlike ``repartition``, this splits skewed partitions."""
    return table.hint("rebalance", *partition_by)


def replace_table(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Overwrite the table at ``path``."""
    files.require_safe_to_overwrite(table.sparkSession, path)
    writer = table.write.options(
        **files.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).parquet(path, mode="overwrite", compression=codec)


def replace_and_read(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    replace_table(table, path)
    return read_table(table.sparkSession, path, table.schema)


def replace_partitions(
    table: DataFrame, path: str, partition_by: Sequence[str], codec: str | None = None
) -> None:
    """Overwrite only the partitions present in ``table`` (dynamic partition overwrite)."""
    writer = table.write.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path, mode="overwrite", compression=codec)


def append_rows(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Append rows to the table at ``path``.

    Hadoop's committer publishes all task output under the current attempt ID, including files left by a killed job.
    Each append uses a random attempt ID to avoid committing those orphaned files.
    """
    writer = table.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )
    writer.options(**files.SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
        path, mode="append", compression=codec
    )
