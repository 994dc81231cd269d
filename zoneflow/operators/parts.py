"""Partition rows by their storage partition column so that all steps up to the write share a single shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from zoneflow.operators.tables import summary_table
from zoneflow.schemas import INT, build_schema
from zoneflow.session import rows_per_task, estimate_task_count

PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class PartitionPlan:
    """Maps rows to task-sized partitions, splitting large ``key`` groups and packing small ones together.

    Rows with equal ``key`` and ``spread`` values are co-located. After repartitioning, they can be grouped or joined
    on any columns that include ``PARTITION_COLUMN`` without another shuffle. A write partitioned by ``key`` then
    produces one file per split.
    """

    key: str
    spread: Sequence[str]
    ranges: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, hash_columns: Sequence[str]) -> PartitionPlan:
        """Build a plan from per-key row counts. They are collected, so ``key`` must be low-cardinality, e.g. a date."""
        spark = df.sparkSession
        key_counts = sorted(df.groupBy(key).count().collect(), key=str)
        total_rows = sum(row_count for _, row_count in key_counts)
        target_rows = total_rows / estimate_task_count(spark, total_rows)
        max_rows = rows_per_task(spark)
        ranges, partition_id, assigned_rows = [], 0, 0
        for value, row_count in key_counts:
            if assigned_rows and assigned_rows + row_count > target_rows:
                partition_id, assigned_rows = partition_id + 1, 0
            num_splits = math.ceil(row_count / max_rows)
            ranges.append((value, partition_id, num_splits))
            partition_id = partition_id + num_splits - 1
            assigned_rows = assigned_rows + row_count
        schema = build_schema(_value=df.schema[key].dataType, _first=INT, _slices=INT)
        return cls(
            key, hash_columns, summary_table(spark, ranges, schema), partition_id + 1
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's partition id as ``PARTITION_COLUMN``. Keys missing from the plan go to partition 0."""
        joined = df.join(
            broadcast(self.ranges), col(self.key).eqNullSafe(col("_value")), "left"
        )
        partition_id = col("_first") + pmod(
            xxhash64(*self.spread), col("_slices")
        ).cast("int")
        return joined.withColumn(PARTITION_COLUMN, coalesce(partition_id, lit(0))).drop(
            *self.ranges.columns
        )

    def gather(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition by the id in ``PARTITION_COLUMN`` so that each task processes one planned partition."""
        return labelled_df.repartitionById(self.count, col(PARTITION_COLUMN))
