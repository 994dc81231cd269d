"""Partition count scales with row count when computing exact quantiles over many groups."""

from __future__ import annotations

from pyspark.sql.functions import count, spark_partition_id

from tests.support import create_df, collect_sorted_rows, settings
from zoneflow.operators.quantiles import exact_quantiles
from zoneflow.session import ROWS_PER_TASK_KEY


def test_small_groups_are_spread_across_partitions_and_skewed_groups_stay_exact(spark):
    rows = [(key, float(value)) for key in range(300) for value in range(5)]
    skewed_rows = [(None, float(value)) for value in range(301)] + [(-1, None)] * 300
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2", ROWS_PER_TASK_KEY: "200"}
    ):
        df = create_df(spark, "key int, value double", rows + skewed_rows)
        medians = exact_quantiles(
            df, ["key"], "value", {"median": 0.5}, count("*").alias("size")
        )
        actual = collect_sorted_rows(medians.withColumn("task", spark_partition_id()))
    assert [row[:3] for row in actual] == [
        (None, 301, 150.0),
        (-1, 300, None),
        *[(key, 5, 2.0) for key in range(300)],
    ]
    partition_ids = [partition_id for *_, partition_id in actual[2:]]
    assert 5 * max(map(partition_ids.count, partition_ids)) <= 300
