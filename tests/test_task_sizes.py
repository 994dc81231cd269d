"""Tests that deduplication scales the partition count with the input, keeping partition sizes bounded."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    make_listing,
    create_df,
    collect_sorted_rows,
    settings,
    write_tables,
)
from zoneflow.operators.joins import join_salted
from zoneflow.plans.views import Views
from zoneflow.session import ROWS_PER_TASK_KEY

FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2", ROWS_PER_TASK_KEY: "100"}


def get_partition_sizes(df):
    return [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]


@pytest.mark.parametrize("threshold", ["-1", "8k"])
def test_listing_deduplication_has_bounded_partition_sizes(spark, tmp_path, threshold):
    listings = [
        make_listing(str(i), neighborhood="El Port" if i % 4 else str(i))
        for i in range(2000)
    ]
    with settings(
        spark,
        {**FEW_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": threshold},
    ):
        sizes = get_partition_sizes(
            Views.of_tables(
                spark, write_tables(tmp_path, listings=listings * 2)
            ).listings()
        )
    assert sum(sizes) == 2000 and max(sizes) <= 300


def test_distinct_join_with_small_lookup_has_bounded_partition_sizes(spark):
    df = spark.range(4000).select((col("id") % 2000).alias("key"))
    with settings(
        spark, {**FEW_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": "8k"}
    ):
        lookup_df = create_df(spark, "key bigint, label string", [(0, "first")])
        sizes = get_partition_sizes(
            join_salted(df, lookup_df, ["key"], "left", distinct=True)
        )
    assert sum(sizes) == 2000 and max(sizes) <= 300
