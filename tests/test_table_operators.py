"""Tests for the generic reshape, join and reconciliation operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when
from pyspark.sql.types import StructType

from tests.support import create_df, get_physical_plan, collect_sorted_rows, settings
from zoneflow.operators import tables
from zoneflow.operators.joins import fits_broadcast, join_lookup, join_salted
from zoneflow.operators.reconcile import Level, Lookup, reconcile


def test_conform_renames_adds_casts_and_drops_columns(spark):
    df = create_df(
        spark,
        "`a.b` int, extra int, has3DTour boolean, size string, space struct<hasParking: boolean, other: int>",
        [
            (1, 2, True, "7", {"hasParking": True, "other": 1}),
            (None, 2, None, "big", None),
        ],
    )
    target_schema = StructType.fromDDL(
        "size double, has_3d_tour boolean, `a.b` string, absent date, space struct<has_parking: boolean, price: bigint>"
    )
    conformed_df = tables.conform(df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert collect_sorted_rows(conformed_df) == [
        (None, None, None, None, None),
        (7.0, True, "1", None, (True, None)),
    ]


def test_unfold_skips_null_elements_but_keeps_null_fields(spark):
    rows = [(1, None), (2, []), (3, [None, {"year": None}, {"year": 2020}])]
    df = create_df(spark, "id int, info array<struct<year: int>>", rows)
    assert collect_sorted_rows(tables.unfold(df, "info")) == [(3, None), (3, 2020)]


def test_pivot_takes_max_value_and_keeps_keys_with_unknown_labels(spark):
    df = create_df(
        spark,
        "key int, label string, value double",
        [(1, "A.", 900), (1, "A.", 1000), (None, "other", 5)],
    )
    pivoted_df = tables.pivot_labels(
        df, ["key"], "label", col("value"), {"a": "A.", "b": "B."}
    )
    assert collect_sorted_rows(pivoted_df) == [(None, None, None), (1, 1000.0, None)]


def test_first_by_priority_orders_by_source_then_value(spark):
    primary_df = create_df(spark, "id int, name string", [(1, "z"), (1, "y")])
    fallback_df = create_df(spark, "id int, name string", [(1, "a"), (2, "b")])
    assert collect_sorted_rows(
        tables.first_by_priority([primary_df, fallback_df], "id", "name")
    ) == [(1, "y"), (2, "b")]


def test_sentinel_to_null_replaces_only_exact_matches(spark):
    df = create_df(spark, "text string, number int", [("NA", 1), ("na", 2), (" NA", 3)])
    assert collect_sorted_rows(tables.sentinel_to_null(df, "NA")) == [
        (None, 1),
        (" NA", 3),
        ("na", 2),
    ]


def test_filter_non_empty_keys_drops_null_and_empty_keys(spark):
    df = create_df(spark, "a string, b string", [("x", "y"), ("", "y"), ("x", None)])
    assert collect_sorted_rows(tables.filter_non_empty_keys(df, "a", "b")) == [
        ("x", "y")
    ]


def create_skewed_df(spark):
    """Create a skewed DataFrame: a third of the keys are 0, a third are null, and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(3000, numPartitions=16).select("id", key.alias("key"))


def labels(spark):
    return create_df(
        spark,
        "key bigint, label string",
        [(0, "hot"), (0, "also hot"), (1, "cold"), (None, "no key")],
    )


def test_fits_broadcast_respects_session_threshold(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not fits_broadcast(spark.range(10))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("join", [join_lookup, join_salted])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_joins_match_plain_join(spark, join, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = labels(spark)
    assert collect_sorted_rows(
        join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_huge")
def test_salting_distributes_identical_rows_across_partitions(spark):
    def get_max_partition_fraction(joined_df):
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    # Use more shuffle partitions than salt buckets, as on a cluster, so buckets rarely hash to the same partition.
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        skewed_df = create_skewed_df(spark).drop("id")
        lookup_df = labels(spark)
        assert (
            get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left"))
            >= 1 / 2
        )
        assert (
            get_max_partition_fraction(
                join_salted(skewed_df, lookup_df, ["key"], "left")
            )
            < 1 / 8
        )


@pytest.mark.usefixtures("as_if_huge")
def test_aqe_splits_skewed_lookup_join_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(
            create_skewed_df(spark),
            labels(spark).groupBy("key").count(),
            ["key"],
            "left",
        )
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        totals_df.collect()
        assert "skew=true" in get_physical_plan(totals_df)


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_salted(create_skewed_df(spark), labels(spark), ["key"], "full")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


@pytest.mark.usefixtures("either_plan")
def test_reconcile_matches_exactly_and_keeps_unmatched_rows(spark):
    lookup_rows = [
        ("T1", "Gràcia", "Gràcia"),
        ("T2", "Port", None),
        ("T3", "Harbour", "Port"),
    ]
    town_lookup = Lookup(
        create_df(spark, "code string, a string, b string", lookup_rows),
        ["a", "b"],
        id_column="code",
    )
    names = ["Gràcia", "Gràcia", "GRÀCIA", "Gra\u0300cia", "Port", None]
    trips_df = create_df(
        spark, "own_id int, origin string", enumerate(names)
    ).withColumn("target", lit("Harbour"))
    resolved_df = reconcile(
        trips_df,
        [
            Level("origin", town_lookup, "origin_id"),
            Level("target", town_lookup, "target_id"),
        ],
        StructType.fromDDL("origin_id string, origin string, route string"),
        drop=["own_id"],
        distinct_by=["origin"],
        reshape=lambda df: df.withColumn("route", struct("target_id")),
    )
    expected_pairs = [
        (None, None),
        (None, "GRÀCIA"),
        (None, "Gra\u0300cia"),
        ("T1", "Gràcia"),
        ("T2", "Port"),
        ("T3", "Port"),
    ]
    assert collect_sorted_rows(resolved_df) == [
        (*pair, '{"target_id":"T3"}') for pair in expected_pairs
    ]
