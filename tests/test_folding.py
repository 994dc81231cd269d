"""Tests that column packing is lossless and reduces the column count when shuffling full advert rows."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from tests.support import (
    make_listing,
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)
from zoneflow import sqltext
from zoneflow.operators.folding import ColumnPacker
from zoneflow.plans.formatting import format_table
from zoneflow.session import ROWS_PER_TASK_KEY
from zoneflow.sources.raw import RawTables

# Synthetic strings that could be mistaken for packed-value delimiters, nulls or booleans.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "\x1f",
    "a\x1f",
    "\x1fa",
    "\x1e",
    "true",
    "Gràcia\n\x00\U0001f3e0",
]


def test_packing_round_trips_and_preserves_distinct_rows(spark):
    non_string_values = [
        (None, None, None),
        (True, -(2**63), (None, None)),
        (False, 0, ("", (None,))),
        (None, 7, ("\x1e", (1,))),
    ]
    rows = [
        (0.1, *values, *strings)
        for values in non_string_values
        for strings in product(EDGE_CASE_TEXTS, repeat=2)
    ]
    ddl = "size double, flag boolean, n bigint, box struct<s: string, lid: struct<n: int>>, `a.b` string, c string"
    df = create_df(spark, ddl, rows * 2).repartition(2)
    packer = ColumnPacker.of(df, keep=[])
    restored_df = packer.restore(packer.fold(df).distinct())
    assert restored_df.dtypes == df.dtypes
    assert sorted(restored_df.collect(), key=repr) == sorted(
        df.distinct().collect(), key=repr
    )


def test_packing_preserves_invalid_utf8_bytes(spark):
    # Synthetic data: only the first row is valid UTF-8.
    hex_rows = [("41", "42"), ("C3", "A0"), ("FE", "41"), ("FF", "41")]
    hex_df = create_df(spark, "a string, b string", hex_rows).repartition(2)
    df = hex_df.select(*[unhex(name).cast("string").alias(name) for name in "ab"])
    packer = ColumnPacker.of(df, keep=[])
    assert (
        collect_sorted_rows(
            packer.restore(packer.fold(df).distinct()).select(F.hex("a"), F.hex("b"))
        )
        == hex_rows
    )


@pytest.mark.parametrize("keep", [[], ["id"]])
def test_packing_handles_no_string_columns_and_no_packed_columns(spark, keep):
    packer = ColumnPacker.of(df := spark.range(2), keep)
    assert collect_sorted_rows(packer.restore(packer.fold(df))) == [(0,), (1,)]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_packing_limits_shuffled_column_count(spark, tmp_path, threshold):
    adverts = [
        make_listing("1", floor=floor, status=status)
        for floor, status in product(EDGE_CASE_TEXTS, repeat=2)
    ]
    tables_dir = write_tables(tmp_path, listings=adverts * 2)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": threshold, ROWS_PER_TASK_KEY: "40"},
    ):
        listings = format_table(RawTables(spark, tables_dir), "listings")
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"\) Exchange\nInput \[(\d+)\]", get_physical_plan(listings)
                    ),
                )
            )
            <= 20
        )
        assert_matches_sql(
            listings, sqltext.build_sql_query("format_listings"), tables_dir
        )
