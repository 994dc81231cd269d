"""Test that appending a large batch of listings shuffles full rows only once and writes no duplicates."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    make_listing,
    assert_matches_sql,
    collect_sorted_rows,
    count_full_row_shuffles,
    write_tables,
)
from zoneflow import sqltext
from zoneflow.incremental import listings
from zoneflow.schemas import LISTINGS
from zoneflow.sources.parquet import append_rows, read_table
from zoneflow.sources.raw import RawTables

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def raw(spark, tmp_path):
    """Create raw tables with 150 synthetic listings for one snapshot date, each appearing twice."""
    listing_rows = [
        make_listing(f"{i:03}", neighborhood=("El Port", "?", None)[i % 3])
        for i in range(150)
    ]
    return RawTables(spark, write_tables(tmp_path / "raw", listings=listing_rows * 2))


def test_batch_is_shuffled_once_regardless_of_existing_rows(
    spark, raw, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "table")
    shuffle_counts = []

    def append_rows_spy(df, *args, **kwargs):
        shuffle_counts.append(count_full_row_shuffles(df))
        append_rows(df, *args, **kwargs)

    monkeypatch.setattr(listings, "append_rows", append_rows_spy)
    for batch_df in (
        raw.read("listings").filter("property_code < '090'"),
        raw.read("listings"),
    ):
        listings.append_batch(batch_df, raw.rent_lookups, table_path)
    assert shuffle_counts == [1, 1]
    assert_matches_sql(
        read_table(spark, table_path, LISTINGS),
        sqltext.build_sql_query("format_listings"),
        raw.folder,
    )


def test_large_date_partition_is_split_across_files_without_duplicates(
    spark, raw, tmp_path
):
    table_path = str(tmp_path / "table")
    snapshot_date = date(2021, 1, 4)
    batches = [
        raw.read("listings").filter("property_code < '030'"),
        raw.read("listings"),
        raw.read("listings"),
    ]
    reports = [
        collect_sorted_rows(
            listings.append_and_report(batch_df, raw.rent_lookups, table_path)
        )
        for batch_df in batches
    ]
    assert reports == [[(snapshot_date, 30, 30)], [(snapshot_date, 120, 150)], []]
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                spark.read.parquet(table_path).groupBy("_metadata.file_path").count()
            )
        )
        <= 40
    )
