"""Tests that incremental loads, late-arriving rows and revisions are order-independent and recover from crashes."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    make_listing,
    assert_matches_sql,
    make_release_lines,
    collect_sorted_rows,
    settings,
    get_file_mtimes,
    write_tables,
)
from zoneflow import sqltext
from zoneflow.incremental import listings, monthly
from zoneflow.incremental.current import current_listings_table, upsert_listings
from zoneflow.incremental.revisions import RevisedIncome, RevisedPrices
from zoneflow.plans.formatting import write_zone
from zoneflow.plans.views import Views
from zoneflow.schemas import LISTINGS
from zoneflow.sources.parquet import read_table
from zoneflow.sources.raw import RawTables
from zoneflow.sources.zone import Zone

JANUARY = date(2021, 1, 4)
MARCH = date(2021, 3, 1)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_arguments):
    raise SimulatedCrash


def load(raw, *property_codes):
    return raw.read("listings").filter(col("property_code").isin(*property_codes))


def test_append_inserts_only_missing_rows_without_rewriting_files(spark, tmp_path):
    adverts = [
        make_listing("A"),
        make_listing("B", "2021_03_01", neighborhood=None),
        make_listing("C"),
        make_listing("C", num_photos=2),
    ]
    raw = RawTables(spark, write_tables(tmp_path / "raw", listings=adverts))
    table_path = tmp_path / "table"

    def append(*property_codes):
        return collect_sorted_rows(
            listings.append_and_report(
                load(raw, *property_codes), raw.rent_lookups, str(table_path)
            )
        )

    assert append("A", "B") == [(JANUARY, 1, 1), (MARCH, 1, 1)]
    initial_mtimes = get_file_mtimes(table_path)
    assert append("A", "B", "C") == [(JANUARY, 2, 3)]
    assert get_file_mtimes(table_path).items() > initial_mtimes.items()

    # Rerunning a partially committed batch writes the missing rows.
    next(table_path.glob(f"extract_date={MARCH}/*.parquet")).unlink()
    assert append("A", "B", "C") == [(MARCH, 1, 1)]
    assert_matches_sql(
        read_table(spark, str(table_path), LISTINGS),
        sqltext.build_sql_query("format_listings"),
        raw.folder,
    )


def test_parallel_append_writes_one_file_per_date_and_lists_only_affected_partitions(
    spark, tmp_path
):
    days = [f"{JANUARY + timedelta(offset):%Y_%m_%d}" for offset in range(60)]
    adverts = [make_listing(str(i), day) for day in days for i in range(40)] + [
        make_listing("new", "2021_06_01")
    ]
    raw = RawTables(spark, write_tables(tmp_path / "raw", listings=adverts))
    table_path = tmp_path / "table"
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        listings.append_batch(
            raw.read("listings").filter("property_code != 'new'"),
            raw.rent_lookups,
            str(table_path),
        )
    assert len(get_file_mtimes(table_path)) == 60

    # This dummy directory has an extra partition column, so partition discovery on the whole table would fail.
    (table_path / f"extract_date={JANUARY}" / "other=1").mkdir()
    (table_path / f"extract_date={JANUARY}" / "other=1" / "part-0.parquet").write_text(
        "not Parquet"
    )
    report = listings.append_and_report(
        load(raw, "new"), raw.rent_lookups, str(table_path)
    )
    assert collect_sorted_rows(report) == [(date(2021, 6, 1), 1, 1)]


def test_append_rejects_table_not_partitioned_by_date(spark, tmp_path):
    raw = RawTables(spark, write_tables(tmp_path / "raw", listings=[make_listing("A")]))
    zone = write_zone(raw, Zone(spark, str(tmp_path / "zone")), ["listings"])
    with pytest.raises(ValueError, match="listings_by_date"):
        listings.append_batch(
            raw.read("listings"), raw.rent_lookups, zone.path("listings")
        )


def test_backfill_recovers_all_rows_after_crash_during_partition_replacement(
    spark, tmp_path, monkeypatch
):
    adverts = [
        make_listing("A", neighborhood="Tower"),
        make_listing("B"),
        make_listing("C", neighborhood="?"),
        make_listing("D", "2021_03_01"),
    ]
    raw = RawTables(spark, write_tables(tmp_path / "raw", listings=adverts))
    zone = write_zone(
        raw, Zone(spark, str(tmp_path), listings_by_date=True), ["listings"]
    )
    table_path = tmp_path / "listings"
    lookup = raw.income_lookups.neighborhood
    march_mtimes = get_file_mtimes(table_path / f"extract_date={MARCH}")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(listings, "replace_partitions", stop)
        listings.backfill_neighborhood_ids(spark, str(table_path), lookup)
    for old_file in get_file_mtimes(table_path / f"extract_date={JANUARY}"):
        old_file.unlink()
    listings.backfill_neighborhood_ids(spark, str(table_path), lookup)

    ids = collect_sorted_rows(zone.read("listings"), "property_code", "id_neighborhood")
    assert ids == [("A", "N3"), ("B", "N1"), ("C", None), ("D", "N1")]
    backfilled_mtimes = get_file_mtimes(table_path)
    assert backfilled_mtimes.items() > march_mtimes.items()
    assert (
        collect_sorted_rows(
            listings.backfill_neighborhood_ids(spark, str(table_path), lookup)
        )
        == []
    )
    listings.append_batch(raw.read("listings"), raw.rent_lookups, str(table_path))
    assert get_file_mtimes(table_path) == backfilled_mtimes


def test_upsert_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    raw = RawTables(spark, odd_tables)
    table = current_listings_table(spark, str(tmp_path))
    is_recent = col("landed_at") >= "2022-01-01"
    for batch_filter in (is_recent, ~is_recent, is_recent):
        upsert_listings(
            table, raw.read("listings").filter(batch_filter), raw.rent_lookups
        )
    assert_matches_sql(
        table.read(), sqltext.build_sql_query("current_adverts"), odd_tables
    )


def test_late_row_updates_only_its_month_even_after_crash(spark, tmp_path, monkeypatch):
    adverts = [
        make_listing("A"),
        make_listing("B", "2021_03_01"),
        make_listing("late", price=300.0),
        make_listing("unpriced", price=None),
    ]
    views = Views.of_tables(spark, write_tables(tmp_path / "raw", listings=adverts))
    prices = monthly.monthly_flat_prices(
        str(tmp_path), views.raw.rent_lookups, views.districts, views.neighborhoods
    )
    prices.refresh(load(views.raw, "A", "B"))
    march_mtimes = get_file_mtimes(tmp_path / "figures" / "year=2021" / "month=3")

    late_batch = load(views.raw, "A", "late", "unpriced")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(monthly, "replace_partitions", stop)
        prices.refresh(late_batch)
    assert collect_sorted_rows(monthly.refresh_and_report(prices, late_batch)) == [
        (2021, 1, "D1", "N1", 1, 3, 100.0, 200.0)
    ]
    assert collect_sorted_rows(monthly.refresh_and_report(prices, late_batch)) == []
    assert march_mtimes and get_file_mtimes(tmp_path).items() > march_mtimes.items()


def test_out_of_order_release_does_not_restore_withdrawn_price(spark, tmp_path):
    older_lines = make_release_lines(
        ["2020,,,,Harbour,L,5", "2021,,,,Harbour,L,6", "2022,,,,Harbour,L,7"],
        "release_1",
    )
    newer_lines = [
        "2020,,,,el Port,L,NA",
        "2021,,,,el Port,L,n/a",
        "2020,,,,Nowhere,L,1",
        "a note",
    ]
    amounts = {"2019": "1", "2020": "2", "2021": "3"}
    base_rows = [
        (year, None, None, None, "el Port", "L", amount)
        for year, amount in amounts.items()
    ]
    raw = RawTables(
        spark,
        write_tables(
            tmp_path,
            price_measures=base_rows,
            price_lines=older_lines + make_release_lines(newer_lines, "release_2", 11),
        ),
    )
    prices = RevisedPrices(spark, f"{tmp_path}/table")
    lookup = raw.income_lookups.neighborhood
    prices.load_base(raw.read("price_measures"), lookup)
    for release in ("release_2", "release_1", "release_1"):
        prices.apply(
            raw.read("price_lines").filter(col("file_name") == release),
            lookup,
            f"{tmp_path}/{release}",
        )

    price_rows = collect_sorted_rows(
        prices.read(), "any_year", "amount", "base_amount", "line_id"
    )
    assert price_rows == [
        ("2019", 1.0, 1.0, None),
        ("2021", 6.0, 3.0, 2),
        ("2022", 7.0, None, 3),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/release_2")
    assert collect_sorted_rows(rejected_df, "line_id", "reason") == [
        (13, "unmatched_name"),
        (14, "invalid_line"),
    ]


def test_income_revision_uses_last_entry_even_with_null_population(spark, tmp_path):
    entries = [
        dict(year=2020, RFD=99, pop=9),
        dict(year=2020, RFD=80),
        dict(year=2021, RFD=81),
        dict(year=2019),
    ]
    base_document = {
        "neigh_name": "el Port",
        "info": [{"year": year, "rfd": 90.0, "pop": 5} for year in (2019, 2020)],
    }
    line = json.dumps({"neigh_name ": "Harbour", "info": entries})
    views = Views.of_tables(
        spark,
        write_tables(
            tmp_path,
            income_series=[base_document],
            income_lines=make_release_lines([line]),
        ),
    )
    income = RevisedIncome(spark, f"{tmp_path}/table")
    income.apply(
        views.raw.read("income_lines"),
        views.raw.income_lookups.neighborhood,
        f"{tmp_path}/rejected",
    )
    income.load_base(views.income)
    assert collect_sorted_rows(income.read(), "year", "rfd", "pop", "merge_action") == [
        (2019, 90.0, 5, "kept"),
        (2020, 80.0, None, "updated"),
        (2021, 81.0, None, "inserted"),
    ]
