"""Streams handle late and duplicate rows, and recover from a crash between writing and committing a micro-batch."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_listing,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    settings,
    write_rows,
    write_tables,
)
from zoneflow import sqltext
from zoneflow.incremental.monthly import monthly_flat_prices, monthly_income_estimates
from zoneflow.models.linear import fit_linear
from zoneflow.plans.views import Views
from zoneflow.schemas import SOURCE_LISTINGS, LISTINGS, RAW_LISTINGS
from zoneflow.sources import scratch
from zoneflow.sources.parquet import read_table
from zoneflow.streaming.adverts import ListingSessionizer, PriceCutDetector
from zoneflow.streaming.feed import AdvertFeed
from zoneflow.streaming.monitor import ArrivalMonitor
from zoneflow.streaming.tables import start_formatting_stream, start_indicator_stream

ON_TIME_LISTINGS = [
    make_listing("A", "2021_01_04"),
    make_listing("A", "2021_03_05", price=93.0),
    make_listing("B", "2021_03_05", price=95.0, neighborhood=None),
]
LATE_LISTINGS = [
    make_listing("A", "2021_01_04", landed_at=datetime(2021, 3, 6, 23, 59)),
    make_listing("A", "2021_02_03", landed_at=datetime(2021, 3, 6), price=97.0),
    make_listing("B", "2021_01_04", landed_at=datetime(2021, 3, 6)),
]


class CrashingFeed(AdvertFeed):
    """A feed that simulates a crash after writing a micro-batch but before Spark commits it to the checkpoint."""

    def start(self, stream, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned stop")

        return super().start(stream, process_and_crash)


@pytest.fixture
def views(spark, tmp_path):
    return Views.of_tables(
        spark, write_tables(tmp_path / "raw", listings=ON_TIME_LISTINGS + LATE_LISTINGS)
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes a file to the landing directory and runs a stream over it.

    With ``crash_once``, the first run fails before committing, forcing the stream to replay the batch.
    """
    feed_paths = (str(tmp_path / "landing"), str(tmp_path / "checkpoint"))

    def write_and_run(name, rows, start_stream, crash_once=False):
        write_rows(tmp_path / "landing" / f"{name}.parquet", RAW_LISTINGS, rows)
        if crash_once:
            with pytest.raises(StreamingQueryException, match="planned stop"):
                start_stream(CrashingFeed(spark, *feed_paths)).awaitTermination()
        start_stream(AdvertFeed(spark, *feed_paths)).awaitTermination()

    return write_and_run


def land_all_batches(land, start_stream):
    land("punctual", ON_TIME_LISTINGS, start_stream)
    land("late", LATE_LISTINGS, start_stream, crash_once=True)


def test_formatting_stream_writes_each_row_exactly_once(spark, views, land, tmp_path):
    table_path = f"{tmp_path}/table"
    land_all_batches(
        land,
        lambda feed: start_formatting_stream(feed, views.raw.rent_lookups, table_path),
    )
    assert_matches_sql(
        read_table(spark, table_path, LISTINGS),
        sqltext.build_sql_query("format_listings"),
        views.raw.folder,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_streaming_monthly_prices_match_batch_indicator(views, land, tmp_path):
    prices = monthly_flat_prices(
        f"{tmp_path}/table",
        views.raw.rent_lookups,
        views.districts,
        views.neighborhoods,
    )
    land_all_batches(land, lambda feed: start_indicator_stream(feed, prices))
    assert_matches_sql(
        prices.read(),
        sqltext.build_sql_query("flat_sale_figures_by_month"),
        views.raw.folder,
    )


def test_income_estimates_score_each_month_with_one_file_per_batch(
    spark, views, tmp_path
):
    model = fit_linear(
        create_df(spark, "price double, rfd double", [(0, 1), (1, 3)]), ["price"], "rfd"
    )
    estimates = monthly_income_estimates(
        spark, f"{tmp_path}/table", views.raw.rent_lookups, model
    )
    for name, rows in {"late": LATE_LISTINGS, "punctual": ON_TIME_LISTINGS}.items():
        write_rows(tmp_path / "landing" / f"{name}.parquet", RAW_LISTINGS, rows)
    query = start_indicator_stream(
        AdvertFeed(
            spark, f"{tmp_path}/landing", f"{tmp_path}/state", files_per_batch=1
        ),
        estimates,
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    expected = [
        (2021, 1, "N1", 2, 100.0, 201.0),
        (2021, 2, "N1", 1, 97.0, 195.0),
        (2021, 3, "N1", 1, 93.0, 187.0),
    ]
    assert_same_rows(collect_sorted_rows(estimates.read()), expected)


def test_late_rows_retract_and_create_price_cuts(spark, land, tmp_path):
    detector = PriceCutDetector(spark, f"{tmp_path}/table")
    land("punctual", ON_TIME_LISTINGS, detector.start)
    assert collect_sorted_rows(detector.read()) == [
        ("A", date(2021, 3, 5), date(2021, 1, 4), 100.0, 93.0, 0.93)
    ]
    land("late", LATE_LISTINGS, detector.start, crash_once=True)
    assert collect_sorted_rows(detector.read()) == [
        ("B", date(2021, 3, 5), date(2021, 1, 4), 100.0, 95.0, 0.95)
    ]


def test_late_row_merges_two_sessions(spark, land, tmp_path):
    sessionizer = ListingSessionizer(spark, f"{tmp_path}/table")
    land("punctual", ON_TIME_LISTINGS, sessionizer.start)
    assert collect_sorted_rows(sessionizer.read(), "property_code", "days_listed") == [
        ("A", 0),
        ("A", 0),
        ("B", 0),
    ]
    land("late", LATE_LISTINGS, sessionizer.start, crash_once=True)
    sessions = collect_sorted_rows(
        sessionizer.read(), "property_code", "days_listed", "date_count"
    )
    assert sessions == [("A", 60, 3), ("B", 0, 1), ("B", 0, 1)]


def test_long_running_stream_has_no_state_operators_and_bounded_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _spark: f"{tmp_path}/scratch")
    for day_offset in range(40):
        day = f"{date(2021, 1, 1) + timedelta(day_offset):%Y_%m_%d}"
        write_rows(
            tmp_path / "landing" / f"{day}.parquet",
            RAW_LISTINGS,
            [make_listing("A", day)],
        )
    (tmp_path / "table" / "00000001").mkdir(parents=True)
    sessionizer = ListingSessionizer(spark, f"{tmp_path}/table")
    query = sessionizer.start(
        AdvertFeed(spark, f"{tmp_path}/landing", f"{tmp_path}/state", files_per_batch=1)
    )
    query.awaitTermination()

    assert collect_sorted_rows(sessionizer.read(), "date_count") == [(40,)]
    assert query.lastProgress.batchId == 39 and not query.lastProgress.stateOperators
    assert os.listdir(tmp_path / "scratch") == []
    # Cleanup retains the pre-existing directory and one compaction cycle before the latest full snapshot.
    assert sorted(map(int, os.listdir(tmp_path / "table"))) == [1, *range(18, 42)]


def test_monitor_does_not_double_count_replayed_batch(spark, views, land, tmp_path):
    monitor = ArrivalMonitor(spark, f"{tmp_path}/table", window_days=2)
    land_all_batches(
        land, lambda feed: monitor.start(feed, views.raw.rent_lookups.neighborhood)
    )
    assert collect_sorted_rows(monitor.read()) == [
        (date(2021, 1, 3), 1, 0, 0, 0),
        (date(2021, 1, 4), 1, 0, 0, 0),
        (date(2021, 3, 4), 2, 0, 0, 1),
        (date(2021, 3, 5), 5, 3, 61, 1),
        (date(2021, 3, 6), 3, 3, 61, 0),
    ]


def test_source_snapshot_dates_come_from_directory_name_and_file_mtime(
    spark, views, tmp_path
):
    snapshot_file = tmp_path / "landing" / "2021_01_04_portal" / "part.parquet"
    write_rows(snapshot_file, SOURCE_LISTINGS, [make_listing("A")])
    os.utime(
        snapshot_file, (0, datetime(2021, 1, 6, 23, tzinfo=timezone.utc).timestamp())
    )
    monitor = ArrivalMonitor(spark, f"{tmp_path}/table", window_days=1)
    feed = AdvertFeed(spark, f"{tmp_path}/landing", f"{tmp_path}/state")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        monitor.start(feed, views.raw.rent_lookups.neighborhood).awaitTermination()
    assert collect_sorted_rows(monitor.read()) == [(date(2021, 1, 6), 1, 1, 2, 0)]


def test_stream_fails_on_missing_property_code(spark, land, tmp_path):
    with pytest.raises(
        StreamingQueryException, match="No property_code in a row of .*foreign.parquet"
    ):
        land(
            "foreign",
            [make_listing(None)],
            PriceCutDetector(spark, f"{tmp_path}/table").start,
        )


def test_new_file_with_old_mtime_is_not_skipped(spark, land, tmp_path):
    detector = PriceCutDetector(spark, f"{tmp_path}/table")
    land("punctual", ON_TIME_LISTINGS, detector.start)
    write_rows(tmp_path / "landing" / "late.parquet", RAW_LISTINGS, LATE_LISTINGS)
    os.utime(
        tmp_path / "landing" / "late.parquet", (0, datetime(2021, 3, 6).timestamp())
    )
    land("nothing", [], detector.start)
    assert collect_sorted_rows(detector.read(), "property_code") == [("B",)]
