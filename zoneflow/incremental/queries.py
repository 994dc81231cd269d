"""Incremental jobs over a directory of raw tables. Any tables they persist along the way are side outputs.

The first three jobs replay the listings in batches by ingestion time to show how each batch changes the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from zoneflow.functions.dates import snapshot_date
from zoneflow.incremental import history
from zoneflow.incremental.current import current_listings_table, upsert_listings
from zoneflow.incremental.listings import (
    append_and_report,
    backfill_neighborhood_ids,
    split_by_landing_time,
)
from zoneflow.incremental.monthly import monthly_flat_prices, refresh_and_report
from zoneflow.incremental.revisions import RevisedIncome, RevisedPrices
from zoneflow.operators.tables import union_all
from zoneflow.plans.formatting import write_zone
from zoneflow.plans.views import Views
from zoneflow.sources.parquet import replace_and_read
from zoneflow.sources.raw import RawTables
from zoneflow.sources.scratch import resolve_side_output_path
from zoneflow.sources.zone import Zone

# Cutoff dates that split each replay into batches.
APPEND_CUTOFF_DATES = ("2022-01-01", "2022-07-01")
UPSERT_CUTOFF_DATE = "2022-07-01"
REFRESH_CUTOFF_DATE = "2022-10-04"


def append_new_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the listings in three batches and report what each batch added per snapshot date."""
    raw = RawTables(spark, tables_dir)
    table_path = resolve_side_output_path(spark, "listings")
    batches = split_by_landing_time(raw.read("listings"), *APPEND_CUTOFF_DATES)
    reports = [
        append_and_report(batch, raw.rent_lookups, table_path) for batch in batches
    ]
    return union_all(
        [
            report.select(lit(load_no).alias("load_no"), "*")
            for load_no, report in enumerate(reports, 1)
        ]
    )


def upsert_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each listing's latest state from on-time rows before the cutoff, then upsert late and newer rows."""
    raw = RawTables(spark, tables_dir)
    table = current_listings_table(spark, resolve_side_output_path(spark, "current"))
    is_initial_batch = (snapshot_date() < UPSERT_CUTOFF_DATE) & (
        to_date("landed_at") == snapshot_date()
    )
    for batch_filter in (is_initial_batch, ~is_initial_batch):
        upsert_listings(
            table, raw.read("listings").filter(batch_filter), raw.rent_lookups
        )
    return table.read()


def refresh_kpi_for_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build monthly flat prices from an initial batch, apply the rest and report the aggregates that gained rows."""
    views = Views.of_tables(spark, tables_dir)
    output_dir = resolve_side_output_path(spark, "flat_prices")
    flat_prices = monthly_flat_prices(
        output_dir, views.raw.rent_lookups, views.districts, views.neighborhoods
    )
    initial_batch, late_batch = split_by_landing_time(
        views.raw.read("listings"), REFRESH_CUTOFF_DATE
    )
    flat_prices.refresh(initial_batch)
    return refresh_and_report(flat_prices, late_batch)


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the listing price history (SCD Type 2), with one validity period per listing and asking price."""
    history_df = history.price_history(RawTables(spark, tables_dir).read("listings"))
    return replace_and_read(
        history_df, resolve_side_output_path(spark, "price_history")
    )


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a change feed of listings added, removed or repriced between consecutive snapshots."""
    return history.diff_snapshots(RawTables(spark, tables_dir).read("listings"))


def merge_income_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the base yearly income, merge later releases into it and return the result."""
    raw = RawTables(spark, tables_dir)
    table = RevisedIncome(spark, resolve_side_output_path(spark, "income"))
    table.load_base(Views(raw).income)
    table.apply(
        raw.read("income_lines"),
        raw.income_lookups.neighborhood,
        resolve_side_output_path(spark, "rejected_lines"),
    )
    return table.read()


def merge_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the base prices, apply inserts, updates and deletes from later releases, and return the result."""
    raw = RawTables(spark, tables_dir)
    table = RevisedPrices(spark, resolve_side_output_path(spark, "prices"))
    table.load_base(raw.read("price_measures"), raw.income_lookups.neighborhood)
    table.apply(
        raw.read("price_lines"),
        raw.income_lookups.neighborhood,
        resolve_side_output_path(spark, "rejected_lines"),
    )
    return table.read()


def backfill_unmatched_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the formatted listings, backfill missing neighborhood ids from the income lookup and report the updates."""
    raw = RawTables(spark, tables_dir)
    zone = write_zone(
        raw,
        Zone(spark, resolve_side_output_path(spark, "zone"), listings_by_date=True),
        ["listings"],
    )
    return backfill_neighborhood_ids(
        spark, zone.path("listings"), raw.income_lookups.neighborhood
    )
