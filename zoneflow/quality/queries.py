"""Data quality audits over a directory of raw tables. Any data they persist is a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.tables import union_all
from zoneflow.plans.formatting import district_links
from zoneflow.plans.views import Views
from zoneflow.quality import listings, places, prices
from zoneflow.sources.raw import RawTables
from zoneflow.sources.scratch import resolve_side_output_path


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw listings into clean and quarantine tables, and return the quarantined rows with failure reasons."""
    raw_listings = RawTables(spark, tables_dir).read("listings")
    clean_path = resolve_side_output_path(spark, "clean_listings")
    quarantine_path = resolve_side_output_path(spark, "failed_listings")
    _, quarantine_df = listings.validate(raw_listings, clean_path, quarantine_path)
    return quarantine_df.select("property_code", "snapshot_folder", "price", "reasons")


def duplicate_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize duplicate and conflicting listing rows per snapshot date."""
    return listings.duplicate_audit(RawTables(spark, tables_dir).read("listings"))


def snapshot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls per listing column and snapshot date, flagging columns that appear or disappear."""
    return listings.column_profile(RawTables(spark, tables_dir).read("listings"))


def flat_price_row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report monthly row loss and join fan-out between raw listings and the flat price indicator."""
    views = Views.of_tables(spark, tables_dir)
    return listings.flat_price_funnel(
        views.raw.read("listings"), views.raw.rent_lookups, views.neighborhoods
    )


def clean_price_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typed, complete price rows and quarantine the rest."""
    measures = RawTables(spark, tables_dir).read("price_measures")
    clean_path = resolve_side_output_path(spark, "clean_prices")
    quarantine_path = resolve_side_output_path(spark, "incomplete_prices")
    clean_df, _ = prices.clean_measures(measures, clean_path, quarantine_path)
    return clean_df


def price_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find recorded prices with conflicting values for the same year, neighborhood and measure."""
    raw = RawTables(spark, tables_dir)
    return prices.find_label_conflicts(
        raw.read("price_measures"), raw.income_lookups.neighborhood
    )


def unpivot_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all lookup aliases in one table, with ID counts to identify ambiguous ones."""
    raw = RawTables(spark, tables_dir)
    return places.alias_table(raw.rent_lookups, raw.income_lookups)


def explode_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode the child arrays of the rent and income lookups into one neighborhood-to-district bridge table."""
    raw = RawTables(spark, tables_dir)
    return places.build_hierarchy_bridge(raw.rent_lookups, raw.income_lookups)


def lookup_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find integrity violations within and across the four lookups."""
    raw = RawTables(spark, tables_dir)
    return places.find_lookup_violations(raw.rent_lookups, raw.income_lookups)


def district_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count listings whose neighborhood does not belong to their district, grouped by ID pair."""
    views = Views.of_tables(spark, tables_dir)
    links = district_links(views.raw.rent_lookups, views.raw.income_lookups)
    return places.find_district_mismatches(views.listings(), links)


def neighborhood_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report source coverage and model inclusion status for each neighborhood in the lookups."""
    views = Views.of_tables(spark, tables_dir)
    names = union_all(
        [
            views.raw.rent_lookups.neighborhood.names,
            views.raw.income_lookups.neighborhood.names,
        ]
    )
    known_ids = names.withColumnRenamed("place_id", "id_neighborhood")
    return places.compute_source_coverage(
        known_ids, views.listings(), views.income, views.prices, views.neighborhoods
    )
