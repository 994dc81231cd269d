"""Individual steps of the formatting and dashboard jobs, each runnable on its own over a directory of raw tables.

Use these to inspect intermediate results when debugging a published metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneflow.functions import adverts, dates, numbers, text
from zoneflow.operators import tables
from zoneflow.operators.joins import join_aggregated
from zoneflow.operators.reconcile import Level, resolve_ids
from zoneflow.plans import dashboard, formatting, indicators
from zoneflow.plans.views import Views
from zoneflow.schemas import LISTINGS, MISSING_MARKER, PLACE_IDS
from zoneflow.sources.raw import RawTables

# Listings.


def parse_path_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each snapshot folder with its row count and the date parsed from its name."""
    folder_counts = (
        RawTables(spark, tables_dir).read("listings").groupBy("snapshot_folder").count()
    )
    return folder_counts.select(
        "snapshot_folder", dates.snapshot_date(), col("count").alias("row_count")
    )


def stamp_extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the snapshot's extract date to raw listings and select the report columns."""
    return formatting.with_extract_date(
        RawTables(spark, tables_dir).read("listings")
    ).select(*formatting.REPORT_COLUMNS)


def year_month_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the reporting year and month for each raw listing row."""
    return stamp_extract_date(spark, tables_dir).select(
        "property_code", "extract_date", *dates.year_and_month()
    )


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter raw listings to flats for sale."""
    return stamp_extract_date(spark, tables_dir).filter(adverts.is_flat_sale())


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate listings on all columns, including the extract date, and return the report columns."""
    dated_df = formatting.with_extract_date(
        RawTables(spark, tables_dir).read("listings")
    )
    return (
        tables.select_with_fingerprint(dated_df, formatting.REPORT_COLUMNS)
        .distinct()
        .drop(tables.ROW_FINGERPRINT)
    )


def join_alias_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join raw listings to neighborhood aliases, returning one row per matching ID or a null ID if unmatched."""
    raw = RawTables(spark, tables_dir)
    joined_df = Level(
        "neighborhood", raw.rent_lookups.neighborhood, "id_neighborhood"
    ).attach_ids(raw.read("listings"))
    return joined_df.select(
        "property_code", "snapshot_folder", "neighborhood", "id_neighborhood"
    )


def struct_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize the struct columns of raw listings to JSON strings."""
    serialized_df = tables.structs_to_json(
        RawTables(spark, tables_dir).read("listings")
    )
    return serialized_df.select(
        "property_code", "detailed_type", "parking_space", "suggested_texts"
    )


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform raw listings to the formatted table's schema. Place IDs are null because they are not yet resolved."""
    dated_df = formatting.with_extract_date(
        RawTables(spark, tables_dir).read("listings")
    )
    return tables.conform(tables.structs_to_json(dated_df), LISTINGS)


# Income.


def drop_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each income document's place names, replacing source-specific codes with shared place IDs."""
    raw = RawTables(spark, tables_dir)
    documents = raw.read("income_series").drop(*formatting.INCOME_CODE_COLUMNS)
    resolved_df = resolve_ids(
        documents, raw.income_lookups.levels(*formatting.INCOME_PLACE_COLUMNS)
    )
    return resolved_df.select(*formatting.INCOME_PLACE_COLUMNS, *PLACE_IDS)


def unfold_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each income document into one row per yearly entry, keeping its other fields."""
    return tables.unfold(RawTables(spark, tables_dir).read("income_series"), "info")


def reshape_hook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reconciled income rows, exploded by the reshape step but not deduplicated."""
    raw = RawTables(spark, tables_dir)
    return formatting.format_income(
        raw.read("income_series"), raw.income_lookups, keep_repeats=True
    )


def filter_keys_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter formatted income to rows that have both place IDs."""
    return tables.filter_non_empty_keys(
        Views.of_tables(spark, tables_dir).income, *PLACE_IDS
    )


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a composite key of year and neighborhood ID to formatted income, for tools that join on a single column."""
    income = Views.of_tables(spark, tables_dir).income
    return income.withColumn("row_key", text.composite_key("year", "id_neighborhood"))


def join_dimension_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add place names to formatted income, keeping only rows that match both dimensions."""
    views = Views.of_tables(spark, tables_dir)
    named_df = indicators.with_place_names(
        views.income, views.districts, views.neighborhoods
    )
    return named_df.select("year", "district", "neighborhood", "rfd", "pop")


# Recorded prices.


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the source's missing-value sentinel with null in raw price rows."""
    return tables.sentinel_to_null(
        RawTables(spark, tables_dir).read("price_measures"), MISSING_MARKER
    )


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the year and place codes of raw price rows to integers. Invalid values become null."""
    column_types = dict.fromkeys(["any_year", "codi_districte", "codi_barri"], "int")
    return tables.cast_columns(
        RawTables(spark, tables_dir).read("price_measures"), column_types
    )


def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the ``valor`` column of raw price rows into a numeric ``amount``."""
    measures = RawTables(spark, tables_dir).read("price_measures")
    return measures.withColumn("amount", numbers.parse_number(col("valor")))


def pivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot the six price measures into columns, grouped by year and raw district and neighborhood names."""
    return formatting.pivot_measures(
        RawTables(spark, tables_dir).read("price_measures")
    )


def avg_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean recorded price per square metre by year and district, including unmatched rows."""
    return tables.mean_by(
        Views.of_tables(spark, tables_dir).prices,
        ["any_year", "id_district"],
        "total_eur_m2",
    )


# Places.


def _neighborhood_names_by_side(raw: RawTables) -> list[DataFrame]:
    return [raw.rent_lookups.neighborhood.names, raw.income_lookups.neighborhood.names]


def union_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the neighborhood names from the rent and income lookups, tagged with their source priority."""
    return tables.union_with_priority(
        _neighborhood_names_by_side(RawTables(spark, tables_dir))
    )


def first_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the highest-priority name for each neighborhood ID, including IDs without a parent district."""
    return tables.first_by_priority(
        _neighborhood_names_by_side(RawTables(spark, tables_dir)), "place_id", "name"
    )


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct neighborhood-to-district links from the rent and income lookups."""
    raw = RawTables(spark, tables_dir)
    return formatting.district_links(raw.rent_lookups, raw.income_lookups)


def join_parent_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per named neighborhood and parent district, without writing the dimension."""
    return Views.of_tables(spark, tables_dir).neighborhoods


# Indicators.


def join_facts_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join income to recorded prices on neighborhood and year."""
    views = Views.of_tables(spark, tables_dir)
    return indicators.join_income_with_prices(views.income, views.prices)


def safe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the unrounded income-to-price ratio for each joined row, defaulting to 0 where it is undefined."""
    joined_df = join_facts_composite(spark, tables_dir).select(
        "year", "id_neighborhood", "rfd", "total_eur_m2"
    )
    return joined_df.withColumn("ratio", numbers.safe_ratio("rfd", "total_eur_m2", 0.0))


def round_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each income-to-price ratio alongside the rounded KPI that is published."""
    rounded_ratio = numbers.round_half_up(col("ratio"), indicators.RATIO_DIGITS)
    return safe_ratio(spark, tables_dir).withColumn("kpi", rounded_ratio)


def select_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the income-to-price indicator with its columns renamed for the dashboard."""
    return dashboard.with_headings(
        Views.of_tables(spark, tables_dir).income_price_ratios
    )


def format_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the yearly income indicator with every column formatted as a string."""
    views = Views.of_tables(spark, tables_dir)
    yearly_income = indicators.income_by_year(
        views.income, views.districts, views.neighborhoods
    )
    return indicators.yearly_income_as_text(yearly_income)


def join_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join mean sale price to mean income, including neighborhoods missing from the dimension."""
    views = Views.of_tables(spark, tables_dir)
    sale_prices = indicators.sale_price_by_neighborhood(views.listings())
    return join_aggregated(
        [sale_prices, indicators.income_by_neighborhood(views.income)],
        ["id_neighborhood"],
    )
