"""Build the formatted zone from raw sources: three fact tables with canonical place ids, and two place dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructField, StructType

from zoneflow import schemas
from zoneflow.concurrency import run_concurrently
from zoneflow.functions.dates import snapshot_date
from zoneflow.functions.numbers import parse_number
from zoneflow.operators.folding import ColumnPacker
from zoneflow.operators.joins import join_lookup, deduplicate
from zoneflow.operators.parts import PARTITION_COLUMN, PartitionPlan
from zoneflow.operators.reconcile import reconcile, resolve_ids
from zoneflow.operators.tables import (
    first_by_priority,
    select_with_fingerprint,
    pivot_labels,
    structs_to_json,
    unfold,
    union_all,
)
from zoneflow.sources.raw import Deliveries, PlaceLookups, RawFiles, RawSource
from zoneflow.sources.zone import Zone

# District and neighborhood name columns in each source.
LISTING_PLACE_COLUMNS = ("district", "neighborhood")
INCOME_PLACE_COLUMNS = ("district_name", "neigh_name")
PRICE_PLACE_COLUMNS = ("nom_districte", "nom_barri")

# Nearly unique key: almost every listing has a single row per date.
ADVERT_DATE_KEY = ("property_code", "extract_date")

# Source-specific codes from the statistics office, replaced by canonical ids.
INCOME_CODE_COLUMNS = ("record_id", "district_id")

# Listing columns used by nearly every report.
REPORT_COLUMNS = (
    "property_code",
    "extract_date",
    "operation",
    "property_type",
    "price",
    "size",
    *LISTING_PLACE_COLUMNS,
)


def with_extract_date(raw_listings: DataFrame) -> DataFrame:
    """Replace ingestion metadata with ``extract_date`` so that redelivered rows become exact duplicates."""
    return raw_listings.withColumn("extract_date", snapshot_date()).drop(
        "snapshot_folder", "landed_at"
    )


def plan_date_partitions(*dated_tables: DataFrame) -> PartitionPlan:
    """Plan listing partitions by extract date, sized for the combined row count of the given tables."""
    dates = union_all([table.select("extract_date") for table in dated_tables])
    return PartitionPlan.of(dates, "extract_date", REPORT_COLUMNS)


def format_listings(
    raw_listings: DataFrame,
    rent_lookups: PlaceLookups,
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Build the deduplicated ``listings`` table, with extract dates, place ids and nested values serialized to JSON.

    Deduplication includes the date, so a listing is counted once per snapshot it appears in. If ``partition_plan`` is
    given, the result is partitioned accordingly and has ``PARTITION_COLUMN`` as its last column.
    """
    listings = with_extract_date(raw_listings)
    levels = rent_lookups.levels(*LISTING_PLACE_COLUMNS)
    if partition_plan is not None:
        output_schema = StructType(
            [*schemas.LISTINGS, StructField(PARTITION_COLUMN, schemas.INT)]
        )
        return reconcile(
            listings,
            levels,
            output_schema,
            distinct_by=ADVERT_DATE_KEY,
            parts=partition_plan,
        )
    packer = ColumnPacker.of(listings, keep=REPORT_COLUMNS)
    return reconcile(
        packer.fold(listings),
        levels,
        schemas.LISTINGS,
        distinct_by=ADVERT_DATE_KEY,
        reshape=packer.restore,
    )


def format_listing_columns(
    raw_listings: DataFrame,
    rent_lookups: PlaceLookups,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of :func:`format_listings` with only the report columns, ids, ``extra_columns`` and ``row_print``.

    Reports that run directly on raw data use this to avoid shuffling unused columns.
    """
    projected = select_with_fingerprint(
        with_extract_date(raw_listings), [*REPORT_COLUMNS, *extra_columns]
    )
    return structs_to_json(
        resolve_ids(
            projected,
            rent_lookups.levels(*LISTING_PLACE_COLUMNS),
            distinct_by=ADVERT_DATE_KEY,
        )
    )


def format_income(
    income_series: DataFrame,
    income_lookups: PlaceLookups,
    *,
    keep_repeats: bool = False,
) -> DataFrame:
    """Build the ``income`` table, with one row per distinct combination of place, year and measures.

    Ids are resolved once per document, before its array of yearly entries is exploded. ``keep_repeats`` skips
    deduplication, so a document delivered twice counts twice in every mean.
    """
    income = reconcile(
        income_series,
        income_lookups.levels(*INCOME_PLACE_COLUMNS),
        schemas.INCOME,
        drop=INCOME_CODE_COLUMNS,
        reshape=partial(unfold, list_column="info"),
    )
    return income if keep_repeats else deduplicate(income, income.columns)


def pivot_measures(price_measures: DataFrame) -> DataFrame:
    """Pivot the six measures into numeric columns, with one row per year, raw district name and raw neighborhood name."""
    keys = ["any_year", *PRICE_PLACE_COLUMNS]
    amount = parse_number(col("valor"))
    return pivot_labels(
        price_measures, keys, "preu_mitja_habitatge", amount, schemas.MEASURE_LABELS
    )


def format_prices(price_measures: DataFrame, income_lookups: PlaceLookups) -> DataFrame:
    """Build the ``price`` table. Ids depend only on the names, so pivoting first leaves fewer rows to join."""
    return reconcile(
        pivot_measures(price_measures),
        income_lookups.levels(*PRICE_PLACE_COLUMNS),
        schemas.PRICE,
    )


def district_dimension(
    rent_lookups: PlaceLookups, income_lookups: PlaceLookups
) -> DataFrame:
    """Build the ``district`` dimension with one name per id, preferring the listing portal's name."""
    names = first_by_priority(
        [rent_lookups.district.names, income_lookups.district.names], "place_id", "name"
    )
    return names.toDF(*schemas.DISTRICT.names)


def district_links(
    rent_lookups: PlaceLookups, income_lookups: PlaceLookups
) -> DataFrame:
    """Return the distinct ``id_neighborhood`` and ``id_district`` pairs found in either district lookup."""
    return (
        union_all([rent_lookups.district.links, income_lookups.district.links])
        .distinct()
        .toDF("id_neighborhood", "id_district")
    )


def neighborhood_dimension(
    rent_lookups: PlaceLookups, income_lookups: PlaceLookups
) -> DataFrame:
    """Build the ``neighborhood`` dimension with one row per id and parent district, preferring the portal's name."""
    names = first_by_priority(
        [rent_lookups.neighborhood.names, income_lookups.neighborhood.names],
        "place_id",
        "name",
    )
    joined = join_lookup(
        district_links(rent_lookups, income_lookups),
        names.toDF("id_neighborhood", "name"),
        ["id_neighborhood"],
    )
    return joined.select(*schemas.NEIGHBORHOOD.names)


def format_table(
    raw: RawSource, table_name: str, *, listings_by_date: bool = False
) -> DataFrame:
    """Build a formatted table by logical name. ``listings_by_date`` repartitions listings for a date-partitioned write."""
    match table_name:
        case "listings":
            raw_listings = raw.read("listings")
            partition_plan = (
                plan_date_partitions(with_extract_date(raw_listings))
                if listings_by_date
                else None
            )
            return format_listings(raw_listings, raw.rent_lookups, partition_plan)
        case "income":
            return format_income(raw.read("income_series"), raw.income_lookups)
        case "price":
            return format_prices(raw.read("price_measures"), raw.income_lookups)
        case "district":
            return district_dimension(raw.rent_lookups, raw.income_lookups)
        case "neighborhood":
            return neighborhood_dimension(raw.rent_lookups, raw.income_lookups)
    raise KeyError(f"Unknown formatted table {table_name!r}")


def write_zone(
    raw: RawSource,
    zone: Zone,
    table_names: Sequence[str] = tuple(schemas.FORMATTED_TABLES),
) -> Zone:
    """Overwrite the given zone tables. All sources are opened first, so a missing or undated one fails before any write."""
    tables = {
        name: format_table(raw, name, listings_by_date=zone.listings_by_date)
        for name in table_names
    }
    run_concurrently(
        zone.spark,
        [partial(zone.replace, name, table) for name, table in tables.items()],
    )
    return zone


def summarize_zone(zone: Zone) -> DataFrame:
    """Return each stored table's row count and its counts of null district and neighborhood ids."""

    def summarize_table(name: str) -> DataFrame:
        table = zone.read(name)
        null_district_count, null_neighborhood_count = (
            count_if(isnull(key) if key in table.columns else lit(False))
            for key in schemas.PLACE_IDS
        )
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            null_district_count.alias("no_district"),
            null_neighborhood_count.alias("no_neighborhood"),
        )

    return union_all([summarize_table(name) for name in schemas.FORMATTED_TABLES])


def run_formatting(
    spark: SparkSession,
    landing_paths: Deliveries,
    zone_root: str,
    *,
    listings_by_date: bool = False,
) -> DataFrame:
    """Run a full refresh of the formatted zone from the landing files and return its summary."""
    return summarize_zone(
        write_zone(
            RawFiles(spark, landing_paths), Zone(spark, zone_root, listings_by_date)
        )
    )
