"""Data quality checks for the listings feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from zoneflow.concurrency import run_concurrently
from zoneflow.functions.adverts import is_flat_sale
from zoneflow.functions.dates import year_and_month
from zoneflow.functions.geo import has_valid_coordinates
from zoneflow.functions.text import is_blank
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.tables import select_with_fingerprint
from zoneflow.plans.formatting import (
    LISTING_PLACE_COLUMNS,
    REPORT_COLUMNS,
    with_extract_date,
)
from zoneflow.schemas import SOURCE_LISTINGS
from zoneflow.sources.parquet import replace_and_read
from zoneflow.sources.raw import PlaceLookups


def _validation_rules() -> dict[str, Column]:
    """Return the listing validation predicates, keyed by rule name. A rule that evaluates to null fails."""
    return {
        "price": col("price") > 0,
        "size": col("size") > 0,
        "operation": col("operation").isin("sale", "rent"),
        "place": ~is_blank("district") & ~is_blank("neighborhood"),
        "location": has_valid_coordinates(),
    }


def validate(
    raw_listings: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid listings and quarantine invalid ones in full with their failure ``reasons``. Return both tables."""
    failures = [
        when(rule, None).otherwise(name) for name, rule in _validation_rules().items()
    ]
    checked_df = raw_listings.withColumn("reasons", concat_ws(",", *failures))
    is_valid = col("reasons") == ""
    clean_df, quarantine_df = run_concurrently(
        raw_listings.sparkSession,
        [
            partial(
                replace_and_read,
                checked_df.filter(is_valid).drop("reasons"),
                clean_path,
            ),
            partial(replace_and_read, checked_df.filter(~is_valid), quarantine_path),
        ],
    )
    return clean_df, quarantine_df


def _count_copies(raw_listings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return ``columns`` for each distinct listing row per extract date, with its occurrence count as ``copies``."""
    projected_df = select_with_fingerprint(with_extract_date(raw_listings), columns)
    return projected_df.groupBy(*projected_df.columns).agg(count("*").alias("copies"))


def duplicate_audit(raw_listings: DataFrame) -> DataFrame:
    """Count raw rows, distinct rows, listings, and listings with conflicting rows or prices per extract date."""
    distinct_df = _count_copies(
        raw_listings, ("extract_date", "property_code", "price")
    )
    listing_stats = distinct_df.groupBy("extract_date", "property_code").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        (F.min("price") < F.max("price")).alias("prices_differ"),
    )
    return listing_stats.groupBy("extract_date").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("variants").alias("distinct_rows"),
        count("*").alias("adverts"),
        count_if(col("variants") > 1).alias("conflicting_adverts"),
        count_if("prices_differ").alias("price_conflicts"),
    )


def column_profile(raw_listings: DataFrame) -> DataFrame:
    """Count nulls per extract date and column, setting ``drift`` when a column becomes or stops being all null."""
    non_null_counts = expr(
        "map("
        + ", ".join(f"'{name}', count({name})" for name in SOURCE_LISTINGS.names)
        + ")"
    )
    date_stats = (
        with_extract_date(raw_listings)
        .groupBy("extract_date")
        .agg(count("*").alias("row_count"), non_null_counts.alias("filled_counts"))
    )
    column_stats = date_stats.select(
        "extract_date",
        "row_count",
        explode("filled_counts").alias("column_name", "filled"),
    )
    is_absent = col("filled") == 0
    was_absent = lag(is_absent).over(
        Window.partitionBy("column_name").orderBy("extract_date")
    )
    return column_stats.select(
        "extract_date",
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        is_absent.alias("is_absent"),
        when(is_absent & ~was_absent, "vanished")
        .when(~is_absent & was_absent, "appeared")
        .alias("drift"),
    )


def _with_id_count(
    df: DataFrame, name_column: str, aliases: DataFrame, count_column: str
) -> DataFrame:
    id_counts = aliases.groupBy("spelling").count().toDF(name_column, count_column)
    return join_lookup(df, id_counts, [name_column], "left").fillna({count_column: 0})


def flat_price_funnel(
    raw_listings: DataFrame, rent_lookups: PlaceLookups, neighborhoods: DataFrame
) -> DataFrame:
    """Compute monthly row counts after each step from the raw feed to the flat price indicator.

    Alias joins fan out each row by the number of IDs matching its place names. Rows are therefore counted once per
    name pair, and later steps are derived by multiplying by the ID counts. The feed is scanned once.
    """
    distinct_df = _count_copies(raw_listings, REPORT_COLUMNS)
    pair_counts = distinct_df.groupBy(*year_and_month(), *LISTING_PLACE_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        count_if(is_flat_sale()).alias("flat_sales"),
        count_if(is_flat_sale() & col("price").isNotNull()).alias("priced"),
    )
    dimension_aliases = rent_lookups.neighborhood.aliases.join(
        neighborhoods.select(col("id_neighborhood").alias("place_id")),
        "place_id",
        "left_semi",
    )
    pair_counts = _with_id_count(
        pair_counts, "district", rent_lookups.district.aliases, "district_ids"
    )
    pair_counts = _with_id_count(
        pair_counts,
        "neighborhood",
        rent_lookups.neighborhood.aliases,
        "neighborhood_ids",
    )
    pair_counts = _with_id_count(
        pair_counts, "neighborhood", dimension_aliases, "named_ids"
    )

    left_join_fanout = greatest("district_ids", lit(1)) * greatest(
        "neighborhood_ids", lit(1)
    )
    inner_join_fanout = col("district_ids") * col("neighborhood_ids")
    dimension_fanout = col("district_ids") * col("named_ids")
    return pair_counts.groupBy("year", "month").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("variants").alias("distinct_rows"),
        F.sum(col("variants") * left_join_fanout).alias("formatted_rows"),
        F.sum(col("flat_sales") * left_join_fanout).alias("flat_sale_rows"),
        F.sum(col("flat_sales") * inner_join_fanout).alias("matched_rows"),
        F.sum(col("flat_sales") * dimension_fanout).alias("named_rows"),
        F.sum(col("priced") * dimension_fanout).alias("priced_rows"),
    )
