"""Price history and change detection across listing snapshots.

Rows are first aggregated to one per listing and date. Window partition sizes are therefore bounded by the number of
snapshot dates, regardless of how many rows a listing has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from zoneflow.functions.dates import snapshot_date
from zoneflow.operators.joins import join_lookup


def get_daily_prices(raw_df: DataFrame) -> DataFrame:
    """Return the maximum ``price`` per listing and date, or null if all of its prices on that date are null."""
    return raw_df.groupBy("property_code", snapshot_date()).agg(
        F.max("price").alias("price")
    )


def price_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per listing. A price change starts a new version; a date gap does not."""
    listing_window = Window.partitionBy("property_code").orderBy("extract_date")
    daily_df = get_daily_prices(raw_df.dropna(subset=["price"])).select(
        "*",
        lag("price").over(listing_window).alias("previous_price"),
        row_number().over(listing_window).alias("date_no"),
        count("*").over(Window.partitionBy("property_code")).alias("all_dates"),
    )
    next_version_start = coalesce(
        lead("date_no").over(listing_window), col("all_dates") + 1
    )
    return daily_df.filter(~col("price").eqNullSafe(col("previous_price"))).select(
        "property_code",
        row_number().over(listing_window).alias("version_no"),
        "price",
        col("extract_date").alias("valid_from"),
        lead("extract_date").over(listing_window).alias("valid_to"),
        (next_version_start - col("date_no")).alias("date_count"),
    )


def _build_snapshot_calendar(raw_df: DataFrame) -> DataFrame:
    """Return each distinct ``extract_date`` with its previous and next snapshot dates."""
    dates_df = raw_df.agg(sort_array(collect_set(snapshot_date())).alias("dates"))
    return dates_df.select(
        "dates", posexplode("dates").alias("position", "extract_date")
    ).select(
        "extract_date",
        get("dates", col("position") - 1).alias("date_before"),
        get("dates", col("position") + 1).alias("date_after"),
    )


def diff_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the listings ``added``, ``removed`` or ``repriced`` between each snapshot and the previous one."""
    listing_window = Window.partitionBy("property_code").orderBy("extract_date")
    daily_df = get_daily_prices(raw_df).select(
        "*",
        lag("price").over(listing_window).alias("previous_price"),
        lag("extract_date").over(listing_window).alias("seen_before"),
        lead("extract_date").over(listing_window).alias("seen_after"),
    )
    extract_date = col("extract_date")
    previous_date = col("date_before")
    next_date = col("date_after")
    price = col("price")
    previous_price = col("previous_price")

    def build_change(
        change_type: str,
        to_date: Column,
        from_date: Column,
        old_price: Column | None,
        new_price: Column | None,
    ) -> Column:
        fields = {
            "extract_date": to_date,
            "previous_date": from_date,
            "change_type": change_type,
            "old_price": old_price,
            "new_price": new_price,
        }
        return struct(*[lit(value).alias(name) for name, value in fields.items()])

    added_or_repriced = when(
        ~previous_date.eqNullSafe(col("seen_before")),
        build_change("added", extract_date, previous_date, None, price),
    ).when(
        previous_date.isNotNull() & ~price.eqNullSafe(previous_price),
        build_change("repriced", extract_date, previous_date, previous_price, price),
    )
    removed = when(
        ~next_date.eqNullSafe(col("seen_after")),
        build_change("removed", next_date, extract_date, price, None),
    )
    changes_df = join_lookup(
        daily_df, _build_snapshot_calendar(raw_df), ["extract_date"]
    ).select("property_code", inline(array(added_or_repriced, removed)))
    return changes_df.dropna(subset=["change_type"]).select(
        "extract_date",
        "property_code",
        "previous_date",
        "change_type",
        "old_price",
        "new_price",
    )
