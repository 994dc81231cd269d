"""Compute and upsert the latest state of each listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from zoneflow.operators.reconcile import resolve_ids
from zoneflow.plans.formatting import LISTING_PLACE_COLUMNS, with_extract_date
from zoneflow.schemas import DATE, LISTINGS, PLACE_IDS, TEXT, build_schema
from zoneflow.sources.keyed import KeyedTable
from zoneflow.sources.raw import PlaceLookups

# Ties on a listing's latest date are broken by the max over these columns, so results do not depend on arrival order.
STATE_COLUMNS = (
    "price",
    "size",
    "rooms",
    "operation",
    "property_type",
    *PLACE_IDS,
    "latitude",
    "longitude",
)

CURRENT_LISTINGS_SCHEMA = build_schema(
    property_code=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    **{name: LISTINGS[name].dataType for name in STATE_COLUMNS},
)


def get_latest_state(
    listings_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each formatted listing's first and last seen dates and latest state, including ``extra_columns``."""
    state = struct(
        col("extract_date").alias("last_seen"), *STATE_COLUMNS, *extra_columns
    )
    latest_df = listings_df.groupBy("property_code").agg(
        F.min("extract_date").alias("first_seen"), F.max(state).alias("state")
    )
    return latest_df.select("property_code", "first_seen", "state.*")


def get_latest_state_from_raw(
    raw_df: DataFrame, rent_lookups: PlaceLookups, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest state of each listing directly from raw rows.

    Duplicates cannot affect a min or max, so deduplication is skipped and unused columns are never read.
    """
    return get_latest_state(
        resolve_ids(
            with_extract_date(raw_df), rent_lookups.levels(*LISTING_PLACE_COLUMNS)
        ),
        extra_columns,
    )


def current_listings_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the keyed table that stores the latest state of each listing."""
    return KeyedTable(spark, table_path, CURRENT_LISTINGS_SCHEMA, ["property_code"])


def _merge_states(stored: Column, incoming: Column) -> Column:
    is_newer = incoming.dropFields("first_seen") > stored.dropFields("first_seen")
    first_seen = least(stored["first_seen"], incoming["first_seen"])
    return (
        when(is_newer, incoming).otherwise(stored).withField("first_seen", first_seen)
    )


def upsert_listings(
    table: KeyedTable, batch_df: DataFrame, rent_lookups: PlaceLookups
) -> None:
    """Upsert a batch of raw listings. Late rows can move ``first_seen`` earlier but never overwrite a newer state."""
    table.merge(get_latest_state_from_raw(batch_df, rent_lookups), _merge_states)
