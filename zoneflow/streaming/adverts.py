"""Streaming price cut detection and sessionization for individual listings.

A late-arriving row can invalidate a price cut or merge two sessions, so each listing's results are stored in a single
row that is replaced whenever the listing reappears. Its size grows with the number of snapshot dates, not input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    get,
    greatest,
    inline,
    map_entries,
    map_from_entries,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from zoneflow.functions.adverts import is_sale
from zoneflow.functions.dates import snapshot_date
from zoneflow.functions.rows import evaluate_once
from zoneflow.incremental.history import get_daily_prices
from zoneflow.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from zoneflow.sources.keyed import KeyedTable
from zoneflow.streaming.feed import AdvertFeed

_PRICE_CUTS_SCHEMA = build_schema(
    property_code=TEXT,
    prices=ArrayType(build_schema(extract_date=DATE, price=DOUBLE)),
    cuts=ArrayType(
        build_schema(
            extract_date=DATE, previous_date=DATE, previous_price=DOUBLE, price=DOUBLE
        )
    ),
)
_LISTING_SESSIONS_SCHEMA = build_schema(
    property_code=TEXT,
    dates=ArrayType(DATE),
    spells=ArrayType(build_schema(first_seen=DATE, last_seen=DATE, date_count=LONG)),
)


class PriceCutDetector:
    """Detects dates on which a sale listing's price fell by at least ``min_cut_percent`` from its previous snapshot."""

    def __init__(
        self, spark: SparkSession, table_path: str, min_cut_percent: float = 5
    ) -> None:
        self._table = KeyedTable(
            spark, table_path, _PRICE_CUTS_SCHEMA, ["property_code"]
        )
        self._percent = min_cut_percent

    def start(self, feed: AdvertFeed) -> StreamingQuery:
        """Start a streaming query that detects price cuts in ``feed``."""
        listings_df = feed.adverts().select(
            "property_code", "snapshot_folder", "operation", "price"
        )
        return feed.start(listings_df, lambda batch_df, _batch_id: self.apply(batch_df))

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw listings into the price history and recompute cuts for the affected listings."""
        grouped_prices = get_daily_prices(
            batch_df.filter(is_sale() & (col("price") > 0))
        ).groupBy("property_code")
        history_df = grouped_prices.agg(
            sort_array(collect_list(struct("extract_date", "price"))).alias("prices")
        )
        updates_df = history_df.select(
            "property_code", self._with_cuts(col("prices")).alias("tracked")
        )
        self._table.merge(
            updates_df.select("property_code", "tracked.*"), self._combine
        )

    def read(self) -> DataFrame:
        """Return one row per price cut."""
        cuts_df = self._table.read().select("property_code", inline("cuts"))
        return cuts_df.withColumn("price_ratio", col("price") / col("previous_price"))

    def _combine(self, stored: Column, incoming: Column) -> Column:
        old_map, new_map = (
            map_from_entries(row["prices"]) for row in (stored, incoming)
        )
        max_prices = map_zip_with(
            old_map,
            new_map,
            lambda _date, old_price, new_price: greatest(old_price, new_price),
        )
        return evaluate_once(
            sort_array(map_entries(max_prices)).cast(
                _PRICE_CUTS_SCHEMA["prices"].dataType
            ),
            self._with_cuts,
        )

    def _with_cuts(self, prices: Column) -> Column:
        def pair_with_previous(current: Column, index: Column) -> Column:
            previous = get(prices, index - 1)
            return struct(
                current["extract_date"],
                previous["extract_date"],
                previous["price"],
                current["price"],
            )

        price_pairs = transform(prices, pair_with_previous).cast(
            _PRICE_CUTS_SCHEMA["cuts"].dataType
        )
        cuts = F.filter(
            price_pairs,
            lambda pair: 100 * pair["price"]
            <= (100 - self._percent) * pair["previous_price"],
        )
        return struct(prices.alias("prices"), cuts.alias("cuts"))


class ListingSessionizer:
    """Groups each listing's snapshot dates into sessions, splitting on gaps longer than ``max_gap_days``."""

    def __init__(
        self, spark: SparkSession, table_path: str, max_gap_days: int = 30
    ) -> None:
        self._table = KeyedTable(
            spark, table_path, _LISTING_SESSIONS_SCHEMA, ["property_code"]
        )
        self._longest_gap_days = max_gap_days

    def start(self, feed: AdvertFeed) -> StreamingQuery:
        """Start a streaming query that sessionizes the listings in ``feed``."""
        listings_df = feed.adverts().select("property_code", "snapshot_folder")
        return feed.start(listings_df, lambda batch_df, _batch_id: self.apply(batch_df))

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw listings into the stored dates and recompute sessions for the affected listings."""
        history_df = batch_df.groupBy("property_code").agg(
            sort_array(collect_set(snapshot_date())).alias("dates")
        )
        updates_df = history_df.select(
            "property_code", self._with_spells(col("dates")).alias("tracked")
        )
        self._table.merge(
            updates_df.select("property_code", "tracked.*"), self._combine
        )

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        sessions_df = self._table.read().select("property_code", inline("spells"))
        days_listed = datediff("last_seen", "first_seen").alias("days_listed")
        return sessions_df.select(
            "property_code", "first_seen", "last_seen", days_listed, "date_count"
        )

    def _combine(self, stored: Column, incoming: Column) -> Column:
        return evaluate_once(
            sort_array(array_union(stored["dates"], incoming["dates"])),
            self._with_spells,
        )

    def _with_spells(self, dates: Column) -> Column:
        def mark_session_start(extract_date: Column, index: Column) -> Column:
            is_same_session = (
                datediff(extract_date, get(dates, index - 1)) <= self._longest_gap_days
            )
            return when(is_same_session, None).otherwise(index)

        def build_sessions(start_indices: Column) -> Column:
            def build_session(start: Column, session_index: Column) -> Column:
                end = coalesce(get(start_indices, session_index + 1), size(dates))
                return struct(dates[start], dates[end - 1], end - start)

            return transform(start_indices, build_session).cast(
                _LISTING_SESSIONS_SCHEMA["spells"].dataType
            )

        sessions = evaluate_once(
            array_compact(transform(dates, mark_session_start)), build_sessions
        )
        return struct(dates.alias("dates"), sessions.alias("spells"))
