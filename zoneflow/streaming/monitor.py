"""Health monitoring for the listing feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from zoneflow.functions.dates import snapshot_date
from zoneflow.operators.reconcile import Lookup
from zoneflow.schemas import DATE, INT, LONG, build_schema
from zoneflow.sources.keyed import KeyedTable
from zoneflow.streaming.feed import AdvertFeed

_WINDOW_METRICS_SCHEMA = build_schema(
    window_start=DATE,
    row_count=LONG,
    late_rows=LONG,
    max_delay_days=INT,
    unmatched_rows=LONG,
    last_batch=LONG,
)


class ArrivalMonitor:
    """Tracks volume, lateness and unmatched neighborhoods over sliding arrival-time windows starting each midnight UTC.

    A streaming aggregation would have to join every row to the lookup first, causing data skew on common names.
    Instead, each batch is pre-aggregated by date and name, joined, and merged into the stored windows. Each window
    records the ID of its last batch so that replays are not double-counted. The table must therefore be used with
    only one checkpoint folder.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, window_days: int = 7
    ) -> None:
        self._table = KeyedTable(
            spark, table_path, _WINDOW_METRICS_SCHEMA, ["window_start"]
        )
        self._window_days = window_days

    def start(self, feed: AdvertFeed, neighborhood_lookup: Lookup) -> StreamingQuery:
        """Start a streaming query that collects arrival metrics for ``feed``."""
        listings_df = feed.adverts().select(
            "landed_at", "snapshot_folder", "neighborhood"
        )
        return feed.start(
            listings_df, partial(self.apply, neighborhood_lookup=neighborhood_lookup)
        )

    def apply(
        self, batch: DataFrame, batch_id: int, neighborhood_lookup: Lookup
    ) -> None:
        """Update the window metrics from a batch of raw listings. Batch IDs must increase, as Spark's do."""
        arrivals_df = batch.groupBy(
            to_date("landed_at").alias("landed_on"), snapshot_date(), "neighborhood"
        ).count()
        aliases_df = neighborhood_lookup.aliases.select("spelling").distinct()
        joined_df = arrivals_df.join(
            aliases_df, col("neighborhood") == col("spelling"), "left"
        )
        days_back = explode(sequence(lit(0), lit(self._window_days - 1)))
        delay_days = datediff("landed_on", "extract_date")

        def count_rows_where(condition: Column) -> Column:
            return F.sum(when(condition, col("count")).otherwise(0))

        window_start = date_sub("landed_on", "days_back").alias("window_start")
        metrics_df = (
            joined_df.withColumn("days_back", days_back)
            .groupBy(window_start)
            .agg(
                F.sum("count").alias("row_count"),
                count_rows_where(delay_days > 0).alias("late_rows"),
                F.max(delay_days).alias("max_delay_days"),
                count_rows_where(isnull("spelling")).alias("unmatched_rows"),
                lit(batch_id).cast("long").alias("last_batch"),
            )
        )
        self._table.merge(metrics_df, _accumulate_if_new_batch)

    def read(self) -> DataFrame:
        """Return one row of metrics per non-empty window."""
        return self._table.read().drop("last_batch")


def _accumulate_if_new_batch(stored: Column, batch: Column) -> Column:
    merged = batch.withField(
        "max_delay_days", greatest(stored["max_delay_days"], batch["max_delay_days"])
    )
    for metric in ("row_count", "late_rows", "unmatched_rows"):
        merged = merged.withField(metric, stored[metric] + batch[metric])
    return when(batch["last_batch"] > stored["last_batch"], merged).otherwise(stored)
