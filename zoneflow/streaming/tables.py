"""Streaming jobs that incrementally update the formatted listings and monthly indicators as files arrive."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from zoneflow.incremental.listings import append_batch
from zoneflow.incremental.monthly import MonthlyIndicator
from zoneflow.sources.raw import PlaceLookups
from zoneflow.streaming.feed import AdvertFeed


def start_formatting_stream(
    feed: AdvertFeed, rent_lookups: PlaceLookups, table_path: str
) -> StreamingQuery:
    """Start a stream that appends each distinct formatted row to the ``listings`` table exactly once."""
    return feed.start(
        feed.adverts(),
        lambda batch_df, _batch_id: append_batch(batch_df, rent_lookups, table_path),
    )


def start_indicator_stream(
    feed: AdvertFeed, indicator: MonthlyIndicator
) -> StreamingQuery:
    """Start a stream that refreshes ``indicator`` for the months affected by each batch."""
    return feed.start(
        feed.adverts(), lambda batch_df, _batch_id: indicator.refresh(batch_df)
    )
