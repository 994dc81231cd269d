"""Streaming source for the listing feed.

Listings can arrive months late and must not be dropped, so no job sets a watermark. Unbounded state, such as
deduplication state, is therefore kept in the output tables instead of Spark's state store. Every job processes batches
idempotently, which gives exactly-once results when Spark replays a batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, convert_timezone, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from zoneflow.schemas import RAW_LISTINGS
from zoneflow.sources.snapshots import extract_source_folder

# By default Spark skips files over a week older than the newest one, which could drop late files moved into place.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class AdvertFeed:
    """A single job's streaming source of raw listings, read recursively from Parquet files in ``landing_folder``.

    Each job needs its own ``checkpoint_folder`` on shared storage. With a trigger ``interval`` such as ``"10 minutes"``
    the job runs until it is stopped; without one it processes all available files and terminates.
    """

    spark: SparkSession
    landing_folder: str
    checkpoint_folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def adverts(self) -> DataFrame:
        """Return the raw listings as a streaming DataFrame.

        Files must use the declared column names and types. If missing, ``snapshot_folder`` defaults to the file's
        top-level folder under the landing folder, and ``landed_at`` to its modification time in UTC.
        """
        reader = self.spark.readStream.schema(RAW_LISTINGS).options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        modified_at = convert_timezone(
            None, lit("UTC"), "_metadata.file_modification_time"
        )
        missing_key_error = raise_error(
            concat(lit("No property_code in a row of "), "_metadata.file_path")
        )
        return reader.parquet(self.landing_folder).withColumns(
            {
                "property_code": coalesce("property_code", missing_key_error),
                "snapshot_folder": coalesce(
                    "snapshot_folder",
                    extract_source_folder(self.spark, self.landing_folder),
                ),
                "landed_at": coalesce("landed_at", modified_at),
            }
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a stream derived from :meth:`adverts`, calling ``process_batch`` with each micro-batch and its ID.

        Spark cannot prune columns from inside ``process_batch``, so ``stream_df`` should select only those required.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self.checkpoint_folder)
