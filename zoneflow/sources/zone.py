"""The formatted zone: five Parquet tables under one root, addressed by logical name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.parts import PARTITION_COLUMN
from zoneflow.operators.tables import conform
from zoneflow.schemas import FORMATTED_TABLES
from zoneflow.sources import files
from zoneflow.sources.parquet import (
    COMPRESSION_CODEC,
    rebalance_by,
    read_table,
    replace_table,
)

DATE_PARTITION_COLUMNS = ("extract_date",)


@dataclass(frozen=True)
class Zone:
    """Reads and writes the ``listings``, ``income``, ``price``, ``district`` and ``neighborhood`` tables.

    If ``listings_by_date`` is set, listings are partitioned by extract date on write. Appends and repairs require
    this layout. Reads support both partitioned and unpartitioned tables.
    """

    spark: SparkSession
    root: str
    listings_by_date: bool = False

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        if name not in FORMATTED_TABLES:
            raise KeyError(
                f"Unknown table {name!r}; the zone holds {', '.join(FORMATTED_TABLES)}"
            )
        return files.join_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise an error if it is missing or partially written."""
        files.require_committed(self.spark, self.path(name))
        return read_table(self.spark, self.path(name), FORMATTED_TABLES[name])

    def replace(self, name: str, table: DataFrame) -> None:
        """Overwrite a table. Listings that are already partitioned are not shuffled again."""
        path = self.path(name)
        conformed_df = conform(table, FORMATTED_TABLES[name])
        if name != "listings":
            replace_table(conformed_df, path)
        elif self.listings_by_date:
            partitioned_df = (
                conformed_df
                if PARTITION_COLUMN in table.columns
                else rebalance_by(conformed_df, DATE_PARTITION_COLUMNS)
            )
            replace_table(
                partitioned_df, path, DATE_PARTITION_COLUMNS, COMPRESSION_CODEC
            )
        else:
            replace_table(conformed_df, path, codec=COMPRESSION_CODEC)
