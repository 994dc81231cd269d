"""Readers for raw inputs, from either the original landing files or their Parquet copies."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructField, StructType

from zoneflow import schemas
from zoneflow.operators.reconcile import Level, Lookup
from zoneflow.sources import files
from zoneflow.sources.csv import read_raw_csv
from zoneflow.sources.lines import PRICE_HEADER, build_income_document_schema
from zoneflow.sources.snapshots import read_snapshots


@dataclass(frozen=True)
class PlaceLookups:
    """District and neighborhood lookups for one data source."""

    district: Lookup
    neighborhood: Lookup

    def levels(self, district_column: str, neighborhood_column: str) -> list[Level]:
        """Return the reconciliation levels that resolve the given place name columns to IDs."""
        return [
            Level(district_column, self.district, "id_district"),
            Level(neighborhood_column, self.neighborhood, "id_neighborhood"),
        ]


class RawSource(ABC):
    """Base reader for listings, income documents, recorded prices and lookups, named as in ``schemas.RAW_TABLES``."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a raw table by name."""

    @cached_property
    def rent_lookups(self) -> PlaceLookups:
        """Lookups for the property portal's place names."""
        return self._lookups("rent")

    @cached_property
    def income_lookups(self) -> PlaceLookups:
        """Lookups for the statistics office's place names."""
        return self._lookups("income")

    def _lookups(self, source: str) -> PlaceLookups:
        district_table = f"{source}_lookup_district"
        neighborhood_table = f"{source}_lookup_neighborhood"
        _, *district_name_columns, children_column = schemas.LOOKUPS[
            district_table
        ].names
        _, *neighborhood_name_columns = schemas.LOOKUPS[neighborhood_table].names
        return PlaceLookups(
            Lookup(self.read(district_table), district_name_columns, children_column),
            Lookup(self.read(neighborhood_table), neighborhood_name_columns),
        )


@dataclass(frozen=True)
class RawTables(RawSource):
    """Reader for a directory containing one ``<name>.parquet`` file or subdirectory per raw table."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        path = files.literal(files.join_path(self.folder, f"{name}.parquet"))
        return self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(path)


@dataclass(frozen=True)
class Deliveries:
    """Landing zone paths for each provider's files.

    ``listings`` holds one Parquet directory per snapshot, ``income`` JSON Lines, ``prices`` CSV with a header, and
    ``lookups`` one ``<name>.json`` per lookup.
    """

    listings: str
    income: str
    prices: str
    lookups: str

    @classmethod
    def under(cls, root: str) -> Deliveries:
        """Build paths for the standard layout: one directory per provider under ``root``."""
        return cls(
            *(
                files.join_path(root, name)
                for name in ("listings", "income", "prices", "lookups")
            )
        )


@dataclass(frozen=True)
class RawFiles(RawSource):
    """Reader for landing files that use the providers' original formats and field names."""

    spark: SparkSession
    deliveries: Deliveries

    def read(self, name: str) -> DataFrame:
        if name == "listings":
            return read_snapshots(self.spark, self.deliveries.listings)
        if name == "income_series":
            return self._read_json(
                self.deliveries.income,
                build_income_document_schema(),
                schemas.INCOME_SERIES,
            )
        if name == "price_measures":
            return self._read_prices()
        target_schema = schemas.LOOKUPS[name]
        source_schema = StructType(
            [StructField("_id", schemas.TEXT), *target_schema[1:]]
        )
        return self._read_json(
            files.join_path(self.deliveries.lookups, f"{name}.json"),
            source_schema,
            target_schema,
        )

    def _read_json(
        self, path: str, source_schema: StructType, target_schema: StructType
    ) -> DataFrame:
        """Read JSON Lines and rename fields by position. Fail fast on malformed lines to avoid silent data loss."""
        documents_df = self.spark.read.json(
            files.literal(path), schema=source_schema, mode="FAILFAST"
        )
        return documents_df.select(
            struct("*").cast(target_schema).alias("document")
        ).select("document.*")

    def _read_prices(self) -> DataFrame:
        """Read price files by column name. Columns may be in any order, but all files must share the same header."""
        df = read_raw_csv(self.spark, self.deliveries.prices)
        return df.select(*PRICE_HEADER.split(",")).toDF(*schemas.PRICE_MEASURES.names)
