"""Reporting views over the formatted tables and commonly used derived tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zoneflow.incremental.current import get_latest_state, get_latest_state_from_raw
from zoneflow.plans import formatting, indicators
from zoneflow.plans.features import build_feature_table
from zoneflow.sources.raw import RawSource, RawTables
from zoneflow.sources.zone import Zone

ZONE_CONFIG_KEY = "spark.zoneflow.zone"


@dataclass(frozen=True)
class Views:
    """Reads the formatted tables from ``zone`` if one is given, and otherwise derives them from the raw data.

    Deriving suits a single report: it builds one query plan, so filters are pushed down to the raw scan. A persisted
    zone suits multiple reports because it avoids repeating name matching and deduplication for each one.
    """

    raw: RawSource
    zone: Zone | None = None

    @classmethod
    def of_tables(cls, spark: SparkSession, tables_dir: str) -> Views:
        """Create views over a directory of raw tables, using the zone at ``spark.zoneflow.zone`` if configured."""
        zone_root = spark.conf.get(ZONE_CONFIG_KEY, None)
        return cls(
            RawTables(spark, tables_dir), Zone(spark, zone_root) if zone_root else None
        )

    def listings(self, *extra_columns: str) -> DataFrame:
        """Return formatted listings with at least the standard report columns and ``extra_columns``."""
        if self.zone:
            return self.zone.read("listings")
        return formatting.format_listing_columns(
            self.raw.read("listings"), self.raw.rent_lookups, extra_columns
        )

    def current_adverts(self, *extra_columns: str) -> DataFrame:
        """Return the latest state of each listing, including any ``extra_columns``."""
        if self.zone:
            return get_latest_state(self.zone.read("listings"), extra_columns)
        return get_latest_state_from_raw(
            self.raw.read("listings"), self.raw.rent_lookups, extra_columns
        )

    @cached_property
    def income(self) -> DataFrame:
        """The formatted ``income`` table."""
        return self._formatted("income")

    @cached_property
    def prices(self) -> DataFrame:
        """The formatted ``price`` table."""
        return self._formatted("price")

    @cached_property
    def districts(self) -> DataFrame:
        """The ``district`` dimension."""
        return self._formatted("district")

    @cached_property
    def neighborhoods(self) -> DataFrame:
        """The ``neighborhood`` dimension."""
        return self._formatted("neighborhood")

    @cached_property
    def monthly_flat_prices(self) -> DataFrame:
        """The mean asking price of flats for sale per month and place."""
        return indicators.flat_sale_price_by_month(
            self.listings(), self.districts, self.neighborhoods
        )

    @cached_property
    def income_price_ratios(self) -> DataFrame:
        """The income index, recorded prices and income-to-price ratio by neighborhood and year."""
        return indicators.income_price_ratio(
            self.income, self.prices, self.districts, self.neighborhoods
        )

    @cached_property
    def features(self) -> DataFrame:
        """Mean sale price and mean income per neighborhood."""
        return build_feature_table(self.listings(), self.income, self.neighborhoods)

    def _formatted(self, table_name: str) -> DataFrame:
        return (
            self.zone.read(table_name)
            if self.zone
            else formatting.format_table(self.raw, table_name)
        )
