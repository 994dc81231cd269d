"""Feature job that builds one training row per neighborhood and exports it as CSV for the training job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.joins import join_aggregated
from zoneflow.plans import indicators
from zoneflow.plans.dashboard import with_headings
from zoneflow.schemas import DOUBLE, TEXT, build_schema
from zoneflow.sources import files
from zoneflow.sources.csv import read_csv_and_cast, replace_csv
from zoneflow.sources.scratch import materialize
from zoneflow.sources.zone import Zone

FEATURE_EXPORT_SCHEMA = build_schema(Neighborhood=TEXT, Price=DOUBLE, RFD=DOUBLE)


def join_means(
    sale_prices: DataFrame, incomes: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Join mean sale price and mean income by neighborhood, keeping only named neighborhoods that have both."""
    names = indicators.neighborhood_names(neighborhoods)
    joined = join_aggregated([sale_prices, incomes, names], ["id_neighborhood"])
    return joined.select("id_neighborhood", "neighborhood", "price", "rfd")


def build_feature_table(
    listings: DataFrame, income: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute mean sale price and mean income per neighborhood, aggregating both sources before the join."""
    sale_prices = indicators.sale_price_by_neighborhood(listings)
    return join_means(
        sale_prices, indicators.income_by_neighborhood(income), neighborhoods
    )


def export_features(features: DataFrame, export_dir: str) -> None:
    """Overwrite the CSV feature export, omitting the id column."""
    replace_csv(with_headings(features), export_dir)


def read_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a committed feature export as ``neighborhood``, ``price`` and ``rfd`` columns."""
    files.require_committed(spark, export_dir)
    return read_csv_and_cast(spark, export_dir, FEATURE_EXPORT_SCHEMA).toDF(
        "neighborhood", "price", "rfd"
    )


def run_feature_export(
    spark: SparkSession, zone_root: str, export_dir: str
) -> DataFrame:
    """Build the feature table from the formatted zone, export it and return it with its ids."""
    zone = Zone(spark, zone_root)
    features = build_feature_table(
        zone.read("listings"), zone.read("income"), zone.read("neighborhood")
    )
    materialized = materialize(features, "features")
    export_features(materialized, export_dir)
    return materialized
