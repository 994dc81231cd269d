"""Core table and job queries over a directory of raw tables. Any data they persist is a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.plans import features, formatting, indicators, training
from zoneflow.plans.views import Views
from zoneflow.schemas import FORMATTED_TABLES
from zoneflow.sources import scratch
from zoneflow.sources.jdbc import Database
from zoneflow.sources.raw import RawTables
from zoneflow.sources.zone import Zone


def create_working_zone(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> Zone:
    """Create a zone containing the specified formatted tables."""
    return formatting.write_zone(
        RawTables(spark, tables_dir),
        Zone(spark, scratch.resolve_side_output_path(spark, "zone")),
        table_names,
    )


def format_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add extract dates and place IDs to listings, deduplicate them and write the table."""
    return create_working_zone(spark, tables_dir, "listings").read("listings")


def format_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add place IDs to income documents, explode their yearly arrays and write the table."""
    return create_working_zone(spark, tables_dir, "income").read("income")


def format_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add place IDs to recorded prices, pivot the six measures into columns and write the table."""
    return create_working_zone(spark, tables_dir, "price").read("price")


def dim_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the district dimension."""
    return create_working_zone(spark, tables_dir, "district").read("district")


def dim_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the neighborhood dimension."""
    return create_working_zone(spark, tables_dir, "neighborhood").read("neighborhood")


def kpi_income_price_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the ratio of income index to recorded price per square metre by neighborhood and year."""
    return Views.of_tables(spark, tables_dir).income_price_ratios


def kpi_income_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean income index per year and place."""
    views = Views.of_tables(spark, tables_dir)
    return indicators.income_by_year(views.income, views.districts, views.neighborhoods)


def kpi_flat_sale_price_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean asking price of flats for sale per month and place."""
    return Views.of_tables(spark, tables_dir).monthly_flat_prices


def kpi_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly flat prices with every column formatted as a string."""
    return indicators.monthly_prices_as_text(
        Views.of_tables(spark, tables_dir).monthly_flat_prices
    )


def kpi_sale_price_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean asking sale price per neighborhood."""
    return indicators.sale_price_by_neighborhood(
        Views.of_tables(spark, tables_dir).listings()
    )


def kpi_income_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean income index per neighborhood."""
    return indicators.income_by_neighborhood(Views.of_tables(spark, tables_dir).income)


def model_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the feature job's input tables, run the job and return the exported rows with their IDs."""
    zone = create_working_zone(spark, tables_dir, "listings", "income", "neighborhood")
    return features.run_feature_export(
        spark, zone.root, scratch.resolve_side_output_path(spark, "features")
    )


def model_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the features, train on the export and return the predictions with test metrics."""
    feature_dir = scratch.resolve_side_output_path(spark, "features")
    features.export_features(Views.of_tables(spark, tables_dir).features, feature_dir)
    return training.run_training(
        spark, feature_dir, scratch.resolve_side_output_path(spark, "models")
    )
