"""Parsing and export jobs over a directory of raw tables. Quarantined lines and exports are written as side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.plans.views import Views
from zoneflow.schemas import PRICE_MEASURES
from zoneflow.sources import lines, scratch
from zoneflow.sources.csv import read_csv_and_cast, replace_csv
from zoneflow.sources.raw import RawTables


def scan_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the income releases into yearly entries and quarantine malformed lines."""
    documents_df = lines.parse_income_documents(
        RawTables(spark, tables_dir).read("income_lines")
    )
    lines.quarantine_invalid(
        documents_df, scratch.resolve_side_output_path(spark, "invalid_income_lines")
    )
    document_fields = ["record_id", "neigh_name", "district_id", "district_name"]
    entries_df = lines.explode_income_entries(documents_df)
    return entries_df.select(
        "line_id", "entry_no", "is_valid", *document_fields, "year", "pop", "rfd"
    )


def scan_csv_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the price releases into seven string columns and quarantine malformed lines."""
    parsed_df = lines.parse_price_rows(RawTables(spark, tables_dir).read("price_lines"))
    lines.quarantine_invalid(
        parsed_df, scratch.resolve_side_output_path(spark, "invalid_price_lines")
    )
    return parsed_df.select("line_id", "is_valid", *PRICE_MEASURES.names)


def export_listings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export selected columns of the formatted listings to CSV and read them back."""
    listings_df = Views.of_tables(spark, tables_dir).listings(
        "url", "address", "rooms", "has_lift"
    )
    export_df = listings_df.select(
        "url",
        "extract_date",
        "id_neighborhood",
        "neighborhood",
        "address",
        "price",
        "rooms",
        "has_lift",
    )
    output_dir = scratch.resolve_side_output_path(spark, "listings_csv")
    replace_csv(export_df, output_dir)
    return read_csv_and_cast(spark, output_dir, export_df.schema)
