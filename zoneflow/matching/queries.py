"""Entry points for matching jobs that run on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.matching import homes, lookups, names
from zoneflow.plans.views import Views
from zoneflow.sources.raw import RawTables


def reconcile_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a crosswalk from each source's place name pairs to shared IDs."""
    return names.crosswalk(RawTables(spark, tables_dir))


def unmatched_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return place names missing from the lookups, with the number of rows affected by each."""
    return names.unmatched_names(RawTables(spark, tables_dir))


def reconcile_normalized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve unmatched names that differ from a known spelling only in case, accents, spacing or punctuation."""
    return names.match_by_normalized_name(RawTables(spark, tables_dir))


def suggest_aliases_by_edit_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest lookup entries for misspelled neighborhood names in adverts."""
    raw = RawTables(spark, tables_dir)
    return names.suggest_aliases(
        raw.read("listings").select("neighborhood"), raw.rent_lookups.neighborhood
    )


def approx_link_source_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match neighborhood names between the portal and the statistics office."""
    raw = RawTables(spark, tables_dir)
    portal_names = raw.read("listings").select("neighborhood")
    return names.link_source_names(
        portal_names, raw.read("income_series").select("neigh_name")
    )


def build_alias_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster spellings from the three sources into places with IDs and parent IDs."""
    raw = RawTables(spark, tables_dir)
    return lookups.discover_places(
        raw.read("listings"), raw.read("income_series"), raw.read("price_measures")
    )


def same_home_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster adverts that refer to the same home."""
    return homes.same_home_clusters(RawTables(spark, tables_dir).read("listings"))


def locate_unmatched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a neighborhood for each advert with an unmatched neighborhood name."""
    return homes.locate_unmatched(Views.of_tables(spark, tables_dir).current_adverts())


def nearest_comparable_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest comparable homes for each sale advert."""
    return homes.nearest_comparables(
        Views.of_tables(spark, tables_dir).current_adverts()
    )
