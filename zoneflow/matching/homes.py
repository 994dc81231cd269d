"""Match adverts to each other by photo and by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    isnull,
    lit,
    nullif,
    posexplode,
    stack,
    struct,
    when,
)

from zoneflow.functions.adverts import has_price_and_size, is_sale, price_per_m2
from zoneflow.functions.geo import has_valid_coordinates
from zoneflow.operators.components import connected_components
from zoneflow.operators.joins import join_salted
from zoneflow.operators.nearest import nearest_neighbors
from zoneflow.sources.scratch import materialize

# Adverts that match on all of these columns are treated as the same home.
HOME_KEY_COLUMNS = ("latitude", "longitude", "size", "rooms")


def _extract_match_keys(listings: DataFrame) -> DataFrame:
    """Stack each advert's distinct photos and home keys into ``clue``. Missing ones are null, so no advert is lost."""
    is_key_missing = greatest(*map(isnull, HOME_KEY_COLUMNS)) | (
        (col("latitude") == 0) & (col("longitude") == 0)
    )
    photo_key = nullif("thumbnail", lit(""))
    home_key = when(~is_key_missing, struct(*HOME_KEY_COLUMNS))
    stacked_keys = stack(lit(2), photo_key, lit(None), lit(None), home_key).alias(
        "photo", "spot"
    )
    match_key = when(
        col("photo").isNotNull() | col("spot").isNotNull(), struct("photo", "spot")
    )
    return (
        listings.select("property_code", stacked_keys)
        .distinct()
        .select("property_code", match_key.alias("clue"))
    )


def same_home_clusters(listings: DataFrame) -> DataFrame:
    """Cluster adverts transitively by shared photo or home key. ``home_id`` is the cluster's smallest property code.

    Each advert is linked only to the smallest property code with the same match key, so a stock photo on a million
    adverts produces a million edges rather than one per pair.
    """
    match_keys = materialize(_extract_match_keys(listings), "clues")
    key_stats = (
        match_keys.dropna()
        .groupBy("clue")
        .agg(F.min("property_code").alias("first"), count("*").alias("adverts"))
    )
    shared_keys = join_salted(
        match_keys.dropna(), key_stats.filter(col("adverts") > 1), ["clue"]
    )
    edges = shared_keys.select("property_code", "first").filter(
        col("property_code") != col("first")
    )
    components = connected_components(materialize(edges, "links")).withColumnRenamed(
        "node", "property_code"
    )
    return (
        match_keys.select("property_code")
        .distinct()
        .join(components, "property_code", "left")
        .select(
            "property_code",
            coalesce("component", "property_code").alias("home_id"),
            coalesce("size", lit(1)).alias("advert_count"),
        )
    )


def _materialize_points(adverts: DataFrame, kind: Column, value: Column) -> DataFrame:
    points = adverts.filter(has_valid_coordinates()).select(
        "property_code", kind, "latitude", "longitude", value
    )
    return materialize(
        points.toDF("id", "kind", "latitude", "longitude", "value"), "adverts"
    )


def locate_unmatched(current_adverts: DataFrame, radius_m: int = 1000) -> DataFrame:
    """Propose a neighborhood for each unmatched geolocated advert from the nearest matched one within ``radius_m``."""
    points = _materialize_points(current_adverts, lit("any"), col("id_neighborhood"))
    has_neighborhood = col("value").isNotNull()
    nearest = nearest_neighbors(
        points.filter(~has_neighborhood), points.filter(has_neighborhood), 1, radius_m
    )
    match = get("matches", 0)
    proposals = nearest.select("id", match["value"], match["id"], match["distance_m"])
    return proposals.toDF("property_code", "proposed_id", "nearest_code", "distance_m")


def nearest_comparables(
    current_adverts: DataFrame, k: int = 5, radius_m: int = 500
) -> DataFrame:
    """Return each sale advert's ``k`` nearest other sales of the same property type, with price per square metre."""
    sales = current_adverts.filter(
        is_sale() & has_price_and_size() & col("property_type").isNotNull()
    )
    points = _materialize_points(sales, col("property_type"), price_per_m2())
    nearest = nearest_neighbors(points, points, k, radius_m)
    matches = nearest.select("id", posexplode("matches").alias("at", "match"))
    comparables = matches.select(
        "id", col("at") + 1, "match.id", "match.distance_m", "match.value"
    )
    return comparables.toDF(
        "property_code",
        "comparable_no",
        "comparable_code",
        "distance_m",
        "comparable_eur_m2",
    )
