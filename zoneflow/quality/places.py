"""Data quality checks for the place lookups and their consistency with the source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from zoneflow.functions.adverts import is_sale
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.reconcile import Lookup
from zoneflow.operators.tables import union_all, filter_non_empty_keys
from zoneflow.schemas import PLACE_IDS
from zoneflow.sources.raw import PlaceLookups
from zoneflow.sources.scratch import materialize


def _labeled_lookups(
    rent_lookups: PlaceLookups, income_lookups: PlaceLookups
) -> list[tuple[list[Column], Lookup]]:
    """Return the four lookups, each paired with its ``lookup_side`` and ``place_level`` label columns."""
    return [
        ([lit(source).alias("lookup_side"), lit(level).alias("place_level")], lookup)
        for source, lookups in (("rent", rent_lookups), ("income", income_lookups))
        for level, lookup in (
            ("district", lookups.district),
            ("neighborhood", lookups.neighborhood),
        )
    ]


def all_aliases(rent_lookups: PlaceLookups, income_lookups: PlaceLookups) -> DataFrame:
    """Return ``lookup_side``, ``place_level``, ``spelling`` and ``place_id`` for every place alias."""
    return union_all(
        [
            lookup.aliases.select(*labels, "*")
            for labels, lookup in _labeled_lookups(rent_lookups, income_lookups)
        ]
    )


def alias_table(rent_lookups: PlaceLookups, income_lookups: PlaceLookups) -> DataFrame:
    """Return all aliases with their ``id_count``. Aliases with more than one ID cause join fan-out."""
    aliases = all_aliases(rent_lookups, income_lookups)
    join_keys = ["lookup_side", "place_level", "spelling"]
    ambiguous_aliases = (
        aliases.groupBy(*join_keys)
        .agg(count("*").alias("id_count"))
        .filter(col("id_count") > 1)
    )
    return join_lookup(aliases, ambiguous_aliases, join_keys, "left").fillna(
        {"id_count": 1}
    )


def build_hierarchy_bridge(
    rent_lookups: PlaceLookups, income_lookups: PlaceLookups
) -> DataFrame:
    """Build the neighborhood-to-district bridge table, flagging which lookup sources contain each link."""
    links = union_all(
        [
            rent_lookups.district.links.withColumn("rent", lit(True)),
            income_lookups.district.links.withColumn("rent", lit(False)),
        ]
    )
    bridge_df = links.groupBy("child_id", "parent_id").agg(
        bool_or("rent"), bool_or(~col("rent"))
    )
    return bridge_df.toDF("id_neighborhood", "id_district", "in_rent", "in_income")


def find_lookup_violations(
    rent_lookups: PlaceLookups, income_lookups: PlaceLookups
) -> DataFrame:
    """Find lookup violations that silently drop, duplicate or rename rows. Return one row per place and violation."""
    name_dfs = [
        lookup.names.select(*labels, "*")
        for labels, lookup in _labeled_lookups(rent_lookups, income_lookups)
    ]
    link_dfs = [
        links.select(
            lit("neighborhood").alias("place_level"),
            col("child_id").alias("place_id"),
            "parent_id",
        )
        for links in (rent_lookups.district.links, income_lookups.district.links)
    ]
    ambiguous_aliases = (
        alias_table(rent_lookups, income_lookups)
        .filter(col("id_count") > 1)
        .select("place_level", "place_id", "spelling")
    )

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    is_in_lookup = count("lookup_side") > 0
    violation_rules = {
        "shared_spelling": count("spelling") > 0,
        "rent_only": bool_and(col("lookup_side") == "rent"),
        "income_only": bool_and(col("lookup_side") == "income"),
        "name_differs": has_multiple_values("name"),
        "no_parent": is_in_lookup
        & (col("place_level") == "neighborhood")
        & (count("parent_id") == 0),
        "several_parents": is_in_lookup & has_multiple_values("parent_id"),
        "unknown_child": ~is_in_lookup,
    }
    violations = array_compact(
        array(*[when(condition, name) for name, condition in violation_rules.items()])
    )
    places = (
        union_all([*name_dfs, *link_dfs, ambiguous_aliases])
        .groupBy("place_level", "place_id")
        .agg(violations.alias("findings"))
    )
    return places.select(
        "place_level", "place_id", explode("findings").alias("finding")
    )


def find_district_mismatches(
    listings: DataFrame, district_links: DataFrame
) -> DataFrame:
    """Find district and neighborhood ID pairs in listings where the neighborhood does not belong to the district."""
    grouped_listings = filter_non_empty_keys(listings, *PLACE_IDS).groupBy(*PLACE_IDS)
    pair_counts = grouped_listings.agg(
        count("*").alias("row_count"), count_distinct("property_code").alias("adverts")
    )
    pair_counts = materialize(pair_counts, "place_pairs")
    counts_and_links = [
        pair_counts.select("id_neighborhood", "row_count"),
        district_links,
    ]
    neighborhood_stats = (
        union_all(counts_and_links)
        .groupBy("id_neighborhood")
        .agg(
            F.sum("row_count").alias("all_rows"),
            count("id_district").alias("parent_count"),
            F.min("id_district").alias("listed_parent"),
        )
    )
    mismatches = pair_counts.join(district_links, list(PLACE_IDS), "left_anti")
    return join_lookup(mismatches, neighborhood_stats, ["id_neighborhood"]).select(
        *PLACE_IDS,
        "row_count",
        "adverts",
        "parent_count",
        "listed_parent",
        (col("row_count") / col("all_rows")).alias("row_share"),
    )


def compute_source_coverage(
    known_ids: DataFrame,
    listings: DataFrame,
    income: DataFrame,
    prices: DataFrame,
    neighborhoods: DataFrame,
) -> DataFrame:
    """Return per-source row counts and the model inclusion status for each ``id_neighborhood`` in ``known_ids``."""
    sources = {
        "known": known_ids,
        "sale_rows": listings.filter(is_sale()),
        "income_rows": income,
        "price_rows": prices,
        "parents": neighborhoods,
    }
    labeled_dfs = [
        df.select("id_neighborhood", lit(name).alias("source"))
        for name, df in sources.items()
    ]
    source_counts = (
        union_all(labeled_dfs)
        .groupBy("id_neighborhood")
        .agg(*[count_if(col("source") == name).alias(name) for name in sources])
    )
    has_parent = col("parents") > 0
    status = (
        when(~has_parent, "no_parent")
        .when(col("sale_rows") == 0, "no_sales")
        .when(col("income_rows") == 0, "no_income")
        .otherwise("included")
    )
    coverage_df = source_counts.filter(col("known") > 0).withColumns(
        {"has_parent": has_parent, "model_status": status}
    )
    return coverage_df.drop("known", "parents")
