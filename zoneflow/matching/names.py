"""Lookup maintenance: report matched and unmatched place names and suggest new aliases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    struct,
    when,
)

from zoneflow.functions.text import normal_form
from zoneflow.operators.edit_distance import match_within_two_edits
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.reconcile import Lookup, reconcile
from zoneflow.operators.similarity import find_similar_texts
from zoneflow.operators.tables import union_all
from zoneflow.plans.formatting import (
    INCOME_PLACE_COLUMNS,
    LISTING_PLACE_COLUMNS,
    PRICE_PLACE_COLUMNS,
)
from zoneflow.quality.places import all_aliases
from zoneflow.schemas import LONG, TEXT, build_schema
from zoneflow.sources.raw import RawSource
from zoneflow.sources.scratch import materialize

LINK_SIMILARITY_THRESHOLD = 0.6

CROSSWALK = build_schema(
    source_table=TEXT,
    district=TEXT,
    neighborhood=TEXT,
    id_district=TEXT,
    id_neighborhood=TEXT,
    row_count=LONG,
)


@dataclass(frozen=True)
class NamingSource:
    """A raw table with place names, its district and neighborhood columns, and the lookup side that resolves them."""

    table: str
    place_columns: tuple[str, str]
    lookup_side: str

    def names(self, raw: RawSource) -> DataFrame:
        """Return ``source_table``, ``lookup_side``, ``district`` and ``neighborhood`` for each row of the table."""
        df = raw.read(self.table).select(
            lit(self.table), lit(self.lookup_side), *self.place_columns
        )
        return df.toDF("source_table", "lookup_side", "district", "neighborhood")


SOURCES = (
    NamingSource("listings", LISTING_PLACE_COLUMNS, "rent"),
    NamingSource("income_series", INCOME_PLACE_COLUMNS, "income"),
    NamingSource("price_measures", PRICE_PLACE_COLUMNS, "income"),
)


def crosswalk(raw: RawSource) -> DataFrame:
    """Return each source's district and neighborhood name pairs with their resolved IDs and row counts."""

    def sum_row_counts(resolved: DataFrame) -> DataFrame:
        return resolved.groupBy(*CROSSWALK.names[:-1]).agg(
            F.sum("count").alias("row_count")
        )

    def reconcile_source(source: NamingSource) -> DataFrame:
        lookups = (
            raw.rent_lookups if source.lookup_side == "rent" else raw.income_lookups
        )
        names = source.names(raw)
        pairs = names.groupBy(*names.columns).count()
        levels = lookups.levels("district", "neighborhood")
        return reconcile(
            pairs, levels, CROSSWALK, drop=["lookup_side"], reshape=sum_row_counts
        )

    return union_all([reconcile_source(source) for source in SOURCES])


def _count_names(raw: RawSource) -> DataFrame:
    """Count rows per source, level and name, including null names."""
    name_pairs = union_all([source.names(raw) for source in SOURCES])
    names = name_pairs.unpivot(
        ["source_table", "lookup_side"],
        ["district", "neighborhood"],
        "place_level",
        "spelling",
    )
    return names.groupBy(*names.columns).agg(count("*").alias("row_count"))


def _filter_unmatched_names(names: DataFrame, raw: RawSource) -> DataFrame:
    aliases = (
        all_aliases(raw.rent_lookups, raw.income_lookups).drop("place_id").distinct()
    )
    return names.join(aliases, aliases.columns, "left_anti").withColumnRenamed(
        "spelling", "raw_name"
    )


def unmatched_names(raw: RawSource) -> DataFrame:
    """Return names missing from the lookups, with the count and share of source rows affected by each."""
    names = _count_names(raw)
    # Safe to broadcast: one row per source and level, six in total.
    totals = broadcast(
        names.groupBy("source_table", "place_level").agg(
            F.sum("row_count").alias("all_rows")
        )
    )
    share = (col("row_count") / col("all_rows")).alias("row_share")
    unmatched = _filter_unmatched_names(names, raw).join(
        totals, ["source_table", "place_level"]
    )
    return unmatched.select(
        "source_table", "place_level", "raw_name", "row_count", share
    )


def match_by_normalized_name(raw: RawSource) -> DataFrame:
    """Resolve unmatched names ignoring case, accents and punctuation. Only unique matches get a ``place_id``."""
    join_keys = ["lookup_side", "place_level", "normal_form"]
    aliases = all_aliases(raw.rent_lookups, raw.income_lookups).withColumn(
        "normal_form", normal_form("spelling")
    )
    places = aliases.groupBy(*join_keys).agg(
        count_distinct("place_id").alias("places"), F.min("place_id").alias("first_id")
    )
    unmatched = _filter_unmatched_names(_count_names(raw), raw).dropna(
        subset=["raw_name"]
    )
    id_count = when(col("normal_form") == "", 0).otherwise(coalesce("places", lit(0)))
    joined = join_lookup(
        unmatched.withColumn("normal_form", normal_form("raw_name")),
        places,
        join_keys,
        "left",
    )
    return joined.select(
        "source_table",
        "place_level",
        "raw_name",
        "normal_form",
        id_count.alias("id_count"),
        when(id_count == 1, col("first_id")).alias("place_id"),
        "row_count",
    )


def suggest_aliases(names: DataFrame, lookup: Lookup) -> DataFrame:
    """Suggest all places within two edits of each unmatched name in a single-column DataFrame, ranked by distance."""
    name_counts = (
        names.toDF("text")
        .filter(col("text") != "")
        .groupBy("text")
        .agg(count("*").alias("row_count"))
    )
    aliases = lookup.aliases.toDF("known", "place_id")
    spellings = aliases.select(col("known").alias("text")).distinct()
    unmatched = materialize(
        name_counts.join(spellings, "text", "left_anti"), "unknown_names"
    )
    candidates = join_lookup(
        match_within_two_edits(unmatched.select("text"), spellings), aliases, ["known"]
    )
    places = candidates.groupBy("text", "place_id").agg(
        F.min(struct("edit_distance", "known")).alias("closest")
    )
    rank = row_number().over(
        Window.partitionBy("text").orderBy("closest.edit_distance", "place_id")
    )
    return places.join(unmatched, "text").select(
        col("text").alias("raw_name"),
        "place_id",
        col("closest.known").alias("spelling"),
        "closest.edit_distance",
        rank.alias("suggestion_no"),
        "row_count",
    )


def link_source_names(
    portal_names: DataFrame,
    office_names: DataFrame,
    threshold: float = LINK_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Fuzzy-match two single-column DataFrames of names by trigram similarity, without using a lookup."""
    pairs = find_similar_texts(
        portal_names.distinct(), office_names.distinct(), threshold
    )
    return pairs.toDF("portal_name", "office_name", "similarity")
