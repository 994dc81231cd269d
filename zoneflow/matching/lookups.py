"""Build place lookups for a region that has none, using only the spellings in its three sources.

Spellings with the same normalized name key (``core``) are treated as one place, unless the statistics office assigns
them different codes; those are disambiguated by district and full name. A less frequent place is then merged into a
more frequent one if both share a code, if it only adds a qualifier such as the town, or if it is a likely typo. Each
place has at most one merge target, so an ambiguous spelling can never link two established places.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    upper,
    when,
    xxhash64,
)

from zoneflow.functions.rows import evaluate_once
from zoneflow.functions.text import folded_words
from zoneflow.operators.components import connected_components
from zoneflow.operators.edit_distance import match_within_two_edits
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.reconcile import Lookup
from zoneflow.operators.tables import with_columns_evaluated_once, union_all
from zoneflow.plans.formatting import (
    INCOME_PLACE_COLUMNS,
    LISTING_PLACE_COLUMNS,
    PRICE_PLACE_COLUMNS,
)
from zoneflow.schemas import MISSING_MARKER
from zoneflow.sources.raw import PlaceLookups
from zoneflow.sources.scratch import materialize

# Articles, linking words and generic labels that sources use inconsistently.
STOP_WORDS = (
    "d",
    "de",
    "del",
    "dels",
    "district",
    "el",
    "els",
    "en",
    "i",
    "l",
    "la",
    "les",
    "quarter",
)

# A typo may change at most one in CHARACTERS_PER_EDIT characters. In shorter names, an edit is just as likely to give
# another real name, so the spelling must also occur in the same district and be TYPO_FREQUENCY_RATIO times rarer.
CHARACTERS_PER_EDIT = 4
TYPO_FREQUENCY_RATIO = 10

_LEVELS = ("district", "neighborhood")
# Column sets used to disambiguate places with the same name key, from most to least specific.
_DISAMBIGUATION_KEYS = (
    ("wording", "district_wording"),
    ("district_wording",),
    ("within",),
    ("wording",),
    (),
)


def discover_places(
    listings: DataFrame,
    income_series: DataFrame,
    price_measures: DataFrame,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per level, spelling and place, with its ``place_id``, most frequent ``name`` and ``parent_id``.

    ``source_count`` and ``parent_share`` support manual review: a place that appears in only one source, or whose
    rows span several districts, may be a misspelling or two places with the same name.
    """
    mentions = materialize(
        _count_mentions(listings, income_series, price_measures), "mentions"
    )
    usages = materialize(
        _disambiguate_names(
            materialize(_extract_spelling_usages(mentions, stop_words), "wordings")
        ),
        "usages",
    )
    name_keys = materialize(_summarize_name_keys(usages), "cores")
    groups = connected_components(
        materialize(_merges(usages, name_keys), "merges")
    ).toDF("core", "group", "size")

    grouped_usages = join_lookup(
        usages, materialize(groups, "groups"), ["core"], "left"
    )
    grouped_usages = grouped_usages.withColumn("group", coalesce("group", "core"))
    spellings = grouped_usages.groupBy("place_level", "spelling", "group").agg(
        F.sum("rows").alias("rows"),
        bit_or("source").alias("sources"),
        F.min("core").alias("core"),
    )
    spellings = materialize(spellings, "spellings")
    places = materialize(_build_places(spellings, grouped_usages), "places")
    return join_lookup(spellings, places, ["group"], "left").select(
        "place_level",
        "spelling",
        col("rows").alias("row_count"),
        "place_id",
        "name",
        "source_count",
        "parent_id",
        "parent_share",
    )


def to_place_lookups(places: DataFrame) -> PlaceLookups:
    """Convert the output of :func:`discover_places` to the lookups used by the formatting functions."""
    districts, neighborhoods = (
        places.filter((col("place_level") == level) & col("place_id").isNotNull())
        for level in _LEVELS
    )
    children = (
        neighborhoods.select("parent_id", array("place_id"))
        .distinct()
        .toDF("place_id", "children")
    )
    district_children = (
        districts.select("place_id", "name").distinct().join(children, "place_id")
    )
    return PlaceLookups(
        Lookup(
            union_all([districts, district_children]), ["name", "spelling"], "children"
        ),
        Lookup(neighborhoods, ["name", "spelling"]),
    )


def _name_key(level: Column, spelling: Column, stop_words: Collection[str]) -> Column:
    """Build a match key from the level's initial and the normalized name. Return null for a missing or empty name."""

    def remove_stop_words(words: Column) -> Column:
        filtered_words = array_join(
            F.filter(split(words, " "), lambda word: ~word.isin(*stop_words)), " "
        )
        return when(filtered_words != "", filtered_words).when(words != "", words)

    name_key = concat(
        upper(substring(level, 1, 1)),
        evaluate_once(folded_words(spelling), remove_stop_words),
    )
    return when(spelling != MISSING_MARKER, name_key)


def _most_frequent_value(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent non-null value per key, weighted by ``rows``, and its ``share`` of the non-null rows."""
    counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.sum("rows").alias("rows"))
    )
    return counts.groupBy(*keys).agg(
        F.max(struct("rows", value_col))[value_col].alias(value_col),
        (F.max("rows") / F.sum("rows")).alias("share"),
    )


def _count_mentions(
    listings: DataFrame, income_series: DataFrame, price_measures: DataFrame
) -> DataFrame:
    """Count rows per source, name pair and code pair (price files only). ``source`` is a bit flag."""
    district_code, local_code = (
        when(col(name).rlike(r"\A[0-9]+\z"), col(name))
        for name in ("codi_districte", "codi_barri")
    )
    with_codes = price_measures.select(
        *PRICE_PLACE_COLUMNS, district_code, concat(district_code, lit("/"), local_code)
    )
    sources = [
        listings.select(*LISTING_PLACE_COLUMNS).toDF(*_LEVELS),
        income_series.select(*INCOME_PLACE_COLUMNS).toDF(*_LEVELS),
        with_codes.toDF(*_LEVELS, "district_code", "neighborhood_code"),
    ]
    mentions = union_all(
        [
            source.withColumn("source", lit(1 << bit))
            for bit, source in enumerate(sources)
        ]
    )
    return mentions.groupBy(*mentions.columns).agg(count("*").alias("rows"))


def _extract_spelling_usages(
    mentions: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Explode each ``mention`` into its non-null spellings, with name key, code, district and unqualified name key."""
    district = struct(lit("district"), "district", "district_code", lit(None))
    neighborhood = struct(
        lit("neighborhood"), "neighborhood", "neighborhood_code", "district"
    )
    usage_type = (
        "struct<place_level: string, spelling: string, code: string, within: string>"
    )
    mentions_with_id = mentions.withColumn("mention", monotonically_increasing_id())
    exploded_levels = inline(
        array(district.cast(usage_type), neighborhood.cast(usage_type))
    )
    usages = mentions_with_id.select("mention", "source", "rows", exploded_levels)
    level = col("place_level")
    spelling = col("spelling")
    return usages.dropna(subset=["spelling"]).withColumns(
        {
            "core": _name_key(level, spelling, stop_words),
            "unqualified": _name_key(
                level, regexp_extract(spelling, r"\A(.*),", 1), stop_words
            ),
            "within": _name_key(lit("district"), col("within"), stop_words),
            "wording": folded_words(spelling),
            "district_wording": folded_words("within"),
        }
    )


def _disambiguate_names(usages: DataFrame) -> DataFrame:
    """Append the official place code to name keys that are shared by several places.

    A usage without a code is resolved by the name or district context in which one code has the highest share.
    ``words`` retains the name key without the code suffix.
    """
    codes_by_context = _most_frequent_value(
        usages.fillna("", ["within"]), ["core", "wording", "within"], "code"
    )
    key_codes = (
        union_all([codes_by_context, _most_frequent_value(usages, ["code"], "core")])
        .select("core", "code")
        .distinct()
    )
    ambiguous_keys = (
        key_codes.groupBy("core").count().filter(col("count") > 1).select("core")
    )
    key_codes = materialize(
        join_lookup(key_codes, ambiguous_keys, ["core"]).withColumn(
            "claim", col("code")
        ),
        "claims",
    )

    ambiguous_usages = join_lookup(
        usages, key_codes.select("core").distinct(), ["core"], "left_semi"
    )
    context_hashes = [
        xxhash64(lit(rank), "core", *columns)
        for rank, columns in enumerate(_DISAMBIGUATION_KEYS)
    ]
    with_codes = join_lookup(ambiguous_usages, key_codes, ["core", "code"], "left")
    contexts = with_codes.select(
        "*", posexplode(array(*context_hashes)).alias("rank", "clue")
    )
    inferred_codes = _most_frequent_value(
        contexts, ["clue"], "claim"
    ).withColumnRenamed("claim", "pointed")
    best_code = F.min(struct(-col("share"), "rank", "pointed"))["pointed"]
    resolved_codes = join_lookup(contexts, inferred_codes, ["clue"]).groupBy(
        "mention", "place_level"
    )
    resolved_codes = resolved_codes.agg(
        coalesce(F.min("claim"), best_code).alias("meant")
    )
    return join_lookup(
        usages, resolved_codes, ["mention", "place_level"], "left"
    ).withColumns(
        {
            "words": col("core"),
            "core": coalesce(concat("core", lit("#"), "meant"), "core"),
        }
    )


def _summarize_name_keys(usages: DataFrame) -> DataFrame:
    """Return each name key with its ``words``, total ``rows`` and most frequent code, district and unqualified key."""
    name_keys = (
        usages.dropna(subset=["core"])
        .groupBy("core", "words")
        .agg(F.sum("rows").alias("rows"))
    )
    for attribute in ("code", "within", "unqualified"):
        name_keys = name_keys.join(
            _most_frequent_value(usages, ["core"], attribute).drop("share"),
            "core",
            "left",
        )
    return name_keys


def _find_typo_candidates(name_keys: DataFrame) -> DataFrame:
    """Pair each name key with the ``target`` names it may be a typo of, flagging those ``too_short`` to be reliable.

    The level and any digits must match exactly: sector 1 is not a typo of sector 2.
    """
    words = name_keys.select("words").distinct()
    fuzzy_matches = match_within_two_edits(words, words).filter(
        col("text") != col("known")
    )
    source_signature, target_signature = (
        regexp_replace(name, r"(?!\A)\P{N}+", "") for name in ("text", "known")
    )
    # As a plain filter, this equality would become a join key and be re-evaluated for every sort comparison.
    typos = with_columns_evaluated_once(
        fuzzy_matches, is_slip=source_signature == target_signature
    ).filter("is_slip")
    edits = col("edit_distance")
    length = F.length("known") - 1
    typos = typos.filter(2 * edits < length).select(
        "text", "known", CHARACTERS_PER_EDIT * edits > length
    )
    typos = typos.toDF("words", "target", "too_short")
    return join_lookup(name_keys, typos, ["words"]).select(
        "core", "target", "too_short"
    )


def _merges(usages: DataFrame, name_keys: DataFrame) -> DataFrame:
    """Select the best merge ``target`` for each name key that is a variant of a more frequent one."""
    targets_by_code = _most_frequent_value(usages, ["code"], "core").select(
        "code", col("core").alias("target")
    )
    pairs_by_priority = [
        join_lookup(name_keys, targets_by_code, ["code"]).select("core", "target"),
        name_keys.select("core", col("unqualified").alias("target")).dropna(),
        _find_typo_candidates(name_keys),
    ]
    all_pairs = union_all(
        [
            pairs.withColumn("doubt", lit(rank))
            for rank, pairs in enumerate(pairs_by_priority)
        ]
    )
    # Keys with a code outrank all keys without one, so two codes can never be merged through a third key.
    attributes = name_keys.select(
        "core",
        struct(isnotnull("code").alias("coded"), "rows", "core", "code", "within"),
    )
    candidates = materialize(all_pairs, "proposals").join(
        attributes.toDF("core", "own"), "core"
    )
    district_keys = name_keys.groupBy("words", "within").agg(
        F.max(struct("rows", "core"))["core"]
    )
    candidates = candidates.withColumn("within", col("own.within"))
    candidates = join_lookup(
        candidates,
        district_keys.toDF("target", "within", "local"),
        ["target", "within"],
        "left",
    )
    candidates = candidates.withColumn("target", coalesce("local", "target"))
    candidates = join_lookup(candidates, attributes.toDF("target", "other"), ["target"])
    source, target = col("own"), col("other")

    def has_conflict(attribute: str) -> Column:
        return coalesce(source[attribute] != target[attribute], lit(False))

    is_rare_variant = (source["within"] == target["within"]) & (
        source["rows"] * TYPO_FREQUENCY_RATIO <= target["rows"]
    )
    is_reliable = ~col("too_short").eqNullSafe(True) | is_rare_variant
    eligible = candidates.filter(
        (source < target)
        & ~has_conflict("code")
        & ~has_conflict("within")
        & is_reliable
    )
    best_target = F.min(struct("doubt", -target["rows"], "target"))["target"]
    return eligible.groupBy("core").agg(best_target.alias("target"))


def _build_places(spellings: DataFrame, usages: DataFrame) -> DataFrame:
    """Build one place per spelling group. IDs hash the name key, so adding or removing other places preserves them."""
    groups = (
        spellings.dropna(subset=["group"])
        .groupBy("group")
        .agg(
            F.max(struct("rows", "spelling", "core")).alias("commonest"),
            bit_count(bit_or("sources")).alias("source_count"),
        )
    )
    place_id = concat(
        substring("group", 1, 1), substring(sha2("commonest.core", 256), 1, 24)
    )
    places = groups.withColumns(
        {"name": col("commonest.spelling"), "place_id": place_id}
    )

    districts, neighborhoods = (
        usages.filter(col("place_level") == level) for level in _LEVELS
    )
    pairs = neighborhoods.join(
        districts.select("mention", "group").toDF("mention", "parent"), "mention"
    )
    parents = _most_frequent_value(pairs, ["group"], "parent").withColumnRenamed(
        "share", "parent_share"
    )
    parents = join_lookup(
        parents,
        places.select("group", "place_id").toDF("parent", "parent_id"),
        ["parent"],
    )
    return places.join(parents.drop("parent"), "group", "left")
