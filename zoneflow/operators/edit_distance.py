"""Exact similarity join for strings within an edit distance of two.

Each reference string is split into five segments. Two edits affect at most two of them, so a matching string contains
the other three unchanged, at nearly the same offsets. Hashing those three yields a fixed number of equi-join keys,
regardless of string length. When many reference strings share a key, for example due to a common prefix, they differ
only in the two omitted segments, which are then split the same way. This avoids pairwise comparison in large buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    substring,
    xxhash64,
)

from zoneflow.operators.joins import join_lookup
from zoneflow.operators.tables import repartition_for_fan_out, union_all
from zoneflow.sources.scratch import materialize

MAX_EDITS = 2
TEXTS_PER_BUCKET = 200

_NUM_SEGMENTS = 5
# Possible length changes of the first and second omitted segments in a matching string.
_LENGTH_DELTAS = [
    (a, b)
    for a, b in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(a) + abs(b) <= MAX_EDITS
]


def match_within_two_edits(
    texts_df: DataFrame,
    reference_df: DataFrame,
    texts_per_bucket: int = TEXTS_PER_BUCKET,
) -> DataFrame:
    """Return all (``text``, ``known``) pairs whose ``edit_distance``, in code points, is at most two.

    Both inputs must have one column of distinct, non-null strings. ``texts_df`` may be scanned more than once.
    """
    probes = _assign_initial_bucket(texts_df)
    index_df = _assign_initial_bucket(reference_df)
    candidates = []
    while True:
        index_df = materialize(_split_buckets(index_df, [(0, 0)]), "segments")
        # Spark's size estimates ignore the fan-out, so without the hint it might broadcast the probe side.
        probes = _split_buckets(probes, _LENGTH_DELTAS).hint("merge")
        # With at most two characters remaining, all strings in a bucket are already within two edits of each other.
        bucket_sizes = (
            index_df.filter(length("rest") > MAX_EDITS).groupBy("bucket").count()
        )
        hot_buckets = bucket_sizes.filter(col("count") > texts_per_bucket).select(
            "bucket"
        )
        is_last_pass = hot_buckets.isEmpty()
        finalized_df = (
            index_df
            if is_last_pass
            else join_lookup(index_df, hot_buckets, ["bucket"], "left_anti")
        )
        candidates.append(
            join_lookup(
                probes,
                finalized_df.select("bucket", col("text").alias("known")),
                ["bucket"],
            )
        )
        if is_last_pass:
            break
        index_df = join_lookup(index_df, hot_buckets, ["bucket"], "left_semi")
        probes = materialize(
            join_lookup(probes, hot_buckets, ["bucket"], "left_semi").distinct(),
            "probes",
        )

    distance = levenshtein("text", "known", MAX_EDITS)
    pairs = union_all(candidates).select(
        "text", "known", distance.alias("edit_distance")
    )
    return pairs.filter(col("edit_distance") >= 0).distinct()


def _assign_initial_bucket(texts_df: DataFrame) -> DataFrame:
    repartitioned_df = repartition_for_fan_out(texts_df.toDF("text"), "text")
    return repartitioned_df.select(
        "text", lit(0).alias("bucket"), col("text").alias("rest")
    )


def _split_buckets(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit a finer ``bucket`` for each way to omit two segments of ``rest``. Those two become the new ``rest``."""
    variants_sql = ", ".join(
        f"struct{pair + deltas}"
        for pair in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in length_deltas
    )
    df = df.select(
        "*",
        inline(expr(f"array({variants_sql})")).alias(
            "first", "second", "growth_1", "growth_2"
        ),
    )
    delta_1 = col("growth_1")
    delta_2 = col("growth_2")
    df = df.withColumn("known_length", length("rest") - delta_1 - delta_2)

    def get_offset(segment: Column) -> Column:
        return (segment * col("known_length") / _NUM_SEGMENTS).cast("int")

    def get_substring(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    start_1 = get_offset(col("first"))
    end_1 = get_offset(col("first") + 1) + delta_1
    start_2 = get_offset(col("second")) + delta_1
    end_2 = get_offset(col("second") + 1) + delta_1 + delta_2
    key_parts = [
        get_substring(lit(0), start_1),
        get_substring(end_1, start_2),
        substr("rest", end_2 + 1),
    ]
    return df.filter(
        (col("known_length") >= 0) & (start_1 <= end_1) & (start_2 <= end_2)
    ).select(
        "text",
        xxhash64(
            "bucket", "known_length", start_1, start_2 - delta_1, *key_parts
        ).alias("bucket"),
        concat(get_substring(start_1, end_1), get_substring(start_2, end_2)).alias(
            "rest"
        ),
    )
