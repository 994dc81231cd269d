"""Approximate text join on trigram Jaccard similarity, using MinHash locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    col,
    count,
    explode,
    length,
    size,
    transform,
    xxhash64,
)

from zoneflow.functions.text import trigrams
from zoneflow.operators.joins import join_salted
from zoneflow.operators.tables import (
    with_columns_evaluated_once,
    repartition_for_fan_out,
)
from zoneflow.sources.scratch import materialize

# False negative rate for pairs exactly at the threshold. It falls steeply for more similar pairs.
MISS_RATE = 0.01

# A conservatively high estimate of the similarity between two unrelated names in the same language.
_UNRELATED_SIMILARITY = 0.1
_MIN_HASHES_PER_BAND = 3


def choose_lsh_parameters(
    reference_count: int, threshold: float, miss_rate: float = MISS_RATE
) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Band size grows with the reference table so that each text collides with about one unrelated text per band. With a
    fixed band size, the number of candidate pairs would grow quadratically with the table size.
    """
    band_size = max(
        _MIN_HASHES_PER_BAND,
        math.ceil(math.log(max(reference_count, 1), 1 / _UNRELATED_SIMILARITY)),
    )
    return math.ceil(-math.log(miss_rate) / threshold**band_size), band_size


def find_similar_texts(
    query_df: DataFrame, reference_df: DataFrame, threshold: float
) -> DataFrame:
    """Find pairs of query (``text``) and reference (``known``) texts with exact ``similarity`` >= ``threshold``.

    Each input must have a single column of distinct texts; ``reference_df`` is scanned twice. Texts with identical
    trigram sets always match.
    """
    num_bands, band_size = choose_lsh_parameters(reference_df.count(), threshold)

    def assign_buckets(df: DataFrame, text_column: str) -> DataFrame:
        trigram_hashes = transform(
            trigrams(text_column), lambda trigram: xxhash64(trigram)
        )
        eligible_df = repartition_for_fan_out(
            df.toDF(text_column).filter(length(text_column) >= 3), text_column
        )
        return eligible_df.select(
            text_column,
            explode(_band_keys(trigram_hashes, num_bands, band_size)).alias("bucket"),
        )

    index = materialize(assign_buckets(reference_df, "known"), "bands")
    # Estimate pairs as the squared bucket size, since both sides of the join are likely to be equally skewed.
    pair_counts = (
        index.groupBy("bucket")
        .agg((count("*") ** 2).alias("count"))
        .filter(col("count") > 1)
    )
    collisions = join_salted(
        assign_buckets(query_df, "text"),
        index,
        ["bucket"],
        key_counts=pair_counts,
        spread=xxhash64("text"),
    )
    candidates = collisions.select("text", "known").distinct()
    trigram_sets = with_columns_evaluated_once(
        candidates, a=trigrams("text"), b=trigrams("known")
    )
    similarity = size(array_intersect("a", "b")) / size(array_union("a", "b"))
    return trigram_sets.select("text", "known", similarity.alias("similarity")).filter(
        col("similarity") >= threshold
    )


def _band_keys(element_hashes: Column, num_bands: int, band_size: int) -> Column:
    """Compute one LSH key per band for a non-empty hash set. Hundreds of MinHashes per row are far cheaper in NumPy."""
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(num_bands, band_size), dtype=np.uint64
    ) | np.uint64(1)

    def compute_band_keys(hash_sets):
        lengths = hash_sets.value_lengths().to_numpy()
        elements = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = np.cumsum(lengths) - lengths
        keys = np.zeros((num_bands, len(hash_sets)), np.uint64)
        for key, band in zip(keys, multipliers, strict=True):
            for multiplier in band:
                key += np.minimum.reduceat(elements * multiplier, offsets)
        return pa.ListArray.from_arrays(
            np.arange(len(hash_sets) + 1) * num_bands, keys.T.ravel().view(np.int64)
        )

    return arrow_udf(compute_band_keys, "array<bigint>")(element_hashes)
