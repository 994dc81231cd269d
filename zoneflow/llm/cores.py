"""Link a large group (``family``) of near-duplicates without pairwise comparisons.

A group's *centroid* is the set of c n-grams that occur in most of its texts. If two texts are missing m and m' of those
and have e and e' extra n-grams, their intersection has at least c - m - m' n-grams and their union at most c + e + e'.
So any two texts for which (c - 2m) / (c + 2e) meets the Jaccard threshold also meet it with each other. They form the
group's *core*, a clique: one comparison with the centroid, on full n-gram sets, proves all of a text's edges within it.

When edge counts are not needed, a core only has to be connected and can be much larger. The centroid is then the most
representative text itself, and the core includes every text that meets the threshold with it.

The choice of centroid does not affect the result. A poor one only leaves more texts to be compared pairwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from zoneflow.llm.minhash import distinct_members, ngram_hashes
from zoneflow.llm.words import find_indices
from zoneflow.operators.joins import join_lookup
from zoneflow.session import get_shuffle_partitions


def with_cores(
    texts: DataFrame, n: int, threshold: float, require_clique: bool
) -> DataFrame:
    """Replace each text's ``family`` with its ``core``, which is null if the text is too dissimilar to the centroid.

    Each row has an ``id``, a ``text`` and the number of ``blocks`` its group needs to fit into tasks. The centroid is
    computed from the first block and replicated to all blocks. Without ``require_clique``, a core is only connected.
    """
    salted_df = texts.withColumn("block", pmod(xxhash64("id"), "blocks"))
    schema = (
        texts.drop("family", "blocks").withColumn("core", lit(None).cast("long")).schema
    )

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = (majority_ngrams if require_clique else typical_ngrams)(
            block["text"].combine_chunks(), n
        )
        return (
            block.select(["family", "blocks"])
            .slice(0, 1)
            .append_column("centre", pa.array([centroid.tobytes()]))
        )

    def assign_core(block: pa.Table) -> pa.Table:
        centroid = np.frombuffer(
            b"".join(block["centre"].drop_null().to_pylist()), np.uint64
        )
        text_rows = block.filter(block["centre"].is_null())
        is_outlier = ~in_core(
            text_rows["text"].combine_chunks(), centroid, n, threshold, require_clique
        )
        return text_rows.append_column(
            "core", pa.array(text_rows["family"].to_numpy(), mask=is_outlier)
        ).select(schema.names)

    first_blocks = (
        salted_df.filter(col("block") == 0)
        .select("family", "blocks", "text")
        .groupBy("family")
    )
    centroids_df = first_blocks.applyInArrow(
        compute_centroid, "family long, blocks long, centre binary"
    )
    replicated_df = centroids_df.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    combined_df = salted_df.unionByName(replicated_df, allowMissingColumns=True)
    # Use an explicit partition count: near-duplicates compress so well that AQE would coalesce all their blocks.
    repartitioned_df = combined_df.repartition(
        get_shuffle_partitions(texts.sparkSession), "family", "block"
    )
    return repartitioned_df.groupBy("family", "block").applyInArrow(assign_core, schema)


def core_links(texts: DataFrame) -> DataFrame:
    """For each ``id`` sharing a ``core``, return its minimum id (``root``) and the other members' total ``copies``."""
    members_df = texts.select("id", "copies", "core").dropna()
    cores_df = members_df.groupBy("core").agg(
        F.min("id").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return (
        join_lookup(members_df, cores_df, ["core"])
        .select("id", "root", link_count)
        .filter(col("links") > 0)
    )


def majority_ngrams(texts: pa.Array, n: int) -> np.ndarray:
    """Return the hashes of the n-grams that occur in more than half of the texts."""
    hashes, hash_indices, _ = distinct_members(*ngram_hashes(texts, n))
    return hashes[2 * np.bincount(hash_indices) > len(texts)]


def typical_ngrams(texts: pa.Array, n: int) -> np.ndarray:
    """Return the n-gram hashes of the text with the highest pooled Jaccard similarity to all texts."""
    hashes, hash_indices, text_indices = distinct_members(*ngram_hashes(texts, n))
    intersection_sizes = np.bincount(
        text_indices, np.bincount(hash_indices).take(hash_indices)
    )
    union_sizes = (
        np.bincount(text_indices) * len(texts) + len(text_indices) - intersection_sizes
    )
    return hashes[
        hash_indices[text_indices == np.argmax(intersection_sizes / union_sizes)]
    ]


def in_core(
    texts: pa.Array,
    centroid: np.ndarray,
    n: int,
    threshold: float,
    require_clique: bool = True,
) -> np.ndarray:
    """Flag texts that meet the threshold with the centroid and, if ``require_clique``, with all other flagged texts."""
    hashes, hash_indices, text_indices = distinct_members(*ngram_hashes(texts, n))
    in_centroid = (find_indices(centroid, hashes) < len(centroid)).take(hash_indices)
    shared_counts, extra_counts = (
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (in_centroid, ~in_centroid)
    )
    penalty_factor = 2 if require_clique else 1
    return (len(centroid) - penalty_factor * (len(centroid) - shared_counts)) / (
        len(centroid) + penalty_factor * extra_counts
    ) >= threshold
