"""Jaccard similarity self-join and near-duplicate removal using MinHash LSH banding on word n-gram sets.

1. Exact duplicates are collapsed first, so many copies cost the same as one text.
2. Only ids are shuffled on the band hashes. Buckets with the same minimum id form one *group*, so a text is shuffled
   once per group instead of once per band.
3. In a group that is too large for one task, the texts close to its centre form a clique (a *core*), which
   :mod:`zoneflow.llm.cores` verifies in linear time.
4. For the remaining pairs, each group is partitioned into blocks of bounded size. A task compares a pair of blocks (a
   *tile*) on their full n-gram sets. A pair of texts that occurs in several groups is counted only in the first.
5. Tasks emit each text's link count and one spanning forest edge, never the pairs themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    startswith,
    struct,
    unhex,
    when,
    xxhash64,
)

from zoneflow.llm.cores import core_links, with_cores
from zoneflow.llm.minhash import Banding, ngram_hashes, intersection_sizes
from zoneflow.llm.tasks import (
    SLICE_SIZE,
    matrix_to_lists,
    sliced_udf,
    sanitize_text,
    unique_column_name,
)
from zoneflow.operators.components import connected_components
from zoneflow.operators.joins import join_lookup
from zoneflow.session import get_shuffle_partitions
from zoneflow.sources.scratch import materialize, materialize_result

_TILE_KEYS = ["group", "low", "high"]
_BATCH_SIZE = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking texts whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with much higher probability. A block holds about ``block_bytes`` of text, or ``block_texts`` short texts.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 288
    block_bytes: int = 6 << 20
    block_texts: int = 2048


def jaccard_join(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster similar documents and return one row per integer key.

    ``class_id`` is the minimum key in the document's connected component, and ``n_links`` is the number of other
    documents it links to.

    The full text is split on ASCII whitespace and compared in lowercase. A text with fewer than n words links only to
    texts with the same words, so null, empty and blank texts form one cluster. Rows with the same key are deduplicated,
    keeping the text with the smallest digest. Rows with a null key are skipped. Empty input gives empty output.
    Other columns are ignored.
    """
    clusters = _cluster_documents(documents, settings, key, text, count_links=True)
    return clusters.select(col("id").alias(key), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` cluster, the one with the smallest key, plus all rows with a null key."""
    representatives = _cluster_documents(
        documents, settings, key, text, count_links=False
    ).filter(col("id") == col("class_id"))
    temp_cols = [unique_column_name(documents, prefix) for prefix in ("id", "digest")]
    is_representative = (col(key) == col(temp_cols[0])) & _matches_digest(
        text, temp_cols[1]
    )
    matched_df = documents.join(
        representatives.select("id", "digest").toDF(*temp_cols).hint("merge"),
        is_representative,
        "left_semi",
    )
    return matched_df.dropDuplicates([key]).union(documents.filter(col(key).isNull()))


def _digest(text: str) -> Column:
    return unhex(md5(sanitize_text(text)))


def _matches_digest(text: str, digest: str) -> Column:
    """Test digest equality in a form Spark does not use as a join key, so the result stays partitioned by id alone."""
    return startswith(col(digest), _digest(text))


def _cluster_documents(
    documents: DataFrame,
    settings: JaccardSettings,
    key: str,
    text: str,
    count_links: bool,
) -> DataFrame:
    """Materialize each document's ``id``, ``digest`` and ``class_id``, plus ``n_links`` if ``count_links`` is set."""
    rows = documents.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    ).dropna()

    def build_clusters() -> DataFrame:
        sketches = materialize(_compute_sketches(rows, settings), "sketches")
        representatives = sketches.groupBy("digest").agg(
            F.min("id").alias("holder"), count("*").alias("copies")
        )
        members = materialize(
            join_lookup(sketches.drop("buckets"), representatives, ["digest"]),
            "members",
        )
        distinct_texts = members.filter(col("id") == col("holder"))
        candidates = _find_candidates(
            distinct_texts.join(sketches.select("id", "buckets"), "id"), settings
        )
        edges = materialize(
            _verify_candidates(rows, candidates, settings, count_links), "links"
        )

        components = connected_components(
            edges.filter(col("id") != col("root")).select("id", "root")
        )
        link_counts = edges.groupBy(col("id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        cluster_lookup = components.join(link_counts, "node").withColumnRenamed(
            "node", "holder"
        )
        joined = join_lookup(members, cluster_lookup, ["holder"], "left")
        count_cols = (
            [(col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")]
            if count_links
            else []
        )
        return joined.select(
            "id",
            "digest",
            coalesce("component", "holder").alias("class_id"),
            *count_cols,
        )

    return materialize_result(documents.sparkSession, build_clusters, "classes")


def _compute_sketches(rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute the text ``digest``, size in ``bytes`` and LSH ``buckets`` for each ``id``."""
    banding = Banding.for_recall(
        settings.threshold, settings.recall, settings.max_hashes
    )

    def compute_buckets(texts: pa.Array) -> pa.ListArray:
        return matrix_to_lists(banding.buckets(*ngram_hashes(texts, settings.n)))

    buckets = sliced_udf(compute_buckets, "array<long>", SLICE_SIZE // 2)("text")
    sketch = struct(
        _digest("text").alias("digest"),
        octet_length("text").alias("bytes"),
        buckets.alias("buckets"),
    )
    row_sketches = rows.select("id", sketch.alias("sketch"))
    return (
        row_sketches.groupBy("id")
        .agg(F.min("sketch").alias("least"))
        .select("id", "least.*")
    )


def _find_candidates(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return distinct texts that share a bucket, with their block ``load``, ``groups`` and each group's total load."""
    entries = texts.select("id", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("group"), count("*").alias("texts")
    )
    grouped = join_lookup(
        entries, buckets.filter(col("texts") > 1).drop("texts"), ["bucket"]
    )
    memberships = grouped.groupBy("id").agg(collect_set("group").alias("groups"))
    min_load = math.ceil(settings.block_bytes / settings.block_texts)
    load = least(greatest("bytes", lit(min_load)), lit(settings.block_bytes)).alias(
        "load"
    )
    memberships = materialize(
        memberships.join(texts.select("id", "digest", "copies", load), "id"), "groups"
    )

    exploded = memberships.withColumn("group", explode("groups"))
    with_totals = join_lookup(
        exploded, exploded.groupBy("group").agg(F.sum("load").alias("total")), ["group"]
    )
    groups = collect_list(struct("total", "group")).alias("groups")
    return with_totals.groupBy("id", "digest", "copies", "load").agg(groups)


def _blocks(load: Column, settings: JaccardSettings) -> Column:
    return ceil(load / settings.block_bytes)


def _verify_candidates(
    rows: DataFrame, candidates: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Return verified (``id``, ``root``) edges. With ``count_links``, ``links`` sums to each text's link count."""
    is_candidate = (rows["id"] == col("wanted")) & _matches_digest("text", "digest")
    candidate_lookup = candidates.withColumnRenamed("id", "wanted").hint("shuffle_hash")
    candidate_texts = materialize(
        rows.join(candidate_lookup, is_candidate)
        .dropDuplicates(["id"])
        .drop("wanted", "digest"),
        "candidates",
    )

    largest_group = array_max("groups")
    num_blocks = _blocks(largest_group["total"], settings)
    multi_block_df = candidate_texts.filter(num_blocks > 1).withColumns(
        {"family": largest_group["group"], "blocks": num_blocks}
    )
    multi_block_df = materialize(
        with_cores(multi_block_df, settings.n, settings.threshold, count_links), "cores"
    )
    texts = multi_block_df.unionByName(
        candidate_texts.filter(num_blocks == 1), allowMissingColumns=True
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, settings)

    # Fix the partition count, because AQE would coalesce partitions by size and ignore the quadratic comparison cost.
    tiles = _tiles(texts, settings).repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_KEYS
    )
    return (
        tiles.groupBy(*_TILE_KEYS)
        .applyInArrow(compare_tile, "id long, root long, links long")
        .union(core_links(multi_block_df))
    )


def _tiles(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Replicate each text once per block that its own block must be compared with, in each of its groups.

    A group's largest core fills the *inner* blocks, which are numbered last and need no comparison with each other.
    """
    exploded = texts.select(
        *texts.drop("groups").columns,
        col("groups.group").alias("groups"),
        inline("groups"),
    )
    cores = (
        exploded.dropna(subset="core")
        .groupBy("group", "core")
        .agg(F.sum("load").alias("load"))
    )
    largest_cores = materialize(
        cores.groupBy("group").agg(F.max(struct("load", "core")).alias("inner")),
        "inner-cores",
    )

    is_inner = col("core") == col("inner.core")
    inner_load = coalesce("inner.load", lit(0))
    num_inner = _blocks(inner_load, settings)
    num_outer = _blocks(col("total") - inner_load, settings)
    block = when(is_inner, num_outer + pmod(xxhash64("id"), num_inner)).otherwise(
        pmod(xxhash64("id"), num_outer)
    )
    num_tiles = when(is_inner, num_outer).otherwise(num_outer + num_inner)
    with_blocks = join_lookup(exploded, largest_cores, ["group"], "left").withColumn(
        "block", block
    )
    replicated = with_blocks.withColumn(
        "other", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return replicated.select(
        "group", low, high, "block", "id", "copies", "core", "groups", "text"
    )


def _compare_blocks(tile: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Return each linked text's count of linked documents and the minimum id of its component within the tile."""
    tile = tile.sort_by("block").combine_chunks()
    group, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    groups = tile["groups"].chunk(0)
    split = np.searchsorted(tile["block"].to_numpy(), high)
    left = slice(0, split if low < high else len(ids))
    right = slice(split, len(ids))

    adjacency = np.zeros((len(ids), len(ids)), bool)
    overlaps, sizes = intersection_sizes(
        *ngram_hashes(tile["text"].chunk(0), settings.n), left, right
    )
    for start in range(0, len(overlaps), _BATCH_SIZE):
        batch = slice(start, min(start + _BATCH_SIZE, len(overlaps)))
        adjacency[batch, right] = (
            overlaps[batch] / (sizes[batch, None] + sizes[right] - overlaps[batch])
            >= settings.threshold
        )
    np.fill_diagonal(adjacency, False)
    # Exclude links within a core, which are already counted.
    cores = tile["core"].chunk(0).dictionary_encode().indices.fill_null(-1).to_numpy()
    adjacency &= (cores[:, None] != cores) | (cores < 0)

    memberships = groups.values.to_numpy()
    earlier_idx = np.flatnonzero(memberships < group)
    if len(earlier_idx) and adjacency.any():
        shared_group_counts, _ = intersection_sizes(
            memberships[earlier_idx],
            np.searchsorted(earlier_idx, groups.offsets.to_numpy()),
            left,
            right,
        )
        adjacency[left, right] &= shared_group_counts == 0
    adjacency = adjacency | adjacency.T
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    link_counts = np.array(
        [copies[adjacency[row]].sum() for row in linked_idx], np.int64
    )
    return pa.table(
        {
            "id": ids[linked_idx],
            "root": _connected_components(adjacency, ids, linked_idx)[linked_idx],
            "links": link_counts,
        }
    )


def _connected_components(
    adjacency: np.ndarray, ids: np.ndarray, start_nodes: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's connected component, using breadth-first search on an adjacency matrix."""
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in start_nodes[np.argsort(ids[start_nodes])]:
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
