"""Test pivot-index vector search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tests.llm.support import assert_matches_statement, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from zoneflow.llm import search as search_module
from zoneflow.llm.queries import nearest_embeddings
from zoneflow.llm.search import (
    Block,
    build_pivot_index,
    pivot_distances,
    quantize,
    search,
)


def brute_force_top_k(vectors, query_id, k):
    ranked = sorted(
        (-int(vectors[query_id] @ vector), vec_id)
        for vec_id, vector in enumerate(vectors)
        if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
    ]


def test_nearest_embeddings_match_reference_sql(spark, medium_tables):
    assert_matches_statement(
        nearest_embeddings(spark, medium_tables), "nearest_embeddings", medium_tables
    )


def test_bounds_prune_most_clustered_vectors_without_losing_recall():
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(20, 32))
    centers *= 1000 / np.linalg.norm(centers, axis=1, keepdims=True)
    vectors = (centers[np.arange(5000) % 20] + rng.normal(0, 10, (5000, 32))).astype(
        np.int64
    )
    distances = pivot_distances(vectors, vectors[:16].astype(float))
    block = Block.of(np.arange(5000), vectors, distances)
    for query_id in range(0, 5000, 499):
        ids, scores, num_scored = block.best(
            query_id, vectors[query_id], distances[query_id], 5
        )
        assert list(zip(ids, scores, strict=True)) == [
            row[2:] for row in brute_force_top_k(vectors, query_id, 5)
        ]
        assert num_scored < 500


def test_search_handles_ties_and_unequal_norms_across_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (900, 3)) * rng.choice([0, 1, 1, 10**8], (900, 1))
    vectors[::3] = [1, 1, 1]
    df = create_df(
        spark, "vec_id bigint, embedding array<bigint>", enumerate(vectors.tolist())
    )
    result_df = search(
        build_pivot_index(df), df.filter("vec_id % 4 = 0"), k=3, block_size=100
    )
    assert collect_sorted_rows(result_df) == [
        row
        for query_id in range(0, 900, 4)
        for row in brute_force_top_k(vectors, query_id, 3)
    ]


def test_heavily_duplicated_rows_are_split_across_blocks(spark, monkeypatch):
    df = create_df(
        spark,
        "vec_id bigint, embedding array<bigint>",
        [(0, [1, 2]), *[(1, [3, 4])] * 999],
    )
    pivot_index = build_pivot_index(df)
    query_df = df.filter("vec_id = 0")
    assert collect_sorted_rows(search(pivot_index, query_df, k=2, block_size=100)) == [
        (0, 1, 1, 11),
        (0, 2, 1, 11),
    ]

    def block_size_as_score(_queries, candidates, _k):
        return pa.table({"query_id": [0], "id": [0], "score": [len(candidates)]})

    monkeypatch.setattr(search_module, "_search_tile", block_size_as_score)
    assert 100 <= search(pivot_index, query_df, k=1, block_size=100).first().score < 150


def test_search_handles_edge_case_rows_and_empty_input(spark):
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
        (11, [1e30]),
        (None, [9.0]),
    ]
    rows = [
        *[(0, [1.0, -0.1])] * 2,
        *[(1, [2.0])] * 2,
        (2, []),
        (3, [0.0, 1.0, 5.0]),
        *invalid_rows,
    ]
    df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<float>", rows),
        "id",
        "vector",
        "score",
    )
    df = df.withColumn("embedding", quantize("embedding", 2))
    pivot_index = build_pivot_index(df)
    result_df = search(pivot_index, df.filter(~col("vec_id").between(1, 3)), k=5)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 8),
        (0, 2, 1, 8),
        (0, 3, 2, 0),
        (0, 4, 3, -2),
    ]
    assert search(pivot_index, df.limit(0), k=5).collect() == []
    assert search(build_pivot_index(df.limit(0)), df, k=5).collect() == []
