"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_matches_statement,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows
from zoneflow.llm import jaccard
from zoneflow.llm.cores import in_core, majority_ngrams, typical_ngrams
from zoneflow.llm.jaccard import JaccardSettings, drop_near_duplicates, jaccard_join
from zoneflow.llm.minhash import Banding
from zoneflow.llm.queries import near_duplicate_classes


def brute_force_jaccard_join(texts):
    tokenized = [split_words((text or "").lower()) for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    adjacency = [
        [
            other_id
            for other_id, b in enumerate(shingle_sets)
            if 5 * len(a & b) >= 4 * len(a | b)
        ]
        for a in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[other_id] for other_id in neighbors)
            for neighbors in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors) - 1)
        for doc_id, neighbors in enumerate(adjacency)
    ]


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_matches_reference_sql_on_sample_documents(spark, medium_tables):
    assert_matches_statement(
        near_duplicate_classes(spark, medium_tables),
        "near_duplicate_classes",
        medium_tables,
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    bands, rows = banding = Banding.for_recall(0.8, 0.9999, 288)
    assert (
        Banding(bands - 1, rows).recall(0.8) < 0.9999 <= banding.recall(0.8)
        and bands * rows <= 288
    )
    assert Banding(288 // (rows + 1), rows + 1).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_collision_rate_matches_predicted_recall():
    banding = Banding(bands=4, rows=7)
    starts = np.repeat(np.arange(4000) * 1000, 2) + [0, 10] * 4000
    keys = banding.buckets(
        (starts[:, None] + np.arange(90)).ravel(), np.arange(8001) * 90
    )
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.025
    )


@pytest.mark.usefixtures("as_if_huge")
def test_small_blocks_match_brute_force_on_large_cluster_chain_and_threshold_pairs(
    spark,
):
    rng = random.Random(1)
    original = random_text(1, 120).split()
    variants = [
        " ".join("changed" if rng.random() < 0.01 else word for word in original)
        for _ in range(150)
    ]
    chain = [numbered_words(start, start + 100) for start in range(0, 160, 8)]
    boundary_texts = [
        numbered_words(*span)
        for span in [(1000, 1084), (1000, 1104), (2000, 2083), (2000, 2104)]
    ]
    short_texts = [None, "", " \n", "a b", "A\tB", "a b c", "b a"]
    long_texts = [
        random_text(2, 30_000),
        random_text(2, 30_000) + " more",
        random_text(2, 15_000) + " " + random_text(3, 15_000),
    ]
    texts = variants + chain + boundary_texts + short_texts + long_texts
    rng.shuffle(texts)
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts), JaccardSettings(block_texts=16))
    ) == brute_force_jaccard_join(texts)


def test_core_excludes_only_texts_that_could_violate_pairwise_threshold():
    original = numbered_words(0, 40)
    center = majority_ngrams(
        pa.array([f"{original} one one one", f"{original} two", "other words"]), 1
    )
    texts = pa.array([*(numbered_words(0, stop) for stop in (35, 36, 40, 45, 46)), ""])
    assert len(center) == 40 and in_core(texts, center, 1, 0.8).tolist() == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert not in_core(texts, center[:0], 1, 0.8).any()


def test_connected_core_includes_all_neighbors_of_representative_text():
    texts = pa.array([numbered_words(0, stop) for stop in (31, 32, 40, 40, 40, 50, 51)])
    center = typical_ngrams(texts, 1)
    assert len(center) == 40 and in_core(texts, center, 1, 0.8, False).tolist() == [
        False,
        *[True] * 5,
        False,
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_counts_each_edge_once_across_adjacent_cores_with_duplicates_and_outliers(
    spark,
):
    rng, texts = random.Random(2), []
    for start in (0, 14, 28, 500):
        for i in range(60):
            words = numbered_words(start, start + 150).split()
            for position in rng.sample(range(150), rng.choice([1, 1, 1, 2, 3, 5])):
                words[position] = f"edit{i}"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    df = documents(spark, texts)
    settings = JaccardSettings(block_texts=12)
    expected = brute_force_jaccard_join(texts)
    assert collect_sorted_rows(jaccard_join(df, settings)) == expected
    assert collect_sorted_rows(drop_near_duplicates(df, settings), "doc_id") == sorted(
        {(row[1],) for row in expected}
    )


def test_dense_cluster_spanning_many_blocks_skips_pairwise_comparison(
    spark, monkeypatch
):
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(*args):
        tile_row_counts.append((result := original_tiles(*args)).count())
        return result

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    df = documents(spark, [f"{random_text(5, 100)} visitor {i}" for i in range(1000)])
    clusters = jaccard_join(df, JaccardSettings(block_texts=25))
    assert collect_sorted_rows(clusters) == [
        (doc_id, 0, 999) for doc_id in range(1000)
    ] and tile_row_counts == [0]


def test_handles_duplicate_and_null_ids_and_preserves_other_columns(spark):
    text = random_text(4, 100)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (8, "one version"),
        (8, "another"),
        (None, text),
        (None, None),
    ]
    extra_columns = ("id", "digest", "class_id", "group")
    df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), *extra_columns
    )
    assert collect_sorted_rows(jaccard_join(df)) == [(5, 5, 1), (7, 5, 1), (8, 8, 0)]
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(None,), (None,), (5,), (8,)]
    assert_columns_preserved(deduped_df, *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
