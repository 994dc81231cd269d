"""Test packing plans against exhaustive search and lower bounds, and packed chunks against their source documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from zoneflow.llm.layouts import solve_knapsack, plan_layouts, solve_packing_lp
from zoneflow.llm.packing import tokenize_and_chunk, pack_sequences
from zoneflow.llm.queries import packed_pieces, read_corpus_table


def validate_and_count_planned_sequences(histogram, capacity):
    """Assert that the plan assigns every chunk exactly once within capacity, and return its sequence count."""
    layouts = plan_layouts(histogram, capacity)
    assigned_counts = Counter()
    for contents, num_sequences in layouts:
        assert sum(length * count for length, count in contents) <= capacity
        assigned_counts.update(
            {length: count * num_sequences for length, count in contents}
        )
    assert assigned_counts == histogram
    return sum(layout.sequences for layout in layouts)


def validate_and_count_packed_sequences(chunks, capacity):
    """Assert that sequences start at offset 0 with no gaps, overlaps or overflow, and return the sequence count."""
    next_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == next_offsets[chunk.sequence_id] <= capacity - chunk.length
        )
        next_offsets[chunk.sequence_id] += chunk.length
    return len(next_offsets)


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_max_value_configuration(seed):
    prices = np.arange(9) * np.random.default_rng(seed).uniform(0.5, 1, 9)
    max_value = max(
        prices[list(sizes)].sum()
        for sizes in combinations_with_replacement(range(9), 8)
        if sum(sizes) <= 8
    )
    solution = solve_knapsack(prices)
    assert sum(solution) <= 8 and prices[list(solution)].sum() == pytest.approx(
        max_value
    )


def test_packing_lp_meets_demand_near_lower_bound():
    demand = np.append(
        0, np.random.default_rng(0).integers(0, 5000, 64) // np.arange(1, 65)
    )
    amounts = solve_packing_lp(demand)
    assert sum(
        amount * np.bincount(sizes, minlength=65) for sizes, amount in amounts.items()
    ) == pytest.approx(demand)
    assert sum(amounts.values()) <= 1.005 * demand @ np.arange(65) / 64


@pytest.mark.parametrize("scale", [1, 10**10])
def test_plan_is_optimal_on_best_fit_decreasing_worst_case(scale):
    assert (
        validate_and_count_planned_sequences(
            {51: 60 * scale, 27: 60 * scale, 26: 60 * scale, 23: 120 * scale}, 100
        )
        == 90 * scale
    )


def test_lognormal_lengths_pack_near_lower_bound():
    rng = random.Random(1)
    lengths = [
        min(4096, math.ceil(rng.lognormvariate(6.4, 1.1))) for _ in range(30_000)
    ]
    assert (
        validate_and_count_planned_sequences(Counter(lengths), 4096)
        <= 1.001 * sum(lengths) / 4096
    )


@pytest.mark.parametrize(
    ("histogram", "fewest"),
    [({}, 0), ({1: 10_000}, 3), ({2049: 7}, 7), ({1366: 9, 4096: 1}, 6)],
)
def test_plan_is_optimal_for_edge_case_histograms(histogram, fewest):
    assert validate_and_count_planned_sequences(histogram, 4096) == fewest


def test_chunks_reassemble_into_source_documents(spark, codec, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]
    df = with_conflicting_columns(
        documents(spark, texts), "piece", "new_ids", "row", "bucket", "offset"
    )
    packed_df = pack_sequences(tokenize_and_chunk(df, codec, 64, end_id=1), 64)
    assert_columns_preserved(packed_df, "new_ids", "row", "bucket")
    chunks = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        assert (
            chunk.start == 64 * chunk.piece == len(tokens_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert validate_and_count_packed_sequences(chunks, 64) == math.ceil(
        sum(map(len, tokens_by_doc.values())) / 64
    )


def test_packing_handles_skew_duplicates_and_missing_lengths(spark):
    rows = (
        [(i % 1500, 3) for i in range(3000)]
        + [(None, 1)] * 1000
        + [(-1, None), (-2, 0)]
    )
    df = create_df(spark, "id int, length int", rows)
    packed_df = pack_sequences(df, 10)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_sequences(df.repartition(7), 10)
    )
    assert collect_sorted_rows(packed_df.filter("sequence_id IS NULL")) == [
        (-2, 0, None, None),
        (-1, None, None, None),
    ]
    assert (
        validate_and_count_packed_sequences(
            packed_df.filter("length > 0").collect(), 10
        )
        == 1000
    )


def test_packing_accepts_empty_input_and_rejects_oversized_chunks(spark, codec):
    assert (
        pack_sequences(
            tokenize_and_chunk(documents(spark, []), codec, 8, end_id=1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_sequences(create_df(spark, "length int", [(99,)]), 8)


def test_packing_manifest_matches_sample_documents(spark, tokenizer, small_tables):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        ids = np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for index, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, index, 4096 * index, len(chunk), zlib.crc32(chunk))
            )
    chunks = packed_pieces(spark, small_tables).collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected
    assert (
        validate_and_count_packed_sequences(chunks, 4096)
        <= math.ceil(sum(chunk.length for chunk in chunks) / 4096) + 1
    )
