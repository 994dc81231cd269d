"""Test repetition metrics against a brute-force reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, unhex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from zoneflow.llm.queries import read_corpus_table, repetition_verdicts
from zoneflow.llm.repetition import RepetitionRules, check_repetition, drop_repetitive


def words_in_repeated_ngrams(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[position] for position in positions]


def assert_repetition_metrics(row, text):
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    word_chars = len("".join(words))
    n_repeat_words = len(words_in_repeated_ngrams(words, 5))
    assert (row.n_words, row.word_chars, row.n_repeat_words) == (
        len(words),
        word_chars,
        n_repeat_words,
    )
    assert row.n_symbols == sum(map((text or "").count, "#*$%&|<>"))
    assert row.n_dup_lines == line_counts.total() - len(line_counts)
    assert row.base_failed == (
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    )
    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    dup_ngram_chars = [
        len("".join(words_in_repeated_ngrams(words, n)))
        for n, _ in RepetitionRules().max_ngram_coverage
    ]
    expected_coverage = [
        count / max(word_chars, 1) for count in (dup_line_chars, *dup_ngram_chars)
    ]
    assert [row.line_coverage, *row.ngram_coverage] == pytest.approx(expected_coverage)


def test_counts_and_coverage_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "é#", "bb", " ", " ", " ", "\n", "\r"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)
    ]
    for row in check_repetition(documents(spark, texts)).collect():
        assert_repetition_metrics(row, row.text)


def test_sample_document_metrics_match_brute_force(spark, small_tables):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    for row in repetition_verdicts(spark, small_tables).collect():
        assert_repetition_metrics(row, texts.pop(row.doc_id))
    assert not texts


def test_each_rule_rejects_only_past_its_threshold(spark):
    def unique_words(count):
        return " ".join(map(str, range(count)))

    expected = {
        unique_words(9): (True, False),
        unique_words(10): (False, True),
        f"a b c d e {unique_words(40)} a b c d e": (False, True),
        f"a b c d e {unique_words(39)} a b c d e": (True, False),
        " ".join(f"buy now {i}" for i in range(10)): (False, False),
        f"Subscribe!\n{unique_words(10)}\nSubscribe!": (False, False),
    }
    rows = check_repetition(documents(spark, expected)).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == expected


def test_handles_conflicting_columns_empty_input_and_invalid_utf8(spark):
    df = with_conflicting_columns(
        documents(spark, [random_text(1, 50), None]), "fields", "kept"
    )
    assert_columns_preserved(check_repetition(df), "fields")
    assert_columns_preserved(drop_repetitive(df), "fields", "kept")
    assert collect_sorted_rows(drop_repetitive(df), "doc_id") == [(0,)]
    assert check_repetition(df.limit(0)).collect() == []
    # Deliberately invalid UTF-8.
    malformed_df = df.withColumn("text", unhex(lit("61ff2062")).cast("string"))
    assert check_repetition(malformed_df).select("n_words", "word_chars").first() == (
        2,
        3,
    )
