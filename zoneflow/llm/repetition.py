"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines.

The rules follow Rae et al., "Scaling language models" (2021), appendix A. Each text is evaluated independently, so the
operator runs in a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from zoneflow.llm.tasks import (
    matrix_to_lists,
    sliced_udf,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from zoneflow.llm.words import (
    ROLLING_HASH_BASE,
    TokenizedTexts,
    get_string_buffers,
    mix64,
    split_words,
    sum_segments,
)

SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, line_coverage double, ngram_coverage array<double>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. All are inclusive: a text exactly at a threshold passes.

    The base rule requires at least ``min_words`` words, with at most ``max_repeated_percent`` of them in a repeated
    n-gram of ``window`` words. Coverage is a fraction of word characters: it counts every occurrence of a repeated
    n-gram, and every occurrence of a line after the first. ``max_ngram_coverage`` holds (n, threshold) pairs.
    """

    min_words: int = 10
    window: int = 5
    max_repeated_percent: int = 20
    max_line_coverage: float = 0.2
    max_ngram_coverage: tuple[tuple[int, float], ...] = (
        (2, 0.7),
        (3, 0.6),
        (4, 0.5),
        (5, 0.35),
        (7, 0.3),
        (10, 0.25),
    )


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add counts and coverage metrics for each full text, and a ``kept`` flag for texts that pass the rules.

    Words are split on ASCII whitespace and lines on line feeds; both are compared without normalization. Lines with no
    words are ignored. ``ngram_coverage`` has one fraction per entry in ``rules.max_ngram_coverage``.

    A null or empty text has zero counts and fails the base rule. Every row is evaluated, including duplicates, and
    empty input yields empty output. Other columns of any type pass through unless an output column has the same name.
    """
    return with_struct_fields(documents, _repetition_result_column(text, rules))


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`check_repetition`, with their columns unchanged."""
    return documents.filter(_repetition_result_column(text, rules)["kept"])


def _repetition_result_column(text: str, rules: RepetitionRules) -> Column:
    return sliced_udf(lambda texts: _evaluate_rules(texts, rules), _RESULT_SCHEMA)(
        sanitize_text(col(text))
    )


def _evaluate_rules(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = split_words(texts)
    n_words = words.counts()
    lengths = pc.utf8_length(words.distinct).to_numpy().take(words.codes)
    word_chars = sum_segments(lengths, words.bounds)
    word_bytes, byte_offsets = get_string_buffers(words.distinct)
    symbol_counts = sum_segments(np.isin(word_bytes, list(SYMBOLS)), byte_offsets)

    ngram_sizes, thresholds = zip(*rules.max_ngram_coverage, strict=True)
    covered = dict(find_repeated_ngram_positions(words, [rules.window, *ngram_sizes]))
    n_repeat_words = np.diff(np.searchsorted(covered[rules.window], words.bounds))
    covered_chars = [
        sum_segments(lengths[covered[n]], np.searchsorted(covered[n], words.bounds))
        for n in ngram_sizes
    ]
    ngram_coverage = np.column_stack(covered_chars) / np.maximum(word_chars, 1)[:, None]
    n_dup_lines, dup_line_chars = count_duplicate_lines(texts)
    line_coverage = dup_line_chars / np.maximum(word_chars, 1)

    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )
    return struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=sum_segments(symbol_counts.take(words.codes), words.bounds),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (ngram_coverage <= thresholds).all(axis=1)
        & (line_coverage <= rules.max_line_coverage),
        line_coverage=line_coverage,
        ngram_coverage=matrix_to_lists(ngram_coverage),
    )


def find_repeated_ngram_positions(
    words: TokenizedTexts, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each n >= 2 in ``ngram_sizes``, yield n and the sorted positions of words in n-grams repeated within a text.

    A rolling hash extends each n-gram by one word per iteration. Only a repeated n-gram can be the prefix of a longer
    repeated one, so in typical text the candidates are pruned within a few iterations.
    """
    text_ids = words.owners()
    word_hashes = mix64(np.arange(len(words.distinct))).take(words.codes)
    starts = np.arange(len(word_hashes))
    hashes = (
        mix64(~np.arange(len(words.bounds))).take(text_ids) * ROLLING_HASH_BASE
        + word_hashes
    )
    for n in range(2, max(ngram_sizes) + 1):
        in_bounds = starts + n <= words.bounds[1:].take(text_ids.take(starts))
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes.take(
            starts + n - 1
        )
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids).take(ngram_ids) > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if n in ngram_sizes:
            is_covered = np.zeros(len(word_hashes), bool)
            for shift in range(n):
                is_covered[starts + shift] = True
            yield n, np.flatnonzero(is_covered)


def count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters in those lines."""
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    text_ids = lines.owners()
    _, first_indices = np.unique(
        text_ids * len(lines.distinct) + lines.codes, return_index=True
    )
    duplicate_indices = np.delete(np.arange(len(text_ids)), first_indices)
    words = split_words(lines.distinct.take(lines.codes[duplicate_indices]))
    char_counts = sum_segments(
        pc.utf8_length(words.distinct).to_numpy().take(words.codes), words.bounds
    )
    offsets = np.searchsorted(duplicate_indices, lines.bounds)
    return sum_segments(char_counts > 0, offsets), sum_segments(char_counts, offsets)
