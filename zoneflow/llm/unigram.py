"""A unigram language model with add-one smoothing that stays exact for any vocabulary size.

Counts for a bounded number of the most frequent words are sent to every task. Only occurrences of the remaining words
are shuffled to join with their counts. Those words are rare, so none is a hot key. Words are keyed by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10, struct

from zoneflow.llm.tasks import (
    collect_arrays,
    iter_slices,
    list_array,
    struct_array,
    sanitize_text,
)
from zoneflow.llm.words import TokenizedTexts, hash_strings, split_words, sum_segments
from zoneflow.operators.joins import join_lookup
from zoneflow.sources.scratch import materialize

_SLICE_SIZE = 4 << 20
# Sentinel hash for the end-of-text token.
_END_TOKEN = 0


@dataclass(frozen=True)
class FrequentWords:
    """Lookup of frequent word ``hashes`` to log10(count + 1). ``logs`` has a trailing 0 for all other words."""

    hashes: pd.Index
    logs: np.ndarray

    PART_TYPE = (
        "struct<n_tokens: long, n_known: long, log_counts: double, others: array<long>>"
    )

    def part_of(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_tokens``, frequent-token partial score, and remaining token hashes (``others``)."""
        words, hashes = _tokens(texts)
        indices = self.hashes.get_indexer(hashes).take(words.codes)
        unmatched_positions = np.flatnonzero(indices < 0)
        return struct_array(
            n_tokens=words.counts(),
            n_known=sum_segments(indices >= 0, words.bounds),
            log_counts=sum_segments(self.logs.take(indices), words.bounds),
            others=list_array(
                hashes[words.codes[unmatched_positions]],
                np.searchsorted(unmatched_positions, words.bounds),
            ),
        )


@dataclass(frozen=True)
class WordCounts:
    """Total and distinct token counts, plus per-word counts: ``frequent`` in memory and ``rare`` in a DataFrame."""

    tokens: int
    distinct: int
    frequent: FrequentWords
    rare: DataFrame

    def rare_part(
        self, df: DataFrame, row_id_col: str, frequent_stats: Column
    ) -> DataFrame:
        """Join the ``others`` in ``frequent_stats`` to the rare-word counts and return a partial score struct per row.

        ``row_id_col`` must be unique. Rows with no matching rare words are omitted.
        """
        occurrences = df.select(
            col(row_id_col).alias("row"),
            explode(frequent_stats["others"]).alias("word"),
        )
        rare_stats = struct(
            count("*").alias("n_known"),
            F.sum(log10(col("count") + 1)).alias("log_counts"),
        )
        return (
            join_lookup(occurrences, self.rare, ["word"]).groupBy("row").agg(rare_stats)
        )

    def scores(self, frequent_stats: Column, rare_stats: Column) -> dict[str, Column]:
        """Combine both partial scores. ``base_score`` sums log10((count + 1) / (tokens + distinct + 1)) over tokens."""
        log_counts = frequent_stats["log_counts"] + coalesce(
            rare_stats["log_counts"], lit(0)
        )
        return {
            "n_tokens": frequent_stats["n_tokens"],
            "n_known": frequent_stats["n_known"]
            + coalesce(rare_stats["n_known"], lit(0)),
            "train_tokens": lit(self.tokens).cast("long"),
            "base_score": log_counts
            - frequent_stats["n_tokens"]
            * float(np.log10(self.tokens + self.distinct + 1)),
        }


def count_words(
    documents: DataFrame, max_frequent: int = 1 << 19, text_col: str = "text"
) -> WordCounts:
    """Count ASCII-lowercased words across all texts, including one end token per text."""
    partial_counts = documents.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_batches, "word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    # Safe to collect: N tokens produce at most sqrt(2N) distinct counts.
    count_values, num_words = collect_arrays(
        counts.groupBy(col("count").alias("size")).count()
    )
    desc_order = np.argsort(-count_values)
    max_rare_count = int(
        count_values[desc_order][np.cumsum(num_words[desc_order]) > max_frequent].max(
            initial=0
        )
    )
    hashes, frequencies = collect_arrays(counts.where(col("count") > max_rare_count))
    frequent = FrequentWords(pd.Index(hashes), np.append(np.log10(frequencies + 1), 0))
    return WordCounts(
        int(count_values @ num_words),
        int(num_words.sum()),
        frequent,
        counts.where(col("count") <= max_rare_count),
    )


def _tokens(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts, each with an end token appended, and the hash for each token code."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    hashes = np.append(hash_strings(words.distinct).view(np.int64), _END_TOKEN)
    return (
        TokenizedTexts(
            words.distinct, codes, words.bounds + np.arange(len(words.bounds))
        ),
        hashes,
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: pa.Array) -> pa.Table:
        words, hashes = _tokens(texts)
        counts = np.bincount(words.codes, minlength=len(hashes))
        return pa.table({"word": hashes[counts > 0], "count": counts[counts > 0]})

    for batch in batches:
        slice_counts = pa.concat_tables(
            map(count_slice, iter_slices(batch[0], _SLICE_SIZE))
        )
        batch_counts = slice_counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from pa.table(
            {"word": batch_counts["word"], "count": batch_counts["count_sum"]}
        ).to_batches()
