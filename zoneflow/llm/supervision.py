"""Shared classifier utilities: holdout folds, bounded sampling of labelled examples, and isotonic calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from zoneflow.llm.tasks import collect_arrays, sanitize_text

DECISION_THRESHOLD = 0.3

# Isotonic steps are flat. Blending in a sigmoid with this weight preserves the raw score ranking and avoids 0 and 1.
_SMOOTHING_FRACTION = 0.002


def in_fold(key_col: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key string modulo ``num_folds`` equals ``fold``. Null keys are in no fold."""
    return (crc32(col(key_col).cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled keys by hash and return their documents' ``key``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, and a key with both is labelled 1. The limit keeps the labels small enough
    to broadcast, which avoids shuffling the text.
    """
    non_null_labels = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    ).dropna()
    labels_by_key = (
        non_null_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = labels_by_key.orderBy(xxhash64("key"), "key").limit(max_examples)
    texts = documents.select(col(key_col).alias("key"), col(text_col).alias("text"))
    return texts.join(broadcast(sampled_labels), "key").select(
        "key", sanitize_text("text").alias("text"), "label"
    )


class Calibration(NamedTuple):
    """A monotonically increasing, piecewise linear mapping from raw scores to the probability of label 1."""

    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit an isotonic regression by pooling adjacent violators. With no examples, all probabilities are near 0."""
        if not len(scores):
            return cls(np.zeros(1), np.zeros(1))
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools = []
        for high, positives, count in zip(
            unique_scores,
            np.bincount(inverse, labels),
            np.bincount(inverse),
            strict=True,
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((low, high, positives, count))
        pools = np.array(pools)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    @classmethod
    def of_examples(cls, scored_df: DataFrame) -> Calibration:
        """Fit on the output of :func:`sample_labelled_examples` with an added ``score``, deduplicated by key."""
        return cls.fit(
            *collect_arrays(
                scored_df.groupBy("key").agg(F.max("score"), F.max("label")).drop("key")
            )
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        sigmoid = (1 + np.tanh(scores)) / 2
        return (1 - _SMOOTHING_FRACTION) * np.interp(
            scores, self.knots, self.chances
        ) + _SMOOTHING_FRACTION * sigmoid
