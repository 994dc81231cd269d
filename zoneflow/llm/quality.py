"""Quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear model. The
normal equations are accumulated per partition and solved once. Isotonic calibration is fitted to leave-one-out
scores, which have a closed form for ridge regression, so no hold-out set is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, lit, stddev_pop

from zoneflow.llm.repetition import find_repeated_ngram_positions, count_duplicate_lines
from zoneflow.llm.supervision import (
    DECISION_THRESHOLD,
    Calibration,
    sample_labelled_examples,
)
from zoneflow.llm.tasks import (
    lists_to_matrix,
    matrix_to_lists,
    sliced_udf,
    struct_array,
    sum_over_partitions,
    sanitize_text,
    with_struct_fields,
)
from zoneflow.llm.words import get_string_buffers, split_words, sum_segments
from zoneflow.sources.scratch import materialize, working_scope

_SENTENCE_PUNCTUATION = ".,;:?"
_OTHER_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
)
_NUM_STATISTICS = 16
# Clip z-scores to this magnitude so that outlier texts still have neighbors under the kernel.
_MAX_Z_SCORE = 5
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. ``max_examples`` caps the training set; the kernel ``bandwidth`` is in standard deviations."""

    max_examples: int = 200_000
    features: int = 512
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel on standardized statistics."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.center) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Fitted feature map, ridge weights and calibration from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute length, word shape, vocabulary, punctuation and repetition statistics per text, without a word list."""
    words = split_words(texts)
    n_words = np.maximum(words.counts(), 1)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_bytes, byte_offsets = get_string_buffers(words.distinct)

    def mean_over_words(values: np.ndarray | pa.Array) -> np.ndarray:
        return (
            sum_segments(np.asarray(values).take(words.codes), words.bounds) / n_words
        )

    def fraction_containing(characters: str) -> np.ndarray:
        return mean_over_words(
            sum_segments(np.isin(word_bytes, list(characters.encode())), byte_offsets)
            > 0
        )

    term_keys, term_counts = np.unique(
        words.owners() * len(lengths) + words.codes, return_counts=True
    )
    term_offsets = np.searchsorted(term_keys, np.arange(len(texts) + 1) * len(lengths))
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    ratios = [
        mean_over_words(lengths <= 3),
        mean_over_words(lengths >= 12),
        mean_over_words(pc.utf8_is_upper(words.distinct)),
        mean_over_words(pc.utf8_is_title(words.distinct)),
        mean_over_words(pc.and_(pc.utf8_is_alpha(words.distinct), lengths <= 3)),
        fraction_containing(string.digits),
        fraction_containing(_SENTENCE_PUNCTUATION),
        fraction_containing(_OTHER_PUNCTUATION),
        sum_segments(term_counts * (term_counts - 1), term_offsets) / n_words**2,
        count_duplicate_lines(texts)[0] / n_lines,
        *(
            np.diff(np.searchsorted(covered, words.bounds)) / n_words
            for _, covered in find_repeated_ngram_positions(words, (2, 5))
        ),
    ]
    length_stats = [words.counts(), n_words / n_lines, mean_over_words(lengths)]
    lexical_diversity = np.log1p(np.diff(term_offsets)) / np.log1p(n_words)
    return np.column_stack(
        [*np.sqrt(ratios), *np.log1p(length_stats), lexical_diversity]
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit and calibrate the model on labelled documents. Scores are nearly constant if either class is missing."""
    examples = sample_labelled_examples(
        documents, labels, label, settings.max_examples, key, text
    )
    stats_udf = sliced_udf(
        lambda texts: matrix_to_lists(compute_text_statistics(texts)), "array<double>"
    )
    with working_scope():
        examples = materialize(
            examples.select("key", stats_udf("text").alias("statistics"), "label"),
            "statistics",
        )
        feature_map = _sample_fourier_features(examples, settings)
        gram, moments = _build_normal_equations(examples, feature_map)
        # Avoid OpenBLAS's threaded LU solver: it can deadlock in a process that has forked, as a Spark driver has.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + settings.ridge) @ eigenvectors.T
        weights = inverse @ moments

        def score_leave_one_out(statistics: pa.Array, targets: pa.Array) -> pa.Array:
            scores = []
            for features, batch_targets in _featurize_batches(
                [pa.record_batch({"statistics": statistics, "label": targets})],
                feature_map,
            ):
                leverage = ((features @ inverse) * features).sum(axis=1)
                scores.append(
                    (features @ weights - leverage * batch_targets) / (1 - leverage)
                )
            return pa.array(np.concatenate(scores))

        scored = examples.withColumn(
            "score", arrow_udf(score_leave_one_out, "double")("statistics", "label")
        )
        calibration = Calibration.of_examples(scored)
    return QualityModel(feature_map, weights, calibration)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DECISION_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (probability that the full text is high quality) and ``predicted`` (1 if ``score >= threshold``).

    A null or empty text is scored as having no words. Every row is scored, including duplicates, and empty input
    yields empty output. Other columns are not read and pass through unless an output column has the same name.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        statistics = compute_text_statistics(texts)
        batches = np.split(statistics, range(_BATCH_SIZE, len(texts), _BATCH_SIZE))
        score = model.calibration(
            np.concatenate([model.features(batch) @ model.weights for batch in batches])
        )
        return struct_array(
            score=score, predicted=(score >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        documents,
        sliced_udf(predict, "score double, predicted int")(sanitize_text(text)),
    )


def _sample_fourier_features(
    examples: DataFrame, settings: QualitySettings
) -> FourierFeatures:
    columns = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    moments = examples.agg(
        *(
            coalesce(agg_fn(col), lit(0.0))
            for agg_fn in (avg, stddev_pop)
            for col in columns
        )
    )
    mean, stddev = np.reshape(moments.first(), (2, _NUM_STATISTICS))
    frequencies = np.random.default_rng(settings.seed).normal(
        size=(_NUM_STATISTICS, settings.features // 2)
    )
    return FourierFeatures(
        mean, np.where(stddev > 1e-9, stddev, 1), frequencies / settings.bandwidth
    )


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            rows = batch.slice(start, _BATCH_SIZE)
            yield feature_map(
                lists_to_matrix(rows["statistics"], _NUM_STATISTICS)
            ), rows["label"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    dim = 2 * feature_map.frequencies.shape[1]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((dim, dim + 1))
        for features, targets in _featurize_batches(batches, feature_map):
            sums += features.T @ np.column_stack([features, targets])
        return sums.ravel()

    sums = sum_over_partitions(examples, aggregate_partition, dim * (dim + 1)).reshape(
        dim, dim + 1
    )
    return sums[:, :-1], sums[:, -1]
