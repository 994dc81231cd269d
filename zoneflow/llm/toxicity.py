"""Toxicity classification with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

A text's margin is the difference between its two per-token log-likelihoods. Within class c,

    P(w | v) = (n(v w) - D) / n(v) + backoff(v) * P(w)

where P(w) is based on continuation counts: the number of distinct words that precede w. Duplicate texts do not affect
these counts. Toxic text consists mostly of ordinary words, whose sampling noise would overwhelm the signal from the few
discriminative ones. Class-specific counts are therefore kept only for *marked* n-grams: those significantly associated
with toxic text, and bigrams in which such a word is clearly benign. Word variants that are individually too rare to be
marked are aggregated by stem. All other n-grams are smoothed with backoff counts shared by both classes. This includes
content that happens to occur only in ordinary examples, such as tables or licences, so it cannot outweigh an insult.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    when,
)

from zoneflow.llm.supervision import (
    DECISION_THRESHOLD,
    Calibration,
    sample_labelled_examples,
)
from zoneflow.llm.tasks import (
    collect_arrays,
    iter_slices,
    sliced_udf,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from zoneflow.llm.words import (
    TokenizedTexts,
    find_indices,
    hash_strings,
    split_words,
    sum_segments,
)
from zoneflow.sources.scratch import materialize, working_scope

# Token id for the start and end of every text.
_BOUNDARY = 0
# Number of leading characters used as a word's stem.
_STEM_LENGTH = 4
_COUNTING_SLICE_SIZE = 4 << 20
_CLASSES = ("ordinary", "toxic")
_CONTINUATIONS = ("ordinary_continuations", "toxic_continuations")
_CONTEXTS = ("ordinary_contexts", "toxic_contexts")
_BIGRAM_COLUMNS = ("previous", "word", "stem")
_TRIGRAM_COLUMNS = [*_BIGRAM_COLUMNS, "before", "label", "count"]
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity models.

    ``max_examples`` limits the labelled documents, while ``max_words`` and ``max_pairs`` limit the model size. Words
    beyond the limit map to one out-of-vocabulary token unless they belong to a marked bigram. An n-gram is associated
    with a class when its odds in that class exceed ``min_odds`` times the baseline odds, with a log-likelihood ratio of
    at least ``min_evidence``. An unmarked word seen after fewer than ``min_contexts`` distinct words backs off to its
    stem.
    """

    max_examples: int = 40_000
    max_words: int = 1 << 16
    max_pairs: int = 1 << 16
    discount: float = 0.75
    min_odds: float = 2.0
    min_evidence: float = 7.0
    min_contexts: int = 5


@dataclass(frozen=True)
class BigramModels:
    """Probability tables for both classes, in the order ordinary, toxic.

    The vocabulary contains the ids of words and marked stems. The tables have one extra entry for out-of-vocabulary
    words, and one for unmarked bigrams.
    """

    word_ids: np.ndarray
    word_chances: np.ndarray
    backoffs: np.ndarray
    pair_keys: np.ndarray
    pair_chances: np.ndarray

    def chances(self, prev_indices: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Return P(word | previous word) per class for the given vocabulary indices."""
        bigram_indices = find_indices(
            self.pair_keys, prev_indices * (len(self.word_ids) + 1) + word_indices
        )
        return self.pair_chances.take(bigram_indices, 1) + self.backoffs.take(
            prev_indices, 1
        ) * self.word_chances.take(word_indices, 1)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-token log-likelihood under each class, including the end token."""
        words, *ids = _tokens(texts)
        word_indices, stem_indices = find_indices(
            self.word_ids, np.concatenate(ids)
        ).reshape(2, -1)
        tokens, offsets = _pad_with_boundaries(
            words,
            np.where(word_indices < len(self.word_ids), word_indices, stem_indices),
        )
        log_probs = np.log(self.chances(tokens[:-1], tokens[1:]))
        return np.array(
            [sum_segments(class_log_probs, offsets) for class_log_probs in log_probs]
        ) / np.diff(offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration that maps their margin to a score."""

    models: BigramModels
    calibration: Calibration


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit and calibrate a model on the labelled documents. If either class is missing, all texts score alike."""
    examples = sample_labelled_examples(
        documents, labels, label, settings.max_examples, key, text
    )
    with working_scope():
        models = _estimate_bigram_models(
            materialize(_count_bigrams(examples), "word-pairs"), settings
        )
    margin_udf = sliced_udf(
        lambda texts: pa.array(np.diff(models.log_likelihoods(texts), axis=0)[0]),
        "double",
    )
    return ToxicityModel(
        models,
        Calibration.of_examples(examples.withColumn("score", margin_udf("text"))),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DECISION_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add each full text's ``score`` in [0, 1], ``predicted`` (1 if ``score >= threshold``) and log-likelihoods.

    A null or empty text is scored on the end token alone. Every row is scored, duplicates get identical results, and
    empty input gives empty output. Other columns are passed through unread, unless an output column has the same name.
    """
    return with_struct_fields(documents, _prediction_column(text, model, threshold))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DECISION_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below the threshold, leaving their columns unchanged."""
    return documents.filter(
        _prediction_column(text, model, threshold)["predicted"] == 0
    )


def _prediction_column(text: str, model: ToxicityModel, threshold: float) -> Column:
    def predict(texts: pa.Array) -> pa.StructArray:
        ordinary, toxic = model.models.log_likelihoods(texts)
        score = model.calibration(toxic - ordinary)
        predicted = (score >= threshold).astype(np.int32)
        return struct_array(
            score=score,
            predicted=predicted,
            ordinary_per_token=ordinary,
            toxic_per_token=toxic,
        )

    schema = (
        "score double, predicted int, ordinary_per_token double, toxic_per_token double"
    )
    return sliced_udf(predict, schema)(sanitize_text(text))


def _tokens(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts and the 31-bit word and stem ids of each distinct word.

    Both id arrays end with an entry for the boundary token. Case and leading or trailing punctuation are ignored.
    Word ids are even and stem ids are odd.
    """
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    word_ids, stem_ids = (
        np.append(hash_strings(strings).astype(np.int64) & 0x7FFFFFFE, _BOUNDARY)
        for strings in (
            normalized,
            pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH),
        )
    )
    return words, word_ids, stem_ids + 1


def _pad_with_boundaries(
    words: TokenizedTexts, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's value, with ``values[-1]`` as the boundary around every text, and per-text bigram offsets."""
    return np.insert(
        values.take(words.codes), words.bounds, values[-1]
    ), words.bounds + np.arange(len(words.bounds))


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count each bigram's occurrences and contexts (distinct preceding words) per class."""
    trigrams = examples.mapInArrow(
        _count_trigrams, ", ".join(f"{name} int" for name in _TRIGRAM_COLUMNS)
    )
    # Repartition by bigram so that both aggregations share one shuffle.
    trigram_counts = (
        trigrams.repartition(*_BIGRAM_COLUMNS)
        .groupBy(*_BIGRAM_COLUMNS, "before", "label")
        .agg(F.sum("count").alias("count"))
    )
    aggregations = []
    for label, (count_col, contexts_col) in enumerate(
        zip(_CLASSES, _CONTEXTS, strict=True)
    ):
        class_count = when(col("label") == label, col("count"))
        aggregations += [
            F.sum(class_count.otherwise(0)).alias(count_col),
            F.count(class_count).alias(contexts_col),
        ]
    return trigram_counts.groupBy(*_BIGRAM_COLUMNS).agg(*aggregations)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count trigrams (a bigram and the word ``before`` it) per class, one slice at a time."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["label"], label)),
                _COUNTING_SLICE_SIZE,
            ):
                words, word_ids, stem_ids = _tokens(texts)
                tokens = _pad_with_boundaries(words, word_ids)[0]
                stems = _pad_with_boundaries(words, stem_ids)[0]
                bigrams = pa.array(tokens[:-1] << 32 | tokens[1:]).dictionary_encode()
                bigram_keys, bigram_indices = (
                    bigrams.dictionary.to_numpy(),
                    bigrams.indices.to_numpy(),
                )
                bigram_stems = np.zeros(len(bigram_keys), np.int64)
                bigram_stems[bigram_indices] = stems[1:]
                context_ids = np.where(
                    tokens[:-1] == _BOUNDARY, _BOUNDARY, np.roll(tokens[:-1], 1)
                )
                trigrams, counts = np.unique(
                    bigram_indices.astype(np.int64) << 32 | context_ids,
                    return_counts=True,
                )
                bigram_columns = [
                    column[trigrams >> 32]
                    for column in (
                        bigram_keys >> 32,
                        bigram_keys & 0xFFFFFFFF,
                        bigram_stems,
                    )
                ]
                columns = [
                    *bigram_columns,
                    trigrams & 0xFFFFFFFF,
                    np.full(len(trigrams), label),
                    counts,
                ]
                yield pa.record_batch(
                    [column.astype(np.int32) for column in columns], _TRIGRAM_COLUMNS
                )


def _log_likelihood_ratio(
    count: Column, other_count: Column, odds: float | Column
) -> Column:
    """Return the log-likelihood ratio of two counts against ``odds``, or 0 if ``count`` is no higher than expected."""
    expected_rate = odds / (1 + odds)
    total = count + other_count
    llr = count * log(count / (total * expected_rate)) + coalesce(
        other_count * log(other_count / (total * (1 - expected_rate))), lit(0)
    )
    return when(count > total * expected_rate, llr).otherwise(0.0)


def _toxic_odds(counts: Sequence) -> float | np.ndarray:
    """Return the add-one smoothed odds of the toxic class, given (ordinary, toxic) counts."""
    return (counts[1] + 1) / (counts[0] + 1)


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in (*_CLASSES, *_CONTINUATIONS)]


def _build_vocabulary(
    bigrams: DataFrame, is_marked: Column, settings: ToxicitySettings
) -> DataFrame:
    """Return each ``word`` with its four counts and its scoring ``id``: the word's own id or its marked stem's."""
    continuations = sum(map(col, _CONTINUATIONS))
    # Words frequent enough to estimate directly neither back off to their stem nor contribute to its counts.
    is_rare = ~is_marked & (continuations < settings.min_contexts)
    words = (
        bigrams.groupBy("word", "stem")
        .agg(*_count_aggregations())
        .withColumn("stem", when(is_rare, col("stem")))
    )
    stems = (
        words.dropna()
        .groupBy("stem")
        .agg(*_count_aggregations())
        .filter(is_marked)
        .orderBy(continuations.desc(), "stem")
    )
    stems = stems.limit(settings.max_words).select(
        "stem", col("stem").alias("marked_stem")
    )
    stemmed = words.join(broadcast(stems), "stem", "left")
    return stemmed.select(
        "word", coalesce("marked_stem", "word").alias("id"), *_CLASSES, *_CONTINUATIONS
    )


def _select_significant_bigrams(
    bigrams: DataFrame,
    marked_words: DataFrame,
    context_odds: float,
    settings: ToxicitySettings,
) -> DataFrame:
    """Return the word ids and per-class counts of the bigrams with the highest log-likelihood ratios.

    A benign bigram ends in one of ``marked_words`` and is significantly less toxic than that word's ``odds`` imply.
    """
    bigrams = bigrams.join(broadcast(marked_words), "word", "left")
    # Use distinct context counts so that repeats in the same context add no evidence.
    ordinary, toxic = map(col, _CONTEXTS)
    llr = greatest(
        _log_likelihood_ratio(toxic, ordinary, settings.min_odds * context_odds),
        _log_likelihood_ratio(ordinary, toxic, settings.min_odds / col("odds")),
    )
    significant_bigrams = bigrams.filter(llr >= settings.min_evidence).orderBy(
        llr.desc(), "previous", "word"
    )
    return significant_bigrams.limit(settings.max_pairs).select(
        "previous", "word", *_CLASSES
    )


def _estimate_bigram_models(
    bigrams: DataFrame, settings: ToxicitySettings
) -> BigramModels:
    """Estimate size-limited probability tables for both classes from the full bigram counts."""
    presence_flags = [(col(name) > 0).cast("long") for name in _CLASSES]
    bigrams = bigrams.withColumns(
        dict(zip(_CONTINUATIONS, presence_flags, strict=True))
    )
    sums = list(
        bigrams.agg(
            *_count_aggregations(), *(F.sum(name).alias(name) for name in _CONTEXTS)
        )
        .fillna(0)
        .first()
    )
    totals = sums[:4]
    context_odds = _toxic_odds(sums[4:])
    ordinary, toxic = map(col, _CONTINUATIONS)
    is_marked = (
        _log_likelihood_ratio(
            toxic, ordinary, settings.min_odds * _toxic_odds(totals[2:])
        )
        >= settings.min_evidence
    )
    words = materialize(_build_vocabulary(bigrams, is_marked, settings), "words")
    entries = (
        words.groupBy("id").agg(*_count_aggregations()).withColumn("marked", is_marked)
    )
    top_entries = entries.orderBy(
        desc("marked"), (ordinary + toxic).desc(), "id"
    ).limit(settings.max_words)

    marked_words = top_entries.filter("marked").select(
        col("id").alias("word"), _toxic_odds([ordinary, toxic]).alias("odds")
    )
    prev_words, next_words, *bigram_counts = collect_arrays(
        _select_significant_bigrams(bigrams, marked_words, context_odds, settings)
    )
    bigram_words = bigrams.sparkSession.createDataFrame(
        pa.table({"word": np.union1d(prev_words, next_words)})
    )
    id_lookup = (
        words.join(broadcast(bigram_words), "word")
        .groupBy("word")
        .agg(F.min("id").alias("id"))
    )
    vocabulary = entries.join(
        broadcast(top_entries.select("id").union(id_lookup.select("id"))), "id", "semi"
    )
    ids, *counts, marked_mask = (
        column.to_numpy() for column in vocabulary.toArrow().sort_by("id").columns
    )
    # Assign the remainder of each total to the out-of-vocabulary token.
    token_counts, continuations = np.split(
        np.column_stack([counts, np.subtract(totals, np.sum(counts, axis=1))]), 2
    )

    lookup_words, lookup_ids = collect_arrays(id_lookup)
    prev_words, next_words = (
        find_indices(ids, lookup_ids[find_indices(lookup_words, word_ids)])
        for word_ids in (prev_words, next_words)
    )
    # Merge the counts of bigrams whose words back off to the same stems.
    bigram_keys, inverse = np.unique(
        prev_words * (len(ids) + 1) + next_words, return_inverse=True
    )
    merged_counts, prev_words = np.array(
        [np.bincount(inverse, class_counts) for class_counts in bigram_counts]
    ), bigram_keys // (len(ids) + 1)
    discounted_probs = np.maximum(merged_counts - settings.discount, 0) / np.maximum(
        token_counts[:, prev_words], 1
    )
    return BigramModels(
        word_ids=ids,
        word_chances=_continuation_probabilities(
            continuations, np.append(marked_mask, False), settings.discount
        ),
        backoffs=np.array(
            [
                1 - np.bincount(prev_words, class_probs, len(ids) + 1)
                for class_probs in discounted_probs
            ]
        ),
        pair_keys=bigram_keys,
        pair_chances=np.column_stack([discounted_probs, [0, 0]]),
    )


def _continuation_probabilities(
    counts: np.ndarray, marked_mask: np.ndarray, discount: float
) -> np.ndarray:
    """Return the continuation probability P(word) per class.

    Marked words keep their discounted counts. The mass freed by discounting is redistributed among the marked words,
    and the total count of unmarked words among the unmarked words, both in proportion to the combined class counts.
    """
    combined_counts = counts.sum(axis=0) + 1
    weights = np.where(marked_mask, np.maximum(counts - discount, 0), 0)
    for mask in (marked_mask, ~marked_mask):
        residual_mass = 1 + (counts - weights)[:, mask].sum(axis=1, keepdims=True)
        weights[:, mask] += (
            residual_mass * combined_counts[mask] / combined_counts[mask].sum()
        )
    return weights / weights.sum(axis=1, keepdims=True)
