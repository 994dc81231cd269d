"""Test the attention model against finite differences and per-token scoring, and word counts against a Counter."""

from __future__ import annotations

import math
import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from zoneflow.llm.attention import (
    Architecture,
    AttentionModel,
    Trainer,
    Weights,
    Windows,
    cluster_subwords,
)
from zoneflow.llm.queries import language_model_scores, read_corpus_table
from zoneflow.llm.scoring import score_documents

ARCHITECTURE = Architecture(width=4, window=5, stride=3, classes=3)
END_TOKEN_ID = 8
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(
        ARCHITECTURE, np.arange(9.0), np.arange(9) % 3, END_TOKEN_ID
    )
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(0, 0.7, untrained.parameters.shape),
    )


def test_predictions_are_normalized_and_causal(model):
    log_probs = model.log_probabilities(
        np.array([[END_TOKEN_ID, 1, 2, token, 3, 4] for token in range(9)])
    )
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, :2], axis=0).max() < 1e-12 < np.ptp(log_probs[:, 4])


@pytest.mark.parametrize(
    "sharpness", [1, 50], ids=["ordinary scores", "clipped scores"]
)
def test_gradients_match_finite_differences(model, sharpness):
    Weights.of(model.parameters, ARCHITECTURE).query_key[:] *= sharpness
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 9, (4, 6))
    loss_mask = rng.random((4, 5)) < 0.8
    dense_grads, token_grads = model.gradients(ids, loss_mask)
    embedding_grads = np.zeros_like(
        Weights.of(model.parameters, ARCHITECTURE).embeddings
    )
    np.add.at(embedding_grads, ids[:, :-1].ravel(), token_grads)

    def loss(delta):
        return (
            -replace(model, parameters=model.parameters + delta)
            .log_probabilities(ids)[loss_mask]
            .sum()
        )

    numeric_grads = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(model.parameters))
    ]
    assert np.append(dense_grads, embedding_grads) == pytest.approx(
        numeric_grads, rel=1e-6, abs=1e-5
    )


def test_sliding_windows_score_each_token_once_within_document_boundaries(model):
    rng = random.Random(3)
    texts = [rng.choices(range(9), k=length) for length in range(15)]
    ids = np.array(sum(texts, []))
    offsets = np.cumsum([0, *map(len, texts)])
    windows = Windows.over(
        ids, offsets, END_TOKEN_ID, ARCHITECTURE.window, ARCHITECTURE.stride
    )
    assert windows.ids[:, 1:][windows.scored].tolist() == [
        token for text in texts for token in [*text, END_TOKEN_ID]
    ]

    def score_each_token(text):
        tokens = [END_TOKEN_ID, *text, END_TOKEN_ID]
        for target in range(1, len(tokens)):
            start = (
                max(0, math.ceil((target - ARCHITECTURE.window) / ARCHITECTURE.stride))
                * ARCHITECTURE.stride
            )
            padded = (tokens[start : target + 1] + [0] * ARCHITECTURE.window)[
                : ARCHITECTURE.window + 1
            ]
            yield model.log_probabilities(np.array([padded]))[
                0, target - start - 1
            ] / math.log(10)

    assert model.score(ids, offsets) == pytest.approx(
        [sum(score_each_token(text)) for text in texts]
    )


def test_attention_learns_dependencies_beyond_previous_token():
    # Every text repeats its first three tokens, so only the token three positions back predicts the next one.
    ids = np.tile(np.random.default_rng(4).integers(0, 8, (100_000, 3)), 5).ravel()
    offsets = np.arange(0, len(ids) + 1, 15)
    counts = np.append(np.bincount(ids), len(offsets))
    trainer = Trainer(
        AttentionModel.untrained(Architecture(), counts, np.arange(9), END_TOKEN_ID),
        rate=0.01,
    )
    trainer.learn(ids, offsets)
    assert trainer.model.score(ids[:1500], offsets[:101]).mean() > 4 * math.log10(1 / 8)


def test_subwords_are_clustered_by_context():
    classes = cluster_subwords(
        np.array([[90.0, 1], [2, 80], [7, 0], [0, 3], [0, 0]]), classes=2
    )
    assert classes[0] == classes[2] != classes[1] == classes[3]


def expected_base_scores(texts, train_ids):
    ascii_to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokens_by_doc = {
        doc_id: [*split_words((text or "").translate(ascii_to_lower)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_doc[doc_id])
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.usefixtures("as_if_huge")
def test_scores_edge_case_rows_when_vocabulary_exceeds_frequent_word_limit(
    spark, codec
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE One İ É é",
        "unseen one é " + random_text(5, 30),
        None,
    ]
    extra_columns = (
        "row",
        "ids",
        "frequent",
        "rare",
        "trains",
        "tokens",
        "word",
        "count",
    )
    df = with_conflicting_columns(
        documents(spark, texts), *extra_columns, "score", "n_tokens"
    )
    is_training = when(col("doc_id") < len(texts) - 2, True)
    result_df = score_documents(df, is_training, codec, max_frequent_words=20)
    assert_columns_preserved(result_df, *extra_columns)
    assert_same_rows(
        collect_sorted_rows(result_df, *BASE_COLUMNS),
        expected_base_scores(dict(enumerate(texts)), range(len(texts) - 2)),
    )
    scores = [score for _, score in collect_sorted_rows(result_df, "doc_id", "score")]
    assert all(-math.inf < score < 0 for score in scores) and scores[
        :3
    ] == pytest.approx([scores[-1]] * 3)


def test_subword_distribution_is_uniform_without_training_rows(spark, codec):
    result_df = score_documents(documents(spark, ["one two"]), lit(False), codec)
    assert result_df.select(*BASE_COLUMNS, "score").first() == pytest.approx(
        (0, 3, 0, 0, 0, -3 * math.log10(codec.size))
    )
    assert score_documents(documents(spark, []), lit(True), codec).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, tokenizer, medium_tables
):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, medium_tables, "documents"), "doc_id", "text"
        )
    )
    result_df = language_model_scores(spark, medium_tables)
    held_out_scores = dict(
        collect_sorted_rows(result_df.filter("held_out"), "doc_id", "score")
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *BASE_COLUMNS),
        expected_base_scores(texts, texts.keys() - held_out_scores.keys()),
    )

    counts = np.bincount(
        [
            token
            for doc_id in held_out_scores
            for token in tokenizer.encode(texts[doc_id]).ids
        ]
    )
    best_unigram_score = sum(
        count * math.log10(count / counts.sum()) for count in counts[counts > 0]
    )
    assert sum(held_out_scores.values()) > 0.9 * best_unigram_score
