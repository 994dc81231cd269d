"""Test the toxicity and quality classifiers on held-out documents. The insults and low-quality texts are synthetic."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from zoneflow.llm import queries
from zoneflow.llm.quality import FourierFeatures, fit_quality, score_quality
from zoneflow.llm.supervision import Calibration, sample_labelled_examples
from zoneflow.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def random_text_with_phrases(seed, *phrases):
    rng = random.Random(seed)
    words = random_text(seed, 80).split()
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def make_labelled_dataset(spark, label_col, texts_by_label):
    rows = [(text, label) for label, texts in texts_by_label.items() for text in texts]
    labels = create_df(
        spark,
        f"doc_id bigint, {label_col} int",
        [(doc_id, row[1]) for doc_id, row in enumerate(rows)],
    )
    return documents(spark, [row[0] for row in rows]), labels


@pytest.fixture(scope="module")
def toxicity(spark):
    benign = [
        random_text_with_phrases(
            seed, "get", "lost", "zorpington" if seed < 9 else "blob"
        )
        for seed in range(400)
    ]
    insults = ["blobhead"] * 30 + ["get lost"] * 30 + [f"zorp{i}" for i in range(30)]
    toxic = [
        random_text_with_phrases(1000 + seed, insult)
        for seed, insult in enumerate(insults)
    ]
    duplicates = [random_text_with_phrases(2000, "blobhead", "bystander")] * 50
    return fit_toxicity(
        *make_labelled_dataset(spark, "toxic", {0: benign, 1: toxic + duplicates}),
        ToxicitySettings(max_words=250),
    )


@pytest.fixture(scope="module")
def quality(spark):
    # Only medium-length texts are good, so the classes are not linearly separable on the text statistics.
    rng = random.Random(1)
    good = [random_text(seed, rng.randint(60, 120)) for seed in range(150)]
    poor = [
        random_text(seed, rng.choice([rng.randint(0, 20), rng.randint(400, 900)]))
        for seed in range(150)
    ]
    return fit_quality(*make_labelled_dataset(spark, "quality", {1: good, 0: poor}))


def test_flags_toxic_words_phrases_and_variants_but_not_benign_terms(spark, toxicity):
    phrase_labels = {
        "BLOBHEAD!": 1,
        "get lost": 1,
        "zorpish": 1,
        "lost get": 0,
        "blob": 0,
        "bystander": 0,
        "unheard": 0,
    }
    phrase_labels["zorpington"] = 0
    df = documents(
        spark, [random_text_with_phrases(3000, phrase) for phrase in phrase_labels]
    )
    assert collect_sorted_rows(
        score_toxicity(df, toxicity), "doc_id", "predicted"
    ) == list(enumerate(phrase_labels.values()))
    assert collect_sorted_rows(drop_toxic(df, toxicity)) == collect_sorted_rows(
        df.where("doc_id >= 3")
    )


def test_tokens_seen_only_in_benign_examples_do_not_mask_insults(spark):
    def add_pipe_delimiters(text):
        return text.replace(" ", " | ")

    benign = [
        (
            add_pipe_delimiters(random_text_with_phrases(seed))
            if seed % 5 == 0
            else random_text_with_phrases(seed)
        )
        for seed in range(300)
    ]
    toxic = [random_text_with_phrases(1000 + seed, "blobhead") for seed in range(100)]
    model = fit_toxicity(*make_labelled_dataset(spark, "toxic", {0: benign, 1: toxic}))
    df = documents(
        spark,
        [
            add_pipe_delimiters(random_text_with_phrases(3000)),
            add_pipe_delimiters(random_text_with_phrases(3000, *["blobhead"] * 3)),
        ],
    )
    assert collect_sorted_rows(score_toxicity(df, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_does_not_flag_insult_within_benign_bigram(spark):
    benign = [
        random_text_with_phrases(seed, *["spotted blobhead"] * (seed % 2))
        for seed in range(300)
    ]
    toxic = [
        random_text_with_phrases(1000 + seed, "blobhead", "spotted")
        for seed in range(100)
    ]
    model = fit_toxicity(*make_labelled_dataset(spark, "toxic", {0: benign, 1: toxic}))
    df = documents(
        spark,
        [
            random_text_with_phrases(3000, "spotted blobhead"),
            random_text_with_phrases(3000, "blobhead"),
        ],
    )
    assert collect_sorted_rows(score_toxicity(df, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("growth", [1, 20])
def test_flags_phrase_with_ten_to_one_toxic_ratio_regardless_of_training_size(
    spark, growth
):
    benign = [
        random_text_with_phrases(
            seed, "get", "lost", *["get lost"] * (seed < 4 * growth)
        )
        for seed in range(700 * growth)
    ]
    toxic = [
        random_text_with_phrases(
            50_000 + seed, "get lost" if seed < 40 * growth else "blobhead"
        )
        for seed in range(100 * growth)
    ]
    model = fit_toxicity(*make_labelled_dataset(spark, "toxic", {0: benign, 1: toxic}))
    df = documents(
        spark,
        [
            random_text_with_phrases(90_000, "lost get"),
            random_text_with_phrases(90_000, "get lost"),
        ],
    )
    assert collect_sorted_rows(score_toxicity(df, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_keeps_toxic_bigrams_with_out_of_vocabulary_or_stemmed_words(spark):
    benign = [random_text_with_phrases(seed, "get") for seed in range(400)]
    insults = ["get bent", "get zorped", "get zorpy"] * 30 + [
        f"zorp{i}" for i in range(30)
    ]
    toxic = [
        random_text_with_phrases(1000 + seed, insult)
        for seed, insult in enumerate(insults)
    ]
    model = fit_toxicity(
        *make_labelled_dataset(spark, "toxic", {0: benign, 1: toxic}),
        ToxicitySettings(max_words=100),
    )
    phrase_labels = {
        "get bent": 1,
        "get zorped": 1,
        "zorped": 1,
        "bent get": 0,
        "get": 0,
    }
    df = documents(
        spark, [random_text_with_phrases(3000, phrase) for phrase in phrase_labels]
    )
    assert collect_sorted_rows(
        score_toxicity(df, model), "doc_id", "predicted"
    ) == list(enumerate(phrase_labels.values()))
    assert (len(model.models.word_ids), len(model.models.pair_keys)) == (101, 2)
    probs = model.models.chances(*np.indices((102, 102)).reshape(2, -1))
    assert probs.reshape(2, 102, -1).sum(axis=2) == pytest.approx(1)


def test_conditional_probabilities_sum_to_one_in_both_language_models(toxicity):
    indices = np.arange(len(toxicity.models.word_ids) + 1)
    probs = toxicity.models.chances(
        np.repeat(indices, len(indices)), np.tile(indices, len(indices))
    )
    assert probs.min() > 0 and len(toxicity.models.pair_keys) > 0
    assert probs.reshape(2, len(indices), -1).sum(axis=2) == pytest.approx(1)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    features = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(size=(4, 20_000)) / 2
    )(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_quality_model_learns_nonlinear_length_boundary(spark, quality):
    df = documents(
        spark,
        [None, *(random_text(9000, num_words) for num_words in (5, 70, 110, 600))],
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            score_quality(df, quality), "doc_id", "predicted"
        )
    ] == [0, 0, 1, 1, 0]


def test_calibration_pools_adjacent_violators_and_ties():
    calibration = Calibration.fit(
        np.array([1.0, 2, 3, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1, 1])
    )
    probs = calibration(np.array([0, 1, 1.5, 2, 3, 4, 9]))
    assert (
        probs == pytest.approx([0, 0, 0.25, 0.5, 0.5, 1, 1], abs=0.002)
        and (np.diff(probs) > 0).all()
    )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    labels = create_df(
        spark,
        "doc_id bigint, label int",
        [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (3, 7), (None, 1)],
    )
    df = documents(spark, ["a", None, "c", "d"])
    assert collect_sorted_rows(
        sample_labelled_examples(df, labels, "label", 10, "doc_id", "text")
    ) == [(0, "a", 1), (1, "", 0)]
    assert (
        sample_labelled_examples(df, labels, "label", 1, "doc_id", "text").count() == 1
    )


@pytest.mark.parametrize(
    ("model", "score"), [("toxicity", score_toxicity), ("quality", score_quality)]
)
def test_edge_case_scores_are_valid_and_depend_only_on_text(
    spark, request, model, score
):
    model = request.getfixturevalue(model)
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "predicted", "fields"
    )
    assert_columns_preserved(score(df, model), "fields")
    _, scores, predicted = zip(
        *collect_sorted_rows(score(df, model), "doc_id", "score", "predicted"),
        strict=True,
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= value <= 1 for value in scores
    )
    assert list(predicted) == [int(value >= 0.3) for value in scores]
    assert scores[0] == pytest.approx(scores[1]) and scores[4] == pytest.approx(
        scores[5]
    )
    assert score(df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "texts_by_label", [{}, {1: ["one class", None]}], ids=["no examples", "one class"]
)
@pytest.mark.parametrize(
    ("label", "fit", "score"),
    [("toxic", fit_toxicity, score_toxicity), ("quality", fit_quality, score_quality)],
)
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, texts_by_label, label, fit, score
):
    model = fit(*make_labelled_dataset(spark, label, texts_by_label))
    assert (
        collect_sorted_rows(
            score(documents(spark, [None, "any text"]), model), "predicted"
        )
        == [(len(texts_by_label),)] * 2
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_balanced_accuracy_on_held_out_sample_documents(
    spark, large_tables, query, label, folds, fold
):
    scores = query(spark, large_tables).toPandas()
    assert (
        len(scores)
        == queries.read_corpus_table(spark, large_tables, "documents").count()
    )
    assert scores.held_out.tolist() == [
        crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        queries.read_corpus_table(spark, large_tables, "labels").toPandas()
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= 0.97
