"""Test the corpus pipeline stages on targeted cases. All texts, including the toxic term, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, write_rows
from zoneflow.llm.queries import read_corpus_table
from zoneflow.sources.scratch import materialize

LICENCE = "All rights are reserved by nobody in particular"
CLEAN = {doc_id: random_text(doc_id, 60) for doc_id in range(80)} | {
    80: random_text(80, 20_000),
    81: f"{random_text(81, 60)}\n{LICENCE}",
}
TOXIC = {
    doc_id: f"{random_text(doc_id, 30)} blobhead {random_text(-doc_id, 30)[::-1]}"
    for doc_id in range(100, 130)
}
REPETITIVE = {200: "spam and eggs " * 30, 201: None, 202: ""}
WITH_SHARED_LINE = {300: f"{LICENCE}\n{random_text(300, 60)}"}
NEAR_DUPLICATES = {400: CLEAN[1] + " more", 401: CLEAN[2], 402: CLEAN[3]}


def write_corpus(folder, rows, labels):
    schema = StructType.fromDDL(
        "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    write_rows(
        folder / "documents.parquet",
        schema,
        [(doc_id, text, None, "web", None) for doc_id, text in rows],
    )
    write_rows(
        folder / "labels.parquet",
        StructType.fromDDL("doc_id bigint, toxic int"),
        labels,
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = [
        *(CLEAN | TOXIC | REPETITIVE | WITH_SHARED_LINE | NEAR_DUPLICATES).items(),
        (0, CLEAN[0]),
        (None, random_text(500, 60)),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, [*labels, (None, 1), (200, None)]
    )


def test_each_stage_removes_only_expected_documents(spark, corpus):
    extra_columns = ("row", "score", "kept", "n_lines", "id", "digest")
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus, "documents"), *extra_columns
    )
    # Line deduplication removes the only line of both exact copies, making them duplicates of each other.
    removed_ids = {
        "toxicity": {*TOXIC},
        "quality_rules": {*REPETITIVE},
        "line_dedup": set(),
        "near_duplicates": {400, 402},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        assert {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").subtract(output_df.select("doc_id"))
            )
        } == removed_ids[name]
        docs_df = output_df
    assert_columns_preserved(docs_df, *extra_columns)
    assert collect_sorted_rows(
        docs_df.filter("doc_id IN (0, 81, 300)"), "text", "n_chars"
    ) == sorted(
        (text, len(text)) for text in (CLEAN[0], CLEAN[81], random_text(300, 60))
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus)
    ) == collect_sorted_rows(corpus_pipeline.pack_sequences(spark, docs_df, corpus))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.collect() == []
