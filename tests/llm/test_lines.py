"""Test line deduplication against hand-written cases and the reference SQL."""

from __future__ import annotations

import re

import pytest

from tests.llm.support import (
    assert_matches_statement,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from zoneflow.llm.lines import deduplicate_lines
from zoneflow.llm.queries import line_dedup_digests


def test_matches_reference_sql_on_sample_documents_without_python_udfs(
    spark, medium_tables
):
    result = line_dedup_digests(spark, medium_tables)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_matches_statement(result, "line_dedup_digests", medium_tables)


def test_duplicate_line_matching_rules(spark):
    cases = [
        (1, *["ten chars!\nnine char\nÉcole de Paris\nten chars!"] * 2, 4, 0),
        (
            2,
            "\t TEN chars!\r\nnine char\n\nécole de Paris\nÉCOLE DE PARIS\n",
            "nine char\n\nécole de Paris\n",
            6,
            2,
        ),
        (
            3,
            " ten chars!\nonly in here\nonly in here",
            " ten chars!\nonly in here\nonly in here",
            3,
            0,
        ),
        *[(4, "ten chars!", "", 1, 1)] * 2,
        (4, "another text of the same id", "another text of the same id", 1, 0),
        (5, None, "", 1, 0),
        (6, "", "", 1, 0),
        (None, "ten chars!\nonly in here", "ten chars!\nonly in here", 2, 0),
    ]
    df = create_df(
        spark, "doc_id bigint, text string, kept string, lines int, dropped int", cases
    )
    rows = deduplicate_lines(df).collect()
    assert len(rows) == len(cases)
    assert [(row.text, row.n_lines, row.n_dropped) for row in rows] == [
        row[2:5] for row in rows
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_handles_skewed_line_and_very_long_documents(spark):
    lines = [f"line number {i}" for i in range(50_000)]
    texts = [
        "\n".join(lines[::2]),
        "\n".join(lines),
        *[f"All rights reserved\n{i}" for i in range(300)],
    ]
    deduped_texts = [
        text
        for _, text in collect_sorted_rows(
            deduplicate_lines(documents(spark, texts)), "doc_id", "text"
        )
    ]
    assert deduped_texts == [
        texts[0],
        "\n".join(lines[1::2]),
        texts[2],
        *map(str, range(1, 300)),
    ]


def test_threshold_counts_distinct_documents_and_other_columns_are_preserved(spark):
    rows = [
        (1, "in two documents\nin three documents"),
        *[(2, "in two documents\nin three documents")] * 2,
    ]
    extra_columns = ("row", "lost", "line", "hash", "position", "fields")
    df = create_df(
        spark, "doc_id bigint, text string", [*rows, (3, "in three documents")]
    )
    result = deduplicate_lines(
        with_conflicting_columns(df, *extra_columns, "n_lines"), min_documents=3
    )
    assert collect_sorted_rows(result, "doc_id", "n_lines", "n_dropped") == [
        (1, 2, 0),
        (2, 2, 1),
        (2, 2, 1),
        (3, 1, 1),
    ]
    assert_columns_preserved(result, *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
