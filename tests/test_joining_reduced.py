"""Tests that join_aggregated matches a standard join, whether or not the inputs fit in a single task."""

from __future__ import annotations

import pytest

from tests.support import create_df, get_physical_plan, collect_sorted_rows, settings
from zoneflow.operators.joins import join_aggregated
from zoneflow.session import ROWS_PER_TASK_KEY


@pytest.mark.parametrize("task_rows", ["2", "100"])
@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_matches_standard_join_for_null_duplicate_and_unmatched_keys(
    spark, how, task_rows
):
    left = (
        create_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
        .groupBy("key")
        .count()
    )
    right = create_df(
        spark,
        "key string, label string",
        [("a", "x"), ("a", "y"), ("c", None), (None, "z")],
    )
    with settings(spark, {ROWS_PER_TASK_KEY: task_rows}):
        joined_df = join_aggregated([left, right], ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key", how)
    )
    assert "Aggregate" not in get_physical_plan(joined_df)
