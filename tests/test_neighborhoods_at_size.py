"""Partition count grows with the number of neighborhoods while partition size stays bounded."""

from __future__ import annotations

import pytest

from tests.support import (
    make_listing,
    make_income_document,
    make_price_row,
    settings,
    write_tables,
)
from tests.test_task_sizes import get_partition_sizes
from zoneflow.catalog import reports
from zoneflow.plans.views import Views
from zoneflow.session import ROWS_PER_TASK_KEY
from zoneflow.sources import scratch

PLACES = range(1, 601)
MAX_ROWS_PER_TASK = 150


@pytest.fixture(scope="module")
def country(tmp_path_factory) -> str:
    """Write a synthetic country-scale dataset and return its path.

    Neighborhood n has a 50-square-meter listing priced at 100n euros, a mean income of 2n + 5,
    and a sale price of 4n euros per square meter.
    """
    lookup_rows = [(f"N{n}", f"Place {n}", None, None) for n in PLACES]
    return write_tables(
        tmp_path_factory.mktemp("country"),
        listings=[
            make_listing(str(n), neighborhood=f"Place {n}", price=100.0 * n)
            for n in PLACES
        ],
        income_series=[
            make_income_document(f"Place {n}", (2020, 2.0 * n + 4), (2021, 2.0 * n + 6))
            for n in PLACES
        ]
        * 2,
        price_measures=[
            make_price_row("2021", f"Place {n}", str(4 * n)) for n in PLACES
        ],
        rent_lookup_district=[
            ("D1", "Old Town", None, None, [f"N{n}" for n in PLACES])
        ],
        rent_lookup_neighborhood=lookup_rows,
        income_lookup_neighborhood=lookup_rows,
    )


@pytest.fixture(autouse=True)
def narrow_shuffles(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            ROWS_PER_TASK_KEY: str(MAX_ROWS_PER_TASK),
        },
    ):
        yield


@pytest.fixture
def stored(monkeypatch):
    """Capture a report's intermediate DataFrames before they are written, keyed by table name."""
    captured_dfs = {}
    original_replace_and_read = scratch.replace_and_read

    def capture_and_write(df, path):
        captured_dfs[path.rpartition("/")[2]] = df
        return original_replace_and_read(df, path)

    monkeypatch.setattr(scratch, "replace_and_read", capture_and_write)
    return captured_dfs


def assert_task_sizes_bounded(df, rows=len(PLACES)):
    sizes = get_partition_sizes(df)
    assert sum(sizes) == rows and max(sizes) <= MAX_ROWS_PER_TASK


def test_income_deduplication_keeps_partition_sizes_bounded(spark, country):
    assert_task_sizes_bounded(
        Views.of_tables(spark, country).income, rows=2 * len(PLACES)
    )
