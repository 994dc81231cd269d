"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_dirty_tables
from tests.support import collect_sorted_rows, settings, write_tables
from zoneflow.catalog import reports
from zoneflow.session import ROWS_PER_TASK_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "zoneflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_tables_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder of the sample tables sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    return write_dirty_tables(small_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Simulate large tables: disable automatic broadcast joins and treat keys with a few dozen rows as skewed."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK_KEY: "40"}
    ):
        yield


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named report on raw rows plus the synthetic lookups and collects sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        reports()[name](spark, write_tables(tmp_path / "raw", **tables))
    )
