"""End-to-end job tests, from source files to published tables and a saved model."""

from __future__ import annotations

import csv
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.deliveries import write_source_files
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_file_mtimes,
)
from zoneflow.models.store import ModelStore
from zoneflow.plans import refresh as refresh_module
from zoneflow.plans.features import read_features
from zoneflow.plans.formatting import run_formatting
from zoneflow.plans.refresh import STAGE_DEPENDENCIES, RefreshPipeline
from zoneflow.sources.files import IncompleteInputError
from zoneflow.sources.snapshots import UndatedSnapshotError
from zoneflow.sources.zone import Zone

ZONE_STATEMENTS = {
    "listings": "format_listings",
    "income": "format_income",
    "price": "format_prices",
    "district": "dim_district",
    "neighborhood": "dim_neighborhood",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="module")
def deliveries(odd_tables, tmp_path_factory):
    return write_source_files(odd_tables, tmp_path_factory.mktemp("deliveries"))


@pytest.fixture(scope="module")
def finished(spark, deliveries, tmp_path_factory):
    pipeline = RefreshPipeline(
        spark, deliveries, str(tmp_path_factory.mktemp("refresh"))
    )
    assert pipeline.run("monday") == list(STAGE_DEPENDENCIES)
    return pipeline


@pytest.fixture
def copy_of_finished(finished, tmp_path):
    return replace(
        finished, root=str(shutil.copytree(finished.root, tmp_path / "copy"))
    )


def test_formatting_rerun_clears_partial_output(
    spark, deliveries, finished, copy_of_finished
):
    listings_path = Path(copy_of_finished.zone.path("listings"))
    shutil.copy(
        next(listings_path.glob("*.parquet")), listings_path / "part-stale.parquet"
    )
    (listings_path / "_SUCCESS").unlink()
    summary = run_formatting(
        spark, deliveries, copy_of_finished.zone.root, listings_by_date=True
    )
    expected = {name: finished.zone.read(name).count() for name in ZONE_STATEMENTS}
    assert dict(collect_sorted_rows(summary, "table_name", "row_count")) == expected


def test_formatting_fails_on_undated_snapshot_before_modifying_tables(
    spark, deliveries, finished, tmp_path
):
    (tmp_path / "latest").mkdir()
    initial_mtimes = get_file_mtimes(Path(finished.root))
    with pytest.raises(UndatedSnapshotError):
        run_formatting(
            spark, replace(deliveries, listings=str(tmp_path)), finished.zone.root
        )
    assert get_file_mtimes(Path(finished.root)) == initial_mtimes


def test_restart_skips_completed_stages_and_reruns_incomplete_stages(
    spark, finished, copy_of_finished, monkeypatch
):
    def crash_during_export(_spark, _zone_root, output_dir):
        Path(output_dir, "part-half.csv").write_text(
            "Neighborhood,Price,RFD\nhalf a li"
        )
        raise SimulatedCrash

    pipeline = copy_of_finished
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh_module, "run_feature_export", crash_during_export)
        pipeline.run("tuesday")
    with pytest.raises(IncompleteInputError):
        pipeline.run("tuesday", "train")

    zone_mtimes = get_file_mtimes(Path(pipeline.zone.root))
    assert pipeline.run("tuesday") == ["features", "train"]
    assert pipeline.run("tuesday") == []
    assert get_file_mtimes(Path(pipeline.zone.root)) == zone_mtimes
    assert_same_rows(
        *[
            collect_sorted_rows(read_features(spark, run.feature_folder))
            for run in (pipeline, finished)
        ]
    )
    assert len(ModelStore(spark, pipeline.model_root).versions()) == 2


def test_stage_rerun_invalidates_downstream_stages(copy_of_finished):
    assert copy_of_finished.run("monday", "features") == ["features"]
    assert copy_of_finished.run("monday") == ["train"]


@pytest.mark.parametrize("stage", ["dashboard", "features", "train"])
def test_stage_fails_when_input_is_missing(spark, deliveries, tmp_path, stage):
    with pytest.raises(IncompleteInputError):
        RefreshPipeline(spark, deliveries, str(tmp_path)).run("monday", stage)
