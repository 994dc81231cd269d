"""Full refresh pipeline: formatting, dashboard, feature export and training. Resumable after any interruption."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from zoneflow.models.linear import DEFAULT_SEED
from zoneflow.plans.dashboard import ReportFolder, ReportStore, publish
from zoneflow.plans.features import run_feature_export
from zoneflow.plans.formatting import write_zone
from zoneflow.plans.training import run_training
from zoneflow.sources import files
from zoneflow.sources.raw import Deliveries, RawFiles
from zoneflow.sources.zone import Zone

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to all of its upstream stages.
STAGE_DEPENDENCIES = {
    "format": (),
    "dashboard": ("format",),
    "features": ("format",),
    "train": ("format", "features"),
}

_FINISHED_PREFIX = "finished by run "
_PENDING = "pending"


@dataclass(frozen=True)
class RefreshPipeline:
    """Runs the four jobs under one output root. The jobs share data only through their persisted outputs.

    Indicators are written to ``reports`` if provided, and otherwise to Parquet directories under the root.
    """

    spark: SparkSession
    deliveries: Deliveries
    root: str
    reports: ReportStore | None = None
    seed: int = DEFAULT_SEED

    @property
    def zone(self) -> Zone:
        """The output zone of the ``format`` stage."""
        return Zone(self.spark, files.join_path(self.root, "formatted"))

    @property
    def report_folder(self) -> str:
        """The default output directory of the ``dashboard`` stage."""
        return files.join_path(self.root, "reports")

    @property
    def feature_folder(self) -> str:
        """The output directory of the ``features`` stage."""
        return files.join_path(self.root, "features")

    @property
    def model_root(self) -> str:
        """The output directory of the ``train`` stage."""
        return files.join_path(self.root, "models")

    def run(self, run_id: str, stage: str | None = None) -> list[str]:
        """Run every stage that ``run_id`` has not finished, or only ``stage`` if given. Return the executed stages.

        Reuse a run ID to resume an interrupted run. Use a new one, such as today's date, to ingest new source files.
        """
        if stage is not None and stage not in STAGE_DEPENDENCIES:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {', '.join(STAGE_DEPENDENCIES)}"
            )
        executed_stages = []
        for name in [stage] if stage else STAGE_DEPENDENCIES:
            if stage is None and self._progress(name) == _FINISHED_PREFIX + run_id:
                log.info("Keeping stage %s, which run %s has finished", name, run_id)
                continue
            self._begin(name)
            self._execute(name)
            self._record(name, _FINISHED_PREFIX + run_id)
            executed_stages.append(name)
        return executed_stages

    def _begin(self, stage: str) -> None:
        """Check that upstream stages have finished, then mark this stage and all downstream stages as pending."""
        for upstream in STAGE_DEPENDENCIES[stage]:
            if not self._progress(upstream).startswith(_FINISHED_PREFIX):
                raise files.IncompleteInputError(
                    f"Stage {stage} needs stage {upstream}, which has not finished"
                )
        for name in reversed(STAGE_DEPENDENCIES):
            if name == stage or stage in STAGE_DEPENDENCIES[name]:
                self._record(name, _PENDING)

    def _execute(self, stage: str) -> None:
        match stage:
            case "format":
                write_zone(RawFiles(self.spark, self.deliveries), self.zone)
            case "dashboard":
                publish(self.zone, self.reports or ReportFolder(self.report_folder))
            case "features":
                run_feature_export(self.spark, self.zone.root, self.feature_folder)
            case "train":
                run_training(
                    self.spark, self.feature_folder, self.model_root, self.seed
                )

    def _progress(self, stage: str) -> str:
        return (
            files.read_marker(self.spark, files.join_path(self.root, "progress", stage))
            or _PENDING
        )

    def _record(self, stage: str, status: str) -> None:
        files.write_marker(
            self.spark, files.join_path(self.root, "progress", stage), status
        )
