"""Versioned model storage. Each save creates a timestamped directory, and earlier versions are retained."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from zoneflow.sources import files

# Version suffix of a model's name: day, month, year, a literal T and the time.
TIMESTAMP_FORMAT = "%d%m%YT%H%M%S"

_REPORT_FILE = "report.json"


@dataclass(frozen=True)
class ModelStore:
    """Stores the versions of one model at ``<root>/<name>_<UTC timestamp>``."""

    spark: SparkSession
    root: str
    name: str = "income_model"

    def save(
        self, model: PipelineModel, tables: Mapping[str, DataFrame] | None = None
    ) -> str:
        """Save a new version and return its path.

        ``tables`` holds parameters too large for MLlib, such as per-location effects. They are written to the same
        directory.
        """
        saved_at = datetime.now(timezone.utc)
        while files.exists(self.spark, self._path(saved_at)):
            saved_at += timedelta(seconds=1)
        path = self._path(saved_at)
        model.save(path)
        for name, table in (tables or {}).items():
            table.write.parquet(files.join_path(path, name))
        files.write_marker(self.spark, files.join_path(path, files.SUCCESS_MARKER))
        return path

    def write_report(self, path: str, report: Mapping[str, object]) -> None:
        """Write a version's metrics, such as its test errors, to its directory as JSON."""
        files.write_marker(
            self.spark,
            files.join_path(path, _REPORT_FILE),
            json.dumps(report, indent=2),
        )

    def read_report(self, path: str) -> dict:
        """Return a version's metrics, or an empty dict if it has no report."""
        return json.loads(
            files.read_marker(self.spark, files.join_path(path, _REPORT_FILE)) or "{}"
        )

    def versions(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        if not files.exists(self.spark, self.root):
            return []
        pattern = re.compile(rf"{re.escape(self.name)}_([0-9]{{8}}T[0-9]{{6}})")
        matches = filter(
            None, map(pattern.fullmatch, files.list_names(self.spark, self.root))
        )
        paths = map(
            self._path,
            sorted(datetime.strptime(match[1], TIMESTAMP_FORMAT) for match in matches),
        )
        return [path for path in paths if files.is_committed(self.spark, path)]

    def load_latest(self) -> PipelineModel | None:
        """Load the latest committed version, or return None if there is none."""
        versions = self.versions()
        return PipelineModel.load(versions[-1]) if versions else None

    def _path(self, saved_at: datetime) -> str:
        return files.join_path(
            self.root, f"{self.name}_{saved_at.strftime(TIMESTAMP_FORMAT)}"
        )
