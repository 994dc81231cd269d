"""Read a directory of dated snapshot folders into a single DataFrame."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, replace, url_decode
from pyspark.sql.types import StructField, StructType

from zoneflow.concurrency import run_concurrently
from zoneflow.operators.tables import (
    count_cast_failures,
    summary_table,
    union_conformed,
)
from zoneflow.schemas import SOURCE_LISTINGS, TEXT
from zoneflow.sources import files

log = logging.getLogger(__name__)

_SNAPSHOT_DATE_PATTERN = re.compile(r"([0-9]{4})_([0-9]{2})_([0-9]{2})")


class UndatedSnapshotError(ValueError):
    """Raised when a snapshot folder name does not start with a valid date."""


def _has_date_prefix(name: str) -> bool:
    match = _SNAPSHOT_DATE_PATTERN.match(name)
    if match is None:
        return False
    try:
        date(*map(int, match.groups()))
    except ValueError:
        return False
    return True


def extract_source_folder(spark: SparkSession, root: str) -> Column:
    """Return the name of each row's top-level source folder under ``root``. Must be applied at the file scan."""
    folder_pattern = (
        rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{files.depth(spark, root)}}}/([^/]+)"
    )
    encoded_name = regexp_extract("_metadata.file_path", folder_pattern, 1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def read_with_schema_drift(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    **derived_columns: Column,
) -> DataFrame:
    """Read Parquet folders with differing columns, struct fields or types and conform them to ``schema``.

    Spark cannot read conflicting types in one scan, and one scan per folder grows the query plan with every snapshot,
    so folders with the same physical schema are scanned together. ``derived_columns`` are added at the scan, where
    file metadata is still available. Values that cannot be cast to their declared type become null, and the failure
    counts are logged as a warning.
    """
    paths_by_layout = defaultdict(list)
    layouts = run_concurrently(
        spark, [partial(files.parquet_layout, spark, folder) for folder in folders]
    )
    for folder, layout in zip(folders, layouts, strict=True):
        if layout:
            paths_by_layout[layout].append(files.literal(folder))
    if not paths_by_layout:
        return summary_table(spark, [], schema)
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    scans = {
        paths[0]: reader.parquet(*paths).withColumns(derived_columns)
        for paths in paths_by_layout.values()
    }
    for folder, scan_df in scans.items():
        if cast_failures := count_cast_failures(scan_df, schema):
            log.warning(
                "Values of the wrong type are read as null in the folders like %s: %s",
                folder,
                cast_failures,
            )
    return union_conformed(list(scans.values()), schema)


def read_snapshots(
    spark: SparkSession, root: str, schema: StructType = SOURCE_LISTINGS
) -> DataFrame:
    """Read all snapshots under ``root``, adding each row's top-level source folder as ``snapshot_folder``.

    An undated folder raises ``UndatedSnapshotError``, because its rows cannot be assigned to a month.
    """
    folder_names = files.list_names(spark, root)
    if undated_names := [name for name in folder_names if not _has_date_prefix(name)]:
        raise UndatedSnapshotError(
            f"Names under {root} must start with YYYY_MM_DD: {', '.join(undated_names)}"
        )
    return read_with_schema_drift(
        spark,
        [files.join_path(root, name) for name in folder_names],
        StructType([*schema, StructField("snapshot_folder", TEXT)]),
        snapshot_folder=extract_source_folder(spark, root),
    )
