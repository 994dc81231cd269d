"""Temporary directories on shared storage, and materialized intermediate tables that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from zoneflow.sources import files
from zoneflow.sources.parquet import replace_and_read

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SIDE_OUTPUT_DIR_KEY = "spark.zoneflow.keep"

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@contextmanager
def working_scope() -> Iterator[None]:
    """On exit, delete the temporary directories created inside the block. They must not be read afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique, empty directory, deleted when the :func:`working_scope` (or else the application) exits."""
    temp_dir = files.join_path(
        shared_root(spark), f"zoneflow-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    if cleanup_stack := _cleanups.get():
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return temp_dir


def create_temp_path(spark: SparkSession, name: str) -> str:
    """Return an unused table path inside a new temporary directory."""
    return files.join_path(create_temp_dir(spark, name), name)


def resolve_side_output_path(spark: SparkSession, name: str) -> str:
    """Return an unused path for a report's side output, such as quarantined records or a model.

    If ``spark.zoneflow.keep`` is set, the path is ``name`` under that directory and persists. Otherwise it is temporary.
    """
    if not (output_dir := spark.conf.get(SIDE_OUTPUT_DIR_KEY, None)):
        return create_temp_path(spark, name)
    if files.exists(spark, path := files.join_path(output_dir, name)):
        raise FileExistsError(
            f"{path} is left from an earlier report; keep this one's output in another folder"
        )
    return path


def materialize(table: DataFrame, name: str = "step") -> DataFrame:
    """Write a DataFrame to temporary storage and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics for join planning.
    """
    return replace_and_read(table, create_temp_path(table.sparkSession, name))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate tables."""
    path = create_temp_path(spark, name)
    with working_scope():
        return replace_and_read(build(), path)
