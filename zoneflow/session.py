"""SparkSession defaults and task sizing configuration."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.zoneflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Approximate size of a listing row in Parquet. It is at least ten times larger in memory.
_STORED_ROW_BYTES = 64

# Applied only when the deployment has not set a value. These settings do not affect results.
_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "zoneflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should process for a single key. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def with_small_input_partitions(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config and input partitions capped at about :func:`rows_per_task` wide rows.

    A partitioned write sorts each task's rows. With regular-sized input partitions, nearly all of them would spill.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    new_session.conf.set(
        _MAX_PARTITION_BYTES_KEY,
        min(current_max_bytes, rows_per_task(spark) * _STORED_ROW_BYTES),
    )
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed to use the available cores and keep each within :func:`rows_per_task`."""
    return max(
        math.ceil(row_count / rows_per_task(spark)),
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
