"""Equi-joins that handle heavily skewed keys and lookup tables of any size.

Both lookup joins broadcast the lookup table only after checking its size. Otherwise they shuffle, and differ in how
they handle hot keys. :func:`join_salted` counts the keys first, which suits materialized tables where that is a
single-column scan. :func:`join_lookup` relies on adaptive query execution (AQE), which suits derived DataFrames that
are expensive to recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from zoneflow.concurrency import run_concurrently
from zoneflow.functions.rows import quoted
from zoneflow.operators.tables import summary_table, union_all
from zoneflow.schemas import INT, LONG, build_schema
from zoneflow.session import rows_per_task, get_shuffle_partitions, estimate_task_count
from zoneflow.sources.scratch import materialize

_SLICES_PER_PARTITION = 4
_BUCKETS_PER_PARTITION = 64 * _SLICES_PER_PARTITION
_SMALL_FAN_OUT = 16
_SALT_COLUMNS = ("_key", "_salt")
_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Whether Spark's size statistics put so many copies of a table within ``spark.sql.autoBroadcastJoinThreshold``.

    Statistics start from file sizes and cost no job. They overrate join results and overlook the fan-out of
    ``explode``, so state that as ``copies``, or store the table with :func:`zoneflow.sources.scratch.materialize`.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        copies
        * int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    is_small: bool | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, ensuring that AQE can split skewed partitions.

    AQE only splits a join if both inputs come directly from a shuffle and no downstream operator relies on its
    partitioning. A temporary extra join key guarantees both. ``is_small`` overrides Spark's size estimate when the
    caller knows whether the lookup table can be broadcast.
    """
    if fits_broadcast(lookup) if is_small is None else is_small:
        return rows.join(broadcast(lookup), list(on), how)
    left, right = (df.withColumn("_key", xxhash64(*on)) for df in (rows, lookup))
    return left.join(
        right if is_small is None else right.hint("merge"), ["_key", *on], how
    ).drop("_key")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    key_counts: DataFrame | None = None,
    spread: Column | None = None,
    distinct: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Join to a lookup table, salting hot keys of ``rows`` into task-sized slices and replicating their lookup rows.

    ``key_counts`` has the ``on`` columns and a ``count`` that sums to the workload per key; by default each row
    counts as 1.

    ``spread`` is an integer expression that determines a row's salt. The default, the source partition ID, is stable
    under task retries and also splits large groups of identical rows. An expression over the row's own columns has
    the advantage of allowing predicate pushdown through the join.

    ``distinct`` deduplicates ``rows`` within the join's partitions. The partition count then scales with the workload,
    since a task holds all its rows in memory. Remove heavily duplicated rows first with :func:`deduplicate_hot_keys`.

    ``bounded`` sizes the partitions the same way without deduplicating. It suits narrow rows, where AQE would assign
    millions to a single task.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(
            f"A salted join must be one of {_ROW_PRESERVING_JOINS}, not {how!r}"
        )
    if fits_broadcast(lookup):
        return (deduplicate(rows) if distinct else rows).join(
            broadcast(lookup), list(on), how
        )
    if spread is None:
        spread = (
            xxhash64(*map(quoted, rows.columns)) if distinct else spark_partition_id()
        )
    counts_df = rows.withColumn("count", lit(1)) if key_counts is None else key_counts
    join_keys = [*_SALT_COLUMNS, *on]
    if distinct or bounded:
        sizes_df, max_size, total_size = _key_sizes(counts_df, on)
        # Slices are hashed to arbitrary partitions, so each task must have room for several.
        hot_keys = _slices(
            sizes_df, max_size, rows_per_task(rows.sparkSession) / _SLICES_PER_PARTITION
        )
        num_partitions = estimate_task_count(rows.sparkSession, total_size)
        left, right = (
            side.repartition(num_partitions, *join_keys)
            for side in _add_salt(rows, lookup, on, hot_keys, spread)
        )
        left = left.distinct() if distinct else left
    else:
        left, right = _add_salt(rows, lookup, on, _find_hot_keys(counts_df, on), spread)
    return left.join(right.hint("merge"), join_keys, how).drop(*_SALT_COLUMNS)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting keys by their output row count, which AQE does not account for.

    If ``right`` has few rows per key, the output is proportional to ``left``, so counting and salting are skipped.
    """
    right = right.dropna(subset=list(on))
    if right.groupBy(*on).count().agg(F.max("count") <= _SMALL_FAN_OUT).first()[0]:
        return left.join(right, list(on))
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    pair_counts = tagged_keys.groupBy(*on).agg(
        (count_if("_left").cast("double") * count_if(~col("_left"))).alias("count")
    )
    join_keys = [*_SALT_COLUMNS, *on]
    salted = _add_salt(
        left,
        right,
        on,
        _find_hot_keys(pair_counts, on),
        xxhash64(*map(quoted, left.columns)),
    )
    left, right = (
        side.repartition(get_shuffle_partitions(left.sparkSession), *join_keys)
        for side in salted
    )
    return left.join(right.hint("merge"), join_keys).drop(*_SALT_COLUMNS)


def join_aggregated(
    dfs: Sequence[DataFrame], on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames aggregated to about one row per key, scaling the partition count with the row count.

    The inputs are materialized first. Otherwise Spark would run every final aggregation in the join's tasks, which
    would hold all the hash tables and sort buffers at once. Materializing also makes the inputs cheap to count.
    """
    spark = dfs[0].sparkSession
    sides = run_concurrently(spark, [partial(materialize, df, "reduced") for df in dfs])
    row_count = union_all([side.select(*on) for side in sides]).count()
    if row_count > rows_per_task(spark):
        sides = [
            side.repartition(estimate_task_count(spark, row_count), *on).hint("merge")
            for side in sides
        ]
    return reduce(lambda left, right: left.join(right, list(on), how), sides)


def deduplicate_hot_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop duplicate rows for hot keys: values of the narrow ``key_columns`` with too many rows for one task.

    Key cardinality can be as high as the row count, so keys are counted in a fixed number of hash buckets. The few
    keys that share a bucket with a hot key are deduplicated too.
    """
    bucket = pmod(
        xxhash64(*key_columns),
        lit(_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
    )
    hot_buckets = _find_hot_keys(
        rows.select(bucket.alias("bucket"), lit(1).alias("count")), ["bucket"]
    )
    is_hot = xxhash64(bucket).isin(*hot_buckets)
    return (
        rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
        if hot_buckets
        else rows
    )


def deduplicate(rows: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Return the distinct rows, scaling the partition count with the row count regardless of the shuffle setting.

    Pass ``key_columns``, a few narrow columns that nearly identify a row, to deduplicate hot keys first.
    """
    spark, row_count = rows.sparkSession, rows.count()
    if row_count <= rows_per_task(spark):
        return rows.distinct()
    reduced_df = deduplicate_hot_keys(rows, key_columns) if key_columns else rows
    hashed_df = reduced_df.withColumn("_key", F.hash(*map(quoted, rows.columns)))
    return (
        hashed_df.repartition(estimate_task_count(spark, row_count), "_key")
        .distinct()
        .drop("_key")
    )


def _add_salt(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: Mapping[int, int],
    spread: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add salt columns to both sides, assigning each row one salt and replicating lookup rows for all their key's salts."""
    hot_keys_df = broadcast(
        summary_table(
            rows.sparkSession, hot_keys.items(), build_schema(_key=LONG, _slices=INT)
        )
    )
    num_slices = coalesce("_slices", lit(1))

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed_df = df.withColumn("_key", xxhash64(*on)).join(
            hot_keys_df, "_key", "left"
        )
        return keyed_df.withColumn("_salt", salt).drop("_slices")

    return apply_salt(rows, pmod(spread, num_slices).cast("int")), apply_salt(
        lookup, explode(sequence(lit(0), num_slices - 1))
    )


def _find_hot_keys(counts_df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to slice count for keys that are too large for one task.

    The slice size is at least a fixed fraction of an average partition. This caps the hot keys at
    ``_SLICES_PER_PARTITION`` per shuffle partition regardless of table size, so they can be broadcast.
    """
    spark = counts_df.sparkSession
    sizes_df, max_size, total_size = _key_sizes(counts_df, on)
    return _slices(
        sizes_df,
        max_size,
        max(
            rows_per_task(spark),
            total_size / (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
        ),
    )


def _key_sizes(
    counts_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, float, float]:
    """Return the ``size`` per key hash, the maximum size and the total size."""
    sizes_df = counts_df.groupBy(xxhash64(*on).alias("_key")).agg(
        F.sum("count").alias("size")
    )
    return sizes_df, *sizes_df.agg(F.max("size"), F.sum("size")).fillna(0).first()


def _slices(sizes_df: DataFrame, max_size: float, slice_size: float) -> dict[int, int]:
    if max_size <= slice_size:
        return {}
    return dict(
        sizes_df.filter(col("size") > slice_size)
        .select("_key", ceil(col("size") / slice_size))
        .collect()
    )
