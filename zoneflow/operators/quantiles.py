"""Exact quantiles per group, for groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. For large groups, this module
first uses mergeable sketches to find bounds guaranteed to contain the target ranks. Clamping values to those bounds
preserves the values at the target ranks and leaves few enough distinct values to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from zoneflow.operators.joins import join_salted
from zoneflow.operators.tables import union_all
from zoneflow.session import rows_per_task, estimate_task_count
from zoneflow.sources.scratch import materialize

# Each pass splits the current interval into equal-frequency bins and keeps three; sketch error adds less than one more.
_MAX_BINS = 1000
_MIN_BINS = 16
_RETAINED_BINS = 4
# With this many rows per bin, a one-bin margin on each side covers the sketch's error and rank rounding.
_MIN_ROWS_PER_BIN = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    *other_aggregates: Column,
) -> DataFrame:
    """Group by ``keys`` and compute a linearly interpolated quantile of ``value_column`` for each named probability.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    df = df.withColumn("_group", struct(*keys))
    limit = max(rows_per_task(df.sparkSession), _MIN_BINS * _MIN_ROWS_PER_BIN)
    group_sizes = df.groupBy(*keys).agg(
        count(value_column).alias("_size"), count("*").alias("_rows")
    )
    max_group_size, total_rows = (
        group_sizes.agg(F.max("_size"), F.sum("_rows")).fillna(0).first()
    )

    inputs = dict.fromkeys(probabilities, col(value_column))
    if max_group_size > limit:
        large_group_sizes = group_sizes.filter(col("_size") > limit)
        large_groups = materialize(
            large_group_sizes.select(struct(*keys).alias("_group"), "_size"),
            "large_groups",
        )
        values = df.select("_group", col(value_column).alias("_value"))
        for name, probability in probabilities.items():
            low, high = f"_low_{name}", f"_high_{name}"
            bounds = _find_quantile_bounds(
                values, large_groups, probability, max_group_size, limit
            ).toDF("_group", low, high)
            df = join_salted(df, bounds, ["_group"], "left")
            inputs[name] = when(
                col(value_column).isNotNull(), least(greatest(value_column, low), high)
            )
    quantiles = [
        percentile(inputs[name], probability).alias(name)
        for name, probability in probabilities.items()
    ]
    skewed_groups = group_sizes.filter(col("_rows") > limit)
    subsets = (
        _split_by_group_size(df, keys, skewed_groups, total_rows)
        if keys and total_rows > limit
        else [df]
    )
    return union_all(
        [subset.groupBy(*keys).agg(*other_aggregates, *quantiles) for subset in subsets]
    )


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str], skewed_groups: DataFrame, total_rows: int
) -> list[DataFrame]:
    """Return the rows of non-skewed groups, repartitioned by key, followed by the rows of any skewed groups.

    Map-side aggregation of non-skewed groups would sort the entire scan for no benefit, since every value is retained.
    It does reduce skewed groups. There are fewer of those than tasks, so their hashes are safe to collect.
    """
    skewed_hashes = [
        key_hash
        for (key_hash,) in skewed_groups.select(xxhash64(struct(*keys))).collect()
    ]
    is_skewed = xxhash64("_group").isin(skewed_hashes)
    non_skewed_df = df.filter(~is_skewed).repartition(
        estimate_task_count(df.sparkSession, total_rows), *keys
    )
    return [non_skewed_df, df.filter(is_skewed)] if skewed_hashes else [non_skewed_df]


def _find_quantile_bounds(
    values: DataFrame, groups: DataFrame, probability: float, largest: int, limit: int
) -> DataFrame:
    """Find lower and upper bounds on each group's quantile, with at most ``limit`` rows strictly between them."""
    num_bins = min(_MAX_BINS, limit // _MIN_ROWS_PER_BIN)
    edge_probabilities = expr(
        f"array({', '.join(f'{i / num_bins!r}D' for i in range(num_bins + 1))})"
    )
    value = col("_value")
    in_bounds = (value > col("_low")) & (value < col("_high"))
    relative_rank = try_divide(
        (col("_size") - 1) * probability - col("_below"), "_inside"
    )
    # The target rank lies outside the bins when it falls among values equal to either bound.
    bin_index = greatest(
        least(floor(relative_rank * num_bins), lit(num_bins + 1)), lit(-2)
    ).cast("int")

    bounds = groups.withColumns({"_low": lit(-math.inf), "_high": lit(math.inf)})
    while largest > limit:
        sketches = (
            join_salted(values, bounds, ["_group"])
            .groupBy(*bounds.columns)
            .agg(
                count_if(value <= col("_low")).alias("_below"),
                count_if(in_bounds).alias("_inside"),
                percentile_approx(
                    when(in_bounds, value), edge_probabilities, 10 * num_bins
                ).alias("_edges"),
            )
        )
        low = coalesce(get("_edges", bin_index - 1), "_low")
        high = coalesce(get("_edges", bin_index + 2), "_high")
        bounds = materialize(
            sketches.select("_group", "_size", low.alias("_low"), high.alias("_high")),
            "brackets",
        )
        largest = math.ceil(largest * _RETAINED_BINS / num_bins)
    return bounds.drop("_size")
