"""Market segmentation using k-means on standardized mean price and mean income.

MLlib initializes k-means from a random sample that depends on partitioning. Initializing from price quantile bands
instead is deterministic and yields segments that fit at least as well as those bands. Most iterations run on a
fixed-size histogram, so only a few passes over the full data are needed to refine the centroids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
)

from zoneflow.functions.numbers import varies
from zoneflow.operators.quantiles import exact_quantiles

# Stop iterating once at most this fraction of rows would be reassigned.
CONVERGENCE_FRACTION = 0.01

_FEATURES = ("price", "rfd")
# Histogram cells are 1/12 of a standard deviation wide at the mean and widen in the tails, with a capped count per side.
_CELLS_PER_STDDEV = 12
_CELLS_PER_SIDE = 40

Centroids = Mapping[int, Sequence[float]]


def market_segments(features_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each row's ``segment``, numbered from 1 by ascending price, and centroid. Scans the input several times."""
    stats_df = exact_quantiles(
        features_df.select(*_FEATURES, lit(0).alias("market")),
        ["market"],
        "price",
        {f"cut_{band}": band / num_segments for band in range(1, num_segments)},
        count("*"),
        array(*map(avg, _FEATURES)),
        array(*[when(varies(feature), stddev_pop(feature)) for feature in _FEATURES]),
    )
    _, row_count, means, stddevs, *cut_points = stats_df.first() or (
        0,
        0,
        None,
        [None, None],
    )
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]

    nearest = _nearest_centroid(
        _initial_centroids(features_df, cut_points, means, scales) if row_count else {},
        scales,
    )
    label = nearest["label"]
    segments = _summarize_segments(features_df, nearest, label)
    centroid_history = []
    while True:
        centroids = {
            segment.label: (segment.price, segment.rfd) for segment in segments
        }
        unused_labels = set(range(num_segments)) - centroids.keys()
        farthest_points = [segment.farthest for segment in segments if segment.is_mixed]
        if needs_reseed := bool(unused_labels and farthest_points):
            centroids[min(unused_labels)] = max(farthest_points)[1:]
        if centroids in centroid_history:
            raise ArithmeticError("The segments go round in a circle without settling")
        centroid_history.append(centroids)
        nearest = _nearest_centroid(centroids, scales)
        new_segments = _summarize_segments(features_df, nearest, label)
        if (
            not needs_reseed
            and sum(segment.newcomers for segment in new_segments)
            <= CONVERGENCE_FRACTION * row_count
        ):
            break
        label, segments = nearest["label"], new_segments

    segments.sort(key=lambda segment: (segment.price, segment.rfd))
    sorted_centroids = _centroids_literal(
        {segment.label: (segment.price, segment.rfd) for segment in segments}
    )
    segmented_df = features_df.withColumn(
        "segment", array_position(sorted_centroids["label"], label).cast("int")
    )
    return segmented_df.withColumns(
        {
            f"centre_{feature}": get(sorted_centroids, col("segment") - 1)[feature]
            for feature in _FEATURES
        }
    )


def _initial_centroids(
    features_df: DataFrame,
    cut_points: list[float],
    means: list[float],
    scales: list[float],
) -> Centroids:
    """Run k-means on histogram cells weighted by row count, starting from the price bands between ``cut_points``."""
    band = sum(
        ((col("price") > cut_point).cast("int") for cut_point in cut_points), lit(0.0)
    )
    standardized = [
        (col(feature) - mean) * scale
        for feature, mean, scale in zip(_FEATURES, means, scales, strict=True)
    ]
    bins = [floor(asinh(value) * _CELLS_PER_STDDEV) for value in standardized]
    clipped_bins = [
        least(greatest(index, lit(-_CELLS_PER_SIDE)), lit(_CELLS_PER_SIDE))
        for index in bins
    ]
    histogram = np.array(
        sorted(
            features_df.groupBy(band, *clipped_bins)
            .agg(count("*"), *map(avg, _FEATURES))
            .collect()
        )
    )

    labels, weights, points = histogram[:, 0], histogram[:, 3], histogram[:, 4:]
    seen = set()
    while labels.tobytes() not in seen:
        seen.add(labels.tobytes())
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(points[mask], 0, weights[mask]) for mask in cluster_masks]
        )
        labels = (
            (((points[:, None] - centroids) * scales) ** 2).sum(axis=2).argmin(axis=1)
        )
    return dict(enumerate(centroids.tolist()))


def _centroids_literal(centroids: Centroids) -> Column:
    entries = ", ".join(
        f"struct({label}, '{price!r}', '{rfd!r}')"
        for label, (price, rfd) in centroids.items()
    )
    return expr(f"array({entries})").cast(
        "array<struct<label: int, price: double, rfd: double>>"
    )


def _nearest_centroid(centroids: Centroids, scales: Sequence[float]) -> Column:
    """Return a struct of the squared ``distance`` to a row's nearest centroid and that centroid's ``label``."""

    def compute_distance(centroid: Column) -> Column:
        dx, dy = (
            (col(feature) - centroid[feature]) * scale
            for feature, scale in zip(_FEATURES, scales, strict=True)
        )
        return struct(
            (dx**2 + dy**2).alias("distance"), centroid["label"].alias("label")
        )

    return array_min(transform(_centroids_literal(centroids), compute_distance))


def _summarize_segments(
    features_df: DataFrame, nearest: Column, previous_label: Column
) -> list[Row]:
    """Collect each non-empty segment's means, reassigned row count, farthest point and whether it can be split."""
    assigned_df = features_df.withColumns(
        {"nearest": nearest, "previous": previous_label}
    ).select("*", "nearest.*")
    segments = assigned_df.groupBy("label").agg(
        *[avg(feature).alias(feature) for feature in _FEATURES],
        count_if(col("label") != col("previous")).alias("newcomers"),
        (varies("price") | varies("rfd")).alias("is_mixed"),
        F.max(struct("distance", *_FEATURES)).alias("farthest"),
    )
    return segments.collect()
