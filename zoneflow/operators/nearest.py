"""Exact geospatial k-nearest-neighbor search whose cost does not grow with local point density.

A plain grid join compares every point with all points in the adjacent cells, which is quadratic in dense areas such
as a city centre. This module uses a hierarchical grid: each cell stores only the few points with the smallest ids
and pushes the rest down to finer cells. Queries prune cells whose bounding box and smallest remaining id show that
they cannot improve the current matches. This bounds the number of points scanned per cell, even when a third of all
points share the same location.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from zoneflow.functions.geo import great_circle_metres, to_cartesian
from zoneflow.operators.joins import join_salted
from zoneflow.operators.tables import repartition_for_fan_out, top_per_group, union_all
from zoneflow.sources.scratch import materialize

POINTS_PER_CELL = 64

_AXES = ("x", "y", "z")
_CELL_KEYS = ["parent", "cell"]
# Cell width shrinks by this factor at each level, down to the precision of the coordinates.
_REFINEMENT_FACTOR = 4
_MIN_CELL_WIDTH_M = 1e-9


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    radius_m: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each query's ``count`` nearest candidates of the same kind within ``radius_m``, excluding self-matches.

    Both inputs need a unique ``id``, a ``kind``, ``latitude`` and ``longitude``; candidates also need a ``value``.
    Both are scanned more than once. The result contains each query's ``id`` and ``matches``, an array of
    (``distance_m``, ``id``, ``value``) structs sorted by great-circle distance in whole metres, then by id.
    """
    padded_radius = radius_m + 1.0
    corners = product(
        *[(col(axis) - padded_radius, col(axis) + padded_radius) for axis in _AXES]
    )
    root_cells = array_distinct(
        array(
            *[
                _cell_id("kind", corner, padded_radius * _REFINEMENT_FACTOR)
                for corner in corners
            ]
        )
    )
    searches = queries.withColumns(to_cartesian()).select(
        "id",
        *_AXES,
        lit(radius_m).alias("limit_m"),
        root_cells.alias("open_cells"),
        array().alias("matches"),
    )
    points = candidates.withColumns(to_cartesian()).select(
        "id",
        *_AXES,
        "value",
        _cell_id("kind", map(col, _AXES), padded_radius * _REFINEMENT_FACTOR).alias(
            "parent"
        ),
    )

    results, cell_width = [], padded_radius
    while True:
        indexed_points = points.withColumn(
            "cell", _cell_id("parent", map(col, _AXES), cell_width)
        )
        cells = materialize(_summarize_cells(indexed_points, points_per_cell), "cells")
        searches = materialize(
            _search_next_level(searches, cells, count, radius_m), "searches"
        )
        results.append(searches.filter(size("open_cells") == 0).select("id", "matches"))
        searches = searches.filter(size("open_cells") > 0)
        if searches.isEmpty():
            return union_all(results)
        points = materialize(_next_level_points(indexed_points, cells), "points")
        cell_width = max(cell_width / _REFINEMENT_FACTOR, _MIN_CELL_WIDTH_M)


def _cell_id(
    parent_column: str, position: Iterable[Column], cell_width: float
) -> Column:
    return xxhash64(
        parent_column, *[floor(coordinate / cell_width) for coordinate in position]
    )


def _squared_norm(offsets: Iterable[Column]) -> Column:
    x, y, z = offsets
    return x * x + y * y + z * z


def _summarize_cells(indexed_points: DataFrame, points_per_cell: int) -> DataFrame:
    """Compute each cell's bounding box, stored points (``offers``) and first overflow id (``next_id``)."""
    top_points = top_per_group(
        indexed_points, _CELL_KEYS, ["id"], points_per_cell + 1, "rank"
    ).groupBy(*_CELL_KEYS)
    sorted_points = sort_array(collect_list(struct("id", *_AXES, "value")))
    cell_points = top_points.agg(sorted_points.alias("points")).select(
        *_CELL_KEYS,
        F.slice("points", 1, points_per_cell).alias("offers"),
        get("points", points_per_cell)["id"].alias("next_id"),
    )
    bounding_boxes = indexed_points.groupBy(*_CELL_KEYS).agg(
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
    )
    return cell_points.join(bounding_boxes, _CELL_KEYS)


def _next_level_points(indexed_points: DataFrame, cells: DataFrame) -> DataFrame:
    overflow_cells = cells.select(*_CELL_KEYS, "next_id").dropna()
    overflow_points = join_salted(indexed_points, overflow_cells, _CELL_KEYS).filter(
        col("id") >= col("next_id")
    )
    return overflow_points.select("id", *_AXES, "value", col("cell").alias("parent"))


def _find_candidate_cells(searches: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each search to the children of its open cells whose bounding boxes are within its distance limit."""
    # A chord is never longer than its arc, so filtering on chord length drops no matches and avoids most trigonometry.
    squared_radius = ((col("limit_m") + 1) ** 2).alias("squared_reach")
    probes = searches.select(
        "id", *_AXES, squared_radius, explode("open_cells").alias("parent")
    )
    offsets = (
        greatest(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}"), lit(0.0))
        for a in _AXES
    )
    joined = join_salted(
        probes,
        cells,
        ["parent"],
        key_counts=probes.withColumn("count", lit(POINTS_PER_CELL)),
    )
    return joined.withColumn("squared_gap", _squared_norm(offsets)).filter(
        col("squared_gap") < col("squared_reach")
    )


def _top_candidates(candidate_cells: DataFrame, count: int, radius_m: int) -> DataFrame:
    """Return the ``count`` nearest points in each search's candidate cells, one ``match`` per row."""
    candidate = col("offer")
    squared_chord = _squared_norm(candidate[axis] - col(axis) for axis in _AXES)
    pairs = candidate_cells.select(
        "id", *_AXES, "squared_reach", explode("offers").alias("offer")
    )
    in_range = pairs.filter(
        (squared_chord < col("squared_reach")) & (candidate["id"] != col("id"))
    ).select(
        "id",
        great_circle_metres(squared_chord).alias("distance_m"),
        candidate["id"].alias("other"),
        "offer.value",
    )
    top_k = top_per_group(
        in_range, ["id"], ["distance_m", "other"], count, "rank"
    ).filter(col("distance_m") <= radius_m)
    return top_k.select(
        "id", struct("distance_m", col("other").alias("id"), "value").alias("match")
    )


def _search_next_level(
    searches: DataFrame, cells: DataFrame, count: int, radius_m: int
) -> DataFrame:
    """Update each search's matches from the next grid level and prune cells that cannot improve them."""
    candidate_cells = _find_candidate_cells(
        repartition_for_fan_out(searches, "id"), cells
    )
    new_matches = _top_candidates(candidate_cells, count, radius_m).select(
        "id", array("match").alias("matches")
    )
    lower_bound = struct(
        great_circle_metres(col("squared_gap")).alias("distance_m"),
        col("next_id").alias("id"),
    )
    frontier = _find_candidate_cells(
        searches, cells.drop("offers").dropna(subset=["next_id"])
    ).select("id", struct(lower_bound.alias("best_case"), "cell").alias("lead"))
    merged = (
        union_all([new_matches, frontier, searches.select("id", *_AXES, "matches")])
        .groupBy("id")
        .agg(
            *[F.max(axis).alias(axis) for axis in _AXES],
            F.slice(sort_array(flatten(collect_list("matches"))), 1, count).alias(
                "matches"
            ),
            collect_list("lead").alias("leads"),
        )
    )
    kth_match = get("matches", count - 1).dropFields("value")

    def can_improve_matches(cell: Column) -> Column:
        return coalesce(
            cell["best_case"] < kth_match, cell["best_case"]["distance_m"] <= radius_m
        )

    distance_limit = coalesce(kth_match["distance_m"], lit(radius_m))
    open_cells = F.filter("leads", can_improve_matches)["cell"]
    return merged.select(
        "id",
        *_AXES,
        distance_limit.alias("limit_m"),
        open_cells.alias("open_cells"),
        "matches",
    )
