"""A monthly asking price index, adjusted for changes in the mix of advertised neighborhoods.

Log price per square metre is modelled with neighborhood and month fixed effects. Demeaning by neighborhood removes the
neighborhood effects, regardless of their number, and leaves one normal equation per month. Spark aggregates the
coefficients, and the system is solved exactly on the driver without another pass over the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
)

from zoneflow.functions.adverts import PLACEHOLDER_PRICE, is_flat_sale
from zoneflow.functions.dates import year_and_month
from zoneflow.operators.tables import summary_table, filter_non_empty_keys
from zoneflow.schemas import DATE, DOUBLE, LONG, build_schema
from zoneflow.sources.scratch import materialize

BASE_INDEX = 100.0


def mix_adjusted_index(listings: DataFrame) -> DataFrame:
    """Compute the monthly index (first month = 100). Months not linked to it by shared neighborhoods get null."""
    flats = listings.filter(
        is_flat_sale() & (col("size") > 0) & (col("price") > PLACEHOLDER_PRICE)
    )
    cells = filter_non_empty_keys(flats, "id_neighborhood").groupBy(
        "id_neighborhood", trunc("extract_date", "month").alias("month")
    )
    cells = cells.agg(
        count("*").alias("rows"), F.sum(log("price") - log("size")).alias("log_sum")
    )
    equations = _build_month_equations(materialize(cells, "price_cells")).collect()
    equations.sort(key=lambda equation: equation.month)

    effects = _solve_month_effects(
        np.array([row.overlap for row in equations]),
        np.array([row.excess for row in equations]),
    )
    months = summary_table(
        listings.sparkSession,
        [
            (row.month, row.rows, effects.get(index))
            for index, row in enumerate(equations)
        ],
        build_schema(month_start=DATE, row_count=LONG, effect=DOUBLE),
    )
    price_index = (BASE_INDEX * exp("effect")).alias("price_index")
    return months.select(*year_and_month("month_start"), "row_count", price_index)


def _build_month_equations(cells: DataFrame) -> DataFrame:
    """Aggregate the terms of the normal equations, one row per month.

    ``excess`` is the sum of the month's log prices after demeaning by neighborhood. ``overlap`` allocates the month's
    row count across all months, in calendar order, in proportion to each neighborhood's share of rows per month.
    """
    (months,) = cells.agg(sort_array(collect_set("month"))).first()
    neighborhoods = cells.groupBy("id_neighborhood").agg(
        map_from_entries(
            collect_list(struct("month", struct("rows", "log_sum")))
        ).alias("by_month"),
        F.sum("rows").alias("all_rows"),
        (F.sum("log_sum") / F.sum("rows")).alias("mean_log"),
    )
    shares = transform(
        lit(months).cast("array<date>"),
        lambda month: coalesce(try_element_at("by_month", month)["rows"], lit(0))
        / col("all_rows"),
    )
    exploded = neighborhoods.withColumn("shares", shares).select(
        "*", explode("by_month").alias("month", "cell")
    )
    overlap = array(
        *[expr(f"sum(cell.rows * shares[{index}])") for index in range(len(months))]
    )
    return exploded.groupBy("month").agg(
        F.sum("cell.rows").alias("rows"),
        F.sum(col("cell.log_sum") - col("cell.rows") * col("mean_log")).alias("excess"),
        overlap.alias("overlap"),
    )


def _solve_month_effects(
    overlap: np.ndarray, demeaned_sums: np.ndarray
) -> dict[int, float]:
    """Solve for the effects of the months connected to the first month, relative to it and keyed by month index."""
    if not len(demeaned_sums):
        return {}
    connected = np.arange(len(demeaned_sums)) == 0
    while not np.array_equal(
        connected, reachable := (overlap[connected] > 0).any(axis=0)
    ):
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap
    solution = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], demeaned_sums[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), solution.tolist(), strict=True))}
