"""Leave-one-district-out cross-validation of the income regression, in a few passes regardless of district count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    lit,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    try_divide,
    when,
)

from zoneflow.functions.numbers import varies
from zoneflow.models.income import least_squares_aggregates
from zoneflow.operators.joins import join_salted
from zoneflow.sources.scratch import materialize


def cross_validate(features_df: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """For each district, fit on all other districts and return the coefficients and held-out RMSE."""
    district_lookup = neighborhoods.groupBy("id_neighborhood").agg(
        F.min("id_district").alias("id_district")
    )
    complete_df = features_df.select("id_neighborhood", "price", "rfd").dropna()
    samples_df = materialize(
        complete_df.join(district_lookup, "id_neighborhood").drop("id_neighborhood"),
        "features",
    )
    fits_df = _fit_leave_one_district_out(samples_df)
    residual = col("rfd") - col("intercept") - col("slope") * col("price")
    return (
        join_salted(samples_df, fits_df, ["id_district"])
        .groupBy(*fits_df.columns)
        .agg(sqrt(avg(residual**2)).alias("rmse"))
    )


def _fit_leave_one_district_out(samples_df: DataFrame) -> DataFrame:
    """Fit each fold by subtracting the held-out district's moments from the overall moments.

    The subtraction is numerically accurate as long as the remaining rows span the full range of both columns. Folds
    whose district holds a minimum or maximum (at most four) are therefore refitted directly.
    """
    price = col("price")
    income = col("rfd")
    district = col("id_district")
    extreme_districts = [
        agg_func(district, column)
        for agg_func in (min_by, max_by)
        for column in (price, income)
    ]
    stats = samples_df.agg(
        count("*").alias("rows"),
        avg(price).alias("price"),
        avg(income).alias("income"),
        when(varies(price), regr_sxx(income, price)).alias("sxx"),
        regr_sxy(income, price).alias("sxy"),
        array_distinct(array(*extreme_districts)).alias("outermost"),
    ).first()

    dx = price - stats.price
    dy = income - stats.income
    train_rows = stats.rows - count("*")
    shift_x, shift_y = (
        try_divide(F.sum(deviation), train_rows) for deviation in (dx, dy)
    )
    slope = try_divide(
        lit(stats.sxy) - F.sum(dx * dy) - F.sum(dx) * shift_y,
        lit(stats.sxx) - F.sum(dx * dx) - F.sum(dx) * shift_x,
    )
    coefficients = {
        "slope": slope,
        "intercept": lit(stats.income) - shift_y - slope * (lit(stats.price) - shift_x),
    }

    refits = [
        struct(*least_squares_aggregates(income, when(district != district_id, price)))
        for district_id in stats.outermost
    ]
    for district_id, refit in zip(
        stats.outermost, samples_df.agg(*refits).first(), strict=True
    ):
        coefficients = {
            term: when(district == district_id, refit[term]).otherwise(value)
            for term, value in coefficients.items()
        }
    return samples_df.groupBy("id_district").agg(
        train_rows.alias("train_rows"),
        count("*").alias("test_rows"),
        *[value.alias(term) for term, value in coefficients.items()],
    )
