"""Estimate a neighborhood's income index from its home prices."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from zoneflow.functions.adverts import has_price_and_size, is_sale, price_per_m2
from zoneflow.functions.numbers import varies
from zoneflow.models import linear
from zoneflow.models.store import ModelStore
from zoneflow.operators.joins import join_aggregated
from zoneflow.operators.quantiles import exact_quantiles
from zoneflow.operators.tables import filter_non_empty_keys
from zoneflow.plans.indicators import income_by_neighborhood
from zoneflow.sources.scratch import materialize

ADVERT_FEATURES = ("mean_price", "mean_size", "median_eur_m2", "lift_share")


def materialize_complete_features(features: DataFrame) -> DataFrame:
    """Materialize the rows with non-null ID, mean price and mean income, since fitting scans them several times."""
    return materialize(
        features.select("id_neighborhood", "price", "rfd").dropna(), "features"
    )


def fit_income_regression(
    complete_features: DataFrame, store: ModelStore
) -> PipelineModel | None:
    """Regress income on mean sale price over all rows and save the model. Return None without two distinct prices."""
    model = linear.fit_linear(complete_features, ["price"], "rfd")
    if model is not None:
        store.save(model)
    return model


def summarize_regression(
    model: PipelineModel | None, complete_features: DataFrame
) -> DataFrame:
    """Return one row with the model's coefficients and its evaluation metrics on the given data."""
    metrics = linear.compute_regression_metrics(
        linear.predict(model, complete_features), "rfd"
    )
    summary = metrics.withColumns(
        linear.to_literal_columns(linear.get_coefficients(model))
    )
    return summary.select("row_count", "slope", "intercept", "rmse", "r2")


def estimate_income(
    model: PipelineModel | None, sale_prices: DataFrame, known_incomes: DataFrame
) -> DataFrame:
    """Predict income for each neighborhood with a mean sale price, alongside its observed mean income if available."""
    actuals = known_incomes.withColumnRenamed("rfd", "known_rfd")
    predictions = linear.predict(model, sale_prices.dropna(), "predicted_rfd")
    return join_aggregated([predictions, actuals], ["id_neighborhood"], "left")


def estimate_from_advert_features(
    listings: DataFrame, income: DataFrame, store: ModelStore
) -> DataFrame:
    """Regress income on four aggregated sale advert features, save the model and score every neighborhood."""
    sales = filter_non_empty_keys(
        listings.filter(is_sale() & has_price_and_size()), "id_neighborhood"
    )
    sales = materialize(
        sales.select("id_neighborhood", "price", "size", "has_lift"), "sales"
    )
    features = exact_quantiles(
        sales.withColumn("eur_m2", price_per_m2()),
        ["id_neighborhood"],
        "eur_m2",
        {"median_eur_m2": 0.5},
        avg("price").alias("mean_price"),
        avg("size").alias("mean_size"),
        (count_if("has_lift") / count("*")).alias("lift_share"),
    ).select("id_neighborhood", *ADVERT_FEATURES)
    actuals = income_by_neighborhood(income).withColumnRenamed("rfd", "known_rfd")
    dataset = materialize(
        features.join(actuals, "id_neighborhood", "left"), "advert_features"
    )
    model = linear.fit_linear(dataset.dropna(), ADVERT_FEATURES, "known_rfd")
    if model is not None:
        store.save(model)
    return linear.predict(model, dataset, "predicted_rfd")


def least_squares_aggregates(y: Column, x: Column) -> list[Column]:
    """Return aggregate expressions for each group's ``slope`` and ``intercept``, which are null unless ``x`` varies."""
    return [
        when(varies(x), regr_slope(y, x)).alias("slope"),
        when(varies(x), regr_intercept(y, x)).alias("intercept"),
    ]


def fit_by_year(income_price_ratios: DataFrame) -> DataFrame:
    """Regress income on recorded price per square metre for each year, to check the relationship's stability."""
    income = col("rfd")
    price = col("total_eur_m2")
    # Spark's built-in corr fails under ANSI mode when a column is constant.
    correlation = try_divide(
        covar_pop(income, price), stddev_pop(income) * stddev_pop(price)
    )
    by_year = income_price_ratios.filter(income.isNotNull() & (price > 0)).groupBy(
        "year"
    )
    return by_year.agg(
        count("*").alias("row_count"),
        *least_squares_aggregates(income, price),
        when(varies(price) & varies(income), correlation).alias("correlation"),
    )
