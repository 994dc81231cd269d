"""Model queries over a directory of raw tables. Anything persisted besides the result is a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.models import asking_price, forecast, income
from zoneflow.models.robust import fit_robust_regression
from zoneflow.models.segments import market_segments
from zoneflow.models.store import ModelStore
from zoneflow.models.validation import cross_validate
from zoneflow.plans import indicators
from zoneflow.plans.features import join_means
from zoneflow.plans.views import Views
from zoneflow.sources.parquet import replace_and_read
from zoneflow.sources.scratch import materialize, resolve_side_output_path


def ml_fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the income regression on all neighborhoods, save it, and return its coefficients and error metrics."""
    features_df = income.materialize_complete_features(
        Views.of_tables(spark, tables_dir).features
    )
    model = income.fit_income_regression(
        features_df, ModelStore(spark, resolve_side_output_path(spark, "models"))
    )
    return income.summarize_regression(model, features_df)


def ml_predict_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and reload the income model, then write its predictions for every neighborhood with sale prices."""
    views = Views.of_tables(spark, tables_dir)
    store = ModelStore(spark, resolve_side_output_path(spark, "models"))
    sale_prices = materialize(
        indicators.sale_price_by_neighborhood(views.listings()), "sale_prices"
    )
    incomes = materialize(indicators.income_by_neighborhood(views.income), "incomes")
    income.fit_income_regression(
        income.materialize_complete_features(
            join_means(sale_prices, incomes, views.neighborhoods)
        ),
        store,
    )
    estimates = income.estimate_income(store.load_latest(), sale_prices, incomes)
    return replace_and_read(
        estimates, resolve_side_output_path(spark, "income_estimates")
    )


def income_model_multi_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate neighborhood income from four advert features."""
    views = Views.of_tables(spark, tables_dir)
    store = ModelStore(
        spark, resolve_side_output_path(spark, "models"), "advert_feature_model"
    )
    return income.estimate_from_advert_features(
        views.listings("has_lift"), views.income, store
    )


def income_model_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a robust income regression that downweights outlier neighborhoods."""
    return fit_robust_regression(
        income.materialize_complete_features(
            Views.of_tables(spark, tables_dir).features
        )
    )


def model_cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the income regression with leave-one-district-out cross-validation."""
    views = Views.of_tables(spark, tables_dir)
    return cross_validate(views.features, views.neighborhoods)


def income_price_fit_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regress income on recorded price per square metre for each year."""
    return income.fit_by_year(Views.of_tables(spark, tables_dir).income_price_ratios)


def neighborhood_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster neighborhoods into five market segments by asking price and income."""
    return market_segments(
        income.materialize_complete_features(
            Views.of_tables(spark, tables_dir).features
        )
    )


def listing_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the asking price of every sale advert, using a model trained with a 20% holdout."""
    adverts = Views.of_tables(spark, tables_dir).current_adverts(
        *asking_price.EXTRA_COLUMNS
    )
    return asking_price.train_and_evaluate(
        adverts,
        ModelStore(
            spark, resolve_side_output_path(spark, "models"), "asking_price_model"
        ),
    )


def forecast_flat_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast flat prices per neighborhood for the next three months, with 80% prediction intervals."""
    views = Views.of_tables(spark, tables_dir)
    return forecast.forecast_flat_prices(views.listings(), views.neighborhoods)
