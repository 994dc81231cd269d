"""Individual steps of the training job, each runnable on its own over a directory of raw tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from zoneflow.models import linear
from zoneflow.models.store import ModelStore
from zoneflow.operators.tables import preview, summary_table
from zoneflow.plans import training
from zoneflow.plans.views import Views
from zoneflow.schemas import DOUBLE, TEXT, build_schema
from zoneflow.sources.scratch import materialize, resolve_side_output_path


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feature rows that contain no nulls."""
    return Views.of_tables(spark, tables_dir).features.dropna()


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first ten complete feature rows, ordered by id."""
    return preview(drop_null_rows(spark, tables_dir))


def ml_assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each complete row's feature vector as an array, along with its label."""
    assembled_df = linear.feature_assembler(["price"]).transform(
        drop_null_rows(spark, tables_dir)
    )
    return assembled_df.select(
        "id_neighborhood",
        vector_to_array(linear.FEATURE_VECTOR).alias("features"),
        "rfd",
    )


def ml_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each complete row to the training or test set."""
    return training.split_features(Views.of_tables(spark, tables_dir).features)


def _split_and_fit(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, PipelineModel | None]:
    split_df = materialize(ml_train_test_split(spark, tables_dir), "training_rows")
    return split_df, training.fit_on_train_rows(split_df)


def ml_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the regression on the training set and return the test set with predictions."""
    split_df, model = _split_and_fit(spark, tables_dir)
    return linear.predict(model, training.held_out(split_df)).drop("data_split")


def ml_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row count and root mean squared error for the test set."""
    return linear.compute_regression_metrics(
        ml_predict(spark, tables_dir), "rfd"
    ).select("row_count", "rmse")


def ml_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row count and R-squared for the test set."""
    return linear.compute_regression_metrics(
        ml_predict(spark, tables_dir), "rfd"
    ).select("row_count", "r2")


def _coefficient_table(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    terms = {} if model is None else linear.coefficients(model)
    return summary_table(
        spark, terms.items(), build_schema(term=TEXT, coefficient=DOUBLE)
    )


def ml_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the regression on the training set and return one row per coefficient."""
    _, model = _split_and_fit(spark, tables_dir)
    return _coefficient_table(spark, model)


def ml_save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model under a timestamped name, reload it and return the reloaded coefficients."""
    _, model = _split_and_fit(spark, tables_dir)
    store = ModelStore(spark, resolve_side_output_path(spark, "models"))
    if model is not None:
        store.save(model)
    return _coefficient_table(spark, store.load_latest())
