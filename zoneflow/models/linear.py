"""MLlib linear regression helpers, with a deterministic train/test split and evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from zoneflow.functions.numbers import varies
from zoneflow.functions.rows import deterministic_rand

DEFAULT_SEED = 10
TRAIN_FRACTION = 0.8
FEATURE_VECTOR = "feature_vector"

# Features whose correlation matrix has an eigenvalue below this are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def data_split(
    seed: int, *keys: Column | str, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign rows to ``train`` or ``test`` by key. Unlike ``randomSplit``, this ignores row order and partitioning."""
    return (
        when(deterministic_rand(seed, *keys) < train_fraction, "train")
        .otherwise("test")
        .alias("data_split")
    )


def feature_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Create the stage that assembles the feature vector. It also records the feature names in a saved model."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURE_VECTOR)


def has_unique_fit(df: DataFrame, feature_cols: Sequence[str]) -> bool:
    """Return whether every feature varies and none is a linear combination of the others."""
    row_count, feature_varies, covariances = df.agg(
        count("*"),
        array(*map(varies, feature_cols)),
        array(
            *[
                covar_pop(first, second)
                for first, second in product(feature_cols, repeat=2)
            ]
        ),
    ).first()
    if row_count <= len(feature_cols) or not all(feature_varies):
        return False
    covariance_matrix = np.reshape(covariances, (len(feature_cols), len(feature_cols)))
    stddevs = np.sqrt(np.diag(covariance_matrix))
    if not (np.isfinite(covariance_matrix).all() and stddevs.all()):
        return False
    return (
        np.linalg.eigvalsh(covariance_matrix / np.outer(stddevs, stddevs))[0]
        > _COLLINEARITY_TOLERANCE
    )


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel | None:
    """Fit ordinary least squares with an intercept, or return None if there is no unique solution.

    The input must not contain nulls. It is scanned several times, so materialize it first if it is costly to compute.
    """
    if not has_unique_fit(df, feature_cols):
        return None
    regression = LinearRegression(
        featuresCol=FEATURE_VECTOR, labelCol=label_col, solver="normal"
    )
    return Pipeline(stages=[feature_assembler(feature_cols), regression]).fit(df)


def predict(
    model: PipelineModel | None, df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column, which is null if ``model`` is None."""
    if model is None:
        return df.withColumn(prediction_col, lit(None).cast("double"))
    return (
        model.transform(df)
        .drop(FEATURE_VECTOR)
        .withColumnRenamed("prediction", prediction_col)
    )


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the coefficients keyed by feature name, followed by the ``intercept``."""
    assembler, regression = model.stages
    weights = dict(
        zip(assembler.getInputCols(), map(float, regression.coefficients), strict=True)
    )
    return {**weights, "intercept": regression.intercept}


def get_coefficients(model: PipelineModel | None) -> dict[str, float | None]:
    """Return the ``slope`` and ``intercept`` of a single-feature model."""
    slope, intercept = (None, None) if model is None else coefficients(model).values()
    return {"slope": slope, "intercept": intercept}


def to_literal_columns(values: Mapping[str, float | None]) -> dict[str, Column]:
    """Convert named values to literal columns, cast to double so that nulls keep the same type."""
    return {name: lit(value).cast("double") for name, value in values.items()}


def compute_regression_metrics(
    scored: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row with ``row_count``, ``rmse`` and ``r2``.

    ``r2`` is null unless the label varies. On held-out data, it is negative if the model does worse than the label mean.
    """
    mse = avg((col(label_col) - col(prediction_col)) ** 2)
    r2 = when(varies(label_col), 1 - try_divide(mse, var_pop(label_col)))
    return scored.agg(
        count("*").alias("row_count"), sqrt(mse).alias("rmse"), r2.alias("r2")
    )
