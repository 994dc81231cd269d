"""Training job: regress income on mean sale price, evaluate on held-out neighborhoods and save the model."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from zoneflow.models import linear
from zoneflow.models.store import ModelStore
from zoneflow.operators.joins import join_salted
from zoneflow.operators.tables import preview
from zoneflow.plans.features import read_features
from zoneflow.sources.scratch import materialize

log = logging.getLogger(__name__)


def split_features(features: DataFrame, seed: int = linear.DEFAULT_SEED) -> DataFrame:
    """Drop incomplete rows from the feature export and assign the rest to ``train`` or ``test``.

    The split is keyed on neighborhood name, so assignments stay stable when new snapshots change the means. The export
    has no ID, so rows with duplicate names are also keyed on their means. These are cast to single precision because
    their low-order bits depend on summation order.
    """
    complete_df = features.select("neighborhood", "price", "rfd").dropna()
    name_counts = complete_df.groupBy("neighborhood").count()
    # The counts table is nearly as large as the input, so include both sides of the join in each task's load.
    rows_per_key = name_counts.withColumn("count", col("count") + 1)
    joined_df = join_salted(
        complete_df,
        name_counts,
        ["neighborhood"],
        key_counts=rows_per_key,
        bounded=True,
    )
    tiebreakers = [
        when(col("count") > 1, col(name).cast("float")) for name in ("price", "rfd")
    ]
    return joined_df.select(
        *complete_df.columns, linear.data_split(seed, "neighborhood", *tiebreakers)
    )


def fit_on_train_rows(split_df: DataFrame) -> PipelineModel | None:
    """Fit a linear regression of income on price. Return None if the training set has under two distinct prices."""
    return linear.fit_linear(
        split_df.filter(col("data_split") == "train"), ["price"], "rfd"
    )


def held_out(split_df: DataFrame) -> DataFrame:
    """Return the held-out test rows."""
    return split_df.filter(col("data_split") == "test")


def run_training(
    spark: SparkSession,
    feature_dir: str,
    model_root: str,
    seed: int = linear.DEFAULT_SEED,
) -> DataFrame:
    """Train on a feature export and return each complete row with its prediction, the coefficients and test metrics.

    The coefficients, metrics and a ten-row preview are logged and written to the saved model's report.
    """
    split_df = materialize(
        split_features(read_features(spark, feature_dir), seed), "training_rows"
    )
    preview_rows = [
        row.asDict() for row in preview(split_df.drop("data_split")).collect()
    ]
    log.info("First training rows:\n%s", "\n".join(map(str, preview_rows)))

    model = fit_on_train_rows(split_df)
    predictions = linear.predict(model, split_df)
    test_row_count, rmse, r2 = linear.compute_regression_metrics(
        held_out(predictions), "rfd"
    ).first()
    model_summary = {**linear.get_coefficients(model), "rmse": rmse, "r2": r2}
    if model is None:
        log.warning(
            "No model was saved: the train rows do not have two distinct prices"
        )
    else:
        store = ModelStore(spark, model_root)
        path = store.save(model)
        store.write_report(
            path,
            {**model_summary, "test_rows": test_row_count, "preview": preview_rows},
        )
        log.info("Saved %s, tested on %d rows: %s", path, test_row_count, model_summary)
    return predictions.withColumns(linear.to_literal_columns(model_summary))
