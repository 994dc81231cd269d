"""Predict a home's asking price from its features and location.

Log price per square metre is modeled as a ridge regression on home features plus a place effect. The number of effects
grows with the number of places, so they are stored in a table and joined instead of collected into the model object.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from zoneflow.functions.adverts import has_price_and_size, is_sale
from zoneflow.functions.geo import has_valid_coordinates
from zoneflow.models import linear
from zoneflow.models.store import ModelStore
from zoneflow.operators.joins import join_lookup, join_salted
from zoneflow.schemas import DOUBLE, LONG, TEXT, build_schema
from zoneflow.sources import files
from zoneflow.sources.parquet import read_table
from zoneflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# Columns the model requires in addition to those in an advert's latest state.
EXTRA_COLUMNS = ("municipality", "status", "has_lift", "exterior")

# Ordered coarse to fine. Each level's effect is shrunk toward the previous level's with prior weight PRIOR_ADVERTS.
PLACE_LEVELS = ("municipality", "id_district", "block", "id_neighborhood")
PRIOR_ADVERTS = 0.5
BLOCKS_PER_DEGREE = 200

# An advert whose price per square metre differs from its place's median by this factor gets half the regression weight.
# This downweights placeholder prices and digit errors, while uniformly cheap or expensive towns keep their full weight.
HALF_WEIGHT_FACTOR = 2

_FEATURES = ["property_type", "status", "has_lift", "exterior", "log_size", "year"]
_NUM_HASHED_FEATURES = 509
_EFFECTS_FOLDER = "place_effects"
_EFFECTS_SCHEMA = build_schema(level=TEXT, place=TEXT, adverts=LONG, effect=DOUBLE)
_MAX_LOG_VALUE = 700.0


@dataclass(frozen=True)
class AskingPriceModel:
    """A regression on home features, combined with the median residual per place."""

    regression: PipelineModel
    place_effects: DataFrame

    @classmethod
    def fit(cls, adverts: DataFrame) -> AskingPriceModel:
        """Fit the model. The input must have positive prices and sizes, and is scanned several times."""
        labeled = _with_features(adverts).withColumn("label", _log_unit_price())
        hasher = FeatureHasher(
            inputCols=_FEATURES,
            outputCol=linear.FEATURE_VECTOR,
            numFeatures=_NUM_HASHED_FEATURES,
        )
        ridge = LinearRegression(
            featuresCol=linear.FEATURE_VECTOR,
            weightCol="weight",
            regParam=0.001,
            solver="normal",
        )
        regression = Pipeline(stages=[hasher, ridge]).fit(
            materialize(_center_and_weight_by_place(labeled), "contrasts")
        )
        residuals = linear.predict(regression, labeled).withColumn(
            "residual", col("label") - col("prediction")
        )
        place_residuals = residuals.unpivot(
            "residual", list(PLACE_LEVELS), "level", "place"
        ).dropna()
        effects = place_residuals.groupBy("level", "place").agg(
            count("*"), _median("residual")
        )
        return cls(regression, effects.toDF(*_EFFECTS_SCHEMA.names))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AskingPriceModel:
        """Load a model written by :meth:`save`."""
        files.require_committed(spark, path)
        return cls(
            PipelineModel.load(path),
            read_table(spark, files.join_path(path, _EFFECTS_FOLDER), _EFFECTS_SCHEMA),
        )

    def save(self, store: ModelStore) -> str:
        """Save the model as a new version and return its path."""
        return store.save(self.regression, {_EFFECTS_FOLDER: self.place_effects})

    def predict(self, adverts: DataFrame) -> DataFrame:
        """Add a finite, positive ``predicted_price``. Unseen places fall back to the next coarser level."""
        features = _with_features(adverts)
        place_effect = lit(0.0)
        for level in PLACE_LEVELS:
            effects = self.place_effects.filter(col("level") == level).select(
                "place", struct("adverts", "effect")
            )
            features = join_lookup(
                features, effects.toDF(level, f"{level}_effect"), [level], "left"
            )
            advert_count, effect = (
                col(f"{level}_effect.{name}") for name in ("adverts", "effect")
            )
            level_weight = coalesce(
                advert_count / (advert_count + PRIOR_ADVERTS), lit(0.0)
            )
            place_effect = (
                level_weight * coalesce(effect, lit(0.0))
                + (1 - level_weight) * place_effect
            )
        log_price = col("prediction") + place_effect + col("log_size")
        price = exp(
            least(greatest(log_price, lit(-_MAX_LOG_VALUE)), lit(_MAX_LOG_VALUE))
        )
        return linear.predict(self.regression, features).select(
            *adverts.columns, price.alias("predicted_price")
        )


def _log_unit_price() -> Column:
    return F.log("price") - F.log("size")


def _median(column: str) -> Column:
    """Approximate the median, averaging the middle values of small even-sized groups: the sketch cannot interpolate."""
    middle_values = percentile_approx(column, [0.499, 0.501], 1000)
    return (middle_values[0] + middle_values[1]) / 2


def _with_features(adverts: DataFrame) -> DataFrame:
    block = concat_ws(
        ",",
        *[floor(col(axis) * BLOCKS_PER_DEGREE) for axis in ("latitude", "longitude")],
    )
    return adverts.withColumns(
        {
            "log_size": F.log("size"),
            "year": unix_date("last_seen") / 365.25,
            "block": when(has_valid_coordinates(), block),
        }
    )


def _center_and_weight_by_place(df: DataFrame) -> DataFrame:
    """Center each place's labels on the global median so features do not absorb place effects; downweight outliers."""
    df = df.select(
        *_FEATURES, "label", coalesce(*reversed(PLACE_LEVELS), lit("")).alias("place")
    )
    (global_median,) = df.agg(_median("label")).first()
    place_medians = df.groupBy("place").agg(_median("label").alias("typical"))
    deviation = col("label") - col("typical")
    weight = 1 / (1 + (deviation / math.log(HALF_WEIGHT_FACTOR)) ** 4)
    return join_salted(df, place_medians, ["place"]).withColumns(
        {"label": deviation + global_median, "weight": weight}
    )


def train_and_evaluate(
    current_adverts: DataFrame, store: ModelStore, seed: int = linear.DEFAULT_SEED
) -> DataFrame:
    """Train on 80% of the sale adverts, save the model, and score all sale adverts with the reloaded copy.

    The report records the median relative test error of the model and of a median price per square metre baseline.
    """
    sales = current_adverts.filter(is_sale() & has_price_and_size())
    sales = materialize(
        sales.select("*", linear.data_split(seed, "property_code")), "sales"
    )
    train = sales.filter(col("data_split") == "train")
    (median_log_unit_price,) = train.agg(
        percentile_approx(_log_unit_price(), 0.5)
    ).first()
    if median_log_unit_price is None:
        log.warning(
            "No model was saved: there are no adverts to train on, so every home is priced at 1 per m²"
        )
        scored = sales.withColumn("predicted_price", col("size"))
    else:
        path = AskingPriceModel.fit(train).save(store)
        scored = materialize(
            AskingPriceModel.load(store.spark, path).predict(sales), "priced"
        )
        predictions = [
            col("predicted_price"),
            col("size") * exp(lit(median_log_unit_price)),
        ]
        errors = [
            percentile_approx(F.abs(prediction / col("price") - 1), 0.5)
            for prediction in predictions
        ]
        model_error, baseline_error = (
            scored.filter(col("data_split") == "test").agg(*errors).first()
        )
        store.write_report(
            path, {"test_error": model_error, "baseline_error": baseline_error}
        )
        log.info(
            "Saved %s with a median relative test error of %s (baseline %s)",
            path,
            model_error,
            baseline_error,
        )
    return scored.select(
        "property_code", "price", "size", "data_split", "predicted_price"
    )
