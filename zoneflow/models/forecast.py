"""Forecast flat prices, using partial pooling by district for neighborhoods with few adverts.

An advert's log price is modeled as a neighborhood level plus a monthly district trend plus noise. Levels are shrunk
toward the district mean and trends toward the market trend, more strongly where data is sparse (empirical Bayes).
Market-wide estimates are the fallback when district data is missing. Only per-neighborhood aggregates are needed.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    isnull,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    var_samp,
    when,
)

from zoneflow.functions.adverts import PLACEHOLDER_PRICE, is_flat_sale
from zoneflow.functions.dates import month_index, year_and_month
from zoneflow.operators.joins import join_salted
from zoneflow.operators.tables import filter_non_empty_keys
from zoneflow.sources.scratch import materialize

# Prior standard deviations of the monthly log trend: of the market around zero, and of a district around the market.
MARKET_TREND_SD = 0.01
DISTRICT_TREND_SD = 0.002

# Prior log-price variances, each weighted as one observation, so that small samples still give realistic intervals.
_PRIOR_NOISE_VARIANCE = 0.15
_PRIOR_LEVEL_VARIANCE = 0.03


def forecast_flat_prices(
    listings: DataFrame,
    neighborhoods: DataFrame,
    months: int = 3,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast monthly prices after the last snapshot for each neighborhood that is known or has flats for sale.

    ``price`` is the geometric mean asking price, with credible interval ``price_low`` to ``price_high``.
    ``flat_low`` to ``flat_high`` is the prediction interval for a single new advert. Both have the given coverage.
    ``district_weight`` is the shrinkage weight on the district estimate. The result is empty if no flat has a price.
    """
    neighborhood_lookup = neighborhoods.groupBy("id_neighborhood").agg(
        F.min("id_district").alias("id_district"), F.min("name").alias("neighborhood")
    )
    moments = materialize(
        neighborhood_lookup.join(
            _neighborhood_moments(listings), "id_neighborhood", "full"
        ),
        "price_sums",
    )
    last_month, noise_variance, level_variance, market_trend, market_trend_variance = (
        _estimate_market_parameters(moments)
    )

    # Weight of the prior trend, in the same units as sxx (squared months).
    prior_weight = noise_variance / (DISTRICT_TREND_SD**2 + market_trend_variance)
    precision = 1 / (level_variance + noise_variance / col("adverts"))
    districts = _group_by_district(moments).agg(
        (
            (F.sum("sxy") + prior_weight * market_trend) / (F.sum("sxx") + prior_weight)
        ).alias("trend"),
        (noise_variance / (F.sum("sxx") + prior_weight)).alias("trend_variance"),
        (F.sum(precision * col("log_price")) / F.sum(precision)).alias(
            "district_log_price"
        ),
        (F.sum(precision * col("time")) / F.sum(precision)).alias("district_time"),
        (1 / F.sum(precision)).alias("district_variance"),
    )
    market_log_price, market_time, between_district_variance = districts.agg(
        avg("district_log_price"), avg("district_time"), var_samp("district_log_price")
    ).first()
    market_defaults = {
        "trend": market_trend,
        "trend_variance": noise_variance / prior_weight,
        "district_log_price": market_log_price or 0.0,
        "district_time": market_time or 0.0,
        "district_variance": (
            _PRIOR_NOISE_VARIANCE
            if between_district_variance is None
            else between_district_variance
        ),
    }
    inputs = join_salted(
        moments.filter(lit(market_log_price is not None)),
        districts,
        ["id_district"],
        "left",
    )
    inputs = inputs.fillna(market_defaults).fillna(0, ["adverts", "log_price", "time"])
    inputs = inputs.withColumn("months_ahead", explode(sequence(lit(1), lit(months))))
    shrinkage = noise_variance / (noise_variance + col("adverts") * level_variance)

    def shrink_to_district(name: str) -> Column:
        return shrinkage * col(f"district_{name}") + (1 - shrinkage) * col(name)

    target_month = col("months_ahead") + last_month
    elapsed_months = target_month - shrink_to_district("time")
    log_forecast = shrink_to_district("log_price") + col("trend") * elapsed_months
    variance = shrinkage * level_variance + shrinkage**2 * col("district_variance")
    variance += elapsed_months**2 * col("trend_variance")
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    return inputs.select(
        "id_neighborhood",
        "neighborhood",
        "id_district",
        floor(target_month / 12).cast("int").alias("year"),
        (target_month % 12 + 1).alias("month"),
        "months_ahead",
        "adverts",
        shrinkage.alias("district_weight"),
        exp(log_forecast).alias("price"),
        *[
            exp(log_forecast + sign * z * sqrt(interval_variance)).alias(
                f"{prefix}_{bound}"
            )
            for prefix, interval_variance in (
                ("price", variance),
                ("flat", variance + noise_variance),
            )
            for bound, sign in (("low", -1), ("high", 1))
        ],
    )


def _neighborhood_moments(listings: DataFrame) -> DataFrame:
    """Compute moments of log price and time per neighborhood, counting each advert once across snapshots."""
    flats = filter_non_empty_keys(
        listings.filter(is_flat_sale()), "id_neighborhood"
    ).select("*", *year_and_month())
    log_price, month = (
        when(col("price") > PLACEHOLDER_PRICE, value)
        for value in (log("price"), month_index())
    )
    adverts = flats.groupBy("id_neighborhood", "property_code").agg(
        avg(log_price).alias("y"),
        avg(month).alias("x"),
        F.max(month).alias("last_month"),
    )
    return adverts.groupBy("id_neighborhood").agg(
        count("y").alias("adverts"),
        avg("y").alias("log_price"),
        avg("x").alias("time"),
        regr_sxx("y", "x").alias("sxx"),
        regr_sxy("y", "x").alias("sxy"),
        regr_syy("y", "x").alias("syy"),
        F.max("last_month").alias("last_month"),
    )


def _group_by_district(moments: DataFrame) -> GroupedData:
    """Group neighborhoods with priced adverts by district. A neighborhood without a district forms its own group."""
    fallback_key = when(isnull("id_district"), col("id_neighborhood")).alias("orphan")
    return moments.filter(col("adverts") > 0).groupBy("id_district", fallback_key)


def _estimate_market_parameters(
    moments: DataFrame,
) -> tuple[int, float, float, float, float]:
    """Return the last month, the within- and between-neighborhood variances, and the market trend and its variance.

    The two variance components come from a nested ANOVA that weights neighborhoods by advert count.
    """
    advert_count = col("adverts").cast("double")
    level = col("log_price")
    districts = _group_by_district(moments).agg(
        *[F.sum(name).alias(name) for name in ("sxx", "sxy", "syy")],
        F.sum(advert_count - 1).alias("within_freedom"),
        (count("*") - 1).alias("between_freedom"),
        (
            F.sum(advert_count * level**2)
            - F.sum(advert_count * level) ** 2 / F.sum(advert_count)
        ).alias("between_squares"),
        (F.sum(advert_count) - F.sum(advert_count**2) / F.sum(advert_count)).alias(
            "between_weight"
        ),
        F.max("last_month").alias("last_month"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in districts.drop("id_district", "orphan", "last_month").columns
    ]
    totals = (
        districts.agg(*sums, F.max("last_month").alias("last_month")).fillna(0).first()
    )

    explained_sum_squares = totals.sxy**2 / totals.sxx if totals.sxx else 0.0
    noise_variance = (
        max(totals.syy - explained_sum_squares, 0.0) + _PRIOR_NOISE_VARIANCE
    ) / (totals.within_freedom + 1)
    excess_sum_squares = max(
        totals.between_squares - totals.between_freedom * noise_variance, 0.0
    )
    level_variance = (excess_sum_squares + _PRIOR_LEVEL_VARIANCE) / (
        totals.between_weight + 1
    )
    trend_weight = totals.sxx + noise_variance / MARKET_TREND_SD**2
    return (
        totals.last_month,
        noise_variance,
        level_variance,
        totals.sxy / trend_weight,
        noise_variance / trend_weight,
    )
