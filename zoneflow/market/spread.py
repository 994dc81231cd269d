"""Price statistics that are robust to outliers: medians, quartiles and percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    percentile_approx,
    try_divide,
    when,
    year,
)

from zoneflow.functions.adverts import has_price_and_size, is_sale, price_per_m2
from zoneflow.functions.dates import parse_year
from zoneflow.operators.joins import join_salted
from zoneflow.operators.quantiles import exact_quantiles
from zoneflow.operators.tables import filter_non_empty_keys
from zoneflow.schemas import PLACE_IDS
from zoneflow.sources.scratch import materialize

MONTHS_PER_YEAR = 12

# Tukey's fences, with a small tolerance so that floating-point error cannot flag a value exactly on a fence.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-6

# Maximum rank error of the approximate percentiles, as a fraction of the group's row count.
PERCENTILE_RANK_ERROR = 0.001


def _unit_prices(adverts: DataFrame, *columns: str) -> DataFrame:
    valid_adverts = filter_non_empty_keys(
        adverts.filter(has_price_and_size()), "id_neighborhood"
    )
    return materialize(
        valid_adverts.select(
            *columns, "id_neighborhood", price_per_m2().alias("eur_m2")
        ),
        "unit_prices",
    )


def rental_yield(current_adverts: DataFrame) -> DataFrame:
    """Divide annualized median rent by median sale price, both per square metre, for neighborhoods that have both."""
    adverts = _unit_prices(
        current_adverts.filter(col("operation").isin("sale", "rent")), "operation"
    )
    keys = ["id_neighborhood", "operation"]
    medians = exact_quantiles(
        adverts, keys, "eur_m2", {"eur_m2": 0.5}, count("*").alias("adverts")
    )

    def pivot(operation: str, metric: str) -> Column:
        return F.max(when(col("operation") == operation, col(metric))).alias(
            f"{operation}_{metric}"
        )

    pivoted = medians.groupBy("id_neighborhood").agg(
        pivot("sale", "adverts"),
        pivot("rent", "adverts"),
        pivot("sale", "eur_m2"),
        pivot("rent", "eur_m2"),
    )
    return pivoted.dropna().withColumn(
        "gross_yield", try_divide(MONTHS_PER_YEAR * col("rent_eur_m2"), "sale_eur_m2")
    )


def price_outliers(current_adverts: DataFrame) -> DataFrame:
    """Return sale adverts whose price per square metre is outside their neighborhood's Tukey fences."""
    sales = _unit_prices(current_adverts.filter(is_sale()), "property_code")
    quartiles = exact_quantiles(
        sales, ["id_neighborhood"], "eur_m2", {"q1": 0.25, "q3": 0.75}
    )
    unit_price = col("eur_m2")
    q1 = col("q1")
    q3 = col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    side = when(q1 - unit_price > margin, "low").when(unit_price - q3 > margin, "high")
    outliers = join_salted(sales, quartiles, ["id_neighborhood"]).filter(
        side.isNotNull()
    )
    return outliers.select(
        "property_code",
        "id_neighborhood",
        "eur_m2",
        "q1",
        "q3",
        side.alias("outlier_side"),
    )


def new_home_premium(prices: DataFrame) -> DataFrame:
    """Compute the ratio of new to used home sale prices per district and year, weighting neighborhoods equally."""
    comparable = filter_non_empty_keys(prices, *PLACE_IDS).filter(
        (col("new_eur_m2") > 0) & (col("used_eur_m2") > 0)
    )
    dated = comparable.withColumn("year", parse_year(col("any_year"))).dropna(
        subset=["year"]
    )
    premiums = dated.groupBy("year", *PLACE_IDS).agg(
        avg(try_divide("new_eur_m2", "used_eur_m2")).alias("premium")
    )
    districts = exact_quantiles(
        materialize(premiums, "premiums"),
        ["year", "id_district"],
        "premium",
        {"median_premium": 0.5},
        count("*").alias("neighborhoods"),
        avg("premium").alias("mean_premium"),
        F.max("premium").alias("highest_premium"),
    )
    return districts.select(
        "year",
        "id_district",
        "neighborhoods",
        "mean_premium",
        "median_premium",
        "highest_premium",
    )


def price_percentiles(listings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of asking sale prices per year, by district and overall."""
    sales = listings.filter(is_sale() & (col("price") > 0)).withColumn(
        "year", year("extract_date")
    )
    keys = ["year", "id_district"]
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    aggregated = sales.groupingSets([keys, keys[:1]], *keys).agg(
        when(grouping("id_district") == 1, "all")
        .otherwise("district")
        .alias("rollup_level"),
        count("*").alias("row_count"),
        percentile_approx(
            "price", list(percentiles.values()), round(1 / PERCENTILE_RANK_ERROR)
        ).alias("estimates"),
    )
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return aggregated.select(
        "year", "rollup_level", "id_district", "row_count", *estimates
    )
