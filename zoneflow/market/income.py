"""Yearly income series: weighted aggregates, interpolation, forecasts, comparisons and as-of joins to adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    lead,
    least,
    log,
    regr_slope,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    year,
)

from zoneflow.functions.rows import quoted
from zoneflow.operators.joins import join_lookup, join_salted
from zoneflow.operators.tables import mean_by, filter_non_empty_keys
from zoneflow.plans.indicators import join_income_with_prices
from zoneflow.schemas import PLACE_IDS
from zoneflow.sources.scratch import materialize

# Years outside this range are typos and would expand a series into thousands of interpolated rows.
VALID_YEAR_RANGE = (1900, 2100)


def yearly_income(income: DataFrame) -> DataFrame:
    """Return the mean of the non-null ``rfd`` values per neighborhood and year."""
    valid_income = filter_non_empty_keys(income, "id_neighborhood").dropna(
        subset=["year", "rfd"]
    )
    return mean_by(valid_income, ["id_neighborhood", "year"], "rfd")


def _valid_yearly_income(income: DataFrame) -> DataFrame:
    return yearly_income(income).filter(col("year").between(*VALID_YEAR_RANGE))


def _yearly_income_with_population(income: DataFrame) -> DataFrame:
    """Return one ``rfd`` and ``pop`` per year and place, averaging duplicates to avoid double-counting residents."""
    valid_income = (
        filter_non_empty_keys(income, *PLACE_IDS)
        .dropna(subset=["year", "rfd"])
        .filter(col("pop") > 0)
    )
    return valid_income.groupBy("year", *PLACE_IDS).agg(
        avg("rfd").alias("rfd"), avg("pop").alias("pop")
    )


def weighted_district_income(income: DataFrame) -> DataFrame:
    """Compute each district's yearly population-weighted income index and its range across neighborhoods."""
    min_rfd, max_rfd = F.min("rfd"), F.max("rfd")
    means = {
        "weighted_rfd": F.sum(col("rfd") * col("pop")) / F.sum("pop"),
        "plain_rfd": avg("rfd"),
    }
    return (
        _yearly_income_with_population(income)
        .groupBy("year", "id_district")
        .agg(
            count("*").alias("neighborhoods"),
            F.sum("pop").alias("population"),
            # Clamp to [min, max]: floating-point error can push the mean of equal values just outside that range.
            *[
                least(greatest(mean, min_rfd), max_rfd).alias(name)
                for name, mean in means.items()
            ],
            min_rfd.alias("lowest_rfd"),
            max_rfd.alias("highest_rfd"),
        )
    )


def fill_gaps(income: DataFrame) -> DataFrame:
    """Linearly interpolate missing years between each neighborhood's first and last observation."""
    year_window = Window.partitionBy("id_neighborhood").orderBy("year")
    point = struct("year", "rfd")
    intervals = _valid_yearly_income(income).select(
        "id_neighborhood",
        point.alias("known"),
        lead(point).over(year_window).alias("following"),
    )
    start, end = col("known"), col("following")
    last_year = coalesce(end["year"] - 1, start["year"])
    years = intervals.withColumn("year", explode(sequence(start["year"], last_year)))
    year_offset = col("year") - start["year"]
    rfd_delta = (
        (end["rfd"] - start["rfd"]) * year_offset / (end["year"] - start["year"])
    )
    rfd = when(year_offset > 0, start["rfd"] + rfd_delta).otherwise(start["rfd"])
    return years.select(
        "id_neighborhood",
        "year",
        rfd.alias("rfd"),
        (year_offset > 0).alias("is_filled"),
    )


def forecast_trend(income: DataFrame) -> DataFrame:
    """Fit a linear income trend per neighborhood and evaluate it at the last observed year and the year after."""
    trends = (
        _valid_yearly_income(income)
        .groupBy("id_neighborhood")
        .agg(
            count("*").alias("year_count"),
            F.max("year").alias("last_year"),
            avg("year").alias("mean_year"),
            avg("rfd").alias("mean_rfd"),
            regr_slope("rfd", "year").alias("slope"),
        )
    )
    fitted_rfd = col("mean_rfd") + col("slope") * (col("last_year") - col("mean_year"))
    return trends.filter(col("year_count") >= 2).select(
        "id_neighborhood",
        "year_count",
        "last_year",
        fitted_rfd.alias("trend_rfd"),
        (fitted_rfd + col("slope")).alias("forecast_rfd"),
    )


def with_latest_income(listings: DataFrame, income: DataFrame) -> DataFrame:
    """Join each advert row to its neighborhood's latest income value as of the advert's year.

    The value is resolved once per neighborhood and advert year. This reduces the as-of join to a lookup, which avoids
    row fan-out and sorting a neighborhood's adverts in a single task. ``listings`` is read several times, so
    materialize it first if it is expensive to compute.
    """
    keys = ["id_neighborhood", "advert_year"]
    adverts = listings.withColumn("advert_year", year("extract_date"))
    candidates = join_lookup(
        yearly_income(income), adverts.select(*keys).distinct(), ["id_neighborhood"]
    )
    latest_income = F.max(struct("year", "rfd")).alias("as_of")
    lookup = (
        candidates.filter(col("year") <= col("advert_year"))
        .groupBy(*keys)
        .agg(latest_income)
    )
    salt = xxhash64(spark_partition_id(), *map(quoted, listings.columns))
    return join_salted(
        adverts,
        materialize(lookup, "income_as_of"),
        keys,
        "left",
        spread=salt,
        bounded=True,
    ).select(
        *listings.columns,
        col("as_of.year").alias("income_year"),
        "as_of.rfd",
        try_divide("price", "as_of.rfd").alias("price_per_rfd"),
    )


def inequality_by_year(income: DataFrame) -> DataFrame:
    """Compute the yearly population-weighted Theil index of income and its between- and within-district components.

    The index is 0 when all neighborhoods have the same income. A growing between-district component means that high-
    and low-income neighborhoods are increasingly in different districts.
    """
    population = col("pop")
    weighted_income = col("pop") * col("rfd")
    districts = (
        _yearly_income_with_population(income)
        .filter(col("rfd") > 0)
        .groupBy("year", "id_district")
        .agg(
            count("*").alias("neighborhoods"),
            F.sum(population).alias("people"),
            F.sum(weighted_income).alias("earnings"),
            F.sum(weighted_income * log("rfd")).alias("log_earnings"),
        )
    )
    total_income = F.sum("earnings")
    overall_log = log(total_income / F.sum("people"))
    district_log = (
        F.sum(col("earnings") * log(col("earnings") / col("people"))) / total_income
    )
    neighborhood_log = F.sum("log_earnings") / total_income
    return districts.groupBy("year").agg(
        F.sum("neighborhoods").alias("neighborhoods"),
        F.sum("people").alias("population"),
        (neighborhood_log - overall_log).alias("theil"),
        (district_log - overall_log).alias("between_districts"),
        (neighborhood_log - district_log).alias("within_districts"),
    )


def affordability_change(
    income: DataFrame, prices: DataFrame, min_years: int = 3
) -> DataFrame:
    """Compute each neighborhood's annual growth in recorded prices and income index, over the years that have both.

    ``pressure`` is the annual growth of price relative to income: above 0, homes are becoming less affordable.
    Growth comes from a log-linear regression over all years, which limits the influence of a single outlier year.
    """
    joined = join_income_with_prices(
        yearly_income(income), prices.filter(col("total_eur_m2") > 0)
    )
    yearly_means = mean_by(
        joined.filter(col("rfd") > 0),
        ["id_neighborhood", "year", "rfd"],
        "total_eur_m2",
    )
    price_slope, income_slope = (
        regr_slope(log(name), "year") for name in ("total_eur_m2", "rfd")
    )
    trends = yearly_means.groupBy("id_neighborhood").agg(
        count("*").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        expm1(price_slope).alias("price_growth"),
        expm1(income_slope).alias("income_growth"),
        expm1(price_slope - income_slope).alias("pressure"),
    )
    return trends.filter(col("year_count") >= min_years)
