"""Price and income indicators computed from the formatted tables.

Every indicator groups or joins on IDs and adds names last. This keeps distinct places with the same name separate and
limits the name joins to aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from zoneflow.functions.adverts import is_flat_sale, is_sale
from zoneflow.functions.dates import year_and_month
from zoneflow.functions.numbers import (
    format_decimal,
    zero_pad,
    round_half_up,
    safe_ratio,
)
from zoneflow.functions.text import composite_key
from zoneflow.operators.joins import join_lookup, join_many_to_many
from zoneflow.operators.tables import mean_by, filter_non_empty_keys
from zoneflow.schemas import MEASURE_LABELS, PLACE_IDS

RATIO_DIGITS = 4


def neighborhood_names(neighborhoods: DataFrame) -> DataFrame:
    """Return one name per ID to avoid join fan-out, since the dimension has one row per parent district."""
    return neighborhoods.select(
        "id_neighborhood", col("name").alias("neighborhood")
    ).distinct()


def with_place_names(
    df: DataFrame, districts: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Add ``district`` and ``neighborhood`` names, keeping only rows that match both dimensions."""
    named_df = join_lookup(df, neighborhood_names(neighborhoods), ["id_neighborhood"])
    return join_lookup(
        named_df, districts.withColumnRenamed("name", "district"), ["id_district"]
    )


def join_income_with_prices(income: DataFrame, prices: DataFrame) -> DataFrame:
    """Join income to recorded price measures on neighborhood and year. Years such as ``2019*`` do not match."""
    keyed_df = filter_non_empty_keys(income, "id_neighborhood").withColumn(
        "any_year", col("year").cast("string")
    )
    measures = prices.select("any_year", "id_neighborhood", *MEASURE_LABELS)
    return join_many_to_many(
        keyed_df, measures, ["id_neighborhood", "any_year"]
    ).select(*income.columns, *MEASURE_LABELS)


def income_price_ratio(
    income: DataFrame,
    prices: DataFrame,
    districts: DataFrame,
    neighborhoods: DataFrame,
    fallback: float | None = 0.0,
) -> DataFrame:
    """Divide the income index by the recorded price per square metre. Higher values mean better affordability.

    ``kpi`` is ``fallback`` where it cannot be computed. Pass None to exclude those rows from dashboard averages.
    """
    named_df = with_place_names(
        join_income_with_prices(income, prices), districts, neighborhoods
    )
    kpi = round_half_up(safe_ratio("rfd", "total_eur_m2", fallback), RATIO_DIGITS)
    return named_df.select(
        "year",
        "district",
        "neighborhood",
        "rfd",
        col("pop").alias("population"),
        *MEASURE_LABELS,
        kpi.alias("kpi"),
    )


def income_by_year(
    income: DataFrame, districts: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute the mean income index per year and place."""
    mean_income = mean_by(
        filter_non_empty_keys(income, *PLACE_IDS), ["year", *PLACE_IDS], "rfd"
    )
    named_df = with_place_names(mean_income, districts, neighborhoods)
    return named_df.select("year", *PLACE_IDS, "district", "neighborhood", "rfd")


def placed_flat_sales(listings: DataFrame) -> DataFrame:
    """Filter to flats for sale with both place IDs, the input to the monthly flat price indicator."""
    return filter_non_empty_keys(listings.filter(is_flat_sale()), *PLACE_IDS)


def monthly_price_figures(
    adverts: DataFrame, districts: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute the mean listing price, row count and non-null price count per month and place."""
    monthly_stats = adverts.groupBy(*year_and_month(), *PLACE_IDS).agg(
        avg("price").alias("price"),
        count("*").alias("row_count"),
        count("price").alias("priced_rows"),
    )
    named_df = with_place_names(monthly_stats, districts, neighborhoods)
    return named_df.select(
        "year",
        "month",
        *PLACE_IDS,
        "district",
        "neighborhood",
        "price",
        "row_count",
        "priced_rows",
    )


def flat_sale_price_by_month(
    listings: DataFrame, districts: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute the mean asking price of flats for sale per snapshot month and place."""
    return monthly_price_figures(
        placed_flat_sales(listings), districts, neighborhoods
    ).drop("row_count", "priced_rows")


def yearly_income_as_text(yearly_income: DataFrame) -> DataFrame:
    """Format the yearly income index as strings for text-only consumers."""
    year = zero_pad(col("year"), 4)
    rfd = format_decimal(col("rfd"), 4)
    return yearly_income.select(
        year.alias("year"), "district", "neighborhood", rfd.alias("rfd")
    )


def monthly_prices_as_text(monthly_prices: DataFrame) -> DataFrame:
    """Format monthly flat prices as strings for text-only consumers and add a unique row key."""
    year = zero_pad(col("year"), 4)
    month = zero_pad(col("month"), 2)
    return monthly_prices.select(
        composite_key(year, month, *PLACE_IDS).alias("row_key"),
        year.alias("year"),
        month.alias("month"),
        "district",
        "neighborhood",
        format_decimal(col("price"), 2).alias("price"),
    )


def sale_price_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Average asking sale prices over all snapshots and property types. Unmatched listings form the null group."""
    return mean_by(listings.filter(is_sale()), ["id_neighborhood"], "price")


def income_by_neighborhood(income: DataFrame) -> DataFrame:
    """Average the income index over all years without population weighting. Unmatched rows form the null group."""
    return mean_by(income, ["id_neighborhood"], "rfd")
