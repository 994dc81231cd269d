"""Entry points that run the market reports against a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.market import income, price_index, prices, spread, supply
from zoneflow.matching.homes import same_home_clusters
from zoneflow.plans.views import Views
from zoneflow.sources.parquet import replace_and_read
from zoneflow.sources.raw import RawTables
from zoneflow.sources.scratch import materialize, resolve_side_output_path


def price_per_m2_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up yearly asking prices per square metre by neighborhood, by district and overall."""
    return prices.price_per_m2_rollup(Views.of_tables(spark, tables_dir).listings())


def flat_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each place's monthly flat price with earlier months."""
    return prices.flat_price_trend(
        Views.of_tables(spark, tables_dir).monthly_flat_prices
    )


def top_neighborhoods_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most expensive neighborhoods for flats per district and year."""
    return prices.most_expensive_neighborhoods(
        Views.of_tables(spark, tables_dir).listings()
    )


def asking_vs_recorded_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare asking prices with recorded sale prices per neighborhood and year."""
    views = Views.of_tables(spark, tables_dir)
    return prices.asking_vs_recorded(views.listings(), views.prices)


def amenity_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare flat prices with and without a lift, an exterior view or parking, per district."""
    views = Views.of_tables(spark, tables_dir)
    return prices.amenity_comparison(
        views.listings("has_lift", "exterior", "parking_space")
    )


def sale_price_per_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each neighborhood's mean asking sale price, deduplicating adverts for the same home."""
    views = Views.of_tables(spark, tables_dir)
    return prices.sale_price_per_home(
        views.current_adverts(), same_home_clusters(views.raw.read("listings"))
    )


def price_grid_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a smoothed grid of asking prices per square metre, independent of place names."""
    return prices.price_grid(Views.of_tables(spark, tables_dir).current_adverts())


def mix_adjusted_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a monthly asking price index that controls for neighborhood mix."""
    return price_index.mix_adjusted_index(Views.of_tables(spark, tables_dir).listings())


def rental_yield_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each neighborhood's gross rental yield from median rents and median sale prices."""
    return spread.rental_yield(Views.of_tables(spark, tables_dir).current_adverts())


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sale adverts whose price per square metre is an outlier within their neighborhood."""
    return spread.price_outliers(Views.of_tables(spark, tables_dir).current_adverts())


def new_vs_used_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the price premium of new homes over used ones per district and year."""
    return spread.new_home_premium(Views.of_tables(spark, tables_dir).prices)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of asking prices per year, by district and overall."""
    return spread.price_percentiles(Views.of_tables(spark, tables_dir).listings())


def district_income_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each district's yearly population-weighted income index."""
    return income.weighted_district_income(Views.of_tables(spark, tables_dir).income)


def income_inequality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly income inequality across neighborhoods and its between- and within-district components."""
    return income.inequality_by_year(Views.of_tables(spark, tables_dir).income)


def affordability_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each neighborhood's recorded price growth relative to its income index."""
    views = Views.of_tables(spark, tables_dir)
    return income.affordability_change(views.income, views.prices)


def fill_income_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each neighborhood's yearly income series with missing years interpolated."""
    return income.fill_gaps(Views.of_tables(spark, tables_dir).income)


def income_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each neighborhood's income trend and forecast the next year."""
    return income.forecast_trend(Views.of_tables(spark, tables_dir).income)


def listings_with_latest_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each advert row to its neighborhood's latest income value as of the advert's year."""
    views = Views.of_tables(spark, tables_dir)
    adverts = views.listings().select(
        "property_code", "extract_date", "id_neighborhood", "price"
    )
    return income.with_latest_income(materialize(adverts, "adverts"), views.income)


def approx_distinct_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per province and month, then estimate distinct adverts per period from them."""
    sketches = supply.monthly_advert_sketches(
        RawTables(spark, tables_dir).read("listings")
    )
    return supply.estimate_distinct_adverts(
        replace_and_read(sketches, resolve_side_output_path(spark, "advert_sketches"))
    )


def time_on_market_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate time on market per district, treating adverts that are still active as right-censored."""
    return supply.time_on_market(
        materialize(Views.of_tables(spark, tables_dir).current_adverts(), "adverts")
    )


def stratified_listing_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a random sample of up to twenty adverts per neighborhood, with sampling weights."""
    return supply.stratified_sample(
        Views.of_tables(spark, tables_dir).current_adverts()
    )
