"""Price aggregates by place, period and property characteristics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get_json_object,
    grouping,
    inline,
    lit,
    rank,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from zoneflow.functions.adverts import (
    PLACEHOLDER_PRICE,
    has_price_and_size,
    is_flat_sale,
    is_sale,
    price_per_m2,
)
from zoneflow.functions.dates import month_index, parse_year
from zoneflow.functions.geo import has_valid_coordinates
from zoneflow.operators.joins import join_aggregated
from zoneflow.operators.tables import top_per_group, filter_non_empty_keys
from zoneflow.plans.indicators import placed_flat_sales
from zoneflow.schemas import PLACE_IDS

GRID_CELLS_PER_DEGREE = 100


def _sales_with_size_and_year(listings: DataFrame) -> DataFrame:
    return listings.filter(is_sale() & has_price_and_size()).withColumn(
        "year", year("extract_date")
    )


def _pooled_price_per_m2() -> Column:
    """Return total price divided by total size, which down-weights very small homes with extreme unit prices."""
    return F.sum("price") / F.sum("size")


def price_per_m2_rollup(listings: DataFrame) -> DataFrame:
    """Roll up yearly asking sale prices by neighborhood, by district and overall. Unmatched ids form their own groups.

    Rows are pre-aggregated to one per advert, year and place. Only an advert's first row in a district or year counts
    toward that level, so all three levels are simple sums and no task holds a set of distinct adverts per group.
    """
    keys = ["year", *PLACE_IDS]
    adverts = (
        _sales_with_size_and_year(listings)
        .groupBy("property_code", *keys)
        .agg(
            count("*").alias("rows"),
            F.sum("price").alias("price"),
            F.sum("size").alias("size"),
        )
    )
    window = Window.partitionBy("property_code", "year").orderBy("id_district")
    row_number = when(col("property_code").isNotNull(), F.row_number().over(window))
    adverts = adverts.withColumns(
        {
            "opens_year": row_number == 1,
            "opens_district": row_number == rank().over(window),
        }
    )
    level = (
        when(grouping("id_district") == 1, "all")
        .when(grouping("id_neighborhood") == 1, "district")
        .otherwise("neighborhood")
    )
    advert_count = (
        when(level == "all", count_if("opens_year"))
        .when(level == "district", count_if("opens_district"))
        .otherwise(count("property_code"))
    )
    totals = adverts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("rollup_level"),
        F.sum("rows").alias("row_count"),
        advert_count.alias("adverts"),
        (F.sum("price") / F.sum("rows")).alias("mean_price"),
        _pooled_price_per_m2().alias("eur_m2"),
    )
    return totals.select(
        "year",
        "rollup_level",
        *PLACE_IDS,
        "row_count",
        "adverts",
        "mean_price",
        "eur_m2",
    )


def flat_price_trend(monthly_prices: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year flat price ratios and a three-month moving average.

    The window uses range frames over calendar months, so an older month is never substituted for a missing one.
    """
    month_window = Window.partitionBy(*PLACE_IDS).orderBy("month_no")

    def mean_price(start_offset: int, end_offset: int) -> Column:
        return avg("price").over(month_window.rangeBetween(start_offset, end_offset))

    return monthly_prices.withColumn("month_no", month_index()).select(
        "year",
        "month",
        *PLACE_IDS,
        "price",
        try_divide("price", mean_price(-1, -1)).alias("month_ratio"),
        try_divide("price", mean_price(-12, -12)).alias("year_ratio"),
        mean_price(-2, 0).alias("moving_price"),
    )


def most_expensive_neighborhoods(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top neighborhoods by mean flat price per district and year, with their ratio to the district mean."""
    flats = placed_flat_sales(listings).filter(col("price") > 0)
    totals = flats.groupBy(year("extract_date").alias("year"), *PLACE_IDS).agg(
        F.sum("price").alias("price_sum"), count("*").alias("row_count")
    )
    keys = ["year", "id_district"]
    districts = totals.groupBy(*keys).agg(
        (F.sum("price_sum") / F.sum("row_count")).alias("district_price")
    )
    mean_prices = totals.withColumn("price", col("price_sum") / col("row_count"))
    ranked = top_per_group(
        mean_prices, keys, [desc("price"), "id_neighborhood"], top_n, "price_rank"
    )
    ratio = (col("price") / col("district_price")).alias("district_ratio")
    return ranked.join(districts, keys).select(
        *keys, "price_rank", "id_neighborhood", "price", "row_count", ratio
    )


def asking_vs_recorded(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare asking and recorded prices per square metre for every neighborhood and year that has either."""
    keys = ["year", "id_neighborhood"]
    asking = (
        filter_non_empty_keys(_sales_with_size_and_year(listings), "id_neighborhood")
        .groupBy(*keys)
        .agg(
            count("*").alias("asking_rows"),
            _pooled_price_per_m2().alias("asking_eur_m2"),
        )
    )
    prices_with_year = prices.filter(col("total_eur_m2") > 0).withColumn(
        "year", parse_year(col("any_year"))
    )
    recorded = (
        prices_with_year.dropna(subset=keys)
        .groupBy(*keys)
        .agg(avg("total_eur_m2").alias("recorded_eur_m2"))
    )
    joined = join_aggregated([asking, recorded], keys, "full").fillna(
        {"asking_rows": 0}
    )
    return joined.withColumn(
        "asking_ratio", try_divide("asking_eur_m2", "recorded_eur_m2")
    )


def sale_price_per_home(current_adverts: DataFrame, homes: DataFrame) -> DataFrame:
    """Compute each neighborhood's mean asking sale price after deduplicating to the latest price per home.

    A mean over snapshot rows is biased toward homes that stay unsold for long or are listed by several agencies.
    ``homes`` maps every ``property_code`` to its ``home_id``.
    """
    sales = filter_non_empty_keys(
        current_adverts.filter(is_sale() & (col("price") > PLACEHOLDER_PRICE)),
        "id_neighborhood",
    )
    home_prices = (
        sales.join(homes, "property_code")
        .groupBy("id_neighborhood", "home_id")
        .agg(
            count("*").alias("adverts"),
            F.max(struct("last_seen", "price"))["price"].alias("price"),
        )
    )
    return home_prices.groupBy("id_neighborhood").agg(
        count("*").alias("homes"),
        F.sum("adverts").alias("adverts"),
        avg("price").alias("price"),
    )


def amenity_comparison(listings: DataFrame) -> DataFrame:
    """Compare flat prices per square metre with and without a lift, an exterior view and parking, per district."""
    flags = {
        "lift": col("has_lift"),
        "exterior": col("exterior"),
        "parking": get_json_object("parking_space", "$.has_parking").cast("boolean"),
    }

    def aggregate_amenity(amenity: str) -> Column:
        flag = col(amenity)
        return struct(
            lit(amenity).alias("amenity"),
            count_if(flag).alias("rows_with"),
            count_if(~flag).alias("rows_without"),
            count_if(flag.isNull()).alias("rows_unknown"),
            avg(when(flag, price_per_m2())).alias("eur_m2_with"),
            avg(when(~flag, price_per_m2())).alias("eur_m2_without"),
        )

    flats = filter_non_empty_keys(
        listings.filter(is_flat_sale() & has_price_and_size()), "id_district"
    ).withColumns(flags)
    districts = flats.groupBy("id_district").agg(
        array(*map(aggregate_amenity, flags)).alias("amenities")
    )
    amenities = districts.select("id_district", inline("amenities"))
    return amenities.withColumn(
        "price_ratio", try_divide("eur_m2_with", "eur_m2_without")
    )


def price_grid(current_adverts: DataFrame) -> DataFrame:
    """Compute asking prices per square metre on a 0.01-degree grid, per cell and smoothed over adjacent cells.

    Each cell's totals are exploded to the 3x3 block around it after aggregation, so smoothing adds no per-advert cost.
    """
    sales = current_adverts.filter(
        is_sale() & has_price_and_size() & has_valid_coordinates()
    )
    cell_y, cell_x = (
        floor(col(axis) * GRID_CELLS_PER_DEGREE).cast("int")
        for axis in ("latitude", "longitude")
    )
    cells = sales.groupBy(cell_y.alias("y"), cell_x.alias("x")).agg(
        count("*").alias("adverts"),
        F.sum("price").alias("price"),
        F.sum("size").alias("size"),
    )
    for axis in ("y", "x"):
        cells = cells.withColumn(
            f"cell_{axis}", explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    is_center = (col("cell_y") == col("y")) & (col("cell_x") == col("x"))
    areas = cells.groupBy("cell_y", "cell_x").agg(
        F.max(when(is_center, col("adverts"))).alias("adverts"),
        F.max(when(is_center, price_per_m2())).alias("eur_m2"),
        F.sum("adverts").alias("area_adverts"),
        _pooled_price_per_m2().alias("area_eur_m2"),
    )
    return areas.dropna(subset=["adverts"])
