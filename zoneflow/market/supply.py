"""Housing supply: distinct advert counts, time on market and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    product,
    when,
    xxhash64,
)

from zoneflow.functions.dates import snapshot_date, year_and_month
from zoneflow.functions.rows import deterministic_rand
from zoneflow.operators.tables import top_per_group, filter_non_empty_keys

# 2**15 registers give a standard error of 0.6% in at most 32 KiB per sketch.
SKETCH_REGISTER_BITS = 15

# 0.5 plus a tolerance for floating-point error in the cumulative product.
_MEDIAN_SURVIVAL_THRESHOLD = 0.5 + 1e-9


def monthly_advert_sketches(raw_listings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the adverts per province and month."""
    # Hash the property code first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("property_code"), SKETCH_REGISTER_BITS)
    by_month = raw_listings.groupBy("province", *year_and_month(snapshot_date()))
    return by_month.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_distinct_adverts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct adverts per province by month, by year and overall, using only the monthly sketches."""
    keys = ["province", "year", "month"]
    period = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    periods = monthly_sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        period.alias("period"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("adverts"),
    )
    return periods.select("province", "period", "year", "month", "row_count", "adverts")


def stratified_sample(
    current_adverts: DataFrame, per_neighborhood: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic simple random sample from each neighborhood. The weights sum to the total advert count."""
    adverts = current_adverts.select("id_neighborhood", "property_code", "price")
    order_by = [deterministic_rand(seed, "property_code"), "property_code"]
    sampled = top_per_group(
        adverts, ["id_neighborhood"], order_by, per_neighborhood, "draw_no"
    )
    stratum_sizes = adverts.groupBy(col("id_neighborhood").alias("stratum")).agg(
        count("*").alias("group_size")
    )
    weight = col("group_size") / least("group_size", lit(per_neighborhood))
    return sampled.join(
        stratum_sizes, col("id_neighborhood").eqNullSafe(col("stratum"))
    ).select(
        "id_neighborhood",
        "draw_no",
        "property_code",
        "price",
        "group_size",
        weight.alias("sample_weight"),
    )


def time_on_market(current_adverts: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Estimate median days on market and the share still active after ``horizon_days``, per district and operation.

    Adverts in the latest snapshot have not ended yet and would bias a plain median downward, so the Kaplan-Meier
    estimator treats them as right-censored. The median is null until estimated survival falls to 0.5.
    ``current_adverts`` is read twice.
    """
    keys = ["id_district", "operation"]
    (latest_snapshot_date,) = current_adverts.agg(F.max("last_seen")).first()
    adverts = filter_non_empty_keys(current_adverts, "id_district").filter(
        col("operation").isin("sale", "rent")
    )
    durations = adverts.groupBy(
        *keys, datediff("last_seen", "first_seen").alias("days")
    ).agg(
        count("*").alias("adverts"),
        count_if(col("last_seen") < latest_snapshot_date).alias("ended"),
    )
    window = Window.partitionBy(*keys)
    at_risk = durations.withColumn(
        "at_risk", F.sum("adverts").over(window.orderBy(desc("days")))
    )
    survival_expr = product(1 - col("ended") / col("at_risk")).over(
        window.orderBy("days")
    )
    days, survival = col("days"), col("still_up")
    return (
        at_risk.withColumn("still_up", survival_expr)
        .groupBy(*keys)
        .agg(
            F.sum("adverts").alias("adverts"),
            F.sum("ended").alias("ended_adverts"),
            F.min(when(survival <= _MEDIAN_SURVIVAL_THRESHOLD, days)).alias(
                "median_days"
            ),
            F.min(when(days < horizon_days, survival).otherwise(1.0)).alias(
                "share_still_up"
            ),
        )
    )
