"""Data quality checks for recorded sale prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, isnull, struct

from zoneflow.concurrency import run_concurrently
from zoneflow.functions.dates import parse_year
from zoneflow.functions.numbers import parse_number
from zoneflow.operators.reconcile import Level, Lookup
from zoneflow.operators.tables import sentinel_to_null
from zoneflow.schemas import MISSING_MARKER
from zoneflow.sources.parquet import replace_and_read

TYPED_COLUMNS = ("year", "nom_districte", "nom_barri", "preu_mitja_habitatge", "amount")


def clean_measures(
    price_measures: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write complete rows with a parsed year and amount, and quarantine the rest unchanged. Return both tables."""
    with_original_df = price_measures.withColumn("original", struct("*"))
    typed_df = sentinel_to_null(with_original_df, MISSING_MARKER).withColumns(
        {"year": parse_year(col("any_year")), "amount": parse_number(col("valor"))}
    )
    is_incomplete = greatest(*map(isnull, TYPED_COLUMNS))
    clean_df, quarantine_df = run_concurrently(
        price_measures.sparkSession,
        [
            partial(
                replace_and_read,
                typed_df.filter(~is_incomplete).select(*TYPED_COLUMNS),
                clean_path,
            ),
            partial(
                replace_and_read,
                typed_df.filter(is_incomplete).select("original.*"),
                quarantine_path,
            ),
        ],
    )
    return clean_df, quarantine_df


def find_label_conflicts(
    price_measures: DataFrame, neighborhood_lookup: Lookup
) -> DataFrame:
    """Find conflicting values per year, neighborhood and measure. The price table silently keeps the maximum."""
    amounts = price_measures.select(
        "any_year",
        "nom_barri",
        "preu_mitja_habitatge",
        parse_number(col("valor")).alias("amount"),
    )
    amount_counts = amounts.groupBy(*amounts.columns).count().dropna()
    matched_df = Level("nom_barri", neighborhood_lookup, "id_neighborhood").attach_ids(
        amount_counts, "inner"
    )
    measure_stats = matched_df.groupBy(
        "any_year", "id_neighborhood", "preu_mitja_habitatge"
    ).agg(
        F.sum("count").alias("row_count"),
        count_distinct("amount").alias("value_count"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )
    return measure_stats.filter(col("value_count") > 1)
