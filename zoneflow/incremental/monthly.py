"""Monthly indicators updated incrementally from new and late-arriving rows, without a full recompute."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, count

from zoneflow.functions.adverts import is_sale
from zoneflow.functions.dates import snapshot_date, year_and_month
from zoneflow.functions.rows import fingerprint
from zoneflow.incremental.listings import DEDUP_KEYS
from zoneflow.models.linear import predict
from zoneflow.operators.tables import (
    ROW_FINGERPRINT,
    summary_table,
    filter_non_empty_keys,
)
from zoneflow.plans.formatting import format_listing_columns
from zoneflow.plans.indicators import monthly_price_figures, placed_flat_sales
from zoneflow.schemas import DATE, DOUBLE, INT, LONG, PLACE_IDS, TEXT, build_schema
from zoneflow.sources import files
from zoneflow.sources.parquet import (
    append_rows,
    rebalance_by,
    read_or_empty,
    read_partitions,
    replace_partitions,
)
from zoneflow.sources.raw import PlaceLookups
from zoneflow.sources.scratch import materialize, working_scope

_MONTH_PARTITION_COLUMNS = ["year", "month"]
_LEDGER_SCHEMA = build_schema(
    property_code=TEXT,
    extract_date=DATE,
    row_print=LONG,
    id_district=TEXT,
    id_neighborhood=TEXT,
    price=DOUBLE,
    year=INT,
    month=INT,
)


def _collect_extract_dates(rows: DataFrame) -> list[date]:
    return rows.agg(collect_set("extract_date")).first()[0]


def _get_month_partitions(dates: Sequence[date]) -> list[str]:
    """Return the sorted, distinct year/month partition paths for the given dates."""
    return sorted({f"year={day.year}/month={day.month}" for day in dates})


@dataclass(frozen=True)
class MonthlyIndicator:
    """Stored aggregates backed by a narrow ledger of deduplicated formatted rows. Both are partitioned by month.

    ``select`` filters the formatted rows to include. ``summarize`` aggregates full months of the ledger and must
    output ``year`` and ``month`` columns. The ledger allows duplicates to be detected no matter how late they arrive,
    without in-memory state.
    """

    spark: SparkSession
    folder: str
    rent: PlaceLookups
    select: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the stored aggregates, optionally limited to the given month partitions."""
        path = files.join_path(self.folder, "figures")
        schema = self.summarize(summary_table(self.spark, [], _LEDGER_SCHEMA)).schema
        if months is None:
            return read_or_empty(self.spark, path, schema)
        return read_partitions(self.spark, path, schema, months)

    def refresh(self, batch_df: DataFrame) -> None:
        """Append new rows from a batch of raw listings to the ledger and recompute the affected months.

        Aggregates are derived only from the ledger, so this is idempotent: a rerun completes an interrupted refresh
        and otherwise leaves the data unchanged.
        """
        with working_scope():
            filtered_df = self.select(format_listing_columns(batch_df, self.rent))
            hashed_df = filtered_df.withColumn(
                ROW_FINGERPRINT, fingerprint(filtered_df.schema)
            ).select("*", *year_and_month())
            entries_df = materialize(hashed_df.select(*_LEDGER_SCHEMA.names), "entries")
            dates = _collect_extract_dates(entries_df)
            affected_partitions = _get_month_partitions(dates)
            existing_df = self._ledger(affected_partitions).filter(
                col("extract_date").isin(dates)
            )
            new_entries_df = entries_df.join(existing_df, DEDUP_KEYS, "left_anti")
            append_rows(
                rebalance_by(new_entries_df, _MONTH_PARTITION_COLUMNS),
                files.join_path(self.folder, "ledger"),
                _MONTH_PARTITION_COLUMNS,
            )
            aggregates_df = self.summarize(self._ledger(affected_partitions))
            replace_partitions(
                rebalance_by(aggregates_df, _MONTH_PARTITION_COLUMNS),
                files.join_path(self.folder, "figures"),
                _MONTH_PARTITION_COLUMNS,
            )

    def _ledger(self, months: Sequence[str]) -> DataFrame:
        return read_partitions(
            self.spark, files.join_path(self.folder, "ledger"), _LEDGER_SCHEMA, months
        )


def monthly_flat_prices(
    folder: str, rent: PlaceLookups, districts: DataFrame, neighborhoods: DataFrame
) -> MonthlyIndicator:
    """Build the indicator for the mean asking price and row counts of flats for sale, by month and place."""
    summarize = partial(
        monthly_price_figures, districts=districts, neighborhoods=neighborhoods
    )
    return MonthlyIndicator(
        districts.sparkSession, folder, rent, placed_flat_sales, summarize
    )


def monthly_income_estimates(
    spark: SparkSession, folder: str, rent: PlaceLookups, model: PipelineModel | None
) -> MonthlyIndicator:
    """Build the indicator that uses a fixed model to predict neighborhood income from the monthly mean sale price."""

    def filter_valid_sales(listings_df: DataFrame) -> DataFrame:
        return filter_non_empty_keys(
            listings_df.filter(is_sale() & col("price").isNotNull()), "id_neighborhood"
        )

    def estimate_income(sales_df: DataFrame) -> DataFrame:
        grouped_sales = sales_df.groupBy(*_MONTH_PARTITION_COLUMNS, "id_neighborhood")
        mean_prices_df = grouped_sales.agg(
            count("*").alias("row_count"), avg("price").alias("price")
        )
        return predict(model, mean_prices_df, "predicted_rfd")

    return MonthlyIndicator(spark, folder, rent, filter_valid_sales, estimate_income)


def refresh_and_report(indicator: MonthlyIndicator, batch_df: DataFrame) -> DataFrame:
    """Refresh the monthly flat prices and return before and after values for groups whose row count increased."""
    join_keys = [*_MONTH_PARTITION_COLUMNS, *PLACE_IDS]
    affected_partitions = _get_month_partitions(
        _collect_extract_dates(batch_df.select(snapshot_date()))
    )

    def read_aggregates(suffix: str) -> DataFrame:
        aggregates_df = indicator.read(affected_partitions).select(
            *join_keys, "row_count", "price"
        )
        return aggregates_df.toDF(*join_keys, f"rows_{suffix}", f"price_{suffix}")

    before_df = materialize(read_aggregates("before"), "earlier_figures")
    indicator.refresh(batch_df)
    comparison_df = (
        read_aggregates("after")
        .join(before_df, join_keys, "left")
        .fillna({"rows_before": 0})
    )
    changed_df = comparison_df.filter(col("rows_after") > col("rows_before"))
    return materialize(
        changed_df.select(
            *join_keys, "rows_before", "rows_after", "price_before", "price_after"
        ),
        "changes",
    )
