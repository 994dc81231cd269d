"""Incremental appends and backfills for the ``listings`` table, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from zoneflow.functions.dates import snapshot_date
from zoneflow.functions.rows import fingerprint
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.parts import PARTITION_COLUMN
from zoneflow.operators.reconcile import Lookup
from zoneflow.operators.tables import ROW_FINGERPRINT, conform
from zoneflow.plans.formatting import (
    with_extract_date,
    format_listings,
    plan_date_partitions,
)
from zoneflow.schemas import LISTINGS, RAW_LISTINGS
from zoneflow.session import with_small_input_partitions
from zoneflow.sources import files
from zoneflow.sources.parquet import (
    COMPRESSION_CODEC,
    append_rows,
    rebalance_by,
    read_or_empty,
    read_partitions,
    read_table,
    replace_partitions,
    replace_table,
)
from zoneflow.sources.raw import PlaceLookups
from zoneflow.sources.scratch import materialize, working_scope
from zoneflow.sources.zone import DATE_PARTITION_COLUMNS

# Formatted rows that match on these keys are treated as exact duplicates.
DEDUP_KEYS = ["extract_date", "property_code", ROW_FINGERPRINT]

_REPAIR_STAGING_DIR = "_staged_repair"
_APPLIED_MARKER = "_APPLIED"


def split_by_landing_time(raw_df: DataFrame, *cutoffs: str) -> list[DataFrame]:
    """Split rows into ``len(cutoffs) + 1`` batches by ``landed_at``. Each cutoff is the inclusive start of a batch."""
    batch_index = sum(
        ((col("landed_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    return [raw_df.filter(batch_index == i) for i in range(len(cutoffs) + 1)]


def append_batch(
    batch_df: DataFrame, rent_lookups: PlaceLookups, table_path: str
) -> None:
    """Format a batch of raw listings and append the rows that are not already in the table.

    Only the batch's date partitions are listed and read, and no existing file is rewritten. The batch is deduplicated
    against the stored data, so a retry after an interruption appends exactly the rows that are still missing.
    """
    _prepare_update(batch_df.sparkSession, table_path)
    _append_new_rows(
        batch_df,
        rent_lookups,
        read_partitions(
            batch_df.sparkSession, table_path, LISTINGS, _get_batch_partitions(batch_df)
        ),
        table_path,
    )


def append_and_report(
    batch_df: DataFrame, rent_lookups: PlaceLookups, table_path: str
) -> DataFrame:
    """Append a batch and return ``rows_added`` and ``rows_after`` for each extract date with new rows."""
    spark = batch_df.sparkSession
    affected_partitions = _get_batch_partitions(batch_df)
    _prepare_update(spark, table_path)
    # Spark lists files when the DataFrame is created, so before_df keeps returning the pre-append rows.
    before_df = read_partitions(spark, table_path, LISTINGS, affected_partitions)
    _append_new_rows(batch_df, rent_lookups, before_df, table_path)
    after_df = read_partitions(spark, table_path, LISTINGS, affected_partitions)
    changes_df = before_df.withColumn("change", lit(-1)).unionByName(
        after_df.withColumn("change", lit(1))
    )
    counts_df = changes_df.groupBy("extract_date").agg(
        F.sum("change").alias("rows_added"),
        count_if(col("change") > 0).alias("rows_after"),
    )
    return materialize(counts_df.filter(col("rows_added") > 0), "load_report")


def _get_batch_partitions(batch_df: DataFrame) -> list[str]:
    """Return the ``extract_date`` partition names for a batch of raw listings."""
    (dates,) = batch_df.agg(collect_set(snapshot_date().cast("string"))).first()
    return [f"extract_date={day}" for day in dates]


def _append_new_rows(
    batch_df: DataFrame,
    rent_lookups: PlaceLookups,
    existing_df: DataFrame,
    table_path: str,
) -> None:
    """Append rows missing from ``existing_df``. A row with a null neighborhood id also matches its backfilled copy.

    The batch is shuffled once, into its output partitions. Only the existing rows' keys are co-partitioned with it.
    """
    row_hash = fingerprint(
        field for field in LISTINGS if field.name != "id_neighborhood"
    )
    # Column types must match for a row and its stored copy to be assigned to the same partition.
    batch_df = conform(batch_df, RAW_LISTINGS)
    partition_plan = plan_date_partitions(with_extract_date(batch_df), existing_df)
    join_keys = [PARTITION_COLUMN, *DEDUP_KEYS]
    with working_scope():
        incoming_df = format_listings(
            batch_df, rent_lookups, partition_plan
        ).withColumn(ROW_FINGERPRINT, row_hash)
        labeled_df = partition_plan.label(
            existing_df.withColumn(ROW_FINGERPRINT, row_hash)
        )
        existing_keys_df = partition_plan.gather(
            labeled_df.select(*join_keys, col("id_neighborhood").alias("known_id"))
        )
        id_matches = incoming_df.id_neighborhood.isNull() | (
            incoming_df.id_neighborhood == existing_keys_df.known_id
        )
        join_condition = [
            *[incoming_df[name] == existing_keys_df[name] for name in join_keys],
            id_matches,
        ]
        new_rows_df = incoming_df.join(
            existing_keys_df.hint("shuffle_hash"), join_condition, "left_anti"
        )
        append_rows(
            new_rows_df.drop(PARTITION_COLUMN, ROW_FINGERPRINT),
            table_path,
            DATE_PARTITION_COLUMNS,
            COMPRESSION_CODEC,
        )


def backfill_neighborhood_ids(
    spark: SparkSession, table_path: str, other_lookup: Lookup
) -> DataFrame:
    """Backfill null neighborhood ids where the neighborhood name has exactly one match in ``other_lookup``.

    Returns the number of repaired rows per listing, date and neighborhood. Only affected date partitions are
    rewritten. Their new contents are fully staged first, so the next run can complete an interrupted rewrite.
    """
    alias_counts_df = other_lookup.aliases.groupBy("spelling").agg(
        F.min("place_id"), count("*").alias("places")
    )
    unambiguous_df = (
        alias_counts_df.filter(col("places") == 1)
        .drop("places")
        .toDF("neighborhood", "id_neighborhood")
    )
    _prepare_update(spark, table_path)
    existing_df = read_or_empty(spark, table_path, LISTINGS)
    is_missing_id = col("id_neighborhood").isNull()
    backfilled_df = join_lookup(
        existing_df.filter(is_missing_id).drop("id_neighborhood"),
        unambiguous_df,
        ["neighborhood"],
        "left",
    )

    grouped_repairs = backfilled_df.filter(~is_missing_id).groupBy(
        "property_code", "extract_date", "neighborhood", "id_neighborhood"
    )
    repairs_df = materialize(
        grouped_repairs.agg(count("*").alias("row_count")), "repairs"
    )
    if affected_dates := repairs_df.agg(collect_set("extract_date")).first()[0]:
        updated_df = existing_df.filter(~is_missing_id).unionByName(
            rebalance_by(backfilled_df, DATE_PARTITION_COLUMNS)
        )
        replace_table(
            updated_df.filter(col("extract_date").isin(affected_dates)),
            _staging_path(table_path),
            codec=COMPRESSION_CODEC,
        )
        _apply_staged_repair(spark, table_path)
    return repairs_df


def _prepare_update(spark: SparkSession, table_path: str) -> None:
    """Validate that the table is partitioned by extract date, and complete any interrupted repair."""
    if files.exists(spark, table_path):
        if not all(
            name.startswith("extract_date=")
            for name in files.list_names(spark, table_path)
        ):
            raise ValueError(
                f"{table_path} is not stored by extract date; write its zone with listings_by_date"
            )
        _apply_staged_repair(spark, table_path)


def _staging_path(table_path: str) -> str:
    # Readers ignore underscore-prefixed directories, and rebuilding the table also deletes the staged rows.
    return files.join_path(table_path, _REPAIR_STAGING_DIR, "rows")


def _apply_staged_repair(spark: SparkSession, table_path: str) -> None:
    staging_dir = _staging_path(table_path)
    marker_path = files.join_path(staging_dir, _APPLIED_MARKER)
    if files.is_committed(spark, staging_dir) and not files.exists(spark, marker_path):
        replace_partitions(
            read_table(with_small_input_partitions(spark), staging_dir, LISTINGS),
            table_path,
            DATE_PARTITION_COLUMNS,
            COMPRESSION_CODEC,
        )
        files.write_marker(spark, marker_path)
