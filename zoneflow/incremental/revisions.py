"""Merge the statistics office's later releases into the yearly income and recorded price tables.

Each stored revision tracks its source release and line, and is only overwritten by a later one. Merges are therefore
idempotent and independent of the order in which releases arrive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when
from pyspark.sql.types import StructType

from zoneflow.concurrency import run_concurrently
from zoneflow.functions.numbers import parse_number
from zoneflow.operators.reconcile import Level, Lookup
from zoneflow.operators.tables import conform
from zoneflow.schemas import DOUBLE, INT, LONG, MISSING_MARKER, TEXT, build_schema
from zoneflow.sources import lines
from zoneflow.sources.keyed import KeyedTable
from zoneflow.sources.parquet import replace_table
from zoneflow.sources.scratch import materialize

_INCOME_KEYS = ["id_neighborhood", "year"]
_PRICE_KEYS = ["any_year", "id_neighborhood", "preu_mitja_habitatge"]

_INCOME_SCHEMA = build_schema(
    id_neighborhood=TEXT,
    year=LONG,
    base=build_schema(rfd=DOUBLE, pop=LONG),
    revision=build_schema(
        file_name=TEXT, line_id=LONG, entry_no=INT, rfd=DOUBLE, pop=LONG
    ),
)
# A revision with a null amount is a tombstone. It is retained so an older release cannot restore the deleted value.
_PRICES_SCHEMA = build_schema(
    **dict.fromkeys(_PRICE_KEYS, TEXT),
    base=DOUBLE,
    revision=build_schema(file_name=TEXT, line_id=LONG, amount=DOUBLE),
)


def _upsert_greatest(table: KeyedTable, rows: DataFrame, part: str) -> None:
    """Upsert the ``base`` or ``revision`` column, keeping the maximum per key. Structs compare in field order."""

    def keep_greater(existing: Column, incoming: Column) -> Column:
        return existing.withField(part, greatest(existing[part], incoming[part]))

    data_type = table.schema[part].dataType
    candidate = (
        struct(*data_type.names) if isinstance(data_type, StructType) else col(part)
    )
    deduplicated_df = (
        rows.dropna(subset=table.keys)
        .groupBy(*table.keys)
        .agg(F.max(candidate).alias(part))
    )
    table.merge(conform(deduplicated_df, table.schema), keep_greater)


def _resolve_neighborhood_ids(
    parsed_df: DataFrame, name_column: str, neighborhood_lookup: Lookup
) -> DataFrame:
    return materialize(
        Level(name_column, neighborhood_lookup, "id_neighborhood").attach_ids(
            parsed_df
        ),
        "release",
    )


def _apply_release(
    table: KeyedTable,
    revisions_df: DataFrame,
    resolved_df: DataFrame,
    quarantine_path: str,
) -> None:
    reason = (
        when(col("is_valid"), "unmatched_name")
        .otherwise("invalid_line")
        .alias("reason")
    )
    rejected_df = resolved_df.filter(col("id_neighborhood").isNull()).select(
        *lines.LINE_COLUMNS, reason
    )
    writes = [
        partial(replace_table, rejected_df, quarantine_path),
        partial(_upsert_greatest, table, revisions_df, "revision"),
    ]
    run_concurrently(table.spark, writes)


class RevisedIncome:
    """Income table keyed by neighborhood and year, stored under ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = KeyedTable(spark, table_dir, _INCOME_SCHEMA, _INCOME_KEYS)

    def load_base(self, income_df: DataFrame) -> None:
        """Load the formatted income, deduplicating each key by highest income index, then highest population."""
        _upsert_greatest(self._table, income_df.dropna(subset=["rfd"]), "base")

    def apply(
        self, lines_df: DataFrame, neighborhood_lookup: Lookup, quarantine_path: str
    ) -> None:
        """Merge raw JSON lines and overwrite the quarantine table with invalid or unmatched lines."""
        resolved_df = _resolve_neighborhood_ids(
            lines.parse_income_documents(lines_df), "neigh_name", neighborhood_lookup
        )
        _apply_release(
            self._table,
            lines.explode_income_entries(resolved_df).dropna(subset=["rfd"]),
            resolved_df,
            quarantine_path,
        )

    def read(self) -> DataFrame:
        """Return current values with their merge action (``kept``, ``updated``, ``inserted``) and revision line id."""
        base, revision = col("base"), col("revision")
        is_unrevised = revision.isNull()
        value_columns = [
            when(is_unrevised, base[name]).otherwise(revision[name]).alias(name)
            for name in ("rfd", "pop")
        ]
        action = (
            when(is_unrevised, "kept")
            .when(base.isNull(), "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            *_INCOME_KEYS,
            *value_columns,
            action.alias("merge_action"),
            "revision.line_id",
        )


class RevisedPrices:
    """Recorded price table keyed by year, neighborhood and measure label, stored under ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = KeyedTable(spark, table_dir, _PRICES_SCHEMA, _PRICE_KEYS)

    def load_base(self, prices_df: DataFrame, neighborhood_lookup: Lookup) -> None:
        """Load the raw price rows, deduplicating each key by highest amount."""
        grouped = prices_df.groupBy("any_year", "nom_barri", "preu_mitja_habitatge")
        amounts_df = grouped.agg(
            F.max(parse_number(col("valor"))).alias("base")
        ).dropna()
        matched_df = Level(
            "nom_barri", neighborhood_lookup, "id_neighborhood"
        ).attach_ids(amounts_df, "inner")
        _upsert_greatest(self._table, matched_df, "base")

    def apply(
        self, lines_df: DataFrame, neighborhood_lookup: Lookup, quarantine_path: str
    ) -> None:
        """Merge raw CSV lines: a number is an upsert, ``NA`` is a soft delete, and any other value is ignored.

        The quarantine table is overwritten with invalid or unmatched lines.
        """
        resolved_df = _resolve_neighborhood_ids(
            lines.parse_price_rows(lines_df), "nom_barri", neighborhood_lookup
        )
        amounts_df = resolved_df.withColumn("amount", parse_number(col("valor")))
        revisions_df = amounts_df.filter(
            col("amount").isNotNull() | (col("valor") == MISSING_MARKER)
        )
        _apply_release(self._table, revisions_df, resolved_df, quarantine_path)

    def read(self) -> DataFrame:
        """Return current amounts with their base amount and revision line id."""
        amount = when(col("revision").isNull(), col("base")).otherwise(
            col("revision.amount")
        )
        current_df = self._table.read().select(
            *_PRICE_KEYS,
            amount.alias("amount"),
            col("base").alias("base_amount"),
            "revision.line_id",
        )
        return current_df.dropna(subset=["amount"])
