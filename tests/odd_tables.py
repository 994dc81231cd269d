"""Dirty and empty variants of the sample tables. All data quality issues are injected for testing."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import write_tables
from zoneflow.schemas import LOOKUPS, RAW_TABLES

NON_NULLABLE_COLUMNS = {"property_code", "snapshot_folder", "landed_at", "record_id"}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "007",
    '"',
    'a,"b"\\',
    "two\nlines\r\n",
    "é 🏠",
    "\u00a0",
]


def _corrupt_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    """Inject a few nulls and edge-case strings into nullable columns, and duplicate 10% of the rows."""
    for row in rows:
        for column in sorted(row.keys() - NON_NULLABLE_COLUMNS):
            random_value = rng.random()
            if random_value < 0.02:
                row[column] = None
            elif random_value < 0.03 and isinstance(row[column], str):
                row[column] = rng.choice(EDGE_CASE_TEXTS)
    return rows + rng.sample(rows, len(rows) // 10)


def _corrupt_lookup(lookup: list[dict], columns: list[str]) -> None:
    """Give two entries the same name and, for districts, add neighborhoods with two parents or no lookup row."""
    _, source_name_col, normalized_col, reconciled_col, *child_cols = columns
    lookup[1][reconciled_col] = lookup[0][source_name_col]
    lookup[2][normalized_col], lookup[2][reconciled_col] = None, ""
    for column in child_cols:
        lookup[0][column] = [
            *(lookup[0][column] or []),
            *(lookup[1][column] or []),
            None,
            "N-unknown",
        ]
        lookup[3][column] = None


def write_dirty_tables(source_dir: str, folder: Path) -> str:
    """Copy the tables in ``source_dir``, injecting nulls, duplicates, ambiguous lookups and hot keys."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in RAW_TABLES
    }
    listings = tables["listings"]
    for row in rng.sample(listings, len(listings) // 3):
        row.update(latitude=38.0, longitude=-58.0)
    for row in rng.sample(listings, len(listings) // 10):
        row.update(property_code=listings[0]["property_code"])
    for name in ("listings", "income_series", "price_measures"):
        tables[name] = _corrupt_rows(tables[name], rng)
    tables["listings"] += [listings[1]] * (len(listings) // 2)
    for name, schema in LOOKUPS.items():
        _corrupt_lookup(tables[name], schema.names)
    return write_tables(folder, **tables)


def write_empty_tables(folder: Path) -> str:
    """Write an empty version of every raw table."""
    return write_tables(folder, **dict.fromkeys(RAW_TABLES, ()))
