"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneflow.operators.tables import summary_table
from zoneflow.schemas import MEASURE_LABELS, RAW_TABLES

JSON_COLUMNS = {"detailed_type", "parking_space", "suggested_texts"}

# Synthetic town: district D1 contains N1 and N2, and D2 contains N3. N3 appears only in the income lookups.
DEFAULT_LOOKUPS = {
    "rent_lookup_district": [("D1", "Old Town", "old town", "Old Town", ["N1", "N2"])],
    "rent_lookup_neighborhood": [
        ("N1", "El Port", "el port", "Harbour"),
        ("N2", "Gràcia", "gracia", None),
    ],
    "income_lookup_district": [
        ("D1", "Old-Town", "old town", "Old Town", ["N1", "N2"]),
        ("D2", "Hills", "hills", "Hills", ["N3"]),
    ],
    "income_lookup_neighborhood": [
        ("N1", "el Port", "el port", "Harbour"),
        ("N2", "Gràcia", "gracia", "Gràcia"),
        ("N3", "la Torre", "la torre", "Tower"),
    ],
}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return summary_table(spark, rows, StructType.fromDDL(ddl))


def make_listing(code: str, day: str = "2021_01_04", **overrides: object) -> dict:
    """Build a raw listing, by default a flat in El Port ingested on its snapshot date."""
    return {
        "property_code": code,
        "snapshot_folder": f"{day}_portal",
        "landed_at": datetime.strptime(day, "%Y_%m_%d"),
        "operation": "sale",
        "property_type": "flat",
        "price": 100.0,
        "size": 50.0,
        "district": "Old Town",
        "neighborhood": "El Port",
        "latitude": 41.0,
        "longitude": 2.0,
        **overrides,
    }


def make_income_document(
    neighborhood: str, *entries: Sequence, district: str = "Old-Town"
) -> dict:
    """Build a raw income document from (year, income index, optional population) entries."""
    info = [dict(zip(("year", "rfd", "pop"), entry, strict=False)) for entry in entries]
    return {"neigh_name": neighborhood, "district_name": district, "info": info}


def make_price_row(
    year: str | None,
    neighborhood: str | None,
    value: str | None,
    measure: str = "total_eur_m2",
) -> tuple:
    """Build a raw price row for the Old Town district."""
    return (year, "1", "Old-Town", "1", neighborhood, MEASURE_LABELS[measure], value)


def write_rows(
    path: Path, schema: StructType, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write dictionaries or tuples as one Parquet file."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all raw tables to a folder. Omitted lookups use ``DEFAULT_LOOKUPS``; other omitted tables are empty."""
    for name, schema in RAW_TABLES.items():
        write_rows(
            folder / f"{name}.parquet",
            schema,
            {**DEFAULT_LOOKUPS, **tables}.get(name, []),
        )
    return str(folder)


def make_release_lines(
    lines: Iterable[str], file_name: str = "release_1", first_id: int = 1
) -> list[tuple]:
    """Build rows for ``income_lines`` or ``price_lines``."""
    return [
        (line_id, file_name, datetime(2023, 1, 1), line)
        for line_id, line in enumerate(lines, first_id)
    ]


def _sort_key(row: Sequence) -> list:
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [float(f"{value:.7g}") + 0.0 for value in row if isinstance(value, float)],
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB over a folder of raw tables."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def arrow_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, parsing JSON columns so comparisons ignore whitespace and escaping."""
    columns = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        values = column.to_pylist()
        is_json = name in JSON_COLUMNS and pa.types.is_string(column.type)
        columns.append(
            [value and json.loads(value) for value in values] if is_json else values
        )
    return list(zip(*columns, strict=True))


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_full_row_shuffles(df: DataFrame) -> int:
    """Count the shuffles of full listing rows in a DataFrame's physical plan."""
    return len(re.findall(r"\) Exchange\nInput .*thumbnail", get_physical_plan(df)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
