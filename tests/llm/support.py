"""Small corpora and assertion helpers for the tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_rows, assert_same_rows, create_df
from zoneflow import sqltext

VOCABULARY = [
    start + vowel + end
    for start in "bdfgklmnprst"
    for vowel in "aeiou"
    for end in ("", "n", "ra", "sto")
]


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


# Null, blank, duplicate and very long texts, all kinds of whitespace, and Unicode casing and normalization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    *["the same row twice, with more than ten words in it and a\nsecond line"] * 2,
    "no break em\x1cfile\x85next\x00null ΟΔΟΣ İstanbul ǅ Straße é 🏠 #*$%&|<>",
    random_text(0, 60_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and a dotted ``a.b`` column, each set to its own name, plus a null map column."""
    extra_columns = {name: lit(name) for name in (*names, "a.b")}
    return df.withColumns({**extra_columns, "tags": lit(None).cast("map<string, int>")})


def assert_columns_preserved(result: DataFrame, *names: str) -> None:
    """Assert that the named columns from :func:`with_conflicting_columns` are unchanged and column names are unique."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(row[name] == name for row in rows for name in (*names, "a.b"))


def assert_matches_statement(
    result: DataFrame, query_name: str, tables_dir: str
) -> None:
    """Assert that a result has the same columns, types and rows as the library's named SQL query run in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sqltext.build_sql_query(query_name)).to_arrow_table()
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))
