"""Edge-case tests for column expressions."""

from __future__ import annotations

import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit

from tests.support import create_df
from zoneflow.functions import dates, geo, numbers, rows


def apply(spark, data_type, expression, values):
    """Evaluate the expression and return a dict mapping each input value to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression(col("value"))).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {
        " 12 ": 12.0,
        "-0.5": -0.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "0": 0.0,
    }
    rejected = [
        "NA",
        "",
        " ",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1 2",
        ".",
        "٣",
        None,
    ]
    expected |= dict.fromkeys(rejected)
    assert apply(spark, "string", numbers.parse_number, expected) == expected


def test_parse_year_requires_exactly_four_ascii_digits(spark):
    expected = {
        "2019": 2019,
        "0001": 1,
        "2019*": None,
        " 2019": None,
        "2019\n": None,
        "219": None,
        "٢٠١٩": None,
    }
    assert apply(spark, "string", dates.parse_year, expected) == expected


def test_snapshot_date_parses_only_folder_name_prefix(spark):
    expected = {
        "2021_03_30_rerun_2022_01_01": date(2021, 3, 30),
        "2020_02_29": date(2020, 2, 29),
    }
    assert apply(spark, "string", dates.snapshot_date, expected) == expected


@pytest.mark.parametrize("fallback", [0.0, None])
def test_safe_ratio_returns_fallback_for_zero_or_null_denominator(spark, fallback):
    expected = {4000.0: 0.025, 0.0: fallback, None: fallback}
    assert (
        apply(
            spark,
            "double",
            lambda price: numbers.safe_ratio(lit(100.0), price, fallback),
            expected,
        )
        == expected
    )


def test_round_half_up_rounds_ties_up_and_preserves_large_values(spark):
    expected = {0.03125: 0.0313, -0.03125: -0.0312, 2.0**80: 2.0**80, None: None}
    assert (
        apply(spark, "double", lambda value: numbers.round_half_up(value, 4), expected)
        == expected
    )


def test_format_decimal_uses_fixed_point_notation_at_any_magnitude(spark):
    expected = {
        1e7: "10000000.00",
        0.125: "0.13",
        -0.125: "-0.13",
        -0.001: "0.00",
        1e40: f"1{'0' * 40}.00",
        None: None,
    }
    assert (
        apply(spark, "double", lambda value: numbers.format_decimal(value, 2), expected)
        == expected
    )


def test_struct_to_json_preserves_null_fields_and_null_structs(spark):
    df = create_df(
        spark, "nested struct<a: string, b: int>", [({"a": "à", "b": None},), (None,)]
    )
    assert [row[0] for row in df.select(rows.struct_to_json("nested")).collect()] == [
        '{"a":"à","b":null}',
        None,
    ]


def test_fingerprint_distinguishes_rows_that_collide_under_plain_hash(spark):
    variants = [
        ("x", None, None),
        (None, "x", None),
        ("x", "", None),
        (None, None, None),
        (None, None, {"p": None, "q": None}),
        (None, None, {"p": True, "q": None}),
        (None, None, {"p": None, "q": True}),
        (None, None, {"p": False, "q": None}),
    ]
    df = create_df(
        spark, "a string, b string, nested struct<p: boolean, q: boolean>", variants * 2
    )
    fingerprints = df.select(
        rows.fingerprint(df.schema), rows.fingerprint(reversed(df.schema.fields))
    ).collect()
    assert len({forward for forward, _ in fingerprints}) == len(variants)
    assert all(forward == backward for forward, backward in fingerprints)


def test_deterministic_rand_is_uniform_and_depends_on_seed(spark):
    random_df = spark.range(20_000).select(
        rows.deterministic_rand(1, "id").alias("a"),
        rows.deterministic_rand(2, "id").alias("b"),
    )
    min_value, max_value, mean, correlation = random_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.03)


def test_placeholder_and_out_of_range_coordinates_are_invalid(spark):
    expected = {
        (0.0, 1.0): True,
        (90.0, -180.0): True,
        (0.0, 0.0): False,
        (90.1, 1.0): False,
        (None, 1.0): False,
    }
    df = create_df(spark, "latitude double, longitude double", expected)
    assert {
        row[:2]: row[2] for row in df.select("*", geo.has_valid_coordinates()).collect()
    } == expected
