"""Numeric parsing, division and formatting that tolerate invalid values instead of failing the job."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, format_string, lit, try_divide, when

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for invalid input.

    A plain cast is too permissive: it also accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal strings.
    """
    value = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def safe_ratio(
    numerator: Column | str, denominator: Column | str, fallback: float | None = None
) -> Column:
    """Divide two columns, returning ``fallback`` if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(fallback))


def round_half_up(value: Column, digits: int) -> Column:
    """Round half toward positive infinity in double precision, so any engine reproduces the result bit for bit."""
    scale = 10.0**digits
    shifted = value * scale + 0.5
    return (
        when(F.abs(shifted) < _DOUBLE_INTEGER_THRESHOLD, floor(shifted)).otherwise(
            shifted
        )
        / scale
    )


def format_decimal(value: Column, digits: int) -> Column:
    """Format as locale-independent fixed-point without digit grouping. Ties round away from zero; nulls stay null."""
    return when(
        value.isNotNull(), format_string(f"%.{digits}f", F.round(value, digits))
    )


def zero_pad(value: Column, width: int) -> Column:
    """Format an integer as a string, left-padded with zeros to ``width``."""
    return when(value.isNotNull(), format_string(f"%0{width}d", value))


def varies(column: Column | str) -> Column:
    """Aggregate to whether a group has multiple distinct values. Unlike variance, this has no rounding error."""
    return coalesce(F.min(column) < F.max(column), lit(False))
