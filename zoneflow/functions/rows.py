"""Expressions over whole rows and nested values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    shiftrightunsigned,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

_RANDOM_BITS = 53

# A four-byte sentinel that differs from the hash input of any boolean, date or valid string.
_SEPARATOR = str(1 - 2**31)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _hash_inputs(fields: Iterable[StructField], prefix: str = "") -> Iterator[str]:
    for field in sorted(fields, key=lambda field: field.name):
        path = prefix + quoted(field.name)
        yield _SEPARATOR
        if isinstance(field.dataType, StructType):
            yield f"isnull({path})"
            yield from _hash_inputs(field.dataType, f"{path}.")
        else:
            yield path


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Compute a 64-bit hash of scalar and struct columns that can be shuffled instead of the full values.

    Spark's hashes skip nulls, so values are separated by a constant and structs get a null flag. This distinguishes
    ``(null, 'a')`` from ``('a', null)``, and a null struct from a struct of nulls. Column order is ignored. Compare
    hashes only within a business key, such as listing and date: 64-bit hashes can collide across a large table.
    """
    return F.expr(f"xxhash64({', '.join([*_hash_inputs(fields), _SEPARATOR])})")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a costly expression once and pass the result to ``func``. Spark would recompute it per reference."""
    return transform(array(expr), func)[0]


def struct_to_json(struct_col: Column | str) -> Column:
    """Serialize a struct to JSON, preserving null fields. A null struct stays null."""
    return to_json(struct_col, {"ignoreNullFields": "false"})


def deterministic_rand(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), independent of row order, partitioning and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _RANDOM_BITS) / float(
        2**_RANDOM_BITS
    )
