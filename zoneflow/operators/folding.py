"""Lossless packing of pass-through columns into a single string to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

from zoneflow.functions.rows import quoted
from zoneflow.schemas import FLAG, INT, LONG, TEXT

# SQL literals for the control characters used as the field delimiter and the null marker.
_BETWEEN, _NULL = "'\x1f'", "'\x1e'"


@dataclass(frozen=True)
class ColumnPacker:
    """Packs string, boolean and integer columns, and structs of those types, into one column.

    Each field of a shuffled row takes at least eight bytes, so a row of many short values shrinks by about a third.
    Packing is lossless, and packed rows are equal if and only if the original rows are.
    """

    fields: Sequence[StructField]

    @classmethod
    def of(cls, df: DataFrame, keep: Collection[str]) -> ColumnPacker:
        """Create a packer for all packable columns except those in ``keep``, which stay usable in joins and filters."""
        return cls(
            [
                field
                for field in df.schema
                if field.name not in keep and _is_packable(field.dataType)
            ]
        )

    @property
    def column(self) -> str:
        """The packed column's name. It lists the source columns so query plans still show what is shuffled."""
        return f"_folded({' '.join(field.name for field in self.fields)})"

    def fold(self, df: DataFrame) -> DataFrame:
        """Pack the columns into one. Rows whose strings would not round-trip fall back to the ``_intact`` struct."""
        if not self.fields:
            return df
        names = [field.name for field in self.fields]
        values = list(_values(self.fields))
        serialized = ", ".join(
            f"coalesce(CAST({value} AS STRING), {_NULL})" for value, _ in values
        )
        string_values = ", ".join(
            ["''", *[value for value, data_type in values if data_type == TEXT]]
        )
        packed = f"concat_ws({_BETWEEN}, {serialized})"
        concatenated = f"concat_ws({string_values})"
        is_safe = f"is_valid_utf8({packed}) AND NOT (contains({concatenated}, {_BETWEEN}) OR contains({concatenated}, {_NULL}))"
        return df.selectExpr(
            *[quoted(name) for name in df.columns if name not in names],
            f"IF({is_safe}, {packed}, NULL) AS {quoted(self.column)}",
            f"IF({is_safe}, NULL, struct({', '.join(map(quoted, names))})) AS _intact",
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Unpack the original columns, placing them after all other columns."""
        if not self.fields:
            return df
        positions = count()
        parsed = {
            quoted(field.name): _unpack_expr(field.dataType, positions)
            for field in self.fields
        }
        restored_columns = [
            f"IF(_intact IS NULL, {value}, _intact.{name}) AS {name}"
            for name, value in parsed.items()
        ]
        other_columns = [
            quoted(name) for name in df.columns if name not in (self.column, "_intact")
        ]
        split_expr = f"split({quoted(self.column)}, {_BETWEEN})"
        tokens = expr(
            f"transform({split_expr}, _piece -> IF(_piece = {_NULL}, NULL, _piece))"
        )
        return df.withColumn("_pieces", tokens).selectExpr(
            *other_columns, *restored_columns
        )


def _is_packable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_packable(field.dataType) for field in data_type)
    return data_type in (TEXT, FLAG, INT, LONG)


def _values(
    fields: Iterable[StructField], prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the SQL expression and type of each leaf field. A struct yields a null flag, followed by its fields."""
    for field in fields:
        path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield f"isnull({path})", FLAG
            yield from _values(field.dataType, f"{path}.")
        else:
            yield path, field.dataType


def _unpack_expr(data_type: DataType, positions: Iterator[int]) -> str:
    """Build the SQL expression that parses a value from the next elements of ``_pieces``, in :func:`_values` order."""
    token = f"_pieces[{next(positions)}]"
    if not isinstance(data_type, StructType):
        return f"CAST({token} AS {data_type.simpleString()})"
    fields = ", ".join(
        f"{_unpack_expr(field.dataType, positions)} AS {quoted(field.name)}"
        for field in data_type
    )
    return f"IF({token} = 'true', NULL, struct({fields}))"
