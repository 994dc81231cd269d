"""Utilities for running NumPy code in Spark tasks with bounded memory and aggregating the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_SIZE = 1 << 20

_SUM_BLOCK_SIZE = 4096
_SUM_SCHEMA = "block int, values array<double>"


def sanitize_text(column: str | Column) -> Column:
    """Normalize text for all operators: replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_row_ranges(row_sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row ranges with a total size of at most ``max_size``. An oversized row gets its own range."""
    end_offsets = np.cumsum(row_sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - row_sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` text bytes or list elements, without splitting any value."""
    row_sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return (
        values[row_range]
        for row_range in iter_row_ranges(row_sizes.fill_null(0).to_numpy(), slice_size)
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to its input one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(func, iter_slices(values, slice_size))

    return arrow_udf(apply_to_slices, return_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to ``width``. The input must not contain nulls."""
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. The row count must be bounded."""
    return [column.to_numpy() for column in df.toArrow().columns]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing any with the same name. The struct is evaluated once."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def sum_over_partitions(
    df: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Compute a flat array of ``length`` numbers per partition and return the element-wise sum.

    The arrays are split into blocks and summed in a shuffle, so only the total reaches the driver, and no task holds
    more than one array regardless of the partition count.
    """

    def to_record_batches(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if blocks:
            yield pa.record_batch(
                {
                    "block": pa.array(list(blocks), pa.int32()),
                    "values": list(blocks.values()),
                }
            )

    def compute_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.split(
            np.asarray(partial_sum(batches), np.float64),
            range(_SUM_BLOCK_SIZE, length, _SUM_BLOCK_SIZE),
        )
        return to_record_batches(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block_id, values in zip(
                batch["block"].to_pylist(), batch["values"], strict=True
            ):
                sums[block_id] = sums.get(block_id, 0) + values.values.to_numpy()
        return to_record_batches(sums)

    block_sums = (
        df.mapInArrow(compute_partial_blocks, _SUM_SCHEMA)
        .repartition("block")
        .mapInArrow(sum_blocks, _SUM_SCHEMA)
        .toArrow()
    )
    total = np.zeros(length)
    for block_id, values in zip(
        block_sums["block"].to_pylist(), block_sums["values"], strict=True
    ):
        total[block_id * _SUM_BLOCK_SIZE : (block_id + 1) * _SUM_BLOCK_SIZE] = (
            values.values.to_numpy()
        )
    return total
