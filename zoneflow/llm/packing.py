"""Bin-pack tokenized documents into fixed-capacity training sequences, aiming to minimize the sequence count.

Only documents longer than a sequence are split. The packing plan comes from :mod:`zoneflow.llm.layouts`. This module
numbers the pieces of each length and uses that row number to assign each piece a slot in the plan.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    xxhash64,
)

from zoneflow.llm.bpe import ENCODING_SLICE_SIZE, BytePairCodec
from zoneflow.llm.layouts import Layout, plan_layouts
from zoneflow.llm.tasks import list_array, sliced_udf, sanitize_text, unique_column_name
from zoneflow.llm.words import to_binary_array, lengths_to_offsets
from zoneflow.sources.scratch import materialize

ID_BYTES = 4

# Number the pieces of each length in this many independent buckets to avoid skew, as one length may dominate a corpus.
_NUM_BUCKETS = 4096
_RUN_COLUMNS = [
    "length",
    "first_number",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    documents: DataFrame,
    codec: BytePairCodec,
    capacity: int,
    end_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and emit one row per piece. All but the last piece have ``capacity`` ids.

    The text column is replaced by ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only the end id. Every row is processed,
    including duplicates. Other columns pass through unless an output column has the same name.
    """

    def encode_pieces(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        offsets = ids.offsets.to_numpy()
        data = np.insert(ids.values.to_numpy().astype("<u4"), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        list_offsets = lengths_to_offsets(counts)
        starts = (
            np.repeat(offsets[:-1] - list_offsets[:-1] * capacity, counts)
            + np.arange(list_offsets[-1]) * capacity
        )
        return list_array(
            to_binary_array(data, np.append(starts, len(data))), list_offsets
        )

    piece_col = unique_column_name(documents, "new_piece")
    ids_col = unique_column_name(documents, "new_ids")
    pieces = sliced_udf(encode_pieces, "array<binary>", ENCODING_SLICE_SIZE)(
        sanitize_text(F.col(text))
    )
    exploded = documents.select(
        "*", posexplode_outer(pieces).alias(piece_col, ids_col)
    ).drop(text)
    output_columns = {
        "piece": F.col(piece_col),
        "start": F.col(piece_col).cast("long") * capacity,
        "length": (octet_length(ids_col) / ID_BYTES).cast("long"),
        "ids": F.col(ids_col),
    }
    return exploded.withColumns(output_columns).drop(piece_col, ids_col)


def pack_sequences(
    pieces: DataFrame, capacity: int, length: str = "length"
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Every row gets its own slot, including duplicates, and the assignment is independent of input partitioning. Pieces
    with a null or non-positive length take no space and get nulls; pieces longer than ``capacity`` raise ValueError.
    Empty input yields empty output. Other columns pass through unless an output column has the same name.
    """
    spark = pieces.sparkSession
    df = materialize(
        pieces.select(
            struct("*").alias("row"), F.col(length).cast("long").alias("length")
        ),
        "pieces",
    )
    has_tokens = coalesce(F.col("length") > 0, lit(False))
    histogram = dict(
        df.filter(has_tokens)
        .groupBy(least("length", lit(capacity + 1)))
        .count()
        .collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )

    runs = _build_layout_runs(spark, plan_layouts(histogram, capacity))
    index_in_run = F.col("number") - F.col("first_number")
    candidates = _number_rows_by_length(df.filter(has_tokens)).join(
        broadcast(runs), "length"
    )
    assigned = candidates.filter((index_in_run >= 0) & (index_in_run < F.col("pieces")))
    sequence_id = F.col("first_sequence") + call_function(
        "div", index_in_run, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index_in_run % F.col("per_sequence") * F.col(
        "length"
    )
    null_long = lit(None).cast("long")
    return _with_sequence_position(assigned, sequence_id, offset).union(
        _with_sequence_position(df.filter(~has_tokens), null_long, null_long)
    )


def _with_sequence_position(
    df: DataFrame, sequence_id: Column, offset: Column
) -> DataFrame:
    updated_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return df.select(updated_row.alias("row")).select("row.*")


def _number_rows_by_length(df: DataFrame) -> DataFrame:
    """Add a zero-based row ``number`` per length, without shuffling all rows of a length into one partition."""
    # Spark cannot hash maps or variants, so cast those to strings first.
    fields = [
        (F.col("row")[field.name], field.dataType.simpleString())
        for field in df.schema["row"].dataType
    ]
    row_hash = xxhash64(
        *(
            col.cast("string") if re.search("map<|variant", dtype) else col
            for col, dtype in fields
        )
    )
    df = df.withColumn("order", row_hash).withColumn(
        "bucket", pmod("order", lit(_NUM_BUCKETS))
    )
    bucket_sizes = df.groupBy("length", "bucket").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("order")) - 1
    )
    bucket_offsets = bucket_sizes.select(
        "length", "bucket", preceding_count.alias("before")
    )
    numbered = df.withColumn("within", index_in_bucket).join(
        bucket_offsets, ["length", "bucket"]
    )
    return numbered.select(
        "row", "length", (F.col("before") + F.col("within")).alias("number")
    )


def _build_layout_runs(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Map each (layout, length) pair to its range of piece numbers. The sequence capacity bounds the row count."""
    runs = []
    assigned_counts = Counter()
    first_sequence = 0
    for contents, n_sequences in layouts:
        offset = 0
        for length, per_sequence in contents:
            runs.append(
                (
                    length,
                    assigned_counts[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _RUN_COLUMNS))
