"""Deduplicate lines shared across documents, such as licences and menus, using only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from zoneflow.llm.tasks import unique_column_name, with_struct_fields
from zoneflow.llm.words import WHITE_SPACE
from zoneflow.operators.joins import fits_broadcast, join_salted
from zoneflow.sources.scratch import materialize, materialize_result

# Two independent hashes, 96 bits in total, make collisions unlikely even with a trillion distinct lines.
_LINE_HASH_COLUMNS = ["hash", "checksum"]


def deduplicate_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove each line found in at least ``min_documents`` documents from all but the one with the smallest key.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z; those shorter
    than ``min_length`` after normalization are always kept. Remaining lines keep their original order and content.
    Adds ``n_lines``, counted before dropping, and ``n_dropped``.

    A null or empty text counts as one empty line. The result is an empty string for such a text, or if all lines are
    dropped. Rows with the same key count as one document, but each produces an output row. Rows with a null key are
    not counted and keep all their lines. Empty input gives empty output. Other columns are preserved unless an output
    column has the same name.

    Only hashes and positions are shuffled to find duplicates. Texts are shuffled at most once, to join the positions.
    """
    full_text = coalesce(col(text), lit(""))
    row_key = struct(col(key).alias("document"), xxhash64(full_text).alias("version"))
    lines = split(full_text, "\n")
    line_hashes = _hash_lines(
        documents.select(row_key.alias("row"), lines.alias("lines")), min_length
    )
    positions_df = materialize_result(
        documents.sparkSession,
        lambda: _find_positions_to_drop(line_hashes, min_documents),
        "lost-lines",
    )

    row_key_col = unique_column_name(documents, "row")
    positions_col = unique_column_name(documents, "lost")
    # A hash join avoids sorting the texts; only one partition's positions are held in memory.
    positions_df = positions_df.toDF(row_key_col, positions_col).hint(
        "broadcast" if fits_broadcast(positions_df) else "shuffle_hash"
    )
    joined = documents.join(positions_df, row_key == col(row_key_col), "left")
    return with_struct_fields(
        joined, _rebuild_text(lines, coalesce(positions_col, array()), text)
    ).drop(row_key_col, positions_col)


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    """Return the ``row``, ``position`` and hashes of each line that is long enough to be deduplicated."""
    lines = df.select("row", posexplode_outer("lines").alias("position", "line"))
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    line = col("line")
    # ASCII fast path: lower() gives the same result as translate() and is many times faster.
    lowercased = when(octet_length(line) == length(line), lower(line))
    lowercased = lowercased.otherwise(translate(line, ascii_uppercase, ascii_lowercase))
    normalized = trimmed.filter(
        col("row.document").isNotNull() & (length(line) >= min_length)
    ).withColumn("line", lowercased)
    return normalized.select(
        "row", "position", xxhash64(line).alias("hash"), F.hash(line).alias("checksum")
    )


def _find_positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Collect the positions of the lines to drop for each ``row`` that has any."""
    line_hashes = materialize(line_hashes, "lines")
    counts_by_document = line_hashes.groupBy(
        *_LINE_HASH_COLUMNS, "row.document"
    ).count()
    line_stats = counts_by_document.groupBy(*_LINE_HASH_COLUMNS).agg(
        count("*").alias("documents"),
        F.min("document").alias("owner"),
        F.sum("count").alias("count"),
    )
    duplicates = materialize(
        line_stats.filter(col("documents") >= min_documents), "shared-lines"
    )
    occurrences = join_salted(
        line_hashes,
        duplicates.select(*_LINE_HASH_COLUMNS, "owner"),
        _LINE_HASH_COLUMNS,
        key_counts=duplicates,
    )
    return (
        occurrences.filter(col("row.document") != col("owner"))
        .groupBy("row")
        .agg(collect_set("position"))
    )


def _rebuild_text(lines: Column, drop_positions: Column, text: str) -> Column:
    """Return a struct of the filtered text, ``n_lines`` and ``n_dropped``, in time linear in the number of lines."""

    def build_result(line_array: Column) -> Column:
        keep_positions = array_except(
            sequence(lit(0), size(line_array) - 1), drop_positions
        )
        return struct(
            array_join(
                transform(keep_positions, lambda position: line_array[position]), "\n"
            ).alias(text),
            size(line_array).cast("long").alias("n_lines"),
            size(drop_positions).cast("long").alias("n_dropped"),
        )

    # Bind the lines to a lambda argument so that Spark does not split the text again for every position.
    return transform(array(lines), build_result)[0]
