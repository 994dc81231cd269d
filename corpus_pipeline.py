"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the full output of the previous stage, and the corpus table directory. Every stage
except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from zoneflow.llm.jaccard import drop_near_duplicates
from zoneflow.llm.lines import deduplicate_lines
from zoneflow.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    build_toxicity_model,
)
from zoneflow.llm.repetition import drop_repetitive
from zoneflow.llm.toxicity import drop_toxic
from zoneflow.session import build_session
from zoneflow.sources.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled subset. Null text is treated as empty."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than ten words, including those with null or empty text."""
    return drop_repetitive(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document and recompute ``n_chars``. Rows left empty are retained."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduplicate_lines(nested_df).select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row a position in a training sequence. Empty text yields only its end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_repetitive),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER")
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
