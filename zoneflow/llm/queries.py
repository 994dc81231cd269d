"""Run each corpus operator with its production settings on a directory with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from zoneflow.llm import bpe
from zoneflow.llm.extraction import extract_main_text, learn_wrappers
from zoneflow.llm.jaccard import jaccard_join
from zoneflow.llm.lines import deduplicate_lines
from zoneflow.llm.packing import tokenize_and_chunk, pack_sequences
from zoneflow.llm.quality import fit_quality, score_quality
from zoneflow.llm.repetition import check_repetition
from zoneflow.llm.scoring import score_documents
from zoneflow.llm.search import build_pivot_index, quantize, search
from zoneflow.llm.supervision import in_fold
from zoneflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from zoneflow.sources import files

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1

# (number of folds, fold excluded from training) for each model. Folds are assigned by document id.
TOXICITY_HOLD_OUT = (4, 2)
QUALITY_HOLD_OUT = (5, 0)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(
        files.literal(files.join_path(tables_dir, f"{name}.parquet"))
    )


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return each document's total and dropped line counts and output digest."""
    deduplicated = deduplicate_lines(_read_texts(spark, tables_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    texts = documents.select("doc_id", "text")
    pieces = tokenize_and_chunk(
        texts, bpe.BytePairCodec.load(), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    return build_packing_manifest(_read_texts(spark, tables_dir))


def bpe_round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_texts(spark, tables_dir), bpe.BytePairCodec.load()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word counts, repetition coverage and whether it passes the quality rules."""
    return check_repetition(_read_texts(spark, tables_dir)).drop("text")


def build_toxicity_model(documents: DataFrame, tables_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` using the labels in ``tables_dir``, excluding the held-out fold."""
    labels = read_corpus_table(documents.sparkSession, tables_dir, "labels")
    return fit_toxicity(
        documents, labels.filter(~in_fold("doc_id", *TOXICITY_HOLD_OUT))
    )


def _with_hold_out_flag(texts: DataFrame, hold_out: tuple[int, int]) -> DataFrame:
    return texts.withColumn("held_out", in_fold("doc_id", *hold_out))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the documents are held out for evaluation."""
    texts = _with_hold_out_flag(_read_texts(spark, tables_dir), TOXICITY_HOLD_OUT)
    return score_toxicity(texts, build_toxicity_model(texts, tables_dir)).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth are held out for evaluation."""
    texts = _with_hold_out_flag(_read_texts(spark, tables_dir), QUALITY_HOLD_OUT)
    labels = read_corpus_table(spark, tables_dir, "labels").filter(
        ~in_fold("doc_id", *QUALITY_HOLD_OUT)
    )
    return score_quality(texts, fit_quality(texts, labels)).drop("text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log probability under the attention and unigram models. A seventh are held out."""
    texts = _with_hold_out_flag(_read_texts(spark, tables_dir), LANGUAGE_MODEL_HOLD_OUT)
    scores = score_documents(texts, ~col("held_out"), bpe.BytePairCodec.load())
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    articles = extract_main_text(pages, learn_wrappers(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for each id divisible by 50, with vectors quantized to 1/256."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    return search(
        build_pivot_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using word 5-grams and a 0.8 Jaccard threshold."""
    return jaccard_join(_read_texts(spark, tables_dir))
