"""Score texts with a self-attention language model trained on the corpus itself.

Texts are tokenized once and materialized. Training runs for one epoch over all training tokens, split into phases. In
each phase, every task trains a model replica on its partition, and the replicas are averaged, weighted by token count
(McDonald, Hall and Mann, 2010). Failed tasks are safe to retry, and only model-sized arrays are returned to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from zoneflow.llm.attention import (
    Architecture,
    AttentionModel,
    Trainer,
    cluster_subwords,
)
from zoneflow.llm.bpe import ENCODING_SLICE_SIZE, BytePairCodec
from zoneflow.llm.tasks import (
    iter_slices,
    sliced_udf,
    struct_array,
    sum_over_partitions,
    sanitize_text,
    unique_column_name,
)
from zoneflow.llm.unigram import FrequentWords, count_words
from zoneflow.llm.words import to_binary_array, get_string_buffers
from zoneflow.sources.scratch import materialize, materialize_result

END_TOKEN = "<|endoftext|>"

# (text hash buckets out of 100, learning rate) for each phase. Early phases are short so that the replicas agree on a
# rough model before they can diverge.
_TRAINING_PHASES = ((range(5), 0.01), (range(5, 30), 0.01), (range(30, 100), 0.004))
# Subwords are clustered by their preceding token, hashed into this many buckets.
_CONTEXT_BUCKETS = 61


def score_documents(
    documents: DataFrame,
    is_training: Column,
    codec: BytePairCodec,
    architecture: Architecture = Architecture(),
    max_frequent_words: int = 1 << 19,
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then replace every row's full text with its scores.

    ``score`` is the model's log10 probability of the text's subwords and end token. ``base_score`` is the log10
    probability of its words and end token under a unigram baseline with add-one smoothing. For that baseline,
    ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and ``train_tokens`` the tokens in all
    training texts. The counts are exact; the model varies slightly with partitioning.

    A null or empty text is scored as just the end token. With no training rows, all subwords are equally likely. Every
    row is scored, and duplicate rows count once per occurrence. Empty input yields empty output. Other columns pass
    through unless an output column has the same name.
    """
    row_col, train_col, tokens_col, rare_col = (
        unique_column_name(documents, prefix)
        for prefix in ("row", "trains", "tokens", "rare")
    )
    ids = col(tokens_col)["ids"]
    frequent = col(tokens_col)["frequent"]
    id_type = np.min_scalar_type(codec.size - 1)

    def build_scores() -> DataFrame:
        counts = count_words(documents.filter(is_training), max_frequent_words, text)
        tokenized = _tokenize(text, codec, id_type, counts.frequent)
        temp_columns = {
            row_col: monotonically_increasing_id(),
            train_col: is_training,
            tokens_col: tokenized,
        }
        encoded = materialize(documents.withColumns(temp_columns).drop(text), "encoded")
        model = train_model(
            encoded.filter(col(train_col)).select(ids.alias("ids")),
            codec,
            architecture,
            id_type,
        )

        score_udf = sliced_udf(
            lambda packed: pa.array(model.score(*_unpack_ids(packed, id_type))),
            "double",
        )
        scored = encoded.withColumns(
            {
                "score": score_udf(ids),
                tokens_col: col(tokens_col).dropFields("ids", "frequent.others"),
            }
        )
        joined = scored.join(
            counts.rare_part(encoded, row_col, frequent).toDF(row_col, rare_col),
            row_col,
            "left",
        )
        return joined.withColumns(counts.scores(frequent, col(rare_col))).drop(
            *temp_columns, rare_col
        )

    return materialize_result(documents.sparkSession, build_scores, "scores")


def train_model(
    texts: DataFrame,
    codec: BytePairCodec,
    architecture: Architecture,
    id_type: np.dtype,
) -> AttentionModel:
    """Train on a materialized DataFrame whose ``ids`` column holds each text's subword ids packed as ``id_type``."""
    n_cells = codec.size * _CONTEXT_BUCKETS
    end_id = codec.special_ids[END_TOKEN]

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_cells)
        for ids, offsets in _slices(batches, id_type):
            stream = np.insert(ids, offsets, end_id).astype(np.int32)
            np.add.at(
                counts,
                stream[1:] * _CONTEXT_BUCKETS + stream[:-1] % _CONTEXT_BUCKETS,
                1.0,
            )
        return counts

    contexts = sum_over_partitions(texts, count_contexts, n_cells).reshape(
        codec.size, _CONTEXT_BUCKETS
    )
    model = AttentionModel.untrained(
        architecture,
        contexts.sum(axis=1),
        cluster_subwords(contexts, architecture.classes),
        end_id,
    )
    hash_bucket = pmod(xxhash64("ids"), lit(100))
    for buckets, learning_rate in _TRAINING_PHASES:
        model = _train_phase(
            texts.filter(hash_bucket.between(buckets[0], buckets[-1])),
            model,
            learning_rate,
            id_type,
        )
    return model


def _train_phase(
    texts: DataFrame, model: AttentionModel, learning_rate: float, id_type: np.dtype
) -> AttentionModel:
    def compute_weighted_update(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer = Trainer(model, learning_rate)
        for ids, offsets in _slices(batches, id_type):
            trainer.learn(ids, offsets)
        return trainer.tokens * np.append(
            trainer.model.parameters - model.parameters, 1.0
        )

    sums = sum_over_partitions(
        texts, compute_weighted_update, len(model.parameters) + 1
    )
    return replace(
        model,
        parameters=(model.parameters + sums[:-1] / max(sums[-1], 1)).astype(np.float32),
    )


def _tokenize(
    text: str, codec: BytePairCodec, id_type: np.dtype, frequent: FrequentWords
) -> Column:
    """Return a struct of each text's packed token ``ids`` and the partial unigram result for its ``frequent`` words.

    The ids are stored as binary, which Spark transfers much faster than arrays. One UDF computes both fields because
    each additional UDF would cost another Python process per task.
    """

    def tokenize_batch(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        packed = to_binary_array(
            ids.values.to_numpy().astype(id_type), ids.offsets.to_numpy()
        )
        return struct_array(ids=packed, frequent=frequent.part_of(texts))

    return sliced_udf(
        tokenize_batch,
        f"ids binary, frequent {frequent.PART_TYPE}",
        ENCODING_SLICE_SIZE,
    )(sanitize_text(text))


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_string_buffers(packed)
    return data.view(id_type), byte_offsets // id_type.itemsize


def _slices(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _unpack_ids(packed, id_type)
        for batch in batches
        for packed in iter_slices(batch["ids"])
    )
