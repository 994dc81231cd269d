"""A small causal self-attention language model in NumPy, including backpropagation and an optimizer.

One attention layer with a residual connection processes a window of subword ids (Vaswani et al., 2017). It outputs a
weight for each subword *class*, and

    P(subword | context)  is proportional to  frequency(subword) * weight(class of subword | context)

which gives a normalized distribution over the vocabulary for the cost of a softmax over the classes (Goodman, 2001).
With a single head, the query and key matrices only appear as a product, so that product is learned directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from zoneflow.llm.words import lengths_to_offsets, sum_segments

# Small enough for a batch to fit in the CPU cache and for most products to use BLAS's small-matrix kernels.
_TOKENS_PER_BATCH = 3840
# Attention scores are clipped to this magnitude, so the softmax does not need to subtract their maximum.
_MAX_SCORE = 30
# The output matrix is clipped so that no class logit exceeds this, which keeps its exponential within float32 range.
_MAX_LOGIT = 64


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters: embedding ``width``, context ``window`` length, scoring ``stride`` and number of ``classes``."""

    width: int = 16
    window: int = 16
    stride: int = 12
    classes: int = 32

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride <= self.window:
            raise ValueError(
                "The width must be even, and the stride between 1 and the window"
            )


class Weights(NamedTuple):
    """Views into a flat parameter vector. Embeddings come last because their updates are sparse."""

    positions: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    embeddings: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray, config: Architecture) -> Weights:
        """Split a flat parameter vector into weight matrices."""
        rows = parameters.reshape(-1, config.width)
        offsets = [
            0,
            *accumulate([config.window, config.width, config.width, config.classes]),
            len(rows),
        ]
        return cls(*(rows[start:stop] for start, stop in pairwise(offsets)))


class Windows(NamedTuple):
    """Rows of ``window + 1`` ids, with a loss mask over the targets (``scored``) and per-text offsets (``bounds``)."""

    ids: np.ndarray
    scored: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(
        cls, ids: np.ndarray, offsets: np.ndarray, end_id: int, window: int, stride: int
    ) -> Windows:
        """Build sliding windows that score every token, and each text's final EOS token, exactly once.

        ``end_id`` also serves as the BOS token. After a text's first window, overlapping tokens are context only. A
        window may extend into the next text, which the causal mask hides from all scored positions.
        """
        stream = np.append(
            np.insert(ids, offsets, end_id), np.full(window, end_id, ids.dtype)
        )
        target_counts = np.diff(offsets) + 1
        window_counts = 1 + np.maximum(0, -((window - target_counts) // stride))
        row_offsets = lengths_to_offsets(window_counts)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = (
            np.arange(row_offsets[-1]) - row_offsets[text_indices]
        ) * stride
        positions = np.arange(window)
        overlap = np.where(window_starts, window - stride, 0)
        loss_mask = (positions >= overlap[:, None]) & (
            positions < (target_counts[text_indices] - window_starts)[:, None]
        )
        return cls(
            sliding_window_view(stream, window + 1)[
                offsets[text_indices] + text_indices + window_starts
            ],
            loss_mask,
            row_offsets,
        )

    def batches(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(ids, loss_mask)`` batches in the given row order."""
        batch_size = max(1, _TOKENS_PER_BATCH // self.scored.shape[1])
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield self.ids.take(indices, axis=0).astype(np.intp), self.scored.take(
                indices, axis=0
            )


class _Activations(NamedTuple):
    inputs: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    scores: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    class_weights: np.ndarray
    normalizers: np.ndarray
    target_cells: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Trainable ``parameters``, plus each subword's class and log frequency derived from corpus counts."""

    shape: Architecture
    end_id: int
    classes: np.ndarray
    class_shares: np.ndarray
    log_frequencies: np.ndarray
    causal_mask: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, config: Architecture, counts: np.ndarray, classes: np.ndarray, end_id: int
    ) -> AttentionModel:
        """Initialize as an add-one smoothed unigram model. Subwords in a class start with the same embedding."""
        frequencies = (counts + 1) / (counts + 1).sum()
        rng = np.random.default_rng(0)
        dense = rng.normal(0, 0.1, (config.window + 2 * config.width, config.width))
        embeddings = rng.normal(0, 0.5, (config.classes, config.width))[classes]
        parameters = np.vstack(
            [dense, np.zeros((config.classes, config.width)), embeddings]
        ).ravel()
        class_priors = np.bincount(classes, frequencies, config.classes)
        arrays = (class_priors, np.log(frequencies), np.tri(config.window), parameters)
        return cls(
            config, end_id, classes, *(array.astype(np.float32) for array in arrays)
        )

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token after the first in each window, given its prefix."""
        activations = self._forward(Weights.of(self.parameters, self.shape), ids)
        log_ratios = np.log(
            activations.class_weights.take(activations.target_cells)
        ) - np.log(activations.normalizers)
        return log_ratios.reshape(len(ids), -1) + self.log_frequencies.take(ids[:, 1:])

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text ``ids[offsets[i]:offsets[i + 1]]`` followed by the EOS token."""
        windows = Windows.over(
            ids, offsets, self.end_id, self.shape.window, self.shape.stride
        )
        batches = windows.batches(np.arange(len(windows.ids)))
        window_log_probs = [
            np.einsum("ij,ij->i", self.log_probabilities(batch), loss_mask)
            for batch, loss_mask in batches
        ]
        return sum_segments(np.concatenate(window_log_probs), windows.bounds) / np.log(
            10
        )

    def _forward(self, weights: Weights, ids: np.ndarray) -> _Activations:
        width = self.shape.width
        inputs = weights.embeddings.take(ids[:, :-1], axis=0)
        inputs += weights.positions
        queries = (inputs.reshape(-1, width) @ weights.query_key).reshape(inputs.shape)
        keys = _transposed_copy(inputs)
        scores = queries @ keys
        attention = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores))
        attention *= self.causal_mask
        attention /= _broadcast_row_sums(attention)
        context = (attention @ inputs).reshape(-1, width)
        hidden = context @ weights.value
        hidden += inputs.reshape(-1, width)
        np.tanh(hidden, out=hidden)
        class_weights = weights.output @ hidden.T
        np.exp(class_weights, out=class_weights)
        target_indices = self.classes.take(ids[:, 1:]).ravel() * len(
            hidden
        ) + np.arange(len(hidden))
        normalizers = self.class_shares @ class_weights
        return _Activations(
            inputs,
            keys,
            queries,
            scores,
            attention,
            context,
            hidden,
            class_weights,
            normalizers,
            target_indices,
        )

    def gradients(
        self, ids: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed masked loss: a flat vector for dense parameters, and one row per input id."""
        weights = Weights.of(self.parameters, self.shape)
        activations = self._forward(weights, ids)
        (
            inputs,
            keys,
            queries,
            scores,
            attention,
            context,
            hidden,
            d_logits,
            normalizers,
            target_indices,
        ) = activations
        flat_mask = loss_mask.ravel().astype(hidden.dtype)
        d_logits *= flat_mask / normalizers
        d_logits *= self.class_shares[:, None]
        d_logits.reshape(-1)[target_indices] -= flat_mask
        d_output = d_logits @ hidden

        d_inputs = d_logits.T @ weights.output
        d_inputs *= 1 - np.square(hidden, out=hidden)
        d_value = context.T @ d_inputs
        d_context = (d_inputs @ _transposed_copy(weights.value)).reshape(inputs.shape)
        d_scores = d_context @ keys
        d_scores -= _broadcast_row_sums(d_scores * attention)
        d_scores *= attention
        d_scores[np.abs(scores) == _MAX_SCORE] = 0
        d_queries = (d_scores @ inputs).reshape(hidden.shape)
        d_query_key = inputs.reshape(hidden.shape).T @ d_queries

        d_inputs += d_queries @ _transposed_copy(weights.query_key)
        d_inputs += (attention.swapaxes(1, 2) @ d_context).reshape(hidden.shape)
        d_inputs += (d_scores.swapaxes(1, 2) @ queries).reshape(hidden.shape)
        d_positions = d_inputs.reshape(inputs.shape).sum(axis=0)
        return (
            np.vstack([d_positions, d_query_key, d_value, d_output]).ravel(),
            d_inputs,
        )


def _transposed_copy(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous copy with the last two axes swapped. Small matmuls are much faster on it than on a view."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def _broadcast_row_sums(matrices: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row. For short rows, a matmul with ones is much faster than a reduction."""
    size = matrices.shape[-1]
    return (matrices.reshape(-1, size) @ np.ones((size, size), matrices.dtype)).reshape(
        matrices.shape
    )


class Trainer:
    """Trains a copy of a model, using Adam for the dense parameters and SGD for the embeddings."""

    def __init__(self, model: AttentionModel, rate: float) -> None:
        self.model = replace(model, parameters=model.parameters.copy())
        self.tokens = 0
        *_, self._output, embeddings = Weights.of(self.model.parameters, model.shape)
        self._dense = self.model.parameters[: -embeddings.size]
        # Scatter-add cost is per element, so view the embeddings as complex numbers to update two floats at a time.
        self._pairs = embeddings.ravel().view(np.complex64)
        self._cells = np.arange(len(self._pairs)).reshape(len(embeddings), -1)
        self._mean, self._square, self._steps = (
            np.zeros_like(self._dense),
            np.zeros_like(self._dense),
            0,
        )
        self._rate = rate
        # A subword's gradients accumulate within a batch, so frequent subwords get a lower learning rate.
        self._embedding_rates = (
            -10 * rate / np.sqrt(1 + _TOKENS_PER_BATCH * np.exp(model.log_frequencies))
        )
        self._random = np.random.default_rng(0)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the texts, using shuffled, non-overlapping windows."""
        window = self.model.shape.window
        max_weight = _MAX_LOGIT / self.model.shape.width
        windows = Windows.over(ids, offsets, self.model.end_id, window, window)
        self.tokens += len(ids) + len(offsets) - 1
        for batch, loss_mask in windows.batches(
            self._random.permutation(len(windows.ids))
        ):
            d_dense, d_embeddings = self.model.gradients(batch, loss_mask)
            input_ids = batch[:, :-1].ravel()
            d_embeddings.clip(-1, 1, out=d_embeddings)
            d_embeddings *= self._embedding_rates.take(input_ids)[:, None]
            np.add.at(
                self._pairs,
                self._cells.take(input_ids, axis=0).ravel(),
                d_embeddings.ravel().view(np.complex64),
            )
            self._steps += 1
            self._mean += 0.1 * (d_dense - self._mean)
            self._square += 0.01 * (d_dense * d_dense - self._square)
            denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-6
            self._dense -= (
                self._rate / (1 - 0.9**self._steps) * self._mean / denominator
            )
            self._output.clip(-max_weight, max_weight, out=self._output)


def cluster_subwords(
    context_counts: np.ndarray, classes: int, num_iterations: int = 15
) -> np.ndarray:
    """Assign a class to each row of counts, grouping subwords with similar preceding contexts.

    Uses k-means with cross-entropy, initialized from the most frequent subwords. Any assignment gives a valid model.
    """
    counts = context_counts.sum(axis=1)
    observed_ids = np.flatnonzero(counts)
    observed_rows = context_counts[observed_ids]
    labels = np.zeros(len(context_counts), np.intp)
    centroids = context_counts[np.argsort(-counts, kind="stable")[:classes]]
    for _ in range(num_iterations):
        probabilities = (centroids + 0.5) / (centroids + 0.5).sum(axis=1, keepdims=True)
        labels[observed_ids] = (observed_rows @ np.log(probabilities).T).argmax(axis=1)
        centroids = np.eye(len(centroids))[labels[observed_ids]].T @ observed_rows
    return labels
