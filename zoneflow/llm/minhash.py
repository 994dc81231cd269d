"""NumPy routines for word n-gram sets: MinHash LSH banding and exact intersection sizes within a block of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneflow.llm.words import (
    ROLLING_HASH_BASE,
    lengths_to_offsets,
    hash_strings,
    mix64,
    split_words,
)

_COLUMNS_PER_CHUNK = 1024


class Banding(NamedTuple):
    """LSH banding parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                bands = (
                    math.log1p(-recall) / math.log1p(-(threshold**rows))
                    if threshold < 1
                    else 1
                )
                return cls(math.ceil(bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band for each set ``hashes[offsets[i]:offsets[i + 1]]``."""
        values = (mix64(hashes) >> np.uint64(32)).astype(np.uint32)
        permutations = (
            mix64(np.arange(self.bands * self.rows * 2))
            .astype(np.uint32)
            .reshape(self.bands, -1, 2)
        )
        keys = np.empty((len(offsets) - 1, self.bands), np.uint64)
        permuted = np.empty_like(values)
        for band, band_permutations in enumerate(permutations):
            key = mix64(np.array([band]))
            for multiplier, increment in band_permutations:
                np.multiply(values, multiplier | 1, out=permuted)
                permuted += increment
                key = mix64(key ^ np.minimum.reduceat(permuted, offsets[:-1]))
            keys[:, band] = key
        return keys.view(np.int64)


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lowercased word n-grams and per-text offsets. Short texts are padded to one n-gram."""
    words = split_words(texts)
    padding = np.maximum(n - words.counts(), 0)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct)).take(words.codes)
    word_hashes = np.insert(word_hashes, np.repeat(words.bounds[1:], padding), 0)
    hashes = word_hashes.copy()
    for shift in range(1, n):
        hashes *= ROLLING_HASH_BASE
        hashes[:-shift] += word_hashes[shift:]
    lengths = words.counts() + padding
    cross_boundary_starts = np.cumsum(lengths)[:, None] - np.arange(1, n)
    return np.delete(hashes, cross_boundary_starts.ravel()), lengths_to_offsets(
        lengths - n + 1
    )


def distinct_members(
    members: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, plus the value index and set index of each deduplicated (value, set) pair."""
    n_sets = len(offsets) - 1
    encoded = pa.array(members).dictionary_encode()
    pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * n_sets
        + np.repeat(np.arange(n_sets), np.diff(offsets))
    )
    return encoded.dictionary.to_numpy(), *np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], n_sets
    )


def intersection_sizes(
    members: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets, and the size of every set.

    Computed as a chunked product of incidence matrices. Only members that occur in more than one set are included, so
    the entry for a set paired with itself is not its size.
    """
    n_sets = len(offsets) - 1
    _, member_ids, set_ids = distinct_members(members, offsets)
    sizes = np.bincount(set_ids, minlength=n_sets)
    # float32 represents integers exactly up to 2^24.
    dtype = np.float32 if sizes.max() < 1 << 23 else np.float64
    intersections = np.zeros((len(sizes[left]), len(sizes[right])), dtype)
    for incidence in _iter_incidence_chunks(member_ids, set_ids, n_sets, dtype):
        intersections += incidence[left] @ incidence[right].T
    return intersections, sizes


def _iter_incidence_chunks(
    member_ids: np.ndarray, set_ids: np.ndarray, n_sets: int, dtype: type
) -> Iterator[np.ndarray]:
    is_shared = np.bincount(member_ids) > 1
    set_ids = set_ids[is_shared[member_ids]]
    columns = (np.cumsum(is_shared) - 1)[member_ids[is_shared[member_ids]]]
    for start in range(0, is_shared.sum(), _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros((n_sets, columns[chunk][-1] - start + 1), dtype)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        yield incidence
