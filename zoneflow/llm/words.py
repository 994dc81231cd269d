"""Vectorized tokenization into flat arrays, and hashing utilities for words and n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The odd multiplier of the rolling hash: 2^64 divided by the golden ratio.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A batch of texts as dictionary-encoded tokens.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of strings. The input must not contain nulls."""
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy()),
        )

    def only(self, mask: pa.BooleanArray) -> TokenizedTexts:
        """Keep only the tokens whose entry in ``distinct`` is selected by ``mask``."""
        dropped = np.flatnonzero(~mask.to_numpy(zero_copy_only=False).take(self.codes))
        return TokenizedTexts(
            self.distinct,
            np.delete(self.codes, dropped),
            self.bounds - np.searchsorted(dropped, self.bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    words = TokenizedTexts.of_lists(pc.ascii_split_whitespace(texts))
    return words.only(pc.not_equal(words.distinct, ""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the string offsets. The input must not contain nulls."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offset_dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, strings.offset + len(strings) + 1
    )[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_BASE
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def find_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the unique ``keys``, or ``len(keys)`` if it is not found."""
    return (
        pc.index_in(values, pa.array(keys.astype(values.dtype)))
        .fill_null(len(keys))
        .to_numpy()
        .astype(np.int64)
    )
