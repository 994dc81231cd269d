"""Apply byte-pair encoding (BPE) merges to batches of words, using a segment tree of adjacent pair ranks per word.

Leaf ``i`` of a word's tree stores the rank of the pair starting at position ``i``, with ``i`` packed into the low bits.
Each internal node stores the minimum of its children, so the root identifies the leftmost merge with the lowest rank.
A merge updates three leaves, so a word of n symbols takes O(n log n) steps, even for very long words.

Words of similar length are processed together with vectorized operations. Batches too small to amortize the
vectorization overhead fall back to a scalar version of the same algorithm.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

from zoneflow.llm.words import lengths_to_offsets, sum_segments

_TOMBSTONE = -1
# Larger than any id, so that every pair of ids has a unique key.
_KEY_BASE = 0x7FFFFFED
# Approximate number of leaves across the trees of one batch, sized to fit in the CPU cache.
_LEAVES_PER_BATCH = 1 << 16
# One vectorized step costs about as much as this many scalar steps.
_MIN_BATCH_SIZE = 24


class MergeTable:
    """A vocabulary's BPE merges, given in rank order as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(self._pair_keys(merges[:, 0], merges[:, 1]))
        self._merged = merges[:, 2].astype(np.int32)
        self._no_merge = len(merges)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * _KEY_BASE + right

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair_keys(left, right))
        return np.where(ranks < 0, self._no_merge, ranks)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[offsets[i]:offsets[i + 1]]`` until no merge applies. Return ids and new offsets."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        # Each word gets a sentinel leaf after its last symbol, which acts as the neighbor at both word boundaries.
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            positions = np.arange(1 << depth)[:, None]
            batch_size = max(1, _LEAVES_PER_BATCH >> depth)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                valid_mask = positions < lengths[batch]
                source_indices = (offsets[batch] + positions)[valid_mask]
                padded = np.full(valid_mask.shape, _TOMBSTONE, np.int32)
                padded[valid_mask] = symbols[source_indices]
                if len(batch) >= _MIN_BATCH_SIZE:
                    self._merge_columns(padded, depth)
                else:
                    for word in padded.T:
                        self._merge_word(word, depth)
                symbols[source_indices] = padded[valid_mask]
        keep_mask = symbols != _TOMBSTONE
        return symbols[keep_mask], lengths_to_offsets(sum_segments(keep_mask, offsets))

    def _merge_word(self, padded: np.ndarray, depth: int) -> None:
        """Apply merges to one word in place. The merged id overwrites the pair's left symbol."""
        tree = _SegmentTrees(self._ranks(padded, np.roll(padded, -1)), depth, 1).alone()
        positions = np.arange(len(padded))
        symbols, next_pos, prev_pos = map(
            memoryview, (padded, np.roll(positions, -1), np.roll(positions, 1))
        )
        merged_ids = memoryview(self._merged)
        get_rank = self._rank_by_key.get
        rank, left = tree.least()
        while rank != self._no_merge:
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            symbols[left], symbols[right] = merged_ids[rank], _TOMBSTONE
            next_pos[left], prev_pos[after] = after, left
            tree.update(right, self._no_merge)
            tree.update(
                before,
                get_rank(symbols[before] * _KEY_BASE + symbols[left], self._no_merge),
            )
            tree.update(
                left,
                get_rank(symbols[left] * _KEY_BASE + symbols[after], self._no_merge),
            )
            rank, left = tree.least()

    def _merge_columns(self, padded: np.ndarray, depth: int) -> None:
        """Apply merges in place to ``padded``, one word per column. The merged id overwrites the pair's left symbol."""
        count = padded.shape[1]
        symbols = padded.reshape(-1)
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -count)
        prev_pos = np.roll(positions, count)
        trees = _SegmentTrees(self._ranks(symbols, symbols[next_pos]), depth, count)
        word_indices = np.arange(count)
        while True:
            ranks, left = trees.least(word_indices)
            active = np.flatnonzero(ranks != self._no_merge)
            if not len(active):
                return
            word_indices = word_indices[active]
            ranks = ranks[active]
            left = left[active]
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            symbols[left], symbols[right] = self._merged[ranks], _TOMBSTONE
            next_pos[left], prev_pos[after] = after, left
            adjacent_symbols = symbols[np.concatenate([before, left, after])]
            new_ranks = self._ranks(
                adjacent_symbols[: -len(word_indices)],
                adjacent_symbols[len(word_indices) :],
            )
            trees.update(word_indices, right, self._no_merge)
            trees.update(word_indices, before, new_ranks[: len(word_indices)])
            trees.update(word_indices, left, new_ranks[len(word_indices) :])


class _SegmentTrees:
    """``count`` interleaved segment trees of equal depth. Leaf ``i`` of tree ``t`` has position ``i * count + t``."""

    def __init__(self, ranks: np.ndarray, depth: int, count: int) -> None:
        self._width, self._count = 1 << depth, count
        self._levels = np.arange(depth + 1)[:, None]
        nodes = np.empty((2 * self._width, count), np.int64)
        nodes[self._width :] = (ranks << 32 | np.arange(len(ranks))).reshape(
            self._width, count
        )
        for level_start in (1 << level for level in reversed(range(depth))):
            children = nodes[2 * level_start : 4 * level_start]
            np.minimum(
                children[::2], children[1::2], out=nodes[level_start : 2 * level_start]
            )
        self._nodes = nodes.reshape(-1)

    def least(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of the given trees."""
        roots = self._nodes[self._count + tree_indices]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per given tree. Each ancestor becomes the minimum of the leaf and the path siblings below it."""
        path = (self._width + positions // self._count) >> self._levels
        values = np.empty(path.shape, np.int64)
        values[0] = ranks << 32 | positions
        values[1:] = self._nodes.take((path[:-1] ^ 1) * self._count + tree_indices)
        for child, parent in zip(values, values[1:], strict=False):
            np.minimum(child, parent, out=parent)
        self._nodes[path * self._count + tree_indices] = values

    def alone(self) -> _SegmentTree:
        """Return a scalar view of the tree. Only valid when ``count`` is 1."""
        return _SegmentTree(self._nodes)


class _SegmentTree:
    """A single segment tree with scalar reads and writes. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = memoryview(nodes)
        self._width = len(nodes) // 2

    def least(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], 1 << 32)

    def update(self, position: int, rank: int) -> None:
        """Set one leaf and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = self._width + position
        value = rank << 32 | position
        while node and nodes[node] != value:
            nodes[node] = value
            if (sibling := nodes[node ^ 1]) < value:
                value = sibling
            node >>= 1
