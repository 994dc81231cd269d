"""Plan sequence packing using only the histogram of piece lengths.

A configuration is a multiset of lengths that fit in one sequence. The configuration linear program (LP) minimizes the
fractional number of sequences whose configurations cover the histogram (Gilmore and Gomory, 1961). It is solved by
multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price that falls as its demand is covered,
and a knapsack solver finds the highest-priced configuration. Runtime depends on the capacity, not the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Maximum fraction of any length's demand covered in one iteration.
_STEP_SIZE = 0.05
# A length's price decays by a factor of e each time this fraction of its demand is covered.
_PRICE_SCALE = 0.5


class Layout(NamedTuple):
    """A packing pattern: ``contents`` holds its (length, count) pairs, and ``sequences`` is how often it is used."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(
    histogram: dict[int, int], capacity: int, resolution: int = 128
) -> list[Layout]:
    """Return layouts that pack exactly the pieces in a histogram of lengths between 1 and ``capacity``.

    The LP quantizes lengths to at most ``resolution`` units per sequence, so it is exact for capacities up to that
    value. The rounding step then uses the original lengths.
    """
    scaled_capacity = min(capacity, resolution)
    demand = np.zeros(scaled_capacity + 1)
    for length, count in histogram.items():
        demand[max(1, round(length * scaled_capacity / capacity))] += count
    unassigned = _UnassignedPieces(histogram, capacity)
    layouts, carry = [], 0.5
    # Carry each fractional remainder to the next configuration, which is the most similar one in this sort order.
    for sizes, amount in sorted(solve_packing_lp(demand).items(), reverse=True):
        num_sequences, carry = divmod(carry + amount, 1)
        layouts += unassigned.take(
            [int((size + 0.5) * capacity / scaled_capacity) for size in sizes],
            int(num_sequences),
        )
    return _repack_underfilled(layouts + unassigned.take_rest(), capacity)


def _repack_underfilled(layouts: list[Layout], capacity: int) -> list[Layout]:
    """Repack the sequences that rounding left underfilled, if doing so reduces the sequence count."""
    full = []
    underfilled = []
    piece_counts = Counter()
    for layout in layouts:
        (
            full
            if sum(length * count for length, count in layout.contents) == capacity
            else underfilled
        ).append(layout)
    for contents, num_sequences in underfilled:
        piece_counts.update(
            {length: count * num_sequences for length, count in contents}
        )
    repacked = _UnassignedPieces(piece_counts, capacity).take_rest()
    return full + min(
        underfilled, repacked, key=lambda plan: sum(layout.sequences for layout in plan)
    )


def solve_packing_lp(demand: np.ndarray) -> dict[tuple[int, ...], float]:
    """Return fractional configuration counts that cover ``demand[size]``. The capacity is ``len(demand) - 1``."""
    sizes = np.arange(len(demand))
    remaining = demand.astype(float)
    amounts = Counter()
    while (has_demand := remaining > 1e-9 * demand).any():
        prices = np.where(
            has_demand,
            sizes * np.exp(remaining / np.maximum(demand, 1) / _PRICE_SCALE),
            0,
        )
        configuration = solve_knapsack(prices)
        used_sizes, counts = np.unique(configuration, return_counts=True)
        amount = (
            np.minimum(
                remaining[used_sizes], np.maximum(_STEP_SIZE * demand[used_sizes], 1)
            )
            / counts
        ).min()
        amounts[configuration] += amount
        remaining[used_sizes] -= amount * counts
    return amounts


def solve_knapsack(prices: np.ndarray) -> tuple[int, ...]:
    """Return the sizes, largest first, that maximize the sum of ``prices[size]`` within capacity ``len(prices) - 1``.

    This is the unbounded knapsack problem. Each dynamic programming pass combines two solutions from the previous
    pass, doubling the maximum number of items.
    """
    capacity = len(prices) - 1
    best, splits = np.maximum.accumulate(prices), []
    while True:
        # Entry (r, s) is the best value for capacity s plus the best value for capacity r - s.
        combined = (
            best
            + sliding_window_view(
                np.append(best[::-1], np.full(capacity, -np.inf)), len(best)
            )[::-1]
        )
        split = combined.argmax(axis=1)
        new_best = combined[np.arange(len(best)), split]
        if (new_best <= best * (1 + 1e-12)).all():
            break
        best = new_best
        splits.append(split.tolist())
    capacities = [capacity]
    for split in reversed(splits):
        capacities = [
            part
            for cap in capacities
            for part in (split[cap], cap - split[cap])
            if part
        ]
    items = (int(prices[: cap + 1].argmax()) for cap in capacities)
    return tuple(sorted(filter(None, items), reverse=True))


class _UnassignedPieces:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self._counts = {length: count for length, count in histogram.items() if count}
        self._lengths = sorted(self._counts)
        self._capacity = capacity

    def take(self, slots: list[int], num_sequences: int) -> list[Layout]:
        """Fill up to ``num_sequences`` sequences. Each layout but the last exhausts a length, so few are produced."""
        layouts = []
        while num_sequences and self._lengths:
            contents = self._best_fit(slots)
            copies = min(
                num_sequences,
                *(self._counts[length] // count for length, count in contents.items()),
            )
            for length, count in contents.items():
                self._counts[length] -= copies * count
                if not self._counts[length]:
                    self._lengths.remove(length)
            layouts.append(Layout(tuple(contents.items()), copies))
            num_sequences -= copies
        return layouts

    def take_rest(self) -> list[Layout]:
        """Pack all remaining pieces using best fit only."""
        return self.take([], sum(self._counts.values()))

    def _best_fit(self, slots: list[int]) -> Counter:
        """Fill one sequence with the longest available piece for each slot but the last, then for any free space."""
        contents, free_space = Counter(), self._capacity
        for slot in [self._capacity, *slots[1:-1]]:
            if length := self._longest(min(slot, free_space), contents):
                contents[length] += 1
                free_space -= length
        while length := self._longest(free_space, contents):
            count = min(free_space // length, self._counts[length] - contents[length])
            contents[length] += count
            free_space -= count * length
        return contents

    def _longest(self, max_length: int, used_counts: Counter) -> int:
        for index in reversed(range(bisect_right(self._lengths, max_length))):
            if self._counts[length := self._lengths[index]] > used_counts[length]:
                return length
        return 0
