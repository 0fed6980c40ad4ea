"""Sorting suffixes of bytes by hashes, and finding equal windows with them.

Two suffixes are compared by their common extension: the longest run of bytes that both begin with.
Hashes of all prefixes give the hash of any run at once, so a binary search finds the extension in a few steps,
and the byte after it decides. The suffixes are merge-sorted by such comparisons, many at a time.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from lakeworks.llm.repeats import MIX, run_hashes, symbol_hashes


class _Runs:
    """Hashes of any run of bytes: sums of byte values by powers of an odd number, from the sums of all prefixes."""

    def __init__(self, data: np.ndarray, seed: int):
        powers = np.cumprod(np.full(len(data) + 1, MIX[0]))
        self.sums = np.append(np.uint64(0), np.cumsum(symbol_hashes(np.arange(256), seed)[data] * powers[:-1]))
        self.scale = powers[::-1]  # makes runs comparable wherever they start

    def common(self, a: np.ndarray, b: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """The length of the common extension of the suffixes at ``a`` and at ``b``, ``longest`` at most."""
        found = np.zeros(len(a), np.int64)
        step = 1 << int(longest.max(initial=0)).bit_length() >> 1
        while step:
            at = np.flatnonzero(found + step <= longest)
            here, there = a[at] + found[at], b[at] + found[at]
            found[at[(self.sums[here + step] - self.sums[here]) * self.scale[here]
                     == (self.sums[there + step] - self.sums[there]) * self.scale[there]]] += step
            step >>= 1
        return found


def _next_byte(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """The byte after ``skip`` bytes, or -1 where the suffix ends there."""
    return np.where(skip < lengths, data[np.minimum(starts + skip, len(data) - 1)].astype(np.int64), -1)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each group; returns their order, and how many bytes each shares with the one before it.

    A suffix is ``lengths`` bytes of ``data`` from ``starts``. Groups lie one after another; a group's first suffix shares -1.
    Neighbours are compared byte by byte at the end; if a hash misled, the sort starts again with other hashes.
    """
    total = len(starts)
    place = np.arange(total)
    opens = np.diff(group, prepend=group[:1] - 1) != 0
    heads = np.flatnonzero(opens)
    sizes = np.diff(heads, append=total)
    head, end = np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)
    padded = np.append(data, np.zeros(int(lengths.max(initial=0)) + 1, np.uint8))
    views = np.lib.stride_tricks.sliding_window_view(padded, int(lengths.max(initial=0)) + 1)
    for seed in count(1):
        runs, order, width = _Runs(data, seed), np.arange(total), 1
        while width < sizes.max(initial=0):
            run = (place - head) // width
            own, other = head + run * width, head + (run ^ 1) * width
            low, high = np.minimum(other, end), np.minimum(other + width, end)
            while len(at := np.flatnonzero(low < high)):  # where in the other run does each suffix belong?
                middle = (low[at] + high[at]) // 2
                x, y = order[middle], order[at]
                same = runs.common(starts[x], starts[y], np.minimum(lengths[x], lengths[y]))
                left, right = (_next_byte(data, starts[i], lengths[i], same) for i in (x, y))
                before = (left < right) | (left == right) & (x < y)
                low[at[before]] = middle[before] + 1
                high[at[~before]] = middle[~before]
            merged = np.empty_like(order)
            merged[np.minimum(own, other) + place - own + low - np.minimum(other, end)] = order
            order, width = merged, width * 2
        shared, sorted_right = np.full(total, -1), True
        for at in np.array_split(np.flatnonzero(~opens), total // 4096 + 1):
            x, y = order[at - 1], order[at]
            shared[at] = np.minimum(np.argmin(np.c_[views[starts[x]] == views[starts[y]], np.zeros(len(at), bool)], axis=1),
                                    np.minimum(lengths[x], lengths[y]))
            left, right = (_next_byte(data, starts[i], lengths[i], shared[at]) for i in (x, y))
            sorted_right &= bool((left <= right).all())
        if sorted_right:
            return order, shared


def equal_windows(data: np.ndarray, first: np.ndarray, windows: np.ndarray, minimisers: np.ndarray, window: int,
                  mer: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of all windows that puts equal ones together, and whether each equals the one before it in that order.

    Each piece starts at ``first`` and has ``windows`` windows around its minimiser. Equal windows have it at the same
    distance, so they agree in what precedes it and in what follows. Pieces are sorted by the suffix from the minimiser on, and by
    the reversed text before it. Neighbours' common extensions then tell which pieces agree how far.
    """
    size = windows + window - 1
    pieces = np.arange(len(first))
    hits = np.flatnonzero(run_hashes(symbol_hashes(data), mer).view(np.int64) == np.repeat(minimisers, size)[:len(data) - mer + 1])
    anchor = hits[np.searchsorted(hits, first)]
    reach = anchor - first
    depths = np.arange(window - mer + 1)  # how far a window starts before the minimiser
    agree = []
    for text, starts, lengths, needed in ((data, anchor, size - reach, window - depths), (data[::-1], len(data) - anchor, reach, depths)):
        order, shared = sort_suffixes(text, starts, lengths, minimisers)
        # Pieces that agree as far as needed are neighbours; the first of them names them all.
        names = np.maximum.accumulate(np.where(shared[:, None] < needed, pieces[:, None], 0), axis=0)
        rank = np.empty_like(order)
        rank[order] = pieces
        agree.append((names, rank))
    piece = np.repeat(pieces, windows)
    depth = reach[piece] - (np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows))
    (after, after_rank), (before, before_rank) = agree
    key = (after[after_rank[piece], depth] * len(pieces) + before[before_rank[piece], depth]) * len(depths) + depth
    order = np.argsort(key, kind="stable")
    return order, np.diff(key[order], prepend=-1) == 0
