"""Repeated substrings of a minimum length by interval expansion on a Burrows-Wheeler transform.

Starting from the interval of all suffixes, breadth-first backward extension
meets every boundary between neighbouring suffixes in the order of their common
prefix length.  It stops at the minimum length: boundaries not met by then lie
between suffixes that share at least that much.
"""

from __future__ import annotations

import numpy as np

from sheetwise.llm.bytetext import ranges

#: Longest interval that is read entry by entry.
READ_THROUGH = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in sorted order, by prefix doubling."""
    n, length = len(text), 7  # as many characters as fit a 64-bit key
    padded = np.concatenate((text.astype(np.int64) + 1, np.zeros(length, np.int64)))
    key = padded[:n].copy()
    for k in range(1, length):
        key = key * 257 + padded[k: n + k]
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:n])
    rank = np.zeros(n + 1, np.int64)  # a suffix's rank is where its group of ties starts, plus 1
    rank[order] = np.repeat(first, np.diff(np.append(first, n))) + 1
    while True:
        group = rank[order]
        tied = np.zeros(n + 1, dtype=bool)
        tied[1:n] = group[1:] == group[:-1]
        at = np.flatnonzero(tied[:-1] | tied[1:])
        if not len(at):
            return order
        following = rank[np.minimum(order[at] + length, n)]
        key = group[at] * (n + 1) + following
        by = np.argsort(key)
        order[at], key = order[at[by]], key[by]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[at]] = at[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
        length *= 2


def shared_prefix_runs(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and for each of its entries the number of its run.

    Neighbouring suffixes are in one run if they share at least ``least`` bytes.
    """
    order, n = suffix_array(text), len(text)
    if not n:
        return order, order
    # The end of the text counts as a character of its own, below all others.
    last = np.where(order > 0, text[order - 1].astype(np.int16) + 1, 0)
    last = np.concatenate((text[-1:].astype(np.int16) + 1, last))  # row 0 is the empty suffix
    by_character = np.argsort(last, kind="stable")
    step = np.empty(n + 1, np.int64)
    step[by_character] = np.arange(n + 1)
    same = last[by_character[1:]] == last[by_character[:-1]]
    before, after = np.full(n + 1, -1), np.full(n + 1, n + 1)
    before[by_character[1:][same]] = by_character[:-1][same]
    after[by_character[:-1][same]] = by_character[1:][same]
    boundary = np.zeros(n + 2, dtype=bool)
    boundary[[0, n + 1]] = True
    low, high = np.array([0]), np.array([n + 1])
    edges = np.flatnonzero(np.concatenate(([True], ~same, [True])))
    for _ in range(least):
        # One new interval per interval and character in it, from its first to its last occurrence.
        # Short intervals are read through; in long ones each character's sorted places are searched.
        sizes = high - low
        short = sizes <= READ_THROUGH
        at = ranges(low[short], sizes[short])
        new_low = [step[at[before[at] < np.repeat(low[short], sizes[short])]]]
        new_high = [step[at[after[at] >= np.repeat(high[short], sizes[short])]] + 1]
        for a, b in zip(edges[:-1], edges[1:]) if not short.all() else ():
            from_, to = (a + np.searchsorted(by_character[a:b], bound[~short]) for bound in (low, high))
            new_low.append(from_[to > from_])
            new_high.append(to[to > from_])
        new_low, new_high = np.sort(np.concatenate(new_low)), np.sort(np.concatenate(new_high))
        new = ~boundary[new_high]
        low, high = new_low[new], new_high[new]
        boundary[high] = True
        if not len(low):
            break
    return order, np.cumsum(boundary[1: n + 1])
