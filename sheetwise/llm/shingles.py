"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from sheetwise.llm.bytetext import LOWER, SpanHasher, mix64, words

SHINGLE_WORDS = 5
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted within the row, and the rows' bounds.

    Words are lower-cased (A-Z only) and split at ASCII white space.  A row of
    fewer than ``size`` words has its whole word sequence as its only shingle;
    a row without words has none.
    """
    starts, ends, first = words(data, offsets)
    n_rows, counts = len(offsets) - 1, np.diff(first)
    hashed = SpanHasher(LOWER[data])(starts, ends)
    grams = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    row = np.repeat(np.arange(n_rows), grams)
    at = np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams) + np.repeat(first[:-1], grams)
    length = np.minimum(counts, size)[row]
    padded = np.concatenate((hashed, np.zeros(size, np.uint64)))
    value = length.astype(np.uint64)
    for k in range(size):
        value = mix64(value * _STEP + np.where(k < length, padded[at + k], np.uint64(0)))
    order = np.lexsort((value, row)) if n_rows > 1 else np.argsort(value)
    value, row = value[order], row[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(n_rows + 1))
