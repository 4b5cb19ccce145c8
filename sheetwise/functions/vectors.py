"""Vector columns: validity checks, distances, and an offline text embedder."""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 384


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite_array(c) -> Column:
    """No element is NaN or infinite."""
    return F.forall(_col(c), lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & x.isNotNull())


def is_valid_vector(c, dim: int = DIM) -> Column:
    """Non-null, exactly ``dim`` elements, all finite."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & (F.size(col) == dim) & is_finite_array(col), F.lit(False))


def has_width(c, dim: int = DIM) -> Column:
    """Non-null with exactly ``dim`` elements (finiteness not checked)."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & (F.size(col) == dim), F.lit(False))


def invalid_reason(c, dim: int = DIM) -> Column:
    """Null for a valid vector, else ``missing``, ``width N`` or ``non-finite``."""
    col = _col(c)
    return (F.when(col.isNull(), "missing")
            .when(F.size(col) != dim, F.concat(F.lit("width "), F.size(col).cast("string")))
            .when(~is_finite_array(col), "non-finite"))


def squared_l2(a, b) -> Column:
    """Squared Euclidean distance of two arrays, summed in double precision."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) ** 2)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


class HashingEmbedder:
    """Signed feature hashing of word tokens, L2-normalised.

    An offline stand-in for a text embedding model (Weinberger et al., 2009):
    vectors measure word overlap, not meaning.  Callers pass their own model
    with the same interface: ``__call__(list[str]) -> np.ndarray``.
    """

    def __init__(self, dim: int = DIM):
        self.dim = dim
        self._token = re.compile(r"\w+", re.UNICODE)

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            if not text:
                continue
            for tok in self._token.findall(text.lower()):
                h = zlib.crc32(tok.encode("utf-8"))
                out[i, h % self.dim] += 1.0 if (h >> 31) & 1 == 0 else -1.0
            norm = float(np.linalg.norm(out[i]))
            if norm > 0:
                out[i] /= norm
        return out


@lru_cache(maxsize=1 << 18)
def _place(word: str, dim: int) -> int:
    return int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % dim


class WordCountEmbedder:
    """Counts of ASCII words and digits at hashed places, scaled to length 1; a text without any is all zeros.

    An offline stand-in like ``HashingEmbedder``.  Its counts have no sign, so
    texts that share a word are always nearer than texts that share none.
    """

    def __init__(self, dim: int = DIM):
        self.dim = dim

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim))
        for i, text in enumerate(texts):
            for word in re.findall("[A-Za-z0-9]+", text):
                out[i, _place(word.lower(), self.dim)] += 1
            out[i] /= np.linalg.norm(out[i]) or 1.0
        return out
