"""Token ids of whole text columns with the tokenizers library, each distinct word encoded once.

BPE never merges across the pre-tokenizer's cuts.  Some of these cuts are
plain from the bytes: before white space that follows other text, and between
an ASCII letter and ASCII punctuation.  Texts are cut there, each distinct
piece of a task is encoded once, and the ids are put together by array lookups,
which gives the ids of encoding every text as a whole.  Texts that hold white
space outside ASCII or a special token's string are encoded directly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.bytetext import LOWER, WHITE, SpanHasher, ranges, text_slices
from sheetwise.session import ship_package

#: Distinct pieces whose ids a task keeps at once.
CACHED_PIECES = 1_500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c != 0x27]] = True
#: White space outside ASCII.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                          0x3000)]


class TokenEncoder:
    """Encodes string columns; keeps the ids of the pieces it has seen."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, "rb") as file:
            raw = file.read()
        self._tokenizer = Tokenizer.from_buffer(raw)
        settings = json.loads(raw)
        steps = settings.get("normalizer") or {}
        kinds = {s["type"] for s in steps.get("normalizers", [steps]) if s}
        self._fold = "Lowercase" in kinds
        # A special token parts the pieces of one input as if each were an input of its own.
        self._between = next(((t["content"], t["id"]) for t in settings["added_tokens"] if t["special"] and not (
            t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"])), None)
        self._odd = _WIDE_SPACES + [t["content"].encode() for t in settings["added_tokens"]]
        self._odd_lead = np.zeros(256, dtype=bool)
        self._odd_lead[[s[0] for s in self._odd]] = True
        self._forget()

    def _forget(self) -> None:
        self._known, self._slot = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has; no piece affects another."""
        if self._between:
            text, mark = self._between
            ids = np.array(self._tokenizer.encode(text.join(pieces), add_special_tokens=False).ids, np.int32)
            ends = np.append(np.flatnonzero(ids == mark), len(ids))
            if len(ends) == len(pieces):  # else a piece holds the mark itself
                return ids[ids != mark], np.diff(ends, prepend=-1) - 1
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter((i for one in found for i in one), np.int32), np.array(list(map(len, found)), np.int64)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode pieces not seen before."""
        if len(self._known) + len(hashes) > CACHED_PIECES:
            self._forget()
        sizes = ends - starts
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        pieces = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts, sizes)])).to_pylist()
        ids, counts = zip(*(self._encoded(pieces[at: at + 1024]) for at in range(0, len(pieces), 1024)))
        slots = np.arange(len(sizes)) + len(self._bounds) - 1
        self._ids = np.concatenate([self._ids, *ids])
        self._bounds = np.concatenate((self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(counts))))
        at = np.searchsorted(self._known, hashes)
        self._known, self._slot = np.insert(self._known, at, hashes), np.insert(self._slot, at, slots)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece its place in the kept ids, and the first piece of each row."""
        white, cut = WHITE[data], np.zeros(len(data), dtype=bool)
        cut[1:] = (white[1:] & ~white[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = SpanHasher(LOWER[data] if self._fold else data)(starts, ends)
        found, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        for _ in range(2):
            at = np.minimum(np.searchsorted(self._known, found), max(len(self._known) - 1, 0))
            new = self._known[at] != found if len(self._known) else np.ones(len(found), dtype=bool)
            if not new.any():
                break
            if len(self._known) + int(new.sum()) > CACHED_PIECES:
                self._forget()
                new[:] = True
            self._learn(found[new], data, starts[first[new]], ends[first[new]])
        return self._slot[at][inverse], np.searchsorted(starts, offsets)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields (first row, ids, bounds of each row's ids) for runs of rows."""
        for row, _, data, offsets in text_slices(column):
            if len(data) == 0:
                yield row, np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
                continue
            slots, first = self._pieces(data, offsets)
            counts = self._bounds[slots + 1] - self._bounds[slots]
            ids = self._ids[ranges(self._bounds[slots], counts)]
            bounds = np.concatenate(([0], np.cumsum(counts)))[first]
            odd = self._odd_rows(data, offsets)
            if len(odd):
                parts = np.split(ids, bounds[1:-1])
                for k in odd:
                    text = data[offsets[k]: offsets[k + 1]].tobytes().decode()
                    parts[k] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
                ids, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
            yield row, ids, bounds

    def _odd_rows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows that must be encoded as a whole."""
        odd = [at for at in np.flatnonzero(self._odd_lead[data])
               if any(data[at: at + len(s)].tobytes() == s for s in self._odd if s[0] == data[at])]
        return np.unique(np.searchsorted(offsets, odd, side="right") - 1) if odd else np.empty(0, np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    return TokenEncoder(path)


def id_type(path: str) -> str:
    """The narrowest unsigned type that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def token_table(docs: DataFrame, path: str, end_id: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens, ids) of every document; ids are little-endian bytes of ``id_type`` and end with ``end_id``."""
    kind = id_type(path)

    def encode(batches):
        for batch in batches:
            for row, ids, bounds in encoder(path).encode(batch.column(1)):
                ids = np.insert(ids, bounds[1:], end_id).astype(kind)
                bounds = bounds + np.arange(len(bounds))
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
                    None, pa.py_buffer((bounds * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(packed)), pa.array(np.diff(bounds)), packed],
                    ["id", "n_tokens", "ids"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        encode, "id long, n_tokens long, ids binary")
