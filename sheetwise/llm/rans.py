"""Range asymmetric numeral system for blocks of token ids.

All blocks share one static frequency table.  A block deals its ids to lanes:
id i belongs to lane i mod lanes.  Each lane has a coder state of its own, so
one array operation codes an id of every lane; the lanes' output words are
interleaved in one stream.  The states are kept at checkpoints, from each of
which decoding can start, and every block ends with a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20
#: Ids of each lane between checkpoints, and lanes of a full block.
CHECKPOINT_STEPS, MAX_LANES = 256, 1024

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"IDB1"


class FrequencyTable:
    """Frequencies of ids, scaled to a sum of 2**SCALE_BITS, at least 1 for each id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        ids, counts = np.asarray(ids)[order], np.asarray(counts, dtype=np.float64)[order]
        room = (1 << SCALE_BITS) - len(ids)
        if room < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} different ids")
        scaled = 1 + np.floor(counts / max(counts.sum(), 1) * room).astype(np.int64)
        if len(ids):
            scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
        self.ids = ids
        self.size = scaled.astype(np.uint64)
        self.first = (np.cumsum(scaled) - scaled).astype(np.uint64)

    @cached_property
    def _place(self) -> np.ndarray:
        place = np.zeros(int(self.ids.max()) + 1, dtype=np.int64)
        place[self.ids] = np.arange(len(self.ids))
        return place

    @cached_property
    def _owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.size.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """One block; every id must be in the table."""
        lanes = min(MAX_LANES, max(1, len(ids) // CHECKPOINT_STEPS))
        steps = -(-len(ids) // lanes)
        place = self._place[ids]
        state = np.full(lanes, _LOW)
        words, checkpoints, written = [], [], 0
        scale = np.uint64(SCALE_BITS)
        for step in range(steps - 1, -1, -1):
            now = place[step * lanes: (step + 1) * lanes]
            size, x = self.size[now], state[: len(now)]
            full = x >= size << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
                written += len(words[-1])
                x = np.where(full, x >> _WORD, x)
            whole = x // size
            state[: len(now)] = (whole << scale) + (x - whole * size) + self.first[now]
            if step % CHECKPOINT_STEPS == 0:
                checkpoints.append(struct.pack("<I", written) + state.astype("<u8").tobytes())
        body = b"".join(checkpoints[::-1]) + b"".join(w.tobytes() for w in words)
        head = _HEAD.pack(_MAGIC, len(ids), lanes, written, zlib.crc32(ids.astype("<u4").tobytes()))
        return head + struct.pack("<I", zlib.crc32(body)) + body

    def decode(self, block: bytes, checkpoint: int | None = None) -> np.ndarray:
        """The ids of a block, or those between one checkpoint and the next.

        Raises ValueError if the block is damaged.
        """
        if len(block) < _HEAD.size + 4 or block[:4] != _MAGIC:
            raise ValueError("not a block of token ids")
        _, n_ids, lanes, n_words, checksum = _HEAD.unpack_from(block)
        body = memoryview(block)[_HEAD.size + 4:]
        if zlib.crc32(body) != struct.unpack_from("<I", block, _HEAD.size)[0]:
            raise ValueError("damaged block of token ids")
        steps = -(-n_ids // lanes)
        first, last = (0, steps) if checkpoint is None else (
            checkpoint * CHECKPOINT_STEPS, min(steps, (checkpoint + 1) * CHECKPOINT_STEPS))
        kept = 4 + 8 * lanes
        words = np.frombuffer(body, "<u4", n_words, -(-steps // CHECKPOINT_STEPS) * kept)
        out = np.empty(min(n_ids, last * lanes) - first * lanes, dtype=np.int64)
        if not len(out):
            return self.ids[:0]
        at = struct.unpack_from("<I", body, first // CHECKPOINT_STEPS * kept)[0]
        state = np.frombuffer(body, "<u8", lanes, first // CHECKPOINT_STEPS * kept + 4).copy()
        scale, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for step in range(first, last):
            to = out[(step - first) * lanes: (step - first + 1) * lanes]
            x = state[: len(to)]
            slot = x & mask
            to[:] = owner = self._owner[slot]
            x = self.size[owner] * (x >> scale) + slot - self.first[owner]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | words[at - len(short): at]
            at -= len(short)
            state[: len(to)] = x
        ids = self.ids[out]
        if checkpoint is None and zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("block of token ids fails its checksum")
        return ids
