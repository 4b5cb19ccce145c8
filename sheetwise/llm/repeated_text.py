"""Removes passages of at least PASSAGE bytes that also start earlier in the corpus.

Only a small part of a corpus can hold repeats, and cheap anchors find it: in
every window of PASSAGE bytes the KEY-byte string with the smallest hash is the
anchor, so equal windows have equal anchors.  The windows that share an anchor
place form a segment.  Where all segments of an anchor are equal, all but the
earliest repeat it.  Where they differ, their texts go to a Burrows-Wheeler
transform whose intervals are expanded up to PASSAGE bytes, which tells exactly
which windows are equal.  If one anchor has more text than a task should hold,
its windows are grouped by hash instead, which combines before it shuffles.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bitfilter import FILTER_BITS, as_array, mark, maybe_in, slot_of
from sheetwise.llm.bytetext import SpanHasher, ranges, text_slices
from sheetwise.llm.interval_expansion import shared_prefix_runs
from sheetwise.session import new_run_dir, ship_package

PASSAGE, KEY = 100, 32
#: Bytes of segments that one transform holds, on average and for one anchor at most.
BATCH_BYTES, ANCHOR_BYTES = 1 << 20, 2 << 20

#: Where a segment lies, in corpus order.  ``unnamed`` tells texts without an id apart and is null for all others.
PLACE = ["id", "unnamed", "start"]

_PART = 1 << 23


def _texts(docs: DataFrame, text: str, id_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"),
                       F.when(F.col(id_col).isNull(), F.xxhash64(text)).alias("unnamed"))


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, end and hash of every segment; starts and ends are positions in ``data``."""
    found = []
    for part in range(0, max(len(data) - PASSAGE + 1, 0), _PART):  # longer texts in parts that share their edges
        piece = data[part: part + _PART + PASSAGE - 1]
        n, width = len(piece), PASSAGE - KEY + 1
        at = np.arange(n - KEY + 1)
        hashed = SpanHasher(piece)
        keys = hashed(at, at + KEY)
        # The least hash in each window, by running minima over blocks of the window's width; the place breaks ties.
        ranked = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
        ranked[: len(keys)] = (keys & ~np.uint64(0xFFFFFF)) | at.astype(np.uint64)
        blocks = ranked.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - PASSAGE + 1
        anchor = (np.minimum(behind[:windows], ahead[width - 1: width - 1 + windows]) & np.uint64(0xFFFFFF)).astype(np.int64)
        inside = np.ones(windows + PASSAGE, dtype=bool)
        inside[ranges(np.maximum(offsets[1:-1] - part - PASSAGE + 1, 0).clip(0, windows),
                      (offsets[1:-1] - part).clip(0, windows)
                      - np.maximum(offsets[1:-1] - part - PASSAGE + 1, 0).clip(0, windows))] = False
        valid = np.flatnonzero(inside[:windows])
        if not len(valid):
            continue
        row = np.searchsorted(offsets, valid + part, side="right")
        new = np.concatenate(([True], (np.diff(anchor[valid]) != 0) | (np.diff(row) != 0)))
        first = valid[new]
        last = np.append(valid[np.flatnonzero(new)[1:] - 1], valid[-1]) + PASSAGE
        found.append((keys[anchor[first]], first + part, last + part, hashed(first, last)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (
        np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))


_COLUMNS = "anchor long, segment long, id long, unnamed long, start long, size long"


def _scan(texts: DataFrame, wanted=None, with_text: bool = False) -> DataFrame:
    """Segments of all texts, or those that the broadcast filter ``wanted`` may hold.

    The filter goes by anchor, or, for segments with their text, by segment and document.
    """
    names = [c.split()[0] for c in _COLUMNS.split(", ")] + ["text"] * with_text

    def scan(batches):
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(1)):
                anchor, start, end, segment = _segments(data, offsets)
                rows = np.searchsorted(offsets, start, side="right") - 1
                if wanted is not None:
                    key = anchor ^ segment if with_text else anchor
                    slot = (key & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hit = (wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                    anchor, start, end, segment, rows = (c[hit] for c in (anchor, start, end, segment, rows))
                columns = [pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)),
                           *(batch.column(k).take(pa.array(rows + row)) for k in (0, 2)),
                           pa.array(start - offsets[rows]), pa.array(end - start)]
                if with_text:
                    columns.append(pa.array([data[a:b].tobytes() for a, b in zip(start, end)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(scan, _COLUMNS + ", text binary" * with_text)


def _anchor_counts(texts: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                anchor, n = np.unique(_segments(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def _later_copies(found: DataFrame, key: list[str]) -> DataFrame:
    """Place and size of all rows that have an equal ``key`` at an earlier place."""
    first = found.groupBy(*key).agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(first, key).where(F.struct(*PLACE) > F.col("first")).select(*PLACE, "size")


def _repeats_by_expansion(segments: DataFrame, batches: int) -> DataFrame:
    """Place and size of the windows' runs that repeat an earlier segment's, for whole groups of an anchor."""
    def expand(table):
        # A row that was delivered twice is one text.
        table = table.select([*PLACE, "text"]).group_by([*PLACE, "text"], use_threads=False).aggregate([])
        table = table.take(pc.sort_indices(table, [(c, "ascending") for c in PLACE], null_placement="at_start"))
        texts = table.column("text").to_pylist()
        sizes = np.array([len(t) for t in texts])
        first = np.cumsum(sizes) - sizes
        order, run = shared_prefix_runs(np.frombuffer(b"".join(texts), np.uint8), PASSAGE)
        owner = np.repeat(np.arange(len(texts)), sizes)
        # Only whole windows count; texts lie in corpus order, so a run's smallest position is its earliest window.
        whole = order < (first + sizes)[owner[order]] - PASSAGE + 1
        order, run = order[whole], run[whole]
        earliest = np.full(int(run.max()) + 1, len(owner))
        np.minimum.at(earliest, run, order)
        again = np.sort(order[order > earliest[run]])
        new = np.concatenate(([True], (np.diff(again) != 1) | (np.diff(owner[again]) != 0)))[: len(again)]
        at = again[new]
        until = np.append(again[np.flatnonzero(new)[1:] - 1], again[-1:])
        return pa.table({"id": table.column("id").take(pa.array(owner[at])),
                         "unnamed": table.column("unnamed").take(pa.array(owner[at])),
                         "start": pa.array(table.column("start").to_numpy()[owner[at]] + at - first[owner[at]]),
                         "size": pa.array(until - at + PASSAGE)})

    return (segments.withColumn("batch", F.pmod(F.xxhash64("anchor"), F.lit(batches)))
            .repartition(batches, "batch").groupBy("batch")  # few bytes, much work: not to be coalesced
            .applyInArrow(expand, "id long, unnamed long, start long, size long"))


def _windows(segments: DataFrame) -> DataFrame:
    """(low, high, id, unnamed, start, size) of every window of the segments, keyed by two hashes."""
    def cut(batches):
        for batch in batches:
            for row, text in enumerate(batch.column(2).to_pylist()):
                data = np.frombuffer(text, np.uint8)
                at = np.arange(len(data) - PASSAGE + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(SpanHasher(data)(at, at + PASSAGE).view(np.int64)),
                     pa.array(SpanHasher(data ^ 0x55)(at, at + PASSAGE).view(np.int64)),
                     *(batch.column(k).take(pa.array(np.full(len(at), row))) for k in (0, 3)),
                     pa.array(batch.column(1)[row].as_py() + at), pa.array(np.full(len(at), PASSAGE))],
                    ["low", "high", *PLACE, "size"])

    return segments.select("id", "start", "text", "unnamed").mapInArrow(
        cut, "low long, high long, id long, unnamed long, start long, size long")


def find_repeats(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                 anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """(id, unnamed, start, size) of byte ranges covered by passages that start earlier in the corpus; ranges may overlap.

    The corpus is ordered by id.  Rows need different ids: rows that repeat one
    count as the same text.  Rows without an id come first, ordered by
    ``unnamed``, a hash of their text; equal ones count as the same text.
    """
    ship_package(spark)
    home = new_run_dir(spark, "repeated_text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    def broadcast(key, name: str):
        slots = key.select(F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
        return spark.sparkContext.broadcast(as_array(stored(mark(slots), name), FILTER_BITS))

    texts = _texts(docs, text, id_col)
    shared = _anchor_counts(texts).where("n > 1").select(F.col("anchor").alias("key"))
    found = stored(_scan(texts, broadcast(shared, "anchors")), "segments")
    copies = _later_copies(found, ["anchor", "segment"])

    kinds = found.groupBy("anchor", "segment").agg(F.min(F.struct(*PLACE)).alias("first"), F.max("size").alias("size"))
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("size").alias("bytes")).where("kinds > 1")
    kinds = stored(kinds.join(mixed, "anchor").select("anchor", "segment", "first.*", "bytes", "size"), "kinds")
    wanted = broadcast(kinds.select(F.col("anchor").bitwiseXOR(F.col("segment")).alias("key")), "kind-filter")
    key = ["anchor", "segment", *PLACE]
    first = kinds.select("bytes", *(F.col(c).alias(f"_{c}") for c in key))
    at_first = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    segments = stored(_scan(texts, wanted, with_text=True).join(first, at_first).select(*key, "size", "text", "bytes"), "texts")
    small = segments.where(F.col("bytes") <= anchor_bytes)
    total = small.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    expanded = _repeats_by_expansion(small.select("anchor", *PLACE, "text"), total // BATCH_BYTES + 1)
    large = _later_copies(stored(_windows(segments.where(F.col("bytes") > anchor_bytes)), "windows"), ["low", "high"])
    return copies.unionByName(expanded).unionByName(large)


def remove_repeats(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                   anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the bytes that stay.

    Texts are UTF-8 bytes; passages end with their document.  Every byte that
    an earlier passage covers goes.  A null text counts as empty.
    """
    home = new_run_dir(spark, "repeated_text")
    (find_repeats(spark, docs, text, id_col, anchor_bytes).groupBy("id", "unnamed")
     .agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("ranges")).write.parquet(f"{home}/ranges"))
    found = spark.read.parquet(f"{home}/ranges")
    mark(found.select(slot_of(F.col("id")).alias("slot"))).write.parquet(f"{home}/changed")
    probed = maybe_in(_texts(docs, text, id_col), slot_of(F.col("id")), spark.read.parquet(f"{home}/changed"), "maybe")

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, at, removed = (text or "").encode(), [], 0, 0
                end = -1
                for span in spans or []:
                    start = span["start"]
                    if start > end:  # neighbouring ranges make one span
                        removed += 1
                    kept.append(data[at: max(at, start)])
                    at = end = max(at, end, start + span["size"])
                left = b"".join(kept) + data[at:]
                rows.append((doc, len(data), len(data) - len(left), removed, hashlib.sha256(left).hexdigest(), left))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string(), pa.binary()])], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    no_ranges = F.lit(None).cast(found.schema["ranges"].dataType)
    of_text = F.col("id").eqNullSafe(F.col("_id")) & F.col("unnamed").eqNullSafe(F.col("_unnamed"))
    joined = probed.where("maybe").join(found.withColumnsRenamed({"id": "_id", "unnamed": "_unnamed"}), of_text, "left")
    pieces = probed.where("not maybe").select("id", "text", no_ranges.alias("ranges")).unionByName(
        joined.select("id", "text", "ranges"))
    return pieces.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
