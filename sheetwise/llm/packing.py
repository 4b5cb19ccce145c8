"""Packs documents into training sequences next to lexically similar ones.

Documents are dealt to shards of a bounded number of tokens by their content:
a tree, fitted to sketches of a sample, halves the corpus again and again where
its term weights vary most, so similar documents meet.  Each shard holds
a BM25 inverted index over token ids, with document frequencies counted over
the whole corpus.  The first unused document seeds a window; the index returns
its unused neighbours, best first, which fill the window.  The one that no
longer fits is cut, and its rest goes back to the pool, so windows are full.
What is left at the end of a shard becomes sequences of powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.tokens import id_type, token_table
from sheetwise.session import new_run_dir

#: Tokens of one shard, on average.  A longer document only makes its shard larger.
SHARD_TOKENS = 1 << 21
WINDOW = 2048
#: Numbers in a document's sketch, sampled documents for each shard, and sampled documents in all.
SKETCH, SAMPLED, MOST_SAMPLED = 64, 64, 1 << 18
#: Documents whose tokens are counted or sketched at once.
PORTION = 2048
#: The usual BM25 constants: saturation of term counts, weight of length.
K1, B = 1.2, 0.75
#: Postings are rebuilt when fewer than this part of their documents is unused.
SHRINK = 0.9
#: Neighbours that are sorted at first.
NEAREST = 24

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since the arrays over their tokens take many times their size."""
    for batch in batches:
        yield from (batch.slice(at, PORTION) for at in range(0, len(batch), PORTION))


def _term_counts(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, count) of every distinct term of every token list."""
    # Document and term are sorted as one number, which is half as wide where both fit in 32 bits.
    narrow = len(lists) <= 1 << 16 and all(x.dtype == np.uint16 for x in lists)
    kind, bits = (np.uint32, 16) if narrow else (np.int64, 32)
    pair = np.repeat(np.arange(len(lists), dtype=kind) << kind(bits), [len(x) for x in lists])
    pair |= np.concatenate([np.empty(0, kind), *lists], dtype=kind, casting="unsafe")
    pair.sort()
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    count, pair = np.diff(first, append=len(pair)), pair[first]
    return (pair >> kind(bits)).astype(np.int64), (pair & kind((1 << bits) - 1)).astype(np.int64), count


def _term_weights(lists: list[np.ndarray], documents_with: np.ndarray, documents: int,
                  mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, BM25 weight) of every distinct term of every token list."""
    doc, term, count = _term_counts(lists)
    length = np.array([len(x) for x in lists])
    rarity = np.log1p((documents - documents_with + 0.5) / (documents_with + 0.5))
    return doc, term, rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[doc] / max(mean_length, 1)))


def _sketches(lists: list[np.ndarray], corpus: tuple[np.ndarray, int, float]) -> np.ndarray:
    """Random projections of the documents' term weights: similar documents get similar rows of unit length."""
    doc, term, weight = _term_weights(lists, *corpus)
    signs = np.random.default_rng(0).integers(0, 2, (len(corpus[0]), SKETCH), np.int8) * np.float32(2) - 1
    bounds, weight = np.searchsorted(doc, np.arange(len(lists) + 1)), weight.astype(np.float32)
    rows = np.array([weight[a:b] @ signs[term[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]).reshape(-1, SKETCH)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class ShardTree:
    """Deals sketches to ``shards`` shards of about equal tokens; equal sketches that overfill one share several."""

    def __init__(self, sketches: np.ndarray, tokens: np.ndarray, shards: int):
        self._axes, self._bounds, self._next, self._shards = [], [], [], []
        open_nodes = [(np.arange(len(sketches)), 0, shards, None)]
        while open_nodes:
            rows, first, count, parent = open_nodes.pop()
            node = len(self._bounds)
            if parent:
                self._next[parent[0]][parent[1]] = node
            self._axes.append(np.zeros(SKETCH))
            self._bounds.append(0.0)
            self._next.append([node, node])
            self._shards.append((first, count))
            if count == 1 or len(rows) < 2:
                continue
            axis = np.linalg.eigh(np.cov(sketches[rows].T))[1][:, -1]
            levels, level = np.unique(np.round(sketches[rows] @ axis, 5), return_inverse=True)
            if len(levels) == 1:
                continue
            share = np.cumsum(np.bincount(level, tokens[rows])) / tokens[rows].sum()
            cut = int(np.abs(share[:-1] - count // 2 / count).argmin())
            low = min(max(round(share[cut] * count), 1), count - 1)
            self._axes[node], self._bounds[node] = axis, (levels[cut] + levels[cut + 1]) / 2
            open_nodes += [(rows[level <= cut], first, low, (node, 0)), (rows[level > cut], first + low, count - low, (node, 1))]
        self._axes, self._bounds, self._next, self._shards = (
            np.array(x) for x in (self._axes, self._bounds, self._next, self._shards))

    def __call__(self, sketches: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The shard of each sketch; ``spread``, any numbers, picks one where several share a place."""
        at = np.zeros(len(sketches), np.int64)
        while True:
            right = np.einsum("ij,ij->i", sketches, self._axes[at]) > self._bounds[at]
            after = self._next[at, right.astype(np.int64)]
            if (after == at).all():
                return self._shards[at, 0] + spread % self._shards[at, 1]
            at = after


class Bm25Index:
    """Postings of one shard's documents; scores fall with ``documents_with``, a term's count over the corpus."""

    def __init__(self, lists: list[np.ndarray], documents_with: np.ndarray, documents: int, mean_length: float):
        doc, term, weight = _term_weights(lists, documents_with, documents, mean_length)
        order = np.argsort(term, kind="stable")
        self._doc, self._weight = doc[order], weight[order]
        self._first = np.searchsorted(term[order], np.arange(len(documents_with) + 1))
        self._terms, self._bounds = term, np.searchsorted(doc, np.arange(len(lists) + 1))
        self._size = self._held = len(lists)

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """The ``unused`` documents, the most similar to ``seed`` first, ties by position."""
        if len(unused) < SHRINK * self._held:
            self._keep(unused)
        terms = self._terms[self._bounds[seed]: self._bounds[seed + 1]]
        lists = [slice(a, b) for a, b in zip(self._first[terms].tolist(), self._first[terms + 1].tolist())]
        scores = np.bincount(np.concatenate([self._doc[x] for x in lists]),
                             np.concatenate([self._weight[x] for x in lists]), self._size)[unused]
        # Few neighbours fill a window, so the others are sorted only when they are asked for.
        least = np.partition(scores, -NEAREST)[-NEAREST] if len(scores) > NEAREST else 0.0
        for part in (np.flatnonzero(scores >= least), np.flatnonzero(scores < least)):
            yield from unused[part[np.argsort(-scores[part], kind="stable")]].tolist()

    def _keep(self, docs: np.ndarray) -> None:
        """Drop all other documents from the postings, which changes no score of these."""
        wanted = np.zeros(self._size, bool)
        wanted[docs] = True
        kept = wanted[self._doc]
        self._first = np.concatenate(([0], np.cumsum(kept)))[self._first]
        self._doc, self._weight, self._held = self._doc[kept], self._weight[kept], len(docs)


def pack_shard(lists: list[np.ndarray], index: Bm25Index, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of ``lists`` once."""
    sequences, used = [], np.array([len(x) // window * window for x in lists])
    size = np.array([len(x) for x in lists])
    for doc, end in enumerate(used):
        sequences += [[(doc, start, window)] for start in range(0, end, window)]
    for seed in range(len(lists)):
        while used[seed] < size[seed]:
            taken, room = [], window
            for doc in chain([seed], index.neighbours(seed, np.flatnonzero(used < size))):
                length = min(room, size[doc] - used[doc])
                if length > 0:
                    taken.append((int(doc), int(used[doc]), int(length)))
                    used[doc] += length
                    room -= length
                if room == 0:
                    break
            sequences += [taken] if room == 0 else _powers_of_two(taken)
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut one partly filled sequence into sequences whose lengths are powers of two, the longest first."""
    sequences, left = [], sum(length for *_, length in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequences.append([])
        while room:
            doc, start, length = pieces.pop()
            part = min(length, room)
            sequences[-1].append((doc, start, part))
            room -= part
            if part < length:
                pieces.append((doc, start + part, length - part))
    return sequences


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, text: str = "text",
                   id_col: str = "doc_id", window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in which sequence.

    Every text, a null one as if empty, is encoded and closed with ``end_id``.
    Rows that repeat an id are packed one by one.  ``with_ids`` adds the
    piece's ids as little-endian 32-bit numbers.  An empty table gives no rows.
    """
    kind = id_type(tokenizer)
    home = new_run_dir(spark, "packing")
    token_table(docs, tokenizer, end_id, text, id_col).write.parquet(home)
    tokens = spark.read.parquet(home)

    def count(batches):
        found = np.zeros(1 << 8 * np.dtype(kind).itemsize if kind == "<u2" else 1, np.int64)
        for batch in _portions(batches):
            term = _term_counts([np.frombuffer(b.as_buffer(), kind) for b in batch.column(0)])[1]
            more = np.bincount(term, minlength=len(found))
            more[: len(found)] += found
            found = more
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "documents"])

    documents, total = tokens.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    rows = (tokens.select("ids").mapInArrow(count, "term long, documents long").groupBy("term")
            .agg(F.sum("documents").alias("documents")).toPandas())  # no more rows than the vocabulary has
    documents_with = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 0)
    documents_with[rows["term"].to_numpy(np.int64)] = rows["documents"]
    corpus = spark.sparkContext.broadcast((documents_with, documents, total / max(documents, 1)))

    def pack(key, table):
        shard, ids_of = key[0].as_py(), table.column("id").to_pylist()
        lists = [np.frombuffer(b.as_buffer(), kind) for chunk in table.column("ids").chunks for b in chunk]
        out = []
        for number, pieces in enumerate(pack_shard(lists, Bm25Index(lists, *corpus.value), window)):
            offset = 0
            for doc, start, length in pieces:
                ids = lists[doc][start: start + length].astype("<u4").tobytes()
                out.append((ids_of[doc], start, length, zlib.crc32(ids), len(lists[doc]), (shard << 32) | number, offset)
                           + ((ids,) if with_ids else ()))
                offset += length
        return pa.table({c.name: pa.array(values, c.type) for c, values in zip(schema, zip(*out))}, schema=schema)

    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")] + [("ids", pa.binary())] * with_ids)
    shards = max(1, -(-total // SHARD_TOKENS))
    spread = F.xxhash64("id", "ids")
    dealt = tokens.select(F.pmod(spread, F.lit(shards)).alias("shard"), "id", "ids")
    if shards > 1:
        lists_of = lambda column: [np.frombuffer(b.as_buffer(), kind) for b in column]

        def sketch(batches):
            for batch in _portions(batches):
                rows = _sketches(lists_of(batch.column(0)), corpus.value)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32())), batch.column(1)], ["sketch", "n_tokens"])

        def deal(batches):
            for batch in _portions(batches):
                shard = tree.value(_sketches(lists_of(batch.column(2)), corpus.value), batch.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns[1:]], ["shard", "id", "ids"])

        wanted = min(SAMPLED * shards, MOST_SAMPLED)
        sample = (tokens.where(F.pmod(spread, F.lit(documents)) < wanted).select("ids", F.col("n_tokens").cast("long"))
                  .mapInArrow(sketch, "sketch array<float>, n_tokens long").toPandas())  # 256 bytes for each sampled document
        sketches = np.array(sample["sketch"].tolist(), np.float32).reshape(-1, SKETCH)
        tree = spark.sparkContext.broadcast(ShardTree(sketches, sample["n_tokens"].to_numpy(), shards))
        dealt = tokens.select(spread.alias("spread"), "id", "ids").mapInArrow(deal, "shard long, id long, ids binary")
    return (dealt.repartition(shards, "shard").groupBy("shard")  # few bytes, much work: not to be coalesced
            .applyInArrow(pack, PIECES + ", ids binary" * with_ids).withColumnRenamed("id", id_col))
