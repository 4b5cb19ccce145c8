"""How the tokens of two tokenizers correspond, over a whole corpus.

Documents are shuffled by their full text, and each distinct text is tokenised
and aligned once.  Pair counts weigh it by its number of copies, and its
measures are joined to the ids of all its copies.

Neither tokenizer merges across a space that follows other text, so both end a
token there.  Texts are cut at these spaces, each distinct piece of a task is
encoded and aligned once, and a text's measures are put together from its pieces.

Which pairs are the best ones is known only after all texts are counted.  Texts
are therefore kept in blocks of a bounded size, each with the ids of its pairs,
and every block gets the counts of its own pairs.  No task needs them all.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bytetext import ranges, row_sums
from sheetwise.llm.hotkeys import join_groups
from sheetwise.session import new_run_dir, ship_package

#: Characters of text from which a block is full.
BLOCK_CHARS = 8 << 20
#: Characters of text aligned at once.
SLICE_CHARS = 1 << 18
#: Distinct pieces that a task remembers.
KNOWN_PIECES = 300_000
#: A pair of ids is one number: the first id times WIDTH plus the second.
WIDTH = 1 << 24

_CUT = re.compile(r"(?<=\S)(?= )")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, as character to byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of occurrences of each distinct id of each group, in order of the groups."""
    both, count = np.unique(group * WIDTH + ids, return_counts=True)
    return both // WIDTH, both % WIDTH, count


class Aligner:
    """Encodes pieces with a byte-level file of tokenizers and a sentencepiece model, and aligns their tokens."""

    def __init__(self, byte_level: str, sentence_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=sentence_model)
        self._space = self._b.piece_to_id("▁")
        alphabet = byte_alphabet()
        tokens = [self._a.id_to_token(i) for i in range(self._a.get_vocab_size())]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes = (
            [bytes(alphabet[c] for c in t) if set(t) <= alphabet.keys() else b"" for t in tokens],
            [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self._lengths = tuple(np.array(list(map(len, table)), np.int64) for table in self._bytes)
        self._n_ids = max(len(tokens), len(pieces))
        #: Every id as text, followed by each mark that can stand behind it.
        self._texts = [f"{i}{mark}" for mark in ",|;\n" for i in range(self._n_ids)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.names: list[str] = []
        self._facts, self._pairs, self._times, self._ends = array("q"), array("q"), array("q"), array("q", [0])

    def _byte_level_ids(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; pieces that don't end in white space are encoded in one input and parted by their bytes.

        Each starts with a space, which then follows other text, so none affects another.
        """
        joined = [k for k, p in enumerate(pieces) if not p[-1].isspace()]
        found: list[list[int] | None] = [None] * len(pieces)
        for at in range(0, len(joined), 1024):
            part = joined[at: at + 1024]
            ids = self._a.encode("".join([pieces[k] for k in part]), add_special_tokens=False).ids
            ends, wanted = np.cumsum(self._lengths[0][ids]), np.cumsum([len(pieces[k].encode()) for k in part])
            last = np.searchsorted(ends, wanted)
            if ends[-1] == wanted[-1] and (ends[last] == wanted).all():
                first = 0
                for k, end in zip(part, (last + 1).tolist()):
                    found[k], first = ids[first:end], end
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, one in zip(others, self._a.encode_batch_fast([pieces[k] for k in others], add_special_tokens=False)):
            found[k] = one.ids
        return found

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that aren't known yet; each starts with a space."""
        if not pieces:
            return
        a = self._byte_level_ids(pieces)
        # The model puts a space of its own before every input.
        b = [ids or [self._space] for ids in self._b.encode([p[1:] for p in pieces], num_threads=1)]
        joined = ["".join(pieces).encode(), *(b"".join(table[i] for ids in side for i in ids) for table, side in zip(self._bytes, (a, b)))]
        broken = np.zeros(len(pieces), bool)
        if not joined[0] == joined[1] == joined[2]:
            back = lambda table, ids: b"".join(table[i] for i in ids)
            broken[:] = [not p.encode() == back(self._bytes[0], x) == back(self._bytes[1], y) for p, x, y in zip(pieces, a, b)]
        self.known.update(zip(pieces, range(len(self.names), len(self.names) + len(pieces))))
        whole = np.flatnonzero(~broken)
        names, facts = [""] * len(pieces), np.zeros((len(pieces), 4), np.int64)
        facts[broken, 0] = -1
        piece, pair, times = (self._aligned([a[k] for k in whole], [b[k] for k in whole], whole, names, facts)
                              if len(whole) else (np.empty(0, np.int64),) * 3)
        self.names.extend(names)
        self._facts.frombytes(facts.tobytes())
        self._ends.frombytes((len(self._pairs) + np.searchsorted(piece, np.arange(len(pieces)), side="right")).tobytes())
        self._pairs.frombytes(pair.tobytes())
        self._times.frombytes(times.tobytes())

    def _aligned(self, a, b, whole, names, facts):
        """Fill names and facts of the pieces ``whole``; returns piece, pair and links, ordered by piece."""
        sizes = [np.array(list(map(len, side)), np.int64) for side in (a, b)]
        ids = [np.fromiter((i for one in side for i in one), np.int64, int(n.sum())) for side, n in zip((a, b), sizes)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self._lengths, ids)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        piece = np.searchsorted(ends[0][np.cumsum(sizes[0]) - 1], cuts)

        order = np.lexsort((np.repeat([0, 1], [len(i) for i in ids]), np.concatenate(group)))
        side, of = (order >= len(ids[0])).astype(np.int64), np.concatenate(group)[order]
        last = np.append(of[1:] != of[:-1], True)
        mark = np.where(last, np.where(np.append(piece[of[1:]] != piece[of[:-1]], True), 3, 2), np.append(side[1:] != side[:-1], False))
        text = "".join(map(self._texts.__getitem__, (mark * self._n_ids + np.concatenate(ids)[order]).tolist()))
        for k, name in zip(whole.tolist(), text.split("\n")):
            names[k] = name

        (group_a, id_a, count_a), (group_b, id_b, count_b) = (_counted(g, i) for g, i in zip(group, ids))
        first = np.searchsorted(group_b, np.arange(len(cuts) + 1))
        width = np.diff(first)[group_a]
        at = ranges(first[group_a], width)
        links = np.repeat(count_a, width) * count_b[at]
        found, pair = piece[np.repeat(group_a, width)], np.repeat(id_a, width) * WIDTH + id_b[at]
        facts[whole] = np.column_stack((*sizes, np.bincount(piece, minlength=len(whole)),
                                        np.bincount(found, links, len(whole)).astype(np.int64)))
        order = np.lexsort((pair, found))
        found, pair, links = found[order], pair[order], links[order]
        new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (pair[1:] != pair[:-1])))
        return whole[found[new]], pair[new], np.add.reduceat(links, new)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Facts of every known piece, its pairs and their link counts, and the bounds of each piece's pairs."""
        facts, pairs, times, bounds = (np.array(x, np.int64) for x in (self._facts, self._pairs, self._times, self._ends))
        return facts.reshape(-1, 4), pairs, times, bounds


@lru_cache(maxsize=1)
def worker_aligner(byte_level: str, sentence_model: str) -> Aligner:
    """The aligner of this Python worker, which outlives a task."""
    return Aligner(byte_level, sentence_model)


def _align_texts(aligner: Aligner, texts: list[str]) -> dict[str, pa.Array]:
    """Measures of every text and the distinct pairs that it links, with their number of links."""
    pieces = [_CUT.split(" " + t) if t else [] for t in texts]
    new = list({p for one in pieces for p in one if p not in aligner.known})
    if len(aligner.known) + len(new) > KNOWN_PIECES:
        aligner.forget()
        new = list({p for one in pieces for p in one})
    aligner.learn(new)
    facts, pairs, times, bounds = aligner.tables()
    sizes = np.array([len(p) for p in pieces], np.int64)
    at = np.fromiter((aligner.known[p] for one in pieces for p in one), np.int64, int(sizes.sum()))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    whole = row_sums((facts[at, 0] < 0).astype(np.int64), ends) == 0
    measures = [np.where(whole, row_sums(facts[at, k], ends), 0) for k in range(4)]
    digests = [hashlib.sha256(";".join([aligner.names[k] for k in at[ends[row]: ends[row + 1]]]).encode()).hexdigest()
               if whole[row] and sizes[row] else "" for row in range(len(texts))]
    # Equal pieces of a text first, then equal pairs of its different pieces.
    held, count = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(facts) + at, return_counts=True) \
        if len(at) else (np.empty(0, np.int64),) * 2
    row, piece = held // max(len(facts), 1), held % max(len(facts), 1)
    row, piece, count = row[whole[row]], piece[whole[row]], count[whole[row]]
    width = bounds[piece + 1] - bounds[piece]
    where = ranges(bounds[piece], width)
    row, pair, links = np.repeat(row, width), pairs[where], times[where] * np.repeat(count, width)
    order = np.lexsort((pair, row))
    row, pair, links = row[order], pair[order], links[order]
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])))) if len(row) else row
    links = np.add.reduceat(links, first) if len(row) else links
    edges = np.searchsorted(row[first], np.arange(len(texts) + 1)).astype(np.int32)
    return {**{name: pa.array(m) for name, m in zip(_MEASURES, measures)}, "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(edges, pair[first]), "links": pa.ListArray.from_arrays(edges, links)}


def _aligned(texts: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    """One row per distinct text (key, copies, text): its block, measures, pairs and link counts."""
    def align(batches):
        aligner, block, filled = worker_aligner(byte_level, sentence_model), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends, row = np.cumsum(pc.utf8_length(batch.column(2)).to_numpy(zero_copy_only=False), dtype=np.int64), 0
            while row < len(batch):
                before = int(ends[row - 1]) if row else 0
                end = max(row + 1, int(np.searchsorted(ends, before + min(SLICE_CHARS, BLOCK_CHARS), side="right")))
                part = batch.slice(row, end - row)
                found = _align_texts(aligner, part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block)), part.column(0), part.column(1), *found.values()],
                    ["block", "key", "copies", *found])
                filled, row = filled + int(ends[end - 1]) - before, end
                if filled >= BLOCK_CHARS:
                    block, filled = block + 1, 0

    return texts.select("key", "copies", "text").mapInArrow(
        align, "block long, key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
               "groups_sha256 string, pairs array<long>, links array<long>")


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """n_best and count_sum of a block's texts from the counts of the block's pairs."""
    pair, count, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))
    order = np.argsort(pair)
    lists, times = texts["pairs"].combine_chunks(), texts["links"].combine_chunks().flatten().to_numpy()
    at = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)] if len(pair) else np.empty(0, np.int64)
    bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    return pa.table({"key": texts["key"], "n_best": row_sums(times * best[at].astype(np.int64), bounds),
                     "count_sum": row_sums(times * count[at], bounds)})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): in how many documents a pair is linked, and whether no pair of its first id has more."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))
    most = counts.groupBy(F.expr(f"pair div {WIDTH}").alias("first")).agg(F.max("count").alias("most"))
    return counts.withColumn("first", F.expr(f"pair div {WIDTH}")).join(most, "first").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_level: str, sentence_model: str, text: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Both tokenizers encode a space and the text; strings of special tokens are
    plain text.  Places where a token of each ends cut the tokens into groups,
    and every pair of tokens in a group is a link.  A pair's count is the number
    of documents in which its ids are linked; n_best counts the links whose pair
    has the highest count of its first id (ties included), count_sum adds the
    counts over all links.  groups_sha256 is the digest of all groups, written
    as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose tokens don't give back its bytes, has
    no tokens: zeros and an empty digest.  Every row counts as a document, also
    where ids or texts repeat or the id is null.
    """
    ship_package(spark)
    home = new_run_dir(spark, "token_alignment")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    distinct = texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("*", key)
    aligned = stored(_aligned(distinct, byte_level, sentence_model), "aligned")
    wanted = aligned.select(F.col("block").alias("of_block"), F.explode("pairs").alias("pair")).distinct()
    counts = wanted.join(pair_counts(aligned), "pair")
    weights = aligned.select("block", "key", "pairs", "links").groupBy("block").cogroup(
        counts.groupBy("of_block")).applyInArrow(_weigh, "key binary, n_best long, count_sum long")
    measures = stored(aligned.drop("block", "pairs", "links").join(weights, "key"), "measures")
    return join_groups(stored(texts.select("id", key), "keys"), measures, "key", "copies").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
