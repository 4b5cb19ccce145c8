"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's row in the pivot table holds its Hamming distances to PIVOTS
fixed reference fingerprints.  Two fingerprints that differ in at most BITS bits
have rows that differ by at most BITS in every coordinate, so most pairs are
discarded by their rows and only the others are compared themselves.

A table alone would still bring every pair together.  So pairs are looked for
within buckets: of five bit groups, at most three can hold a differing bit, and
two fingerprints that may be linked agree in two whole groups at least.  Equal
fingerprints are one member, which keeps groups of copies small.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bytetext import mix64, ranges
from sheetwise.llm.components import connected_components
from sheetwise.llm.hotkeys import join_groups
from sheetwise.session import new_run_dir, ship_package

SHINGLE_WORDS = 3
SEED = 42
#: Differing bits up to which fingerprints are linked.
BITS = 3
PIVOTS = 16
#: Members of a bucket that are compared at once; larger buckets are cut into parts, compared two by two.
PART = 2048
#: Pairs held at once while a task compares.
PAIRS_AT_ONCE = 1 << 21

_REFERENCES = mix64(np.arange(1, PIVOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """(id, print) for (id, text) rows; the print's bits are those of an unsigned number."""
    def sign(batches):
        from xxhash import xxh64_intdigest

        for batch in batches:
            prints = np.zeros(len(batch), np.uint64)
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().lower().split()
                size = min(SHINGLE_WORDS, len(words))
                if size:
                    grams = map(b" ".join, zip(*(words[k:] for k in range(size))))
                    count = len(words) - size + 1
                    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, count)
                    ones = np.zeros(64, np.int64)
                    for at in range(0, count, 1 << 16):
                        part = hashes[at: at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
                        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                    prints[row] = np.packbits(2 * ones > count, bitorder="little").view("<u8")[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.mapInArrow(sign, "id long, print long")


def _bit_groups(bits: int) -> list[np.uint64]:
    """For each choice of two among ``bits`` + 2 groups of neighbouring bits, a mask of both."""
    edges = np.linspace(0, 64, bits + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:])]
    return [np.uint64(a | b) for a, b in combinations(masks, 2)]


def _members(nodes: DataFrame, bits: int) -> DataFrame:
    """(bucket, node, print, distances): every distinct fingerprint in each of its buckets, with its pivot row."""
    masks = _bit_groups(bits)
    starts = mix64(np.arange(1, len(masks) + 1, dtype=np.uint64))

    def spread(batches):
        for batch in batches:
            prints = batch.column(1).to_numpy().view(np.uint64)
            table = np.bitwise_count(prints[:, None] ^ _REFERENCES).astype(np.uint8)
            rows = pa.array(list(map(bytes, table)), pa.binary())
            for start, mask in zip(starts, masks):
                bucket = mix64((prints & mask) + start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), batch.column(0), batch.column(1), rows],
                    ["bucket", "node", "print", "distances"])

    return nodes.select("node", "print").mapInArrow(spread, "bucket long, node long, print long, distances binary")


def _linked(prints: np.ndarray, table: np.ndarray, cell: np.ndarray, side: np.ndarray, bits: int):
    """Pairs (i, j) of linked members, run by run; members of a cell with two sides meet across them only."""
    order = np.lexsort((table[:, 0], cell))
    place = cell[order].astype(np.int64) * 256 + table[order, 0]
    last = np.searchsorted(place, place + bits, side="right")
    counts = last - np.arange(len(order)) - 1
    total = np.concatenate(([0], np.cumsum(counts)))
    at = 0
    while at < len(order):
        end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, side="right")) - 1)
        a, b = order[np.repeat(np.arange(at, end), counts[at:end])], order[ranges(np.arange(at, end) + 1, counts[at:end])]
        met = (side[a] != side[b]) | (side[a] == 0)
        a, b = a[met], b[met]
        for k in range(1, PIVOTS):
            near = np.abs(table[a, k].astype(np.int8) - table[b, k].astype(np.int8)) <= bits
            a, b = a[near], b[near]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        yield a[same], b[same]
        at = end


def _links(cells: DataFrame, bits: int) -> DataFrame:
    """(a, b) node pairs that join every cell's linked members, one for each member at most."""
    def compare(batches):
        for batch in batches:
            members = batch.column(0)
            sizes = members.value_lengths().to_numpy()
            fields = members.flatten()
            node, prints = fields.field("node").to_numpy(), fields.field("print").to_numpy().view(np.uint64)
            table = np.frombuffer(b"".join(fields.field("distances").to_pylist()), np.uint8).reshape(-1, PIVOTS)
            cell, side = np.repeat(np.arange(len(sizes)), sizes), fields.field("side").to_numpy()
            least = np.arange(len(node))
            for a, b in _linked(prints, table, cell, side, bits):
                while (least[a] != least[b]).any():
                    low = np.minimum(least[a], least[b])
                    for to in (least[a], least[b]):
                        np.minimum.at(least, to, low)
                    while (least[least] != least).any():
                        least = least[least]
            moved = np.flatnonzero(least != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[least[moved]])], ["a", "b"])

    return cells.mapInArrow(compare, "a long, b long")


def find_similar_prints(spark: SparkSession, docs: DataFrame, bits: int = BITS, text: str = "text",
                        id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    A fingerprint bit is 1 where over half of the hashes of the text's 3-word
    shingles have it; repeats count each time.  Words are split at ASCII white
    space with A-Z lower-cased; a shorter text is one shingle.  Null texts and
    texts without words have the fingerprint zero, which is linked like any
    other.  Documents are linked when their fingerprints differ in at most
    ``bits`` bits; component_id is the smallest id reachable over links.  Rows
    without an id are joined only to rows with an equal fingerprint, and have a
    null component_id where no such row has an id.
    """
    ship_package(spark)
    home = new_run_dir(spark, "simhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    signed = stored(_fingerprints(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))), "prints")
    nodes = stored(signed.groupBy("print").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "nodes")
    members = stored(_members(nodes.where("node is not null"), bits), "members")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("size") / PART).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    # Each part meets itself and every other part in a cell of its own; the side tells the two apart.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    cells = shared.withColumn("other", other).groupBy(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "print", "distances", side.alias("side"))).alias("members")).select("members")
    links = stored(_links(cells, bits).distinct(), "links")
    groups = nodes.join(connected_components(spark, links), "node", "left").select(
        "print", "copies", F.coalesce("component", "node").alias("component_id"))
    return join_groups(signed, stored(groups, "groups"), "print", "copies").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
