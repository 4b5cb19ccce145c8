"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A banding scheme with many tables needs one key per table.  Here two small
collections of COLLECTION keys are computed instead, and each pair of a left
and a right key is the key of a table: COLLECTION squared tables for twice
COLLECTION keys, about the square root of the MinHash work.

Documents with equal sets become one node first.  Keys that no other node has
are dropped before they are paired.  In each bucket of a table, every node is
compared with the bucket's most connected node, so a bucket costs as many
comparisons as it has nodes.

These links join most buckets into one component, which settles them.  The
nodes of the others meet with their whole sets, where a search from linked node
to linked node leaves out all that it has reached.  Buckets of equal nodes are
searched once, and large ones in tiles, so that no task holds a whole one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bitfilter import mark, maybe_in, slot_of, without_ids
from sheetwise.llm.bytetext import mix64, row_sums, text_slices
from sheetwise.llm.components import connected_components
from sheetwise.llm.shingles import shingle_sets
from sheetwise.session import new_run_dir, ship_package

#: Similarity from which documents are linked, in percent.
PERCENT = 80
#: Keys on each side and MinHash values in a key: a link at 0.85 is missed about once in 1,000 pairs,
#: one at 0.8 once in 150.
COLLECTION, KEY_HASHES = 8, 3
#: Nodes of a bucket that a task compares with as many others.
TILE_NODES = 4096
#: Slots of the filter that picks the texts to compare in full: 2 MiB.
COMPARED_BITS = 1 << 24

_SIGNED = np.int64


def _signatures(docs: DataFrame) -> DataFrame:
    """For each (id, text): set size, set fingerprint and the keys of both sides."""
    n_hashes = 2 * COLLECTION * KEY_HASHES
    seeds = mix64(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64))

    def sign(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets, bounds = shingle_sets(data, offsets)
                full = np.flatnonzero(np.diff(bounds))
                least = np.zeros((n_hashes, end - row), dtype=np.uint64)
                for k in range(n_hashes if len(full) else 0):
                    least[k, full] = np.minimum.reduceat((sets ^ seeds[k]) * (seeds[n_hashes + k] | np.uint64(1)), bounds[full])
                least = mix64(least)
                keys = np.zeros((2 * COLLECTION, end - row), dtype=np.uint64)
                for k in range(n_hashes):
                    keys[k // KEY_HASHES] = mix64(keys[k // KEY_HASHES] + least[k] + np.uint64(k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(bounds)),
                     *(pa.array(x.view(_SIGNED)) for x in (row_sums(mix64(sets), bounds),
                                                           row_sums(mix64(sets ^ seeds[0]), bounds))),
                     pa.ListArray.from_arrays(np.arange(end - row + 1, dtype=np.int32) * 2 * COLLECTION,
                                              keys.T.ravel().view(_SIGNED))],
                    ["id", "n_shingles", "print_a", "print_b", "keys"])

    return docs.mapInArrow(sign, "id long, n_shingles long, print_a long, print_b long, keys array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """(node, shingles) of the given (id, text) rows."""
    def collect(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets, bounds = shingle_sets(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), sets.view(_SIGNED))], ["node", "shingles"])

    return docs.mapInArrow(collect, "node long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked, by whole sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, size, node, component) of the buckets that links don't join yet, one for each set of nodes."""
    labelled = members.where("size > 2").join(groups, "node", "left").select(
        "bucket", "size", "node", F.coalesce("component", "node").alias("component"))
    chosen = labelled.groupBy("bucket", "size").agg(
        (F.min("component") < F.max("component")).alias("open"), F.bit_xor(F.xxhash64("node")).alias("nodes_a"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("nodes_b")).where("open").groupBy("size", "nodes_a", "nodes_b").agg(
        F.min("bucket").alias("bucket"))
    return labelled.join(chosen.select("bucket"), "bucket")


def _tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    """``members`` with a ``tile``; any two nodes of a bucket meet in one of its tiles."""
    parts = F.ceil(F.col("size") / tile_nodes)
    dealt = members.select("*", parts.alias("parts"), F.pmod(F.xxhash64("node", F.lit(2)), parts).alias("part"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn(
        "tile", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).drop("parts", "part", "other")


def link_sets(values: np.ndarray, bounds: np.ndarray, labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between rows of shingles that join all rows which links or equal labels connect.

    A row with more shingles of its own than a linked one may have is left out first.
    """
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column = np.unique(values, return_inverse=True)
    while True:
        own = np.bincount(row[np.bincount(column)[column] == 1], minlength=len(sizes))
        lone = percent * own > (100 - percent) * sizes
        keep = ~lone[row]
        if keep.all():
            break
        row, column = row[keep], column[keep]
    starts, columns = np.searchsorted(row, np.arange(len(sizes) + 1)), column
    rest, has = np.unique(row), np.zeros(column.max(initial=0) + 1, dtype=np.int32)
    first, waiting = starts[rest], np.ones(len(rest), dtype=bool)
    found, reached = [], []
    while waiting.any():
        if not reached:
            joined = waiting & (labels[rest] == labels[rest[waiting.argmax()]])
            reached, waiting = list(rest[joined]), waiting & ~joined
        if 4 * waiting.sum() < 3 * len(rest):
            keep = np.isin(row, rest[waiting])
            row, column, rest = row[keep], column[keep], rest[waiting]
            first, waiting = np.searchsorted(row, rest), np.ones(len(rest), dtype=bool)
            if not len(rest):
                break
        at = reached.pop()
        mine = columns[starts[at]:starts[at + 1]]
        has[mine] = 1
        shared = np.add.reduceat(has[column], first)
        has[mine] = 0
        linked = waiting & (100 * shared >= percent * (sizes[at] + sizes[rest] - shared))
        if linked.any():
            found += [(at, other) for other in rest[linked]]
            joined = waiting & np.isin(labels[rest], labels[rest[linked]])
            reached += list(rest[joined])
            waiting &= ~joined
    return found


def _tile_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join what is connected within each tile."""
    def search(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        nodes = tile["node"].to_numpy()
        links = np.array(link_sets(shingles.flatten().to_numpy(), shingles.offsets.to_numpy() - shingles.offsets[0].as_py(),
                                   tile["component"].to_numpy(), percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return members.join(sets, "node").select("bucket", "tile", "node", "component", "shingles").groupBy(
        "bucket", "tile").applyInArrow(search, "a long, b long")


def find_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, text: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct 5-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest id reachable over links.  Words are split at ASCII white space
    with A-Z lower-cased; a shorter text is one shingle, a text without words
    (or null) is linked with nothing.  Rows that repeat an id count as one
    document.  Rows without an id are joined only to rows with an equal set.
    """
    ship_package(spark)
    home = new_run_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(texts), "signatures")
    prints = ["print_a", "print_b"]
    nodes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(*prints).agg(
        F.min("id").alias("node"), F.min_by("keys", "id").alias("keys")), "nodes")

    keys = nodes.select("node", F.posexplode("keys").alias("at", "key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    side = lambda left: F.collect_list(F.when((F.col("at") < COLLECTION) == left, F.col("key")))
    paired = (keys.join(shared, "key").groupBy("node")
              .agg(side(True).alias("left"), side(False).alias("right"), F.sum("nodes").alias("weight"))
              .select("node", "weight", "right", F.explode("left").alias("l"))
              .select("node", "weight", "l", F.explode("right").alias("r"))
              .select("node", "weight", F.xxhash64("l", "r").alias("bucket")))
    members = stored(paired, "members")
    buckets = stored(members.groupBy("bucket").agg(
        F.max(F.struct("weight", -F.col("node"))).alias("top"), F.count(F.lit(1)).alias("size"))
        .where("size > 1").select("bucket", "size", (-F.col("top.col2")).alias("centre")), "buckets")
    members = stored(members.join(buckets, "bucket").select("bucket", "size", "node", "centre"), "grouped")

    used = mark(members.select(slot_of(F.col("node"), COMPARED_BITS).alias("slot")))
    wanted = maybe_in(texts.where("id is not null"), slot_of(F.col("id"), COMPARED_BITS), stored(used, "used"), "wanted")
    sets = stored(_sets(wanted.where("wanted").select("id", "text")), "sets")
    pairs = stored(members.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(),
                   "pairs")
    links = stored(_linked(pairs, sets, percent), "links")
    unsettled = _tiles(_open_buckets(members, connected_components(spark, links)), TILE_NODES)
    groups = connected_components(spark, links.union(stored(_tile_links(unsettled, sets, percent), "more_links")))

    of_set = nodes.join(groups, "node", "left").select(
        *prints, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return signed.select("id", "n_shingles", *prints).join(of_set, prints, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, text: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; rows without an id stay."""
    home = new_run_dir(spark, "near_duplicates")
    find_near_duplicates(spark, docs, percent, text, id_col).where("not kept").select(id_col).distinct().write.parquet(
        f"{home}/dropped")
    return without_ids(docs, id_col, spark.read.parquet(f"{home}/dropped"), home)
