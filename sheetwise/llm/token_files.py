"""Token-id files: the corpus as compressed ids in document order.

A folder holds three Parquet tables, so that any store Spark reaches will do:
``frequencies`` (id, count), the shared table of the coder; ``blocks``, whose
rows hold the ids of whole consecutive documents and decode independently; and
``starts``, the position of each block's first id in the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.rans import FrequencyTable
from sheetwise.llm.tokens import id_type, token_table
from sheetwise.operators.ordering import running_offsets
from sheetwise.session import new_run_dir, ship_package

#: A block ends with the document that reaches this many ids.
BLOCK_IDS = 1 << 18


def _count_ids(tokens: DataFrame, kind: str) -> DataFrame:
    """(id, count) over all token lists; each task sends one row per id at most."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.concatenate([np.empty(0, kind), *(np.frombuffer(b.as_buffer(), kind) for b in batch.column(0))])
            found = np.bincount(ids)
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    return tokens.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _frequency_table(spark: SparkSession, path: str) -> FrequencyTable:
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()  # no more rows than the vocabulary has
    return FrequencyTable(rows["id"].to_numpy(np.int64), rows["count"].to_numpy(np.int64))


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      text: str = "text", id_col: str = "doc_id") -> None:
    """Encode every text, append ``end_id`` to each and write all ids in ascending order of document id.

    A null text counts as empty and has the end id alone.  Null ids come
    first; rows that repeat an id lie side by side.
    """
    kind = id_type(tokenizer)
    home = new_run_dir(spark, "token_files")
    token_table(docs, tokenizer, end_id, text, id_col).write.parquet(home)
    tokens = spark.read.parquet(home)
    _count_ids(tokens, kind).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_frequency_table(spark, path))

    def pack(batches):
        block, filled, docs_in, sizes, held = 0, 0, [], [], []

        def flush():
            return pa.RecordBatch.from_pylist([{
                "block": block, "doc_ids": docs_in, "sizes": sizes, "n_ids": filled,
                "payload": table.value.encode(np.concatenate(held).astype(np.int64))}], schema=schema)

        schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                            ("n_ids", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(np.frombuffer(ids.as_buffer(), kind).copy())
                docs_in.append(doc)
                sizes.append(len(held[-1]))
                filled += sizes[-1]
                if filled >= BLOCK_IDS:
                    yield flush()
                    block, filled, docs_in, sizes, held = block + 1, 0, [], [], []
        if held:
            yield flush()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.select("id", "ids").repartitionByRange(n, "id").sortWithinPartitions("id")
     .mapInArrow(pack, "block long, doc_ids array<long>, sizes array<long>, n_ids long, payload binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/blocks"))
    sizes = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    (running_offsets(sizes, [F.col("part"), F.col("block")], "n_ids").select("part", "block", F.col("offset").alias("start"))
     .write.parquet(f"{path}/starts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every stored document; ids are little-endian 32-bit."""
    table = spark.sparkContext.broadcast(_frequency_table(spark, path))

    def unpack(batches):
        for batch in batches:
            for part, block, doc_ids, sizes, payload in zip(*(c.to_pylist() for c in batch.columns)):
                ids = table.value.decode(payload).astype("<u4")
                ends = np.cumsum(sizes)
                lists = [ids[end - size: end].tobytes() for size, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(sizes), pa.int32()), pa.array([block] * len(sizes), pa.int64()),
                     pa.array(doc_ids, pa.int64()), pa.array(ends - sizes), pa.array(sizes, pa.int64()),
                     pa.array([zlib.crc32(b) for b in lists], pa.int64()), pa.array(lists, pa.binary())],
                    ["part", "block", "doc_id", "inner", "n_tokens", "ids_crc32", "ids"])

    ship_package(spark)
    decoded = spark.read.parquet(f"{path}/blocks").select("part", "block", "doc_ids", "sizes", "payload").mapInArrow(
        unpack, "part int, block long, doc_id long, inner long, n_tokens long, ids_crc32 long, ids binary")
    return decoded.join(spark.read.parquet(f"{path}/starts"), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", "ids")
