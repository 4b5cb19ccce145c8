"""Keyed upserts into Parquet tables from a stream of arriving rows.

Two strategies, by table size:

* Copy-on-write (``upsert_batch``), for small keyed tables such as one row
  per path.  The table is partitioned into buckets by a hash of the key; a
  micro-batch reads only the buckets it touches, replaces matching keys,
  stages the merged buckets and swaps them in with a dynamic partition
  overwrite.  Staging first means the overwrite never reads the files it
  replaces.
* Merge-on-read (``append_batch`` / ``read_latest`` / ``compact``), for large
  tables such as sales lines, where random keys touch every bucket and
  copy-on-write would rewrite the whole table per batch.  A batch writes only
  its own rows as a delta; readers take the newest row per key; compaction
  publishes a new base through a pointer.

Replaying a batch rewrites the same bucket or delta, so recovery after
executor or driver loss cannot duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwise.sources.tables import path_exists

BUCKETS = 64
BUCKET_COL = "_bucket"


def newest_per_key(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the largest ``order_col``.

    ``max_by`` over a struct of the other columns is an aggregate combined
    map-side, so a key repeated very often never gathers in one task.
    """
    cols = [c for c in batch.columns if c != key]
    latest = batch.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*batch.columns)


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, staging: str,
                 key: str, order_col: str, buckets: int = BUCKETS) -> None:
    """Merge one micro-batch into ``target`` by ``key``; newer ``order_col`` wins."""
    incoming = newest_per_key(batch, key, order_col).withColumn(
        BUCKET_COL, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in incoming.select(BUCKET_COL).distinct().collect()]
    if not touched:
        return
    merged = incoming
    if path_exists(spark, target):
        spark.catalog.refreshByPath(target)
        stored = spark.read.parquet(target).where(F.col(BUCKET_COL).isin(touched))
        kept = stored.join(incoming.select(key, F.col(order_col).alias("_incoming_order")), key, "left")
        kept = kept.where(F.col("_incoming_order").isNull() | (F.col(order_col) > F.col("_incoming_order")))
        replaced = incoming.join(kept.select(key), key, "left_anti")
        merged = kept.drop("_incoming_order").unionByName(replaced)
    stage = f"{staging}/batch={batch_id}"
    merged.write.mode("overwrite").parquet(stage)
    spark.catalog.refreshByPath(stage)
    (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(target))
    spark.catalog.refreshByPath(target)


def start_upsert(stream: DataFrame, target: str, staging: str, checkpoint: str, key: str, order_col: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start a query that upserts ``stream`` into ``target`` by ``key``."""
    spark = stream.sparkSession
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, target, staging, key, order_col)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The upserted table without its bucket column."""
    spark.catalog.refreshByPath(target)
    return spark.read.parquet(target).drop(BUCKET_COL)


# ---------------------------------------------------------------- merge-on-read for large tables

DELTAS = "deltas"
BASE_POINTER = "base_pointer"


def append_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, key: str,
                 order_col: str) -> None:
    """Store one micro-batch's newest row per key as its own delta; replaying it rewrites the same delta.

    Each batch costs a write of its own rows only, however large the table
    has grown; keys are resolved when the table is read or compacted.
    """
    newest_per_key(batch, key, order_col).write.mode("overwrite").parquet(f"{target}/{DELTAS}/batch={batch_id}")


def _base(spark: SparkSession, target: str):
    pointer = f"{target}/{BASE_POINTER}"
    if not path_exists(spark, pointer):
        return None, -1
    spark.catalog.refreshByPath(pointer)
    row = spark.read.parquet(pointer).first()
    return row["path"], row["through_batch"]


def read_latest(spark: SparkSession, target: str, key: str, order_col: str) -> DataFrame:
    """One row per key, the newest by ``order_col``, from the compacted base and later deltas.

    The newest row is picked with ``max_by``, an aggregate combined map-side,
    so a key repeated many times costs one partial row per task.
    """
    base_path, through = _base(spark, target)
    deltas = f"{target}/{DELTAS}"
    rows = None
    if path_exists(spark, deltas):
        spark.catalog.refreshByPath(deltas)
        rows = spark.read.parquet(deltas).where(F.col("batch") > through).drop("batch")
    if base_path is not None:
        base = spark.read.parquet(base_path)
        rows = base if rows is None else base.unionByName(rows)
    if rows is None:
        raise ValueError(f"nothing stored under {target}")
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, target: str, key: str, order_col: str) -> str:
    """Write the resolved table as a new base and point readers at it; returns the base folder.

    Earlier bases and deltas are left in place: readers skip deltas the new
    base already covers, and a crash before the pointer moves changes nothing.
    """
    import uuid

    deltas = f"{target}/{DELTAS}"
    spark.catalog.refreshByPath(deltas)
    through = spark.read.parquet(deltas).agg(F.max("batch")).first()[0]
    resolved = read_latest(spark, target, key, order_col)
    new_base = f"{target}/base-{uuid.uuid4().hex[:12]}"
    resolved.write.mode("overwrite").parquet(new_base)
    spark.createDataFrame([(new_base, int(through if through is not None else -1))],
                          "path string, through_batch long").write.mode("overwrite").parquet(
        f"{target}/{BASE_POINTER}")
    return new_base


def start_append(stream: DataFrame, target: str, checkpoint: str, key: str, order_col: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start a query that lands ``stream`` as keyed deltas in ``target`` (merge-on-read)."""
    spark = stream.sparkSession
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: append_batch(spark, df, bid, target, key, order_col)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
