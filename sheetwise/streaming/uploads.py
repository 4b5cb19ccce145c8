"""Ingesting uploads as they arrive.

Every micro-batch decodes its uploads once and writes their load facts to a
log partitioned by batch id (overwriting that partition, so a replayed batch
changes nothing).  When a batch brings a newer version of a path, that path's
table is replaced: the records of the new version overwrite the path's
partition of the table store.  The per-path result is a pure function of the
log, so re-delivered uploads and restarts give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwise.operators.ingest import resolve_status, upload_facts
from sheetwise.sources import csv_files
from sheetwise.sources.workbooks import workbook_rows
from sheetwise.streaming.upserts import BUCKET_COL, BUCKETS, path_exists, upsert_batch


def _path_key(path: F.Column) -> F.Column:
    return F.substring(F.sha2(path, 256), 1, 16)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    """Log the facts of one batch of uploads and replace tables of paths that got newer versions.

    The current version of every path lives in a path-keyed table upserted
    with the bucketed writer, so a batch reads only the buckets of the paths
    it brings, never the whole history.
    """
    log_dir, tables_dir, current_dir = f"{store}/log", f"{store}/tables", f"{store}/current"
    uploads = batch.persist()
    try:
        facts = upload_facts(uploads).withColumn("batch", F.lit(batch_id))
        (facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(log_dir))
        versions = uploads.select("path", "upload_id", F.struct("modified_at", "upload_id").alias("_version"))
        upsert_batch(spark, versions, batch_id, current_dir, f"{store}/staging", "path", "_version")
        current = spark.read.parquet(current_dir).where(
            F.col(BUCKET_COL).isin(_buckets(versions))).select("upload_id")
        fresh = uploads.join(current, "upload_id", "left_semi")
        csv_rec = csv_files.csv_records(
            fresh.where(F.lower(F.col("path")).endswith(".csv")), csv_files.LOSSY).select(
            "upload_id", "row_index", "header", "cells")
        xlsx_rec = workbook_rows(fresh.where(F.lower(F.col("path")).endswith(".xlsx")), first_only=True).where(
            F.col("row_index") >= 0).select("upload_id", "row_index", "header", "cells")
        paths = fresh.select("upload_id", _path_key(F.col("path")).alias("path_key"))
        if not paths.isEmpty():
            # Every new version has a header row, so one without data rows replaces its path's table too.
            spark.catalog.refreshByPath(log_dir)
            headers = spark.read.parquet(log_dir).where(F.col("batch") == batch_id).select(
                "upload_id", F.lit(-1).cast("long").alias("row_index"), "header", F.lit(None).cast("array<string>").alias("cells"))
            (headers.unionByName(csv_rec).unionByName(xlsx_rec).join(paths, "upload_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("path_key").parquet(tables_dir))
    finally:
        uploads.unpersist()


def _buckets(versions: DataFrame) -> list[int]:
    """Buckets of the paths in a batch; at most the bucket count."""
    return [r[0] for r in versions.select(
        F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int")).distinct().collect()]


def start_ingest(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query ingesting a stream of upload rows into ``store``."""
    spark = stream.sparkSession
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, store)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def path_status(spark: SparkSession, store: str) -> DataFrame:
    """One row per path: current upload, versions seen, and its ingest status."""
    log_dir = f"{store}/log"
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], "path string, current_upload_id long, versions long, table_name string, "
                                         "status string, row_count long")
    spark.catalog.refreshByPath(log_dir)
    log = spark.read.parquet(log_dir).drop("batch").dropDuplicates(["upload_id"])
    per_path = log.groupBy("path").agg(
        F.max(F.struct("modified_at", "upload_id")).alias("m"), F.count(F.lit(1)).alias("versions"))
    current = per_path.select(F.col("m.upload_id").alias("upload_id"))
    status = resolve_status(log.join(current, "upload_id", "left_semi"), current)
    return per_path.select("path", F.col("m.upload_id").alias("current_upload_id"), "versions").join(
        status.select(F.col("upload_id").alias("current_upload_id"), "table_name", "status", "row_count"),
        "current_upload_id").select("path", "current_upload_id", "versions", "table_name", "status", "row_count")
