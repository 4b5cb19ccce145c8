"""Building the retrieval collections from the upload folder.

Both builders embed with a caller-supplied model (the offline hashing
embedder by default) and store the collection before returning it, so each
document or chunk is embedded exactly once per build, however often the
result is read.  A collection becomes visible only through a small pointer
table written after its data, so a build stopped part way leaves the previous
state (or nothing) visible, never a partial collection.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parsing import strip_ws
from sheetwise.functions.vectors import WordCountEmbedder
from sheetwise.operators import documents as docs
from sheetwise.operators import vectors as vec
from sheetwise.operators.ordering import running_offsets
from sheetwise.plans import uploads
from sheetwise.session import job_dir, new_run_dir
from sheetwise.sources.tables import path_exists, read_table

DOCUMENT_COLUMNS = ["source", "filename", "file_type", "sheet_name", "row_index", "text", "embedding"]


def _snapshot_name(base: str) -> str:
    return f"vectorstore_{hashlib.md5(base.encode()).hexdigest()[:8]}_{int(time.time())}"


def _publish(spark: SparkSession, home: str, data: DataFrame, base: str) -> DataFrame:
    """Write ``data`` under ``home``, then point the collection at it; return the stored rows."""
    snapshot = _snapshot_name(base)
    target = f"{home}/data-{uuid.uuid4().hex[:12]}"
    data.write.mode("overwrite").parquet(target)
    pointer = spark.createDataFrame([(snapshot, target, int(time.time()))], "snapshot string, path string, built long")
    pointer.write.mode("overwrite").parquet(f"{home}/current")
    pointer.write.mode("append").parquet(f"{home}/snapshots")
    spark.catalog.refreshByPath(target)
    return spark.read.parquet(target)


def published(spark: SparkSession, home: str) -> DataFrame | None:
    """The stored rows of the collection under ``home``, or ``None`` if none is published."""
    if not path_exists(spark, f"{home}/current"):
        return None
    spark.catalog.refreshByPath(f"{home}/current")
    row = spark.read.parquet(f"{home}/current").first()
    if row is None:
        return None
    spark.catalog.refreshByPath(row["path"])
    return spark.read.parquet(row["path"])


def _documents(spark: SparkSession, base: str, model_factory=None) -> DataFrame:
    return vec.embed(uploads.corpus(spark, base), "text", model_factory).select(*DOCUMENT_COLUMNS)


def _home(spark: SparkSession, collection: str, base: str) -> str:
    """Where a data folder's collection lives: a stable folder, so later runs find and replace it."""
    return job_dir(spark, f"{collection}_{hashlib.md5(base.encode()).hexdigest()[:8]}")


def build_document_collection(spark: SparkSession, base: str, model_factory=None) -> DataFrame:
    """Embed one document per non-empty CSV row and workbook sheet row; replace the stored collection."""
    home = _home(spark, "document_collection", base)
    return _publish(spark, home, _documents(spark, base, model_factory), base).select(*DOCUMENT_COLUMNS)


def reuse_or_build_collection(spark: SparkSession, base: str, model_factory=None,
                              home: str | None = None) -> DataFrame:
    """Return the stored document collection when one exists; build and store it only when missing.

    ``home`` is where the collection lives; by default a stable folder per
    data folder below the session's work folder, so restarts find it.
    """
    home = home or _home(spark, "document_collection", base)
    stored = published(spark, home)
    if stored is None:
        stored = _publish(spark, home, _documents(spark, base, model_factory), base)
    return stored.select(*DOCUMENT_COLUMNS)


def search_upload_documents(spark: SparkSession, base: str, model_factory=WordCountEmbedder, k: int = 7,
                            home: str | None = None) -> DataFrame:
    """The ``k`` stored documents nearest to every question, embedded by the model that embedded the documents.

    The collection is built on the first search with a model and read by later
    ones, until files change.  Documents are numbered by source, sheet and row when it is stored, so
    equal distances (to six decimals) follow that order.  Texts whose vector is
    zero take no part.
    """
    files = read_table(spark, base, "uploads").select("upload_id", "path", "modified_at", "size_bytes")
    version = files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
    home = home or _home(spark, f"search_{getattr(model_factory, '__name__', 'model')}_{version}", base)
    stored = published(spark, home)
    if stored is None:
        texts = uploads.corpus(spark, base).withColumn("one", F.lit(1))
        order = [F.col("source"), F.col("sheet_name").asc_nulls_first(), F.col("row_index")]
        numbered = running_offsets(texts, order, "one").withColumnRenamed("offset", "id").drop("one")
        stored = _publish(spark, home, vec.embed(numbered, "text", model_factory, element="double"), base)
    used = lambda df: df.where(F.exists("vector", lambda x: x != 0))
    asked = read_table(spark, base, "questions").select(
        F.col("question_id").alias("query_id"), F.lower(strip_ws("question")).alias("question")).where("question is not null")
    queries = vec.embed(asked, "question", model_factory, "vector", element="double").select("query_id", "vector")
    hits = vec.knn(used(queries), used(stored.select("id", F.col("embedding").alias("vector"))), k, vec.L2, digits=6)
    return hits.join(stored.select("id", "source", "sheet_name", "row_index", "text"), "id").select(
        F.col("query_id").alias("question_id"), "rank", "source", "sheet_name", "row_index", "text",
        F.col("score").alias("distance"))


def refresh_collection(spark: SparkSession, home: str, documents: DataFrame, model_factory=None, name: str = "") -> DataFrame:
    """Make the collection under ``home`` hold exactly ``documents``; per source, what was kept, added and removed.

    Stored and new documents match when source, sheet and text are equal, copy by
    copy.  A matched document keeps its vector and gets its new row; only texts
    without a stored vector are embedded.  The earlier version stays in place
    until the new one is complete.
    """
    run = new_run_dir(spark, "refresh_collection")
    key = ["source", "sheet", "text"]
    keyed = lambda df: df.withColumn("sheet", F.coalesce(F.concat(F.lit("="), "sheet_name"), F.lit("")))
    stored = published(spark, home)
    if stored is None:
        stored = spark.createDataFrame([], documents.schema).withColumn("embedding", F.lit(None).cast("array<float>"))
    before = keyed(stored).groupBy(*key).agg(F.count(F.lit(1)).alias("old"), F.first("embedding").alias("embedding"))
    before.write.parquet(f"{run}/before")
    documents.write.parquet(f"{run}/documents")
    before, documents = spark.read.parquet(f"{run}/before"), keyed(spark.read.parquet(f"{run}/documents"))
    after = documents.groupBy(*key).agg(F.count(F.lit(1)).alias("new"))
    counts = before.drop("embedding").join(after, key, "full").fillna(0, ["old", "new"]).groupBy("source").agg(
        F.sum(F.least("old", "new")).alias("kept"), F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"))
    counts.write.parquet(f"{run}/counts")
    matched = documents.join(before.drop("old"), key, "left").drop("sheet")
    fresh = vec.embed(matched.where("embedding is null").drop("embedding"), "text", model_factory)
    _publish(spark, home, matched.where("embedding is not null").unionByName(fresh).select(*DOCUMENT_COLUMNS), name or home)
    return spark.read.parquet(f"{run}/counts")


def refresh_document_collection(spark: SparkSession, base: str, model_factory=None, home: str | None = None) -> DataFrame:
    """Store the documents of the start of 2025, then bring the collection up to date with all later uploads."""
    home = home or new_run_dir(spark, "refreshed_documents")
    history = read_table(spark, base, "upload_history")
    earlier = history.where(F.col("modified_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    refresh_collection(spark, home, uploads.documents_of(earlier), model_factory, base)
    return refresh_collection(spark, home, uploads.documents_of(history), model_factory, base)


def build_chunk_collection(spark: SparkSession, base: str, model_factory=None) -> DataFrame:
    """Canonical records to JSON, records packed into chunks, chunks to JSON, embedded and stored."""
    run = new_run_dir(spark, "chunk_collection")
    records = uploads._numbered_records(spark, base)
    record_json = F.to_json(F.struct(F.col("source_file"), F.col("row_number"),
                                     F.map_from_arrays(F.col("header"), F.col("cells")).alias("data")))
    records.select(record_json.alias("json")).write.mode("overwrite").text(f"{run}/records_json")
    texts = records.select(
        "source_file", "position",
        docs.record_text(F.col("source_file"), F.col("row_number"), F.col("header"), F.col("cells")).alias("text"),
    ).withColumn("length", F.length("text").cast("int"))
    chunks = docs.pack_chunks(texts).select("chunk_id", "text", "record_count", "source_files")
    chunks.write.mode("overwrite").json(f"{run}/chunks_json")
    stored_chunks = spark.read.schema(
        "chunk_id long, text string, record_count int, source_files array<string>").json(f"{run}/chunks_json")
    embedded = vec.embed(stored_chunks, "text", model_factory)
    return _publish(spark, _home(spark, "chunk_collection", base), embedded, base).select(
        "chunk_id", "text", "record_count", "source_files", "embedding")
