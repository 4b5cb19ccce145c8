"""Jobs over the stored vector collections and the question vectors.

Passages are the stored collection rows (384-value embeddings, some invalid);
questions carry the vector of each question.  Text never travels through the
distance computations: searches join it back onto the final top-k only.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions.vectors import DIM, has_width, invalid_reason, is_valid_vector
from sheetwise.operators import keywords
from sheetwise.operators import vector_store as store
from sheetwise.operators import vectors as vec
from sheetwise.session import job_dir, new_run_dir
from sheetwise.sources.tables import read_table

RETRIEVAL_K = 7
#: Passages that each ranking of a hybrid search adds, and the offset that evens out their first ranks.
FUSED_RANKS, FUSION_OFFSET = 100, 60
CONTEXT_SEPARATOR = "\n\n---\n\n"
CELLS = 64
ANN_K = 3
ANN_NPROBE = 16
RECALL_PROBES = [1, 2, 4, 8, 16, 32, 64]
APPEND_CUTOFF = "2025-01-01"

COLLECTION_SCHEMA = ("passage_id long, collection string, text string, embedding array<float>, "
                     "extra_json string, extra map<string,string>")


def _passages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passages")


def _search_queries(spark: SparkSession, base: str) -> DataFrame:
    q = read_table(spark, base, "questions").where(has_width("embedding"))
    return q.select(F.col("question_id").alias("query_id"), F.col("embedding").alias("vector"))


def _search_candidates(spark: SparkSession, base: str) -> DataFrame:
    p = _passages(spark, base).where(has_width("embedding"))
    return p.select(F.col("passage_id").alias("id"), F.col("embedding").alias("vector"))


def validate_collection_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Check every stored vector; quarantine invalid rows and keep the rest as the usable collection."""
    passages = _passages(spark, base)
    checked = passages.withColumn("reason", invalid_reason("embedding"))
    out = new_run_dir(spark, "validate_collection_vectors")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/collection")
    return checked.select("passage_id", "collection", F.col("reason").isNull().alias("valid"), "reason")


def collection_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per collection: rows, valid vectors, widest vector, distinct texts, rows with extra fields."""
    return _passages(spark, base).groupBy("collection").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_valid_vector("embedding")).alias("valid"),
        F.max(F.size("embedding")).cast("int").alias("dim"),
        F.count_distinct("text").alias("distinct_texts"), F.count("extra_json").alias("with_extra"))


def _declared(rows: DataFrame, *keep: str) -> DataFrame:
    """Rows shaped to the declared collection schema; extra JSON fields parsed as text."""
    return rows.select(
        "passage_id", "collection", "text", "embedding", "extra_json",
        F.from_json("extra_json", "map<string,string>").alias("extra"), *keep)


def build_collection(spark: SparkSession, base: str) -> DataFrame:
    """Store every valid passage under the declared schema, replacing any older copy."""
    valid = _passages(spark, base).where(is_valid_vector("embedding"))
    declared = _declared(valid).where(F.assert_true(F.size("embedding") == DIM).isNull())
    target = f"{job_dir(spark, 'build_collection')}/collection"
    declared.write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    snapshot = f"collection_{hashlib.md5(base.encode()).hexdigest()[:8]}_{int(time.time())}"
    spark.createDataFrame([(snapshot, target)], "snapshot string, path string").write.mode("append").parquet(
        f"{job_dir(spark, 'build_collection')}/snapshots")
    stored = spark.read.schema(COLLECTION_SCHEMA).parquet(target)
    return stored.select("passage_id", "collection", "text", "embedding", "extra_json")


def append_collection(spark: SparkSession, base: str) -> DataFrame:
    """Append newly arrived valid passages to the stored collection; report counts per collection.

    Rows whose id is already stored are not inserted again, so appending a
    batch twice leaves the totals unchanged; stored files are never rewritten.
    """
    flagged = _passages(spark, base).where(is_valid_vector("embedding")).withColumn(
        "_new", F.col("inserted_at") >= F.lit(APPEND_CUTOFF).cast("timestamp"))
    valid = _declared(flagged, "_new")
    target = f"{new_run_dir(spark, 'append_collection')}/collection"
    valid.where(~F.col("_new")).drop("_new").write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)

    def stored() -> DataFrame:
        return spark.read.schema(COLLECTION_SCHEMA).parquet(target)

    # One row per collection: counts are taken now, before anything is appended.
    before = spark.createDataFrame(
        [(r["collection"], r["n"]) for r in stored().groupBy("collection").agg(F.count(F.lit(1)).alias("n")).collect()],
        "collection string, before long")
    batch = valid.where(F.col("_new")).drop("_new")

    def append_once() -> DataFrame:
        fresh = batch.join(stored().select("passage_id"), "passage_id", "left_anti").select(*batch.columns)
        counts = fresh.groupBy("collection").agg(F.count(F.lit(1)).alias("inserted")).collect()
        fresh.write.mode("append").parquet(target)
        spark.catalog.refreshByPath(target)
        return spark.createDataFrame([(r["collection"], r["inserted"]) for r in counts],
                                     "collection string, inserted long")

    inserted = append_once()
    append_once()
    total = stored().groupBy("collection").agg(F.count(F.lit(1)).alias("total"))
    return (before.join(inserted, "collection", "full").join(total, "collection", "full")
            .select("collection", F.coalesce("before", F.lit(0)).cast("long").alias("before"),
                    F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                    F.col("total").cast("long")))


def knn_l2(spark: SparkSession, base: str) -> DataFrame:
    """The seven nearest passages of every question by squared Euclidean distance."""
    hits = vec.knn(_search_queries(spark, base), _search_candidates(spark, base), RETRIEVAL_K, vec.L2)
    return hits.select(F.col("query_id").alias("question_id"), "rank", F.col("id").alias("passage_id"),
                       F.col("score").alias("distance"))


def knn_cosine(spark: SparkSession, base: str) -> DataFrame:
    """The three passages most similar to every question by cosine similarity."""
    hits = vec.knn(_search_queries(spark, base), _search_candidates(spark, base), 3, vec.COSINE)
    return hits.select(F.col("query_id").alias("question_id"), "rank", F.col("id").alias("passage_id"),
                       "score")


def hybrid_search(spark: SparkSession, base: str) -> DataFrame:
    """The seven best passages of every question by meaning and by words together.

    Vectors miss names and numbers, words miss paraphrases.  A passage gets
    1 / (FUSION_OFFSET + rank) from each of the two rankings that holds it.
    """
    asked = read_table(spark, base, "questions").select(F.col("question_id").alias("query_id"), F.col("question").alias("text"))
    texts = _passages(spark, base).select(F.col("passage_id").alias("id"), "text")
    near = vec.knn(_search_queries(spark, base), _search_candidates(spark, base), FUSED_RANKS, vec.L2, digits=6)
    both = near.select("query_id", "id", F.col("rank").alias("meaning_rank")).join(
        keywords.search(asked, texts, FUSED_RANKS).select("query_id", "id", F.col("rank").alias("word_rank")),
        ["query_id", "id"], "full")
    part = lambda rank: F.coalesce(1.0 / (FUSION_OFFSET + F.col(rank)), F.lit(0.0))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    fused = both.withColumn("score", part("meaning_rank") + part("word_rank")).withColumn("rank", F.row_number().over(best))
    return fused.where(F.col("rank") <= RETRIEVAL_K).select(
        F.col("query_id").alias("question_id"), "rank", F.col("id").alias("passage_id"), "meaning_rank", "word_rank", "score")


def retrieve_context(spark: SparkSession, base: str) -> DataFrame:
    """Per question, the texts of its seven nearest passages joined in rank order."""
    hits = knn_l2(spark, base)
    texts = _passages(spark, base).select("passage_id", "text")
    return context_from_hits(hits, texts)


def context_from_hits(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """``question_id, passages, context`` from ranked hits; each group holds at most k rows."""
    joined = hits.join(texts, "passage_id")
    return joined.groupBy("question_id").agg(
        F.count(F.lit(1)).cast("int").alias("passages"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "text"))), lambda x: x["text"]),
                     CONTEXT_SEPARATOR).alias("context"))


def _valid_vectors(spark: SparkSession, base: str) -> DataFrame:
    p = _passages(spark, base).where(is_valid_vector("embedding"))
    return p.select(F.col("passage_id").alias("id"), F.col("embedding").alias("vector"))


def _cell_index(spark: SparkSession, base: str):
    assigned, centers = vec.assign_cells(_valid_vectors(spark, base), CELLS)
    return assigned, centers


def build_ann_index(spark: SparkSession, base: str) -> DataFrame:
    """Partition the valid vectors into at most 64 cells; store vectors by cell and the centroids."""
    assigned, centers = _cell_index(spark, base)
    out = new_run_dir(spark, "build_ann_index")
    assigned.write.mode("overwrite").partitionBy("cell").parquet(f"{out}/vectors")
    spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                          "cell int, centroid array<float>").write.mode("overwrite").parquet(f"{out}/centroids")
    stored = spark.read.parquet(f"{out}/vectors")
    cents = spark.read.parquet(f"{out}/centroids")
    return stored.join(cents, "cell").select(F.col("id").alias("passage_id"), F.col("cell").cast("int"),
                                             "centroid")


def _index_home(spark: SparkSession, base: str) -> str:
    """Where the index of a data folder's passages lives; another folder once the passages change."""
    version = _passages(spark, base).agg(F.hex(F.bit_xor(F.xxhash64("passage_id", "embedding")))).first()[0]
    return job_dir(spark, f"passage_index_{hashlib.md5(base.encode()).hexdigest()[:8]}_{version}")


def ann_search(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top three passages of every question from the stored index, which the first search makes."""
    home = _index_home(spark, base)
    if not store.index_exists(spark, home):
        store.create_index(spark, _valid_vectors(spark, base), home, CELLS)
    hits = store.search_index(spark, _search_queries(spark, base), home, ANN_K, ANN_NPROBE)
    texts = _passages(spark, base).select(F.col("passage_id").alias("id"), "text")
    return hits.join(texts, "id").select(F.col("query_id").alias("question_id"), "rank",
                                         F.col("id").alias("passage_id"), F.col("score").alias("distance"), "text")


def grow_vector_index(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """Index the passages up to the start of 2025, add the later ones to the stored index, and search it."""
    home = home or new_run_dir(spark, "growing_index")
    later = F.col("inserted_at") >= F.lit("2025-01-01").cast("timestamp_ntz")
    passages = _passages(spark, base).where(is_valid_vector("embedding")).select(
        F.col("passage_id").alias("id"), F.col("embedding").alias("vector"), later.alias("later"))
    store.create_index(spark, passages.where("not later").drop("later"), home, CELLS)
    store.add_to_index(spark, passages.where("later").drop("later"), home)
    questions = read_table(spark, base, "questions").where(is_valid_vector("embedding")).select(
        F.col("question_id").alias("query_id"), F.col("embedding").alias("vector"))
    hits = store.search_index(spark, questions, home, RETRIEVAL_K, ANN_NPROBE)
    return hits.join(passages.select("id", "later"), "id").select(
        F.col("query_id").alias("question_id"), "rank", F.col("id").alias("passage_id"), F.col("score").alias("distance"),
        F.col("later").alias("added_later"))


def ann_recall_report(spark: SparkSession, base: str) -> DataFrame:
    """Recall of the cell search against exact top-3 at several probe counts, with timings."""
    queries = _search_queries(spark, base).where(
        F.forall("vector", lambda x: ~F.isnan(x)))
    assigned, centers = _cell_index(spark, base)
    out = new_run_dir(spark, "ann_recall_report")
    assigned.write.mode("overwrite").partitionBy("cell").parquet(f"{out}/vectors")
    stored = spark.read.parquet(f"{out}/vectors")
    exact = vec.knn(queries, stored.select("id", "vector"), ANN_K, vec.L2).select("query_id", "id")
    exact.write.mode("overwrite").parquet(f"{out}/exact")
    exact = spark.read.parquet(f"{out}/exact")
    rows = []
    counts = vec.cell_counts(stored)
    for nprobe in RECALL_PROBES:
        hits = vec.probe(queries, stored, centers, ANN_K, nprobe, counts=counts).select("query_id", "id")
        found = exact.join(hits, ["query_id", "id"], "left_semi")
        rows.append(found.groupBy("query_id").count().select(F.lit(nprobe).alias("nprobe"), "query_id", "count"))
    per = rows[0]
    for r in rows[1:]:
        per = per.unionByName(r)
    found = per.groupBy("nprobe").agg(F.sum("count").alias("found"))
    wanted = exact.select(F.count(F.lit(1))).scalar()
    n_queries = exact.select(F.count_distinct("query_id")).scalar()
    return found.select(F.col("nprobe").cast("int"), F.lit(len(centers)).alias("cells"),
                        n_queries.alias("queries"), (F.col("found") / wanted).alias("recall"))


def embed_text(spark: SparkSession, base: str) -> DataFrame:
    """Vectors for every passage text and question with the default offline embedder."""
    passages = vec.embed(_passages(spark, base).select(
        F.lit("passage").alias("kind"), F.col("passage_id").alias("id"), "text"), "text")
    questions = vec.embed(read_table(spark, base, "questions").select(
        F.lit("question").alias("kind"), F.col("question_id").alias("id"), F.col("question").alias("text")), "text")
    return passages.unionByName(questions).select("kind", "id", "embedding")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_NON_FINITE_SQL = "list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))"

VALIDATE_COLLECTION_VECTORS_SQL = f"""
SELECT passage_id, collection, reason IS NULL AS valid, reason
FROM (SELECT passage_id, collection,
             CASE WHEN embedding IS NULL THEN 'missing'
                  WHEN len(embedding) <> {DIM} THEN 'width ' || CAST(len(embedding) AS VARCHAR)
                  WHEN {_NON_FINITE_SQL} THEN 'non-finite' END AS reason
      FROM passages)
"""

COLLECTION_STATS_SQL = f"""
SELECT collection, count(*) AS rows,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = {DIM} AND NOT {_NON_FINITE_SQL}) AS valid,
       CAST(max(len(embedding)) AS INTEGER) AS dim, count(DISTINCT text) AS distinct_texts,
       count(extra_json) AS with_extra
FROM passages GROUP BY collection
"""

# Brute force over every (question, passage) pair: a test oracle for the exact search.
KNN_L2_SQL = f"""
WITH q AS (SELECT question_id, embedding::DOUBLE[] AS v FROM questions WHERE len(embedding) = {DIM}),
     p AS (SELECT passage_id, embedding::DOUBLE[] AS v FROM passages WHERE len(embedding) = {DIM}),
     d AS (SELECT question_id, passage_id, pow(list_distance(q.v, p.v), 2) AS distance FROM q, p)
SELECT question_id, CAST(rank AS INTEGER) AS rank, passage_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, passage_id) AS rank FROM d)
WHERE rank <= {RETRIEVAL_K}
"""

HYBRID_SEARCH_SQL = f"""
WITH q AS (SELECT question_id, embedding::DOUBLE[] AS v FROM questions WHERE len(embedding) = {DIM}),
     p AS (SELECT passage_id, embedding::DOUBLE[] AS v FROM passages WHERE len(embedding) = {DIM}),
     near AS (SELECT question_id, passage_id, row_number() OVER (
                PARTITION BY question_id ORDER BY round(pow(list_distance(q.v, p.v), 2), 6), passage_id) AS meaning_rank
              FROM q, p QUALIFY meaning_rank <= {FUSED_RANKS}),
     w AS (SELECT passage_id, regexp_extract_all(text, '[A-Za-z0-9]+') AS words FROM passages),
     f AS (SELECT passage_id, lower(word) AS word, any_value(length) AS length, count(*) AS f
           FROM (SELECT passage_id, len(words) AS length, unnest(words) AS word FROM w) GROUP BY 1, 2),
     n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
     size AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM w),
     asked AS (SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[A-Za-z0-9]+'))) AS word FROM questions),
     scored AS (SELECT question_id, passage_id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
                         / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
                FROM asked JOIN f USING (word) JOIN n USING (word), size GROUP BY 1, 2),
     worded AS (SELECT question_id, passage_id, row_number() OVER (
                  PARTITION BY question_id ORDER BY score DESC, passage_id) AS word_rank
                FROM scored QUALIFY word_rank <= {FUSED_RANKS}),
     fused AS (SELECT question_id, passage_id, meaning_rank, word_rank,
                      coalesce(1 / ({FUSION_OFFSET} + meaning_rank), 0) + coalesce(1 / ({FUSION_OFFSET} + word_rank), 0) AS score
               FROM near FULL JOIN worded USING (question_id, passage_id))
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, passage_id) AS INTEGER) AS rank,
       passage_id, CAST(meaning_rank AS INTEGER) AS meaning_rank, CAST(word_rank AS INTEGER) AS word_rank, score
FROM fused QUALIFY rank <= {RETRIEVAL_K}
"""

KNN_COSINE_SQL = f"""
WITH q AS (SELECT question_id, embedding::DOUBLE[] AS v FROM questions WHERE len(embedding) = {DIM}),
     p AS (SELECT passage_id, embedding::DOUBLE[] AS v FROM passages WHERE len(embedding) = {DIM}),
     d AS (SELECT question_id, passage_id, list_cosine_similarity(q.v, p.v) AS score FROM q, p)
SELECT question_id, CAST(rank AS INTEGER) AS rank, passage_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, passage_id) AS rank FROM d)
WHERE rank <= 3
"""


COLLECTIONS_NAMESPACE = "collections"


def publish_collections(spark: SparkSession, base: str) -> DataFrame:
    """Store each passage collection as its own table in the ``collections`` namespace.

    Any older table of the same name is dropped first.  Returns one row per
    published table with its row count and vector width, read from the
    stored tables.  The number of collections is a handful of names, so the
    loop over them runs on the driver; every write is a distributed job.
    """
    from sheetwise.sources.catalog import create_namespace, save_table

    valid = _declared(_passages(spark, base).where(is_valid_vector("embedding")))
    names = [r["collection"] for r in valid.select("collection").distinct().orderBy("collection").collect()]
    create_namespace(spark, COLLECTIONS_NAMESPACE)
    home = new_run_dir(spark, "publish_collections")
    parts = []
    for name in names:
        table = "".join(ch if ch.isalnum() else "_" for ch in name)
        stored = save_table(valid.where(F.col("collection") == name), table, f"{home}/{table}",
                            COLLECTIONS_NAMESPACE)
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("dim"))
                     .select(F.lit(COLLECTIONS_NAMESPACE).alias("namespace"), F.lit(table).alias("table_name"),
                             F.lit(name).alias("collection"), "rows", F.col("dim").cast("int")))
    if not parts:
        return spark.createDataFrame([], "namespace string, table_name string, collection string, rows long, dim int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages whose text repeats under another id in the same collection, with the id kept.

    The kept id is the smallest per (collection, text), found by an aggregate
    combined map-side and joined back, so a text repeated very often never
    gathers its ids in one place.  One row per dropped passage.
    """
    passages = _passages(spark, base).select("passage_id", "collection", "text")
    kept = passages.groupBy("collection", "text").agg(
        F.min("passage_id").alias("kept_id"), F.count(F.lit(1)).alias("copies"))
    return (passages.join(kept.where(F.col("copies") > 1), ["collection", "text"])
            .where(F.col("passage_id") != F.col("kept_id"))
            .select("collection", "passage_id", "kept_id", "copies"))


DUPLICATE_PASSAGES_SQL = """
SELECT p.collection, p.passage_id, k.kept_id, k.copies
FROM passages p
JOIN (SELECT collection, text, min(passage_id) AS kept_id, count(*) AS copies
      FROM passages GROUP BY collection, text HAVING count(*) > 1) k
  ON p.collection = k.collection AND p.text = k.text
WHERE p.passage_id <> k.kept_id
"""
