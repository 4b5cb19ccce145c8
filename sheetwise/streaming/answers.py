"""Answering questions as they arrive.

Each micro-batch drops questions already answered (an anti-join against the
stored answers), answers the rest with the routed pipeline, and writes them
to the answer store partitioned by batch id, overwriting only that batch's
partition.  A re-delivered question is therefore never sent to a model again,
and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwise.plans.questions import answer_routed
from sheetwise.streaming.upserts import BUCKET_COL, BUCKETS, path_exists

ANSWER_SCHEMA = ("question_id long, route string, sql string, succeeded boolean, context string, "
                 "answer string")


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def answer_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str, store: str) -> None:
    """Answer the questions of one batch that have no stored answer yet.

    Answers are stored partitioned by (bucket of ``question_id``, batch), so
    the check for earlier answers reads only the buckets this batch touches.
    """
    answers_dir = f"{store}/answers"
    cached = batch.dropDuplicates(["question_id"]).withColumn(BUCKET_COL, _bucket("question_id")).persist()
    asked = cached
    try:
        if path_exists(spark, answers_dir):
            touched = [r[0] for r in asked.select(BUCKET_COL).distinct().collect()]
            spark.catalog.refreshByPath(answers_dir)
            done = (spark.read.parquet(answers_dir)
                    .where(F.col(BUCKET_COL).isin(touched) & (F.col("batch") != batch_id)).select("question_id"))
            asked = asked.join(done, "question_id", "left_anti")
        if asked.isEmpty():
            return
        answered = answer_routed(spark, base, asked.drop(BUCKET_COL), f"{store}/attempts/batch={batch_id}")
        (answered.withColumn(BUCKET_COL, _bucket("question_id")).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COL, "batch").parquet(answers_dir))
    finally:
        cached.unpersist()


def start_answering(stream: DataFrame, base: str, store: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start a query answering a stream of question rows against the tables in ``base``."""
    spark = stream.sparkSession
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: answer_batch(spark, df, bid, base, store)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_answers(spark: SparkSession, store: str) -> DataFrame:
    """All answers written so far, one row per question."""
    answers_dir = f"{store}/answers"
    if not path_exists(spark, answers_dir):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    spark.catalog.refreshByPath(answers_dir)
    return spark.read.parquet(answers_dir).drop("batch", BUCKET_COL).dropDuplicates(["question_id"])
