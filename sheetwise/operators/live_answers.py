"""Answering a table of questions with a caller's model, in rounds over the whole table.

SQL questions: the model writes a statement, sees it again with its full error
if it fails, and answers from the result.  Other questions are answered from
retrieved text.  The model then reviews each answer once.

Every reply is stored under a digest of its prompt before it is used.  A run
that is repeated with the same reply store, after a crash or with further
questions, asks the model only what it has never been asked.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parsing import strip_ws
from sheetwise.functions.sqltext import extract_fence
from sheetwise.operators.questions import (
    MAX_ATTEMPTS, attempt_round, call_model, final_attempts, result_context, sql_prompts,
)
from sheetwise.session import new_run_dir

Model = Callable[[], Callable[[list[str]], list[str]]]


def ask_once(spark: SparkSession, prompts: DataFrame, model: Model, store: str) -> DataFrame:
    """``question_id, reply`` for ``question_id, prompt``; equal prompts are asked once, stored ones never again."""
    shape = "prompt_key string, reply string"
    spark.createDataFrame([], shape).write.mode("append").parquet(store)
    spark.catalog.refreshByPath(store)
    keyed = prompts.select("question_id", "prompt", F.sha2("prompt", 256).alias("prompt_key"))
    asked = keyed.groupBy("prompt_key").agg(F.first("prompt").alias("prompt"))
    new = asked.join(spark.read.schema(shape).parquet(store), "prompt_key", "left_anti")
    call_model(new, "prompt", model).select("prompt_key", "reply").write.mode("append").parquet(store)
    spark.catalog.refreshByPath(store)
    replies = spark.read.schema(shape).parquet(store).groupBy("prompt_key").agg(F.min("reply").alias("reply"))
    return keyed.join(replies, "prompt_key").select("question_id", "reply")


def _answer_prompts(told: DataFrame) -> DataFrame:
    """Prompts for ``question_id, question, context`` and, where an answer was rejected, ``rejected, verdict``."""
    again = F.when(F.col("rejected").isNotNull(), F.concat(
        F.lit("\n\nThis answer was rejected: "), "rejected", F.lit("\nReview: "), F.coalesce("verdict", F.lit("")),
        F.lit("\nWrite a better one."))).otherwise(F.lit(""))
    return told.select("question_id", F.concat(
        F.lit("Answer from the context.\n\nContext:\n"), F.coalesce("context", F.lit("")), F.lit("\n\nQuestion: "),
        strip_ws("question"), again).alias("prompt"))


def _review_prompts(answered: DataFrame) -> DataFrame:
    return answered.select("question_id", F.concat(
        F.lit("Is this answer good? Reply 'good' or say what is wrong.\n\nQuestion: "), strip_ws("question"),
        F.lit("\n\nAnswer: "), F.coalesce("answer", F.lit(""))).alias("prompt"))


def answer_live(spark: SparkSession, questions: DataFrame, retrieved: DataFrame, schema_text: str, model: Model,
                tables: SparkSession, store: str) -> DataFrame:
    """One row per question: route, attempts, sql, succeeded, result_rows, answer and rounds.

    ``questions``: ``question_id, question, route`` (``sql``, ``vector`` or
    ``invalid``); ``retrieved``: ``question_id, context``.  Statements read the
    temporary views of the session ``tables`` and run at most three times a
    question.  A question whose last statement fails is answered with the error.
    ``invalid`` questions are never put to the model.  ``store`` is the folder of
    the model's replies.
    """
    home = new_run_dir(spark, "live_answers")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    pending, failed, rounds = questions.where("route = 'sql'").select("question_id", "question"), None, []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        replies = ask_once(spark, sql_prompts(pending, schema_text, failed), model, store)
        written = replies.select("question_id", F.nullif(extract_fence("reply"), F.lit("")).alias("sql"))
        rounds.append(attempt_round(spark, written, attempt, f"{home}/attempts", tables))
        failed = rounds[-1].where("not ok").select("question_id", "sql", "error")
        if failed.isEmpty():
            break
        pending = pending.join(failed.select("question_id"), "question_id")
    final = stored(final_attempts(reduce(DataFrame.unionByName, rounds)), "final")

    results = result_context(spark, final.where("succeeded").select("question_id", "sql", "result_rows", "columns"), tables=tables)
    context = results.select("question_id", F.col("text").alias("context")).unionByName(
        retrieved.select("question_id", "context"))
    answerable = questions.where("route = 'vector'").select("question_id", "question").unionByName(
        questions.join(final.where("succeeded").select("question_id"), "question_id").select("question_id", "question"))
    no_text = F.lit(None).cast("string")
    told = stored(answerable.join(context, "question_id", "left").withColumns({"rejected": no_text, "verdict": no_text}), "told")
    first = stored(told.drop("rejected", "verdict").join(
        ask_once(spark, _answer_prompts(told), model, store).withColumnRenamed("reply", "answer"), "question_id"), "first")
    verdicts = ask_once(spark, _review_prompts(first), model, store).withColumnRenamed("reply", "verdict")
    reviewed = stored(first.join(verdicts, "question_id").withColumn(
        "accepted", F.coalesce(F.lower("verdict").contains("good"), F.lit(False))), "reviewed")
    redone = ask_once(spark, _answer_prompts(reviewed.where("not accepted").withColumnRenamed("answer", "rejected")), model, store)
    answers = reviewed.select("question_id", "answer", "accepted").join(redone, "question_id", "left").select(
        "question_id", F.when(F.col("accepted"), F.col("answer")).otherwise(F.col("reply")).alias("answer"),
        F.when(F.col("accepted"), 1).otherwise(2).cast("int").alias("rounds"))

    out = questions.select("question_id", "route").join(final, "question_id", "left").join(answers, "question_id", "left")
    given_up = F.concat(F.lit("The data could not be queried: "), F.col("error"))
    return out.select(
        "question_id", "route", "attempts", "sql", "succeeded", "result_rows",
        F.when(~F.col("succeeded"), given_up).otherwise(F.col("answer")).alias("answer"),
        F.when(~F.col("succeeded"), 1).otherwise(F.col("rounds")).cast("int").alias("rounds"))
