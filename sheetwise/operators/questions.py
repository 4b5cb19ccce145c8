"""Answering tables of questions: SQL attempts with repair, result context, review.

Generated SQL is untrusted text.  ``check_query`` hands a statement to Spark only
after a parser entry that knows nothing but queries has accepted it, so no DDL,
DML or command is ever run.  A statement may read the temporary views of its
session and nothing else: stored tables, file paths, Java methods and scripts
are refused.

Only the Spark driver can submit SQL, so each distinct statement is submitted
once as its own distributed query; the number of jobs follows the number of
distinct statements, not the table size.  The driver holds one page of statements
at a time.  Each round of attempts is written out before the next round is
derived from it, so a rerun never repeats a model call whose output was stored.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched

import pandas as pd
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parsing import strip_ws
from sheetwise.functions.sqltext import extract_fence
from sheetwise.session import new_run_dir, ship_package

MAX_ATTEMPTS = 3
PREVIEW_ROWS = 20
CONCURRENT_STATEMENTS = 8
# Statements whose texts and results the driver holds at once.
STATEMENTS_PER_PAGE = 500
_RESULTS = "sql string, ok boolean, error string, result_rows long, columns array<string>"
# Tables in a parsed plan, and names that are known only when the query is analysed.
_RELATION = re.compile(r"'UnresolvedRelation \[(.*?)\], \[|(PlanWithUnresolvedIdentifier) ")
_SCRIPT = re.compile(r"'?ScriptTransformation ")
# Expressions that run code from outside the query, and the words without which a statement has none.
_FOREIGN_CODE = re.compile(r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect)"')
_FOREIGN_WORDS = re.compile(r"reflect|java_method", re.IGNORECASE)
# The plan that Spark appends to an analysis error; its column numbers differ from run to run.
_ERROR_PLAN = re.compile(r";\n['+:A-Z].*", re.DOTALL)
_SETTINGS = {"spark.sql.ansi.doubleQuotedIdentifiers": "true", "spark.sql.runSQLOnFiles": "false"}


class RejectedStatement(ValueError):
    """The text is not a single read-only query."""


def _with_settings(spark: SparkSession, fn):
    saved = {k: spark.conf.get(k, None) for k in _SETTINGS}
    try:
        for k, v in _SETTINGS.items():
            spark.conf.set(k, v)
        return fn()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _check_relations(spark: SparkSession, plan: str) -> None:
    """Refuse every table that isn't a temporary view of the session; names of subqueries pass."""
    views = spark._jsparkSession.sessionState().catalog()
    for name, computed in set(_RELATION.findall(plan)):
        if computed or ", " in name:
            raise RejectedStatement("tables are named by one plain word")
        if views.getTempView(name).isEmpty() and spark.catalog.tableExists(f"`{name.replace('`', '``')}`"):
            raise RejectedStatement(f"table {name} is not open to queries")


def _parse(spark: SparkSession, statement: str) -> DataFrame:
    if statement is None or not statement.strip():
        raise RejectedStatement("empty statement")
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(statement).toString()
    except ParseException as exc:
        raise RejectedStatement(f"not a single query: {exc}") from exc
    _check_relations(spark, plan)
    query = spark.sql(statement)
    foreign = _FOREIGN_WORDS.search(statement) and _FOREIGN_CODE.search(query._jdf.queryExecution().analyzed().toJSON())
    if foreign or _SCRIPT.search(plan):
        raise RejectedStatement("reflection and script transforms are not allowed")
    return query


def check_query(spark: SparkSession, statement: str) -> DataFrame:
    """The analysed DataFrame of a single read-only query, or ``RejectedStatement``."""
    return _with_settings(spark, lambda: _parse(spark, statement))


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run free SQL over the session's temporary views; queries only, identifiers may be double-quoted."""
    return check_query(spark, statement)


def evaluate_rows(df: DataFrame) -> int:
    """Row count of a result with every column computed.

    A plain ``count()`` lets the optimizer prune columns, so a value that
    fails only when computed would go unnoticed; hashing all columns forces
    each one to be evaluated.
    """
    if not df.columns:
        return df.count()
    positional = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    row = positional.agg(F.count(F.lit(1)).alias("n"),
                         F.max(F.hash(*[F.col(c) for c in positional.columns])).alias("h")).first()
    return row["n"]


def _run_one(spark: SparkSession, stmt: str) -> tuple:
    try:
        df = _parse(spark, stmt)
        return stmt, True, None, int(evaluate_rows(df)), list(df.columns)
    except Exception as exc:  # every failure of untrusted SQL becomes an error value
        return stmt, False, f"{type(exc).__name__}: {_ERROR_PLAN.sub('', str(exc).strip())}", None, None


def run_statements(spark: SparkSession, statements: list[str], parallel: int = CONCURRENT_STATEMENTS,
                   tables: SparkSession | None = None) -> DataFrame:
    """``sql, ok, error, result_rows, columns`` for each distinct statement, each run once.

    Statements see the views of the session ``tables``, by default those of ``spark``.
    Statements run as concurrent Spark jobs from a few driver threads; the
    parser settings are set once around the whole set.
    """
    tables = tables or spark
    distinct = list(dict.fromkeys(s for s in statements if s is not None))

    def run_all() -> list[tuple]:
        if len(distinct) <= 1 or parallel <= 1:
            return [_run_one(tables, s) for s in distinct]
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return list(pool.map(lambda s: _run_one(tables, s), distinct))

    rows = _with_settings(tables, run_all)
    return spark.createDataFrame(rows, _RESULTS)


def run_in_pages(spark: SparkSession, statements: DataFrame, out_dir: str, tables: SparkSession | None = None) -> DataFrame:
    """``run_statements`` for the distinct values of a column, page by page; results go to ``out_dir``."""
    texts = statements.toDF("sql").where("sql is not null").distinct()
    spark.createDataFrame([], _RESULTS).write.mode("overwrite").parquet(out_dir)
    for page in batched(texts.toLocalIterator(), STATEMENTS_PER_PAGE):
        run_statements(spark, [row["sql"] for row in page], tables=tables).write.mode("append").parquet(out_dir)
    spark.catalog.refreshByPath(out_dir)
    return spark.read.parquet(out_dir)


def attempt_round(spark: SparkSession, written: DataFrame, attempt: int, out_dir: str,
                  tables: SparkSession | None = None) -> DataFrame:
    """Run one round's statements (``question_id, sql``) and store what came of them below ``out_dir``."""
    path = f"{out_dir}/round-{attempt}"
    results = run_in_pages(spark, written.select("sql"), f"{out_dir}-results/round-{attempt}", tables)
    written.join(results, "sql", "left").select(
        "question_id", F.lit(attempt).cast("int").alias("attempt"), "sql", F.coalesce("ok", F.lit(False)).alias("ok"),
        F.when(F.col("sql").isNull(), F.lit(f"no reply for attempt {attempt}")).otherwise(F.col("error")).alias("error"),
        "result_rows", "columns").write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def sql_attempts(spark: SparkSession, questions: DataFrame, replies: DataFrame, out_dir: str,
                 max_attempts: int = MAX_ATTEMPTS, tables: SparkSession | None = None) -> DataFrame:
    """Run each question's SQL reply per attempt until one succeeds, at most ``max_attempts``.

    ``questions``: ``question_id``; ``replies``: ``question_id, attempt, reply``
    (kind ``sql``, one per attempt).  Each round is written to its own folder of
    ``out_dir`` before the next round is chosen, so a rerun replaces it.  SQL
    sees the views of the session ``tables``, by default ``spark``.  Returns ``question_id, attempt, sql, ok,
    error, result_rows, columns``.
    """
    pending, rounds = questions.select("question_id").distinct(), []
    for attempt in range(1, max_attempts + 1):
        this = pending.join(replies.where(F.col("attempt") == attempt).select(
            "question_id", extract_fence("reply").alias("sql")), "question_id", "left")
        rounds.append(attempt_round(spark, this, attempt, out_dir, tables))
        pending = rounds[-1].where(~F.col("ok")).select("question_id")
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, rounds)


def final_attempts(attempts: DataFrame) -> DataFrame:
    """Per question: attempts made, the last statement extracted, success and last error."""
    last = attempts.groupBy("question_id").agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.max_by("sql", F.when(F.col("sql").isNotNull(), F.col("attempt"))).alias("sql"),
        F.max_by(F.struct("ok", "error", "result_rows", "columns"), "attempt").alias("l"))
    return last.select("question_id", "attempts", "sql", F.col("l.ok").alias("succeeded"),
                       F.col("l.error").alias("error"), F.col("l.result_rows").alias("result_rows"),
                       F.col("l.columns").alias("columns"))


def result_context(spark: SparkSession, succeeded: DataFrame, preview_rows: int = PREVIEW_ROWS,
                   tables: SparkSession | None = None) -> DataFrame:
    """Prompt text per question from its successful query: SQL, total, columns and preview rows.

    Each distinct statement is re-run with a limit, so at most ``preview_rows``
    rows of any result reach the driver.
    """
    tables = tables or spark
    path = new_run_dir(spark, "result_previews")

    def preview(statement: str) -> tuple[str, str]:
        rows = _parse(tables, statement).limit(preview_rows).collect()
        return statement, "\n".join(" | ".join("NULL" if v is None else str(v) for v in row) for row in rows)

    spark.createDataFrame([], "sql string, preview string").write.parquet(path)
    with ThreadPoolExecutor(max_workers=CONCURRENT_STATEMENTS) as pool:
        for page in batched(succeeded.select("sql").distinct().toLocalIterator(), STATEMENTS_PER_PAGE):
            previews = _with_settings(tables, lambda: list(pool.map(preview, [row["sql"] for row in page])))
            spark.createDataFrame(previews, "sql string, preview string").write.mode("append").parquet(path)
    joined = succeeded.join(spark.read.parquet(path), "sql")
    n = F.least(F.col("result_rows"), F.lit(preview_rows)).cast("int")
    text = F.concat_ws("\n", F.concat(F.lit("SQL: "), F.col("sql")),
                       F.concat(F.lit("Total rows: "), F.col("result_rows").cast("string")),
                       F.concat(F.lit("Columns: "), F.array_join("columns", ", ")),
                       F.concat(F.lit("Rows (first "), n.cast("string"), F.lit("):")), F.col("preview"))
    return joined.select("question_id", "sql", F.col("result_rows").alias("total_rows"), "columns",
                         n.alias("preview_rows"), text.alias("text"))


def review(answers: DataFrame) -> DataFrame:
    """Accept or redo each answer once from recorded verdicts.

    ``answers`` has per question ``answer1``, ``verdict1`` and ``answer2``.  A
    verdict containing ``good`` (any case, so ``not good`` too) or no verdict
    accepts; otherwise round 2's answer is final, or round 1's if none exists.
    """
    accepted = F.col("verdict1").isNull() | F.lower(F.col("verdict1")).contains("good")
    return answers.select(
        "question_id", F.when(accepted, 1).otherwise(2).cast("int").alias("rounds"), accepted.alias("accepted"),
        F.when(accepted, F.col("answer1")).otherwise(F.coalesce("answer2", "answer1")).alias("final_answer"))


def call_model(df: DataFrame, prompt_col: str, model_factory: Callable[[], Callable[[list[str]], list[str]]],
               out_col: str = "reply") -> DataFrame:
    """Adds the model's reply to each prompt; the model is built once per task, fed in batches."""
    ship_package(df.sparkSession)
    schema = df.schema.simpleString()[len("struct<"):-1] + f",{out_col}:string"

    def run(batches):
        model = model_factory()
        for pdf in batches:
            replies = model([p if p is not None else "" for p in pdf[prompt_col].tolist()])
            yield pdf.assign(**{out_col: pd.Series(replies, index=pdf.index, dtype=object)})

    return df.mapInPandas(run, schema)


def sql_prompts(asked: DataFrame, schema_text: str, failures: DataFrame | None = None) -> DataFrame:
    """One prompt per question: schema text, the question, and the last failed statement with its error."""
    prompts = asked.select("question_id", "question")
    if failures is not None:
        prompts = prompts.join(failures.select("question_id", F.col("sql").alias("failed_sql"), "error"),
                               "question_id", "left")
    else:
        prompts = prompts.withColumn("failed_sql", F.lit(None).cast("string")).withColumn(
            "error", F.lit(None).cast("string"))
    retry = F.when(F.col("error").isNotNull(), F.concat(
        F.lit("\n\nThe previous query failed.\nQuery: "), F.coalesce("failed_sql", F.lit("(none)")),
        F.lit("\nError: "), F.col("error"), F.lit("\nWrite a corrected query."))).otherwise(F.lit(""))
    text = F.concat(F.lit("You write Spark SQL for the tables below. Return one query in a ```sql block.\n\n"),
                    F.lit(schema_text), F.lit("\n\nQuestion: "), strip_ws("question"), retry)
    return prompts.select("question_id", text.alias("prompt"))
