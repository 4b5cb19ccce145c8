"""Jobs over the questions table and recorded model replies.

Model replies are recorded in ``model_replies`` (kind ``sql``, ``answer`` or
``verdict`` per attempt), so the pipeline replays them instead of calling a
live model; ``generate_sql`` and ``generate_answers`` show the live path with
a caller-supplied model.  Generated SQL runs against the loaded tables
``order_lines``, ``movies`` and ``organizations`` under those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parsing import strip_ws
from sheetwise.functions.sqltext import (
    extract_fence, extract_flatten, extract_leading_fence, first_keyword, route,
)
from sheetwise.functions.vectors import has_width
from sheetwise.operators import join_keys
from sheetwise.operators import questions as qa
from sheetwise.operators import vectors as vec
from sheetwise.operators.live_answers import answer_live
from sheetwise.operators.ordering import running_offsets
from sheetwise.plans.analytics import schema_context
from sheetwise.plans.vectors import RETRIEVAL_K, context_from_hits, retrieve_context
from sheetwise.session import new_run_dir
from sheetwise.sources.tables import keep_one_copy, read_table

QUERY_TABLES = ["order_lines", "movies", "organizations"]


def table_session(spark: SparkSession, base: str, names: list[str] = QUERY_TABLES) -> SparkSession:
    """A session of its own for SQL: it has these tables under their names and no view of other jobs."""
    session = spark.newSession()
    for name in names:
        read_table(session, base, name).createOrReplaceTempView(name)
    return session


def _questions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "questions")


def _replies(spark: SparkSession, base: str, kind: str | None = None) -> DataFrame:
    replies = keep_one_copy(read_table(spark, base, "model_replies"), "reply_id")
    return replies if kind is None else replies.where(F.col("kind") == kind)


def route_questions(spark: SparkSession, base: str) -> DataFrame:
    """Label each question sql, vector or invalid by the routing keywords."""
    q = _questions(spark, base)
    return q.select("question_id", route("question").alias("route"),
                    F.when(route("question") == "invalid", None).otherwise(first_keyword("question")).alias("keyword"))


def _extracted(spark: SparkSession, base: str, extract) -> DataFrame:
    return _replies(spark, base, "sql").select("reply_id", "question_id", "attempt", extract("reply").alias("sql"))


def extract_sql_fence(spark: SparkSession, base: str) -> DataFrame:
    """SQL from each reply: first sql fence, else first fence, else the whole reply."""
    return _extracted(spark, base, extract_fence)


def extract_sql_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Each reply flattened to one SQL line and cut at the first semicolon."""
    return _extracted(spark, base, extract_flatten)


def extract_sql_leading_fence(spark: SparkSession, base: str) -> DataFrame:
    """SQL from replies opening with an sql fence (last such fence), flattened."""
    return _extracted(spark, base, extract_leading_fence)


def _attempts_for(spark: SparkSession, base: str, questions: DataFrame) -> DataFrame:
    out = new_run_dir(spark, "sql_attempts") + "/attempts"
    return qa.sql_attempts(spark, questions, _replies(spark, base, "sql"), out, tables=table_session(spark, base))


def find_join_keys(spark: SparkSession, base: str) -> DataFrame:
    """For each column, the key of another table that it most likely refers to, so that prompts can name join conditions."""
    names = ["products", "order_lines", "questions", "model_replies", "customer", "supplier", "part", "orders", "lineitem",
             "nation", "region"]
    path = new_run_dir(spark, "find_join_keys")
    join_keys.column_values({name: read_table(spark, base, name) for name in names}).write.parquet(path)
    return join_keys.find_join_keys(spark.read.parquet(path))


def sql_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Every execution attempt of the SQL-routed questions, at most three each."""
    routed = _questions(spark, base).where(route("question") == "sql")
    return _attempts_for(spark, base, routed).select(
        "question_id", "attempt", "sql", "ok", "error", "result_rows")


def _answer_attempt1(spark: SparkSession, base: str) -> DataFrame:
    answers = _replies(spark, base, "answer").where(F.col("attempt") == 1)
    return answers.groupBy("question_id").agg(F.min_by("reply", "reply_id").alias("recorded_answer"))


def answer_questions_sql(spark: SparkSession, base: str) -> DataFrame:
    """Answer every non-blank question by SQL with up to three attempts; attach the recorded answer."""
    asked = _questions(spark, base).where(route("question") != "invalid")
    final = qa.final_attempts(_attempts_for(spark, base, asked))
    return final.join(_answer_attempt1(spark, base), "question_id", "left").select(
        "question_id", "attempts", "sql", "succeeded", F.when(F.col("succeeded"), None).otherwise(
            F.coalesce("error", F.lit("failed"))).alias("error"),
        F.when(F.col("succeeded"), F.col("recorded_answer")).alias("answer"))


def result_context(spark: SparkSession, base: str) -> DataFrame:
    """Prompt text from each SQL-routed question's successful query result."""
    routed = _questions(spark, base).where(route("question") == "sql")
    attempts = _attempts_for(spark, base, routed)
    ok = attempts.where(F.col("ok")).select("question_id", "sql", "result_rows", "columns")
    return qa.result_context(spark, ok, tables=table_session(spark, base))


def review_answers(spark: SparkSession, base: str) -> DataFrame:
    """Grade recorded answers with recorded verdicts and redo rejected ones once."""
    replies = _replies(spark, base)

    def pick(kind: str, attempt: int, name: str) -> DataFrame:
        return replies.where((F.col("kind") == kind) & (F.col("attempt") == attempt)).groupBy(
            "question_id").agg(F.min_by("reply", "reply_id").alias(name))

    answers = (pick("answer", 1, "answer1").join(pick("verdict", 1, "verdict1"), "question_id", "left")
               .join(pick("answer", 2, "answer2"), "question_id", "left"))
    return qa.review(answers)


def answer_routed(spark: SparkSession, base: str, questions: DataFrame, attempts_dir: str) -> DataFrame:
    """Routed answers for the given questions (``question_id, question, embedding``).

    SQL-routed questions get up to three stored attempts; vector-routed ones
    get the seven nearest passages as context; the recorded answer is attached
    to vector rows and to successful SQL rows.
    """
    q = questions.select("question_id", "question", "embedding", route("question").alias("route"))
    sql_side = qa.final_attempts(qa.sql_attempts(spark, q.where(F.col("route") == "sql"),
                                                 _replies(spark, base, "sql"), attempts_dir,
                                                 tables=table_session(spark, base)))
    vector_q = q.where((F.col("route") == "vector") & has_width("embedding")).select(
        F.col("question_id").alias("query_id"), F.col("embedding").alias("vector"))
    passages = read_table(spark, base, "passages")
    candidates = passages.where(has_width("embedding")).select(
        F.col("passage_id").alias("id"), F.col("embedding").alias("vector"))
    hits = vec.knn(vector_q, candidates, RETRIEVAL_K, vec.L2).select(
        F.col("query_id").alias("question_id"), "rank", F.col("id").alias("passage_id"))
    contexts = context_from_hits(hits, passages.select("passage_id", "text")).select("question_id", "context")
    answers = _answer_attempt1(spark, base)
    out = (q.select("question_id", "route").join(sql_side, "question_id", "left")
           .join(contexts, "question_id", "left").join(answers, "question_id", "left"))
    answered = (F.col("route") == "vector") | ((F.col("route") == "sql") & F.coalesce("succeeded", F.lit(False)))
    return out.select("question_id", "route", "sql", "succeeded",
                      F.when(F.col("route") == "vector", F.col("context")).alias("context"),
                      F.when(answered, F.col("recorded_answer")).alias("answer"))


def answer_questions_routed(spark: SparkSession, base: str) -> DataFrame:
    """Route each question; gather SQL results or retrieved passages; attach the recorded answer."""
    attempts_dir = new_run_dir(spark, "answer_questions_routed") + "/attempts"
    return answer_routed(spark, base, _questions(spark, base), attempts_dir)


def answers_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Per route and table hint: questions, answered questions and SQL successes.

    A report to watch the router and the SQL success rate together; it
    aggregates the routed answers, one row per (route, table_hint).
    """
    routed = answer_questions_routed(spark, base)
    hints = _questions(spark, base).select("question_id", "table_hint")
    return routed.join(hints, "question_id").groupBy("route", "table_hint").agg(
        F.count(F.lit(1)).alias("questions"), F.count("answer").alias("answered"),
        F.count_if(F.coalesce(F.col("succeeded"), F.lit(False))).alias("sql_succeeded"))


def run_sql(spark: SparkSession, base: str) -> DataFrame:
    """Free SQL written by a person over the loaded tables, run through the query guard."""
    return qa.run_sql(table_session(spark, base, QUERY_TABLES + ["products"]), """
        SELECT p.category, count(*) AS lines, count(DISTINCT o.order_no) AS orders,
               (SELECT count(*) FROM movies WHERE "rating" >= 8.0) AS well_rated_movies
        FROM order_lines o
        JOIN products p ON o.product_id = p.product_id
        GROUP BY p.category
    """)


def reuse_earlier_answers(spark: SparkSession, base: str) -> DataFrame:
    """For every question the earliest one with the same wording, table hint and data, and that one's answer.

    Upper and lower case and the amount of white space don't matter.  The data's
    version is the number of files that had arrived when the question was asked:
    uploads and questions are put in one order of time and counted along it.
    """
    arrivals = read_table(spark, base, "upload_history").select(
        F.col("modified_at").alias("at"), F.lit(1).alias("upload"), F.col("upload_id").alias("id"))
    questions = _questions(spark, base).where(route("question") != "invalid")
    events = arrivals.unionByName(questions.select(F.col("asked_at").alias("at"), F.lit(0).alias("upload"), F.col("question_id").alias("id")))
    versions = running_offsets(events, [F.col("at"), F.desc("upload"), F.col("id")], "upload").where("upload = 0").select(
        F.col("id").alias("question_id"), F.col("offset").alias("data_version"))
    wording = F.lower(F.regexp_replace(strip_ws("question"), r"(?U)\s+", " "))
    asked = questions.join(versions, "question_id").select(
        "question_id", "data_version", "asked_at", F.coalesce(F.concat(F.lit("="), "table_hint"), F.lit("")).alias("hint"),
        F.sha2(wording, 256).alias("wording"))
    same = ["hint", "data_version", "wording"]
    first = asked.groupBy(*same).agg(F.min_by("question_id", F.struct("asked_at", "question_id")).alias("source_question_id"))
    answers = review_answers(spark, base).select(F.col("question_id").alias("source_question_id"), F.col("final_answer").alias("answer"))
    return asked.join(first, same).join(answers, "source_question_id", "left").select(
        "question_id", "data_version", "source_question_id", (F.col("question_id") != F.col("source_question_id")).alias("reused"),
        "answer")


class TemplateSqlModel:
    """An offline stand-in for a language model that writes SQL.

    It answers every prompt with a fenced count over the table the question
    names, so the prompt-to-SQL path can run without a model service.
    """

    TABLE_WORDS = {"movie": "movies", "film": "movies", "organization": "organizations",
                   "compan": "organizations"}

    def __call__(self, prompts: list[str]) -> list[str]:
        out = []
        for prompt in prompts:
            question = prompt.rsplit("Question:", 1)[-1].lower()
            table = next((t for w, t in self.TABLE_WORDS.items() if w in question), "order_lines")
            out.append(f"```sql\nSELECT COUNT(*) AS n FROM {table}\n```")
        return out


class ContextEchoModel:
    """An offline stand-in for a language model that writes answers: it quotes the context's first line."""

    def __call__(self, prompts: list[str]) -> list[str]:
        out = []
        for prompt in prompts:
            context = prompt.split("Context:\n", 1)[-1].split("\n\nQuestion:", 1)[0].strip()
            out.append(context.splitlines()[0] if context else "I could not find that in the data.")
        return out


def _schema_text(spark: SparkSession, base: str) -> DataFrame:
    """All table descriptions as one text; one row, bounded by the number of tables."""
    per_table = schema_context(spark, base)
    return per_table.agg(F.array_join(F.sort_array(F.collect_list("text")), "\n\n").alias("schema_text"))


def generate_sql(spark: SparkSession, base: str, model_factory=TemplateSqlModel) -> DataFrame:
    """SQL from the caller's model for every SQL-routed question.

    Questions whose recorded first attempt failed get a prompt that shows the
    failed statement and its error, as a repair round would.
    """
    # One row, bounded by the number of tables and columns.
    schema_text = _schema_text(spark, base).first()["schema_text"]
    asked = _questions(spark, base).where(route("question") == "sql")
    first = _attempts_for_rounds(spark, base, asked, 1)
    failures = first.where(~F.col("ok") & F.col("sql").isNotNull()).select("question_id", "sql", "error")
    prompts = qa.sql_prompts(asked, schema_text, failures)
    replies = qa.call_model(prompts, "prompt", model_factory)
    return replies.select("question_id", "prompt", "reply", extract_fence("reply").alias("sql"))


def _attempts_for_rounds(spark: SparkSession, base: str, questions: DataFrame, rounds: int) -> DataFrame:
    out = new_run_dir(spark, "sql_attempts") + "/attempts"
    return qa.sql_attempts(spark, questions, _replies(spark, base, "sql"), out, rounds, table_session(spark, base))


def generate_answers(spark: SparkSession, base: str, model_factory=ContextEchoModel) -> DataFrame:
    """An answer per question from retrieved context and schema text, written by the caller's model."""
    schema = _schema_text(spark, base).select("schema_text").scalar()
    q = _questions(spark, base).where(route("question") != "invalid")
    queries = q.where(has_width("embedding")).select(F.col("question_id").alias("query_id"),
                                                     F.col("embedding").alias("vector"))
    passages = read_table(spark, base, "passages")
    candidates = passages.where(has_width("embedding")).select(
        F.col("passage_id").alias("id"), F.col("embedding").alias("vector"))
    hits = vec.knn(queries, candidates, RETRIEVAL_K, vec.L2).select(
        F.col("query_id").alias("question_id"), "rank", F.col("id").alias("passage_id"))
    contexts = context_from_hits(hits, passages.select("passage_id", "text"))
    prompts = q.select("question_id", "question").join(contexts, "question_id", "left").select(
        "question_id", F.concat(F.lit("Answer from the context and schema.\n\nSchema:\n"), schema,
                                F.lit("\n\nContext:\n"), F.coalesce("context", F.lit("")),
                                F.lit("\n\nQuestion: "), strip_ws("question")).alias("prompt"))
    return qa.call_model(prompts, "prompt", model_factory).select("question_id", F.col("reply").alias("answer"))


class OfflineModel:
    """An offline stand-in for a model that writes SQL, answers from a context and reviews answers."""

    def __call__(self, prompts: list[str]) -> list[str]:
        write_sql, answer = TemplateSqlModel(), ContextEchoModel()

        def reply(prompt: str) -> str:
            if prompt.startswith("You write Spark SQL"):
                return write_sql([prompt])[0]
            if prompt.startswith("Is this answer good?"):
                return "not in the context" if prompt.endswith("I could not find that in the data.") else "good"
            return answer([prompt])[0]

        return [reply(p) for p in prompts]


def answer_questions_live(spark: SparkSession, base: str, model_factory=OfflineModel, store: str | None = None) -> DataFrame:
    """Every question answered by the caller's model: from its own SQL, with retries, or from retrieved passages.

    Pass a ``store`` folder to keep the model's replies: a later run with the
    same folder asks it only what is new.
    """
    questions = _questions(spark, base).select("question_id", "question", route("question").alias("route"))
    schema_text = _schema_text(spark, base).first()["schema_text"]
    wanted = questions.where("route = 'vector'").select("question_id")
    return answer_live(spark, questions, retrieve_context(spark, base).join(wanted, "question_id"), schema_text,
                       model_factory, table_session(spark, base), store or new_run_dir(spark, "model_replies"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

_BLANK_SQL = "(question IS NULL OR trim(question, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')"
_KEYWORDS_SQL = ["count", "total", "sum", "average", "avg", "max", "min", "top", "highest", "lowest",
                 "how many", "all", "most", "least"]

ROUTE_QUESTIONS_SQL = f"""
SELECT question_id,
       CASE WHEN {_BLANK_SQL} THEN 'invalid'
            WHEN {' OR '.join(f"contains(lower(question), '{k}')" for k in _KEYWORDS_SQL)} THEN 'sql'
            ELSE 'vector' END AS route,
       CASE WHEN {_BLANK_SQL} THEN NULL
            {' '.join(f"WHEN contains(lower(question), '{k}') THEN '{k}'" for k in _KEYWORDS_SQL)} END AS keyword
FROM questions
"""

REUSE_EARLIER_ANSWERS_SQL = f"""
WITH q AS (SELECT question_id, table_hint, asked_at,
                  (SELECT count(*) FROM upload_history u WHERE u.modified_at <= questions.asked_at) AS data_version,
                  lower(trim(regexp_replace(question, '[\\s\\x0B\\x85\\p{{Z}}]+', ' ', 'g'))) AS wording
           FROM questions WHERE NOT {_BLANK_SQL})
SELECT question_id, data_version,
       first_value(question_id) OVER (PARTITION BY table_hint, data_version, wording ORDER BY asked_at, question_id) AS source_question_id
FROM q
"""

REVIEW_ANSWERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_replies),
a1 AS (SELECT question_id, arg_min(reply, reply_id) AS answer1 FROM r WHERE kind = 'answer' AND attempt = 1 GROUP BY 1),
v1 AS (SELECT question_id, arg_min(reply, reply_id) AS verdict1 FROM r WHERE kind = 'verdict' AND attempt = 1 GROUP BY 1),
a2 AS (SELECT question_id, arg_min(reply, reply_id) AS answer2 FROM r WHERE kind = 'answer' AND attempt = 2 GROUP BY 1),
j AS (SELECT a1.question_id, answer1, verdict1, answer2,
             (verdict1 IS NULL OR contains(lower(verdict1), 'good')) AS acc
      FROM a1 LEFT JOIN v1 USING (question_id) LEFT JOIN a2 USING (question_id))
SELECT question_id, CAST(CASE WHEN acc THEN 1 ELSE 2 END AS INTEGER) AS rounds, acc AS accepted,
       CASE WHEN acc THEN answer1 ELSE coalesce(answer2, answer1) END AS final_answer
FROM j
"""
