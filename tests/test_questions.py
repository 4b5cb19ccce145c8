"""Routing, SQL extraction and the guarded SQL runner."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from sheetwise.functions.sqltext import extract_fence, extract_flatten, extract_leading_fence, first_keyword, route
from sheetwise.operators import questions as qa
from sheetwise.operators.live_answers import answer_live


def test_router(spark):
    cases = {"HOW MANY orders are open?": ("sql", "how many"), "Find a light laptop": ("sql", "top"),
             "Which country is it in?": ("sql", "count"), "Show revenue per region": ("vector", None),
             "   \n": ("invalid", None), None: ("invalid", None),
             "profit margin for each product": ("vector", None)}
    df = spark.createDataFrame([(q,) for q in cases], "q string").select(
        "q", route("q").alias("r"), first_keyword("q").alias("k"))
    for row in df.collect():
        want = cases[row["q"]]
        assert row["r"] == want[0]
        if want[0] != "invalid":
            assert row["k"] == want[1]


# Made-up model replies in the shapes a model writes SQL.
REPLIES = [
    "Here you go:\n```sql\nSELECT `a` FROM t;\n```\nthanks",
    "```\nSELECT 1\n```\n```sql\nSELECT 2;\n```",
    "SELECT x FROM t; DROP TABLE t;",
    "```SQL\n-- note\nSELECT y\nFROM t\n```",
    "```sql\nSELECT 1\n```\ntext\n```sql\nSELECT 3 -- c\n# hash\n;\n```",
]


def test_extraction_modes(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(REPLIES)], "i int, r string")
    got = {row["i"]: (row["a"], row["b"], row["c"]) for row in df.select(
        "i", extract_fence("r").alias("a"), extract_flatten("r").alias("b"),
        extract_leading_fence("r").alias("c")).collect()}
    assert got[0] == ("SELECT `a` FROM t", "Here you go: SELECT `a` FROM t", "Here you go: ```sql SELECT `a` FROM t")
    assert got[1][0] == "SELECT 2"
    assert got[1][1] == "SELECT 1 SELECT 2"
    assert got[2] == ("SELECT x FROM t; DROP TABLE t", "SELECT x FROM t", "SELECT x FROM t")
    assert got[3][0] == "-- note\nSELECT y\nFROM t"
    assert got[3][1] == "SQL SELECT y FROM t"
    assert got[4][2] == "SELECT 3 -- c # hash"


def test_check_query_rejects_non_queries(spark):
    spark.range(3).createOrReplaceTempView("qa_numbers")
    assert qa.check_query(spark, 'SELECT "id" FROM qa_numbers').count() == 3
    assert qa.check_query(spark, "WITH a AS (SELECT 1 AS x) SELECT x FROM a").count() == 1
    for bad in ["DROP VIEW qa_numbers", "SELECT 1; SELECT 2", "INSERT INTO qa_numbers SELECT 1",
                "SELECT reflect('java.lang.System', 'exit', '0')", "", "SELECT * FROM parquet.`/tmp`"]:
        with pytest.raises(Exception):
            qa.check_query(spark, bad)
    assert spark.catalog.tableExists("qa_numbers")


def test_sql_attempts_stop_at_first_success(spark, tmp_path):
    spark.range(5).createOrReplaceTempView("qa_five")
    questions = spark.createDataFrame([(1,), (2,), (3,)], "question_id long")
    # Made-up recorded replies: question 1 fails then succeeds, 2 succeeds at once, 3 never has a usable reply.
    replies = spark.createDataFrame([
        (1, 1, "```sql\nSELECT nope FROM qa_five\n```"), (1, 2, "SELECT id FROM qa_five"),
        (1, 3, "SELECT 1"), (2, 1, "SELECT id FROM qa_five WHERE id > 2;"), (3, 2, "DROP VIEW qa_five"),
    ], "question_id long, attempt int, reply string")
    out = qa.sql_attempts(spark, questions, replies, str(tmp_path / "attempts"))
    rows = {(r["question_id"], r["attempt"]): r for r in out.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3)]
    assert rows[(1, 2)]["ok"] and rows[(1, 2)]["result_rows"] == 5 and not rows[(1, 1)]["ok"]
    assert rows[(2, 1)]["result_rows"] == 2
    assert rows[(3, 1)]["error"] == "no reply for attempt 1" and not rows[(3, 2)]["ok"]
    assert spark.catalog.tableExists("qa_five")
    final = {r["question_id"]: r for r in qa.final_attempts(out).collect()}
    assert final[1]["attempts"] == 2 and final[1]["succeeded"] and final[3]["attempts"] == 3


def test_evaluate_rows_forces_columns(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string").select(F.col("v").cast("double").alias("d"))
    with pytest.raises(Exception):
        qa.evaluate_rows(df)


def test_review(spark):
    answers = spark.createDataFrame([
        (1, "a1", "good", "b1"), (2, "a2", "not good", "b2"), (3, "a3", "bad", "b3"), (4, "a4", None, "b4"),
        (5, "a5", "BAD", None)], "question_id long, answer1 string, verdict1 string, answer2 string")
    got = {r["question_id"]: (r["rounds"], r["accepted"], r["final_answer"]) for r in qa.review(answers).collect()}
    assert got == {1: (1, True, "a1"), 2: (1, True, "a2"), 3: (2, False, "b3"), 4: (1, True, "a4"),
                   5: (2, False, "a5")}


def test_final_attempt_keeps_last_statement(spark):
    attempts = spark.createDataFrame([
        (1, 1, "SELECT a", False, "e1", None), (1, 2, "SELECT b", False, "e2", None),
        (1, 3, None, False, "no reply for attempt 3", None), (2, 1, "SELECT 1", True, None, 1)],
        "question_id long, attempt int, sql string, ok boolean, error string, result_rows long"
    ).withColumn("columns", F.lit(None).cast("array<string>"))
    got = {r["question_id"]: (r["attempts"], r["sql"], r["succeeded"]) for r in qa.final_attempts(attempts).collect()}
    assert got == {1: (3, "SELECT b", False), 2: (1, "SELECT 1", True)}


def test_answers_by_route_is_consistent(spark, sf0001):
    from sheetwise.plans import questions as plans_questions

    rows = plans_questions.answers_by_route(spark, sf0001).collect()
    asked = spark.read.parquet(f"{sf0001}/questions.parquet").count()
    assert sum(r["questions"] for r in rows) == asked
    for r in rows:
        assert r["answered"] <= r["questions"]
        if r["route"] != "sql":
            assert r["sql_succeeded"] == 0
        if r["route"] == "invalid":
            assert r["answered"] == 0


def test_guard_reads_the_plan_not_the_text(spark):
    assert qa.check_query(spark, "SELECT 'reflect' AS x").first()[0] == "reflect"
    assert qa.check_query(spark, "SELECT transform(array(1, 2), x -> x + 1) AS x").first()[0] == [2, 3]
    call = "reflect('java.util.UUID', 'randomUUID')"
    for bad in [f"SELECT {call}", f"SELECT (SELECT {call}) AS x FROM range(2)", f"SELECT id FROM range(3) WHERE {call} <> ''",
                f"SELECT id FROM range(3) WHERE id IN (SELECT length({call}) FROM range(2))", f"SELECT try_{call}",
                "SELECT TRANSFORM(id) USING 'cat' AS (x string) FROM range(3)"]:
        with pytest.raises(qa.RejectedStatement):
            qa.check_query(spark, bad)


def test_attempts_see_only_their_tables_and_can_be_rerun(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("left_by_another_job")
    tables = spark.newSession()
    tables.range(5).createOrReplaceTempView("numbers")
    questions = spark.createDataFrame([(1,), (2,)], "question_id long")
    # Made-up model replies.
    replies = spark.createDataFrame([(1, 1, "SELECT * FROM left_by_another_job"), (1, 2, "SELECT id FROM numbers"),
                                     (2, 1, "SELECT nothing FROM numbers")], "question_id long, attempt int, reply string")
    for _ in range(2):
        rows = qa.sql_attempts(spark, questions, replies, str(tmp_path / "attempts"), tables=tables).collect()
        got = {(r["question_id"], r["attempt"]): (r["ok"], r["result_rows"]) for r in rows}
        assert len(rows) == 5 and got == {(1, 1): (False, None), (1, 2): (True, 5), (2, 1): (False, None),
                                          (2, 2): (False, None), (2, 3): (False, None)}


def test_statements_never_write_and_read_only_views(spark, tmp_path):
    spark.sql("CREATE TABLE IF NOT EXISTS guarded_rows (a INT) USING parquet")
    spark.range(3).createOrReplaceTempView("open_rows")
    folder = tmp_path / "written"
    try:
        before = spark.table("guarded_rows").count()
        for bad in ["SELECT 1) INSERT INTO guarded_rows (a", "INSERT INTO guarded_rows SELECT 1",
                    f"SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT (1",
                    "FROM open_rows INSERT INTO guarded_rows SELECT 1", "SELECT * FROM guarded_rows",
                    "SELECT * FROM default.guarded_rows", "SELECT id FROM open_rows WHERE id IN (SELECT a FROM guarded_rows)",
                    "WITH x AS (SELECT a FROM guarded_rows) SELECT * FROM x", "SELECT * FROM IDENTIFIER('guarded_rows')",
                    "SELECT * FROM guarded_rows, (WITH guarded_rows AS (SELECT 1) SELECT * FROM guarded_rows)"]:
            with pytest.raises(qa.RejectedStatement):
                qa.check_query(spark, bad)
        assert spark.table("guarded_rows").count() == before and not folder.exists()
        assert qa.check_query(spark, "WITH x AS (SELECT * FROM OPEN_rows) SELECT * FROM x JOIN open_rows USING (id)").count() == 3
    finally:
        spark.sql("DROP TABLE guarded_rows")


def scripted_model(log):
    """Made-up replies: the first statement for question 1 fails, and the first answer to question 3 is rejected."""
    def reply(prompt):
        if prompt.startswith("You write Spark SQL"):
            if "never works" in prompt:
                return "DROP TABLE numbers"
            return "SELECT id FROM numbers" if "Error:" in prompt or "ready" in prompt else "```sql\nSELECT nothing FROM numbers\n```"
        if prompt.startswith("Is this answer good?"):
            return "wrong" if "Answer: passage" in prompt else "Good"
        if "rejected: passage" in prompt:
            return "better"
        return "passage" if "old story" in prompt else "rows: " + prompt.split("Total rows: ")[1].split()[0]

    def model(prompts):
        with open(f"{log}/{uuid.uuid4().hex}", "w") as file:
            json.dump(prompts, file)
        return [reply(p) for p in prompts]

    return lambda: model


def test_live_answers_retry_review_and_never_ask_twice(spark, tmp_path):
    tables, log = spark.newSession(), tmp_path / "log"
    log.mkdir()
    tables.range(5).createOrReplaceTempView("numbers")
    questions = spark.createDataFrame(
        [(1, "how many?", "sql"), (2, "ready, how many?", "sql"), (3, "who?", "vector"), (4, " ", "invalid"),
         (5, "all that never works", "sql"), (6, "how many? ", "sql")], "question_id long, question string, route string")
    retrieved = spark.createDataFrame([(3, "old story")], "question_id long, context string")
    run = lambda: {r["question_id"]: tuple(r)[1:] for r in answer_live(
        spark, questions, retrieved, "numbers(id)", scripted_model(str(log)), tables, str(tmp_path / "replies")).collect()}
    got = run()
    failed = got.pop(5)
    assert failed[:5] == ("sql", 3, "DROP TABLE numbers", False, None) and failed[6] == 1 and "DROP" in failed[5]
    assert got == {1: ("sql", 2, "SELECT id FROM numbers", True, 5, "rows: 5", 1),
                   2: ("sql", 1, "SELECT id FROM numbers", True, 5, "rows: 5", 1),
                   3: ("vector", None, None, None, None, "better", 2), 4: ("invalid",) + (None,) * 6,
                   6: ("sql", 2, "SELECT id FROM numbers", True, 5, "rows: 5", 1)}
    prompts = [p for f in log.iterdir() for p in json.loads(f.read_text())]
    assert len(prompts) == len(set(prompts))
    assert any("Query: SELECT nothing FROM numbers\nError: " in p and "UNRESOLVED_COLUMN" in p for p in prompts)
    assert run()[1] == got[1] and len([p for f in log.iterdir() for p in json.loads(f.read_text())]) == len(prompts)
