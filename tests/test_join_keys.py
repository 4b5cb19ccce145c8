"""Join keys and cube counts against brute force and exact counts."""

from __future__ import annotations

import random
from itertools import product

import duckdb

from sheetwise.operators import join_keys
from sheetwise.plans import analytics, questions


def test_join_keys_match_brute_force(spark):
    rng = random.Random(6)
    long_text = "x" * 100
    rows = {
        "items": [(k, f"item {k}", 1, None if k < 3 else k % 5) for k in range(12)] + [(3, "item 3", 1, 3)],
        "sales": [(k, rng.choice([0, 1, 2, 5, 99, None]), rng.choice(["item 1", "item 7", "1", long_text]), 1) for k in range(40)],
        "notes": [(1, long_text, 7, 7), (2, "1", 7, 7), (5, None, None, 7)],
    }
    shapes = {"items": "id int, name string, one long, group_no int", "sales": "id long, item long, label string, one int",
              "notes": "id short, body string, seven int, eight int"}
    tables = {n: spark.createDataFrame(r, shapes[n]) for n, r in rows.items()}
    columns = {}
    for name, found in rows.items():
        distinct = set(found)
        for k, column in enumerate(tables[name].columns):
            values = [r[k] for r in distinct if r[k] is not None]
            columns[name, column] = set(values), bool(values) and len(values) == len(set(values))
    want = {}
    for (source, (held, is_key)), (key, (keys, key_ok)) in product(columns.items(), columns.items()):
        if not is_key and key_ok and source[0] != key[0] and held & keys:
            found = (-len(held & keys), len(keys), key), len(held)
            want[source] = min(want.get(source, found), found)
    got = {(r[0], r[1]): ((-r["matched_values"], r["key_values"], (r["key_table"], r["key_column"])), r["distinct_values"])
           for r in join_keys.find_join_keys(join_keys.column_values(tables)).collect()}
    assert want and got == want


def test_cube_counts_are_within_five_percent(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM '{sf0001}/order_lines.parquet'")
    want = {row[:6]: row[6:] for row in con.sql(analytics.ORDER_COUNTS_SQL).fetchall()}
    got = {tuple(r)[:6]: tuple(r)[6:] for r in analytics.order_counts_cube(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= max(1, w / 20) for key in want for g, w in zip(got[key], want[key]))


def test_reused_answers_match_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("questions", "upload_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    want = {row[0]: row[1:] for row in con.sql(questions.REUSE_EARLIER_ANSWERS_SQL).fetchall()}
    rows = questions.reuse_earlier_answers(spark, sf001).collect()
    assert {r["question_id"]: (r["data_version"], r["source_question_id"]) for r in rows} == want
    assert all(r["reused"] == (r["question_id"] != r["source_question_id"]) for r in rows) and len(rows) == len(want)
