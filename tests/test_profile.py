"""Profiles on a small made-up table with awkward names, NaN, nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetwise.operators import profile


def _table(spark):
    rows = [(0, "Lamp", 2.5, None, 1), (1, "Desk", float("nan"), None, 2), (2, "Lamp", 2.5, None, 1),
            (3, None, 7.0, None, 3), (4, "Lamp", 2.5, None, 1)]
    return spark.createDataFrame(rows, "pos long, `Item Name` string, `Price (USD)` double, empty string, qty long")


def test_schema_context_quotes_awkward_names(spark):
    df = _table(spark)
    columns = ["Item Name", "Price (USD)", "empty", "qty"]
    text = profile.schema_context(df, "items", [F.col("pos")], 2, columns).first()["text"]
    assert text.split("\n") == [
        "Table: items",
        '- "Item Name" (string): e.g. Lamp, Desk',
        '- "Price (USD)" (double): e.g. 2.5, NaN',
        "- empty (string)",
        "- qty (bigint): e.g. 1, 2",
    ]


def test_counts(spark):
    df = _table(spark).drop("pos")
    missing = {r["column"]: r["null_count"] for r in profile.missing_values(df).collect()}
    assert missing == {"Item Name": 1, "Price (USD)": 1, "empty": 5, "qty": 0, "*": 7}
    dup = profile.duplicate_rows(df).first()
    assert (dup["rows"], dup["duplicate_rows"], dup["distinct_rows"]) == (5, 2, 3)
    info = profile.table_info(df).orderBy("position").collect()
    assert [(r["column"], r["data_type"], r["row_count"]) for r in info] == [
        ("Item Name", "string", 5), ("Price (USD)", "double", 5), ("empty", "string", 5), ("qty", "bigint", 5)]


def test_column_samples_follow_storage_order(spark):
    df = _table(spark).repartition(3)
    got = profile.column_samples(df, ["Item Name", "qty"], [F.col("pos")], 3).orderBy("position", "n").collect()
    assert [(r["column"], r["n"], r["value"]) for r in got] == [
        ("Item Name", 1, "Lamp"), ("Item Name", 2, "Desk"), ("Item Name", 3, "Lamp"),
        ("qty", 1, "1"), ("qty", 2, "2"), ("qty", 3, "1")]
