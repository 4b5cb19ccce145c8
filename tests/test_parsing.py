"""Money, head-count and yes/no parsing on hand-written cells, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetwise.functions.parsing import (
    integer_parse_failed, money_sum, parse_digits_integer, parse_money, strict_double, to_boolean,
)


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def test_parse_money_cases(spark):
    cases = {
        "$1,299.00": 1299.0, "1299.00": 1299.0, "1,299": 1299.0, " $12.50 ": 12.5, "USD 12.50": None,
        "($25.00)": -25.0, "(-5)": 5.0, "45%": 45.0, "€30": 30.0, "1e3": 1000.0, ".5": 0.5,
        "N/A": None, "": None, "12.": 12.0, "-7": -7.0, " $3.00 ": 3.0, "--5": None,
    }
    df = _one_col(spark, list(cases) + [None]).select("v", parse_money("v").alias("p"))
    got = {r["v"]: r["p"] for r in df.collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_parse_digits_integer(spark):
    cases = {"4,952": (4952, False), "unknown": (None, True), "12.50": (1250, False), "(100)": (100, False),
             "-7": (-7, False), "1-2": (None, True), "99999999999999999999": (None, True), None: (None, False)}
    df = _one_col(spark, list(cases)).select("v", parse_digits_integer("v").alias("p"),
                                              integer_parse_failed("v").alias("f"))
    for r in df.collect():
        assert (r["p"], r["f"]) == cases[r["v"]], r["v"]


def test_money_sum_of_tiny_and_huge_amounts(spark):
    def total(values, partitions=1):
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(partitions)
        return df.select(money_sum("v")).first()[0]

    assert total([4e-7]) == 4e-7
    assert total([1e40, 5.0]) == 1e40
    assert total([-2.5, None, 1e13, 0.5]) == 1e13 - 2
    assert total([None]) is None and total([]) is None
    values = [k * 0.1 for k in range(500)] + [3.3e15 + k for k in range(50)]
    assert total(values) == total(values[::-1], 7)


def test_to_boolean(spark):
    cases = {"Yes": True, " TRUE ": True, "t": True, "Y": True, "1": True, "n": False, "maybe": False,
             "NA": False, "0": False, None: None}
    df = _one_col(spark, list(cases)).select("v", to_boolean("v").alias("b"))
    for r in df.collect():
        assert r["b"] == cases[r["v"]], r["v"]


def test_strict_double_fails_on_text(spark):
    ok = _one_col(spark, ["12", " 3.5 ", None]).select(F.sum(strict_double("v"))).first()[0]
    assert ok == 15.5
    bad = _one_col(spark, ["12", "4,952"]).select(F.sum(strict_double("v")))
    try:
        bad.collect()
    except Exception as exc:
        assert "cannot cast to double" in str(exc)
    else:
        raise AssertionError("a non-number must fail the query")


def _python_money(text):
    """The money rules written directly in Python, for comparison."""
    import re
    if text is None:
        return None
    s = re.sub(r"[$₹€£¥%,\s]", "", text)
    if len(s) >= 2 and s.startswith("(") and s.endswith(")"):
        s = "-" + s[1:-1]
    if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", s):
        return float(s)
    return None


def test_parse_money_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet="0123456789$,.()-e %€ \t", max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, v string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_money("v").alias("p")).collect()}
    for i, text in enumerate(samples):
        want = _python_money(text)
        assert got[i] == want, repr(text)
