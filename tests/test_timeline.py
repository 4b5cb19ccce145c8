"""Totals at moments, against a plain comparison of every moment with every span."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sheetwise.operators.timeline import OPEN_END, totals_at


def test_totals_equal_brute_force(spark):
    rng = random.Random(5)
    times = [rng.choice([rng.randrange(40), rng.randrange(10**6), 10**15 + rng.randrange(10**6)]) for _ in range(160)]
    spans = [(a, b, n) for n, (a, b) in enumerate(zip(times[::2], times[1::2])) if a <= b]
    spans += [(7, 7, 1000), (-300, 20, 1001), (16, 32, 1002), (5, OPEN_END, 1003)]
    moments = list(enumerate([-301, -300, -1, 0, 6, 7, 15, 16, 31, 32, *times, OPEN_END - 1]))
    got = totals_at(spark.createDataFrame(moments, "id long, at long"),
                    spark.createDataFrame(spans, "start long, end long, n long").withColumn("top", F.col("n")),
                    {"n": F.sum, "top": F.max})
    want = set()
    for key, at in moments:
        valid = [n for start, end, n in spans if start <= at < end]
        want.add((key, at, sum(valid) if valid else None, max(valid, default=None)))
    assert {tuple(r) for r in got.select("id", "at", "n", "top").collect()} == want
