"""Keyed stream writers: newest wins, replays change nothing, compaction is invisible to readers."""

from __future__ import annotations

import datetime as dt

from sheetwise.streaming import periods, upserts

SCHEMA = "k long, v string, t timestamp"


def _rows(spark, items):
    return spark.createDataFrame([(k, v, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)) for k, v, h in items],
                                 SCHEMA)


def _table(df):
    return sorted((r["k"], r["v"]) for r in df.collect())


def test_merge_on_read(spark, tmp_path):
    target = str(tmp_path / "t")
    upserts.append_batch(spark, _rows(spark, [(1, "a", 1), (2, "b", 1), (1, "a2", 2)]), 0, target, "k", "t")
    upserts.append_batch(spark, _rows(spark, [(2, "b0", 0), (3, "c", 3)]), 1, target, "k", "t")
    want = [(1, "a2"), (2, "b"), (3, "c")]
    assert _table(upserts.read_latest(spark, target, "k", "t")) == want
    upserts.append_batch(spark, _rows(spark, [(2, "b0", 0), (3, "c", 3)]), 1, target, "k", "t")
    assert _table(upserts.read_latest(spark, target, "k", "t")) == want
    upserts.compact(spark, target, "k", "t")
    assert _table(upserts.read_latest(spark, target, "k", "t")) == want
    upserts.append_batch(spark, _rows(spark, [(3, "c2", 9)]), 2, target, "k", "t")
    assert _table(upserts.read_latest(spark, target, "k", "t")) == [(1, "a2"), (2, "b"), (3, "c2")]


def test_copy_on_write(spark, tmp_path):
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")
    upserts.upsert_batch(spark, _rows(spark, [(1, "a", 1), (2, "b", 1)]), 0, target, staging, "k", "t", buckets=4)
    upserts.upsert_batch(spark, _rows(spark, [(1, "old", 0), (2, "b2", 5), (3, "c", 1)]), 1, target, staging,
                         "k", "t", buckets=4)
    upserts.upsert_batch(spark, _rows(spark, [(1, "old", 0), (2, "b2", 5), (3, "c", 1)]), 1, target, staging,
                         "k", "t", buckets=4)
    assert _table(upserts.read_target(spark, target)) == [(1, "a"), (2, "b2"), (3, "c")]


def test_selling_periods_survive_a_restart(spark, tmp_path):
    schema = "line_id long, product_id long, quantity long, sold_at timestamp, loaded_at timestamp"
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    store, inbox = str(tmp_path / "store"), str(tmp_path / "in")

    def deliver(name, rows):
        lines = [(line, product, quantity, day(sold), day(loaded)) for line, product, quantity, sold, loaded in rows]
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{inbox}/{name}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
        periods.start_periods(stream, store, f"{store}/a").awaitTermination()
        periods.start_late_lines(stream, store, f"{store}/b").awaitTermination()

    first = [(1, 7, 2, 0, 0), (2, 7, None, 30, 30), (3, 7, 5, 80, 80), (4, 8, None, 80, 80), (5, None, 1, 80, 80)]
    deliver("one", first)
    # A line that joins two periods, one on the limit of 60 days, one beyond it, and a repeated delivery.
    deliver("two", [(6, 7, 1, 55, 100), (7, 9, 1, 40, 100), (8, 9, 1, 39, 100), *first])
    deliver("three", [(9, 7, 1, 400, 400)])
    deliver("four", [(10, 8, 3, 401, 401), *first])
    got = {tuple(r) for r in periods.current_periods(spark, store, f"{store}/a").collect()}
    assert got == {(7, day(0), day(80), 4, 8), (8, day(80), day(80), 1, None), (9, day(40), day(40), 1, 1),
                   (7, day(400), day(400), 1, 1), (8, day(401), day(401), 1, 3)}
    assert {r["line_id"] for r in periods.late_lines(spark, store).collect()} == {8}
