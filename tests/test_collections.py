"""Collection builds: reuse skips the model entirely; chunks keep every record once."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from sheetwise.functions.vectors import WordCountEmbedder
from sheetwise.plans import collections, uploads


@pytest.fixture
def counted_model(tmp_path):
    """A model of zeros, and a function that tells how many texts it has embedded."""
    calls_dir = str(tmp_path / "calls")
    os.makedirs(calls_dir)

    def factory():
        import uuid

        def model(texts):
            with open(f"{calls_dir}/{uuid.uuid4().hex}", "w") as fh:
                fh.write(str(len(texts)))
            return np.zeros((len(texts), 4), dtype=np.float32)
        return model

    return factory, lambda: sum(int(open(os.path.join(calls_dir, name)).read()) for name in os.listdir(calls_dir))


def test_reuse_calls_model_only_when_missing(spark, sf0001, tmp_path, counted_model):
    factory, calls = counted_model
    home = str(tmp_path / "collection")
    first = collections.reuse_or_build_collection(spark, sf0001, factory, home).collect()
    built = calls()
    second = collections.reuse_or_build_collection(spark, sf0001, factory, home).collect()
    assert built == len(first) > 0
    assert calls() == built
    key = lambda r: (r["source"], r["sheet_name"] or "", r["row_index"])
    assert sorted(first, key=key) == sorted(second, key=key)


def test_chunks_hold_every_record_once_in_order(spark, sf0001):
    chunks = uploads.pack_chunks(spark, sf0001).orderBy("chunk_id").collect()
    records = uploads.record_text(spark, sf0001).select("position", "length").orderBy("position").collect()
    assert [c["chunk_id"] for c in chunks] == list(range(1, len(chunks) + 1))
    expected = 1
    for c in chunks:
        assert c["first_position"] == expected
        expected = c["last_position"] + 1
        assert c["record_count"] == c["last_position"] - c["first_position"] + 1
    assert expected == len(records) + 1
    assert sum(c["record_count"] for c in chunks) == len(records)


def test_refresh_embeds_only_added_documents(spark, sf001, tmp_path, counted_model):
    factory, calls = counted_model
    home, history = str(tmp_path / "collection"), spark.read.parquet(f"{sf001}/upload_history.parquet")
    documents = lambda files: Counter(tuple(r) for r in uploads.documents_of(files).select("source", "sheet_name", "text").collect())
    before, after = documents(history.where("modified_at < timestamp_ntz'2025-01-01 00:00:00'")), documents(history)
    want = {s: [0, 0, 0] for s, _, _ in before | after}
    for place, part in enumerate((before & after, after - before, before - after)):
        for (source, _, _), n in part.items():
            want[source][place] += n
    got = collections.refresh_document_collection(spark, sf001, factory, home).collect()
    assert {r["source"]: [r["kept"], r["added"], r["removed"]] for r in got} == want
    assert all(sum(v[k] for v in want.values()) for k in range(3))
    assert calls() <= sum(before.values()) + sum((after - before).values())
    done = calls()
    stored = collections.published(spark, home)
    rows = lambda df: Counter(tuple(r) for r in df.select("source", "sheet_name", "row_index", "text").collect())
    assert rows(stored) == rows(uploads.documents_of(history)) and stored.where("embedding is null").count() == 0
    again = collections.refresh_collection(spark, home, uploads.documents_of(history), factory).collect()
    assert calls() == done and all(r["added"] == r["removed"] == 0 for r in again)


def test_document_search_matches_brute_force(spark, sf0001, tmp_path):
    home = str(tmp_path / "search")
    got = {}
    for r in collections.search_upload_documents(spark, sf0001, home=home).orderBy("question_id", "rank").collect():
        got.setdefault(r["question_id"], []).append((r["distance"], r["source"], r["sheet_name"] or "", r["row_index"]))
    model = WordCountEmbedder()
    docs = uploads.corpus(spark, sf0001).collect()
    vectors = model([d["text"] for d in docs])
    want = {}
    for question_id, text in spark.read.parquet(f"{sf0001}/questions.parquet").select("question_id", "question").collect():
        vector = model([text or ""])[0]
        if vector.any():
            distances = np.round(((vectors - vector) ** 2).sum(axis=1), 6)
            ranked = [(float(x), d["source"], d["sheet_name"] or "", d["row_index"]) for x, d, v in zip(distances, docs, vectors) if v.any()]
            want[question_id] = sorted(ranked)[:7]
    assert want and got == want
