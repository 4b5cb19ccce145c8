"""Exact duplicates against plain Python grouping, with filters small enough to collide."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from sheetwise.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates

TEXTS = ["One text", "one TEXT", "other", None, "", "É", "é", " one text", "x" * 300_000, "X" * 300_000, "last"]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("bits", [1 << 15, 1 << 20])
def test_groups_match_plain_grouping(spark, make_docs, bits):
    texts = TEXTS + [f"only {k}" for k in range(300)] + ["hot"] * 400
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[lowered(text)].append(k)
    got = {r["doc_id"]: r for r in find_exact_duplicates(spark, make_docs(texts), bits=bits).collect()}
    assert sorted(got) == list(range(len(texts)))
    for text, ids in groups.items():
        for k in ids:
            assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (max(ids), len(ids), k == max(ids))
            assert got[k]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_keeps_one_whole_row_per_text(spark, make_docs):
    docs = make_docs(["a", "A", None, "", "b", "b"], ids=[1, 2, None, None, 7, 7])
    docs = docs.selectExpr("*", "doc_id as digest", "'kept as is' as `row`")
    left = drop_exact_duplicates(spark, docs)
    assert left.columns == docs.columns
    assert sorted((r["text"] or "", r["doc_id"]) for r in left.collect()) == [("", None), ("A", 2), ("b", 7)]


def test_empty_table(spark, make_docs):
    docs = make_docs(["a"]).where("false")
    assert find_exact_duplicates(spark, docs).count() == 0
    assert drop_exact_duplicates(spark, docs).count() == 0
