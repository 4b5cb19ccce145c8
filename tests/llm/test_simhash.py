"""SimHash groups against all-pairs comparison of fingerprints made one bit at a time."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from sheetwise.llm import simhash
from sheetwise.llm.simhash import find_similar_prints


def fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, prints):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if label[a] < label[b] and (x ^ y).bit_count() <= 3:
                    label[b], changed = label[a], True
    return label


@pytest.mark.parametrize("part", [simhash.PART, 5])
def test_groups_match_all_pairs(spark, make_docs, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two\n", "one two three", "È a b", "è a b", "nb sp x y"]
    for group in range(8):
        words = [f"w{group}x{rng.randrange(300)}" for _ in range(rng.choice([40, 150, 400]))]
        for _ in range(rng.choice([2, 10, 30])):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    texts += [texts[20]] * 40 + ["a b c " * 70_000]
    ids = rng.sample(range(10_000), len(texts))
    prints = [fingerprint(t) for t in texts]
    want = components(ids, prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in find_similar_prints(spark, make_docs(texts, ids)).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in zip(ids, prints)}
    assert len(set(want.values())) < len(set(prints))


def test_every_close_pair_shares_a_bucket():
    masks = [int(m) for m in simhash._bit_groups(3)]
    rng = random.Random(2)
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(changed & m == 0 for m in masks)


def test_rows_without_an_id_and_empty_tables(spark, make_docs):
    docs = make_docs(["a b c d"] * 2 + ["x"], [None, 3, None])
    rows = {(r["doc_id"], r["component_id"]) for r in find_similar_prints(spark, docs).collect()}
    assert rows == {(None, 3), (3, 3), (None, None)}
    assert find_similar_prints(spark, docs.where("false")).count() == 0
