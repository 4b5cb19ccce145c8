"""Near-duplicate groups against all-pairs comparison of whole shingle sets."""

from __future__ import annotations

import random

from sheetwise.llm import near_duplicates
from sheetwise.llm.components import connected_components
from sheetwise.llm.near_duplicates import find_near_duplicates


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, sets):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, sets):
            for b, y in zip(ids, sets):
                if label[a] < label[b] and x and y and 100 * len(x & y) >= 85 * len(x | y):
                    label[b], changed = label[a], True
    return label


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_match_all_pairs(spark, make_docs):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one two", "One  TWO\n", "one two three", "È a b c d e", "è a b c d e", "nb sp a b c d"]
    passage = " ".join(f"common{k}" for k in range(60))
    for group in range(12):
        words = [f"w{group}x{rng.randrange(500)}" for _ in range(rng.choice([30, 150, 400]))]
        texts += [edited(rng, words, rng.randrange(6)) for _ in range(rng.choice([1, 2, 6, 25]))]
        texts.append(passage + " " + " ".join(words[:20]))
    texts += [texts[20].upper()] * 30
    ids = rng.sample(range(10_000), len(texts))
    sets = [shingles(t) for t in texts]
    want = components(ids, sets)
    got = {r["doc_id"]: r for r in find_near_duplicates(spark, make_docs(texts, ids), percent=85).collect()}
    assert sorted(got) == sorted(ids)
    for i, s in zip(ids, sets):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(s), want[i], want[i] == i)


def test_cut_and_extended_copies_are_one_group(spark, make_docs):
    texts = []
    for k in range(60):
        words = " ".join(f"w{k}x{n}" for n in range(90))
        texts += [f"{words} end{k}", words, words + "".join(f" more{k}x{n}" for n in range(15))]
    got = {r["doc_id"]: r["component_id"] for r in find_near_duplicates(spark, make_docs(texts), percent=85).collect()}
    assert got == {k: k // 3 * 3 for k in range(len(texts))}


def test_buckets_searched_in_tiles_lose_no_link(spark, make_docs, monkeypatch):
    words = [f"w{k}" for k in range(400)]
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 5)
    texts = [" ".join(words[k:k + 200]) for k in range(0, 200, 8)]
    got = {r["doc_id"]: r["component_id"] for r in find_near_duplicates(spark, make_docs(texts), percent=85).collect()}
    assert got == dict.fromkeys(range(len(texts)), 0)


def test_comparisons_of_many_variants_end_after_two_searches(spark, make_docs, monkeypatch):
    rng, runs = random.Random(3), []
    words = [f"w{k}" for k in range(150)]
    texts = [edited(rng, words, rng.randrange(1, 7)) for _ in range(150)]
    monkeypatch.setattr(near_duplicates, "connected_components",
                        lambda *given: runs.append(1) or connected_components(*given))
    got = {r["doc_id"]: r["component_id"] for r in find_near_duplicates(spark, make_docs(texts), percent=85).collect()}
    assert got == components(range(len(texts)), [shingles(t) for t in texts])
    assert len(runs) == 2


def test_rows_without_an_id_and_empty_tables(spark, make_docs):
    docs = make_docs(["a b c d e f"] * 2 + ["x"], [None, 3, None])
    rows = {(r["doc_id"], r["component_id"], r["kept"]) for r in find_near_duplicates(spark, docs).collect()}
    assert rows == {(None, 3, False), (3, 3, True), (None, None, True)}
    assert find_near_duplicates(spark, docs.where("false")).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 99)], "a long, b long")
    assert {tuple(r) for r in connected_components(spark, links).collect()} == {
        (k, 0) for k in range(51)} | {(99, 99), (100, 99)}
