"""Removal of repeated passages against a brute-force version over all 100-byte windows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sheetwise.llm import interval_expansion
from sheetwise.llm.bytetext import text_slices
from sheetwise.llm.interval_expansion import shared_prefix_runs
from sheetwise.llm.repeated_text import _segments, remove_repeats


def brute_force(texts):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for start in range(len(data) - 99):
            window = data[start: start + 100]
            if window in seen:
                gone[start: start + 100] = [True] * 100
            seen.add(window)
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(data)))
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 300])
def test_removal_matches_brute_force(spark, make_docs, anchor_bytes):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["stone", "rivér", "of", "the", "under", "quiet"]) + str(rng.randrange(999)) for _ in range(n))
    passages = [prose(n) for n in (14, 15, 16, 40, 120)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "y" * 101, "buy now " * 60, "x" * 260, "é" * 150]
    for k in range(60):
        parts = [prose(rng.randrange(1, 30)) for _ in range(3)]
        for passage in rng.sample(passages, rng.randrange(3)):
            cut = rng.randrange(20)
            parts.insert(rng.randrange(3), passage[cut:] if rng.random() < 0.5 else passage)
        texts.append(rng.choice([" ", ""]).join(parts))
    words = prose(80).split()
    for _ in range(12):
        words[rng.randrange(80)] = str(rng.random())
        texts.append(" ".join(words))
    texts += [texts[20]] * 8
    ids = rng.sample(range(1000), len(texts))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in remove_repeats(spark, make_docs(texts, ids), anchor_bytes=anchor_bytes).collect()}
    assert got == brute_force(dict(zip(ids, texts)))


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 300])
def test_rows_delivered_twice_and_rows_without_an_id(spark, make_docs, anchor_bytes):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"{rng.choice(['stone', 'of', 'quiet'])}{rng.randrange(9999)}" for _ in range(n))
    passage = prose(40)
    texts = {k: f"{prose(30)} {passage} {prose(30)}" for k in range(6)}
    want = brute_force(texts)
    ids = [0, 0, 1, 1, 2, 3, 4, 5]
    rows = remove_repeats(spark, make_docs([texts[k] for k in ids], ids), anchor_bytes=anchor_bytes).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows) == [
        (k, *want[k]) for k in ids]
    # The text without an id comes first and stays whole, as does another one that shares nothing with it.
    other = prose(120)
    rows = remove_repeats(spark, make_docs([*texts.values(), other], [None, 1, 2, 3, 4, 5, None]), anchor_bytes=anchor_bytes).collect()
    assert {(r["doc_id"], r["kept_sha256"]) for r in rows} == {(k or None, want[k][3]) for k in texts} | {
        (None, hashlib.sha256(other.encode()).hexdigest())}


def test_empty_table(spark, make_docs):
    assert remove_repeats(spark, make_docs(["a"]).where("false")).count() == 0


@pytest.mark.parametrize("read_through", [3, 256])
def test_interval_expansion_matches_sorted_suffixes(monkeypatch, read_through):
    monkeypatch.setattr(interval_expansion, "READ_THROUGH", read_through)
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = rng.integers(0, rng.integers(2, 6), rng.integers(0, 60)).astype(np.uint8)
        least, data = int(rng.integers(1, 8)), text.tobytes()
        order, run = shared_prefix_runs(text, least)
        assert [data[k:] for k in order] == sorted(data[k:] for k in range(len(data)))
        for k in range(1, len(order)):
            a, b = data[order[k - 1]:][:least], data[order[k]:][:least]
            assert (run[k] == run[k - 1]) == (a == b and len(a) == least)


def test_work_arrays_stay_small_beside_the_batch():
    texts = pa.array([" ".join(str(n) for n in range(at, at + 300)) for at in range(0, 1_500_000, 300)])
    tracemalloc.start()
    try:
        found = sum(len(_segments(data, offsets)[0]) for _, _, data, offsets in text_slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 100_000
    assert peak < 100 << 20
