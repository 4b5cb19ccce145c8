"""Exact search against a NumPy brute force, cell search against exact, vector checks."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from sheetwise.functions.vectors import DIM, HashingEmbedder, invalid_reason
from sheetwise.operators import vector_store
from sheetwise.operators import vectors as vec


def _frames(spark, n_docs=300, n_queries=20, seed=3):
    rng = np.random.default_rng(seed)
    docs = rng.normal(size=(n_docs, DIM)).astype(np.float32)
    docs *= (1 + np.arange(n_docs) % 3)[:, None].astype(np.float32)
    docs[11] = docs[10]  # a repeated vector under two ids, to check the tie rule
    queries = rng.normal(size=(n_queries, DIM)).astype(np.float32)
    queries[0] = docs[10]
    cand = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in enumerate(docs)],
                                 "id long, vector array<float>").repartition(5)
    qdf = spark.createDataFrame([(int(1000 + i), [float(x) for x in v]) for i, v in enumerate(queries)],
                                "query_id long, vector array<float>")
    return docs.astype(np.float64), queries.astype(np.float64), cand, qdf


def _brute(docs, queries, k, metric):
    out = {}
    for qi, q in enumerate(queries):
        if metric == "l2":
            score = ((docs - q) ** 2).sum(axis=1)
            order = sorted(range(len(docs)), key=lambda i: (score[i], i))
        else:
            score = docs @ q / (np.linalg.norm(docs, axis=1) * np.linalg.norm(q))
            order = sorted(range(len(docs)), key=lambda i: (-score[i], i))
        out[1000 + qi] = [(i, score[i]) for i in order[:k]]
    return out


def test_knn_matches_brute_force(spark):
    docs, queries, cand, qdf = _frames(spark)
    for metric, k in (("l2", 7), ("cosine", 3)):
        want = _brute(docs, queries, k, metric)
        for bound in (vec.MAX_BROADCAST_QUERY_BYTES, 0):
            got = {}
            hits = vec.knn(qdf, cand, k, metric, cells=9, max_broadcast_bytes=bound)
            for r in hits.orderBy("query_id", "rank").collect():
                got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
            assert set(got) == set(want)
            for q in want:
                assert [i for i, _ in got[q]] == [i for i, _ in want[q]], (metric, bound, q)
                assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-9, atol=1e-9)
    first = [r["id"] for r in vec.knn(qdf.where(F.col("query_id") == 1000), cand, 2, "l2").orderBy("rank").collect()]
    assert first == [10, 11]


def test_many_queries_are_not_copied_to_cells(spark, monkeypatch, capsys):
    docs, queries, cand, qdf = _frames(spark, n_queries=40)
    monkeypatch.setattr(vec, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vec, "TASK_CANDIDATES", 100)
    for metric, k in (("l2", 7), ("cosine", 3), ("l2", 400)):
        hits = vec.knn(qdf, cand, k, metric, max_broadcast_bytes=0)
        hits.explain()
        assert "explode" not in capsys.readouterr().out
        got = {}
        for r in hits.orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["id"])
        assert got == {q: [i for i, _ in found] for q, found in _brute(docs, queries, k, metric).items()}


def test_probe_all_cells_equals_exact(spark):
    docs, queries, cand, qdf = _frames(spark, n_docs=200)
    assigned, centers = vec.assign_cells(cand, cells=8)
    exact = vec.knn(qdf, cand, 3, "l2").select("query_id", "rank", "id").orderBy("query_id", "rank").collect()
    probed = vec.probe(qdf, assigned, centers, 3, nprobe=len(centers)).select(
        "query_id", "rank", "id").orderBy("query_id", "rank").collect()
    assert exact == probed
    rows = assigned.collect()
    mat = np.array([r["vector"] for r in rows], dtype=np.float64)
    cells = np.array([r["cell"] for r in rows])
    for c in set(cells):
        assert np.allclose(mat[cells == c].mean(axis=0), centers[c], rtol=1e-3, atol=1e-6)
    nearest = ((mat[:, None, :] - centers[None]) ** 2).sum(-1)
    assert np.all(nearest[np.arange(len(mat)), cells] <= nearest.min(axis=1) + 1e-9)


def test_probe_looks_into_near_cells_without_copying_queries_there(spark, monkeypatch, capsys):
    docs, queries, cand, qdf = _frames(spark, n_queries=40)
    monkeypatch.setattr(vec, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vec, "TASK_CANDIDATES", 100)
    centers = docs[:6]
    cells = ((docs[:, None] - centers) ** 2).sum(-1).argmin(axis=1)
    numbers = spark.createDataFrame([(i, int(c)) for i, c in enumerate(cells)], "id long, cell int")
    hits = vec.probe(qdf, cand.join(numbers, "id").where("cell != 2"), centers, 5, nprobe=2)
    hits.explain()
    assert "explode" not in capsys.readouterr().out
    got, want = {}, {}
    for r in hits.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    for number, q in enumerate(queries):
        near = sorted(set(cells) - {2}, key=lambda c: ((centers[c] - q) ** 2).sum())[:2]
        members = np.flatnonzero(np.isin(cells, near))
        want[1000 + number] = sorted(members, key=lambda i: (((docs[i] - q) ** 2).sum(), i))[:5]
    assert got == want
    assert vec.probe(qdf.where("false"), cand.join(numbers, "id"), centers, 5, nprobe=2).isEmpty()


def test_cells_settle_however_long_it_takes(spark):
    mat = np.random.default_rng(1).random((12000, 8)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(mat.tolist())], "id long, vector array<float>").coalesce(4)
    assigned, centers = vec.assign_cells(vectors, cells=24)
    cells = np.array([r["cell"] for r in assigned.select("cell", "id").orderBy("id").collect()])
    distance = ((mat[:, None, :].astype(np.float64) - centers[None]) ** 2).sum(-1)
    assert np.all(distance[np.arange(len(mat)), cells] <= distance.min(axis=1) + 1e-9)
    for c in range(len(centers)):
        assert np.allclose(mat[cells == c].mean(axis=0, dtype=np.float64), centers[c], rtol=0, atol=1e-8)


def test_invalid_reasons(spark):
    df = spark.createDataFrame([(1, [0.0] * DIM), (2, None), (3, [0.0] * 3), (4, [float("nan")] + [0.0] * (DIM - 1))],
                               "id int, v array<float>")
    got = {r["id"]: r["r"] for r in df.select("id", invalid_reason("v").alias("r")).collect()}
    assert got == {1: None, 2: "missing", 3: "width 3", 4: "non-finite"}


def test_embed_uses_the_callers_model(spark):
    df = spark.createDataFrame([(1, "red lamp"), (2, None)], "id int, text string")

    class Constant:
        def __call__(self, texts):
            return np.ones((len(texts), 4), dtype=np.float32)

    rows = vec.embed(df, "text", Constant).orderBy("id").collect()
    assert [list(r["embedding"]) for r in rows] == [[1.0] * 4, [1.0] * 4]
    hashed = HashingEmbedder(8)(["red lamp", "red lamp", ""])
    assert np.allclose(hashed[0], hashed[1]) and not hashed[2].any()


def test_equal_vectors_tie_by_id(spark):
    from sheetwise.operators import vectors as ops

    candidates = spark.createDataFrame([(k, [1.0, 2.0, 3.0]) for k in range(200)], "id long, vector array<double>").repartition(4)
    queries = spark.createDataFrame([(1, [0.0, 0.5, 1.0]), (2, [1.0, 2.0, 3.0])], "query_id long, vector array<double>")
    for limit in (1 << 20, 0):  # the broadcast search and the cell search
        for metric in (ops.L2, ops.COSINE):
            hits = ops.knn(queries, candidates, 7, metric, max_broadcast_bytes=limit).collect()
            for query in (1, 2):
                assert [h["id"] for h in sorted(hits, key=lambda h: h["rank"]) if h["query_id"] == query] == list(range(7))


def test_a_stored_index_grows_and_keeps_its_first_version(spark, tmp_path):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 16)) * 4
    points = centres[rng.integers(0, 12, 900)] + rng.standard_normal((900, 16))
    frame = lambda ids: spark.createDataFrame([(int(i), points[i].tolist()) for i in ids], "id long, vector array<float>")
    home = str(tmp_path / "index")
    vector_store.create_index(spark, frame(range(600)), home, cells=10)
    assert vector_store.add_to_index(spark, frame(range(500, 900)), home) == 2
    assert vector_store.add_to_index(spark, frame(range(900)), home) == 2
    queries = frame(range(0, 900, 30)).withColumnRenamed("id", "query_id")
    stored = points.astype(np.float32).astype(float)
    for version, size in ((None, 900), (1, 600)):
        hits = vector_store.search_index(spark, queries, home, 5, version=version).collect()
        got = {(r["query_id"], r["rank"]): r["id"] for r in hits}
        for q in range(0, 900, 30):
            nearest = np.argsort(((stored[:size] - stored[q]) ** 2).sum(axis=1), kind="stable")[:5]
            assert [got[q, k + 1] for k in range(5)] == nearest.tolist()
    near = vector_store.search_index(spark, queries, home, 5, nprobe=4).select("query_id", "id").collect()
    exact = {(r["query_id"], r["id"]) for r in vector_store.search_index(spark, queries, home, 5).collect()}
    assert len(exact & {tuple(r) for r in near}) >= 0.9 * len(exact)


def test_equal_distances_take_little_memory():
    vectors = np.ones((600, DIM))
    tracemalloc.start()
    try:
        found = vec._nearest(np.arange(600), vectors, np.arange(600), vectors, 3, digits=6)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
    assert found["id"].tolist() == [0, 1, 2] * 600 and not found["score"].any()
