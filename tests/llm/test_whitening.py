"""Whitened embeddings against an eigendecomposition of the covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sheetwise.llm.singular_values import leading_directions
from sheetwise.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, n long, id string"


def table(spark, vectors, partitions=40):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], 7, "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(partitions)


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 12)) * np.linspace(0.02, 0.5, 12) + 0.3).astype(np.float32)
    odd = [None, [None] * 12, [math.nan] + [0.0] * 11, [math.inf] * 12, [], [1.0, 2.0]]
    rows = whiten(spark, table(spark, [*good, *odd, good[0]])).collect()
    x = np.floor(1024 * np.vstack((good, good[:1])).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions[:, :8] / np.sqrt(values[:8])
    ids = [*range(300), 306]
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(rows) == len(got) == n * 8
    for c in range(8):
        column = np.array([got[i, c + 1]["whitened"] for i in ids])
        assert min(np.abs(column - want[:, c]).max(), np.abs(column + want[:, c]).max()) < 1e-9
        assert got[0, c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-12)
    for i, row in zip(ids, x):
        assert got[i, 1]["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums))
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-9


def test_deviations_beyond_64_bits_are_exact(spark):
    got = whiten(spark, table(spark, [[4e6, 0], [-4e6, 1], [4e6, 2]])).where("component = 1").orderBy("vec_id").collect()
    x = [(4096000000, 0), (-4096000000, 1024), (4096000000, 2048)]
    sums = [sum(v) for v in zip(*x)]
    assert [r["deviation"] for r in got] == [sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for row in x]


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[0.5, 0.5]] * 4):
        assert whiten(spark, table(spark, vectors, 2)).count() == 0


@pytest.mark.parametrize("scales", [np.ones(20), np.repeat([3.0, 1.0], 10), np.logspace(0, -9, 20), np.r_[np.ones(3), np.zeros(17)]])
def test_directions_of_close_and_vanishing_values(scales):
    basis = np.linalg.qr(np.random.default_rng(4).standard_normal((20, 20)))[0]
    matrix = np.linalg.qr(scales[:, None] * basis, mode="r")
    values, found = leading_directions(matrix, 8)
    assert np.allclose(values[:8], np.sort(scales ** 2)[::-1][:8], rtol=1e-10, atol=1e-25)
    assert found.shape[1] == min(8, np.count_nonzero(scales))
    assert np.abs(found.T @ found - np.eye(found.shape[1])).max() < 1e-13
    assert np.abs(matrix.T @ (matrix @ found) - found * values[:found.shape[1]]).max() < 1e-13
