"""The quality score on made-up prose and junk: held-out accuracy, odd texts and an exact density."""

from __future__ import annotations

import random

import numpy as np

from sheetwise.llm.quality import STATISTICS, Discriminant, score_quality


def prose(rng):
    words = [rng.choice(["river", "stone", "under", "the", "and", "walked", "quiet", "morning", "a", "of"]) + rng.choice(["", "s"])
             for _ in range(rng.randrange(5, 300))]
    return ". ".join(" ".join(words[k: k + 9]).capitalize() for k in range(0, len(words), 9)) + "."


def junk(rng):
    text = prose(rng)
    return rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), "buy " * len(text), text.replace(" ", " | ")])


def test_held_out_accuracy_and_odd_texts(spark, make_docs):
    rng = random.Random(1)
    good = [rng.random() < 0.8 for _ in range(600)]
    texts = [prose(rng) if g else junk(rng) + junk(rng) for g in good] + [None, "", "word " * 200_000]
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good) if k % 3] + [(700, 1), (1, None), (None, 1)],
                                   "id long, label int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(spark, make_docs(texts), labels).collect()}
    assert sorted(scores) == list(range(len(texts))) and all(0 <= s <= 1 for s in scores.values())
    held = [k for k in range(600) if k % 3 == 0]
    assert np.mean([(scores[k] >= 0.3) == good[k] for k in held]) > 0.97
    assert scores[600] == scores[601] and scores[602] < 0.3


def test_no_documents_and_no_labels(spark, make_docs):
    labels = spark.createDataFrame([], "id long, label int")
    assert score_quality(spark, make_docs(["a"]).where("false"), labels).count() == 0
    assert [r["score"] for r in score_quality(spark, make_docs(["a"]), labels).collect()] == [0.5]


def test_score_is_the_posterior_of_two_gaussians():
    rng, width = np.random.default_rng(2), len(STATISTICS)
    x = [rng.normal(k, 1 + k, (5000, width)) for k in (0, 1)]
    model = Discriminant.fit(np.array([5000.0, 5000.0]), np.array([v.sum(0) for v in x]), np.array([v.T @ v for v in x]))
    assert (model.score(x[1]) > 0.5).mean() > 0.9 and (model.score(x[0]) < 0.5).mean() > 0.9
