"""The corpus pipeline on stored documents: what every stage drops and keeps."""

from __future__ import annotations

import os

import corpus_pipeline
from sheetwise.llm.jobs import documents
from sheetwise.llm.near_duplicates import find_near_duplicates


def test_stages(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    docs = documents(spark, sf_dir).cache()
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    questions = [r["text"] for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()]
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, result = kept, stage(spark, docs, sf_dir)
        assert result.columns == docs.columns
        docs = result.cache()
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert len(kept) == docs.count() and kept.items() <= before.items() and len(kept) > 0.7 * len(before)
        if name == "quality":
            wrong = [i for i in before if i in labels and (i in kept) != bool(labels[i])]
            assert len(wrong) <= 0.01 * len(labels)
        elif name == "exact duplicates":
            lower = lambda text: text.encode().lower()
            assert {lower(t) for t in kept.values()} == {lower(t) for t in before.values()}
            assert len({lower(t) for t in kept.values()}) == len(kept)
        elif name == "near duplicates":
            assert find_near_duplicates(spark, docs).where("not kept").count() == 0
        else:
            leaks = {i for i, text in before.items() if any(q in text for q in questions)}
            assert leaks and set(before) - set(kept) == leaks
    packed = corpus_pipeline.pack_sequences(spark, docs, sf_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept)
