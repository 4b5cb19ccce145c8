"""Helpers for tests that build small tables."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts; ids count from 0 unless given."""
    def build(texts, ids=None, partitions=3):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", "made", None if t is None else len(t)) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)
    return build
