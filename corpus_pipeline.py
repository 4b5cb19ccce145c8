"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept: documents of poor quality go first,
then exact and near duplicates, then documents that hold a benchmark question.
What is left is packed into sequences.  Every stage's result is written before
the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.llm.decontamination import drop_leaking_documents
from sheetwise.llm.exact_duplicates import drop_exact_duplicates
from sheetwise.llm.jobs import documents, tokenizer_file
from sheetwise.llm.near_duplicates import drop_near_duplicates
from sheetwise.llm.packing import pack_documents
from sheetwise.llm.quality import drop_poor_documents
from sheetwise.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the classifier, fitted to the stored labels, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").selectExpr("doc_id id", "quality label")
    return drop_poor_documents(spark, docs, labels)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return drop_exact_duplicates(spark, docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return drop_leaking_documents(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their token ids and places in training sequences."""
    return pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("decontamination", keep_clear_of_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    home, docs = new_run_dir(spark, "corpus_pipeline"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{home}/{number}")
        docs = spark.read.parquet(f"{home}/{number}")
    return docs
