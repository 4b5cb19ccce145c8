"""Jobs of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.decontamination import find_benchmark_leaks
from sheetwise.llm.exact_duplicates import find_exact_duplicates
from sheetwise.llm.near_duplicates import find_near_duplicates
from sheetwise.llm.packing import pack_documents
from sheetwise.llm.quality import THRESHOLD, score_quality
from sheetwise.llm.repeated_text import remove_repeats
from sheetwise.llm.secrets import KINDS, find_secrets
from sheetwise.llm.simhash import find_similar_prints
from sheetwise.llm.token_alignment import align_tokenizers
from sheetwise.llm.token_files import read_token_files, write_token_files
from sheetwise.llm.token_lengths import length_histogram
from sheetwise.llm.whitening import whiten
from sheetwise.session import new_run_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names, which every executor has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return find_exact_duplicates(spark, documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut into pieces and packed with similar ones into sequences of at most 2,048 tokens."""
    return pack_documents(spark, documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)


def token_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many documents have each token count, and what remains of the corpus at each context limit."""
    return length_histogram(spark, documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and list, from the files, where each document lies."""
    path = new_run_dir(spark, "token_id_files")
    write_token_files(spark, documents(spark, base_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).drop("ids")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 5-word shingles, over any chain of links."""
    return find_near_duplicates(spark, documents(spark, base_dir), percent=85)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's text; a fifth of the documents is held out from fitting, to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out).selectExpr("doc_id id", "quality label")
    return score_quality(spark, documents(spark, base_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts of each fixed pattern, a digest of the pattern spans, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    return find_secrets(spark, documents(spark, base_dir)).select(
        "doc_id", *map(count, KINDS[:-1]), F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count(KINDS[-1]))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers, names and units."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return find_benchmark_leaks(spark, documents(spark, base_dir), benchmark)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes that occur earlier in the corpus are removed."""
    return remove_repeats(spark, documents(spark, base_dir)).drop("kept")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored embeddings on their eight widest directions, each scaled to variance one.

    A deviation beyond the range of a long is null here; the operator's own column holds it.
    """
    return whiten(spark, spark.read.parquet(f"{base_dir}/embeddings.parquet")).withColumn(
        "deviation", F.expr("try_cast(deviation as long)"))


def similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits, over any chain of links."""
    return find_similar_prints(spark, documents(spark, base_dir))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document's tokens of two tokenizers correspond, measured by pairs counted over all documents."""
    return align_tokenizers(spark, documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
