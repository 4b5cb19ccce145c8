"""Exact duplicates by two-pass Bloom filtering, in DataFrame and SQL functions only.

The first pass counts texts per filter slot and marks the slots that more than
one row hits.  The second pass does the same with independent slots, for the
rows that the first marked.  Rows that miss either filter cannot have a twin:
they pass straight through.  Only the others shuffle, to be grouped by digest.

Texts are equal when they are identical after lower-casing A-Z.  A null text
counts as empty.  Of equal texts the row with the largest id stays; a null id
is the smallest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bitfilter import FILTER_BITS, mark, maybe_in, slot_of
from sheetwise.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with A-Z lower-cased, in UTF-8."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def _filters(digests: DataFrame, digest: str, home: str, bits: int) -> list[DataFrame]:
    """Two filters that both hold every digest that occurs more than once."""
    spark, made = digests.sparkSession, []
    for turn in range(2):
        left = _maybe_repeated(digests, digest, made, bits).where("repeated") if made else digests
        hit = left.select(slot_of(F.col(digest), bits, turn).alias("slot")).groupBy("slot").count().where("count > 1")
        mark(hit).write.parquet(f"{home}/filter-{turn}")
        made.append(spark.read.parquet(f"{home}/filter-{turn}"))
    return made


def _maybe_repeated(df: DataFrame, digest: str, filters: list[DataFrame], bits: int) -> DataFrame:
    """``df`` with ``repeated``: whether every filter has the row's digest."""
    flags = [f"_hit{turn}" for turn in range(len(filters))]
    for turn, marked in enumerate(filters):
        df = maybe_in(df, slot_of(F.col(digest), bits, turn), marked, flags[turn])
    return df.withColumn("repeated", reduce(lambda a, b: a & b, map(F.col, flags))).drop(*flags)


def find_exact_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                          bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Rows that repeat an id and its text each count in group_size and are all
    marked like their group.  An empty table gives no rows.
    """
    home = new_run_dir(spark, "exact_duplicates")
    docs.select(F.col(id_col).alias("id"), text_digest(F.col(text)).alias("digest")).write.parquet(f"{home}/digests")
    digests = spark.read.parquet(f"{home}/digests")
    flagged = _maybe_repeated(digests, "digest", _filters(digests, "digest", home, bits), bits)
    alone = flagged.where("not repeated").select("id", "digest", F.col("id").alias("keep_id"),
                                                 F.lit(1).cast("long").alias("group_size"))
    shared = flagged.where("repeated").select("id", "digest")
    groups = shared.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (alone.unionByName(shared.join(groups, "digest"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                          bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row per distinct text, all columns as they were.

    Exactly one row of each group stays, also where rows repeat an id.
    """
    home, columns = new_run_dir(spark, "exact_duplicates"), docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    packed = docs.select(row, text_digest(F.col(text)).alias("digest"))
    packed.select("digest").write.parquet(f"{home}/digests")
    filters = _filters(spark.read.parquet(f"{home}/digests"), "digest", home, bits)
    flagged = _maybe_repeated(packed, "digest", filters, bits)
    first = (flagged.where("repeated").groupBy("digest")
             .agg(F.max_by("row", F.struct(F.col("row")[id_col])).alias("row")))
    return flagged.where("not repeated").select("row.*").unionByName(first.select("row.*"))
