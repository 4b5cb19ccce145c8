"""Exact histogram of token counts, which answers every context limit at once.

Documents are counted by encoded length; suffix sums over the lengths then
give, for any limit, how many documents reach it and how many tokens remain
when longer documents are cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.tokens import encoder
from sheetwise.operators.ordering import running_offsets
from sheetwise.session import new_run_dir, ship_package


def length_histogram(spark: SparkSession, docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per token count that occurs.

    n_tokens, documents (of that length), documents_from and tokens_from (of
    that length or longer), truncated_total (tokens of the whole table when
    documents are cut to n_tokens) and share_up_to (share of the documents that
    are no longer).  A null text counts as empty, with 0 tokens.  An empty
    table gives no rows.
    """
    def count(batches):
        for batch in batches:
            sizes = [np.diff(bounds) for _, _, bounds in encoder(tokenizer).encode(batch.column(0))]
            length, documents = np.unique(np.concatenate([np.empty(0, np.int64), *sizes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(documents)], ["n_tokens", "documents"])

    ship_package(spark)
    counted = (docs.select(text).mapInArrow(count, "n_tokens long, documents long")
               .groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
               .withColumn("tokens", F.col("n_tokens") * F.col("documents")))
    home = new_run_dir(spark, "token_lengths")
    counted.write.parquet(home)
    counted = spark.read.parquet(home)
    order = [F.desc("n_tokens")]
    longer = running_offsets(counted, order, "documents").withColumnRenamed("offset", "documents_longer")
    longer = running_offsets(longer, order, "tokens").withColumnRenamed("offset", "tokens_longer")
    all_documents, all_tokens = counted.agg(F.sum("documents"), F.sum("tokens")).first()
    return longer.select(
        "n_tokens", "documents", (F.col("documents_longer") + F.col("documents")).alias("documents_from"),
        (F.col("tokens_longer") + F.col("tokens")).alias("tokens_from"),
        (F.lit(all_tokens) - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")
         ).alias("truncated_total"),
        (1 - F.col("documents_longer") / F.lit(all_documents)).alias("share_up_to"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit: the documents longer than it, and all tokens left when those are cut to it."""
    rows = [F.struct(F.lit(limit).cast("long").alias("context_limit"),
                     F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("documents"))), F.lit(0)).alias("cut"),
                     F.coalesce(F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents")), F.lit(0))
                     .alias("tokens")) for limit in limits]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest token count that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens").alias("n_tokens"))
