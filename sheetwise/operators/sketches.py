"""Distinct counts at every level of a cube from stored, mergeable sketches.

New rows are summarised once and their sketches are appended to the store.
Counts for any level merge the stored sketches and never read old rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 %.
REGISTERS_LOG2 = 14


def add_to_store(rows: DataFrame, levels: dict[str, Column], counted: dict[str, Column], store: str) -> None:
    """Append one sketch of each ``counted`` column per combination of ``levels``; rows added twice change no count."""
    rows.select(*[c.alias(n) for n, c in (levels | counted).items()]).groupBy(*levels).agg(
        *[F.hll_sketch_agg(name, REGISTERS_LOG2).alias(name) for name in counted]).write.mode("append").parquet(store)


def cube_counts(spark: SparkSession, levels: list[str], counted: list[str], store: str) -> DataFrame:
    """Estimated distinct counts for every way to split by ``levels``; ``by_<level>`` tells how a row is split."""
    spark.catalog.refreshByPath(store)
    cube = spark.read.parquet(store).cube(*levels).agg(
        *[(F.grouping(level) == 0).alias(f"by_{level}") for level in levels],
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in counted])
    return cube.select(*[f"by_{level}" for level in levels], *levels,
                       *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted])
