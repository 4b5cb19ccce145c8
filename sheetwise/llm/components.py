"""Connected components of a link table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.session import new_run_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Every node takes over the smallest label among its neighbours and then the
    label of that label, which halves long chains.  Each round is written, so
    no lineage grows and lost executors cost one round at most.
    """
    home = new_run_dir(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both.write.parquet(f"{home}/links")
    both = spark.read.parquet(f"{home}/links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component"))
    turn = 0
    while True:
        labels.write.parquet(f"{home}/labels-{turn}")
        labels = spark.read.parquet(f"{home}/labels-{turn}")
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        moved = labels.join(near, "node").select("node", F.least("component", "near").alias("component"),
                                                 (F.col("near") < F.col("component")).alias("moved"))
        if not moved.where("moved").limit(1).count():
            return labels
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = moved.join(jump, "component", "left").select(
            "node", F.least("component", F.coalesce("next", "component")).alias("component"))
        turn += 1
