"""Running offsets in a global order without a single-partition window.

Rows are range-partitioned by the sort key and written once, so partition
boundaries cannot move between the two passes that read them.  Partition
totals (one row per partition) are summed in order, and each partition then
adds its own running sum.  No task ever holds more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.session import new_run_dir

PART = "_part"


def running_offsets(rows: DataFrame, order: list[Column], size_col: str, partitions: int | None = None) -> DataFrame:
    """Adds ``offset``: the sum of ``size_col`` over all rows before this one in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id())
    path = new_run_dir(spark, "running_offsets")
    ranged.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy(PART).agg(F.sum(size_col).alias("_total"))
    # One row per partition: the window below runs over the partition list only.
    before = totals.withColumn("_base", F.coalesce(
        F.sum("_total").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (stored.join(before.select(PART, "_base"), PART)
            .withColumn("offset", (F.col("_base") + F.coalesce(F.sum(size_col).over(within), F.lit(0))).cast("long"))
            .drop(PART, "_base"))
