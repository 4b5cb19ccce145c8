"""Selling periods per product, kept by a stateful stream of sales lines.

A product's period goes on while no more than GAP lies between two neighbouring
sales.  Lines must arrive roughly in the order of ``loaded_at``; a line loaded up
to PATIENCE after its sale may still lengthen a period or join two.  Once no
such line can change a period, it moves from the stream's state to the table of
closed periods, so the state holds recent sales only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwise.sources.tables import path_exists
from sheetwise.streaming import upserts

GAP, PATIENCE = "30 days", "60 days"
#: The stream forgets a little later than PATIENCE, so that a line on the limit still counts.
WATERMARK = "61 days"
SCHEMA = "product_id long, started_at timestamp, ended_at timestamp, lines long, units long"


def _too_late() -> Column:
    sold, loaded = (F.col(name).cast("timestamp") for name in ("sold_at", "loaded_at"))
    return loaded > sold + F.expr(f"INTERVAL {PATIENCE}")


def start_periods(lines: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Follow the periods of ``lines`` and write closed ones below ``store``; stops when all input is read.

    Lines delivered again count once.  Lines without a product are left out, and
    so are lines loaded more than PATIENCE after their sale (see ``start_late_lines``).
    """
    known = lines.where(F.col("product_id").isNotNull() & ~_too_late()).select(
        "line_id", "product_id", "quantity", F.col("sold_at").cast("timestamp").alias("sold_at"))
    once = known.withWatermark("sold_at", WATERMARK).dropDuplicatesWithinWatermark(["line_id"])
    periods = once.groupBy("product_id", F.session_window("sold_at", GAP).alias("period")).agg(
        F.min("sold_at").alias("started_at"), F.max("sold_at").alias("ended_at"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"))
    return (periods.drop("period").writeStream.format("parquet").option("path", f"{store}/closed")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_late_lines(lines: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Keep the lines that came too late for any period in a table of their own, one row per line."""
    return upserts.start_append(lines.where(_too_late()), f"{store}/late", checkpoint, "line_id", "loaded_at")


def late_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines that count in no period."""
    return upserts.read_latest(spark, f"{store}/late", "line_id", "loaded_at")


def current_periods(spark: SparkSession, store: str, checkpoint: str) -> DataFrame:
    """All periods so far: the closed ones, and the open ones from the stream's state."""
    state = spark.read.format("state-metadata").load(checkpoint).where("operatorName like 'sessionWindow%'").first()
    held = spark.read.format("statestore").option("operatorId", state["operatorId"]).load(checkpoint)
    periods = held.select("value.product_id", F.col("value.min").alias("started_at"), F.col("value.max").alias("ended_at"),
                          F.col("value.count").alias("lines"), F.col("value.sum").alias("units"))
    if path_exists(spark, f"{store}/closed"):
        periods = periods.unionByName(spark.read.schema(SCHEMA).parquet(f"{store}/closed"))
    return periods
