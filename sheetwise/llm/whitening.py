"""Whitening of embedding columns by a blockwise QR reduction.

Every task centres its vectors and reduces them to one triangular factor; the
factors are merged in groups until one is left.  It is as wide as the vectors,
so its singular values and directions are found on the driver.  The covariance
matrix itself, which would square all rounding errors, is never formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.singular_values import leading_directions
from sheetwise.session import new_run_dir, ship_package

COMPONENTS = 8
#: Entries are put on a grid of 1 / GRID and moved by OFFSET, so that sums over any number of vectors are exact.
GRID, OFFSET = 1024, 100_000
#: Triangular factors merged by one task.
MERGED = 32


def _on_grid(batch: pa.RecordBatch, width: int) -> np.ndarray:
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * GRID).astype(np.int64).reshape(-1, width) + OFFSET


def _squares(diff: np.ndarray) -> list[int]:
    """Exact sum of squares of every row."""
    if len(diff) and float(np.abs(diff).max()) ** 2 * diff.shape[1] >= 2.0 ** 62:
        diff = diff.astype(object)
    return (diff * diff).sum(axis=1).tolist()


def _factor(vectors: DataFrame, width: int, sums: np.ndarray, n: int, home: str) -> np.ndarray:
    """The triangular factor R with R^T R = n times the covariance."""
    spark, shape = vectors.sparkSession, "part long, factor array<double>"

    def row(part: int, factor: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([factor.ravel()])], ["part", "factor"])

    def reduce(batches):
        factor = np.zeros((width, width))
        for batch in batches:
            centred = (n * _on_grid(batch, width) - sums) / n
            factor = np.linalg.qr(np.concatenate((factor, centred)), mode="r")
        yield row(TaskContext.get().partitionId(), factor)

    def merge(table: pa.Table) -> pa.Table:
        stacked = table["factor"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.Table.from_batches([row(table["part"][0].as_py() // MERGED, np.linalg.qr(stacked, mode="r"))])

    factors, turn = vectors.mapInArrow(reduce, shape), 0
    while True:
        factors.write.parquet(f"{home}/factors-{turn}")
        factors, turn = spark.read.parquet(f"{home}/factors-{turn}"), turn + 1
        if factors.count() == 1:
            return np.array(factors.first()["factor"]).reshape(width, width)
        factors = factors.groupBy(F.expr(f"part div {MERGED}")).applyInArrow(merge, shape)


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding",
           id_col: str = "vec_id") -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained and identity_error.

    Entries become whole numbers x = floor(1024 * entry) + 100000.  Components
    are the unit eigenvectors of their covariance (divisor n), numbered from 1
    by falling eigenvalue; those without variance are left out, so equal vectors
    and empty tables give no rows.  whitened is the centred vector's coordinate
    over the component's standard deviation; explained is the component's share
    of the variance; deviation is the sum of (n * x - sum of x)^2, exact; and
    identity_error is the largest entry of the coordinates' covariance minus the
    identity.

    Vectors that are null or hold a null, infinite or NaN entry are dropped, and
    so are those of another width than most (ties: the larger width).  Repeated
    rows count each time, and rows without an id are kept.
    """
    ship_package(spark)
    home = new_run_dir(spark, "whitening")
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")).where(usable & (F.size(vector) > 0))
    widths = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = valid.schema["id"].dataType.simpleString()
    shape = (f"{id_col} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
             "identity_error double")
    if widths is None:
        return spark.createDataFrame([], shape)
    width, n = widths
    valid = valid.where(F.size("vector") == width)

    def add(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _on_grid(batch, width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["at", "total"])

    total = valid.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total")).orderBy("at").collect()
    sums = np.array([r[1] for r in total], np.int64)
    values, directions = leading_directions(_factor(valid, width, sums, n, home), components)
    if not directions.size:
        return spark.createDataFrame([], shape)
    found = directions.shape[1]
    scaled = directions / np.sqrt(values[:found] / n)

    def project(batches):
        for batch in batches:
            diff = n * _on_grid(batch, width) - sums
            flat = (diff / n @ scaled).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_squares(diff), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(len(diff) + 1, dtype=np.int32) * found, flat)],
                ["id", "deviation", "whitened"])

    def moments(batches):
        total = np.zeros((found + 1, found + 1))
        for batch in batches:
            coordinates = batch.column(1).flatten().to_numpy().reshape(-1, found)
            with_one = np.column_stack((np.ones(len(coordinates)), coordinates))
            total += with_one.T @ with_one
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    whitened = valid.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    whitened.write.parquet(f"{home}/whitened")
    whitened = spark.read.parquet(f"{home}/whitened")
    total = whitened.select("id", "whitened").mapInArrow(moments, "at long, total double").groupBy("at").agg(
        F.sum("total")).orderBy("at").collect()
    total = np.array([r[1] for r in total]).reshape(found + 1, found + 1) / n
    error = np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(found)).max()
    shares = F.array(*(F.lit(float(v / values.sum())) for v in values[:found]))
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
