"""A vector index that is stored once, takes new rows, and keeps its earlier versions searchable.

The index is a folder.  Its centroids are fixed when it is made; every later
addition goes to its nearest centroids and is written as a part of its own.
``parts`` lists the parts by version with their centroids and is written last, so
a part that was not finished is never read.  Of two jobs that make the same index
at once, one wins and the other's parts are ignored.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.vectors import INDEX_FIT_ROWS, cell_counts, cluster_count, nearest_cells, probe
from sheetwise.session import ship_package
from sheetwise.sources.tables import path_exists


def _write_part(spark: SparkSession, vectors: DataFrame, centers: np.ndarray, centroids: str, home: str, version: int) -> None:
    part = f"{home}/part-{uuid.uuid4().hex[:12]}"
    nearest = F.pandas_udf(nearest_cells(centers, 1), "array<int>")
    vectors.select("id", "vector", nearest("vector")[0].alias("cell")).write.partitionBy("cell").parquet(part)
    spark.createDataFrame([(version, part, centroids)], "version int, path string, centroids string").write.mode(
        "append").parquet(f"{home}/parts")


def _parts(spark: SparkSession, home: str) -> list:
    """The index's parts, one for each version, oldest first."""
    spark.catalog.refreshByPath(f"{home}/parts")
    parts = spark.read.parquet(f"{home}/parts").orderBy("version").collect()
    valid = min(p["centroids"] for p in parts)
    return [p for p in parts if p["centroids"] == valid]


def create_index(spark: SparkSession, vectors: DataFrame, home: str, cells: int = 64, seed: int = 7) -> None:
    """Store ``id, vector`` rows (valid vectors, no id twice) under ``home`` as version 1.

    Centroids are fitted on at most INDEX_FIT_ROWS rows, which only shapes the
    cells; every row is indexed.
    """
    ship_package(spark)
    n = vectors.count()
    if not n:
        raise ValueError("no vectors to index")
    fit = vectors if n <= INDEX_FIT_ROWS else vectors.sample(fraction=INDEX_FIT_ROWS / n, seed=seed)
    model = KMeans(k=cluster_count(fit, cells, n), seed=seed, maxIter=20, featuresCol="features").fit(
        fit.select(array_to_vector("vector").alias("features")))
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    centroids = f"{home}/centroids-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centers)], "cell int, centroid array<double>").write.parquet(
        centroids)
    _write_part(spark, vectors, centers, centroids, home, 1)


def index_exists(spark: SparkSession, home: str) -> bool:
    """Whether a finished index is stored under ``home``."""
    return path_exists(spark, f"{home}/parts")


def _centers(spark: SparkSession, centroids: str) -> np.ndarray:
    return np.array([r["centroid"] for r in spark.read.parquet(centroids).orderBy("cell").collect()])


def indexed_vectors(spark: SparkSession, home: str, version: int | None = None) -> DataFrame:
    """``id, vector, cell`` of one version, by default the newest."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(part["path"]) for part in _parts(spark, home)
                                          if version is None or part["version"] <= version])


def add_to_index(spark: SparkSession, vectors: DataFrame, home: str) -> int:
    """Add the rows whose id isn't indexed yet; returns the newest version, a new one only if there were any."""
    ship_package(spark)
    new = vectors.join(indexed_vectors(spark, home).select("id"), "id", "left_anti")
    newest = _parts(spark, home)[-1]
    if new.isEmpty():
        return newest["version"]
    _write_part(spark, new, _centers(spark, newest["centroids"]), newest["centroids"], home, newest["version"] + 1)
    return newest["version"] + 1


def search_index(spark: SparkSession, queries: DataFrame, home: str, k: int, nprobe: int | None = None,
                 version: int | None = None) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest in the ``nprobe`` nearest cells; exact if all cells are read."""
    centers = _centers(spark, _parts(spark, home)[0]["centroids"])
    vectors = indexed_vectors(spark, home, version)
    return probe(queries, vectors, centers, k, nprobe or len(centers), counts=cell_counts(vectors))
