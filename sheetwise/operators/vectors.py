"""Embedding, exact and approximate nearest-neighbour search, and vector collections.

Exact search (``knn``) broadcasts the queries when their counted size is
under a bound: every task scores its slice of the candidates with one NumPy
matrix product and keeps a local top-k, and the final top-k is a window
limited to k rows, so the shuffle carries at most k rows per query and task.
Beyond the bound, blocks of queries meet blocks of candidates in a cross join,
and a task keeps the best k of each of its queries while candidates pass.  For
vectors that lie in clusters, a caller can ask for cells with radii instead:
each query then visits only the cells whose triangle-inequality lower bound can
still beat its current k-th distance.

The approximate index (``assign_cells``) clusters candidates with MLlib
k-means, polishes the cells until each centroid is the mean of its members
and every member's nearest centroid, and stores vectors partitioned by cell.
A search (``probe``) visits the ``nprobe`` nearest cells: blocks of queries meet
blocks of vectors, and a query is compared with those of its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from sheetwise.functions.vectors import DIM, HashingEmbedder, is_finite_array
from sheetwise.session import new_run_dir, ship_package

L2, COSINE = "l2", "cosine"
#: Entries of one distance matrix; queries are scored in tiles of this size.
TILE_ENTRIES = 1 << 22
#: Vectors in a block of the exact search, and candidates that pass through one of its tasks.
BLOCK_VECTORS, TASK_CANDIDATES = 4096, 1 << 17


# ---------------------------------------------------------------- embedding


def embed(df: DataFrame, text_col: str, model_factory: Callable[[], Callable] | None = None,
          out_col: str = "embedding", element: str = "float") -> DataFrame:
    """Adds ``out_col`` (an array of ``element``) from a text column with a caller-supplied model.

    ``model_factory`` is called once per task and returns a function from a
    list of texts to a 2-D array; the model sees Arrow batches, never single
    rows.  The default is ``HashingEmbedder``.
    """
    ship_package(df.sparkSession)
    factory = model_factory or HashingEmbedder

    number = np.float64 if element == "double" else np.float32

    @F.pandas_udf(f"array<{element}>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            vectors = model([t if t is not None else "" for t in texts.tolist()])
            yield pd.Series([np.asarray(v, dtype=number) for v in vectors])

    return df.withColumn(out_col, run(F.col(text_col)))


# ---------------------------------------------------------------- exact search


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series]) if len(series) else np.zeros((0, DIM))


def _rows(vectors: pa.Array, number: type = np.float64) -> np.ndarray:
    """Vectors of one width as the rows of a matrix."""
    if not len(vectors):
        return np.zeros((0, DIM), dtype=number)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(number, copy=False)


def _unit_vectors(vectors: pa.Array) -> pa.Array:
    """Vectors scaled to length 1; null for a vector of length 0."""
    rows = _rows(vectors)
    lengths = np.array([np.sqrt(v @ v) for v in rows])
    units = rows / np.where(lengths > 0, lengths, 1.0).reshape(-1, 1)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(units.ravel()), mask=pa.array(lengths == 0, pa.bool_()))


MAX_BROADCAST_QUERY_BYTES = 64 * 1024 * 1024


def knn(queries: DataFrame, candidates: DataFrame, k: int, metric: str = L2, cells: int | None = None,
        first_probe: int = 2, max_broadcast_bytes: int = MAX_BROADCAST_QUERY_BYTES, digits: int | None = None) -> DataFrame:
    """Exact top ``k`` per query: ``query_id, rank, id, score``.

    ``queries`` has ``query_id`` and ``vector``; ``candidates`` has ``id`` and
    ``vector`` of one width (vectors holding NaN or infinity cannot be ranked
    and are left out).  For L2 the score is the squared distance, smallest
    first; for cosine it is the similarity, largest first (searched as L2
    between unit vectors).  Ties go to the smaller id; with ``digits``, scores are
    rounded to so many decimals first.

    When the queries' vectors fit in ``max_broadcast_bytes`` (counted, not
    assumed), they are broadcast once and every task scores its slice of
    candidates with one matrix product, keeping a local top-k.  Beyond that
    bound, blocks of queries are joined with blocks of candidates, so memory
    and disk don't grow with the number of pairs.  With ``cells``, candidates
    are indexed in so many cells with a radius each instead: a first round probes the
    ``first_probe`` nearest cells of every query, and a second round visits
    only the cells whose lower bound ``(|q - centre| - radius)^2`` does not
    exceed the query's current k-th distance, since no member of any other
    cell can come closer.  That copies each query to all cells it visits, which
    only pays for vectors in well separated clusters.
    """
    spark = queries.sparkSession
    ship_package(spark)
    q = queries.select("query_id", "vector").where(F.col("vector").isNotNull() & is_finite_array("vector"))
    c = candidates.select("id", "vector").where(F.col("vector").isNotNull() & is_finite_array("vector"))
    if metric == COSINE:
        unit = F.arrow_udf(_unit_vectors, "array<double>")
        q = q.select("query_id", unit("vector").alias("vector")).where(F.col("vector").isNotNull())
        c = c.select("id", unit("vector").alias("vector")).where(F.col("vector").isNotNull())
    size = q.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("d")).first()
    if not size["n"] or c.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if size["n"] * (size["d"] * 8 + 16) <= max_broadcast_bytes:
        hits = _broadcast_search(q, c, k, digits)
    elif cells:
        hits = _cell_search(q, c, k, cells, first_probe, digits)
    else:
        hits = _block_search(q, c, k, digits)
    if metric == COSINE:
        hits = hits.withColumn("score", 1.0 - F.col("score") / 2.0)
    return hits.select("query_id", F.col("rank").cast("int"), "id", "score")


def _unit(digits: int | None) -> float:
    """How far apart two scores may be that are equal once rounded."""
    return 0.0 if digits is None else 10.0 ** -digits


def _nearest(ids_q: np.ndarray, mat_q: np.ndarray, ids_c: np.ndarray, mat_c: np.ndarray, k: int,
             digits: int | None = None) -> pd.DataFrame:
    """The ``k`` nearest candidates of every query by exact squared distance, ties by smaller id."""
    nearest = _Nearest(ids_q, mat_q, k, digits)
    nearest.add(ids_c, mat_c)
    return nearest.rows()


def _local_top(ids_q: np.ndarray, mat_q: np.ndarray, k: int, digits: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _Nearest(ids_q, mat_q, k, digits)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                nearest.add(part["id"].to_numpy(), _rows(part["vector"]))
        yield pa.RecordBatch.from_pandas(nearest.rows(), preserve_index=False)
    return run


def _broadcast_search(q: DataFrame, c: DataFrame, k: int, digits: int | None) -> DataFrame:
    """Queries of checked size travel to every task in the closure; one pass over the candidates."""
    rows = q.toPandas()
    local = c.mapInArrow(_local_top(rows["query_id"].to_numpy(dtype=np.int64), _stack(rows["vector"]), k, digits),
                         "query_id long, id long, score double")
    return _top(local, k)


def _number(vectors: DataFrame) -> type:
    """The NumPy type that holds the entries of ``vector`` exactly."""
    return np.float32 if vectors.schema["vector"].dataType.elementType == FloatType() else np.float64


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """(id, vector) rows packed into blocks: a number, the ids, the matrix and, if rows have one, their ``cell`` as bytes."""
    number, celled = _number(vectors), "cell" in vectors.columns
    names = [f"{name}_block", f"{name}_ids", f"{name}_vectors", f"{name}_cells"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, parts, held = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([part["id"].to_numpy() for part in parts])
            rows = np.concatenate([_rows(part["vector"], number) for part in parts])
            cells = np.concatenate([part["cell"].to_numpy() for part in parts]).astype(np.int32) if celled else b""
            return pa.RecordBatch.from_arrays([pa.array([first]), *(pa.array([bytes(x)]) for x in (ids, rows, cells))], names)

        for batch in batches:
            start = 0
            while start < batch.num_rows:
                parts.append(batch.slice(start, BLOCK_VECTORS - held))
                start, held = start + len(parts[-1]), held + len(parts[-1])
                if held == BLOCK_VECTORS:
                    yield block()
                    first, parts, held = first + 1, [], 0
        if held:
            yield block()

    return vectors.mapInArrow(pack, f"{name}_block long, {name}_ids binary, {name}_vectors binary, {name}_cells binary")


def _matrix(ids: pa.Scalar, vectors: pa.Scalar, number: type) -> tuple[np.ndarray, np.ndarray]:
    """Copies of a block's ids and vectors, so that the batch they came in can be freed."""
    ids = np.frombuffer(ids.as_buffer(), dtype=np.int64).copy()
    return ids, np.frombuffer(vectors.as_buffer(), dtype=number).reshape(len(ids), -1).astype(np.float64)


class _Nearest:
    """The best ``k`` candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, digits: int | None):
        self.ids, self.vectors, self.k, self.digits = ids, vectors, k, digits
        self.norms = np.einsum("ij,ij->i", vectors, vectors)
        self.scores = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray | None = None) -> None:
        """Offer candidates to all queries, or to those at the places ``queries``.

        Distances from a matrix product, with their rounding error, pick the candidates that are measured exactly.
        """
        queries = np.arange(len(self.ids)) if queries is None else queries
        norms = np.einsum("ij,ij->i", vectors, vectors)
        largest = max(norms.max(), self.norms.max())
        number = np.float32 if 1e-12 < largest < 1e30 else np.float64
        error = 4 * np.finfo(number).eps * (vectors.shape[1] + 4)
        columns, tile = vectors.T.astype(number), max(1, TILE_ENTRIES // (8 * max(len(ids), self.k)))
        for start in range(0, len(queries), tile):
            part = queries[start:start + tile]
            rounded = self.vectors[part].astype(number) @ columns
            rounded *= -2
            rounded += norms.astype(number)
            limit = self.scores[part, -1] - self.norms[part]
            if np.isinf(limit).any() and len(ids) >= self.k:
                limit = np.minimum(limit, np.partition(rounded, self.k - 1, axis=1)[:, self.k - 1])
            limit = limit + error * (self.norms[part] + largest) + _unit(self.digits)
            rows, cols = np.nonzero(rounded <= limit[:, None])
            if len(rows):
                self._merge(part[rows], ids[cols], self._measured(vectors, part[rows], cols))

    def _measured(self, vectors: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        exact = np.empty(len(rows))
        for at in range(0, len(rows), BLOCK_VECTORS):
            part = slice(at, at + BLOCK_VECTORS)
            diff = self.vectors[rows[part]] - vectors[cols[part]]
            exact[part] = np.einsum("ij,ij->i", diff, diff)
        return exact if self.digits is None else np.round(exact, self.digits)

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(rows)
        rows = np.concatenate((np.repeat(changed, self.k), rows))
        ids = np.concatenate((self.found[changed].ravel(), ids))
        scores = np.concatenate((self.scores[changed].ravel(), scores))
        order = np.lexsort((ids, scores, rows))
        best = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(self.k)]
        self.found[changed], self.scores[changed] = ids[best], scores[best]

    def rows(self) -> pd.DataFrame:
        full = np.isfinite(self.scores)
        return pd.DataFrame({"query_id": np.repeat(self.ids, full.sum(axis=1)), "id": self.found[full],
                             "score": self.scores[full]})


def _block_search(q: DataFrame, c: DataFrame, k: int, digits: int | None,
                  probed: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Every block of queries meets every block of candidates; a task returns at most k rows per query.

    ``probed`` gives the cells that each query looks into; by default it looks at all candidates.
    """
    number_q, number_c = _number(q), _number(c)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, looks = {}, {}

        def meet(q_block, q_ids, q_vectors, c_ids, c_vectors, c_cells) -> None:
            block = q_block.as_py()
            if block not in nearest:
                nearest[block] = _Nearest(*_matrix(q_ids, q_vectors, number_q), k, digits)
                looks[block] = probed and probed(nearest[block].vectors)
            ids, vectors = _matrix(c_ids, c_vectors, number_c)
            if probed is None:
                nearest[block].add(ids, vectors)
                return
            cells = np.frombuffer(c_cells.as_buffer(), dtype=np.int32)
            for cell in np.unique(cells):
                queries = np.flatnonzero((looks[block] == cell).any(axis=1))
                if len(queries):
                    nearest[block].add(ids[cells == cell], vectors[cells == cell], queries)

        for batch in batches:
            for row in range(batch.num_rows):
                meet(*(batch[name][row] for name in ("q_block", "q_ids", "q_vectors", "c_ids", "c_vectors", "c_cells")))
            del batch  # a batch holds several blocks: free it before the next one is read
        for block in nearest.values():
            yield pa.RecordBatch.from_pandas(block.rows(), preserve_index=False)

    queries = _blocks(q.withColumnRenamed("query_id", "id"), "q").repartition(max(1, -(-q.count() // BLOCK_VECTORS)))
    candidates = _blocks(c, "c").repartition(max(1, -(-c.count() // TASK_CANDIDATES)))
    pairs = candidates.crossJoin(queries.hint("shuffle_replicate_nl"))
    return _top(pairs.mapInArrow(search, "query_id long, id long, score double"), k)


def _cell_search(q: DataFrame, c: DataFrame, k: int, cells: int | None, first_probe: int,
                 digits: int | None) -> DataFrame:
    spark = q.sparkSession
    index = index_cells(c, cells)
    first = _score(_nearest_pairs(q, index, first_probe), index, k, digits)
    run = new_run_dir(spark, "knn")
    first.write.mode("overwrite").parquet(f"{run}/first")
    first = spark.read.parquet(f"{run}/first")
    kth = _top(first, k).groupBy("query_id").agg(F.max("score").alias("kth"), F.count(F.lit(1)).alias("found"))
    bounded = q.join(kth, "query_id", "left").select(
        "query_id", "vector",
        F.when(F.col("found") >= k, F.col("kth") + _unit(digits)).otherwise(F.lit(float("inf"))).alias("kth"))
    second = _score(_bounded_pairs(bounded, index, first_probe), index, k, digits)
    return _top(first.unionByName(second), k)


def _top(local: DataFrame, k: int) -> DataFrame:
    """Best ``k`` per query by score then id; a window limited to k rows per query."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").asc(), F.col("id").asc())
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ---------------------------------------------------------------- cell index


def nearest_cells(centers: np.ndarray, n: int):
    """A pandas UDF body: the ``n`` nearest centre indices of each vector, nearest first."""
    c_norms = np.einsum("ij,ij->i", centers, centers)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            mat = _stack(vectors)
            if len(mat) == 0:
                yield pd.Series([], dtype=object)
                continue
            d = np.einsum("ij,ij->i", mat, mat)[:, None] + c_norms[None, :] - 2.0 * mat @ centers.T
            order = np.lexsort((np.tile(np.arange(len(centers)), (len(mat), 1)), d), axis=1)[:, :n]
            yield pd.Series([row.astype(np.int32) for row in order])
    return run


def assign_cells(vectors: DataFrame, cells: int = 64, seed: int = 7) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``id, vector`` rows into at most ``cells`` non-empty cells.

    Returns the rows with ``cell`` and the centroid matrix (cells x dim, on the
    driver: bounded by ``cells``).  After MLlib k-means, Lloyd rounds re-centre
    and re-assign until no row moves, so every centroid is its cell's mean and
    every row sits in a cell with a nearest centroid.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    data = vectors.select("id", "vector").persist()
    k = cluster_count(data, cells, data.count())
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6, featuresCol="features").fit(
        data.withColumn("features", array_to_vector("vector")))
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    assigned, moved = None, True
    while moved:
        nearest = F.pandas_udf(nearest_cells(centers, 1), "array<int>")
        current = data.withColumn("cell", nearest(F.col("vector"))[0]).persist()
        means = current.withColumn("features", array_to_vector("vector")).groupBy("cell").agg(
            Summarizer.mean(F.col("features")).alias("m"))
        rows = sorted(means.collect(), key=lambda r: r["cell"])
        new_centers = np.array([r["m"].toArray() for r in rows])
        # Every round that moves a row to a nearer centre lowers the summed distance, so this ends.
        moved = len(rows) < len(centers) or not np.allclose(new_centers, centers, rtol=0, atol=1e-9)
        if assigned is not None:
            assigned.unpersist()
        assigned = current
        if moved:
            centers = new_centers
    data.unpersist()
    return assigned.select("id", "vector", "cell"), centers


MAX_BLOCK_VECTORS = 20_000
INDEX_FIT_ROWS = 100_000


def cluster_count(data: DataFrame, wanted: int, n: int) -> int:
    """``wanted`` clusters, capped by the rows and, for small inputs, by the distinct vectors.

    MLlib k-means needs at least as many distinct points as clusters; with
    ten or more rows per cluster that holds for any realistic data, so the
    exact distinct count is only taken when the input is small.
    """
    k = max(1, min(wanted, n))
    if n < 10 * wanted:
        k = max(1, min(k, data.select("vector").distinct().count()))
    return k


class CellIndex:
    """Vectors stored by cell, the centroid matrix, each cell's radius and sub-block count."""

    def __init__(self, vectors: DataFrame, centers: np.ndarray, radii: np.ndarray, subs: dict[int, int]):
        self.vectors, self.centers, self.radii, self.subs = vectors, centers, radii, subs


def _nearest_with_distance(centers: np.ndarray):
    c_norms = np.einsum("ij,ij->i", centers, centers)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            mat = _stack(vectors)
            if len(mat) == 0:
                yield pd.DataFrame({"cell": pd.Series([], dtype="int32"), "dist": pd.Series([], dtype="float64")})
                continue
            d = np.maximum(np.einsum("ij,ij->i", mat, mat)[:, None] + c_norms[None, :] - 2.0 * mat @ centers.T, 0)
            best = d.argmin(axis=1)
            exact = ((mat - centers[best]) ** 2).sum(axis=1)
            yield pd.DataFrame({"cell": best.astype(np.int32), "dist": exact})
    return run


def index_cells(vectors: DataFrame, cells: int | None = None, seed: int = 7,
                fit_rows: int = INDEX_FIT_ROWS, max_block: int = MAX_BLOCK_VECTORS) -> CellIndex:
    """Index ``id, vector`` rows in cells for exact search.

    Centroids come from MLlib k-means fitted on at most ``fit_rows`` rows (the
    fit only shapes the index; every row is assigned and searched).  Rows go
    to their nearest centroid and are written once, partitioned by cell; each
    cell records its radius (largest member distance) and how many
    sub-blocks of at most ``max_block`` vectors it is split into.  Only the
    centroids, radii and counts (one entry per cell) reach the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    data = vectors.select("id", "vector")
    n = data.count()
    if n == 0:
        raise ValueError("no vectors to index")
    k = cluster_count(data, min(cells or int(round(n ** 0.5)), 4096), n)
    fit = data if n <= fit_rows else data.sample(fraction=fit_rows / n, seed=seed)
    model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, featuresCol="features").fit(
        fit.withColumn("features", array_to_vector("vector")))
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    nearest = F.pandas_udf(_nearest_with_distance(centers), "cell int, dist double")
    run = new_run_dir(spark, "cell_index")
    (data.withColumn("_n", nearest(F.col("vector")))
     .select("id", "vector", F.col("_n.cell").alias("cell"), F.col("_n.dist").alias("dist"))
     .write.mode("overwrite").partitionBy("cell").parquet(run))
    stored = spark.read.parquet(run)
    stats = stored.groupBy("cell").agg(F.max("dist").alias("r2"), F.count(F.lit(1)).alias("n")).collect()
    radii = np.full(len(centers), -1.0)
    subs = {}
    for r in stats:
        radii[r["cell"]] = float(np.sqrt(r["r2"]))
        subs[int(r["cell"])] = max(1, -(-int(r["n"]) // max_block))
    return CellIndex(stored.select("id", "vector", "cell"), centers, radii, subs)


def _block_top(k: int, digits: int | None):
    """Cogroup body: exact squared L2 of one block's queries against one block's vectors, local top-k."""
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype(
                {"query_id": "int64", "id": "int64", "score": "float64"})
        return _nearest(queries["query_id"].to_numpy(dtype=np.int64), _stack(queries["qv"]),
                        vectors["id"].to_numpy(dtype=np.int64), _stack(vectors["vector"]), k, digits)
    return run


def _cells_by_distance(centers: np.ndarray, n: int):
    c_norms = np.einsum("ij,ij->i", centers, centers)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            mat = _stack(vectors)
            if len(mat) == 0:
                yield pd.Series([], dtype=object)
                continue
            d = np.einsum("ij,ij->i", mat, mat)[:, None] + c_norms[None, :] - 2.0 * mat @ centers.T
            order = np.lexsort((np.tile(np.arange(len(centers)), (len(mat), 1)), d), axis=1)[:, :n]
            yield pd.Series([row.astype(np.int32) for row in order])
    return run


def _nearest_pairs(queries: DataFrame, index: CellIndex, n: int) -> DataFrame:
    """``query_id, qv, cell`` for the ``n`` nearest non-empty cells of every query."""
    live = np.flatnonzero(index.radii >= 0)
    centers = index.centers[live]
    pick = F.pandas_udf(_cells_by_distance(centers, min(n, len(live))), "array<int>")
    remap = F.array(*[F.lit(int(c)) for c in live])
    return queries.select("query_id", F.col("vector").alias("qv"),
                          F.explode(pick(F.col("vector"))).alias("_i")).select(
        "query_id", "qv", F.element_at(remap, F.col("_i") + 1).alias("cell"))


def _bounded_pairs(queries: DataFrame, index: CellIndex, skip: int) -> DataFrame:
    """``query_id, qv, cell`` for cells beyond the ``skip`` nearest whose lower bound reaches ``kth``."""
    live = np.flatnonzero(index.radii >= 0)
    centers, radii = index.centers[live], index.radii[live]
    c_norms = np.einsum("ij,ij->i", centers, centers)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for pdf in batches:
            mat = _stack(pdf["vector"])
            if len(mat) == 0:
                yield pd.Series([], dtype=object)
                continue
            d2 = np.maximum(np.einsum("ij,ij->i", mat, mat)[:, None] + c_norms[None, :] - 2.0 * mat @ centers.T, 0)
            order = np.lexsort((np.tile(np.arange(len(centers)), (len(mat), 1)), d2), axis=1)
            bound = np.maximum(np.sqrt(d2) - radii[None, :], 0.0) ** 2
            kth = pdf["kth"].to_numpy(dtype=np.float64)
            out = []
            for i in range(len(mat)):
                rest = order[i, skip:]
                # a small tolerance keeps cells whose bound ties the k-th distance up to rounding
                keep = rest[bound[i, rest] <= kth[i] * (1 + 1e-9) + 1e-12]
                out.append(live[keep].astype(np.int32))
            yield pd.Series(out)

    pick = F.pandas_udf(run, "array<int>")
    return queries.select("query_id", F.col("vector").alias("qv"),
                          F.explode(pick(F.struct(F.col("vector"), F.col("kth")))).alias("cell"))


def _score(pairs: DataFrame, index: CellIndex, k: int, digits: int | None = None) -> DataFrame:
    """Local top-k per query from (query, cell) pairs: ``query_id, id, score``.

    Each cell is split into its sub-blocks (a crowded cell becomes many
    tasks); queries are sent to every sub-block of the cells they visit, and a
    cogroup scores a block's queries against its vectors with one matrix product.
    """
    sub_map = F.create_map(*[x for c, m in index.subs.items() for x in (F.lit(c), F.lit(m))]) \
        if index.subs else F.create_map().cast("map<int,int>")
    n_subs = F.coalesce(F.element_at(sub_map, F.col("cell")), F.lit(1))
    keyed_pairs = pairs.withColumn("sub", F.explode(F.sequence(F.lit(0), n_subs - 1)))
    blocks = index.vectors.select("id", "vector", "cell").withColumn(
        "sub", F.pmod(F.xxhash64("id"), n_subs).cast("int"))
    return (keyed_pairs.groupBy("cell", "sub").cogroup(blocks.groupBy("cell", "sub"))
            .applyInPandas(_block_top(k, digits), "query_id long, id long, score double"))


def cell_counts(cell_vectors: DataFrame) -> dict[int, int]:
    """Members per cell; one entry per cell."""
    return {int(r["cell"]): int(r["count"]) for r in cell_vectors.groupBy("cell").count().collect()}


def _probed_cells(centers: np.ndarray, live: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """The numbers of the ``n`` nearest ``live`` cells of every row of a matrix."""
    pick = nearest_cells(centers[live], n)
    return lambda vectors: live[np.stack(next(pick(iter([pd.Series(list(vectors))]))))]


def probe(queries: DataFrame, cell_vectors: DataFrame, centers: np.ndarray, k: int, nprobe: int,
          counts: dict[int, int] | None = None) -> DataFrame:
    """Approximate top ``k`` by squared L2, probing the ``nprobe`` nearest cells.

    ``queries``: ``query_id, vector``; ``cell_vectors``: ``id, vector, cell``
    as stored by ``assign_cells``; ``counts`` (from ``cell_counts``) saves a
    pass when probing one index repeatedly.  Returns ``query_id, rank, id, score``.
    Queries are not copied to the cells: blocks of queries meet blocks of
    vectors, and each query is compared with those of its cells only.
    """
    ship_package(queries.sparkSession)
    counts = counts if counts is not None else cell_counts(cell_vectors)
    q = queries.select("query_id", "vector").where(F.col("vector").isNotNull() & is_finite_array("vector"))
    probed = _probed_cells(centers, np.array(sorted(counts), dtype=np.int64), nprobe)
    return _block_search(q, cell_vectors.select("id", "vector", "cell"), k, None, probed).select(
        "query_id", F.col("rank").cast("int"), "id", "score")
