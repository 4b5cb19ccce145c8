"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Per class, mean
and covariance are summed over all labelled rows; the covariance is shrunk
towards the pooled one and its diagonal, and its Cholesky factor is computed
once.  A text's score is the posterior of the good class, from the difference
of the two Gaussian log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bitfilter import without_ids
from sheetwise.llm.bytetext import SpanHasher, row_sums, text_slices, words
from sheetwise.session import new_run_dir, ship_package

#: Share of a class covariance that the pooled one replaces, and share of the result that its diagonal replaces.
POOLED, DIAGONAL = 0.2, 0.1
#: Added to every variance, so that a constant statistic cannot decide alone.
FLOOR = 1e-3
#: A text counts as good from this score on.
THRESHOLD = 0.3

STATISTICS = ("words", "word_length", "word_spread", "symbols", "capitals", "digits", "commas", "stops", "bangs", "lines",
              "distinct_words", "repeated_next")


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


#: Characters counted per word, with their usual rate in prose.
_CLASSES = {"symbols": (_table("#$%&*+<=>@[\\]^_`{|}~/"), 0), "capitals": (_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 0.12),
            "digits": (_table("0123456789"), 0), "commas": (_table(",;:"), 0.06), "stops": (_table(".?"), 0.1),
            "bangs": (_table("!"), 0), "lines": (_table("\n"), 0.03)}
#: Each text counts as if it had so many more words of ordinary prose; a short text thus stays near the usual rates.
_PRIOR_WORDS = 40
_WORD_LENGTH, _WORD_SPREAD, _REPEATED = 6.0, 4.0, 0.02


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; counts are taken per word and logarithms keep long tails short."""
    starts, ends, first = words(data, offsets)
    count = np.diff(first)

    def rate(sums, usual):
        return (sums + usual * _PRIOR_WORDS) / (count + _PRIOR_WORDS)

    length = (ends - starts).astype(np.float64)
    mean = rate(row_sums(length, first), _WORD_LENGTH)
    spread = np.sqrt(np.maximum(rate(row_sums(length ** 2, first), _WORD_LENGTH ** 2 + _WORD_SPREAD ** 2) - mean ** 2, 0))
    hashed = SpanHasher(data)(starts, ends)
    row = np.repeat(np.arange(len(count)), count)
    # The row goes into the upper bits, so one sort finds each row's distinct words.
    distinct = np.unique((row.astype(np.uint64) << np.uint64(44)) | (hashed >> np.uint64(20)))
    distinct = np.bincount((distinct >> np.uint64(44)).astype(np.int64), minlength=len(count))
    again = np.zeros(len(hashed))
    again[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
    found = {name: np.log(rate(row_sums(table[data].astype(np.int64), offsets), usual) + 0.02)
             for name, (table, usual) in _CLASSES.items()}
    found |= {"words": np.log1p(count), "word_length": np.log1p(mean), "word_spread": np.log1p(spread),
              "distinct_words": np.log(distinct + _PRIOR_WORDS) / np.log(count + _PRIOR_WORDS),
              "repeated_next": np.log(rate(row_sums(again, first), _REPEATED) + 0.02)}
    return np.stack([found[name] for name in STATISTICS], axis=1)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log determinants, with log priors."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
        """From each class's row count, sum of vectors and sum of outer products; 0 rows leave a class at the pooled fit."""
        width, total = sums.shape[1], max(counts.sum(), 1)
        means = sums / np.maximum(counts, 1)[:, None]
        means[counts == 0] = sums.sum(axis=0) / total
        scatter = squares - np.einsum("k,ki,kj->kij", counts, means, means)
        pooled = scatter.sum(axis=0) / total
        own = scatter / np.maximum(counts, 1)[:, None, None]
        own[counts == 0] = pooled
        shrunk = (1 - POOLED) * own + POOLED * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * shrunk * np.eye(width) + FLOOR * np.eye(width)
        factors = np.linalg.cholesky(shrunk)
        prior = np.log((counts + 1) / (total + 2))
        return cls(means, np.linalg.inv(factors), prior - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Posterior of class 1."""
        density = [constant - 0.5 * (((vectors - mean) @ whiten.T) ** 2).sum(axis=1)
                   for mean, whiten, constant in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _vectors(docs: DataFrame) -> DataFrame:
    def measure(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                flat = document_statistics(data, offsets)
                bounds = np.arange(end - row + 1, dtype=np.int32) * flat.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(bounds, flat.ravel())],
                    ["id", "vector"])

    return docs.mapInArrow(measure, "id long, vector array<double>")


def fit_quality(spark: SparkSession, vectors: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on every row of ``labels`` (id, label) that has a vector; labels other than 0 and 1 are left out."""
    width = len(STATISTICS)

    def add(batches):
        counts, sums, squares = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            label = batch.column(0).to_numpy()
            for k in (0, 1):
                own = x[label == k]
                counts[k] += len(own)
                sums[k] += own.sum(axis=0)
                squares[k] += own.T @ own
        for k in (0, 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([[counts[k], *sums[k], *squares[k].ravel()]])], ["label", "sums"])

    known = vectors.join(labels.where("label in (0, 1)"), "id").select(F.col("label").cast("int"), "vector")
    n = 1 + width + width * width
    totals = known.mapInArrow(add, "label int, sums array<double>").groupBy("label").agg(
        F.array(*[F.sum(F.col("sums")[k]) for k in range(n)]).alias("sums")).collect()  # two rows
    found = np.zeros((2, n))
    for row in totals:
        found[row["label"]] = row["sums"]
    return Discriminant.fit(found[:, 0], found[:, 1: 1 + width], found[:, 1 + width:].reshape(2, width, width))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, text: str = "text",
                  id_col: str = "doc_id") -> DataFrame:
    """(id, score) of every document; score is between 0 and 1, higher for better texts.

    ``labels`` has id and label (1 good, 0 bad).  A null text counts as empty;
    an empty text gets the score of its statistics like any other.
    """
    ship_package(spark)
    home = new_run_dir(spark, "quality")
    _vectors(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))).write.parquet(home)
    vectors = spark.read.parquet(home)
    model = spark.sparkContext.broadcast(fit_quality(spark, vectors, labels))

    def apply(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(x))], ["id", "score"])

    return vectors.mapInArrow(apply, "id long, score double").withColumnRenamed("id", id_col)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                        text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that score below ``threshold``; rows without an id stay."""
    home = new_run_dir(spark, "quality")
    poor = score_quality(spark, docs, labels, text, id_col).where(F.col("score") < threshold).select(id_col).distinct()
    poor.write.parquet(f"{home}/poor")
    return without_ids(docs, id_col, spark.read.parquet(f"{home}/poor"), home)
