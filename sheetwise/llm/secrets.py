"""Secrets in texts: fixed patterns, and random-looking strings found by character Markov models.

Three patterns find credentials of known shape.  What they find also serves as
labelled samples of random strings, while long words of letters are samples of
ordinary identifiers.  A first-order Markov model of characters is fitted to
each class over the whole corpus.  Any other long string whose log-likelihood
ratio per character favours the random model is a secret as well.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bytetext import runs, text_slices
from sheetwise.session import new_run_dir, ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
#: Shortest string that the models judge, and the log-likelihood ratio per character from which it is a secret.
MIN_RANDOM, RATIO = 16, 0.5
#: Observations that a character's overall frequency counts for.
PRIOR = 10

_KEYWORDS = ("passw", "secret", "token", "api")


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HEX, _STRING = _table(_DIGITS + "abcdef"), _table(_DIGITS + _LETTERS + "+/_=-")
_IS_LETTER, _IS_DIGIT = _table(_LETTERS), _table(_DIGITS)
#: States of the models: start of the string, then the characters of strings and one for all others.
_STATE = np.full(256, 1 + int(_STRING.sum()))
_STATE[np.flatnonzero(_STRING)] = np.arange(1, 1 + int(_STRING.sum()))
N_STATES = int(_STATE.max()) + 1


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, value) of the two patterns that need a regular expression."""
    found, low = [], text.lower()
    if any(word in low for word in _KEYWORDS):
        found += [(*m.span(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found


def _strings(docs: DataFrame) -> DataFrame:
    """The spans of every text's patterns (kind 0 to 2) and its other long strings (kind 3); one row per text without any."""
    names, kinds = ["row", "id", "start", "end", "kind", "value"], [pa.int64()] * 5 + [pa.string()]

    def scan(batches):
        for number, batch in enumerate(batches):
            ids = batch.column(0).to_pylist()
            for row, end, data, offsets in text_slices(batch.column(1)):
                point = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                own = [[] for _ in range(end - row)]
                for kind, table, least in ((2, _HEX, MIN_HEX), (3, _STRING, MIN_RANDOM)):
                    starts, ends = runs(table[data], offsets)
                    long = ends - starts >= least
                    rows = np.searchsorted(offsets, starts[long], side="right") - 1
                    for k, a, b, shift in zip(rows, starts[long], ends[long], point[offsets[rows]]):
                        own[k].append((int(point[a] - shift), int(point[b] - shift), kind, data[a:b].tobytes().decode()))
                found = []
                for k, spans in enumerate(own):
                    spans += pattern_spans(data[offsets[k]: offsets[k + 1]].tobytes().decode())
                    fixed = [s for s in spans if s[2] < 3]
                    spans = [s for s in spans if s[2] < 3 or not any(s[0] < f[1] and f[0] < s[1] for f in fixed)]
                    found += [((number << 32) + row + k, ids[row + k], *s) for s in spans or [(None,) * 4]]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names)

    return docs.mapInArrow(scan, "row long, id long, start long, end long, kind long, value string")


class MarkovModels:
    """Log-likelihood ratios of random strings against ordinary identifiers, by pair of characters."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        chance = []
        for counts in (random, ordinary):
            single = (counts.sum(axis=0) + 1) / (counts.sum() + N_STATES)  # stands in where a character was rare
            chance.append((counts + PRIOR * single) / (counts.sum(axis=1, keepdims=True) + PRIOR))
        self._ratio = np.log(chance[0]) - np.log(chance[1])

    def ratio(self, value: str) -> float:
        """Mean log-likelihood ratio per character; above 0 a random string is likelier."""
        before, after = steps(value)
        return float(self._ratio[before, after].mean())


def steps(value: str) -> tuple[np.ndarray, np.ndarray]:
    """The model's transitions along a string."""
    states = np.concatenate(([0], _STATE[np.frombuffer(value.encode(), np.uint8)]))
    return states[:-1], states[1:]


def fit_models(samples: DataFrame) -> MarkovModels:
    """Fit on all rows of ``samples``: value, and random (boolean)."""
    def count(batches):
        totals = np.zeros((2, N_STATES, N_STATES), np.int64)
        for batch in batches:
            for value, random in zip(batch["value"], batch["random"]):
                np.add.at(totals[int(random)], steps(value), 1)
        at = np.nonzero(totals)
        yield pd.DataFrame({"random": at[0], "before": at[1], "after": at[2], "n": totals[at]})

    counted = samples.select("value", "random").mapInPandas(count, "random int, before int, after int, n long")
    totals = np.zeros((2, N_STATES, N_STATES))
    for r in counted.groupBy("random", "before", "after").agg(F.sum("n").alias("n")).collect():  # 2 * N_STATES ** 2 at most
        totals[r["random"], r["before"], r["after"]] = r["n"]
    return MarkovModels(totals[1], totals[0])


def find_secrets(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (start, end, kind) in code points.

    Sorted by start, then by the order of KINDS; ends are exclusive.  A null
    text counts as empty and has no secrets.  Rows that repeat an id are kept
    apart.  Numbers without a letter are never judged random.
    """
    ship_package(spark)
    home = new_run_dir(spark, "secrets")
    (_strings(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")))
     .withColumn("part", F.spark_partition_id()).write.parquet(home))
    strings = spark.read.parquet(home)
    letters = F.col("value").rlike("^[A-Za-z_-]+$")
    samples = strings.where((F.col("kind") < 3) | letters).select("value", (F.col("kind") < 3).alias("random"))
    models = spark.sparkContext.broadcast(fit_models(samples))

    @F.pandas_udf("boolean")
    def is_random(value: pd.Series) -> pd.Series:
        return value.map(lambda v: models.value.ratio(v) >= RATIO)

    judged = (strings.where("kind = 3").where(F.col("value").rlike("[A-Za-z]")).where(is_random("value"))
              .unionByName(strings.where("kind < 3 or kind is null")))
    alone = strings.select("part", "row", "id").distinct()
    spans = judged.where("kind is not null").groupBy("part", "row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    secrets = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), names[s["kind"].cast("int")].alias("kind")))
    return alone.join(spans, ["part", "row"], "left").select(F.col("id").alias(id_col), secrets.alias("secrets"))
