"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: every number, name and unit is replaced by a
placeholder of its type; neighbouring capitalised words are one name.  Windows
of template words are joined by hash with those of the benchmark.  A joined
window counts if its slots are consistent: the same value of the question always
stands for the same value of the document.  A window made up mostly of slots
says little, so there the values themselves must be equal.

Capitals tell names, so a copy in another letter case has other templates.
Windows of the plain lower-case words are joined too, and a hit of either kind
counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.bitfilter import as_array, mark, without_ids
from sheetwise.llm.bytetext import LOWER, WHITE, SpanHasher, mix64, ranges, runs, text_slices
from sheetwise.session import new_run_dir, ship_package

#: Words of a window.  A shorter question is one window; below MIN_WORDS it is not looked for.
WINDOW_WORDS, MIN_WORDS = 13, 5
#: Words besides slots that a window needs to count with other values.
FIXED_WORDS = 3
#: Slots of the filter that picks windows for the join: 2 MiB.
FILTER_BITS = 1 << 24
#: Units of measure and money, lower-case.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons pound "
         "pounds ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day "
         "days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees").split()

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_SOLID = _DIGIT | _UPPER
_SOLID[97:123] = _SOLID[128:] = True


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return SpanHasher(data)(np.concatenate(([0], ends[:-1])), ends)


_UNIT_HASHES = np.sort(_hash_words(UNITS))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters, digits and non-ASCII characters, with points and commas within numbers."""
    solid, digit = _SOLID[data], _DIGIT[data]
    inner = ((data == 46) | (data == 44))[1:-1] & digit[:-2] & digit[2:]
    solid[1:-1] |= inner
    return runs(solid, offsets)


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Template words of the texts: starts, ends, hashes (1 to 3 are placeholders), and the number of their first word.

    A name starts with a capital that a lower-case letter follows, so the place
    in the sentence plays no part.  Names with only white space between them
    are one template word.
    """
    starts, ends = _words(data, offsets)
    hashes = SpanHasher(LOWER[data])(starts, ends)
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    first, second = padded[starts], padded[starts + 1]
    wide = (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)  # capitals with accents
    after = np.where(wide, padded[starts + 2], second)
    lower_next = ~_UPPER[after] & ~_DIGIT[after] & (ends - starts > np.where(wide, 2, 1))
    hashes[(_UPPER[first] | wide) & lower_next] = _NAME
    at = np.minimum(np.searchsorted(_UNIT_HASHES, hashes), len(_UNIT_HASHES) - 1)
    hashes[_UNIT_HASHES[at] == hashes] = _UNIT
    hashes[_DIGIT[first]] = _NUMBER
    marks = np.concatenate(([0], np.cumsum(~WHITE[data])))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (hashes[1:] != _NAME) | (hashes[:-1] != _NAME) | (marks[starts[1:]] != marks[ends[:-1]])
    row_first = np.searchsorted(starts, offsets)
    new[row_first[row_first < len(starts)]] = True
    word = np.flatnonzero(new)
    return starts[word], ends[np.append(word[1:], len(starts))[: len(word)] - 1], hashes[word], word


def _plain(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """As ``template``, but of the lower-case words themselves, without placeholders."""
    lower = pc.utf8_lower(texts.fill_null(""))
    _, _, data, offsets = next(text_slices(lower, limit=1 << 62))
    starts, ends = _words(data, offsets)
    return starts, ends, np.maximum(SpanHasher(data)(starts, ends), _UNIT + np.uint64(1)), np.arange(len(starts))


def _windows(texts: DataFrame, sizes: tuple[int, ...] | None, wanted=None) -> DataFrame:
    """(id, window, at, words, slots) of template and plain windows; ``slots`` holds the lower-cased values in order.

    ``sizes`` None cuts each text into windows of its own size.  ``wanted``, a
    broadcast filter, picks windows by hash.
    """
    names = ["id", "window", "at", "words", "slots"]

    def windows(ids, text, kind, starts, ends, hashes, word, row_words):
        first, total = np.searchsorted(word, row_words), np.diff(row_words)
        count, over = np.diff(first), SpanHasher(mix64(hashes))
        for size in sizes or sorted(set(np.minimum(count, WINDOW_WORDS).tolist()) - {0}):
            whole = (np.minimum(count, WINDOW_WORDS) == size) & (total >= MIN_WORDS)
            own = np.where(whole if sizes is None else True, np.maximum(count - size + 1, 0), 0)
            at = ranges(first[:-1], own)
            window = mix64(over(at, at + size) + np.uint64(size + (kind << 8)))
            rows = np.repeat(np.arange(len(ids)), own)
            if wanted is not None:
                slot = (window & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                hit = (wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                at, window, rows = at[hit], window[hit], rows[hit]
            slots = [[" ".join(text[starts[w]: ends[w]].decode().lower().split()) for w in range(a, a + size) if hashes[w] <= _UNIT]
                     for a in at]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(window.view(np.int64)), pa.array(word[at] - row_words[rows]),
                 pa.array(np.full(len(at), size)), pa.array(slots, pa.list_(pa.string()))], names)

    def cut(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids, text = batch.column(0).slice(row, end - row), data.tobytes()
                row_words = np.searchsorted(_words(data, offsets)[0], offsets)
                yield from windows(ids, text, 0, *template(data, offsets), row_words)
                yield from windows(ids, text, 1, *_plain(batch.column(1).slice(row, end - row)), row_words)

    return texts.mapInArrow(cut, "id long, window long, at long, words long, slots array<string>")


def find_benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """One row per document and question that share a window: both ids, windows, first_word and changed.

    ``windows`` counts the shared windows, ``first_word`` is where the first
    starts in the document, and ``changed`` tells that some number, name or
    unit differs.  Null and empty texts share nothing.  Rows that repeat an id
    are counted together.
    """
    ship_package(spark)
    home = new_run_dir(spark, "decontamination")
    pair = lambda df, key: df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    _windows(pair(benchmark, item_col), None).write.parquet(f"{home}/questions")
    questions = spark.read.parquet(f"{home}/questions")
    sizes = tuple(r["words"] for r in questions.select("words").distinct().collect())  # at most WINDOW_WORDS values
    marked = mark(questions.select(F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")))
    wanted = spark.sparkContext.broadcast(as_array(marked, FILTER_BITS))
    hits = _windows(pair(docs, id_col), sizes or (WINDOW_WORDS,), wanted)
    asked = questions.select("window", "words", F.col("id").alias("item"), F.col("slots").alias("asked")).distinct()
    kinds = lambda column: F.size(F.array_distinct(column))
    pairs = kinds(F.arrays_zip("slots", "asked"))
    consistent = pairs == kinds(F.col("asked"))
    telling = (2 * F.size("slots") <= F.col("words")) & (F.col("words") - F.size("slots") >= FIXED_WORDS)
    same = F.col("slots") == F.col("asked")
    return (hits.join(asked, ["window", "words"]).where(same | (telling & consistent))
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.count_distinct("at").alias("windows"), F.min("at").alias("first_word"), F.max(~same).alias("changed")))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text",
                           id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark question; rows without an id stay."""
    home = new_run_dir(spark, "decontamination")
    find_benchmark_leaks(spark, docs, benchmark, text, id_col).select(id_col).distinct().write.parquet(f"{home}/leaking")
    return without_ids(docs, id_col, spark.read.parquet(f"{home}/leaking"), home)
