"""Totals over everything that was valid at a moment, for many moments at once.

Each span of time is cut into cells of a fixed grid whose levels are 16 times
as wide from one to the next.  Facts are added up per cell first.  A moment lies
in one cell per level, so its totals come from LEVELS lookups by equality: spans
and moments are never compared in pairs, and no task sees a whole timeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A cell holds 2 ** BITS cells of the level below; the lowest level counts microseconds.
BITS, LEVELS = 4, 14
#: End of spans that are still valid, in microseconds since 1970 (the year 4253).
OPEN_END = 1 << (BITS * LEVELS)


def micros(moment: Column) -> Column:
    """Microseconds since 1970."""
    return F.unix_micros(moment.cast("timestamp"))


def _below(time: Column, level: Column) -> Column:
    return F.call_function("shiftright", time, level * BITS)


def _above(time: Column, level: Column) -> Column:
    return -_below(-time, level)


def _range(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _span_cells(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``spans`` once per grid cell; a span's cells don't overlap and cover it exactly."""
    level, top = F.col("level"), F.col("level") == LEVELS - 1
    low, high = _above(F.col(start), level), _below(F.col(end), level)
    inner_low, inner_high = (F.call_function("shiftleft", f(F.col(time), level + 1), F.lit(BITS))
                             for f, time in ((_above, start), (_below, end)))
    cells = F.when(top | (inner_low >= inner_high), _range(low, high)).otherwise(
        F.concat(_range(low, inner_low), _range(inner_high, high)))
    return (spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
            .withColumn("cell", F.explode(cells)))


def totals_at(moments: DataFrame, spans: DataFrame, measures: dict[str, Callable[[str], Column]], key: str = "id",
              at: str = "at", start: str = "start", end: str = "end") -> DataFrame:
    """For each row of ``moments`` (``key``, ``at``): the ``measures`` of all spans with start <= at < end.

    Times are microseconds since 1970, before OPEN_END.  ``measures`` names columns
    of ``spans`` and their aggregates, which must give the same when applied to parts
    first (sums, minima, maxima).  Moments within no span have null measures.  An
    empty span counts nowhere.
    """
    both = lambda df, *keys: df.groupBy(*keys).agg(*(f(name).alias(name) for name, f in measures.items()))
    cells = both(_span_cells(spans, start, end), "level", "cell")
    looked_up = moments.select(key, F.posexplode(F.array(*(F.shiftright(at, BITS * n) for n in range(LEVELS)))).alias(
        "level", "cell"))
    return moments.join(both(looked_up.join(cells, ["level", "cell"]), key), key, "left")
