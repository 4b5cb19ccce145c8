"""Filter, aggregate and top-k tools over one loaded table.

These are the tools a question-answering agent calls instead of writing SQL:
column names and values arrive as arguments and become Column objects and
literals, never pasted SQL text.  Ties are always broken by an explicit key so
results do not depend on partitioning.

Scale notes: every ``orderBy(...).limit(k)`` plans as a distributed top-k
(``TakeOrderedAndProject``); group aggregates combine map-side first, so a hot
group costs one partial row per task; windows that number result rows run
only on results already cut to k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.parsing import strip_ws

# Operations the aggregate tool accepts, in any letter case.
AGGREGATE_OPERATIONS = ["SUM", "AVG", "COUNT", "MIN", "MAX"]

# Comparison operators the filter tool accepts.
COMPARISONS = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    "LIKE": lambda c, v: c.like(v), "ILIKE": lambda c, v: c.ilike(v),
    "IN": lambda c, v: c.isin(list(v)),
    "BETWEEN": lambda c, v: c.between(v[0], v[1]),
    "IS NULL": lambda c, v: c.isNull(), "IS NOT NULL": lambda c, v: c.isNotNull(),
}


def _number_rows(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Number a result that is already cut to a few rows, 1-based."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def _aggregate_expr(column: str, op: str) -> Column:
    c = F.col(column)
    return {"SUM": F.sum(c), "AVG": F.avg(c), "COUNT": F.count(c),
            "MIN": F.min(c), "MAX": F.max(c)}[op]


def aggregate_column(df: DataFrame, column: str, operations: list[str]) -> DataFrame:
    """One row per operation: ``operation`` in upper case and ``result`` as double.

    All operations are computed in a single pass.  An unknown operation name
    raises ``ValueError``.
    """
    ops = [op.upper() for op in operations]
    bad = [op for op, given in zip(ops, operations) if op not in AGGREGATE_OPERATIONS]
    if bad:
        raise ValueError(f"unsupported aggregation: {bad[0]}; use one of {AGGREGATE_OPERATIONS}")
    unique = list(dict.fromkeys(ops))
    aggs = [_aggregate_expr(column, op).cast("double").alias(op) for op in unique]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(op).alias("operation"), F.col(op).alias("result")) for op in unique
    ])).alias("r")).select("r.operation", "r.result")


def filter_rows(df: DataFrame, column: str, operator: str, value=None, limit: int = 20) -> DataFrame:
    """Up to ``limit`` rows matching one comparison, each with ``row_count`` returned.

    Which rows are returned when more match is left to the engine; the limit
    lets every task stop after ``limit`` matches.
    """
    op = operator.strip().upper()
    if op not in COMPARISONS:
        raise ValueError(f"unsupported operator: {operator}")
    matched = df.where(COMPARISONS[op](F.col(column), value)).limit(limit)
    return matched.withColumn("row_count", F.count(F.lit(1)).over(Window.partitionBy()))


def keyword_search(df: DataFrame, columns: list[str], keyword: str,
                   case_sensitive: bool = True) -> DataFrame:
    """Rows where any of ``columns`` contains ``keyword``; ``matched_in`` names them in order."""
    def hit(c: str) -> Column:
        col = F.col(c)
        if case_sensitive:
            return col.contains(keyword)
        return F.lower(col).contains(keyword.lower())

    names = F.array_compact(F.array(*[F.when(hit(c), F.lit(c)) for c in columns]))
    return df.withColumn("matched_in", names).where(F.size("matched_in") > 0)


def tag_counts(df: DataFrame, column: str, tag: str) -> DataFrame:
    """Count rows whose comma-separated tags hold ``tag``, two ways, in one pass.

    ``substring_count`` is a case-sensitive substring test; ``tag_count``
    splits on commas, trims each part and compares case-insensitively.
    """
    col = F.col(column)
    exact_tag = F.exists(F.split(col, ","), lambda part: F.lower(strip_ws(part)) == tag.lower())
    return df.agg(
        F.count_if(col.contains(tag)).alias("substring_count"),
        F.count_if(F.coalesce(exact_tag, F.lit(False))).alias("tag_count"),
    )


def distinct_values(df: DataFrame, column: str, limit: int = 10) -> DataFrame:
    """Up to ``limit`` distinct values, null counting as a value, with ``count`` returned."""
    values = (df.select(F.col(column).alias("value")).distinct()
              .orderBy(F.col("value").asc_nulls_first()).limit(limit))
    return values.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy()))


def group_aggregate(df: DataFrame, group_column: str, agg_column: str, operation: str = "SUM",
                    top: int = 10) -> DataFrame:
    """Aggregate per group and keep the ``top`` groups by result, nulls last."""
    op = operation.upper()
    if op not in AGGREGATE_OPERATIONS:
        raise ValueError(f"unsupported aggregation: {operation}")
    grouped = df.groupBy(F.col(group_column)).agg(_aggregate_expr(agg_column, op).cast("double").alias("result"))
    order = [F.col("result").desc_nulls_last(), F.col(group_column).asc_nulls_last()]
    return _number_rows(grouped.orderBy(*order).limit(top), "rank", order)


def column_stats(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, min, max and sample standard deviation (null below two values)."""
    c = F.col(column)
    return df.agg(F.count(c).alias("count"), F.avg(c).alias("mean"), F.min(c).alias("min"),
                  F.max(c).alias("max"), F.stddev_samp(c).alias("std"))


def top_frequencies(df: DataFrame, column: str, k: int = 3, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values, ties by value ascending."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc()]
    return _number_rows(counts.orderBy(*order).limit(k), "rank", order)


def top_n(df: DataFrame, column: str, n: int = 10, descending: bool = True,
          tie_key: str | None = None) -> DataFrame:
    """The first ``n`` whole rows by ``column``; nulls come last in both directions."""
    c = F.col(column)
    order = [c.desc_nulls_last() if descending else c.asc_nulls_last()]
    if tie_key:
        order.append(F.col(tie_key).asc())
    return _number_rows(df.orderBy(*order).limit(n), "rank", order)


def arg_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the largest non-null value (all ties kept).

    The maximum is a scalar subquery: computed once, then compared as a literal.
    """
    top = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def head_rows(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given storage order, numbered from 1 as ``n``."""
    return _number_rows(df.orderBy(*order).limit(n), "n", order)


def result_preview(result: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result with ``total`` rows and ``omitted`` rows.

    The total is a scalar subquery; only ``n`` rows ever reach one place.
    """
    total = result.select(F.count(F.lit(1))).scalar()
    return (result.orderBy(*order).limit(n)
            .withColumn("total", total)
            .withColumn("omitted", F.greatest(total - F.lit(n), F.lit(0)).cast("long")))
