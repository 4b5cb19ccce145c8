"""Profiles of a loaded table for quality panels and model prompts.

All per-column figures come from a single aggregation pass over the table.
Per-column samples use ``row_number() <= k`` over a window partitioned by
column; Spark plans that as a window group limit, so each task forwards at
most ``k`` rows per column to the shuffle however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def type_name(dt: T.DataType) -> str:
    """SQL type name in lower case: bigint, string, double, timestamp, ..."""
    return dt.simpleString().lower()


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type and the table's row count.

    The column list is the table's schema; the row count is a scalar subquery
    over the table itself.
    """
    spark = df.sparkSession
    fields = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(fields, "position int, column string, data_type string")
    return columns.withColumn("row_count", df.select(F.count(F.lit(1))).scalar())


def _is_missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_values(df: DataFrame, total_label: str = "*") -> DataFrame:
    """Null cells per column (NaN counts as missing) plus a total row, in one pass."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(_is_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    per_column = [F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("null_count"))
                  for i, f in enumerate(fields)]
    total = F.struct(F.lit(total_label).alias("column"),
                     sum((F.col(f"m{i}") for i in range(len(fields))), F.lit(0)).cast("long").alias("null_count"))
    return wide.select(F.explode(F.array(*per_column, total)).alias("r")).select("r.column", "r.null_count")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, rows repeating an earlier row in every column, and distinct rows.

    Grouping by every column treats nulls as equal; map-side aggregation
    collapses copies before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(F.coalesce("rows", F.lit(0)).alias("rows"),
             F.coalesce("duplicate_rows", F.lit(0)).alias("duplicate_rows"),
             F.col("distinct_rows"))


def as_text(c: Column) -> Column:
    """A cell rendered as text; integers print without a decimal point."""
    return c.cast("string")


def unpivot_cells(df: DataFrame, columns: list[str], order: list[Column]) -> DataFrame:
    """Long form ``(position, column, value, o0, o1, ...)``: one row per cell, value as text."""
    order_cols = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    cells = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                 as_text(F.col(f"`{c}`")).alias("value"))
        for i, c in enumerate(columns)
    ])).alias("cell")
    return df.select(*order_cols, cells).select("cell.*", *[f"_o{i}" for i in range(len(order))])


def column_samples(df: DataFrame, columns: list[str], order: list[Column], k: int = 3) -> DataFrame:
    """The first ``k`` non-null values of each column in storage order, repeats kept.

    Returns ``position, column, n, value``.
    """
    long = unpivot_cells(df, columns, order).where(F.col("value").isNotNull())
    order_keys = [c for c in long.columns if c.startswith("_o")]
    w = Window.partitionBy("position").orderBy(*order_keys)
    return (long.withColumn("n", F.row_number().over(w)).where(F.col("n") <= k)
            .select("position", "column", "n", "value"))


def quote_name(name: str) -> str:
    """Wrap a column name in double quotes when it holds a space or ``(``."""
    return f'"{name}"' if (" " in name or "(" in name) else name


def schema_context(df: DataFrame, table_name: str, order: list[Column], examples: int = 2,
                   columns: list[str] | None = None) -> DataFrame:
    """Prompt text for one table: a ``Table:`` line, then one line per column.

    Each column line reads ``- COL (TYPE): e.g. V1, V2`` with the first
    ``examples`` non-null values in storage order; a column without any value
    ends after its type.  ``columns`` names the
    data columns to describe (default: all but the storage-position columns).
    """
    spark = df.sparkSession
    wanted = columns if columns is not None else [f.name for f in df.schema.fields
                                                  if not f.name.startswith("_stored_")]
    by_name = {f.name: f for f in df.schema.fields}
    fields = [by_name[c] for c in wanted]
    names = [f.name for f in fields]
    heads = spark.createDataFrame(
        [(i + 1, f"- {quote_name(f.name)} ({type_name(f.dataType)})") for i, f in enumerate(fields)],
        "position int, head string")
    samples = (column_samples(df, names, order, examples)
               .groupBy("position")
               .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("s"))
               .select("position", F.array_join(F.transform("s", lambda x: x["value"]), ", ").alias("examples")))
    lines = heads.join(samples, "position", "left").select(
        "position", F.concat(F.col("head"), F.coalesce(F.concat(F.lit(": e.g. "), "examples"), F.lit(""))).alias("line"))
    body = lines.agg(F.sort_array(F.collect_list(F.struct("position", "line"))).alias("ls"))
    return body.select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("\n", F.lit(f"Table: {table_name}"),
                    F.array_join(F.transform("ls", lambda x: x["line"]), "\n")).alias("text"))
