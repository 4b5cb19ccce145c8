"""Jobs over the full upload history, in which people send the same file again and again.

``upload_history`` holds every version of every path with its raw bytes.  The
version with the latest time is the current one (ties: the larger id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions.parsing import money_sum, na_to_null, parse_money, to_boolean
from sheetwise.operators.ingest import upload_facts
from sheetwise.operators.timeline import OPEN_END, micros, totals_at
from sheetwise.session import new_run_dir
from sheetwise.sources import csv_files
from sheetwise.sources.catalog import register_view
from sheetwise.sources.tables import read_table
from sheetwise.sources.uploads import current_of_type, with_file_facts

#: Columns that make an upload a sales sheet.
SALES_COLUMNS = ["Order ID", "Product", "Category", "Unit Price", "Quantity", "Revenue", "Cost", "Date", "Paid"]


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "upload_history")


def sales_rows(records: DataFrame) -> DataFrame:
    """Typed rows of the sales sheets among decoded CSV ``records``, wherever a sheet has its columns.

    Cells that are empty or say that a value is missing are null, and so is text
    that doesn't parse.  Records of files without all the columns are left out.
    """
    def cell(name: str) -> Column:
        return na_to_null(F.get("cells", F.array_position("header", name) - 1))

    whole = F.when(cell("Quantity").rlike("^-?[0-9]+$"), cell("Quantity").try_cast("long"))
    day = F.when(cell("Date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), cell("Date").try_cast("date"))
    has_all = F.size(F.array_intersect("header", F.array(*map(F.lit, SALES_COLUMNS)))) == len(SALES_COLUMNS)
    return records.where(has_all).select(
        "upload_id", "row_index", cell("Order ID").alias("order_id"), cell("Product").alias("product"),
        cell("Category").alias("category"), parse_money(cell("Unit Price")).alias("unit_price"), whole.alias("quantity"),
        parse_money(cell("Revenue")).alias("revenue"), parse_money(cell("Cost")).alias("cost"), day.alias("sold_on"),
        to_boolean(cell("Paid")).alias("paid"))


def merge_sales_sheets(spark: SparkSession, base: str, view: str = "sales_sheets") -> DataFrame:
    """The current sales sheets of all paths as one typed table, stored and registered for SQL as ``view``."""
    files = current_of_type(_history(spark, base), "csv")
    path = new_run_dir(spark, "merge_sales_sheets")
    sales_rows(csv_files.csv_records(files, csv_files.LOSSY)).write.parquet(path)
    merged = spark.read.parquet(path)
    register_view(merged, view)
    return merged


def sales_totals_when_asked(spark: SparkSession, base: str) -> DataFrame:
    """What the sales sheets said when each question about sales was asked, to check answers given then.

    A version of a file is valid from its upload to the next one of its path, which
    may be no sales sheet any more.  Every version is decoded once.
    """
    history = _history(spark, base)
    decoded = csv_files.csv_records(with_file_facts(history).where("file_type = 'csv'"), csv_files.LOSSY, headers=True)
    path = new_run_dir(spark, "sales_totals_when_asked")
    sales_rows(decoded).groupBy("upload_id").agg(
        F.count_if(F.col("row_index") >= 0).alias("lines"), money_sum("revenue").alias("revenue")).write.parquet(path)

    arrived = Window.partitionBy("path").orderBy("start", "upload_id")
    valid = history.select("path", "upload_id", micros(F.col("modified_at")).alias("start")).withColumn(
        "end", F.coalesce(F.lead("start").over(arrived), F.lit(OPEN_END)))
    sheets = spark.read.parquet(path).join(valid, "upload_id").select(
        "start", "end", F.lit(1).alias("sheets"), "lines", "revenue", F.struct("start", "upload_id").alias("newest"))
    asked = read_table(spark, base, "questions").where("table_hint = 'order_lines'").select(
        F.col("question_id").alias("id"), micros(F.col("asked_at")).alias("at"))
    totals = totals_at(asked, sheets, {"sheets": F.sum, "lines": F.sum, "revenue": money_sum, "newest": F.max})
    return totals.select(F.col("id").alias("question_id"), *(F.coalesce(n, F.lit(0)).alias(n) for n in ("sheets", "lines")),
                         "revenue", F.col("newest.upload_id").alias("newest_upload_id"))


def recover_legacy_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cells of the current CSV files that aren't valid UTF-8, read as Latin-1 so that accents survive.

    Records with more fields than the header are written to ``quarantine`` below
    ``out``; they leave gaps in ``row_index``.  Files are decoded once.
    """
    out = out or new_run_dir(spark, "recover_legacy_csv")
    too_long = (F.col("n_fields") > F.size("header")).alias("too_long")
    records = csv_files.csv_records(current_of_type(_history(spark, base), "csv"), csv_files.LEGACY)
    records.select("*", too_long).write.parquet(f"{out}/records")
    stored = spark.read.parquet(f"{out}/records")
    stored.where("too_long").select("upload_id", "row_index", "cells", "n_fields").write.parquet(f"{out}/quarantine")
    return csv_files.record_cells(stored.where("not too_long").drop("too_long", "n_fields")).select(
        "upload_id", "row_index", "position", "column", "value")


def upload_versions_report(spark: SparkSession, base: str) -> DataFrame:
    """Per path: its versions, the time between them, and whether the newest one broke a file that loaded before."""
    path = new_run_dir(spark, "upload_versions_report")
    upload_facts(_history(spark, base)).select(
        "path", (F.col("base_status") == "loaded").alias("loads"), F.struct("modified_at", "upload_id").alias("version")
    ).write.parquet(path)
    versions = spark.read.parquet(path)
    per_path = versions.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"), F.min("version").alias("first"), F.max("version").alias("newest"),
        F.max_by("loads", "version").alias("newest_loads"), F.max(F.when(F.col("loads"), F.col("version"))).alias("good"))
    before = versions.join(per_path.select("path", "newest"), "path").where("version < newest").groupBy("path").agg(
        F.max("version").alias("previous"))
    seconds = lambda start: (F.unix_micros(F.col("newest.modified_at").cast("timestamp"))
                             - F.unix_micros(F.col(f"{start}.modified_at").cast("timestamp"))) / 1e6
    several = F.col("versions") > 1
    return per_path.join(before, "path", "left").select(
        "path", "versions", F.col("newest.upload_id").alias("newest_upload_id"), "newest_loads",
        F.col("good.upload_id").alias("last_good_upload_id"),
        (~F.col("newest_loads") & F.col("good").isNotNull()).alias("broken"),
        F.when(several, seconds("previous")).alias("last_gap_seconds"),
        F.when(several, seconds("first") / (F.col("versions") - 1)).alias("mean_gap_seconds"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

UPLOAD_GAPS_SQL = """
WITH v AS (SELECT path, upload_id, epoch_us(modified_at) AS arrived,
                  row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, upload_id DESC) AS back
           FROM upload_history)
SELECT path, count(*) AS versions, max(upload_id) FILTER (WHERE back = 1) AS newest_upload_id,
       (max(arrived) FILTER (WHERE back = 1) - max(arrived) FILTER (WHERE back = 2)) / 1e6 AS last_gap_seconds,
       CASE WHEN count(*) > 1 THEN (max(arrived) - min(arrived)) / 1e6 / (count(*) - 1) END AS mean_gap_seconds
FROM v GROUP BY path
"""
