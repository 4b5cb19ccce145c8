"""Jobs over the upload folder: listing, reading, ingesting, profiling, documents.

The ``uploads`` table holds one row per uploaded file with its raw bytes.
Each job first reduces the manifest to the current version of each path
(small columns only), then decodes just the files it needs.  Decoding runs
on executors, one file at a time per task, and emits record rows whose cells
arrays keep the header's width; everything after that is built-in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parsing import NA_TOKENS, strip_ws, to_boolean
from sheetwise.operators import clean as cleaner
from sheetwise.operators import documents as docs
from sheetwise.session import new_run_dir
from sheetwise.sources import csv_files
from sheetwise.sources.tables import read_table
from sheetwise.operators.ingest import resolve_status, upload_facts
from sheetwise.operators.ordering import running_offsets
from sheetwise.sources.uploads import (
    current_ids, current_of_type, discover_files as list_files, with_file_facts,
)
from sheetwise.sources.workbooks import workbook_rows


def _uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "uploads")


def _current_csv(spark: SparkSession, base: str) -> DataFrame:
    return current_of_type(_uploads(spark, base), "csv").where(F.col("size_bytes") > 0)


def _current_xlsx(spark: SparkSession, base: str) -> DataFrame:
    return current_of_type(_uploads(spark, base), "xlsx")


def discover_files(spark: SparkSession, base: str) -> DataFrame:
    """Spreadsheet files currently in the upload folder: CSV, then XLSX, then XLS."""
    return list_files(_uploads(spark, base))


def _csv_cells(spark: SparkSession, base: str, mode: str) -> DataFrame:
    records = csv_files.csv_records(_current_csv(spark, base), mode)
    return csv_files.record_cells(records).select(
        "upload_id", "row_index", "position", "column", "value")


def read_csv(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every current CSV upload read strictly; files breaking the rules give none."""
    return _csv_cells(spark, base, csv_files.STRICT)


def read_csv_ragged(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every current valid-UTF-8 CSV upload; long rows cut, short rows padded."""
    return _csv_cells(spark, base, csv_files.RAGGED)


def read_csv_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Which decoding each non-empty current CSV upload needed, with its shape."""
    files = _current_csv(spark, base)
    facts = csv_files.csv_file_facts(files, csv_files.LOSSY)
    return facts.join(files.select("upload_id", "path"), "upload_id").select(
        "upload_id", "path", "encoding", F.col("rows").cast("long"),
        F.size("header").cast("int").alias("columns"), F.col("replaced").cast("long"))


def _sheet_cells(spark: SparkSession, base: str, first_only: bool) -> DataFrame:
    rows = workbook_rows(_current_xlsx(spark, base), first_only).where(F.col("row_index") >= 0)
    cells = rows.select("upload_id", "sheet_index", "sheet_name", "row_index",
                        F.posexplode(F.arrays_zip(F.col("header").alias("column"), F.col("cells").alias("value"))))
    return cells.where(F.col("col.value").isNotNull()).select(
        "upload_id", "sheet_index", "sheet_name", "row_index", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.column").alias("column"), F.col("col.value").alias("value"))


def read_workbook(spark: SparkSession, base: str) -> DataFrame:
    """Present cells of the first sheet of every readable current XLSX upload."""
    return _sheet_cells(spark, base, True).drop("sheet_index")


def read_workbook_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Present cells of every sheet of every readable current XLSX upload."""
    return _sheet_cells(spark, base, False)


# ---------------------------------------------------------------- ingest


def ingest_status(spark: SparkSession, base: str) -> DataFrame:
    """Per upload: ``upload_id, path, table_name, status, row_count, column_count, header``."""
    uploads = _uploads(spark, base)
    current = current_ids(uploads.select("path", "modified_at", "upload_id"))
    candidates = uploads.join(current, "upload_id", "left_semi")
    facts = upload_facts(candidates)
    others = with_file_facts(uploads.drop("content").join(current, "upload_id", "left_anti")).select(
        "upload_id", "path", "modified_at", "table_name", "file_type", F.lit("superseded").alias("base_status"),
        F.lit(None).cast("long").alias("rows"), F.lit(None).cast("int").alias("columns"),
        F.lit(None).cast("array<string>").alias("header"))
    return resolve_status(facts.unionByName(others), current)


def ingest_upload_folder(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load every current upload into one table per file and report each file's status.

    Tables are written as one Parquet dataset partitioned by ``table_name``:
    a header row with ``row_index`` -1, so that files without data rows have a
    table too, and the data rows with the header kept verbatim.  ``open_table``
    exposes one as a DataFrame with named columns.  The status table is written
    beside it.
    """
    status = ingest_status(spark, base)
    out = out or new_run_dir(spark, "ingest_upload_folder")
    status.write.mode("overwrite").parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    owners = written.where(F.col("status") == "loaded")
    loaded = owners.select("upload_id", "table_name")
    uploads = _uploads(spark, base)
    csv_rec = csv_files.csv_records(
        current_of_type(uploads, "csv").join(loaded.select("upload_id"), "upload_id", "left_semi"),
        csv_files.LOSSY).select("upload_id", "row_index", "header", "cells")
    xlsx_rec = workbook_rows(
        current_of_type(uploads, "xlsx").join(loaded.select("upload_id"), "upload_id", "left_semi"),
        first_only=True).where(F.col("row_index") >= 0).select("upload_id", "row_index", "header", "cells")
    headers = owners.select("upload_id", F.lit(-1).cast("long").alias("row_index"), "header",
                            F.lit(None).cast("array<string>").alias("cells"))
    (headers.unionByName(csv_rec).unionByName(xlsx_rec).join(loaded, "upload_id")
     .write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/tables"))
    return written.drop("header")


def quoted(name: str) -> str:
    """A table name in SQL text, whatever characters its file name had."""
    return "`" + name.replace("`", "``") + "`"


def open_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One ingested table with its header names as columns, values as text.

    The partition filter on ``table_name`` prunes the scan to that table's folder.
    """
    records = spark.read.parquet(tables_dir).where(F.col("table_name") == name)
    header = records.select("header").first()
    if header is None:
        raise ValueError(f"no ingested table named {name}")
    return records.where("row_index >= 0").select(*[F.col("cells")[i].alias(h) for i, h in enumerate(header["header"])])


def register_ingested_tables(spark: SparkSession, run_dir: str) -> list[str]:
    """Expose every loaded table of an ingest run to SQL under its table name.

    The loop runs over the status table's loaded names (one per file), and
    each view is a pruned scan of that table's folder.
    """
    status = spark.read.parquet(f"{run_dir}/status").where(F.col("status") == "loaded")
    names = [r["table_name"] for r in status.select("table_name").distinct().collect()]
    for name in names:
        open_table(spark, f"{run_dir}/tables", name).createOrReplaceTempView(quoted(name))
    return names


def catalog_summary(spark: SparkSession, base: str) -> DataFrame:
    """Tables made by folder ingest with their columns and row counts."""
    status = ingest_status(spark, base).where(F.col("status") == "loaded")
    return status.select("table_name", "upload_id", F.col("header").alias("columns"),
                         F.col("row_count").alias("row_count"))


def source_summary(spark: SparkSession, base: str) -> DataFrame:
    """Columns, column count and row count of every CSV file and workbook sheet."""
    csv_all = _current_csv(spark, base)
    csv_facts = csv_files.csv_file_facts(csv_all, csv_files.RAGGED).where(F.col("status") == "ok")
    csv_part = csv_facts.join(csv_all.select("upload_id", "path"), "upload_id").select(
        "upload_id", "path", F.lit(None).cast("string").alias("sheet_name"), F.col("header").alias("columns"),
        F.size("header").cast("int").alias("column_count"), F.col("rows").cast("long").alias("row_count"))
    xlsx = _current_xlsx(spark, base)
    sheets = workbook_rows(xlsx).where(F.col("row_index") == -1)
    xlsx_part = sheets.join(xlsx.select("upload_id", "path"), "upload_id").select(
        "upload_id", "path", "sheet_name", F.col("header").alias("columns"),
        F.size("header").cast("int").alias("column_count"), F.col("sheet_rows").cast("long").alias("row_count"))
    return csv_part.unionByName(xlsx_part)


def upload_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per loaded CSV upload: rows, columns, missing cells and duplicate rows."""
    status = ingest_status(spark, base).where(
        F.col("status").isin("loaded", "replaced") & F.lower(F.col("path")).endswith(".csv"))
    files = current_of_type(_uploads(spark, base), "csv").join(status.select("upload_id"), "upload_id",
                                                                 "left_semi")
    records = csv_files.csv_records(files, csv_files.LOSSY)
    normalised = records.select("upload_id", F.transform(
        "cells", lambda v: F.when(v.isin(NA_TOKENS) | (v == ""), F.lit(None)).otherwise(v)).alias("cells"))
    # Identical rows share their missing cells, so one grouping gives both figures.
    groups = normalised.groupBy("upload_id", "cells").agg(F.count(F.lit(1)).alias("n"))
    per_file = groups.groupBy("upload_id").agg(
        F.sum(F.col("n") - 1).cast("long").alias("duplicate_rows"),
        F.sum(F.col("n") * F.size(F.filter("cells", lambda v: v.isNull()))).cast("long").alias("missing_cells"))
    return (status.join(per_file, "upload_id", "left")
            .select("upload_id", "path", F.col("row_count").alias("rows"), F.col("column_count").alias("columns"),
                    F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows")))


# ---------------------------------------------------------------- documents and records


def _records_with_paths(uploads: DataFrame) -> DataFrame:
    files = current_of_type(uploads, "csv").where(F.col("size_bytes") > 0)
    records = csv_files.csv_records(files, csv_files.LOSSY)
    return records.join(files.select("upload_id", "path", "file_name"), "upload_id")


def _row_documents(uploads: DataFrame) -> DataFrame:
    recs = _records_with_paths(uploads).where(docs.has_value(F.col("cells")))
    return recs.select("upload_id", F.col("path").alias("source"), F.col("file_name").alias("filename"),
                       F.lit("csv").alias("file_type"), "row_index",
                       strip_ws(docs.row_document_text(F.col("header"), F.col("cells"))).alias("text"))


def row_documents(spark: SparkSession, base: str) -> DataFrame:
    """One text document per non-empty CSV row: ``column: value`` lines with its origin."""
    return _row_documents(_uploads(spark, base))


def _sheet_documents(uploads: DataFrame) -> DataFrame:
    xlsx = current_of_type(uploads, "xlsx")
    rows = workbook_rows(xlsx).where((F.col("row_index") >= 0) & docs.has_value(F.col("cells")))
    return rows.join(xlsx.select("upload_id", "path", "file_name"), "upload_id").select(
        "upload_id", "path", "file_name", "sheet_index", "sheet_name", "row_index",
        docs.row_document_text(F.col("header"), F.col("cells"),
                               F.concat(F.lit("Sheet: "), F.col("sheet_name"))).alias("text"))


def sheet_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per non-empty row of every workbook sheet, opening with ``Sheet: name``."""
    return _sheet_documents(_uploads(spark, base)).select(
        "upload_id", "sheet_name", F.lit("excel").alias("file_type"), "row_index", "text")


def corpus(spark: SparkSession, base: str) -> DataFrame:
    """CSV row documents and sheet documents of the upload folder together, duplicates kept."""
    return documents_of(_uploads(spark, base))


def documents_of(uploads: DataFrame) -> DataFrame:
    """CSV row documents and sheet documents of the current versions among ``uploads``."""
    csv_docs = _row_documents(uploads).select(
        "source", "filename", "file_type", F.lit(None).cast("string").alias("sheet_name"), "row_index", "text")
    sheet_docs = _sheet_documents(uploads).select(
        F.col("path").alias("source"), F.col("file_name").alias("filename"), F.lit("excel").alias("file_type"),
        "sheet_name", "row_index", "text")
    return csv_docs.unionByName(sheet_docs)


def union_corpus(spark: SparkSession, base: str) -> DataFrame:
    """How many documents the corpus holds per file type."""
    return corpus(spark, base).groupBy("file_type").agg(F.count(F.lit(1)).alias("documents"))


def _numbered_records(spark: SparkSession, base: str) -> DataFrame:
    """CSV records with 1-based row numbers and a dense position over all files in path order.

    The decoded records are written once to the run folder and read back:
    numbering needs every file's record count before any position is known,
    and chunk packing reads the records three times, so materialising them
    decodes each file once and cuts the lineage.
    """
    recs = _records_with_paths(_uploads(spark, base)).select("upload_id", "file_name", "row_index", "header", "cells")
    stored = new_run_dir(spark, "csv_records")
    recs.write.mode("overwrite").parquet(stored)
    recs = spark.read.parquet(stored)
    counts = recs.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    files = _current_csv(spark, base).select("upload_id", "path").join(counts, "upload_id")
    offsets = running_offsets(files, [F.col("path"), F.col("upload_id")], "n").select("upload_id", "offset")
    return recs.join(offsets, "upload_id").select(
        "upload_id", F.col("file_name").alias("source_file"),
        (F.col("row_index") + 1).alias("row_number"),
        (F.col("offset") + F.col("row_index") + 1).alias("position"), "header", "cells")


def canonical_records(spark: SparkSession, base: str) -> DataFrame:
    """Every CSV row wrapped with its file name, 1-based row number and JSON data."""
    return _numbered_records(spark, base).select(
        "upload_id", "source_file", "row_number", "position",
        docs.record_json(F.col("header"), F.col("cells")).alias("data"))


def _record_texts(spark: SparkSession, base: str) -> DataFrame:
    recs = _numbered_records(spark, base)
    text = docs.record_text(F.col("source_file"), F.col("row_number"), F.col("header"), F.col("cells"))
    return recs.select("upload_id", "source_file", "row_number", "position", text.alias("text")).withColumn(
        "length", F.length("text").cast("int"))


def record_text(spark: SparkSession, base: str) -> DataFrame:
    """Each canonical record rendered as a header line and key=value pairs, with its length."""
    return _record_texts(spark, base).select("upload_id", "row_number", "position", "text", "length")


def pack_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Record texts packed greedily into chunks of about 1,200 and at most 1,500 characters."""
    return docs.pack_chunks(_record_texts(spark, base))


def export_records_json(spark: SparkSession, base: str) -> DataFrame:
    """Write every CSV row as a JSON Lines record; return the written objects."""
    recs = _numbered_records(spark, base)
    obj = F.to_json(F.struct(F.col("source_file"), F.col("row_number"),
                             F.map_from_arrays(F.col("header"), F.col("cells")).alias("data")))
    out = recs.select("source_file", "upload_id", "row_number", obj.alias("json"))
    path = new_run_dir(spark, "export_records_json")
    out.select("json").write.mode("overwrite").option("compression", "none").text(path)
    return out


CSV_OPTIONS = {"escape": '"', "quoteAll": "false", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
               "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def export_table_csv(spark: SparkSession, base: str, single_file: bool = True) -> DataFrame:
    """Write the sales table as CSV with a header and no index; return its records read back.

    With ``single_file`` the table is written by one task into one file, as a
    spreadsheet user expects; for very large tables pass ``False`` to write
    one part per task.  The read-back is CSV-aware, so a quoted field holding
    a newline stays inside its record; each record is re-rendered with the
    writer's options and compared with the header.
    """
    lines = read_table(spark, base, "order_lines")
    path = new_run_dir(spark, "export_table_csv")
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").options(header="true", **CSV_OPTIONS).csv(path)
    names = [f"c{i}" for i in range(len(lines.columns))]
    back = (spark.read.options(header="false", multiLine="true", escape='"', inferSchema="false",
                               ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .schema(", ".join(f"{n} string" for n in names)).csv(path))
    header = ",".join(lines.columns)
    rendered = F.to_csv(F.struct(*names), {k: v for k, v in CSV_OPTIONS.items() if "Format" not in k})
    return back.select((rendered == header).alias("is_header"), rendered.alias("line"))


# ---------------------------------------------------------------- cleaning on load


def convert_boolean(spark: SparkSession, base: str) -> DataFrame:
    """The ``Paid`` cells of uploaded sales sheets converted to booleans."""
    cells = _csv_cells(spark, base, csv_files.RAGGED).where(F.col("column") == "Paid")
    return cells.select("upload_id", "row_index", F.col("value").alias("raw"),
                        to_boolean(F.col("value")).alias("value"))


def clean_uploads_on_load(spark: SparkSession, base: str) -> DataFrame:
    """Type-clean every current CSV upload and report each conversion and fill.

    Every loaded file's cleaned table is written with the chosen types, its nulls
    filled, and registered for SQL under its table name; the report is written
    beside the tables.
    """
    status = ingest_status(spark, base).where(
        F.col("status").isin("loaded", "replaced") & F.lower(F.col("path")).endswith(".csv"))
    files = current_of_type(_uploads(spark, base), "csv").join(status.select("upload_id"), "upload_id",
                                                                 "left_semi")
    out = new_run_dir(spark, "clean_uploads_on_load")
    records = csv_files.csv_records(files, csv_files.LOSSY)
    # The records feed the vote, the column checks and the conversion: decode once, store, reuse.
    records.select("upload_id", "row_index", "header", "cells").write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    cells = csv_files.record_cells(records)
    cleaner.detect_types(cells, ["upload_id"], ["row_index"]).write.parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    cleaner.cleaning_report(decided, ["upload_id"]).write.parquet(f"{out}/report")
    chosen = decided.groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "detected")))["detected"].alias("types"))
    owners = status.where(F.col("status") == "loaded").select("upload_id", "table_name", F.col("header").alias("columns"))
    untyped = F.transform("columns", lambda _: F.lit("string"))  # a file without data rows
    owners.join(chosen, "upload_id", "left").withColumn("types", F.coalesce("types", untyped)).write.parquet(f"{out}/schemas")
    schemas = spark.read.parquet(f"{out}/schemas")
    (records.join(schemas, "upload_id")
     .select("table_name", "row_index", F.zip_with("cells", "types", cleaner.typed_cell).alias("cells"))
     .write.partitionBy("table_name").parquet(f"{out}/tables"))
    register_cleaned_tables(spark, out)
    return spark.read.parquet(f"{out}/report").select(
        "upload_id", "seq", "column", "from_type", "to_type", "action")


def register_cleaned_tables(spark: SparkSession, run_dir: str) -> list[str]:
    """Expose every cleaned table of a run to SQL under its table name, with typed columns.

    The loop runs over the files' column lists; each view is a pruned scan of its table's folder.
    """
    schema = spark.read.parquet(f"{run_dir}/schemas").select("table_name", "columns", "types").collect()
    shape = f"row_index long, cells array<{cleaner.TYPED_CELL}>, table_name string"
    tables = spark.read.schema(shape).parquet(f"{run_dir}/tables")
    for name, columns, types in schema:
        tables.where(F.col("table_name") == name).select(
            *[F.col("cells")[k][cleaner.VALUE_FIELD[kind]].alias(column) for k, (column, kind) in enumerate(zip(columns, types))]
        ).createOrReplaceTempView(quoted(name))
    return [row["table_name"] for row in schema]


# ---------------------------------------------------------------- expected results as DuckDB SQL

DISCOVER_FILES_SQL = """
WITH cur AS (
  SELECT upload_id, path, size_bytes, lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS file_type
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, upload_id DESC) AS rn
        FROM uploads) WHERE rn = 1)
SELECT upload_id, path, file_type, size_bytes,
       CAST(row_number() OVER (ORDER BY CASE file_type WHEN 'csv' THEN 1 WHEN 'xlsx' THEN 2 ELSE 3 END,
                                        path, upload_id) AS INTEGER) AS position
FROM cur WHERE file_type IN ('csv', 'xlsx', 'xls')
"""
