"""The upload manifest: which uploaded files are current, what kind, which table.

An upload row carries the raw bytes of one file.  Only the small columns
(id, path, time) take part in the manifest logic; the ``content`` column is
joined back by id only for the files that will be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spreadsheet suffixes in listing order: CSV first, then XLSX, then XLS.
SPREADSHEET_TYPES = ["csv", "xlsx", "xls"]


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.element_at(F.split(path, "/"), -1)


def suffix(path: Column) -> Column:
    """Lower-cased suffix without the dot, or empty when there is none."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^./]*)$", 1))


def table_name(path: Column) -> Column:
    """File name without suffix, with spaces and ``-`` turned into ``_``."""
    stem = F.regexp_replace(file_name(path), r"\.[^./]*$", "")
    return F.translate(stem, " -", "__")


def with_file_facts(uploads: DataFrame) -> DataFrame:
    """Adds ``file_name``, ``file_type`` (lower-cased suffix) and ``table_name``."""
    return (uploads.withColumn("file_name", file_name(F.col("path")))
            .withColumn("file_type", suffix(F.col("path")))
            .withColumn("table_name", table_name(F.col("path"))))


def current_ids(uploads: DataFrame) -> DataFrame:
    """``upload_id`` of the current version of every path.

    The current version has the latest ``modified_at``; ties go to the larger
    id.  A max over a struct is an ordinary aggregate, combined map-side, so a
    path uploaded very many times is no hot spot.
    """
    latest = uploads.groupBy("path").agg(F.max(F.struct("modified_at", "upload_id")).alias("m"))
    return latest.select(F.col("m.upload_id").alias("upload_id"))


def current_uploads(uploads: DataFrame) -> DataFrame:
    """The current version of every path, all columns kept."""
    return uploads.join(current_ids(uploads.select("path", "modified_at", "upload_id")), "upload_id", "left_semi")


def current_of_type(uploads: DataFrame, *types: str) -> DataFrame:
    """Current uploads whose suffix is one of ``types``, with file facts."""
    return with_file_facts(current_uploads(uploads)).where(F.col("file_type").isin(list(types)))


def discover_files(uploads: DataFrame) -> DataFrame:
    """Current spreadsheet files, numbered CSV first, then XLSX, then XLS, each by path.

    Positions come from a range-partitioned running count, so no single task
    numbers the whole manifest.
    """
    from sheetwise.operators.ordering import running_offsets

    manifest = current_of_type(uploads.select("upload_id", "path", "size_bytes", "modified_at"),
                               *SPREADSHEET_TYPES)
    type_rank = F.array_position(F.array(*[F.lit(t) for t in SPREADSHEET_TYPES]), F.col("file_type"))
    ranked = manifest.select("upload_id", "path", "file_type", "size_bytes", type_rank.alias("_type_rank"),
                             F.lit(1).alias("_one"))
    numbered = running_offsets(ranked, [F.col("_type_rank"), F.col("path"), F.col("upload_id")], "_one")
    return numbered.select("upload_id", "path", "file_type", "size_bytes",
                           (F.col("offset") + 1).cast("int").alias("position"))
