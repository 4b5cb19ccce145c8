"""Readers for the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that record where a row is stored.
FILE_COL = "_stored_file"
ROW_COL = "_stored_row"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(base, name))


def read_in_stored_order(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table with its storage position: file path and row index in the file.

    Spark packs file splits into tasks by size, so partition order is not file
    order.  ``_metadata.row_index`` is the exact position of a row in its
    Parquet file and costs nothing to read.
    """
    df = read_table(spark, base, name)
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def stored_order() -> list:
    """Sort key for ``read_in_stored_order`` frames."""
    return [F.col(FILE_COL), F.col(ROW_COL)]


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (FILE_COL, ROW_COL)]


def keep_one_copy(df: DataFrame, key: str) -> DataFrame:
    """Rows repeated under one key are identical copies: keep one per key.

    Because copies are identical, a ``distinct`` over the projected columns
    keeps exactly one row per key and plans as a hash aggregate that merges
    copies map-side.  Project the columns a job needs before calling this, so
    the shuffle carries only those columns.  ``key`` names the copy key the
    table promises; it must be among the columns.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be kept to de-duplicate on it")
    return df.distinct()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``; a folder without data files counts as none.

    Any other failure is raised: storage that can't be read is not an empty table.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
