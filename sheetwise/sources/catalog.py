"""Exposing DataFrames to SQL and managing stored tables and namespaces.

Tables are Parquet folders registered in the session catalog, so they can be
reopened in a later session by registering the same folder again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register_view(df: DataFrame, name: str = "data") -> str:
    """Expose ``df`` to SQL under ``name``, replacing any earlier view of that name."""
    df.createOrReplaceTempView(name)
    return name


def save_table(df: DataFrame, name: str, path: str, namespace: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and register it as a table; returns the stored rows."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    return reopen_table(spark, name, path, namespace)


def reopen_table(spark: SparkSession, name: str, path: str, namespace: str | None = None) -> DataFrame:
    """Register a stored Parquet folder as a table (again); returns its rows."""
    qualified = f"{_checked(namespace)}.{_checked(name)}" if namespace else _checked(name)
    if namespace:
        create_namespace(spark, namespace)
    drop_table(spark, qualified)
    spark.catalog.createTable(qualified, path=path, source="parquet")
    return spark.table(qualified)


def drop_table(spark: SparkSession, qualified_name: str) -> None:
    """Drop a registered table if present; its Parquet folder is left in place."""
    parts = [_checked(p) for p in qualified_name.split(".")]
    spark.sql(f"DROP TABLE IF EXISTS {'.'.join(parts)}")


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a namespace (database) if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_checked(namespace)}")


def list_namespaces(spark: SparkSession) -> DataFrame:
    """Namespaces of the session catalog, one row each."""
    return spark.sql("SHOW DATABASES")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of one namespace: ``namespace, tableName, isTemporary``."""
    return spark.sql(f"SHOW TABLES IN {_checked(namespace)}")
