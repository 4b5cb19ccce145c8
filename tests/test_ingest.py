"""Folder ingest: statuses, per-file tables with verbatim column names, SQL over them."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetwise.plans import uploads


def test_ingest_tables_open_with_verbatim_names(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    status = uploads.ingest_upload_folder(spark, sf0001, out)
    rows = {r["upload_id"]: r for r in status.collect()}
    assert {r["status"] for r in rows.values()} <= {"loaded", "replaced", "skipped", "ignored", "superseded"}
    loaded = [r for r in rows.values() if r["status"] == "loaded"]
    assert len({r["table_name"] for r in loaded}) == len(loaded)
    names = uploads.register_ingested_tables(spark, out)
    assert sorted(names) == sorted(r["table_name"] for r in loaded)
    for r in loaded:
        table = spark.table(f"`{r['table_name']}`")
        assert table.count() == r["row_count"]
        assert len(table.columns) == r["column_count"]
    summary = {r["table_name"]: r for r in uploads.catalog_summary(spark, sf0001).collect()}
    for r in loaded:
        assert spark.table(f"`{r['table_name']}`").columns == summary[r["table_name"]]["columns"]


def test_superseded_and_replaced_rules(spark, sf0001):
    status = uploads.ingest_status(spark, sf0001)
    uploads_df = spark.read.parquet(f"{sf0001}/uploads.parquet")
    latest = uploads_df.groupBy("path").agg(F.max(F.struct("modified_at", "upload_id")).alias("m"))
    current = {r["m"]["upload_id"] for r in latest.collect()}
    for r in status.collect():
        assert (r["status"] == "superseded") == (r["upload_id"] not in current)
    winners = status.where(F.col("status").isin("loaded", "replaced")).groupBy("table_name").agg(
        F.count_if(F.col("status") == "loaded").alias("n"))
    assert all(r["n"] == 1 for r in winners.collect())
