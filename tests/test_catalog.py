"""Views, stored tables, namespaces, and publishing collections as tables."""

from __future__ import annotations

from sheetwise.plans import vectors
from sheetwise.sources import catalog


def test_save_reopen_drop(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "id long, `odd name (x)` string")
    catalog.register_view(df)
    assert spark.sql("SELECT count(*) FROM data").first()[0] == 2
    path = str(tmp_path / "t")
    stored = catalog.save_table(df, "kept", path, "scratch_ns")
    assert stored.columns == ["id", "odd name (x)"] and stored.count() == 2
    assert "scratch_ns" in [r[0] for r in catalog.list_namespaces(spark).collect()]
    catalog.drop_table(spark, "scratch_ns.kept")
    assert not spark.catalog.tableExists("scratch_ns.kept")
    assert catalog.reopen_table(spark, "kept", path, "scratch_ns").count() == 2


def test_publish_collections(spark, sf0001):
    out = {r["collection"]: r for r in vectors.publish_collections(spark, sf0001).collect()}
    passages = spark.read.parquet(f"{sf0001}/passages.parquet")
    assert set(out) == {r[0] for r in passages.select("collection").distinct().collect()}
    for name, row in out.items():
        assert spark.table(f"collections.{row['table_name']}").count() == row["rows"]
        assert row["dim"] == 384
