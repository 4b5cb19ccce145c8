"""Results do not depend on how many partitions the data is split into."""

from __future__ import annotations

from sheetwise.plans import analytics, uploads, vectors


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_jobs_ignore_partitioning(spark, sf001):
    jobs = [analytics.revenue_by_category, analytics.detect_types, analytics.column_samples,
            analytics.head_rows, analytics.cleaning_report, analytics.duplicate_rows,
            uploads.pack_chunks, uploads.canonical_records, vectors.knn_l2]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        results = []
        for parts, split in ((1, "128MB"), (13, "64KB"), (3, "1MB")):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            results.append([_collect(job(spark, sf001)) for job in jobs])
        assert results[0] == results[1] == results[2]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
