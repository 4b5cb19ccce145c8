"""Session helpers: a recommended builder and the shared work folder.

Jobs that must persist intermediate results (attempt tables, collections,
progress of streams) write below the folder named by ``spark.checkpoint.dir``.
On a cluster that folder is shared storage that survives executor loss.  When
it is unset, the warehouse folder of the session is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "sheetwise"


def build_session(master: str = "local[*]", app_name: str = "sheetwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    Arrow batches are kept small because one uploaded file is one input row of
    the decoders.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate results."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/") + "/" + WORK_SUBDIR
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/") + "/" + WORK_SUBDIR
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_" + WORK_SUBDIR


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share a folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job``, used where a rerun must find earlier output."""
    return f"{work_dir(spark)}/{job}"


_shipped: set[str] = set()


def _workers_can_import(spark: SparkSession) -> bool:
    """Whether the Python workers already find this package (installed on the cluster)."""
    def probe(batches):
        import importlib.util

        import pandas as pd

        found = importlib.util.find_spec("sheetwise") is not None
        for _ in batches:
            pass
        yield pd.DataFrame({"found": [found]})

    rows = spark.range(1, numPartitions=1).mapInPandas(probe, "found boolean").collect()
    return bool(rows) and all(r["found"] for r in rows)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python on executors (decoders, chunk packing, model
    calls) call this first.  Once per application it asks a worker whether
    the package is installed; only if not, the package is zipped on the
    driver and handed to ``addPyFile``, which distributes it with the job.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    if _workers_can_import(spark):
        _shipped.add(sc.applicationId)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="sheetwise-pyfiles-"), "sheetwise.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
