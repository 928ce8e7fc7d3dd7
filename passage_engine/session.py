"""Session helpers: a configured SparkSession and a shared work location.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
visible to every executor.  Only a local-mode session without that setting
falls back to a fresh temporary folder, which is then also registered as the
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "passage_engine",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs assume (UTC, AQE, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a shared folder for their work tables"
        )
    root = tempfile.mkdtemp(prefix="passage-engine-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def file_system(path: str):
    """The pyarrow file system of a path or URI, and the path in it, for tasks that read files themselves."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def spread_rows(df):
    """Deal rows out evenly before heavy work on each, whatever plan they come from.

    Unlike :func:`spread` this never looks at the partitions of a derived
    table, which would run everything above it once more.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(df):
    """Repartition a table that arrives in fewer partitions than the cluster can run at once.

    A large input read from many files already has enough partitions and is
    returned unchanged; a small table stored as one row group would otherwise
    put all the heavy per-row work (chunking, embedding, scoring) in one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
