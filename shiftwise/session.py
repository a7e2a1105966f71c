"""Where jobs keep their outputs and how they reach a reliable folder.

Jobs write snapshots, quarantines, CSV files and stream checkpoints under one
work root.  On a cluster that root must be shared storage, so it is taken from the
session's ``spark.checkpoint.dir``.  A session without that setting uses a folder in
its warehouse, which executors share too.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that jobs write into."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shiftwise-runs"
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or reuse folders."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths under ``folder`` that fit ``pattern``, in order of their names."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{escaped}/{pattern}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder of several tables as finished, so that readers see all of them at once."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
