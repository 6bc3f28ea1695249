"""Spark session settings and the shared folder for lineage cuts and outputs."""

from __future__ import annotations

import os
import tempfile
from functools import cache
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all date and timestamp arithmetic,
# adaptive execution for runtime re-planning (partition coalescing and skew
# splitting of hot customer keys).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Local runs hold the whole engine in the Spark driver's JVM.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = None, app_name: str = "custlytics",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the operators depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


@cache
def _private_root(application: str) -> str:
    """A temporary folder per local application; the setting itself is fixed once the application runs."""
    return tempfile.mkdtemp(prefix="custlytics-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (a folder every executor can reach).
    Only a local-mode session without the setting gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _private_root(spark.sparkContext.applicationId)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def shared_dir(spark: SparkSession, name: str, run_scoped: bool = True) -> str:
    """A folder under the shared checkpoint root for outputs of job ``name``.

    With ``run_scoped`` each call gets a fresh sub-folder, so reruns never
    collide with earlier outputs and nothing needs deleting.
    """
    root = checkpoint_root(spark)
    path = os.path.join(root, "custlytics", name)
    if run_scoped:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def stored_table(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once under the shared folder and read from there, for jobs that use them several times."""
    path = shared_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def latest_version(spark: SparkSession, folder: str, mark: str = "_SUCCESS") -> str | None:
    """The newest version (``v000001`` and so on) under a folder that has its mark of completion, or None."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    fs = path_of(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path_of(folder)):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path_of(folder)) if s.getPath().getName().startswith("v"))
    ready = [n for n in names if fs.exists(path_of(f"{folder}/{n}/{mark}"))]
    return f"{folder}/{ready[-1]}" if ready else None


def next_version(latest: str | None, table_path: str) -> str:
    """The folder of the version after ``latest``."""
    n = int(os.path.basename(latest)[1:]) + 1 if latest else 1
    return f"{table_path}/v{n:06d}"
