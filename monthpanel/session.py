"""Spark session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC wall clock, AQE for
# runtime coalescing and skew splitting of shuffles.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "monthpanel",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for materialised stages, written tables and stream state.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, registered back into the
    session so that every later job of the same session shares it.
    """
    sc = spark.sparkContext
    # Not sc.getCheckpointDir(): that adds a folder of its own for every application.
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthpanel-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new, unused output path for one run of ``job`` inside the work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def saved_state(spark: SparkSession, kind: str, job: str, tables_dir: str) -> str:
    """The folder that ``job`` keeps for one input, the same in every session with the same work folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(fs.makeQualified(hpath).toString().encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{kind}/{job}/{tag}"
