"""Spark session settings and shared working folders.

Every job that materialises intermediate data (fact tables written by a test
run, streaming checkpoints, iteration checkpoints) does so under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  A machine-local
temporary folder would vanish with an executor.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# What a failed read or write raises; which of the two depends on the cause.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Settings every job of this library expects.  Adaptive execution sizes
# shuffles at run time and splits skewed partitions; dynamic partition
# overwrite lets a reload replace exactly the partitions it writes.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tripyard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on in an existing session."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
