"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (coalescing small shuffles, splitting skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove RDD checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "scorelake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are zone-less wall-clock values; parse them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system all
    executors see).  Only when it is unset (local runs and tests) a fresh
    private folder is created and registered.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = tempfile.mkdtemp(prefix="scorelake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for stored intermediates."""
    return os.path.join(checkpoint_dir(spark), *parts)


def folder_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A stored path of its own for each input folder, so that results from
    several folders can be read side by side."""
    return work_path(spark, *parts, hashlib.sha256(root.encode()).hexdigest()[:16])


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs,
    applyInPandas, mapInPandas) when the work folder is on a local file
    system, as in single-machine runs: the package is zipped once per
    application into the work folder and added with ``addPyFile``.  On a
    cluster the package is expected to be installed on the executors (or
    passed with ``--py-files``)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    folder = checkpoint_dir(spark)
    if "://" in folder and not folder.startswith("file:"):
        _SHIPPED.add(key)
        return
    import zipfile
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(local, "pylib", key)
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "scorelake.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
