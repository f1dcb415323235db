"""Session helpers: a configured SparkSession and the shared scratch folder jobs write to."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC session time (epoch-millisecond fields are read as UTC instants),
# adaptive query execution (runtime broadcast of small sides, skew splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: the jobs read epoch fields as UTC instants and format times, hour
    buckets and dates in UTC, which ``date_format`` does in the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    if zone not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        log.warning("setting spark.sql.session.timeZone to UTC (was %s)", zone)
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...), as every executor reads and writes it.
    When the setting is unset and Spark runs in local mode, a fresh local folder is created and registered;
    on a cluster an unset setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs keep checkpoints and outputs there")
    root = tempfile.mkdtemp(prefix="eventflow-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (local mode only)", root)
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def view_name(prefix: str) -> str:
    """A temporary view name unique to one run of a job, so concurrent jobs in a session never share one."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
