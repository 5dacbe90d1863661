"""Session settings and shared scratch locations.

All time arithmetic in the library treats timestamps as UTC wall time, so jobs
run with the session time zone pinned to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "playloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; display times are UTC wall times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Scratch tables, stream checkpoints and lineage cuts all live under it, so on a
    cluster they land on shared storage, never on one machine's disk. Only a
    local-mode session, whose single machine is the whole cluster, gets a fresh
    temporary folder when the setting is absent.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="playloom-checkpoints-")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/playloom/{name}-{uuid.uuid4().hex}"
