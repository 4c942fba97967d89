"""Spark session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local session may fall back to a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: wall-clock time in UTC (so NTZ values
# never shift), adaptive execution for runtime broadcast, skew splitting and
# partition coalescing, and ANSI arithmetic.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "mercado",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the library expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the reports depend on (time zone above all)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint directory.

    The checkpoint directory is read from the session. When it is unset, a
    local session gets a fresh scratch folder (as in tests); a cluster session
    must configure shared storage and gets an error instead.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mercado-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the work directory for one run of a job."""
    return work_dir(spark, "mercado", f"{name}-{uuid.uuid4().hex[:12]}")
