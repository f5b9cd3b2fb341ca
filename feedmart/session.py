"""Session construction and the writable locations a job needs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "feedmart.store.dir"


def build_session(master: str | None = None, app_name: str = "feedmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces partitions at run time; its
    skew handling splits oversized join partitions.  Feed and store times are UTC
    wall-clock values, so the session zone is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a folder of this
    process is created and set; on a cluster the setting is required, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-ckpt-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``feedmart.store.dir`` if set,
    else a folder inside the checkpoint directory."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/feedmart-store"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    return f"{store_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
