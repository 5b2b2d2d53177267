"""Spark session setup and the shared folders a job writes to.

Jobs keep intermediate tables and stored outputs on the shared storage named by
``spark.checkpoint.dir`` so that a lost executor never takes data with it. A cluster
names that folder; only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Session settings the jobs are tuned for. Adaptive execution re-plans joins at run
#: time (broadcast when a side is measured small, split skewed partitions), and the
#: broadcast threshold caps what Spark may ship to every executor.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_CONF = "starforge.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "starforge",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "intermediate tables")
        configured = tempfile.mkdtemp(prefix="starforge-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage under which jobs keep their own files."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder for an intermediate table that must be evaluated exactly once."""
    return f"{shared_dir(spark)}/starforge-scratch/{label}-{uuid.uuid4().hex}"


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for stored tables of a run.

    ``starforge.warehouse.dir`` names it when set; otherwise each run gets its own
    folder beside the checkpoints, so that runs never see each other's tables.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/starforge-warehouse/run-{uuid.uuid4().hex}"


def side_by_side(steps: list[Callable]) -> list:
    """Run steps that don't need each other at the same time, so that Spark has the tasks of
    all of them to spread; returns their results in order, or fails as the first failing one."""
    carried = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        return [result.result() for result in [pool.submit(carried(step)) for step in steps]]
