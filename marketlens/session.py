"""Session settings and the shared folder that jobs write their outputs to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; a cluster sets these once in its defaults.
RECOMMENDED_CONF = {
    # re-plan at run time: coalesce small shuffles, split skewed join partitions
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # event times and dates are read without a zone
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # stream state that does not fit in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended SQL settings that the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)

WORK_DIR_CONF = "spark.marketlens.workDir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, outcome tables and stream checkpoints.

    It is ``spark.marketlens.workDir`` if set, else the cluster's
    ``spark.checkpoint.dir``.  Both must name storage every executor can reach.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        ensure_checkpoint_dir(spark)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or spark.marketlens.workDir"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/marketlens/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``checkpoint()`` has a folder: the configured shared one, or in local mode a scratch one.

    On a cluster the folder must be shared storage, so a session there without
    ``spark.checkpoint.dir`` or ``spark.marketlens.workDir`` is an error rather
    than a silent fall back to one machine's disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    root = spark.conf.get(WORK_DIR_CONF, None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(f"{root.rstrip('/')}/marketlens/checkpoints")
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
