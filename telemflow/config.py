"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Keeps the state of streams on disk instead of in memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "telemflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI.

    Listing a folder of many small staged files runs as a Spark job with one task per
    directory unless bounded; here it is bounded by the shuffle width.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none and runs on one machine is a private folder created
    and recorded in the session, so later calls agree on it; a cluster must name one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of {master} share")
        root = tempfile.mkdtemp(prefix="telemflow-")
        spark.sparkContext.setCheckpointDir(root)
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:  # a static setting on some deployments; the context already holds it
            pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root (never reused)."""
    return f"{shared_root(spark)}/telemflow/{job}/{uuid.uuid4().hex}"
