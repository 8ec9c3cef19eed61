"""Session settings and shared working folders.

Jobs that need somewhere to put state (streaming checkpoints, versioned
summary tables, lineage cuts) use the folder the cluster names in
``spark.checkpoint.dir``.  A local session that has none gets one under its
SQL warehouse folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "linetally",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Build or fetch a session with the settings the library relies on.

    Times are read and written in UTC, adaptive execution is on so that
    shuffle partitions coalesce and skewed joins split at run time, and the
    web UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Checkpoints this application writes (Bloom filters, numbered rows) are
        # removed by Spark once nothing refers to them; streams keep their own.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (per user, per token) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Each micro-batch checkpoints only the state rows it changed.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` if set.

    When a local session names none, a folder under the warehouse is set as
    the checkpoint folder and returned.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share: jobs keep their state there")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/linetally/{job}/{uuid.uuid4().hex}"


def fresh_name(prefix: str) -> str:
    """A unique SQL identifier, for databases and tables made per run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
