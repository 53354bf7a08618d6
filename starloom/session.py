"""Session settings the warehouse relies on, and the shared work folder.

All warehouse time arithmetic is done on epoch numbers, so results do not
depend on the session time zone; UTC is still pinned so that timestamps print
the way the feeds define them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. AQE re-plans joins from runtime sizes (a small
# shuffle side becomes a broadcast only once its real size is known) and
# splits skewed shuffle partitions, which matters because one product carries
# about a tenth of all reviews.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shuffle partition five times the median and above 256 MB is split
    # across tasks (the other side's matching partition is replicated), so
    # joining every review of the hottest product does not land in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # Staging and snapshots are partitioned by load date (one folder per day);
    # listing a few thousand day folders from the driver is cheaper than a
    # listing job with one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Streams remember a row for every reviewer and every loaded review. RocksDB
    # keeps them on local disk with bounded memory, not on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(WAREHOUSE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in WAREHOUSE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and written intermediate tables go there, never to a
    machine-local temporary folder. The setting must come from the cluster
    (or from a test that sets it when it is absent).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/starloom-{name}-{uuid.uuid4().hex[:12]}"
