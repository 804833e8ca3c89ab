"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (the jobs never depend on it for
# exchange-local dates, but stored timestamps render as UTC), and adaptive
# execution so shuffle partitions coalesce and skewed partitions split at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Window and de-duplication state lives in RocksDB off the JVM heap, and each
    # checkpoint uploads only the changelog rather than full snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder jobs write their tables and checkpoints to, shared by all executors.

    The cluster's checkpoint folder (``spark.checkpoint.dir``, or the context's
    checkpoint directory) when set; otherwise a folder inside the session's
    warehouse (``spark.sql.warehouse.dir``), which a cluster also keeps on shared
    storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        return warehouse.rstrip("/") + "/_tickwise"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


# Version of the stored-table and checkpoint layout; a new layout starts from fresh folders
# instead of resuming checkpoints or merging tables written in an older one.
LAYOUT_VERSION = "v4"


def work_root(spark: SparkSession, folder: str, job: str) -> str:
    """Output folder for ``job`` run over input ``folder``, under the shared folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(qualified.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tickwise", LAYOUT_VERSION, tag, job)
