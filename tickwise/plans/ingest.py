"""Producer-side jobs: websocket frames to log envelopes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest as ing
from tickwise.session import work_root
from tickwise.sources.feed import read_frames, table_path

TOPIC = "quote-frames"


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_frames(spark, table_path(folder, "socket_frames"))


def next_batch(spark: SparkSession, log_path: str) -> int:
    """One more than the highest ``batch=N`` folder of a replay log (a listing, not a scan)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0
    numbers = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("batch=")
    ]
    return max(numbers, default=-1) + 1


def write_log_batch(envelopes: DataFrame, log_path: str, batch: int, topic: str = TOPIC) -> None:
    """Write one batch of envelopes to a replay log; writing the same batch again replaces it."""
    (
        ing.as_log_records(envelopes, topic, batch)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(log_path)
    )


def publish_envelopes(spark: SparkSession, envelopes: DataFrame, log_path: str, topic: str = TOPIC) -> int:
    """Append envelopes to a replay log as its next batch; returns the batch number."""
    batch = next_batch(spark, log_path)
    write_log_batch(envelopes, log_path, batch, topic)
    return batch


def publish_to_kafka(envelopes: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Send envelopes to a Kafka topic keyed by instrument id (needs the Kafka connector)."""
    records = ing.as_log_records(envelopes, topic).select("key", "value")  # the broker assigns positions
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def log_control_frames(control: DataFrame, path: str) -> None:
    control.write.mode("append").parquet(path)


def publish_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of the quote frames, appended to a replay log; other frames go to a control log.

    Returns the envelopes published by this run.
    """
    f = _frames(spark, folder)
    root = work_root(spark, folder, "publish")
    envelopes = ing.publish_feed(f).select("received_at", "timestamp", "message", "value")
    publish_envelopes(spark, envelopes, os.path.join(root, "log"))
    log_control_frames(ing.control_frames(f), os.path.join(root, "control"))
    return envelopes


def control_frame_log(spark: SparkSession, folder: str) -> DataFrame:
    return ing.control_frames(_frames(spark, folder))
