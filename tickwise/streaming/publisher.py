"""Producer side as a stream: websocket frames in, log envelopes and a control-frame log out."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest as ing
from tickwise.plans.ingest import write_log_batch


class PublishSink:
    """``foreachBatch`` writer: quote frames become envelopes written to a replay log
    as batch ``batch_id``; other frames are appended to a control log.

    A replayed micro-batch rewrites its own log batch, so the log holds each
    frame once however often a batch is retried.
    """

    def __init__(self, log_path: str, control_path: str, topic: str = "quote-frames"):
        self.log_path = log_path
        self.control_path = control_path
        self.topic = topic

    def __call__(self, frames: DataFrame, batch_id: int) -> None:
        frames = frames.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_log_batch(ing.publish_feed(frames), self.log_path, batch_id, self.topic)
            (
                ing.control_frames(frames)
                .withColumn("batch", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(self.control_path)
            )
        finally:
            frames.unpersist()


def start_publishing(
    spark: SparkSession, frames: DataFrame, log_path: str, control_path: str, checkpoint: str, available_now: bool = True
):
    """Run the publisher over a streaming DataFrame of ``received_at, message`` rows."""
    w = frames.writeStream.foreachBatch(PublishSink(log_path, control_path)).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
