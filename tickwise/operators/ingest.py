"""Producer side: route websocket frames and wrap quote frames in log envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_quote(message) -> F.Column:
    return F.coalesce(message.startswith("S#"), F.lit(False))


def epoch_seconds_text(ts) -> F.Column:
    """Instant as epoch seconds with exactly six fraction digits, e.g. '1741064400.319093'."""
    us = F.unix_micros(ts)
    secs = F.floor(us / F.lit(1_000_000)).cast("bigint")
    frac = F.pmod(us, F.lit(1_000_000))
    return F.concat(secs.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 6, "0"))


def publish_feed(frames: DataFrame) -> DataFrame:
    """Quote frames (starting with 'S#') as JSON envelopes stamped with their receipt time."""
    quotes = frames.filter(_is_quote(F.col("message")))
    stamped = quotes.select("received_at", epoch_seconds_text(F.col("received_at")).alias("timestamp"), "message")
    return stamped.withColumn(
        "value", F.encode(F.to_json(F.struct("timestamp", "message")), "UTF-8")
    )


def control_frames(frames: DataFrame) -> DataFrame:
    """Frames that are not quotes (index lines, keep-alives, acknowledgements, notices, empty)."""
    return frames.filter(~_is_quote(F.col("message"))).select("received_at", "message")


def as_log_records(envelopes: DataFrame, topic: str, batch: int = 0) -> DataFrame:
    """Envelopes as log records for a replay folder: keyed by instrument, one log partition per task.

    A record's position is (task, batch << 33 | row within the task), so positions
    are unique without reading the log and grow within each log partition from one
    batch to the next.  ``batch`` is carried as a column for the folder's layout.
    """
    instrument = F.regexp_extract(F.col("message"), r"^S#([^|]*)", 1)
    part = F.spark_partition_id()
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    return envelopes.select(
        F.encode(instrument, "UTF-8").alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (F.shiftleft(F.lit(batch).cast("bigint"), 33) + row_in_task).alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(batch).cast("bigint").alias("batch"),
    )
