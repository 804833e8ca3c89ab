"""Readers for the message log, websocket frames and the symbol dimensions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schema import FEED_SCHEMA, FRAMES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The message log (or a replay folder with the same columns) under an explicit schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The message log as a stream, from the earliest record.

    ``fmt="kafka"`` reads a topic (pass ``kafka.bootstrap.servers`` and ``subscribe``
    in ``options``); the default replays a folder of log files, optionally with
    ``maxFilesPerTrigger`` to bound each micro-batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        # The log is keyed by instrument, so one busy instrument fills one topic
        # partition; splitting offset ranges keeps it from landing on one task.
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.schema(FEED_SCHEMA).options(**opts).format(fmt).load(path)


def read_feed_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The whole topic as a batch DataFrame (earliest to latest offsets), for rebuilds and backfills."""
    opts = {"startingOffsets": "earliest", "endingOffsets": "latest",
            "minPartitions": str(spark.sparkContext.defaultParallelism), **options}
    return spark.read.format("kafka").options(**opts).load()


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRAMES_SCHEMA).parquet(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("symbol"), F.col("instrument_id"))


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("symbol")
