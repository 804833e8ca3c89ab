"""Jobs that decode the log and select the ticks that can be stored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators.tables import book_depth as _book_depth
from tickwise.plans import inputs
from tickwise.schema import QUARANTINE_COLUMNS, TICK_COLUMNS
from tickwise.session import work_root
from tickwise.sources.store import merge_rows


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct log record's envelope: receipt-time text and frame."""
    env = dec.decode_envelopes(inputs.records(spark, folder))
    return dec.distinct_records(env)


def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote frame as typed tick columns, one row per distinct record."""
    return dec.decode_ticks(inputs.records(spark, folder))


def resolve_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks with a missing symbol filled from the dictionary, and whether it was."""
    t = inputs.tick_copies(spark, folder).select("partition", "offset", "instrument_id", "symbol", "resolved")
    return inputs.distinct(t)


def identified_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.distinct(inputs.identified_copies(spark, folder).select(*TICK_COLUMNS))


def priced_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.distinct(inputs.priced_copies(spark, folder).select(*TICK_COLUMNS))


def trading_hours_ticks(spark: SparkSession, folder: str, zone: str = EXCHANGE_ZONE) -> DataFrame:
    t = idf.trading_hours(inputs.priced_copies(spark, folder), zone)
    return inputs.distinct(t.select(*TICK_COLUMNS))


def book_depth(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.distinct(_book_depth(inputs.priced_copies(spark, folder)))


def unknown_watchlist_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return idf.unknown_watchlist_symbols(inputs.watchlist(spark, folder), inputs.dictionary(spark, folder))


def watchlist_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of watched instruments; raises ``UnknownWatchlistSymbols`` naming any unknown symbol."""
    ids = idf.watched_ids(inputs.watchlist(spark, folder), inputs.dictionary(spark, folder))
    ticks = dec.ticks_with(inputs.records(spark, folder)).select(*TICK_COLUMNS)
    return inputs.distinct(idf.watchlist_ticks(ticks, ids).select(*TICK_COLUMNS))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record that cannot become a stored tick once, with its first reason and the local day of its log time."""
    summary = dec.record_summary(inputs.records(spark, folder), keep=("value",))
    resolved = idf.resolve_symbols(summary, inputs.dictionary(spark, folder))
    return inputs.distinct(idf.with_outcome(resolved).filter(F.col("reason").isNotNull()).select(
        *QUARANTINE_COLUMNS, local_date(F.col("kafka_ts")).alias("day")
    ))


def quarantine_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become stored ticks, with the first reason each fails.

    Written to a quarantine table partitioned by the local day of the log
    timestamp (a rerun replaces records it rejects again); returns this log's rejected records.
    """
    path = os.path.join(work_root(spark, folder, "quarantine"), "quarantine")
    return merge_rows(spark, rejected_records(spark, folder), path, ["partition", "offset"]).select(*QUARANTINE_COLUMNS)
