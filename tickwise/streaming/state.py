"""Stateful streaming queries: rolling windows and session starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.functions.parse import epoch_text_to_timestamp, to_double
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import rolling as r
from tickwise.operators.tables import with_depth
from tickwise.sources.store import append_rows

DEFAULT_DELAY = "30 minutes"


def stream_ticks(feed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Identified ticks of a streaming feed (stream-static join with the dictionary)."""
    return idf.identified(idf.resolve_symbols(dec.ticks_with(feed), dictionary))


def _allowed(ahead: str) -> F.Column:
    """The latest receipt time that a record may carry: its log time and ``ahead``, an interval such as '5 minutes'."""
    return F.col("kafka_ts") + F.expr(f"INTERVAL {ahead}")


def on_time(ticks: DataFrame, ahead: str) -> DataFrame:
    """Ticks not stamped more than ``ahead`` later than their record's log time.

    Apply it before the watermark: a single tick from the far future, such as milliseconds read as seconds, would
    otherwise make all others late.
    """
    return ticks.filter(F.col("event_ts") <= _allowed(ahead))


def stamped_ahead(feed: DataFrame, ahead: str) -> DataFrame:
    """The records that ``on_time`` sets aside, and those stamped beyond the range of a timestamp, for quarantine."""
    frames = dec.split_frames(feed, ("value",)).filter(dec.is_quote_frame(F.col("message")))
    event_ts = epoch_text_to_timestamp(F.col("ts_text"))
    too_large = event_ts.isNull() & (to_double(F.col("ts_text")) > 0)
    return frames.filter((event_ts > _allowed(ahead)) | too_large).select(
        "partition", "offset", F.lit("future_time").alias("reason"), "value", local_date(F.col("kafka_ts")).alias("day")
    )


def _deduplicated(ticks: DataFrame, delay: str) -> DataFrame:
    """Drop repeated copies of a record; state older than the watermark is discarded."""
    return ticks.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["partition", "offset"])


def rolling_trades(ticks: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    priced = with_depth(idf.priced(ticks)).select(*r.TRADE_INPUTS)
    windows = r.finish_trades(r.windowed(_deduplicated(priced, delay), *r.TRADES_WINDOW, r.trade_measures()))
    return r.stored_windows(windows, r.AGGREGATE_TRADES_COLUMNS)


def rolling_foreign(ticks: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    flow = ticks.filter(F.col("room").isNotNull()).select(*r.FOREIGN_INPUTS)
    windows = r.windowed(_deduplicated(flow, delay), *r.FOREIGN_WINDOW, r.foreign_measures())
    return r.stored_windows(windows, r.AGGREGATE_FOREIGN_COLUMNS)


def session_start_seconds(ticks: DataFrame, source: str = "priced", zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Running first trade second per (symbol, local day, session), for warm-up on read.

    ``source`` picks the windows' input: "priced" ticks (trade windows) or ticks
    with a "room" (foreign windows).  The minimum only ever moves earlier, so the
    latest revision per key is the session start.  State holds one row per
    symbol, day and session.
    """
    rows = idf.priced(ticks) if source == "priced" else ticks.filter(F.col("room").isNotNull())
    return rows.groupBy(
        "symbol", local_date(F.col("trade_timestamp"), zone).alias("day"), "session"
    ).agg(F.min("trade_timestamp").alias("session_start"))


def _start_appending(df: DataFrame, mode: str, path: str, checkpoint: str, available_now: bool):
    write = lambda batch, _: append_rows(batch, path)
    w = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_update_query(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Run an aggregating stream in update mode: each revised row is appended to the table at ``path``, under its day."""
    return _start_appending(df, "update", path, checkpoint, available_now)


def start_append_query(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append a stream's rows to the table at ``path``, under their day."""
    return _start_appending(df, "append", path, checkpoint, available_now)
