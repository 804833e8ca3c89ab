"""The serving pipeline: one stream, decoded once per micro-batch, feeding every table.

Each micro-batch is decoded once and persisted; every table then takes its rows
from that decode.  Rows keep the columns that decide which row wins a key (tick
order, or the batch id for revised aggregates).  By default they are appended
and readers apply the rule (``tickwise.sources.store.read_keyed``); in merge
mode each batch is merged into the days it touches.  So

* a replayed batch (after a restart from the checkpoint) leaves every table
  unchanged: its appended copies collapse under the rule, or it merges to the
  same rows;
* a late or out-of-order record updates the key it belongs to exactly when it
  is later in tick order, and is never dropped for lateness;
* a failed write raises inside ``foreachBatch``, which stops the whole query.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import tables as tb
from tickwise.schema import QUARANTINE_COLUMNS, TICK_ORDER
from tickwise.functions.latest import latest_not_null, latest_per_key
from tickwise.sources.connector import Connector
from tickwise.sources.store import append_rows, read_keyed, read_table, replace_days

SERVING = ("trades", "order_book", "market", "foreign_flow")


# How each table's key rule picks the winner among stored rows: key columns, order, earliest first.
KEY_RULES = {
    "trades": (["symbol", "trade_timestamp", "day"], TICK_ORDER, False),
    "order_book": (["symbol", "trade_timestamp", "day"], TICK_ORDER, False),
    "market": (["symbol", "trade_timestamp", "day"], TICK_ORDER, False),
    "foreign_flow": (["symbol", "trade_timestamp", "day"], TICK_ORDER, False),
    "daily_reference": (["symbol", "day"], TICK_ORDER, True),
    "limit_alerts": (["symbol", "day", "side"], TICK_ORDER, True),
    "quarantine": (["partition", "offset", "day"], ["partition", "offset"], False),
}


class ServingSink:
    """``foreachBatch`` writer for the serving tables, daily reference and quarantine.

    ``write_mode="append"`` (the default) appends each batch and leaves the key
    rule to readers and to compaction, so a batch costs in proportion to its own
    size.  ``dictionary`` may be a function, which is asked again for every batch, so
    that a running stream takes up a dictionary that has grown.  ``tables_root`` is the tables' folder, or gives each table's own.  With a
    ``connector`` they go to its data source instead.  ``write_mode="merge"`` merges each batch into the days it touches and
    rewrites them, so the stored files hold exactly one row per key after every
    batch, at the cost of rewriting those days each time.
    """

    def __init__(
        self,
        dictionary: DataFrame | Callable[[], DataFrame],
        tables_root: str | Mapping[str, str],
        tables: Sequence[str] = SERVING,
        zone: str = EXCHANGE_ZONE,
        write_mode: str = "append",
        watchlist: DataFrame | None = None,
        connector: Connector | None = None,
    ):
        if write_mode not in ("append", "merge"):
            raise ValueError("write_mode must be 'append' or 'merge'")
        if connector is not None and write_mode != "append":
            raise ValueError("a connector's tables can only be appended to")
        self.dictionary = dictionary
        self.root = tables_root
        self.connector = connector
        self.tables = tuple(tables)
        self.zone = zone
        self.write_mode = write_mode
        self.watchlist = watchlist

    def path(self, name: str) -> str:
        return os.path.join(self.root, name) if isinstance(self.root, str) else self.root[name]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keep = ("value",) if "quarantine" in self.tables else ()
        decoded = dec.decode_records(batch, keep=keep)
        dictionary = self.dictionary() if callable(self.dictionary) else self.dictionary
        resolved = idf.with_outcome(idf.resolve_symbols(decoded, dictionary))
        if self.watchlist is not None:
            resolved = idf.of_watched_symbols(resolved, self.watchlist)
        resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(resolved)
        finally:
            resolved.unpersist()

    def _write(self, resolved: DataFrame) -> None:
        z = self.zone
        if "quarantine" in self.tables:
            rejected = resolved.filter(F.col("reason").isNotNull()).select(
                *QUARANTINE_COLUMNS, local_date(F.col("kafka_ts"), z).alias("day")
            )
            self._put("quarantine", rejected)
        identified = resolved.filter(F.col("reason").isNull())
        live = [t for t in ("trades", "order_book", "market") if t in self.tables]
        if live:
            latest = tb.latest_priced(idf.priced(identified)).persist(StorageLevel.MEMORY_AND_DISK)
            build = {"trades": tb.trades_rows, "order_book": tb.order_book_rows, "market": tb.market_rows}
            for name in live:
                self._put(name, build[name](latest, z))
            latest.unpersist()
        if "foreign_flow" in self.tables:
            self._put("foreign_flow", tb.foreign_flow_rows(identified, z))
        if "daily_reference" in self.tables:
            self._put("daily_reference", tb.daily_reference_rows(identified, z))
        if "limit_alerts" in self.tables:
            self._put("limit_alerts", tb.limit_alert_rows(idf.priced(identified), z))

    def _put(self, name: str, rows: DataFrame) -> None:
        if self.connector is not None:
            self.connector.append(name, rows)
            return
        path = self.path(name)
        if self.write_mode == "append":
            append_rows(rows, path)
            return
        keys, order, earliest = KEY_RULES[name]
        spark = rows.sparkSession
        batch = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merged = batch
            stored = read_table(spark, path, batch.schema)
            if stored is not None:
                touched = [r.day for r in batch.select("day").distinct().collect()]
                merged = stored.filter(F.col("day").isin(touched)).unionByName(batch)
            replace_days(spark, latest_per_key(merged, keys, order, earliest=earliest), path)
        finally:
            batch.unpersist()


class CurrentValuesSink(ServingSink):
    """Keeps one serving table and, from it, each symbol's latest non-null ``metrics``.

    The values are kept per symbol and day, and every batch revises only the days that it touches.  A late tick that
    replaces a second's row therefore also takes back the values that row had.
    """

    def __init__(self, dictionary: DataFrame, tables_root: str, table: str, metrics: Sequence[str], watchlist: DataFrame | None = None):
        super().__init__(dictionary, tables_root, (table,), watchlist=watchlist)
        self.metrics = list(metrics)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.batch_id = batch_id
        super().__call__(batch, batch_id)

    def _put(self, name: str, rows: DataFrame) -> None:
        super()._put(name, rows)
        touched = [r.day for r in rows.select("day").distinct().collect()]
        keys, order, _ = KEY_RULES[name]
        stored = read_table(rows.sparkSession, self.path(name), rows.schema).filter(F.col("day").isin(touched))
        values = latest_not_null(latest_per_key(stored, keys, order), ["symbol", "day"], self.metrics, "trade_timestamp")
        revision_sink(self.path("current"))(values, self.batch_id)


def read_current_values(spark: SparkSession, tables_root: str, metrics: Sequence[str]) -> DataFrame:
    """One row per symbol from what a ``CurrentValuesSink`` keeps."""
    schema = f"symbol STRING, day DATE, {', '.join(f'{m} DOUBLE' for m in metrics)}, batch_id BIGINT"
    path = os.path.join(tables_root, "current")
    days = read_keyed(spark, path, ["symbol", "day"], ["batch_id"], schema=schema)
    if days is None:
        days = spark.createDataFrame([], schema)
    return latest_not_null(days, ["symbol"], metrics, "day")


def start_serving(
    spark: SparkSession,
    feed: DataFrame,
    dictionary: DataFrame,
    tables_root: str | Mapping[str, str],
    checkpoint: str,
    tables: Sequence[str] = SERVING,
    available_now: bool = True,
    processing_time: str | None = None,
    write_mode: str = "append",
    sink: ServingSink | None = None,
):
    """Start the serving pipeline over a streaming ``feed``, or another ``sink``; returns the ``StreamingQuery``."""
    sink = sink or ServingSink(dictionary, tables_root, tables, write_mode=write_mode)
    writer = feed.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame | None:
    schema = "partition INT, offset BIGINT, reason STRING, value BINARY, day DATE"
    df = read_keyed(spark, path, ["partition", "offset"], ["partition", "offset"], schema=schema)
    return None if df is None else df.select(*QUARANTINE_COLUMNS)


def read_revised(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    """A table of revised windows with the current row per key: the one that counts the most ticks."""
    df = read_keyed(spark, path, [*keys, "day"], ["ticks"])
    return None if df is None else df.select(*columns)


def read_windows_after_warmup(
    spark: SparkSession, path: str, columns: Sequence[str], starts: DataFrame, warmup_seconds: int
) -> DataFrame | None:
    """A stream-fed rolling-window table read with warm-up applied (latest revision per window)."""
    from tickwise.operators.rolling import warmup_filter

    df = read_keyed(spark, path, ["symbol", "ingest_time", "day"], ["ticks"])
    if df is None:
        return None
    return warmup_filter(df, starts, warmup_seconds).select(*columns)


def read_session_starts(spark: SparkSession, path: str) -> DataFrame | None:
    """Session starts kept by ``state.session_start_seconds``: each revision is earlier than the one before."""
    return read_keyed(spark, path, ["symbol", "day", "session"], ["session_start"], earliest=True)


def revision_sink(path: str):
    """``foreachBatch`` writer that appends each batch's updated rows tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write
