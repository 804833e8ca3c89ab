"""Streaming jobs: replay the log as a stream and keep tables current from it.

Each job reads the folder's ``feed_records`` as a stream from the earliest
record, runs until the available log is consumed (``availableNow``), and returns
the resulting table.  Tables and checkpoints live under the shared checkpoint
folder, so running a job again resumes from its checkpoint and leaves the
tables unchanged when no new records arrived.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.labels import sentiment
from tickwise.operators import identify as idf
from tickwise.operators.dashboard import QUOTE_METRICS
from tickwise.plans import inputs
from tickwise.plans.serving import TABLES, built, one_row_per_key, read_serving
from tickwise.plans.stores import refreshed_dictionary_path
from tickwise.schema import TICK_ORDER
from tickwise.session import work_root
from tickwise.sources.catalog import TABLE_COLUMNS, WINDOW_COLUMNS, compact_table, create_keyed_table, drop_table, keyed_table, table_folder
from tickwise.sources.connector import Connector
from tickwise.sources.feed import read_dictionary, read_feed_stream, table_path
from tickwise.sources.store import is_dir, read_keyed, read_table
from tickwise.streaming import pipeline as pl
from tickwise.streaming import state as st


def _feed_stream(spark: SparkSession, folder: str, max_files: int | None = None, log: str = "feed_records") -> DataFrame:
    """The folder's log replayed as a stream of files."""
    opts = {"pathGlobFilter": f"{log}.parquet"}
    if is_dir(spark, table_path(folder, log)):
        return read_feed_stream(spark, table_path(folder, log), options=_max(max_files))
    return read_feed_stream(spark, folder, options={**opts, **_max(max_files)})


def _max(max_files: int | None) -> dict[str, str]:
    return {} if max_files is None else {"maxFilesPerTrigger": str(max_files)}


def _read_once(df: DataFrame) -> DataFrame:
    """A dimension read once at the start of a stream: cached and materialized, not re-read per micro-batch."""
    df = df.persist()
    df.count()
    return df


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _named_folders(spark: SparkSession, namespace: str, tables: Sequence[str]) -> dict[str, str]:
    return {name: table_folder(spark, f"`{namespace}`.`{name}`") for name in tables}


def run_serving(
    spark: SparkSession, folder: str, job: str, tables: Sequence[str], max_files: int | None = None, write_mode: str = "append",
    namespace: str | None = None, connector: Connector | None = None, refreshed_dictionary: bool = False,
) -> str:
    """Run the serving pipeline over the whole log (``max_files`` log files per micro-batch); returns the tables folder.

    With ``namespace`` the stream writes to the tables that ``create_tables`` made there, and with ``connector`` to an
    outside store.  Its checkpoint lies beside the first named table, or under the store's format, so that each new
    place is filled from the earliest record.  With ``refreshed_dictionary`` each micro-batch uses what the latest
    ``refresh_symbol_dictionary`` run wrote.
    """
    root = work_root(spark, folder, job)
    tables_root: str | dict[str, str] = os.path.join(root, "tables")
    checkpoint = os.path.join(root, "checkpoint")
    if namespace is not None:
        tables_root = _named_folders(spark, namespace, tables)
        checkpoint = os.path.join(tables_root[tables[0]], "_checkpoints", job)
    elif connector is not None:
        checkpoint = f"{checkpoint}-{crc32(repr(connector).encode())}"
    dictionary = _read_once(inputs.dictionary(spark, folder))
    try:
        source = (lambda: read_dictionary(spark, refreshed_dictionary_path(spark, folder))) if refreshed_dictionary else dictionary
        sink = pl.ServingSink(source, tables_root, tables, write_mode=write_mode, connector=connector)
        q = pl.start_serving(spark, _feed_stream(spark, folder, max_files), dictionary, "", checkpoint, sink=sink)
        _await(q)
    finally:
        dictionary.unpersist()
    return os.path.join(root, "tables")


def _serving_table(
    spark: SparkSession, folder: str, job: str, name: str, max_files: int | None, namespace: str | None, connector: Connector | None
) -> DataFrame:
    """The table that a stream keeps, one row per key, wherever it is kept."""
    tables_root = run_serving(spark, folder, job, (name,), max_files, namespace=namespace, connector=connector)
    if namespace is not None:
        return spark.table(f"`{namespace}`.`{name}`")
    if connector is not None:
        stored = connector.read(spark, name, f"{TABLE_COLUMNS[name]}, day DATE")
        df = None if stored is None else one_row_per_key(stored, name)
    else:
        df = read_serving(spark, os.path.join(tables_root, name), name)
    if df is None:
        return spark.createDataFrame([], built(spark, folder, name).schema)
    return df


def feed_to_serving_tables(
    spark: SparkSession, folder: str, max_files: int | None = None, write_mode: str = "append"
) -> DataFrame:
    """Keep trades, order_book, market and foreign_flow current from the log; row count per table.

    ``write_mode="merge"`` upserts every micro-batch into the days it touches
    (see ``streaming.pipeline.ServingSink``); its tables live apart from the
    appended ones.
    """
    job = "stream_serving" if write_mode == "append" else f"stream_serving_{write_mode}"
    tables_root = run_serving(spark, folder, job, pl.SERVING, max_files, write_mode)
    counts = []
    for name in pl.SERVING:
        # Rows under the key rule are the distinct keys; counting them needs no sort.
        stored = read_table(spark, os.path.join(tables_root, name), "symbol STRING, trade_timestamp TIMESTAMP, day DATE")
        n = 0 if stored is None else stored.select("symbol", "trade_timestamp").distinct().count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stream_trades_sink(
    spark: SparkSession, folder: str, max_files: int | None = None, namespace: str | None = None, connector: Connector | None = None
) -> DataFrame:
    return _serving_table(spark, folder, "stream_trades", "trades", max_files, namespace, connector)


def stream_order_book_sink(
    spark: SparkSession, folder: str, max_files: int | None = None, namespace: str | None = None, connector: Connector | None = None
) -> DataFrame:
    return _serving_table(spark, folder, "stream_order_book", "order_book", max_files, namespace, connector)


def stream_market_sink(
    spark: SparkSession, folder: str, max_files: int | None = None, namespace: str | None = None, connector: Connector | None = None
) -> DataFrame:
    return _serving_table(spark, folder, "stream_market", "market", max_files, namespace, connector)


def stream_foreign_flow_sink(
    spark: SparkSession, folder: str, max_files: int | None = None, namespace: str | None = None, connector: Connector | None = None
) -> DataFrame:
    return _serving_table(spark, folder, "stream_foreign_flow", "foreign_flow", max_files, namespace, connector)


def stream_daily_reference_sink(
    spark: SparkSession, folder: str, max_files: int | None = None, namespace: str | None = None, connector: Connector | None = None
) -> DataFrame:
    return _serving_table(spark, folder, "stream_daily_reference", "daily_reference", max_files, namespace, connector)


def stream_quarantine(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Quarantine rejected records as the stream runs, with the serving tables fed alongside."""
    tables_root = run_serving(spark, folder, "stream_quarantine", pl.SERVING + ("quarantine",), max_files)
    return pl.read_quarantine(spark, os.path.join(tables_root, "quarantine"))


def _window_table(
    spark: SparkSession, folder: str, name: str, windows: Callable[[DataFrame], DataFrame], max_files: int | None,
    namespace: str | None = None, log: str = "feed_records", ahead: str | None = None,
) -> DataFrame:
    """Keep a rolling table from the log, in its own folder or in the named table of ``namespace``.

    With ``ahead``, ticks stamped more than that later than their log time are kept out, and their records are put into
    a quarantine table beside the rolling one.
    """
    root = work_root(spark, folder, f"stream_{name}" if ahead is None else f"stream_{name}_of_{log}")
    path, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    if namespace is not None:
        path = _named_folders(spark, namespace, [name])[name]
        checkpoint = os.path.join(path, "_checkpoints", f"stream_{name}")
    dictionary = _read_once(inputs.dictionary(spark, folder))
    try:
        feed = _feed_stream(spark, folder, max_files, log)
        ticks = st.stream_ticks(feed, dictionary)
        if ahead is not None:
            ticks = st.on_time(ticks, ahead)
            set_aside = st.stamped_ahead(feed, ahead)
            _await(st.start_append_query(set_aside, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint-quarantine")))
        _await(st.start_update_query(windows(ticks), path, checkpoint))
    finally:
        dictionary.unpersist()
    if namespace is not None:
        return spark.table(f"`{namespace}`.`{name}`")
    return pl.read_revised(spark, path, ["symbol", "ingest_time"], WINDOW_COLUMNS[name])


def stream_aggregate_trades(
    spark: SparkSession, folder: str, delay: str = st.DEFAULT_DELAY, max_files: int | None = None, namespace: str | None = None
) -> DataFrame:
    return _window_table(spark, folder, "aggregate_trades", lambda t: st.rolling_trades(t, delay), max_files, namespace)


def stream_aggregate_foreign(
    spark: SparkSession, folder: str, delay: str = st.DEFAULT_DELAY, max_files: int | None = None, namespace: str | None = None
) -> DataFrame:
    return _window_table(spark, folder, "aggregate_foreign", lambda t: st.rolling_foreign(t, delay), max_files, namespace)


def stream_clock_guard(
    spark: SparkSession, folder: str, ahead: str = "5 minutes", delay: str = st.DEFAULT_DELAY, max_files: int | None = None, table: str = "aggregate_trades"
) -> DataFrame:
    """Rolling measures from the gateways' log, whose senders' clocks differ.

    Ticks stamped more than ``ahead`` later than their record's log time count nowhere and make no other tick late.
    ``table`` is ``aggregate_trades`` or ``aggregate_foreign``.
    """
    windows = {"aggregate_trades": st.rolling_trades, "aggregate_foreign": st.rolling_foreign}[table]
    return _window_table(spark, folder, table, lambda t: windows(t, delay), max_files, log="gateway_records", ahead=ahead)


def _current_values(
    spark: SparkSession, folder: str, job: str, table: str, metrics: list[str], max_files: int | None, watchlist: DataFrame | None = None
) -> DataFrame:
    root = work_root(spark, folder, job)
    tables_root = os.path.join(root, "tables")
    dictionary = _read_once(inputs.dictionary(spark, folder))
    try:
        if watchlist is not None:
            idf.watched_ids(watchlist, dictionary)
        sink = pl.CurrentValuesSink(dictionary, tables_root, table, metrics, watchlist)
        _await(pl.start_serving(
            spark, _feed_stream(spark, folder, max_files), dictionary, tables_root, os.path.join(root, "checkpoint"), sink=sink
        ))
    finally:
        dictionary.unpersist()
    return pl.read_current_values(spark, tables_root, metrics)


def stream_latest_quote(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each symbol's current price and change, as ``latest_quote`` gives them over the trades table."""
    return _current_values(spark, folder, "stream_latest_quote", "trades", QUOTE_METRICS, max_files)


def stream_book_sentiment(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each symbol's current buy depth and its label, as ``book_sentiment`` gives them over the order book."""
    depth = _current_values(spark, folder, "stream_book_sentiment", "order_book", ["buy_volume_depth_percentage"], max_files)
    return depth.withColumn("sentiment", sentiment(F.col("buy_volume_depth_percentage")))


def stream_watchlist_quotes(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Current quotes of watched symbols only; fails before any output on an unknown watched symbol."""
    watchlist = _read_once(inputs.watchlist(spark, folder))
    try:
        return _current_values(spark, folder, "stream_watchlist_quotes", "trades", QUOTE_METRICS, max_files, watchlist)
    finally:
        watchlist.unpersist()


def stream_limit_alerts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The first time each symbol's price reached its ceiling or floor on each day."""
    path = os.path.join(run_serving(spark, folder, "stream_limit_alerts", ("limit_alerts",), max_files), "limit_alerts")
    keys, order, earliest = pl.KEY_RULES["limit_alerts"]
    schema = "symbol STRING, side STRING, price DOUBLE, event_ts TIMESTAMP, `partition` INT, `offset` BIGINT, day DATE"
    alerts = read_keyed(spark, path, keys, order, earliest, schema)
    if alerts is None:
        alerts = spark.createDataFrame([], schema)
    return alerts.select("symbol", "day", "side", F.col("event_ts").alias("reached_at"), "price")


def compact_serving_days(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the serving tables from the stream by name, then compact them to one row per key.

    Micro-batches append, so a table holds superseded rows and replayed copies until compaction.  Returns per table and
    day the stored rows before and after.
    """
    namespace, root = "quotes_compacted", os.path.join(work_root(spark, folder, "compacted"), uuid4().hex)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name in pl.SERVING:
        columns, keys = TABLES[name]
        drop_table(spark, f"{namespace}.{name}")
        empty = spark.createDataFrame([], f"{TABLE_COLUMNS[name]}, day DATE")
        create_keyed_table(spark, f"{namespace}.{name}", empty, os.path.join(root, name), columns, [*keys, "day"], TICK_ORDER)
    run_serving(spark, folder, "compacted", pl.SERVING, namespace=namespace)
    counts = []
    for name in pl.SERVING:
        stored = lambda: keyed_table(spark, f"{namespace}.{name}").stored_rows(spark).groupBy("day").count().collect()
        before = {r["day"]: r["count"] for r in stored()}
        compact_table(spark, f"{namespace}.{name}", overlap_seconds=0)  # the stream has ended, so no file is being written
        after = {r["day"]: r["count"] for r in stored()}
        counts += [(name, day, n, after.get(day, 0)) for day, n in before.items()]
    return spark.createDataFrame(counts, "table_name string, day date, rows_before bigint, rows_after bigint")
