"""Dashboard jobs over the serving tables.

By default a job builds the table it reads from the log in the same plan.  With
``tables_root`` it reads the stored serving tables under that folder instead
(for example those kept by ``feed_to_serving_tables``), with the key rule applied.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import dashboard as db
from tickwise.operators.tables import with_depth
from tickwise.plans import inputs
from tickwise.plans.serving import TABLES
from tickwise.plans.serving import table as table_of

Symbols = Sequence[str] | None


def latest_quote(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.latest_quote(table_of(spark, folder, "trades", tables_root), symbols)


def change_direction(
    spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None
) -> DataFrame:
    return db.change_direction(latest_quote(spark, folder, symbols, tables_root))


def price_series(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.series(table_of(spark, folder, "trades", tables_root), "price", symbols)


def volume_series(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.series(table_of(spark, folder, "trades", tables_root), "total_volume", symbols)


def bid_prices(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.ladder(table_of(spark, folder, "order_book", tables_root), "buy", "price", symbols)


def bid_volumes(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.ladder(table_of(spark, folder, "order_book", tables_root), "buy", "volume", symbols)


def ask_prices(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.ladder(table_of(spark, folder, "order_book", tables_root), "sell", "price", symbols)


def ask_volumes(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.ladder(table_of(spark, folder, "order_book", tables_root), "sell", "volume", symbols)


def book_sentiment(spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None) -> DataFrame:
    return db.book_sentiment(table_of(spark, folder, "order_book", tables_root), symbols)


def recent_price_series(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    span: timedelta = timedelta(minutes=30),
    symbols: Symbols = None,
    tables_root: str | None = None,
) -> DataFrame:
    """The price series within ``span`` before ``as_of`` (default: the table's latest second).

    The key rule never removes a second, only extra rows of one, so the latest
    second is taken from the priced ticks (or the stored files) without it.
    """
    trades = table_of(spark, folder, "trades", tables_root, keep_day=True)
    if as_of is None:
        if tables_root is None:
            seconds = inputs.priced_copies(spark, folder)
        else:
            seconds = spark.read.parquet(os.path.join(tables_root, "trades"))
            seconds = seconds.where(F.col("day") == F.lit(seconds.agg(F.max("day")).first()[0]))
        as_of = db.latest_second(seconds)
    return db.series(trades.limit(0) if as_of is None else db.recent(trades, as_of, span), "price", symbols)


def symbol_series(
    spark: SparkSession,
    folder: str,
    table: str = "trades",
    metric: str = "price",
    symbols: Symbols = None,
    tables_root: str | None = None,
) -> DataFrame:
    """Any numeric column of a serving table as a (symbol, value, trade_timestamp) series."""
    if table not in TABLES or table == "daily_reference":
        raise ValueError(f"unknown serving table {table!r}")
    return db.series(table_of(spark, folder, table, tables_root), metric, symbols)


def time_lookup(
    spark: SparkSession, folder: str, at: datetime | None = None, tables_root: str | None = None
) -> DataFrame:
    """Every symbol's trades row at second ``at`` (default: the busiest second of the table)."""
    trades = table_of(spark, folder, "trades", tables_root, keep_day=True)
    columns = TABLES["trades"][0]
    if at is None:
        top = trades.groupBy("trade_timestamp").count().orderBy("count", "trade_timestamp", ascending=[False, True])
        first = top.first()
        if first is None:
            return trades.filter(F.lit(False)).select(*columns)
        at = first["trade_timestamp"]
    return db.time_lookup(trades, at).select(*columns)


def latest_market_stats(
    spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None
) -> DataFrame:
    return db.latest_market_stats(table_of(spark, folder, "market", tables_root), symbols)


def latest_foreign_flow(
    spark: SparkSession, folder: str, symbols: Symbols = None, tables_root: str | None = None
) -> DataFrame:
    return db.latest_foreign_flow(table_of(spark, folder, "foreign_flow", tables_root), symbols)


def watchlist_dashboard(spark: SparkSession, folder: str, tables_root: str | None = None) -> DataFrame:
    """Every watched symbol's quote, labels, ladder and sentiment in one row."""
    watched = inputs.watchlist(spark, folder).distinct()
    if tables_root is None:
        latest = with_depth(inputs.latest_priced_ticks(spark, folder))
        return db.watchlist_dashboard(watched, latest)
    trades = table_of(spark, folder, "trades", tables_root)
    book = table_of(spark, folder, "order_book", tables_root)
    return db.watchlist_dashboard_from_tables(watched, trades, book)
