"""Dashboard answers over the serving tables.

Each panel of the quote dashboard reads one symbol's series and reduces it to
its latest non-null value.  Here every function takes a serving table (one row
per symbol and second) and an optional symbol list, and answers for all listed
symbols at once with one partial-then-final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.functions.labels import (
    UP_THRESHOLD_PERCENT,
    UP_THRESHOLD_VALUE,
    direction,
    sentiment,
)
from tickwise.functions.latest import latest_not_null, restrict_symbols

QUOTE_METRICS = ["price", "diff_percentage", "diff_value"]
MARKET_METRICS = ["high", "low", "avg", "open", "close"]
FOREIGN_METRICS = ["room", "buy", "sell"]
LEVELS = (1, 2, 3)


def latest_values(table: DataFrame, metrics: Sequence[str], symbols: Sequence[str] | None = None) -> DataFrame:
    """Per symbol, each metric's latest non-null value (seconds are unique per symbol)."""
    return latest_not_null(restrict_symbols(table, symbols), ["symbol"], metrics, "trade_timestamp")


def latest_quote(trades: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    return latest_values(trades, QUOTE_METRICS, symbols)


def change_direction(quote: DataFrame) -> DataFrame:
    return quote.withColumn(
        "percent_direction", direction(F.col("diff_percentage"), UP_THRESHOLD_PERCENT)
    ).withColumn("value_direction", direction(F.col("diff_value"), UP_THRESHOLD_VALUE))


def ladder(book: DataFrame, side: str, measure: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Current three levels of one side ('buy' or 'sell') and measure ('price' or 'volume').

    Each level is reduced separately, so level 3 may come from an earlier second
    than levels 1 and 2.  Output: ``symbol, level, <measure>``.
    """
    cols = [f"{side}_{measure}_{n}" for n in LEVELS]
    wide = latest_values(book, cols, symbols)
    pairs = ", ".join(f"{n}, `{c}`" for n, c in zip(LEVELS, cols))
    return wide.select(
        "symbol", F.expr(f"stack({len(LEVELS)}, {pairs}) AS (level, {measure})")
    ).select("symbol", F.col("level").cast("int"), measure)


def book_sentiment(book: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    latest = latest_values(book, ["buy_volume_depth_percentage"], symbols)
    return latest.withColumn("sentiment", sentiment(F.col("buy_volume_depth_percentage")))


def series(table: DataFrame, metric: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """``symbol, value, trade_timestamp`` of one metric as DOUBLE, oldest first per symbol."""
    return (
        restrict_symbols(table, symbols)
        .select("symbol", F.col(metric).cast("double").alias("value"), "trade_timestamp")
        .orderBy("symbol", "trade_timestamp")
    )


def recent(table: DataFrame, as_of: datetime, span: timedelta = timedelta(minutes=30), zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Rows with as_of - span <= trade_timestamp <= as_of; of a stored table, only the days between are read."""
    first, last = F.lit(as_of - span), F.lit(as_of)
    cond = F.col("trade_timestamp").between(first, last)
    if "day" in table.columns:
        cond = cond & F.col("day").between(local_date(first, zone), local_date(last, zone))
    return table.filter(cond)


def latest_second(table: DataFrame) -> datetime | None:
    """The table's latest ``trade_timestamp`` (one scalar, aggregated on the executors)."""
    return table.agg(F.max("trade_timestamp")).first()[0]


def time_lookup(trades: DataFrame, at: datetime, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """All symbols' rows at exactly one second.

    On a stored table (with a ``day`` partition column) the matching day is added
    as a predicate, so only that day's partition is read.
    """
    cond = F.col("trade_timestamp") == F.lit(at)
    if "day" in trades.columns:
        cond = cond & (F.col("day") == local_date(F.lit(at), zone))
    return trades.filter(cond)


def latest_market_stats(market: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    return latest_values(market, MARKET_METRICS, symbols)


def latest_foreign_flow(flow: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    return latest_values(flow, FOREIGN_METRICS, symbols)


def watchlist_dashboard(watched: DataFrame, latest_ticks: DataFrame) -> DataFrame:
    """One row per distinct watched symbol with the quote, labels, ladder and sentiment.

    ``latest_ticks`` is the last priced tick of each (symbol, second) with depth:
    the rows behind both the trades and the order-book tables, so one
    latest-value aggregation answers every panel.  ``watched`` holds distinct
    symbols, marked for broadcast by the caller when small.
    """
    book_cols = [f"{side}_{m}_{n}" for side in ("buy", "sell") for n in LEVELS for m in ("price", "volume")]
    rows = latest_ticks.join(watched, "symbol", "left_semi")
    values = latest_values(rows, QUOTE_METRICS + book_cols + ["buy_volume_depth_percentage"])
    labelled = change_direction(values).withColumn("sentiment", sentiment(F.col("buy_volume_depth_percentage")))
    out = watched.join(labelled, "symbol", "left")
    return out.select(
        "symbol", "price", "diff_percentage", "diff_value", "percent_direction", "value_direction",
        *book_cols, "buy_volume_depth_percentage", "sentiment",
    )


def watchlist_dashboard_from_tables(watched: DataFrame, trades: DataFrame, book: DataFrame) -> DataFrame:
    """``watchlist_dashboard`` over stored trades and order-book tables: one latest-value
    aggregation per table, joined per symbol."""
    book_cols = [f"{side}_{m}_{n}" for side in ("buy", "sell") for n in LEVELS for m in ("price", "volume")]
    quote = change_direction(latest_values(trades.join(watched, "symbol", "left_semi"), QUOTE_METRICS))
    levels = latest_values(book.join(watched, "symbol", "left_semi"), book_cols + ["buy_volume_depth_percentage"])
    levels = levels.withColumn("sentiment", sentiment(F.col("buy_volume_depth_percentage")))
    out = watched.join(quote, "symbol", "left").join(levels, "symbol", "left")
    return out.select(
        "symbol", "price", "diff_percentage", "diff_value", "percent_direction", "value_direction",
        *book_cols, "buy_volume_depth_percentage", "sentiment",
    )
