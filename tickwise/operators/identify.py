"""Which ticks can be stored: symbol resolution, filters, watchlist and quarantine reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, in_trading_hours
from tickwise.schema import MIN_STORED_FIELDS


def dictionary_by_id(dictionary: DataFrame) -> DataFrame:
    """One symbol per instrument id (the dictionary promises one, this guarantees it)."""
    return dictionary.groupBy("instrument_id").agg(F.min("symbol").alias("dict_symbol"))


def resolve_symbols(ticks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fill a missing symbol from the dictionary by exact instrument id.

    A tick's own symbol is never replaced.  Adds ``resolved``: true when the symbol
    came from the dictionary.
    """
    ids = dictionary_by_id(dictionary)
    joined = ticks.join(ids, on="instrument_id", how="left")
    return joined.withColumn(
        "resolved", F.col("symbol").isNull() & F.col("dict_symbol").isNotNull()
    ).withColumn("symbol", F.coalesce(F.col("symbol"), F.col("dict_symbol"))).drop("dict_symbol")


def is_identified() -> F.Column:
    return F.col("symbol").isNotNull() & F.col("session").isNotNull() & F.col("event_ts").isNotNull()


def identified(resolved: DataFrame) -> DataFrame:
    """Ticks with a symbol (after lookup), a session field (empty allowed) and a receipt time."""
    return resolved.filter(is_identified())


def priced(identified_ticks: DataFrame) -> DataFrame:
    """Identified ticks whose price field is a decimal number."""
    return identified_ticks.filter(F.col("price").isNotNull())


def trading_hours(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Ticks whose second falls Monday-Friday in [09:00, 11:30) or [13:00, 15:00) local time."""
    return ticks.filter(in_trading_hours(F.col("trade_timestamp"), zone))


def unknown_watchlist_symbols(watchlist: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct watched symbols with no exact match in the dictionary."""
    return watchlist.select("symbol").distinct().join(dictionary.select("symbol"), "symbol", "left_anti")


class UnknownWatchlistSymbols(ValueError):
    """Raised when watched symbols cannot be turned into instrument ids."""


def watched_ids(watchlist: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Instrument ids of the watched symbols; fails naming every symbol the dictionary lacks."""
    missing = unknown_watchlist_symbols(watchlist, dictionary)
    names = [r.symbol for r in missing.orderBy("symbol").collect()]
    if names:
        raise UnknownWatchlistSymbols(f"watchlist symbols not in the dictionary: {', '.join(names)}")
    return (
        watchlist.select("symbol").distinct().join(dictionary, "symbol", "inner").select("instrument_id").distinct()
    )


def of_watched_symbols(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ticks whose resolved symbol is watched."""
    return ticks.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")


def watchlist_ticks(ticks: DataFrame, ids: DataFrame) -> DataFrame:
    """Ticks of watched instruments, frames without a symbol included."""
    return ticks.join(ids, "instrument_id", "left_semi")


def quarantine_reason(message, event_ts, n_fields, symbol) -> F.Column:
    """First reason a record cannot become a stored tick, or null if it can."""
    return (
        F.when(message.isNull(), "bad_envelope")
        .when(~message.startswith("S#"), "control")
        .when(event_ts.isNull(), "bad_time")
        .when(n_fields < MIN_STORED_FIELDS, "short_frame")
        .when(symbol.isNull(), "no_symbol")
    )


def with_outcome(resolved_summary: DataFrame) -> DataFrame:
    """Adds ``reason`` (first rejection reason, or null) and ``outcome``.

    ``outcome`` is the reason for rejected records, 'priced' for identified ticks
    with a price and 'unpriced' for other identified ticks.
    """
    reason = quarantine_reason(
        F.col("message"), F.col("event_ts"), F.col("n_fields"), F.col("symbol")
    )
    return resolved_summary.withColumn("reason", reason).withColumn(
        "outcome",
        F.coalesce(F.col("reason"), F.when(F.col("price").isNotNull(), "priced").otherwise("unpriced")),
    )
