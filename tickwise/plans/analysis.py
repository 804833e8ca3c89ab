"""Market analysis jobs over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import analysis as an
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import trading as tr
from tickwise.plans import inputs
from tickwise.plans.serving import table
from tickwise.session import shared_dir


def _identified_with_value(spark: SparkSession, folder: str) -> DataFrame:
    ticks = dec.ticks_with(inputs.records(spark, folder), keep=("value",))
    return idf.identified(idf.resolve_symbols(ticks, inputs.dictionary(spark, folder)))


def price_candles(spark: SparkSession, folder: str, width: str = "1 minute") -> DataFrame:
    """Candlestick bars per symbol, computed from the ticks."""
    priced = idf.priced(_identified_with_value(spark, folder))
    return an.price_candles(an.once_per_envelope(priced, ["symbol", "event_ts", "price", "traded_volume"]), width)


def daily_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's daily volume split into buyer- and seller-initiated trades."""
    columns = ["symbol", "event_ts", "trade_timestamp", "price", "traded_volume", "buy_price_1", "sell_price_1"]
    shared_dir(spark)
    return an.daily_order_flow(an.once_per_envelope(_identified_with_value(spark, folder), columns).checkpoint())


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """When in the session each symbol trades."""
    ticks = idf.trading_hours(idf.priced(_identified_with_value(spark, folder))).filter(F.col("traded_volume").isNotNull())
    return an.intraday_volume_profile(an.once_per_envelope(ticks, ["symbol", "trade_timestamp", "traded_volume"]))


def sentiment_backtest(spark: SparkSession, folder: str, horizon_seconds: int = 300) -> DataFrame:
    """Whether the Bear or Bull gauge foretells prices."""
    return an.sentiment_backtest(inputs.latest_priced_ticks(spark, folder), horizon_seconds)


def missed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """When and how much trading the feed missed."""
    ticks = _identified_with_value(spark, folder).where("total_volume is not null")
    shared_dir(spark)
    return tr.missed_trades(an.once_per_envelope(ticks, ["symbol", "event_ts", "trade_timestamp", "traded_volume", "total_volume"]).checkpoint())


def quoted_spread(spark: SparkSession, folder: str) -> DataFrame:
    """What it costs to trade each symbol: the day's mean gap between best bid and ask."""
    ticks = _identified_with_value(spark, folder).where("buy_price_1 > 0 and sell_price_1 > 0")
    shared_dir(spark)
    return tr.quoted_spread(an.once_per_envelope(ticks, ["symbol", "event_ts", "buy_price_1", "sell_price_1"]).checkpoint())


def unusual_volume(spark: SparkSession, folder: str, days: int = 5, factor: float = 3, tables_root: str | None = None) -> DataFrame:
    """On which days, and from when, a symbol traded far more than it usually has by that time of day."""
    return tr.unusual_volume(table(spark, folder, "trades", tables_root), days, factor)


def return_correlations(spark: SparkSession, folder: str, step_seconds: int = 300) -> DataFrame:
    """Which stocks move together: the correlation of intraday returns for every pair of symbols."""
    ticks = idf.trading_hours(inputs.priced_copies(spark, folder))
    shared_dir(spark)
    return tr.return_correlations(tr.interval_returns(ticks, step_seconds).checkpoint())
