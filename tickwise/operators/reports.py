"""End-of-day reports over the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.functions.labels import UP_THRESHOLD_PERCENT
from tickwise.operators.dashboard import MARKET_METRICS


def _with_day(table: DataFrame, zone: str) -> DataFrame:
    return table.withColumn("day", local_date(F.col("trade_timestamp"), zone))


def daily_market_summary(market: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per (symbol, local day): each statistic's latest non-null value and the last update, in one aggregation."""
    m = _with_day(market, zone)
    o = F.col("trade_timestamp")
    return m.groupBy("symbol", "day").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in MARKET_METRICS],
        F.max(o).alias("last_update"),
    )


def _day_change(trades: DataFrame, zone: str) -> DataFrame:
    """Per (symbol, day): diff_percentage and price of the day's latest row with a change."""
    t = _with_day(trades, zone)
    has = F.col("diff_percentage").isNotNull()
    return t.groupBy("symbol", "day").agg(
        F.max_by(F.struct("diff_percentage", "price"), F.when(has, F.col("trade_timestamp"))).alias("c")
    ).select("symbol", "day", F.col("c.diff_percentage").alias("diff_percentage"), F.col("c.price").alias("price"))


def market_breadth(trades: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per local day: symbols traded, and how many closed up, not up, or with no change known."""
    c = _day_change(trades, zone)
    x = F.col("diff_percentage")
    return c.groupBy("day").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(x >= F.lit(UP_THRESHOLD_PERCENT), 1)).alias("advancing"),
        F.count(F.when(x < F.lit(UP_THRESHOLD_PERCENT), 1)).alias("not_advancing"),
        F.count(F.when(x.isNull(), 1)).alias("unknown"),
    )


def top_movers(trades: DataFrame, k: int = 10, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per local day, the ``k`` symbols with the largest latest percent change.

    ``row_number() <= k`` plans as a partial per-partition top-k before the
    shuffle on day, so each map task sends at most k rows per day.
    """
    c = _day_change(trades, zone).filter(F.col("diff_percentage").isNotNull())
    w = Window.partitionBy("day").orderBy(F.col("diff_percentage").desc(), F.col("symbol").asc())
    ranked = c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "symbol", "diff_percentage", "price")
