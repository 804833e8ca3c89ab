"""Market analysis over ticks: candles, order flow, volume profile and the sentiment gauge's record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, TRADING_PERIODS, local_date, local_time_of_day_seconds, trading_period
from tickwise.functions.labels import sentiment
from tickwise.operators.tables import with_depth
from tickwise.schema import TICK_ORDER

# Order flow looks for a trade's quote within its own stretch first, so that no task sorts a busy symbol's whole day.
QUOTE_STRETCH_SECONDS = 900
# Longest stretch of one symbol's seconds that a task sorts when it looks for later prices.
OUTLOOK_SECONDS = 86_400


def exact_sum(column: str | Column) -> Column:
    """Sum of whole numbers as a decimal, which damaged sizes of 19 digits cannot overflow."""
    return F.sum((F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)"))


def once_per_envelope(ticks: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and log position of each distinct envelope, at its least (partition, offset).

    ``ticks`` carry the envelope's bytes as ``value``.  Equal bytes decode to equal columns, so only their SHA-256 is
    shuffled.
    """
    hashed = ticks.select(*columns, F.struct("partition", "offset").alias("at"), F.sha2("value", 256).alias("envelope"))
    return hashed.groupBy(*columns, "envelope").agg(F.min("at").alias("at")).select(*columns, "at.partition", "at.offset")


def _order() -> Column:
    return F.struct(*TICK_ORDER)


def price_candles(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Open, high, low, close, volume and turnover per symbol and bar that has a tick.

    ``ticks`` are priced ticks, each envelope once.  Volume is null if no tick has a size or it exceeds a bigint.
    """
    bars = ticks.groupBy("symbol", F.window("event_ts", width).alias("bar")).agg(
        F.min_by("price", _order()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", _order()).alias("close"), exact_sum("traded_volume").try_cast("bigint").alias("volume"),
        F.sum(F.col("price") * F.col("traded_volume")).alias("turnover"),
    )
    return bars.select("symbol", F.col("bar.start").alias("bar_start"), "open", "high", "low", "close", "volume", "turnover")


def daily_order_flow(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Volume per symbol and local day that buyers or sellers started, by the best quotes before each trade.

    ``ticks`` are identified ticks, each envelope once; they are read twice, so pass a checkpointed table.  A quote is the
    latest earlier tick of the symbol and day with both best prices.  It is looked for in the trade's own quarter of an
    hour, then taken from the last earlier one that has any.
    """
    keys = ["symbol", "day"]
    both = F.col("buy_price_1").isNotNull() & F.col("sell_price_1").isNotNull()
    placed = ticks.select(
        "symbol", local_date(F.col("trade_timestamp"), zone).alias("day"), *TICK_ORDER, "price", "traded_volume",
        F.floor(F.unix_seconds("event_ts") / QUOTE_STRETCH_SECONDS).alias("stretch"),
        F.when(both, F.struct(F.col("buy_price_1").alias("bid"), F.col("sell_price_1").alias("ask"))).alias("book"),
    )
    last_of_stretch = placed.groupBy(*keys, "stretch").agg(
        F.max_by("book", F.when(F.col("book").isNotNull(), _order())).alias("book")
    )
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_stretch.select(*keys, "stretch", F.last("book", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy(*keys, "stretch").orderBy(*TICK_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    quoted = placed.withColumn("quote", F.last("book", ignorenulls=True).over(before))
    trades = quoted.where("price is not null and traded_volume is not null").join(carried, [*keys, "stretch"])
    quote = F.coalesce("quote", "carried")
    side = F.when(F.col("price") >= quote["ask"], "bought").when(F.col("price") <= quote["bid"], "sold").otherwise("undecided")
    sums = trades.withColumn("side", side).groupBy(*keys).agg(*[
        F.coalesce(exact_sum(F.when(F.col("side") == s, F.col("traded_volume"))), F.lit(0)).alias(s)
        for s in ("bought", "sold", "undecided")
    ])
    figures = {"bought": F.col("bought"), "sold": F.col("sold"), "undecided": F.col("undecided"), "net": F.col("bought") - F.col("sold")}
    return sums.select(*keys, *[c.try_cast("bigint").alias(name) for name, c in figures.items()])


def intraday_volume_profile(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Volume by symbol and minute of the morning and afternoon periods, all days together, and its share of the symbol's.

    ``ticks`` are trading-hours ticks with a size, each envelope once.  Shares are null where a sum exceeds a bigint or
    the symbol's volume is 0.
    """
    second, period = F.col("trade_timestamp"), trading_period(F.col("trade_timestamp"), zone)
    opens = [int(start[:2]) * 60 + int(start[3:]) for start, _ in TRADING_PERIODS]
    minute_of_day = F.floor(local_time_of_day_seconds(second, zone) / 60).cast("int")
    placed = ticks.select(
        "symbol", "traded_volume", local_date(second, zone).alias("day"),
        F.when(period == 0, "morning").otherwise("afternoon").alias("period"),
        (minute_of_day - F.when(period == 0, opens[0]).otherwise(opens[1])).alias("minute"),
    )
    per_day = placed.groupBy("symbol", "period", "minute", "day").agg(exact_sum("traded_volume").alias("volume"))
    minutes = per_day.groupBy("symbol", "period", "minute").agg(
        F.sum("volume").try_cast("bigint").alias("volume"), F.count("day").alias("days")
    )
    symbol = Window.partitionBy("symbol")
    total = exact_sum("volume").over(symbol).try_cast("bigint")
    complete = F.count("volume").over(symbol) == F.count(F.lit(1)).over(symbol)
    return minutes.withColumn("share", F.when(complete, F.try_divide(F.col("volume").cast("double"), total.cast("double"))))


def sentiment_backtest(latest: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """How prices moved after each Bear or Bull reading, per symbol and label.

    ``latest`` holds the priced tick that counts for each symbol and second.  A reading's later price is the last one
    within ``horizon_seconds`` after it; readings without one, or with price 0, are left out.
    """
    length = max(OUTLOOK_SECONDS, horizon_seconds)
    at = F.unix_seconds("trade_timestamp")
    stretch = F.floor(at / length)
    # The first seconds of a stretch are also what the end of the one before looks ahead to.
    stretches = F.when(F.pmod(at, F.lit(length)) < horizon_seconds, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    rows = with_depth(latest).select(
        "symbol", at.alias("at"), "price", sentiment(F.col("buy_volume_depth_percentage")).alias("sentiment"),
        stretch.alias("own"), F.explode(stretches).alias("stretch"),
    )
    ahead = Window.partitionBy("symbol", "stretch").orderBy("at").rangeBetween(1, horizon_seconds)
    readings = rows.withColumn("later", F.last("price").over(ahead)).where(
        "own = stretch and sentiment is not null and later is not null and price <> 0"
    )
    rose, fell = F.col("later") > F.col("price"), F.col("later") < F.col("price")
    right = F.when(F.col("sentiment") == "Bull", rose).otherwise(fell)
    return readings.groupBy("symbol", "sentiment").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.try_divide("later", "price")).alias("mean_ratio"),
        F.avg(right.cast("double")).alias("foretold"),
    )
