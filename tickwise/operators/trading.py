"""What ticks tell about trading itself: volume the feed missed, the cost of a quote, unusual volume, common movement.

A busy symbol's day is never sorted by one task: rows are ordered within stretches of a quarter of an hour, and what comes
before or after a stretch is carried over from small per-stretch rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, TRADING_PERIODS, local_date, local_micros, trading_period
from tickwise.schema import TICK_ORDER

STRETCH_SECONDS = 900
_WHOLE = "decimal(20,0)"


def _stretch(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / STRETCH_SECONDS)


def missed_trades(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Ticks whose reported day volume grew by more than their own size: trades in between were not received.

    ``ticks`` are identified ticks with a day volume, each envelope once; they are read twice, so pass a checkpointed
    table.  ``missed_from`` is the time of the tick before, null for the day's first.
    """
    keys = ["symbol", "day", "stretch"]
    volume = F.col("total_volume").cast(_WHOLE)
    placed = ticks.withColumns({"day": local_date(F.col("trade_timestamp"), zone), "stretch": _stretch("event_ts"), "volume": volume})
    earlier = Window.partitionBy("symbol", "day").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*keys).agg(F.max("volume").alias("top"), F.max("event_ts").alias("last")).select(
        *keys, F.max("top").over(earlier).alias("top"), F.max("last").over(earlier).alias("last")
    )
    before = Window.partitionBy(*keys).orderBy(*TICK_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    known = placed.withColumns({"top_before": F.max("volume").over(before), "last_before": F.max("event_ts").over(before)}).join(carried, keys)
    explained = F.coalesce(F.greatest("top_before", "top"), F.lit(0)) + F.coalesce(F.col("traded_volume").cast(_WHOLE), F.lit(0))
    return known.withColumn("missed", F.col("volume") - explained).where("missed > 0").select(
        "partition", "offset", "symbol", "day", F.coalesce("last_before", "last").alias("missed_from"),
        F.col("event_ts").alias("missed_until"), F.col("missed").try_cast("bigint").alias("missed_volume"),
    )


def quoted_spread(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per symbol and day, how long quotes stood and the mean gap between best bid and ask over that time.

    ``ticks`` are identified ticks, each envelope once; they are read twice, so pass a checkpointed table.  A quote has both
    best prices above 0 and stands until the symbol's next one in the same trading period, or until that ends.
    """
    keys = ["symbol", "day", "period", "stretch"]
    at, day_micros = local_micros(F.col("event_ts"), zone), 86_400_000_000
    closes = [(int(end[:2]) * 3600 + int(end[3:]) * 60) * 1_000_000 for _, end in TRADING_PERIODS]
    quotes = ticks.where("buy_price_1 > 0 and sell_price_1 > 0").select(
        "symbol", local_date(F.col("event_ts"), zone).alias("day"), trading_period(F.col("event_ts"), zone).alias("period"),
        _stretch("event_ts").alias("stretch"), *TICK_ORDER, at.alias("at"), F.expr("(sell_price_1 - buy_price_1) / ((sell_price_1 + buy_price_1) / 2)").alias("gap"),
    ).where("period is not null")
    later = Window.partitionBy("symbol", "day", "period").orderBy("stretch").rowsBetween(1, Window.unboundedFollowing)
    carried = quotes.groupBy(*keys).agg(F.min("at").alias("first")).select(*keys, F.min("first").over(later).alias("next_stretch"))
    close = F.col("at") - F.pmod("at", F.lit(day_micros)) + F.get(F.array(*map(F.lit, closes)), F.col("period"))
    following = F.lead("at").over(Window.partitionBy(*keys).orderBy(*TICK_ORDER))
    stood = quotes.withColumn("following", following).join(carried, keys).withColumn(
        "stood", (F.coalesce("following", "next_stretch", close) - F.col("at")).cast("double") / 1e6
    )
    return stood.groupBy("symbol", "day").agg(
        F.sum("stood").alias("quoted_seconds"), F.try_divide(F.sum(F.col("gap") * F.col("stood")), F.sum("stood")).alias("mean_spread")
    )


def unusual_volume(trades: DataFrame, days: int = 5, factor: float = 3, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per symbol and day, the first second at which its volume so far was ``factor`` times the usual one or more.

    The usual volume is the mean, over the symbol's latest ``days`` earlier days with trades, of the volume reached by the
    same time of day.  ``trades`` holds one row per symbol and second, which bounds every group.
    """
    own_day = local_date(F.col("trade_timestamp"), zone)
    time = F.pmod(local_micros(F.col("trade_timestamp"), zone), F.lit(86_400_000_000))
    rows = trades.where("total_volume is not null").select("symbol", "trade_timestamp", "total_volume", own_day.alias("day"), time.alias("time"))
    ranked = rows.select("symbol", "day").distinct().withColumn("nth", F.row_number().over(Window.partitionBy("symbol").orderBy("day")))
    # Each row also takes part in the days that look back on it, ``back`` days later.
    shown = rows.join(ranked, ["symbol", "day"]).withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days)))).select(
        "symbol", (F.col("nth") + F.col("back")).alias("nth"), "back", "time", "trade_timestamp", F.col("total_volume").cast(_WHOLE).alias("volume")
    )
    so_far = Window.partitionBy("symbol", "nth").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = [F.coalesce(F.last(F.when(F.col("back") == k, F.col("volume")), ignorenulls=True).over(so_far), F.lit(0)) for k in range(1, days + 1)]
    usual = shown.withColumn("usual", sum(earlier[1:], earlier[0])).where("back = 0").withColumn("n", F.least(F.col("nth") - 1, F.lit(days)))
    limit = F.lit(Decimal(str(factor))) * F.col("usual")
    first = usual.where((F.col("usual") > 0) & (F.col("n") * F.col("volume") >= limit)).groupBy("symbol", "nth").agg(
        F.min_by(F.struct("trade_timestamp", "volume", "usual", "n"), "time").alias("first")
    )
    return first.select(
        "symbol", local_date(F.col("first.trade_timestamp"), zone).alias("day"), F.col("first.trade_timestamp").alias("reached_at"),
        F.col("first.volume").cast("bigint").alias("total_volume"), (F.col("first.usual").cast("double") / F.col("first.n")).alias("usual_volume"),
    )


def interval_returns(ticks: DataFrame, step_seconds: int = 300, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """``symbol, moment, change``: each symbol's relative price change over every step of a trading period.

    Moments are the multiples of the step since the epoch.  A price at a moment is that of the day's last tick before it.
    """
    order, shift = F.struct(*TICK_ORDER), F.floor((local_micros(F.col("event_ts"), zone) - F.unix_micros("event_ts")) / 1_000_000)
    moment = (F.floor(F.unix_seconds("event_ts") / step_seconds) + 1) * step_seconds
    last = ticks.groupBy("symbol", local_date(F.col("event_ts"), zone).alias("day"), moment.alias("moment")).agg(
        F.max_by("price", order).alias("price"), F.min(shift).alias("shift")
    )
    # One list per symbol and day: it has a price for each step with a tick.
    daily = last.groupBy("symbol", "day", "shift").agg(F.map_from_entries(F.collect_list(F.struct("moment", "price"))).alias("prices"))
    midnight = F.unix_date("day") * F.lit(86_400).cast("long") - F.col("shift")
    clock = lambda text: int(text[:2]) * 3600 + int(text[3:]) * 60
    opened, closed = midnight + clock(TRADING_PERIODS[0][0]), midnight + clock(TRADING_PERIODS[-1][1])
    moments = F.sequence((F.ceil(opened / step_seconds) * step_seconds).cast("long"), closed.cast("long"), F.lit(step_seconds).cast("long"))
    grid = daily.select("symbol", "day", midnight.alias("midnight"), "prices", F.explode(moments).alias("moment"))
    day = Window.partitionBy("symbol", "day").orderBy("moment")
    priced = grid.withColumn("price", F.last(F.element_at("prices", F.col("moment")), ignorenulls=True).over(day))
    priced = priced.withColumn("before", F.lag("price").over(day))
    time = F.col("moment") - F.col("midnight")
    inside = [(time - step_seconds >= clock(start)) & (time <= clock(end)) for start, end in TRADING_PERIODS]
    in_period = inside[0]
    for other in inside[1:]:
        in_period = in_period | other
    return priced.where(in_period & (F.col("before") != 0) & F.col("price").isNotNull()).select("symbol", "moment", (F.col("price") / F.col("before") - 1).alias("change"))


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson's correlation of the changes of every two symbols with two or more common moments.

    ``returns`` is ``interval_returns``, read twice.  The result has a row for every two symbols by its nature; sums for
    them are combined before they are shuffled.
    """
    a, b = (returns.select(F.col("symbol").alias(f"symbol_{x}"), "moment", F.col("change").alias(x)) for x in "ab")
    # Unlike corr, this gives null for changes that are all equal, also under ANSI rules.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = a.join(b, "moment").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("moments"), correlation.alias("correlation"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("both_move"),
    )
    return pairs.where("moments >= 2").select("symbol_a", "symbol_b", "moments", F.when(F.col("both_move"), F.col("correlation")).alias("correlation"))
