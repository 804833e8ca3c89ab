"""Dashboard classifications: change direction, book depth and sentiment."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds at which the price panels turn green: percent change and change value.
UP_THRESHOLD_PERCENT = 0.0001
UP_THRESHOLD_VALUE = 0.00001


def direction(x: Column, threshold: float) -> Column:
    """'up' from the threshold on, 'not_up' below it, null for null."""
    return F.when(x >= F.lit(threshold), "up").when(x < F.lit(threshold), "not_up")


def sentiment(depth: Column) -> Column:
    """Buy depth [0, 50] is 'Bear', (50, 100] is 'Bull'; exactly 50 is 'Bear'."""
    return F.when(depth.between(0, 50), "Bear").when((depth > 50) & (depth <= 100), "Bull")


def depth_percentages(buy_volumes: list[str], sell_volumes: list[str]) -> tuple[Column, Column]:
    """Buy and sell share of the visible book volume, in percent.

    Both are null when any level's volume is null (a missing level is never read
    as 0) or when the book is empty.
    """
    # Three damaged sizes of 19 digits overflow a bigint sum, but not a decimal one.
    b, s = (reduce(add, [F.col(c).cast("decimal(20,0)") for c in volumes]) for volumes in (buy_volumes, sell_volumes))
    total = (b + s).cast("double")
    buy = F.try_divide(b.cast("double"), total) * F.lit(100.0)
    sell = F.try_divide(s.cast("double"), total) * F.lit(100.0)
    return buy, sell
