"""Serving tables built from ticks: trades, order book, market, foreign flow, daily reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.functions.labels import depth_percentages
from tickwise.functions.latest import latest_per_key
from tickwise.functions.parse import row_uuid
from tickwise.schema import (
    BUY_VOLUMES,
    DAILY_REFERENCE_COLUMNS,
    FOREIGN_FLOW_COLUMNS,
    MARKET_COLUMNS,
    ORDER_BOOK_COLUMNS,
    SELL_VOLUMES,
    TICK_ORDER,
    TRADES_COLUMNS,
)

SERVING_KEY = ["symbol", "trade_timestamp"]
REFERENCE_KEY = ["symbol", "day"]

# What each serving table stores besides its published columns: the tick-order
# columns that decide which row wins its key, and the partition column.
STORED_EXTRA = ["event_ts", "partition", "offset", "day"]


def with_depth(ticks: DataFrame) -> DataFrame:
    buy, sell = depth_percentages(BUY_VOLUMES, SELL_VOLUMES)
    return ticks.withColumn("buy_volume_depth_percentage", buy).withColumn("sell_volume_depth_percentage", sell)


def book_depth(priced_ticks: DataFrame) -> DataFrame:
    """Depth percentages of every priced tick, before the one-per-second reduction."""
    return with_depth(priced_ticks).select(
        "partition", "offset", "symbol", "trade_timestamp",
        "buy_volume_depth_percentage", "sell_volume_depth_percentage",
    )


def latest_priced(priced_ticks: DataFrame) -> DataFrame:
    """The last priced tick of each (symbol, second), whole row: shared by trades, order book, market."""
    return latest_per_key(priced_ticks, SERVING_KEY, TICK_ORDER)


def _stored(df: DataFrame, columns: list[str], zone: str) -> DataFrame:
    return df.select(
        row_uuid(F.col("partition"), F.col("offset")).alias("uuid"),
        *[c for c in columns if c != "uuid"],
        *STORED_EXTRA[:3],
        local_date(F.col("trade_timestamp"), zone).alias("day"),
    )


def trades_rows(latest: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    return _stored(latest, TRADES_COLUMNS, zone)


def order_book_rows(latest: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    return _stored(with_depth(latest), ORDER_BOOK_COLUMNS, zone)


def market_rows(latest: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    return _stored(latest, MARKET_COLUMNS, zone)


def foreign_flow_rows(identified_ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """The last tick carrying a room per (symbol, second); no price needed."""
    with_room = identified_ticks.filter(F.col("room").isNotNull())
    return _stored(latest_per_key(with_room, SERVING_KEY, TICK_ORDER), FOREIGN_FLOW_COLUMNS, zone)


def reference_candidates(identified_ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Ticks that can fix a day's reference: all three of ref_price, floor and ceiling present."""
    return identified_ticks.filter(
        F.col("ref_price").isNotNull() & F.col("floor").isNotNull() & F.col("ceiling").isNotNull()
    ).select(
        "symbol", local_date(F.col("trade_timestamp"), zone).alias("day"),
        "ref_price", "floor", "ceiling", *TICK_ORDER,
    )


def daily_reference_rows(identified_ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per (symbol, local day) the first qualifying tick's reference, floor and ceiling."""
    first = latest_per_key(reference_candidates(identified_ticks, zone), REFERENCE_KEY, TICK_ORDER, earliest=True)
    return first.select(
        row_uuid(F.col("symbol"), F.col("day")).alias("uuid"),
        *DAILY_REFERENCE_COLUMNS[1:],
        *TICK_ORDER,
    )


def limit_alert_rows(priced_ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """The first tick per (symbol, local day, side) whose price equals the ceiling or floor it carries."""
    sides = F.array_compact(F.array(*[F.when(F.col("price") == F.col(side), side) for side in ("ceiling", "floor")]))
    reached = priced_ticks.select(
        "symbol", local_date(F.col("trade_timestamp"), zone).alias("day"), F.explode(sides).alias("side"), "price", *TICK_ORDER
    )
    return latest_per_key(reached, ["symbol", "day", "side"], TICK_ORDER, earliest=True)


def published(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns)
