"""Schemas and the positional field map of a quote frame."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a message-log record, as a Kafka source (or a replay folder) yields them.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The JSON envelope the producer wraps around every frame, read as a member of an array.
ENVELOPES_SCHEMA = "array<struct<timestamp: string, message: string>>"

FRAMES_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("message", T.StringType())]
)

# Quote-frame fields the jobs read: (zero-based position, column name, type).
# Position 0 is "S#<instrument id>"; the other positions are not read.
FRAME_FIELDS = [
    (1, "symbol", "string"),
    (2, "buy_price_1", "double"),
    (3, "buy_volume_1", "bigint"),
    (4, "buy_price_2", "double"),
    (5, "buy_volume_2", "bigint"),
    (6, "buy_price_3", "double"),
    (7, "buy_volume_3", "bigint"),
    (22, "sell_price_1", "double"),
    (23, "sell_volume_1", "bigint"),
    (24, "sell_price_2", "double"),
    (25, "sell_volume_2", "bigint"),
    (26, "sell_price_3", "double"),
    (27, "sell_volume_3", "bigint"),
    (42, "price", "double"),
    (43, "traded_volume", "bigint"),
    (44, "high", "double"),
    (46, "low", "double"),
    (47, "avg", "double"),
    (48, "buy", "double"),
    (50, "sell", "double"),
    (52, "diff_value", "double"),
    (53, "diff_percentage", "double"),
    (54, "total_volume", "bigint"),
    (55, "total_value", "bigint"),
    (59, "ceiling", "double"),
    (60, "floor", "double"),
    (61, "ref_price", "double"),
    (63, "session", "string"),
    (65, "room", "double"),
    (75, "open", "double"),
    (76, "close", "double"),
]

# A frame with fewer fields than this carries no session and cannot be stored.
MIN_STORED_FIELDS = 64

TICK_COLUMNS = ["partition", "offset", "event_ts", "trade_timestamp", "instrument_id"] + [
    name for _, name, _ in FRAME_FIELDS
]

# Order of ticks: receipt time, then log position.  Every "latest" and "first" uses it.
TICK_ORDER = ["event_ts", "partition", "offset"]

BUY_VOLUMES = ["buy_volume_1", "buy_volume_2", "buy_volume_3"]
SELL_VOLUMES = ["sell_volume_1", "sell_volume_2", "sell_volume_3"]
BOOK_COLUMNS = [
    "buy_price_1", "buy_volume_1", "buy_price_2", "buy_volume_2", "buy_price_3", "buy_volume_3",
    "sell_price_1", "sell_volume_1", "sell_price_2", "sell_volume_2", "sell_price_3", "sell_volume_3",
]

TRADES_COLUMNS = [
    "uuid", "trade_timestamp", "session", "symbol", "price", "traded_volume",
    "diff_percentage", "diff_value", "total_volume", "total_value",
]
ORDER_BOOK_COLUMNS = ["uuid", "trade_timestamp", "session", "symbol"] + BOOK_COLUMNS + [
    "buy_volume_depth_percentage", "sell_volume_depth_percentage",
]
MARKET_COLUMNS = ["uuid", "session", "trade_timestamp", "symbol", "high", "low", "avg", "open", "close"]
FOREIGN_FLOW_COLUMNS = ["uuid", "session", "trade_timestamp", "symbol", "room", "buy", "sell"]
DAILY_REFERENCE_COLUMNS = ["uuid", "day", "symbol", "ref_price", "floor", "ceiling"]
AGGREGATE_TRADES_COLUMNS = [
    "uuid", "ingest_time", "symbol", "session", "rolling_price", "rolling_diff_value",
    "rolling_diff_percentage", "rolling_buy_power", "rolling_sell_power", "rolling_volume", "rolling_total",
]
AGGREGATE_FOREIGN_COLUMNS = ["uuid", "ingest_time", "symbol", "session", "rolling_buy", "rolling_sell", "rolling_room"]
QUARANTINE_COLUMNS = ["partition", "offset", "reason", "value"]
