"""Merging newly built rows into stores left by earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.functions.latest import latest_per_key
from tickwise.schema import DAILY_REFERENCE_COLUMNS, TICK_ORDER, TRADES_COLUMNS

_TRADE_TYPES = {
    "uuid": "string", "trade_timestamp": "timestamp", "session": "string", "symbol": "string",
    "price": "double", "traded_volume": "bigint", "diff_percentage": "double", "diff_value": "double",
    "total_volume": "bigint", "total_value": "bigint",
}
_REFERENCE_TYPES = {"uuid": "string", "symbol": "string", "ref_price": "double", "floor": "double", "ceiling": "double"}


def widen_trade_store(store: DataFrame) -> DataFrame:
    """Stored trades with 32-bit ints widened to BIGINT and floats to DOUBLE."""
    return store.select(*[F.col(c).cast(_TRADE_TYPES[c]).alias(c) for c in TRADES_COLUMNS])


def widen_reference_store(store: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Stored reference rows with the day instant turned into the exchange-local date."""
    cols = {c: F.col(c).cast(t) for c, t in _REFERENCE_TYPES.items()}
    cols["day"] = local_date(F.col("day"), zone)
    return store.select(*[cols[c].alias(c) for c in DAILY_REFERENCE_COLUMNS])


def _close(a: Column, b: Column) -> Column:
    """Equal within one part in a million, as 32-bit floats are; two nulls are equal."""
    return F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-6, a.isNull() & b.isNull())


def _same_count(stored: Column, logged: Column) -> Column:
    """Equal whole numbers; a stored null stands for one that does not fit 32 bits."""
    beyond = stored.isNull() & ~logged.between(-(2**31), 2**31 - 1)
    return stored.eqNullSafe(logged) | F.coalesce(beyond, F.lit(False))


def audit_trades(store: DataFrame, logged: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per local day and symbol, how stored trades differ from the logged ones, matched on symbol and second.

    ``logged`` holds one row per key; ``store`` may repeat keys.
    """
    key = ["symbol", "trade_timestamp"]
    s = F.struct(*[F.col(c) for c in TRADES_COLUMNS if c not in key])
    both = widen_trade_store(store).select(*key, s.alias("s")).join(logged.select(*key, s.alias("l")), key, "full")
    same = F.lit(True)
    for c in ("session", "price"):
        same &= F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
    for c in ("diff_percentage", "diff_value"):
        same &= _close(F.col(f"s.{c}"), F.col(f"l.{c}"))
    for c in ("traded_volume", "total_volume", "total_value"):
        same &= _same_count(F.col(f"s.{c}"), F.col(f"l.{c}"))
    per_key = both.groupBy(*key).agg(
        F.count("l").alias("logged"), F.count("s").alias("stored"), F.max(F.col("s").isNotNull() & F.col("l").isNotNull() & ~same).alias("different")
    )
    in_log, in_store = F.col("logged") > 0, F.col("stored") > 0
    return per_key.groupBy(local_date(F.col("trade_timestamp"), zone).alias("day"), "symbol").agg(
        F.count_if(in_log).alias("logged"), F.count_if(in_store).alias("stored"),
        F.count_if(in_log & ~in_store).alias("missing"), F.count_if(in_store & ~in_log).alias("extra"),
        F.count_if("different").alias("different"), F.sum(F.greatest(F.col("stored") - 1, F.lit(0))).alias("repeated"),
    )


def refresh_dictionary(dictionary: DataFrame, ticks: DataFrame) -> DataFrame:
    """The dictionary with instruments that only the feed knows, each under the symbol of its latest tick.

    ``ticks`` carry their own symbol, a session and a receipt time.  Known ids and symbols are left alone; if several new
    ids share a symbol, the one seen last gets it.
    """
    order = F.struct(*TICK_ORDER)
    unknown = ticks.where("instrument_id <> ''").join(dictionary.select("instrument_id"), "instrument_id", "left_anti")
    latest = unknown.groupBy("instrument_id").agg(F.max_by("symbol", order).alias("symbol"), F.max(order).alias("seen"))
    new = latest.join(dictionary.select("symbol"), "symbol", "left_anti").groupBy("symbol").agg(
        F.max_by("instrument_id", "seen").alias("instrument_id")
    )
    return dictionary.select("symbol", "instrument_id", F.lit("dictionary").alias("source")).unionByName(
        new.withColumn("source", F.lit("feed"))
    )


def upsert(store: DataFrame, new_rows: DataFrame, keys: list[str], columns: list[str], new_wins: bool = True) -> DataFrame:
    """One row per key found in either input; new rows win (or stored rows, with ``new_wins=False``).

    A single shuffle on the key: both inputs are unioned with a priority and the
    winner kept per key.  ``uuid`` breaks ties between duplicate stored keys.
    """
    new_rank, old_rank = (1, 0) if new_wins else (0, 1)
    both = store.select(*columns, F.lit(old_rank).alias("_prio")).unionByName(
        new_rows.select(*columns, F.lit(new_rank).alias("_prio"))
    )
    return latest_per_key(both, keys, ["_prio", "uuid"]).drop("_prio")
