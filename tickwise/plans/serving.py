"""Jobs that build and write the serving tables from the whole log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions.clock import EXCHANGE_ZONE
from tickwise.functions.latest import latest_per_key
from tickwise.operators import tables as tb
from tickwise.operators.merge import upsert
from tickwise.plans import inputs
from tickwise.schema import (
    DAILY_REFERENCE_COLUMNS,
    FOREIGN_FLOW_COLUMNS,
    MARKET_COLUMNS,
    ORDER_BOOK_COLUMNS,
    TICK_ORDER,
    TRADES_COLUMNS,
)
from tickwise.session import work_root
from tickwise.sources.catalog import TABLE_COLUMNS
from tickwise.sources.store import merge_rows, read_table, replace_days

# Published columns and key of each serving table.
TABLES = {
    "trades": (TRADES_COLUMNS, tb.SERVING_KEY),
    "order_book": (ORDER_BOOK_COLUMNS, tb.SERVING_KEY),
    "market": (MARKET_COLUMNS, tb.SERVING_KEY),
    "foreign_flow": (FOREIGN_FLOW_COLUMNS, tb.SERVING_KEY),
    "daily_reference": (DAILY_REFERENCE_COLUMNS, tb.REFERENCE_KEY),
}


def serving_rows(spark: SparkSession, folder: str, name: str, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Stored rows (published columns, tick order, day) of one serving table built from the log."""
    if name == "foreign_flow":
        return tb.foreign_flow_rows(inputs.identified_copies(spark, folder), zone)
    if name == "daily_reference":
        return tb.daily_reference_rows(inputs.identified_copies(spark, folder), zone)
    latest = inputs.latest_priced_ticks(spark, folder)
    build = {"trades": tb.trades_rows, "order_book": tb.order_book_rows, "market": tb.market_rows}[name]
    return build(latest, zone)


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    return os.path.join(work_root(spark, folder, "serving"), name)


def read_serving(spark: SparkSession, path: str, name: str, keep_day: bool = False) -> DataFrame | None:
    """A stored serving table with one row per key.

    ``day`` is a function of the key's second, so it joins the key rule's
    partitioning: a day predicate on the result is pushed below the rule and
    prunes the table's day partitions.
    """
    stored = read_table(spark, path, f"{TABLE_COLUMNS[name]}, day DATE")
    return None if stored is None else one_row_per_key(stored, name, keep_day)


def one_row_per_key(stored: DataFrame, name: str, keep_day: bool = False) -> DataFrame:
    """The published columns of a serving table's stored rows under its key rule."""
    columns, key = TABLES[name]
    keys = key if "day" in key else [*key, "day"]
    df = latest_per_key(stored, keys, TICK_ORDER, earliest=name == "daily_reference")
    return df.select(*columns, "day") if keep_day and "day" not in columns else df.select(*columns)


def write_serving(spark: SparkSession, rows: DataFrame, path: str, name: str) -> DataFrame:
    """Merge ``rows`` into the stored table by key and return them with their published columns."""
    columns, key = TABLES[name]
    return merge_rows(spark, rows, path, key).select(*columns)


def _build_and_write(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows = serving_rows(spark, folder, name)
    return write_serving(spark, rows, table_path(spark, folder, name), name)


def trades_table(spark: SparkSession, folder: str) -> DataFrame:
    """One trade row per symbol and second; written to the ``trades`` serving table."""
    return _build_and_write(spark, folder, "trades")


def order_book_table(spark: SparkSession, folder: str) -> DataFrame:
    return _build_and_write(spark, folder, "order_book")


def market_table(spark: SparkSession, folder: str) -> DataFrame:
    return _build_and_write(spark, folder, "market")


def foreign_flow_table(spark: SparkSession, folder: str) -> DataFrame:
    return _build_and_write(spark, folder, "foreign_flow")


def keep_first_seen(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write daily reference rows without changing any (symbol, day) the table already holds."""
    existing = read_table(spark, path, rows.schema)
    if existing is None:
        replace_days(spark, rows, path, reads_target=False)
    else:
        rows = rows.persist()
        touched = [r.day for r in rows.select("day").distinct().collect()]
        stored = existing.filter(existing["day"].isin(touched))
        columns = [*DAILY_REFERENCE_COLUMNS, *TICK_ORDER]
        replace_days(spark, upsert(stored, rows, tb.REFERENCE_KEY, columns, new_wins=False), path)
        rows.unpersist()
    return read_serving(spark, path, "daily_reference")


def daily_reference_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's reference, floor and ceiling per local day, fixed at first sight.

    Written to the ``daily_reference`` table, where a (symbol, day) row, once
    stored, is never changed.
    """
    rows = serving_rows(spark, folder, "daily_reference")
    return keep_first_seen(spark, rows, table_path(spark, folder, "daily_reference"))


def built(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A serving table computed from the log in-plan (published columns), without writing it."""
    columns, _ = TABLES[name]
    return serving_rows(spark, folder, name).select(*columns)


def table(spark: SparkSession, folder: str, name: str, tables_root: str | None = None, keep_day: bool = False) -> DataFrame:
    """A serving table: read from ``tables_root`` (key rule applied) when given, else built from the log.

    With ``keep_day`` a stored table keeps its partition column, so that a condition on the day prunes files.
    """
    if tables_root is None:
        return built(spark, folder, name)
    stored = read_serving(spark, os.path.join(tables_root, name), name, keep_day)
    if stored is None:
        raise FileNotFoundError(f"no stored {name} table under {tables_root}")
    return stored
