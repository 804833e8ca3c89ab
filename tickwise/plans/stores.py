"""Jobs that write or rewrite stored tables: archive, day backfill and store merges."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date
from tickwise.operators import merge as mg
from tickwise.operators import tables as tb
from tickwise.operators.decode import ticks_with
from tickwise.plans import inputs
from tickwise.plans.serving import serving_rows
from tickwise.schema import DAILY_REFERENCE_COLUMNS, TICK_COLUMNS, TRADES_COLUMNS
from tickwise.session import work_root
from tickwise.sources.feed import read_dictionary, table_path
from tickwise.sources.store import read_table, replace_days

SERVING_TABLES = ["trades", "order_book", "market", "foreign_flow"]


def archive_ticks(spark: SparkSession, identified_ticks: DataFrame, path: str,
                  days: Sequence[dt.date] | None = None, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Write identified ticks (one per distinct record) under their local day; rerun replaces only those days."""
    t = identified_ticks.select(*TICK_COLUMNS, local_date(F.col("trade_timestamp"), zone).alias("day"))
    if days is not None:
        t = t.filter(F.col("day").isin(list(days)))
    replace_days(spark, inputs.distinct(t), path, reads_target=False)
    written = spark.read.schema(t.schema).parquet(path)
    if days is not None:
        written = written.filter(F.col("day").isin(list(days)))
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def archive_decoded_ticks(spark: SparkSession, folder: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Archive identified ticks by trading day; returns rows written per day."""
    path = os.path.join(work_root(spark, folder, "archive"), "ticks")
    return archive_ticks(spark, inputs.identified_copies(spark, folder), path, days)


def backfill_day(
    spark: SparkSession, folder: str, day: dt.date, tables_root: str, zone: str = EXCHANGE_ZONE,
    archive: str | None = None,
) -> DataFrame:
    """Rebuild one local day of the four serving tables; other days stay untouched.

    The day's identified ticks come from the log, decoded once, or, given
    ``archive`` (an ``archive_decoded_ticks`` folder), from that day's archive
    partition alone, so a backfill reads one day instead of the whole log.  The
    ticks are persisted and every table is built from them, the three price
    tables from one shared latest-per-second reduction.
    """
    if archive is not None:
        day_ticks = spark.read.parquet(archive).filter(F.col("day") == F.lit(day)).select(*TICK_COLUMNS).persist()
    else:
        day_ticks = inputs.identified_copies(spark, folder).filter(
            local_date(F.col("trade_timestamp"), zone) == F.lit(day)
        ).persist()
    latest = tb.latest_priced(day_ticks.filter(F.col("price").isNotNull())).persist()
    rows = {
        "trades": tb.trades_rows(latest, zone),
        "order_book": tb.order_book_rows(latest, zone),
        "market": tb.market_rows(latest, zone),
        "foreign_flow": tb.foreign_flow_rows(day_ticks, zone),
    }
    counts = []
    for name in SERVING_TABLES:
        path = os.path.join(tables_root, name)
        # Written as that one partition, so a day without rows is emptied too.
        rows[name].drop("day").write.mode("overwrite").parquet(os.path.join(path, f"day={day}"))
        stored = spark.read.schema(rows[name].schema).parquet(path).filter(F.col("day") == F.lit(day))
        n = read_keyed_count(stored, tb.SERVING_KEY)
        counts.append((name, n))
    latest.unpersist()
    day_ticks.unpersist()
    return spark.createDataFrame(counts, "table_name string, day_rows bigint")


def read_keyed_count(stored: DataFrame, keys: list[str]) -> int:
    """Rows of a stored day with the key rule applied (distinct keys)."""
    return stored.select(*keys).distinct().count()


def backfill_serving_day(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Backfill ``day`` (default: the log's latest trading day) into the serving tables."""
    if day is None:
        latest = inputs.identified_copies(spark, folder).agg(F.max(local_date(F.col("trade_timestamp")))).first()[0]
        day = latest if latest is not None else dt.date(1970, 1, 1)
    return backfill_day(spark, folder, day, work_root(spark, folder, "serving"))


def _working_copy(spark: SparkSession, source: str, path: str, prepare) -> None:
    """Seed a writable, day-partitioned copy of a read-only store snapshot once."""
    if read_table(spark, path) is None:
        prepare(spark.read.parquet(source)).write.partitionBy("day").parquet(path)


def upsert_trades(spark: SparkSession, store_path: str, new_rows: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Merge trades into the store in place; rows with a key present in ``new_rows`` are replaced.

    Only the local days that ``new_rows`` touches are read and rewritten.
    """
    new_rows = new_rows.select(*TRADES_COLUMNS).withColumn("day", local_date(F.col("trade_timestamp"), zone)).persist()
    touched = [r.day for r in new_rows.select("day").distinct().collect()]
    stored = spark.read.parquet(store_path).filter(F.col("day").isin(touched))
    merged = mg.upsert(stored, new_rows, tb.SERVING_KEY, TRADES_COLUMNS + ["day"])
    replace_days(spark, merged, store_path)
    new_rows.unpersist()
    return spark.read.parquet(store_path).select(*TRADES_COLUMNS)


def upsert_trade_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trades built from the log into a working copy of the trade store."""
    path = os.path.join(work_root(spark, folder, "stores"), "trade_store")
    _working_copy(
        spark, table_path(folder, "trade_store"), path,
        lambda s: mg.widen_trade_store(s).withColumn("day", local_date(F.col("trade_timestamp"))),
    )
    new_rows = serving_rows(spark, folder, "trades")
    return upsert_trades(spark, path, new_rows)


def merge_references(spark: SparkSession, store_path: str, new_rows: DataFrame) -> DataFrame:
    """Add reference rows for (symbol, day) keys the store lacks; stored rows never change."""
    new_rows = new_rows.select(*DAILY_REFERENCE_COLUMNS).persist()
    touched = [r.day for r in new_rows.select("day").distinct().collect()]
    stored = spark.read.parquet(store_path).filter(F.col("day").isin(touched))
    merged = mg.upsert(stored, new_rows, tb.REFERENCE_KEY, DAILY_REFERENCE_COLUMNS, new_wins=False)
    replace_days(spark, merged, store_path)
    new_rows.unpersist()
    return spark.read.parquet(store_path).select(*DAILY_REFERENCE_COLUMNS)


def merge_reference_store(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(work_root(spark, folder, "stores"), "reference_store")
    _working_copy(spark, table_path(folder, "reference_store"), path, mg.widen_reference_store)
    return merge_references(spark, path, serving_rows(spark, folder, "daily_reference"))


def audit_trade_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and symbol, what the trade store lacks, adds or holds differently from the log: which days need a backfill."""
    return mg.audit_trades(spark.read.parquet(table_path(folder, "trade_store")), serving_rows(spark, folder, "trades"))


def refresh_symbol_dictionary(spark: SparkSession, folder: str, dictionary_path: str | None = None) -> DataFrame:
    """Add newly listed instruments to the dictionary and write it for the next run.

    ``dictionary_path`` names the dictionary to start from, by default the folder's own.  Every run writes a
    folder of its own; ``refreshed_dictionary_path`` names the newest.
    """
    dictionary = read_dictionary(spark, dictionary_path) if dictionary_path else inputs.dictionary(spark, folder)
    ticks = ticks_with(inputs.records(spark, folder)).where("symbol is not null and session is not null and event_ts is not null")
    path = os.path.join(work_root(spark, folder, "dictionaries"), f"run={time.time_ns()}")
    refreshed = mg.refresh_dictionary(dictionary, ticks).checkpoint()
    refreshed.write.parquet(path)
    return refreshed


def refreshed_dictionary_path(spark: SparkSession, folder: str) -> str:
    """Where the latest ``refresh_symbol_dictionary`` run over ``folder`` wrote its dictionary."""
    root = work_root(spark, folder, "dictionaries")
    return os.path.join(root, f"run={spark.read.parquet(root).agg(F.max('run')).first()[0]}")
