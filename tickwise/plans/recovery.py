"""Bringing quarantined records into the serving tables once the dictionary knows their instruments."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import local_date
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import rolling
from tickwise.operators import tables as tb
from tickwise.plans import inputs
from tickwise.plans.catalog import create_tables
from tickwise.plans.decoding import rejected_records
from tickwise.plans.stores import refresh_symbol_dictionary
from tickwise.schema import QUARANTINE_COLUMNS
from tickwise.session import shared_dir, work_root
from tickwise.sources.catalog import WINDOW_COLUMNS, create_keyed_table, drop_table, table_folder
from tickwise.sources.store import append_rows


def create_quarantine(spark: SparkSession, folder: str, namespace: str) -> None:
    """Name the log's rejected records ``quarantine`` in ``namespace``.

    A record leaves the table when a row without a reason and with a higher revision is appended for it.
    """
    table = f"`{namespace}`.`quarantine`"
    drop_table(spark, table)
    path = os.path.join(work_root(spark, folder, "catalog"), f"{namespace}-{uuid.uuid4().hex}", "quarantine")
    rows = rejected_records(spark, folder).withColumn("revision", F.lit(0))
    create_keyed_table(spark, table, rows, path, QUARANTINE_COLUMNS, ["partition", "offset"], ["revision"], condition="reason IS NOT NULL")


def _touched_windows(ticks: DataFrame, length: str, slide: str) -> DataFrame:
    return ticks.select("symbol", F.window("event_ts", length, slide)["end"].alias("ingest_time")).distinct()


def recover_records(spark: SparkSession, namespace: str, log_ticks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Move quarantined records that ``dictionary`` can name into the tables of ``namespace``; returns them.

    ``log_ticks`` are the log's identified ticks under that dictionary; only the rolling windows that gained ticks are
    computed from them again.  All rows are appended, so readers see a key's winner at any moment, and a repeated run
    finds nothing left to recover.  Stored daily references stay as they are.
    """
    shared_dir(spark)
    name = lambda table: f"`{namespace}`.`{table}`"
    waiting = spark.table(name("quarantine")).where("reason = 'no_symbol'")
    records = waiting.select("partition", "offset", "value", F.lit(None).cast("timestamp").alias("timestamp"))
    ticks = idf.identified(idf.resolve_symbols(dec.decode_records(records), dictionary)).checkpoint()
    latest = tb.latest_priced(idf.priced(ticks))
    references = tb.daily_reference_rows(ticks).join(spark.table(name("daily_reference")).select("symbol", "day"), ["symbol", "day"], "left_anti")
    known = log_ticks.join(ticks.select("symbol").distinct(), "symbol", "left_semi")
    priced, with_room = tb.with_depth(idf.priced(known)), known.where("room is not null")
    trades = rolling.aggregate_trades_windows(inputs.distinct(priced.select(*rolling.TRADE_INPUTS))).join(
        _touched_windows(idf.priced(ticks), *rolling.TRADES_WINDOW), ["symbol", "ingest_time"], "left_semi"
    )
    foreign = rolling.aggregate_foreign_windows(inputs.distinct(with_room.select(*rolling.FOREIGN_INPUTS))).join(
        _touched_windows(ticks.where("room is not null"), *rolling.FOREIGN_WINDOW), ["symbol", "ingest_time"], "left_semi"
    )
    gained = {
        "trades": tb.trades_rows(latest), "order_book": tb.order_book_rows(latest), "market": tb.market_rows(latest),
        "foreign_flow": tb.foreign_flow_rows(ticks), "daily_reference": references,
        "aggregate_trades": rolling.stored_windows(trades, WINDOW_COLUMNS["aggregate_trades"]),
        "aggregate_foreign": rolling.stored_windows(foreign, WINDOW_COLUMNS["aggregate_foreign"]),
        # Last, so that a run that breaks off before is repeated whole.
        "quarantine": ticks.select(
            "partition", "offset", F.lit(None).cast("string").alias("reason"), F.lit(None).cast("binary").alias("value"),
            local_date(F.col("trade_timestamp")).alias("day"), F.lit(1).alias("revision"),
        ),
    }
    for table, rows in gained.items():
        append_rows(rows, table_folder(spark, name(table)))
    return ticks.select("partition", "offset", "instrument_id", "symbol", "trade_timestamp")


def replay_quarantine(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Recover what a refreshed dictionary can name; one row per recovered record.

    Without ``namespace`` the serving tables and the quarantine are first made anew, in a namespace of their own, with
    the folder's dictionary.
    """
    if namespace is None:
        namespace = "quotes_replay"
        create_tables(spark, folder, namespace)
        create_quarantine(spark, folder, namespace)
    dictionary = refresh_symbol_dictionary(spark, folder).select("symbol", "instrument_id")
    log_ticks = idf.identified(idf.resolve_symbols(dec.ticks_with(inputs.records(spark, folder)), dictionary))
    return recover_records(spark, namespace, log_ticks, dictionary)
