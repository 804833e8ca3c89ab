"""Rolling-window jobs and their warm-up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import local_date
from tickwise.operators import rolling as r
from tickwise.operators.tables import with_depth
from tickwise.plans import inputs
from tickwise.session import work_root
from tickwise.sources.store import merge_rows


def _trade_window_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced ticks with depth: every tick counts, each record once."""
    return inputs.distinct(with_depth(inputs.priced_copies(spark, folder)).select(*r.TRADE_INPUTS))


def _foreign_window_inputs(spark: SparkSession, folder: str) -> DataFrame:
    ticks = inputs.identified_copies(spark, folder).filter(F.col("room").isNotNull())
    return inputs.distinct(ticks.select(*r.FOREIGN_INPUTS))


def _write_windows(spark: SparkSession, folder: str, name: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Merge windows into a table partitioned by the local day of ``ingest_time``; a rerun replaces equal keys."""
    path = os.path.join(work_root(spark, folder, "rolling"), name)
    rows = rows.withColumn("day", local_date(F.col("ingest_time")))
    return merge_rows(spark, rows, path, ["symbol", "ingest_time"]).select(*columns)


def aggregate_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 10-second trade measures every 5 seconds, written to the ``aggregate_trades`` table."""
    rows = r.trades_published(r.aggregate_trades_windows(_trade_window_inputs(spark, folder)))
    return _write_windows(spark, folder, "aggregate_trades", rows, r.AGGREGATE_TRADES_COLUMNS)


def aggregate_foreign(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 60-second foreign measures every 30 seconds, written to the ``aggregate_foreign`` table."""
    rows = r.foreign_published(r.aggregate_foreign_windows(_foreign_window_inputs(spark, folder)))
    return _write_windows(spark, folder, "aggregate_foreign", rows, r.AGGREGATE_FOREIGN_COLUMNS)


def session_starts(spark: SparkSession, folder: str) -> DataFrame:
    return r.session_starts(inputs.priced_copies(spark, folder))


def aggregate_trades_after_warmup(spark: SparkSession, folder: str, warmup_seconds: int = r.TRADES_WARMUP_SECONDS) -> DataFrame:
    ticks = _trade_window_inputs(spark, folder)
    kept = r.windows_after_warmup(ticks, *r.TRADES_WINDOW, r.trade_measures(), warmup_seconds)
    return r.trades_published(r.finish_trades(kept))


def aggregate_foreign_after_warmup(spark: SparkSession, folder: str, warmup_seconds: int = r.FOREIGN_WARMUP_SECONDS) -> DataFrame:
    ticks = _foreign_window_inputs(spark, folder)
    kept = r.windows_after_warmup(ticks, *r.FOREIGN_WINDOW, r.foreign_measures(), warmup_seconds)
    return r.foreign_published(kept)
