"""End-of-day report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import reports as rp
from tickwise.plans.serving import table as table_of


def daily_market_summary(spark: SparkSession, folder: str, tables_root: str | None = None) -> DataFrame:
    return rp.daily_market_summary(table_of(spark, folder, "market", tables_root))


def market_breadth(spark: SparkSession, folder: str, tables_root: str | None = None) -> DataFrame:
    return rp.market_breadth(table_of(spark, folder, "trades", tables_root))


def top_movers(spark: SparkSession, folder: str, k: int = 10, tables_root: str | None = None) -> DataFrame:
    return rp.top_movers(table_of(spark, folder, "trades", tables_root), k)
