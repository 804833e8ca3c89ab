"""Shared first steps of every job: load the inputs and decode the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.decode import distinct_records, ticks_with
from tickwise.operators.identify import identified, priced, resolve_symbols
from tickwise.operators.tables import latest_priced
from tickwise.sources.feed import read_dictionary, read_feed, read_watchlist, table_path


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "feed_records"))


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_dictionary(spark, table_path(folder, "symbol_dictionary"))


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_watchlist(spark, table_path(folder, "watchlist"))


def tick_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote frame as a typed tick with its symbol resolved; repeated copies kept.

    Jobs that reduce by key (latest per second, first per day, min/max) are
    indifferent to identical copies, so they skip the de-duplication shuffle.
    """
    return resolve_symbols(ticks_with(records(spark, folder)), dictionary(spark, folder))


def identified_copies(spark: SparkSession, folder: str) -> DataFrame:
    return identified(tick_copies(spark, folder))


def priced_copies(spark: SparkSession, folder: str) -> DataFrame:
    return priced(identified_copies(spark, folder))


def latest_priced_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return latest_priced(priced_copies(spark, folder))


def distinct(df: DataFrame) -> DataFrame:
    return distinct_records(df)
