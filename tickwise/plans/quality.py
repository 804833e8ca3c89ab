"""Data-quality jobs over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import quality as q
from tickwise.plans import inputs


def feed_outcome_counts(spark: SparkSession, folder: str, zone: str = EXCHANGE_ZONE) -> DataFrame:
    summary = dec.record_summary(inputs.records(spark, folder))
    outcomes = idf.with_outcome(idf.resolve_symbols(summary, inputs.dictionary(spark, folder)))
    return q.feed_outcome_counts(outcomes, zone)


def feed_silence_gaps(spark: SparkSession, folder: str, threshold_seconds: float = 120.0) -> DataFrame:
    ticks = dec.ticks_with(inputs.records(spark, folder)).select("event_ts")
    return q.feed_silence_gaps(ticks, threshold_seconds)


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    ticks = dec.ticks_with(inputs.records(spark, folder)).select("partition", "offset", "event_ts", "kafka_ts")
    distinct = ticks.filter(F.col("event_ts").isNotNull()).dropDuplicates(["partition", "offset"])
    return q.arrival_delay_quantiles(distinct)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return q.redelivered_records(inputs.records(spark, folder))


def daily_volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    ticks = dec.ticks_with(inputs.records(spark, folder), keep=("value",))
    priced = idf.priced(idf.identified(idf.resolve_symbols(ticks, inputs.dictionary(spark, folder))))
    return q.daily_volume_reconciliation(priced)


def out_of_band_prices(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.distinct(q.out_of_band_prices(inputs.priced_copies(spark, folder)))


def unknown_instruments(spark: SparkSession, folder: str) -> DataFrame:
    ticks = dec.ticks_with(inputs.records(spark, folder))
    return q.unknown_instruments(ticks, inputs.dictionary(spark, folder))


def approx_active_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return q.approx_active_instruments(dec.ticks_with(inputs.records(spark, folder)))
