"""Data-quality reports over the log: outcomes, silences, delays, repeats, reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.clock import EXCHANGE_ZONE, local_date, trading_period
from tickwise.schema import TICK_ORDER


def feed_outcome_counts(outcomes: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per local day of the log timestamp and outcome, the number of distinct records.

    Copies of one (partition, offset) share day and outcome, so counting distinct
    positions needs only the narrow (day, outcome, partition, offset) projection.
    """
    narrow = outcomes.select(
        local_date(F.col("kafka_ts"), zone).alias("day"), "outcome", "partition", "offset"
    )
    return narrow.groupBy("day", "outcome").agg(F.count_distinct("partition", "offset").alias("records"))


def feed_silence_gaps(ticks: DataFrame, threshold_seconds: float = 120.0, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Consecutive distinct receipt times more than ``threshold_seconds`` apart within a trading period.

    Receipt times are bucketed into slots one threshold wide.  Two times in the
    same slot are less than a threshold apart, so every reported gap runs from the
    last time of one non-empty slot to the first time of the next.  Only per-slot
    minimum and maximum are shuffled, never a whole day's ticks.
    """
    if threshold_seconds <= 0:
        raise ValueError("threshold_seconds must be positive")
    width = int(threshold_seconds * 1_000_000)
    t = ticks.filter(F.col("event_ts").isNotNull()).select(
        "event_ts",
        trading_period(F.col("event_ts"), zone).alias("period"),
        local_date(F.col("event_ts"), zone).alias("day"),
    ).filter(F.col("period").isNotNull())
    slots = t.groupBy("day", "period", F.floor(F.unix_micros("event_ts") / F.lit(width)).alias("slot")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    w = Window.partitionBy("day", "period").orderBy("slot")
    gaps = slots.withColumn("gap_start", F.lag("last_ts").over(w)).select(
        "day",
        "gap_start",
        F.col("first_ts").alias("gap_end"),
        ((F.unix_micros("first_ts") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)).alias("seconds"),
    )
    return gaps.filter(F.col("seconds") > F.lit(threshold_seconds))


def arrival_delay_quantiles(distinct_ticks: DataFrame, late_seconds: float = 30.0, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per local day of receipt: tick count, late count, maximum and approximate delay quantiles."""
    d = distinct_ticks.filter(F.col("event_ts").isNotNull()).select(
        local_date(F.col("event_ts"), zone).alias("day"),
        ((F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    agg = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("delay") > F.lit(late_seconds), 1)).alias("late"),
        F.max("delay").alias("max_delay"),
        q.alias("q"),
    )
    return agg.select(
        "day", "ticks", "late", "max_delay",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Envelope values held by two or more distinct (partition, offset) positions.

    A first pass groups a 64-bit hash of each value with its positions, a few
    bytes per record, to find candidate values.  Only records whose hash is a
    candidate are then regrouped by their exact bytes, so hash collisions never
    merge different values and the full values are shuffled only for candidates.
    """
    hashed = records.select("partition", "offset", "value", F.xxhash64("value").alias("h"))
    candidates = (
        hashed.groupBy("h").agg(F.count_distinct("partition", "offset").alias("n")).filter(F.col("n") >= 2).select("h")
    )
    cand_records = hashed.join(candidates, "h", "left_semi")
    grouped = cand_records.groupBy("value").agg(
        F.count_distinct("partition", "offset").alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return grouped.filter(F.col("copies") >= 2)


def daily_volume_reconciliation(priced_copies: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per (symbol, local day): summed matched sizes vs. the latest reported day volume.

    Each distinct envelope counts once.  Repeats of one envelope decode to the
    same symbol, second and sizes, so they are collapsed on (symbol, day, SHA-256
    of the bytes) without shuffling the bytes themselves.
    """
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    t = priced_copies.select(
        "symbol",
        local_date(F.col("trade_timestamp"), zone).alias("day"),
        F.sha2(F.col("value"), 256).alias("vh"),
        "traded_volume",
        "total_volume",
        F.when(F.col("total_volume").isNotNull(), order).alias("vol_order"),
    )
    per_value = t.groupBy("symbol", "day", "vh").agg(
        F.max("traded_volume").alias("traded_volume"),
        F.max_by("total_volume", "vol_order").alias("total_volume"),
        F.max("vol_order").alias("vol_order"),
    )
    per_day = per_value.groupBy("symbol", "day").agg(
        F.try_sum("traded_volume").alias("summed_volume"),
        F.max_by("total_volume", "vol_order").alias("reported_volume"),
    )
    return per_day.withColumn("difference", F.try_subtract(F.col("reported_volume"), F.col("summed_volume")))


def out_of_band_prices(priced_ticks: DataFrame) -> DataFrame:
    """Priced ticks whose price lies strictly outside the floor and ceiling they carry."""
    return priced_ticks.filter(
        F.col("floor").isNotNull()
        & F.col("ceiling").isNotNull()
        & ((F.col("price") < F.col("floor")) | (F.col("price") > F.col("ceiling")))
    ).select("partition", "offset", "symbol", "trade_timestamp", "price", "floor", "ceiling")


def unknown_instruments(tick_copies: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Instrument ids of ticks that the dictionary lacks, with counts and first/last receipt times.

    The anti-join runs first, so only unknown instruments' ticks are de-duplicated.
    """
    unknown = tick_copies.join(dictionary.select("instrument_id"), "instrument_id", "left_anti")
    narrow = unknown.select("partition", "offset", "instrument_id", "symbol", "event_ts").dropDuplicates(
        ["partition", "offset"]
    )
    return narrow.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("symbol").alias("with_symbol"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )


def approx_active_instruments(tick_copies: DataFrame, rsd: float = 0.01, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per local day of receipt, an HyperLogLog estimate of distinct instruments (copies do not matter)."""
    t = tick_copies.filter(F.col("event_ts").isNotNull()).select(
        local_date(F.col("event_ts"), zone).alias("day"), "instrument_id"
    )
    return t.groupBy("day").agg(F.approx_count_distinct("instrument_id", rsd).alias("instruments"))
