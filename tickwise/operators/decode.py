"""Message-log records to envelopes, and quote frames to typed ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parse import epoch_text_to_timestamp, to_bigint, to_double
from tickwise.schema import ENVELOPES_SCHEMA, FRAME_FIELDS, TICK_COLUMNS

# Message of the member that follows the envelope's text.
_END = "end of record"
_EXACT_TIMESTAMP = "timestamp decimal(38,18)"
# Inside a message the quotes are escaped, so only the member itself matches.
_TIMESTAMP_IS_STRING = r'"timestamp"\s*:\s*"'


def _parsed(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with the envelope parsed once: ``partition, offset, kafka_ts, env, value_text`` (+ ``keep``).

    The text is read as the first of two members of a JSON array.  Joined envelopes give more members, and text that
    closes the array early hides the second, so neither counts as an envelope.
    Bytes that are not valid UTF-8 are not a UTF-8 JSON envelope, so they parse to nothing.
    """
    raw = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"message":"{_END}"}}]')), ENVELOPES_SCHEMA, {"allowSingleQuotes": "false"}).alias("envs"),
        text.alias("value_text"),
        *keep,
    ).select("partition", "offset", "kafka_ts", F.when((F.size("envs") == 2) & (F.get("envs", 1)["message"] == _END), F.get("envs", 0)).alias("env"), "value_text", *keep)


def _timestamp_text() -> F.Column:
    """The envelope's timestamp member as text, exact for JSON numbers too.

    A JSON-number timestamp comes back from the string parse in exponent form with
    double precision.  Those rows (and only those: the branch is evaluated lazily)
    are parsed once more with an exact decimal type, so no digit is lost.
    """
    ts = F.col("env.timestamp")
    exact = F.from_json(F.col("value_text"), _EXACT_TIMESTAMP).getField("timestamp").cast("string")
    return F.when(ts.rlike("[eE]") & ~F.col("value_text").rlike(_TIMESTAMP_IS_STRING), F.coalesce(exact, ts)).otherwise(ts)


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Records to ``partition, offset, kafka_ts, timestamp, message``, one row per record read.

    Repeated copies of one (partition, offset) are not removed here; see ``distinct_records``.
    """
    return _parsed(records).select(
        "partition", "offset", "kafka_ts", _timestamp_text().alias("timestamp"), F.col("env.message").alias("message")
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    The log promises that records sharing (partition, offset) are identical
    copies, and decoding is deterministic, so whole-row ``distinct`` removes
    exactly the copies.  It plans as a hash aggregate with map-side combining,
    where de-duplicating on the two key columns alone would sort every row.
    Callers project to the columns they need first, so the shuffle stays narrow.
    """
    return df.distinct()


def split_frames(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record's envelope once and split its frame on '|'.

    Output: ``partition, offset, kafka_ts, ts_text, message, fields`` (+ ``keep``).
    The parse happens in a projection below a generator (``inline``); the
    generator stops the optimizer from copying the JSON parse and split into
    every filter pushed above it, and nothing in it is evaluated twice.
    """
    parts = F.struct(
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("kafka_ts").alias("kafka_ts"),
        _timestamp_text().alias("ts_text"),
        F.col("env.message").alias("message"),
        F.split(F.col("env.message"), r"\|", -1).alias("fields"),
        *[F.col(k).alias(k) for k in keep],
    )
    return _parsed(records, keep).select(F.inline(F.array(parts)))


def is_quote_frame(message) -> F.Column:
    return F.coalesce(message.startswith("S#"), F.lit(False))


def frame_expressions(fields, ts_text) -> list[tuple[str, F.Column]]:
    """(name, expression) of every typed tick column after partition and offset, in order."""
    event_ts = epoch_text_to_timestamp(ts_text)
    out = [
        ("event_ts", event_ts),
        ("trade_timestamp", F.date_trunc("second", event_ts)),
        ("instrument_id", F.substring(F.get(fields, 0), 3, 1 << 30)),
    ]
    for idx, name, kind in FRAME_FIELDS:
        raw = F.get(fields, idx)
        if name == "symbol":
            c = F.nullif(raw, F.lit(""))
        elif kind == "string":
            c = raw
        elif kind == "double":
            c = to_double(raw)
        else:
            c = to_bigint(raw)
        out.append((name, c))
    return out


def frame_columns(fields, ts_text) -> list:
    """Typed tick columns from a split frame, in ``TICK_COLUMNS`` order (after partition, offset)."""
    return [c.alias(n) for n, c in frame_expressions(fields, ts_text)]


def ticks_with(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every quote frame in ``records`` as a typed tick (copies not removed), plus ``n_fields`` and ``keep``."""
    frames = split_frames(records, keep).filter(is_quote_frame(F.col("message")))
    return frames.select(
        "partition",
        "offset",
        *frame_columns(F.col("fields"), F.col("ts_text")),
        F.size("fields").alias("n_fields"),
        "kafka_ts",
        *keep,
    )


def decode_ticks(records: DataFrame) -> DataFrame:
    """One typed tick per distinct (partition, offset) whose frame starts with 'S#'."""
    return distinct_records(ticks_with(records).select(*TICK_COLUMNS))


def record_summary(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with the few decoded fields that decide its fate.

    Output: ``partition, offset, kafka_ts, message, event_ts, n_fields,
    instrument_id, symbol, price`` (+ ``keep``); decoded fields are null for
    records that are not quote frames.
    """
    frames = split_frames(records, keep)
    quote = is_quote_frame(F.col("message"))
    fields = F.col("fields")
    event_ts = epoch_text_to_timestamp(F.col("ts_text"))
    return frames.select(
        "partition",
        "offset",
        "kafka_ts",
        "message",
        F.when(quote, event_ts).alias("event_ts"),
        F.when(quote, F.size(fields)).alias("n_fields"),
        F.when(quote, F.substring(F.get(fields, 0), 3, 1 << 30)).alias("instrument_id"),
        F.when(quote, F.nullif(F.get(fields, 1), F.lit(""))).alias("symbol"),
        F.when(quote, to_double(F.get(fields, 42))).alias("price"),
        *keep,
    )


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with all tick columns (null for non-quote records), ``message``,
    ``n_fields`` and ``kafka_ts``: the one decode a micro-batch needs for every table."""
    frames = split_frames(records, keep)
    quote = is_quote_frame(F.col("message"))
    typed = [F.when(quote, c).alias(n) for n, c in frame_expressions(F.col("fields"), F.col("ts_text"))]
    return frames.select(
        "partition",
        "offset",
        *typed,
        "message",
        F.when(quote, F.size("fields")).alias("n_fields"),
        "kafka_ts",
        *keep,
    )
