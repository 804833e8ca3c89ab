"""Jobs without reference SQL, checked by round trips and brute force over the same tables."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from tests.compare import duck, rows_of
from tests.conftest import data_dir
from tickwise.plans import dashboard, decoding, ingest, quality, serving

SCALES = ("sf0.01", "odd")


def test_publish_feed_round_trip(spark):
    for scale in SCALES:
        folder = data_dir(scale)
        frames = spark.read.parquet(f"{folder}/socket_frames.parquet")
        env = ingest.publish_feed(spark, folder)
        quotes = frames.filter(F.col("message").startswith("S#"))
        assert env.count() == quotes.count()
        assert env.count() + ingest.control_frame_log(spark, folder).count() == frames.count()
        for r in env.collect():
            body = json.loads(bytes(r.value).decode("utf-8"))
            assert set(body) == {"timestamp", "message"}
            assert body["message"] == r.message and body["timestamp"] == r.timestamp
            whole, frac = r.timestamp.split(".")
            assert len(frac) == 6
            micros = int(whole) * 1_000_000 + int(frac)
            ts = r.received_at.replace(tzinfo=dt.timezone.utc)
            assert micros == int(ts.timestamp()) * 1_000_000 + ts.microsecond


def test_decode_envelopes_keeps_timestamp_values(spark):
    folder = data_dir("sf0.01")
    got = {(r.partition, r.offset): r for r in decoding.decode_envelopes(spark, folder).collect()}
    con = duck(folder)
    raw = con.execute('SELECT DISTINCT "partition", "offset", value FROM feed_records').fetchall()
    assert len(got) == len(raw)
    for p, o, v in raw:
        row = got[(p, o)]
        try:
            body = json.loads(bytes(v).decode("utf-8"), parse_float=decimal.Decimal)
        except (ValueError, UnicodeDecodeError):
            body = None
        if not isinstance(body, dict):
            assert row.timestamp is None and row.message is None
            continue
        assert row.message == (body.get("message") if isinstance(body.get("message"), str) or body.get("message") is None
                               else row.message)
        ts = body.get("timestamp")
        if ts is None:
            assert row.timestamp is None
        elif isinstance(ts, str):
            assert row.timestamp == ts
        else:
            assert decimal.Decimal(row.timestamp) == decimal.Decimal(ts)


def _exact_delays(folder):
    con = duck(folder)
    from tickwise.sql import TICKS_CTE

    return con.execute(f"""WITH {TICKS_CTE}
        SELECT CAST(event_ts + INTERVAL 7 HOUR AS DATE) AS day,
               (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS delay
        FROM ticks WHERE event_ts IS NOT NULL""").fetchall()


def test_arrival_delay_quantiles_within_rank_error(spark):
    for scale in SCALES:
        folder = data_dir(scale)
        by_day = {}
        for day, delay in _exact_delays(folder):
            by_day.setdefault(day, []).append(delay)
        got = {r.day: r for r in quality.arrival_delay_quantiles(spark, folder).collect()}
        assert set(got) == set(by_day)
        for day, delays in by_day.items():
            r, n = got[day], len(delays)
            assert r.ticks == n
            assert r.late == sum(1 for d in delays if d > 30)
            assert abs(r.max_delay - max(delays)) < 1e-6
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                assert sum(1 for d in delays if d <= v + 1e-9) >= (q - 0.01) * n
                assert sum(1 for d in delays if d >= v - 1e-9) >= (1 - q - 0.01) * n


def test_approx_active_instruments_within_five_percent(spark):
    for scale in SCALES:
        folder = data_dir(scale)
        con = duck(folder)
        from tickwise.sql import TICKS_CTE

        exact = dict(con.execute(f"""WITH {TICKS_CTE}
            SELECT CAST(event_ts + INTERVAL 7 HOUR AS DATE), count(DISTINCT instrument_id)
            FROM ticks WHERE event_ts IS NOT NULL GROUP BY 1""").fetchall())
        got = {r.day: r.instruments for r in quality.approx_active_instruments(spark, folder).collect()}
        assert set(got) == set(exact)
        for day, n in exact.items():
            assert abs(got[day] - n) <= 0.05 * n


def test_recent_series_and_time_lookup_brute_force(spark):
    folder = data_dir("sf0.01")
    trades = serving.built(spark, folder, "trades").collect()
    latest = max(r.trade_timestamp for r in trades)
    got = rows_of(dashboard.recent_price_series(spark, folder).collect())
    want = rows_of([(r.symbol, r.price, r.trade_timestamp) for r in trades
                    if latest - dt.timedelta(minutes=30) <= r.trade_timestamp <= latest])
    assert got == want
    at = trades[0].trade_timestamp
    got = rows_of(dashboard.time_lookup(spark, folder, at).drop("uuid").collect())
    want = rows_of([tuple(r)[1:] for r in trades if r.trade_timestamp == at])
    assert got == want
    assert dashboard.time_lookup(spark, folder, at + dt.timedelta(milliseconds=500)).count() == 0


def test_symbol_series_reads_any_table(spark):
    folder = data_dir("sf0.01")
    for table, metric in (("order_book", "sell_volume_2"), ("market", "avg"), ("foreign_flow", "room")):
        rows = serving.built(spark, folder, table).collect()
        got = rows_of(dashboard.symbol_series(spark, folder, table, metric).collect())
        want = rows_of([(r.symbol, None if r[metric] is None else float(r[metric]), r.trade_timestamp) for r in rows])
        assert got == want
