"""Hand-made frames with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import envelope, epoch, frame, full_tick, records
from tickwise.functions.clock import in_trading_hours
from tickwise.operators import dashboard as db
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import tables as tb
from tickwise.schema import FRAME_FIELDS

T0 = epoch(dt.datetime(2025, 3, 3, 3, 0, 0))


def _dictionary(spark, pairs=(("AAA", "hose:1"),)):
    return spark.createDataFrame(list(pairs), "symbol string, instrument_id string")


def _ticks(spark, rows, pairs=(("AAA", "hose:1"),)):
    return idf.resolve_symbols(dec.ticks_with(records(spark, rows)), _dictionary(spark, pairs))


def test_every_field_lands_in_its_column(spark):
    fields = {f"f{i}": i for i, name, kind in FRAME_FIELDS if kind != "string"}
    rows = [(1, envelope(frame(**fields, f1="AAA", f63="S"), T0))]
    t = dec.decode_ticks(records(spark, rows)).first()
    for i, name, kind in FRAME_FIELDS:
        if kind != "string":
            assert t[name] == i, name


def test_lenient_numbers(spark):
    rows = [(1, envelope(frame(f1="AAA", f63="S", f3="12.7", f42="--", f43="ATC", f55="3000000000", f44="NaN",
                               f46="1e2", f47=" "), T0))]
    t = dec.decode_ticks(records(spark, rows)).first()
    assert t.buy_volume_1 == 12
    assert t.price is None and t.traded_volume is None and t.high is None and t.avg is None
    assert t.total_value == 3000000000
    assert t.low == 100.0


def test_receipt_time_string_and_number(spark):
    rows = [(1, envelope(frame(f1="AAA", f63="S"), "1700000000.9999998")),
            (2, envelope(frame(f1="AAA", f63="S"), "1700000000.9999998", number=True))]
    got = {r.offset: r for r in dec.decode_ticks(records(spark, rows)).collect()}
    assert got[1].trade_timestamp == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got[1].event_ts == dt.datetime(2023, 11, 14, 22, 13, 20, 999999)
    assert got[2].event_ts == got[1].event_ts


def test_bad_envelopes_and_control_text_are_quarantined(spark):
    # Made up for the test: torn JSON, control text, a bad time, short and unknown frames, invalid UTF-8.
    rows = [(1, b'{"timestamp": "1", "mess'), (2, envelope("I#ping", T0)), (7, b'{"timestamp": "1", "message": "S#\xff"}'), (3, envelope(frame(f1="AAA"), "soon")),
            (4, envelope(frame(n_fields=63, f1="AAA"), T0)), (5, envelope(frame(instrument="x:9", f63="S"), T0)),
            (6, envelope(frame(f1="AAA", f63=""), T0))]
    summary = idf.resolve_symbols(dec.record_summary(records(spark, rows)), _dictionary(spark))
    got = {r.offset: r.reason for r in idf.with_outcome(summary).collect()}
    assert got == {1: "bad_envelope", 2: "control", 3: "bad_time", 4: "short_frame", 5: "no_symbol", 6: None,
                   7: "bad_envelope"}


def test_sixty_four_fields_is_enough_and_blank_session_kept(spark):
    rows = [(1, envelope(frame(n_fields=64, f1="AAA", f63=""), T0))]
    t = idf.identified(_ticks(spark, rows)).first()
    assert t.session == "" and t.room is None and t.open is None and t.close is None


def test_symbol_resolution(spark):
    rows = [(1, envelope(frame(f63="S", f65=7), T0)), (2, envelope(frame(instrument="x:9", f63="S", f65=7), T0)),
            (3, envelope(frame(f1="ZZZ", f63="S"), T0))]
    got = {r.offset: (r.symbol, r.resolved) for r in _ticks(spark, rows).collect()}
    assert got == {1: ("AAA", True), 2: (None, False), 3: ("ZZZ", False)}


def test_depth_and_sentiment(spark):
    cases = {
        1: dict(f3=100, f5=200, f7=300, f23=50, f25=50, f27=100),
        2: dict(f3=10, f5=10, f7=10, f23=10, f25=10, f27=10),
        3: dict(f3=0, f5=0, f7=0, f23=0, f25=0, f27=0),
        4: dict(f7=""),
    }
    rows = [(o, envelope(frame(**full_tick(**c)), T0 + o)) for o, c in cases.items()]
    depth = {r.offset: (r.buy_volume_depth_percentage, r.sell_volume_depth_percentage)
             for r in tb.book_depth(idf.priced(idf.identified(_ticks(spark, rows)))).collect()}
    assert depth[1] == (75.0, 25.0)
    assert depth[2] == (50.0, 50.0)
    assert depth[3] == (None, None) and depth[4] == (None, None)


def test_sentiment_labels(spark):
    from tickwise.functions.labels import sentiment
    df = spark.createDataFrame([(0.0,), (50.0,), (50.5,), (100.0,), (None,)], "d double")
    assert [r.s for r in df.select(sentiment(F.col("d")).alias("s")).collect()] == ["Bear", "Bear", "Bull", "Bull", None]


def test_later_tick_in_a_second_wins_in_either_arrival_order(spark):
    early = envelope(frame(**full_tick(price=100)), T0 + 0.1)
    late = envelope(frame(**full_tick(price=200)), T0 + 0.9)
    for rows in ([(1, early), (2, late)], [(1, late), (2, early)]):
        latest = tb.latest_priced(idf.priced(idf.identified(_ticks(spark, rows))))
        assert [r.price for r in latest.collect()] == [200.0]


def test_ladder_levels_reduce_separately(spark):
    rows = [(1, envelope(frame(**full_tick()), T0)), (2, envelope(frame(**full_tick(f6="", f2=95)), T0 + 5))]
    book = tb.order_book_rows(tb.latest_priced(idf.priced(idf.identified(_ticks(spark, rows)))))
    got = {r.level: r.price for r in db.ladder(book, "buy", "price").collect()}
    assert got == {1: 95.0, 2: 98.0, 3: 97.0}


def test_no_change_is_not_up(spark):
    q = spark.createDataFrame([("AAA", 1.0, 0.0, 0.0)], "symbol string, price double, diff_percentage double, diff_value double")
    r = db.change_direction(q).first()
    assert (r.percent_direction, r.value_direction) == ("not_up", "not_up")


def test_first_reference_of_the_day_stays(spark):
    rows = [(1, envelope(frame(**full_tick(f61=99)), T0)), (2, envelope(frame(**full_tick(f61=120)), T0 + 60))]
    ref = tb.daily_reference_rows(idf.identified(_ticks(spark, rows))).collect()
    assert [(r.ref_price, r.day) for r in ref] == [(99.0, dt.date(2025, 3, 3))]


def test_trading_hours_edges(spark):
    local = [dt.datetime(2025, 3, 3, 8, 59, 59), dt.datetime(2025, 3, 3, 9, 0, 0), dt.datetime(2025, 3, 3, 11, 30, 0),
             dt.datetime(2025, 3, 3, 14, 59, 59), dt.datetime(2025, 3, 8, 10, 0, 0)]
    utc = [(t - dt.timedelta(hours=7),) for t in local]
    df = spark.createDataFrame(utc, "ts timestamp")
    assert [r.ok for r in df.select(in_trading_hours(F.col("ts")).alias("ok")).collect()] == [False, True, False, True, False]


def test_text_after_an_envelope_makes_it_invalid(spark):
    # Made up for the test: damaged ends of otherwise valid envelopes.
    whole = envelope("S#hose:1|AAA", T0)
    ends = [b"", b" ", b"]", b"} ", b"] tail", b"}] tail", b", {}", b"," + whole, whole, b"x", b"],["]
    got = {r.offset: r.message for r in dec.decode_envelopes(records(spark, [(i, whole + end) for i, end in enumerate(ends)])).collect()}
    assert got == {i: "S#hose:1|AAA" if not end.strip() else None for i, end in enumerate(ends)}


def test_numbers_beyond_a_double_are_null(spark):
    from tickwise.functions.parse import to_double

    texts = ["1e999", "-1e999", "9" * 400, "1e300", "12.5", "-3", "1e-999", "NaN", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r.d for r in df.select(to_double(F.col("t")).alias("d")).collect()] == [None, None, None, 1e300, 12.5, -3.0, 0.0, None, None]
