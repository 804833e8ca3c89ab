"""Properties over generated inputs; each property runs its examples in one Spark job.

All records and frames here are generated for the tests, including deliberately malformed bytes.
"""

import datetime as dt
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.frames import envelope, frame, full_tick, records
from tickwise.functions.labels import depth_percentages
from tickwise.operators import decode as dec
from tickwise.operators import identify as idf
from tickwise.operators import ingest as ing
from tickwise.operators import tables as tb
from tickwise.schema import BUY_VOLUMES, FRAMES_SCHEMA, SELL_VOLUMES

SETTINGS = settings(max_examples=3, deadline=None)
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


@SETTINGS
@given(st.lists(st.one_of(st.binary(max_size=80), text.map(lambda s: s.encode("utf-8"))), min_size=1, max_size=60))
def test_arbitrary_bytes_never_raise(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    out = dec.decode_records(records(spark, rows)).collect()
    assert len(out) == len(values)


@SETTINGS
@given(st.lists(st.tuples(text, st.integers(0, 4_000_000_000_000_000)), min_size=1, max_size=40))
def test_publish_then_decode_returns_frame_and_time(spark, items):
    base = dt.datetime(1970, 1, 1)
    rows = [(base + dt.timedelta(microseconds=us), "S#" + t) for t, us in items]
    frames = spark.createDataFrame(rows, FRAMES_SCHEMA)
    env = ing.publish_feed(frames).collect()
    for r in env:
        body = json.loads(bytes(r.value).decode("utf-8"))
        assert body == {"timestamp": r.timestamp, "message": r.message}
    logged = ing.as_log_records(ing.publish_feed(frames), "t")
    back = dec.decode_envelopes(logged).select("timestamp", "message").collect()
    want = sorted((f"{us // 1_000_000}.{us % 1_000_000:06d}", "S#" + t) for t, us in items)
    assert sorted((r.timestamp, r.message) for r in back) == want


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(0, 10**9)), min_size=6, max_size=6), min_size=1, max_size=50))
def test_depths_sum_to_100_or_are_both_null(spark, books):
    cols = BUY_VOLUMES + SELL_VOLUMES
    df = spark.createDataFrame(books, ", ".join(f"{c} bigint" for c in cols))
    buy, sell = depth_percentages(BUY_VOLUMES, SELL_VOLUMES)
    swapped_buy, _ = depth_percentages(list(reversed(BUY_VOLUMES)), list(reversed(SELL_VOLUMES)))
    for r in df.select(buy.alias("b"), sell.alias("s"), swapped_buy.alias("b2")).collect():
        if r.b is None:
            assert r.s is None and r.b2 is None
        else:
            assert abs(r.b + r.s - 100.0) < 1e-9 and 0 <= r.b <= 100 and abs(r.b - r.b2) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2_000_000), st.integers(1, 999)), min_size=1, max_size=40),
       st.randoms(use_true_random=False))
def test_latest_per_second_does_not_depend_on_arrival_order(spark, ticks, rnd):
    t0 = 1_741_000_000
    rows = [(i, envelope(frame(**full_tick(price=p)), f"{t0 + s}.{us:06d}")) for i, (s, us, p) in enumerate(ticks)]
    dictionary = spark.createDataFrame([("AAA", "hose:1")], "symbol string, instrument_id string")

    def latest(rs):
        t = idf.resolve_symbols(dec.ticks_with(records(spark, rs)), dictionary)
        return rows_of(tb.latest_priced(idf.priced(idf.identified(t))).select("trade_timestamp", "price", "offset").collect())

    shuffled = list(rows)
    random.Random(rnd.random()).shuffle(shuffled)
    assert latest(rows) == latest(shuffled)
