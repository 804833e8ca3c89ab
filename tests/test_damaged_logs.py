"""Jobs on logs with damaged numbers, without storable ticks, or shortened by retention.  All records are made up."""

from __future__ import annotations

import json

import pytest

from tests.frames import frame, full_tick
from tickwise.operators.decode import decode_envelopes
from tickwise.operators.identify import UnknownWatchlistSymbols, watched_ids
from tickwise.plans import decoding, quality, rolling, serving, streams
from tickwise.schema import FEED_SCHEMA
from tickwise.session import work_root

T0 = 1741140000


def write_log(spark, folder, values):
    import datetime as dt

    rows = [(None, bytearray(v, "utf-8"), "feed", 0, i, dt.datetime(2025, 3, 5, 2), 0) for i, v in values]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/feed_records.parquet")
    spark.createDataFrame([("AAA", "hose:1")], "symbol string, instrument_id string").write.mode("overwrite").parquet(f"{folder}/symbol_dictionary.parquet")


def tick(i, **fields):
    return i, json.dumps({"timestamp": f"{T0 + i}.5", "message": frame(**{**full_tick(), **fields})})


def test_rebuild_keeps_rows_that_left_the_log(spark, tmp_path):
    folder = str(tmp_path)
    write_log(spark, folder, [tick(i) for i in range(5)])
    assert serving.trades_table(spark, folder).count() == 5
    write_log(spark, folder, [tick(3, f42=111), tick(4)])
    assert sorted(r.price for r in serving.trades_table(spark, folder).collect()) == [100, 111]
    stored = serving.read_serving(spark, serving.table_path(spark, folder, "trades"), "trades")
    assert sorted(r.price for r in stored.collect()) == [100, 100, 100, 100, 111]


def test_damaged_numbers_stop_no_job(spark, tmp_path):
    folder = str(tmp_path)
    huge = "9" * 18 + "0"
    write_log(spark, folder, [tick(0), tick(1, f3=huge, f5=huge, f43=huge), tick(2, f43=huge, f42="1e30")])
    for job in (serving.order_book_table, decoding.book_depth):
        assert job(spark, folder).count() == 3
    for job in (rolling.aggregate_trades, rolling.aggregate_trades_after_warmup, quality.daily_volume_reconciliation):
        job(spark, folder).collect()


def test_logs_without_storable_ticks(spark, tmp_path):
    folder = str(tmp_path)
    write_log(spark, folder, [(0, "torn")])
    for job in (
        serving.trades_table, serving.order_book_table, serving.market_table, serving.foreign_flow_table, serving.daily_reference_table,
        rolling.aggregate_trades, rolling.aggregate_foreign, streams.stream_trades_sink, streams.stream_daily_reference_sink,
    ):
        assert job(spark, folder).collect() == []
    write_log(spark, str(tmp_path / "clean"), [tick(0)])
    assert decoding.quarantine_feed_records(spark, str(tmp_path / "clean")).collect() == []


def test_only_one_json_object_is_an_envelope(spark):
    good = '{"timestamp": "1.7e9", "message": "m"}'
    texts = [good, good + good, good + ", " + good, good + " tail", "{'timestamp': '1', 'message': 'm'}", '{"timestamp": 1741140000.1234567, "message": "S"}', ""]
    records = spark.createDataFrame([(None, bytearray(t, "utf-8"), "", 0, i, None, 0) for i, t in enumerate(texts)], FEED_SCHEMA)
    found = {r.offset: (r.timestamp, r.message) for r in decode_envelopes(records).collect()}
    assert found[0] == ("1.7e9", "m")
    assert all(found[i] == (None, None) for i in (1, 2, 3, 4, 6))
    assert float(found[5][0]) == 1741140000.1234567 and found[5][0].startswith("1741140000.1234567")


def test_every_unknown_watched_symbol_is_named(spark):
    watchlist = spark.createDataFrame([(f"X{i:02}",) for i in range(25)], "symbol string")
    dictionary = spark.createDataFrame([("AAA", "hose:1")], "symbol string, instrument_id string")
    with pytest.raises(UnknownWatchlistSymbols) as error:
        watched_ids(watchlist, dictionary)
    assert all(f"X{i:02}" in str(error.value) for i in range(25))


def test_work_folder_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = work_root(spark, "file:///data/quotes", "job")
    monkeypatch.chdir(tmp_path)
    assert work_root(spark, "file:///data/quotes", "job") == before
