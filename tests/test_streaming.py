"""The streaming jobs end where the batch jobs do, whatever the batch boundaries and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from tickwise.plans import inputs, serving
from tickwise.plans import rolling as rolling_plans
from tickwise.plans.serving import read_serving
from tickwise.sources.feed import read_feed_stream
from tickwise.streaming import pipeline as pl
from tickwise.streaming import state as st


def _replay_folder(spark, folder, parts=6, in_log_order=False):
    """The log split into several files.

    In log order, files hold consecutive offset ranges, so the stream sees the
    log's own lateness.  Otherwise records are scattered, arriving days late.
    """
    out = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    feed = inputs.records(spark, folder)
    if in_log_order:
        laid_out = feed.repartitionByRange(parts, "offset").sortWithinPartitions("offset")
    else:
        laid_out = feed.orderBy(F.xxhash64("offset")).repartition(parts)
    path = os.path.join(out, "all")
    laid_out.write.mode("overwrite").parquet(path)
    # The file source takes files oldest first; stamp them in offset order, as an appending writer would.
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return path, out


def _stage(spark, src, dst, files):
    os.makedirs(dst, exist_ok=True)
    for f in files:
        os.link(os.path.join(src, f), os.path.join(dst, f))


def test_serving_tables_survive_restart_and_match_batch(spark):
    folder = data_dir("sf0.01")
    src, root = _replay_folder(spark, folder)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    live = os.path.join(root, "live")
    tables, ckpt = os.path.join(root, "tables"), os.path.join(root, "ckpt")
    names = pl.SERVING + ("daily_reference", "quarantine")
    dictionary = inputs.dictionary(spark, folder)
    # First run sees half the files, two per micro-batch; the second run resumes from the checkpoint.
    for chunk in (files[:3], files[3:]):
        _stage(spark, src, live, chunk)
        feed = read_feed_stream(spark, live, options={"maxFilesPerTrigger": "2"})
        q = pl.start_serving(spark, feed, dictionary, tables, ckpt, names)
        q.awaitTermination()
        assert q.exception() is None
    for name in pl.SERVING + ("daily_reference",):
        got = read_serving(spark, os.path.join(tables, name), name).drop("uuid")
        want = serving.built(spark, folder, name).drop("uuid")
        assert rows_of(got.collect()) == rows_of(want.collect()), name
    from tickwise.plans.decoding import quarantine_feed_records

    got_q = pl.read_quarantine(spark, os.path.join(tables, "quarantine"))
    assert rows_of(got_q.collect()) == rows_of(quarantine_feed_records(spark, folder).collect())


def test_replaying_a_batch_leaves_tables_unchanged(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    sink = pl.ServingSink(inputs.dictionary(spark, folder), root)
    batch = inputs.records(spark, folder)
    sink(batch, 0)
    first = {n: rows_of(read_serving(spark, os.path.join(root, n), n).collect()) for n in pl.SERVING}
    sink(batch, 0)
    for n in pl.SERVING:
        assert rows_of(read_serving(spark, os.path.join(root, n), n).collect()) == first[n]


def test_rolling_and_latest_streams_match_batch(spark):
    folder = data_dir("sf0.01")
    src, root = _replay_folder(spark, folder, parts=4, in_log_order=True)
    dictionary = inputs.dictionary(spark, folder)
    ticks = st.stream_ticks(read_feed_stream(spark, src, options={"maxFilesPerTrigger": "1"}), dictionary)
    path = os.path.join(root, "agg")
    q = st.start_update_query(st.rolling_trades(ticks), path, os.path.join(root, "ckpt_agg"))
    q.awaitTermination()
    got = pl.read_revised(spark, path, ["symbol", "ingest_time"], list(rolling_plans.r.AGGREGATE_TRADES_COLUMNS))
    want = rolling_plans.aggregate_trades(spark, folder)
    assert rows_of(got.collect()) == rows_of(want.collect())

    path, metrics = os.path.join(root, "quote"), ["price", "diff_percentage", "diff_value"]
    feed = read_feed_stream(spark, src, options={"maxFilesPerTrigger": "1"})
    sink = pl.CurrentValuesSink(dictionary, path, "trades", metrics)
    pl.start_serving(spark, feed, dictionary, path, os.path.join(root, "ckpt_quote"), sink=sink).awaitTermination()
    got = pl.read_current_values(spark, path, metrics)
    from tickwise.plans.dashboard import latest_quote

    assert rows_of(got.collect()) == rows_of(latest_quote(spark, folder).collect())


def test_late_ticks_update_keys_only_when_later_in_tick_order(spark):
    import datetime as dt

    import pytest

    from tests.frames import envelope, epoch, frame, full_tick, records
    from tickwise.operators.identify import UnknownWatchlistSymbols, watched_ids

    t0 = epoch(dt.datetime(2025, 3, 3, 3, 0, 0))
    dictionary = spark.createDataFrame([("AAA", "hose:1")], "symbol string, instrument_id string")
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    sink = pl.ServingSink(dictionary, root, pl.SERVING + ("daily_reference",))
    newer = envelope(frame(**full_tick(price=200, f61=101)), t0 + 0.8)
    older = envelope(frame(**full_tick(price=100, f61=99)), t0 + 0.2)
    sink(records(spark, [(10, newer)]), 0)
    sink(records(spark, [(11, older)]), 1)
    trades = read_serving(spark, os.path.join(root, "trades"), "trades").collect()
    assert [r.price for r in trades] == [200.0]
    ref = read_serving(spark, os.path.join(root, "daily_reference"), "daily_reference").collect()
    assert [r.ref_price for r in ref] == [99.0]

    watch = spark.createDataFrame([("AAA",), ("NOPE",), ("NOPE",)], "symbol string")
    with pytest.raises(UnknownWatchlistSymbols, match="NOPE"):
        watched_ids(watch, dictionary)


def test_published_stream_decodes_back_to_the_frames(spark):
    from tickwise.operators import decode as dec
    from tickwise.schema import FRAMES_SCHEMA
    from tickwise.sources.feed import read_feed
    from tickwise.streaming.publisher import start_publishing

    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    frames = spark.read.parquet(os.path.join(folder, "socket_frames.parquet"))
    frames.repartition(3).write.parquet(os.path.join(root, "frames"))
    stream = spark.readStream.schema(FRAMES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(os.path.join(root, "frames"))
    q = start_publishing(spark, stream, os.path.join(root, "log"), os.path.join(root, "control"), os.path.join(root, "ckpt"))
    q.awaitTermination()
    assert q.exception() is None
    log = read_feed(spark, os.path.join(root, "log"))
    assert log.select("partition", "offset").distinct().count() == log.count()
    decoded = dec.decode_envelopes(log).select("message").collect()
    quotes = frames.filter(F.col("message").startswith("S#")).select("message").collect()
    assert sorted(r.message for r in decoded) == sorted(r.message for r in quotes)
    control = spark.read.parquet(os.path.join(root, "control"))
    assert control.count() + len(quotes) == frames.count()


def test_replayed_publish_batch_is_written_once(spark):
    from tickwise.plans.ingest import next_batch, publish_envelopes
    from tickwise.operators.ingest import publish_feed
    from tickwise.sources.feed import read_feed
    from tickwise.streaming.publisher import PublishSink

    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    frames = spark.read.parquet(os.path.join(folder, "socket_frames.parquet"))
    sink = PublishSink(os.path.join(root, "log"), os.path.join(root, "control"))
    sink(frames, 0)
    sink(frames, 0)
    log = read_feed(spark, os.path.join(root, "log"))
    quotes = frames.filter(F.col("message").startswith("S#")).count()
    assert log.count() == quotes
    assert next_batch(spark, os.path.join(root, "log")) == 1
    assert publish_envelopes(spark, publish_feed(frames), os.path.join(root, "log")) == 1
    log = read_feed(spark, os.path.join(root, "log"))
    assert log.count() == 2 * quotes
    assert log.select("partition", "offset").distinct().count() == 2 * quotes


def test_stream_jobs_read_a_log_stored_as_a_folder(spark):
    from tickwise.plans import streams

    folder = data_dir("sf0.001")
    copy = tempfile.mkdtemp(prefix="folder-", dir="/tmp")
    inputs.records(spark, folder).repartition(4).write.parquet(os.path.join(copy, "feed_records.parquet"))
    spark.read.parquet(os.path.join(folder, "symbol_dictionary.parquet")).write.parquet(
        os.path.join(copy, "symbol_dictionary.parquet")
    )
    got = streams.stream_trades_sink(spark, copy, max_files=1).drop("uuid")
    want = serving.built(spark, folder, "trades").drop("uuid")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_merge_mode_keeps_one_stored_row_per_key_after_each_batch(spark):
    folder = data_dir("sf0.01")
    src, root = _replay_folder(spark, folder, parts=4)
    tables, ckpt = os.path.join(root, "tables"), os.path.join(root, "ckpt")
    names = ("trades", "daily_reference", "quarantine")
    feed = read_feed_stream(spark, src, options={"maxFilesPerTrigger": "2"})
    q = pl.start_serving(spark, feed, inputs.dictionary(spark, folder), tables, ckpt, names, write_mode="merge")
    q.awaitTermination()
    assert q.exception() is None
    for name in ("trades", "daily_reference"):
        stored = spark.read.parquet(os.path.join(tables, name))
        got = read_serving(spark, os.path.join(tables, name), name)
        assert stored.count() == got.count()
        assert rows_of(got.drop("uuid").collect()) == rows_of(serving.built(spark, folder, name).drop("uuid").collect())
    from tickwise.plans.decoding import quarantine_feed_records

    stored_q = spark.read.parquet(os.path.join(tables, "quarantine"))
    assert stored_q.count() == quarantine_feed_records(spark, folder).count()


def test_feed_to_serving_tables_merge_mode_counts(spark):
    from tickwise.plans import streams

    folder = data_dir("sf0.001")
    appended = {r.table_name: r.row_count for r in streams.feed_to_serving_tables(spark, folder).collect()}
    merged = {r.table_name: r.row_count for r in streams.feed_to_serving_tables(spark, folder, write_mode="merge").collect()}
    assert appended == merged
