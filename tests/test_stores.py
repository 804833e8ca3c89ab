"""Writing and merging stored tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from tickwise.plans import serving, stores
from tickwise.plans.serving import read_serving, serving_rows
from tickwise.sources.store import replace_days


def test_backfill_replaces_only_its_day(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    path = os.path.join(root, "trades")
    rows = serving_rows(spark, folder, "trades")
    replace_days(spark, rows, path)
    day = dt.date(2025, 3, 5)
    other_before = rows_of(read_serving(spark, path, "trades").filter(F.to_date(F.col("trade_timestamp") + F.expr("INTERVAL 7 HOURS")) != day).collect())
    # Damage the day, then backfill it.
    replace_days(spark, rows.filter(F.col("day") == day).limit(3), path)
    out = {r.table_name: r.day_rows for r in stores.backfill_day(spark, folder, day, root).collect()}
    want = serving.built(spark, folder, "trades").filter(
        F.to_date(F.col("trade_timestamp") + F.expr("INTERVAL 7 HOURS")) == day
    )
    assert out["trades"] == want.count()
    after = read_serving(spark, path, "trades")
    assert rows_of(after.filter(F.to_date(F.col("trade_timestamp") + F.expr("INTERVAL 7 HOURS")) != day).collect()) == other_before


def test_upsert_trade_store_is_idempotent_and_new_rows_win(spark):
    folder = data_dir("sf0.01")
    first = rows_of(stores.upsert_trade_store(spark, folder).collect())
    second = rows_of(stores.upsert_trade_store(spark, folder).collect())
    assert first == second
    new = {(r.symbol, r.trade_timestamp): r for r in serving.built(spark, folder, "trades").collect()}
    merged = stores.upsert_trade_store(spark, folder).collect()
    keys = [(r.symbol, r.trade_timestamp) for r in merged]
    assert len(keys) == len(set(keys))
    for r in merged:
        if (r.symbol, r.trade_timestamp) in new:
            assert r.price == new[(r.symbol, r.trade_timestamp)].price


def test_merge_reference_store_keeps_stored_rows(spark):
    folder = data_dir("sf0.01")
    stored = spark.read.parquet(os.path.join(folder, "reference_store.parquet")).collect()
    merged = {(r.symbol, r.day): r for r in stores.merge_reference_store(spark, folder).collect()}
    for s in stored:
        day = (s.day + dt.timedelta(hours=7)).date()
        m = merged[(s.symbol, day)]
        assert m.uuid == s.uuid
        assert abs(m.ref_price - s.ref_price) < 1e-3
    assert len(merged) >= len(stored)


def test_archive_rerun_replaces_only_covered_days(spark):
    folder = data_dir("sf0.001")
    counts = {r.day: r.rows for r in stores.archive_decoded_ticks(spark, folder).collect()}
    day = sorted(counts)[0]
    again = {r.day: r.rows for r in stores.archive_decoded_ticks(spark, folder, days=[day]).collect()}
    assert again == {day: counts[day]}
    total = {r.day: r.rows for r in stores.archive_decoded_ticks(spark, folder).collect()}
    assert total == counts


def _named_trades(spark, table, rows):
    from tickwise.schema import TICK_ORDER
    from tickwise.sources.catalog import create_keyed_table

    columns, keys = serving.TABLES["trades"]
    path = os.path.join(tempfile.mkdtemp(prefix="tables-", dir="/tmp"), "trades")
    spark.sql("CREATE DATABASE IF NOT EXISTS quotes_compact_test")
    create_keyed_table(spark, table, rows, path, columns, [*keys, "day"], TICK_ORDER)
    return path


def test_compaction_keeps_the_table_and_leaves_one_row_per_key(spark):
    from tickwise.sources.catalog import compact_table, keyed_table
    from tickwise.sources.store import append_rows

    table, rows = "quotes_compact_test.whole", serving_rows(spark, data_dir("sf0.001"), "trades").persist()
    path = _named_trades(spark, table, rows)
    append_rows(rows, path)  # a replayed micro-batch
    before, files = rows_of(spark.table(table).collect()), set(spark.read.parquet(path).inputFiles())
    assert keyed_table(spark, table).stored_rows(spark).count() == 2 * rows.count()
    for _ in range(2):
        compact_table(spark, table, overlap_seconds=0)
        assert keyed_table(spark, table).stored_rows(spark).count() == rows.count()
        assert rows_of(spark.table(table).collect()) == before
    assert set(spark.read.parquet(path).inputFiles()) == files


def test_batches_that_land_during_compaction_count(spark, monkeypatch):
    from tickwise.sources import catalog
    from tickwise.sources.store import append_rows

    table, rows = "quotes_compact_test.growing", serving_rows(spark, data_dir("sf0.001"), "trades").persist()
    part = F.pmod(F.col("offset"), F.lit(3))
    path = _named_trades(spark, table, rows.where(part == 0))

    def slowly(winners, compacted):
        """One batch lands before the copy is written, and one after."""
        append_rows(rows.where(part == 1), path)
        append_rows(winners, compacted)
        append_rows(rows.where(part == 2), path)

    monkeypatch.setattr(catalog, "append_rows", slowly)
    catalog.compact_table(spark, table)
    assert rows_of(spark.table(table).collect()) == rows_of(serving.built(spark, data_dir("sf0.001"), "trades").collect())


def test_day_predicates_prune_stored_tables(spark):
    from tickwise.operators.dashboard import time_lookup

    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    path = os.path.join(root, "trades")
    replace_days(spark, serving_rows(spark, folder, "trades"), path, reads_target=False)
    stored = read_serving(spark, path, "trades", keep_day=True)
    at = stored.first().trade_timestamp
    looked = time_lookup(stored, at)
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = [r for r in serving.built(spark, folder, "trades").collect() if r.trade_timestamp == at]
    assert rows_of(looked.drop("day").collect()) == rows_of(want)


def test_stored_daily_reference_rows_never_change(spark):
    from tests.frames import envelope, epoch, frame, full_tick, records
    from tickwise.operators import decode as dec
    from tickwise.operators import identify as idf
    from tickwise.operators import tables as tb
    from tickwise.plans.serving import keep_first_seen

    dictionary = spark.createDataFrame([("AAA", "hose:1"), ("BBB", "hose:2")], "symbol string, instrument_id string")
    t0 = epoch(dt.datetime(2025, 3, 3, 3, 0, 0))

    def rows(frames):
        ticks = idf.identified(idf.resolve_symbols(dec.ticks_with(records(spark, frames)), dictionary))
        return tb.daily_reference_rows(ticks).withColumn("day", F.col("day"))

    path = os.path.join(tempfile.mkdtemp(prefix="ref-", dir="/tmp"), "daily_reference")
    keep_first_seen(spark, rows([(1, envelope(frame(**full_tick(f61=99)), t0 + 60))]), path)
    later = [(2, envelope(frame(**full_tick(f61=120)), t0)),
             (3, envelope(frame(instrument="hose:2", **full_tick(symbol="BBB", f61=50)), t0))]
    got = {r.symbol: r.ref_price for r in keep_first_seen(spark, rows(later), path).collect()}
    assert got == {"AAA": 99.0, "BBB": 50.0}


def test_backfill_from_the_archive_equals_backfill_from_the_log(spark):
    folder = data_dir("sf0.01")
    day = dt.date(2025, 3, 6)
    archive = os.path.join(tempfile.mkdtemp(prefix="archive-", dir="/tmp"), "ticks")
    from tickwise.plans import inputs

    stores.archive_ticks(spark, inputs.identified_copies(spark, folder), archive)
    from_log = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    from_archive = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    a = rows_of(stores.backfill_day(spark, folder, day, from_log).collect())
    b = rows_of(stores.backfill_day(spark, folder, day, from_archive, archive=archive).collect())
    assert a == b
    for name in stores.SERVING_TABLES:
        x = read_serving(spark, os.path.join(from_log, name), name).collect()
        y = read_serving(spark, os.path.join(from_archive, name), name).collect()
        assert rows_of(x) == rows_of(y), name
    plan = spark.read.parquet(archive).filter(F.col("day") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_refreshing_a_refreshed_dictionary_adds_nothing(spark):
    from tickwise.plans.stores import refresh_symbol_dictionary, refreshed_dictionary_path

    folder = data_dir("sf0.001")
    first = refresh_symbol_dictionary(spark, folder)
    again = refresh_symbol_dictionary(spark, folder, refreshed_dictionary_path(spark, folder))
    assert again.where("source = 'feed'").count() == 0
    assert rows_of(again.drop("source").collect()) == rows_of(first.drop("source").collect())


def test_backfill_empties_tables_that_have_no_rows_left(spark):
    folder, root = tempfile.mkdtemp(prefix="log-", dir="/tmp"), tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/symbol_dictionary.parquet").write.parquet(f"{folder}/symbol_dictionary.parquet")
    rows = serving_rows(spark, source, "foreign_flow")
    day = rows.first().day
    for name in stores.SERVING_TABLES:
        replace_days(spark, serving_rows(spark, source, name), os.path.join(root, name), reads_target=False)
    before = read_serving(spark, os.path.join(root, "foreign_flow"), "foreign_flow", keep_day=True).where(F.col("day") != F.lit(day))
    before = rows_of(before.collect())
    spark.read.parquet(f"{source}/feed_records.parquet").limit(0).write.parquet(f"{folder}/feed_records.parquet")
    counts = stores.backfill_day(spark, folder, day, root).collect()
    assert {r.table_name: r.day_rows for r in counts} == dict.fromkeys(stores.SERVING_TABLES, 0)
    assert rows_of(read_serving(spark, os.path.join(root, "foreign_flow"), "foreign_flow", keep_day=True).collect()) == before


def test_dashboard_jobs_read_only_the_days_they_ask_for(spark):
    from tickwise.plans import dashboard

    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    replace_days(spark, serving_rows(spark, folder, "trades"), os.path.join(root, "trades"), reads_target=False)
    for job in (dashboard.time_lookup, dashboard.recent_price_series):
        stored = job(spark, folder, tables_root=root)
        assert "PartitionFilters: [isnotnull(day" in stored._jdf.queryExecution().executedPlan().toString()
        assert rows_of(stored.collect()) == rows_of(job(spark, folder).collect())
