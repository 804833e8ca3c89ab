"""Quarantined records that a grown dictionary can name."""

import tempfile

from tests.compare import rows_of
from tests.conftest import data_dir
from tickwise.plans import decoding, rolling, serving
from tickwise.plans.recovery import replay_quarantine
from tickwise.plans.stores import refreshed_dictionary_path


def test_recovered_records_leave_quarantine_and_reach_every_table(spark):
    source = data_dir("sf0.001")
    folder, grown = (tempfile.mkdtemp(prefix="log-", dir="/tmp") for _ in range(2))
    for place in (folder, grown):
        spark.read.parquet(f"{source}/feed_records.parquet").write.parquet(f"{place}/feed_records.parquet")
    # A dictionary that lacks half of its instruments; the feed names most of them.
    known = spark.read.parquet(f"{source}/symbol_dictionary.parquet").where("crc32(symbol) % 2 = 0")
    known.write.parquet(f"{folder}/symbol_dictionary.parquet")
    recovered = replay_quarantine(spark, folder).collect()
    assert recovered
    # The same log with the new dictionary from the start.
    spark.read.parquet(refreshed_dictionary_path(spark, folder)).drop("source").write.parquet(f"{grown}/symbol_dictionary.parquet")
    rejected = lambda f: {(r["partition"], r["offset"]) for r in decoding.quarantine_feed_records(spark, f).collect()}
    assert {(r["partition"], r["offset"]) for r in recovered} == rejected(folder) - rejected(grown)
    for name in ("trades", "order_book", "market", "foreign_flow"):
        assert rows_of(spark.table(f"quotes_replay.{name}").collect()) == rows_of(serving.built(spark, grown, name).collect()), name
    for name, job in (("aggregate_trades", rolling.aggregate_trades), ("aggregate_foreign", rolling.aggregate_foreign), ("quarantine", decoding.quarantine_feed_records)):
        assert rows_of(spark.table(f"quotes_replay.{name}").collect()) == rows_of(job(spark, grown).collect()), name
    keys = lambda df: {(r["symbol"], r["day"]) for r in df.collect()}
    assert keys(spark.table("quotes_replay.daily_reference")) == keys(serving.built(spark, grown, "daily_reference"))
    assert replay_quarantine(spark, folder, "quotes_replay").count() == 0
