import os
import tempfile

from tests.compare import rows_of
from tests.conftest import data_dir
from tickwise.__main__ import jobs, main
from tickwise.plans import dashboard


def test_every_job_is_listed():
    names = set(jobs())
    assert {"latest_quote", "decode_ticks", "feed_to_serving_tables", "aggregate_trades"} <= names
    assert "built" not in names or callable(jobs()["built"])


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "latest_quote")
    assert main(["latest_quote", data_dir("sf0.001"), "--out", out]) == 0
    got = spark.read.parquet(out)
    assert rows_of(got.collect()) == rows_of(dashboard.latest_quote(spark, data_dir("sf0.001")).collect())
