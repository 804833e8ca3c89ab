"""Physical plans: one decode, no Python UDFs, broadcast dimensions, pruned scans."""

import re

import pytest

from tests.conftest import data_dir
from tickwise.plans import dashboard, decoding, quality, rolling, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "decode_ticks": decoding.decode_ticks,
    "priced_ticks": decoding.priced_ticks,
    "latest_quote": dashboard.latest_quote,
    "aggregate_trades_after_warmup": rolling.aggregate_trades_after_warmup,
    "feed_outcome_counts": quality.feed_outcome_counts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    # The envelope is parsed once; the second parse sits in the branch taken only for exponent timestamps.
    assert len(re.findall(r"from_json\(StructField\(message", plan)) <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for scan in re.findall(r"FileScan parquet [^\n]*", plan):
        if "value:binary" in scan:
            assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in scan
    if "instrument_id" in plan and "symbol_dictionary" in plan:
        assert "BroadcastHashJoin" in plan


def test_latest_per_second_limits_before_the_shuffle(spark):
    plan = _plan(serving.built(spark, data_dir("sf0.001"), "trades"))
    assert plan.count("WindowGroupLimit") >= 2


def test_per_symbol_reductions_aggregate_map_side(spark):
    folder = data_dir("sf0.001")
    plan = _plan(dashboard.latest_quote(spark, folder))
    assert "partial_max_by" in plan
    from tickwise.plans import reports

    plan = _plan(reports.top_movers(spark, folder))
    day_limit = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit [day" in line]
    assert len(day_limit) >= 2
