"""Exchange-local days and trading hours do not depend on the session time zone."""

from tests.compare import rows_of
from tests.conftest import data_dir
from tickwise.plans import decoding, quality, reports, rolling


def test_results_ignore_the_session_time_zone(spark):
    folder = data_dir("sf0.01")
    jobs = [decoding.trading_hours_ticks, quality.feed_outcome_counts, quality.feed_silence_gaps,
            rolling.session_starts, reports.market_breadth]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([rows_of(job(spark, folder).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
