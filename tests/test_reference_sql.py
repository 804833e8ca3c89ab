"""Each job equals its reference SQL, computed by DuckDB from the same tables."""

import pytest

from tests.compare import diff, duck
from tests.conftest import data_dir
from tickwise.plans import analysis, dashboard, decoding, ingest, quality, reports, rolling, stores, streams
from tickwise.sql import REFERENCE_SQL

JOBS = {
    "price_candles": analysis.price_candles,
    "daily_order_flow": analysis.daily_order_flow,
    "intraday_volume_profile": analysis.intraday_volume_profile,
    "sentiment_backtest": analysis.sentiment_backtest,
    "stream_limit_alerts": streams.stream_limit_alerts,
    "refresh_symbol_dictionary": stores.refresh_symbol_dictionary,
    "audit_trade_store": stores.audit_trade_store,
    "decode_ticks": decoding.decode_ticks,
    "resolve_symbols": decoding.resolve_symbols,
    "identified_ticks": decoding.identified_ticks,
    "priced_ticks": decoding.priced_ticks,
    "trading_hours_ticks": decoding.trading_hours_ticks,
    "book_depth": decoding.book_depth,
    "out_of_band_prices": quality.out_of_band_prices,
    "quarantine_feed_records": decoding.quarantine_feed_records,
    "session_starts": rolling.session_starts,
    "unknown_instruments": quality.unknown_instruments,
    "latest_quote": dashboard.latest_quote,
    "change_direction": dashboard.change_direction,
    "bid_prices": dashboard.bid_prices,
    "bid_volumes": dashboard.bid_volumes,
    "ask_prices": dashboard.ask_prices,
    "ask_volumes": dashboard.ask_volumes,
    "book_sentiment": dashboard.book_sentiment,
    "price_series": dashboard.price_series,
    "volume_series": dashboard.volume_series,
    "market_breadth": reports.market_breadth,
    "top_movers": reports.top_movers,
    "daily_volume_reconciliation": quality.daily_volume_reconciliation,
    "control_frame_log": ingest.control_frame_log,
    "unknown_watchlist_symbols": decoding.unknown_watchlist_symbols,
    "redelivered_records": quality.redelivered_records,
    "feed_outcome_counts": quality.feed_outcome_counts,
    "latest_market_stats": dashboard.latest_market_stats,
    "latest_foreign_flow": dashboard.latest_foreign_flow,
    "missed_trades": analysis.missed_trades,
    "quoted_spread": analysis.quoted_spread,
    "unusual_volume": analysis.unusual_volume,
    "return_correlations": analysis.return_correlations,
    "daily_market_summary": reports.daily_market_summary,
    "feed_silence_gaps": quality.feed_silence_gaps,
    "watchlist_ticks": decoding.watchlist_ticks,
    "stream_latest_quote": streams.stream_latest_quote,
    "stream_watchlist_quotes": streams.stream_watchlist_quotes,
    "stream_book_sentiment": streams.stream_book_sentiment,
    "stream_quarantine": streams.stream_quarantine,
    "feed_to_serving_tables": streams.feed_to_serving_tables,
    "archive_decoded_ticks": stores.archive_decoded_ticks,
    "backfill_serving_day": stores.backfill_serving_day,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = JOBS[name](spark, folder)
    con = duck(folder)
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == got.columns
    problem = diff(got.collect(), want)
    assert problem is None, problem


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (rolling.aggregate_trades, "AGGREGATE_TRADES_ROLLING_SQL"),
        (rolling.aggregate_foreign, "AGGREGATE_FOREIGN_ROLLING_SQL"),
        (rolling.aggregate_trades_after_warmup, "AGGREGATE_TRADES_AFTER_WARMUP_SQL"),
        (rolling.aggregate_foreign_after_warmup, "AGGREGATE_FOREIGN_AFTER_WARMUP_SQL"),
    ],
)
def test_rolling_windows_match_reference_sql(spark, job, sql, scale):
    import tickwise.sql as ref

    folder = data_dir(scale)
    got = job(spark, folder).drop("uuid")
    con = duck(folder)
    want = con.execute(getattr(ref, sql)).fetchall()
    assert [d[0] for d in con.description] == got.columns
    problem = diff(got.collect(), want)
    assert problem is None, problem
