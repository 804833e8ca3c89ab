"""The one-row watchlist dashboard agrees with the separate panels."""

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from tickwise.plans import dashboard as d


def test_watchlist_dashboard_matches_panels(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        watched = sorted({r.symbol for r in spark.read.parquet(f"{folder}/watchlist.parquet").collect()})
        got = {r.symbol: r for r in d.watchlist_dashboard(spark, folder).collect()}
        assert sorted(got) == watched
        quote = {r.symbol: r for r in d.change_direction(spark, folder, watched).collect()}
        senti = {r.symbol: r for r in d.book_sentiment(spark, folder, watched).collect()}
        ladders = {}
        for fn, side, measure in ((d.bid_prices, "buy", "price"), (d.bid_volumes, "buy", "volume"),
                                  (d.ask_prices, "sell", "price"), (d.ask_volumes, "sell", "volume")):
            for r in fn(spark, folder, watched).collect():
                ladders[(r.symbol, f"{side}_{measure}_{r.level}")] = r[measure]
        for s in watched:
            row = got[s]
            q = quote.get(s)
            for c in ("price", "diff_percentage", "diff_value", "percent_direction", "value_direction"):
                assert row[c] == (q[c] if q else None), (s, c)
            for (sym, col), v in ladders.items():
                if sym == s:
                    assert row[col] == v, (s, col)
            sb = senti.get(s)
            assert row.sentiment == (sb.sentiment if sb else None)
            assert row.buy_volume_depth_percentage == (sb.buy_volume_depth_percentage if sb else None)


def test_symbol_lists_restrict_exactly(spark):
    folder = data_dir("sf0.01")
    all_rows = d.price_series(spark, folder)
    some = [r.symbol for r in all_rows.select("symbol").distinct().limit(2).collect()] + ["kzi"]
    got = d.price_series(spark, folder, some)
    want = all_rows.filter(F.col("symbol").isin(some))
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert got.filter(F.col("symbol") == "kzi").count() == 0


def test_jobs_over_stored_tables_match_jobs_over_the_log(spark):
    import os
    import tempfile

    from tickwise.plans import inputs, reports
    from tickwise.streaming import pipeline as pl

    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    sink = pl.ServingSink(inputs.dictionary(spark, folder), root)
    batch = inputs.records(spark, folder)
    sink(batch, 0)
    sink(batch, 1)  # a replayed batch: stored copies the key rule collapses
    jobs = [d.latest_quote, d.change_direction, d.price_series, d.volume_series, d.bid_prices, d.bid_volumes,
            d.ask_prices, d.ask_volumes, d.book_sentiment, d.recent_price_series, d.time_lookup,
            d.latest_market_stats, d.latest_foreign_flow, d.watchlist_dashboard,
            reports.daily_market_summary, reports.market_breadth, reports.top_movers]
    for job in jobs:
        got = job(spark, folder, tables_root=root)
        want = job(spark, folder)
        cols = [c for c in want.columns if c != "uuid"]
        assert rows_of(got.select(*cols).collect()) == rows_of(want.select(*cols).collect()), job.__name__
    assert os.path.isdir(os.path.join(root, "trades"))
