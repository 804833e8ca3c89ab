"""Reference SQL (DuckDB dialect) stating what several jobs return.

Timestamps read from the tables are turned into plain UTC timestamps, so results do
not depend on the connection's time zone.  Each constant reads the input tables
registered as views under their own names
(``feed_records``, ``symbol_dictionary``, ``watchlist``, ``socket_frames``) and
computes a job's result with no shared parsing code, so tests can compare the
Spark job against it.  Lists are 1-based in DuckDB, so frame field ``i`` is
``f[i + 1]``.
"""

from __future__ import annotations

from tickwise.schema import FRAME_FIELDS, TICK_COLUMNS

_DEC = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
_INT = r"'^\s*[+-]?\d+\s*$'"


def _typed(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "double":
        return f"CASE WHEN regexp_matches({f}, {_DEC}) THEN TRY_CAST(trim({f}) AS DOUBLE) END"
    if kind == "bigint":
        return (
            f"CASE WHEN regexp_matches({f}, {_INT}) THEN TRY_CAST(trim({f}) AS BIGINT) "
            f"WHEN regexp_matches({f}, {_DEC}) THEN TRY_CAST(trunc(TRY_CAST(trim({f}) AS DECIMAL(38,18))) AS BIGINT) END"
        )
    if kind == "symbol":
        return f"NULLIF({f}, '')"
    return f


_FIELDS = ",\n    ".join(
    f"{_typed(i, 'symbol' if name == 'symbol' else kind)} AS {name}" for i, name, kind in FRAME_FIELDS
)

# Distinct records, their envelope, and every quote frame as a typed tick.
TICKS_CTE = f"""
records AS (
  SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS kafka_ts, value FROM feed_records
),
texts AS (
  SELECT *, TRY(decode(value)) AS txt FROM records
),
envelopes AS (
  SELECT "partition", "offset", kafka_ts, value,
    CASE WHEN TRY(json_type(txt)) = 'OBJECT' THEN
      CASE json_type(txt, '$.timestamp')
        WHEN 'VARCHAR' THEN json_extract_string(txt, '$.timestamp')
        WHEN 'DOUBLE' THEN regexp_extract(txt, '"timestamp"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
        WHEN 'BIGINT' THEN regexp_extract(txt, '"timestamp"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
        WHEN 'UBIGINT' THEN regexp_extract(txt, '"timestamp"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
        ELSE json_extract(txt, '$.timestamp')::VARCHAR END
    END AS ts_text,
    CASE WHEN TRY(json_type(txt)) = 'OBJECT' THEN json_extract_string(txt, '$.message') END AS message
  FROM texts
),
frames AS (
  SELECT *, string_split(message, '|') AS f,
    make_timestamp(TRY_CAST(trunc(TRY_CAST(trim(ts_text) AS DECIMAL(38,18)) * 1000000) AS BIGINT)) AS event_ts
  FROM envelopes WHERE starts_with(message, 'S#')
),
ticks AS (
  SELECT "partition", "offset", event_ts, date_trunc('second', event_ts) AS trade_timestamp,
    substr(f[1], 3) AS instrument_id,
    {_FIELDS},
    len(f) AS n_fields, kafka_ts, value
  FROM frames
),
ids AS (
  SELECT instrument_id, min(symbol) AS dict_symbol FROM symbol_dictionary GROUP BY instrument_id
),
resolved AS (
  SELECT t.* REPLACE (coalesce(t.symbol, i.dict_symbol) AS symbol),
    (t.symbol IS NULL AND i.dict_symbol IS NOT NULL) AS resolved
  FROM ticks t LEFT JOIN ids i USING (instrument_id)
),
identified AS (
  SELECT * FROM resolved WHERE symbol IS NOT NULL AND session IS NOT NULL AND event_ts IS NOT NULL
),
priced AS (
  SELECT * FROM identified WHERE price IS NOT NULL
)"""

_TICK_COLS = ", ".join(f'"{c}"' for c in TICK_COLUMNS)


def _with(body: str) -> str:
    return f"WITH {TICKS_CTE}\n{body}"


DECODE_TICKS_SQL = _with(f"SELECT {_TICK_COLS} FROM ticks")

RESOLVE_SYMBOLS_SQL = _with('SELECT "partition", "offset", instrument_id, symbol, resolved FROM resolved')

IDENTIFIED_TICKS_SQL = _with(f"SELECT {_TICK_COLS} FROM identified")

PRICED_TICKS_SQL = _with(f"SELECT {_TICK_COLS} FROM priced")

# Local time is UTC+7 with no daylight saving.
TRADING_HOURS_TICKS_SQL = _with(f"""
SELECT {_TICK_COLS} FROM (
  SELECT *, trade_timestamp + INTERVAL 7 HOUR AS lt FROM priced
) WHERE isodow(lt) <= 5
  AND ((CAST(lt AS TIME) >= TIME '09:00:00' AND CAST(lt AS TIME) < TIME '11:30:00')
    OR (CAST(lt AS TIME) >= TIME '13:00:00' AND CAST(lt AS TIME) < TIME '15:00:00'))""")

BOOK_DEPTH_SQL = _with("""
SELECT "partition", "offset", symbol, trade_timestamp,
  CASE WHEN b + s <> 0 THEN b::DOUBLE / (b + s) * 100 END AS buy_volume_depth_percentage,
  CASE WHEN b + s <> 0 THEN s::DOUBLE / (b + s) * 100 END AS sell_volume_depth_percentage
FROM (SELECT *, buy_volume_1 + buy_volume_2 + buy_volume_3 AS b,
             sell_volume_1 + sell_volume_2 + sell_volume_3 AS s FROM priced)""")

OUT_OF_BAND_PRICES_SQL = _with("""
SELECT "partition", "offset", symbol, trade_timestamp, price, floor, ceiling FROM priced
WHERE floor IS NOT NULL AND ceiling IS NOT NULL AND (price < floor OR price > ceiling)""")

QUARANTINE_FEED_RECORDS_SQL = f"""WITH {TICKS_CTE.split('frames AS')[0].rstrip().rstrip(',')},
decoded AS (
  SELECT e.*, string_split(e.message, '|') AS f,
    make_timestamp(TRY_CAST(trunc(TRY_CAST(trim(e.ts_text) AS DECIMAL(38,18)) * 1000000) AS BIGINT)) AS event_ts
  FROM envelopes e
),
ids AS (SELECT instrument_id, min(symbol) AS dict_symbol FROM symbol_dictionary GROUP BY instrument_id)
SELECT "partition", "offset", reason, value FROM (
  SELECT d."partition", d."offset", d.value,
    CASE WHEN d.message IS NULL THEN 'bad_envelope'
         WHEN NOT starts_with(d.message, 'S#') THEN 'control'
         WHEN d.event_ts IS NULL THEN 'bad_time'
         WHEN len(d.f) < 64 THEN 'short_frame'
         WHEN coalesce(NULLIF(d.f[2], ''), i.dict_symbol) IS NULL THEN 'no_symbol' END AS reason
  FROM decoded d LEFT JOIN ids i ON i.instrument_id = substr(d.f[1], 3)
) WHERE reason IS NOT NULL"""

SESSION_STARTS_SQL = _with("""
SELECT symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day, session,
  min(trade_timestamp) AS session_start, count(*) AS ticks
FROM priced GROUP BY ALL""")

UNKNOWN_INSTRUMENTS_SQL = _with("""
SELECT instrument_id, count(*) AS ticks, count(t.symbol) AS with_symbol,
  min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM ticks t WHERE instrument_id NOT IN (SELECT instrument_id FROM symbol_dictionary)
GROUP BY instrument_id""")

# One row per (symbol, second): the last priced tick in tick order.
_TRADES_CTE = """,
latest AS (
  SELECT * FROM priced
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_timestamp
                             ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) = 1
)"""

LATEST_QUOTE_SQL = _with(_TRADES_CTE + """
SELECT symbol,
  arg_max(price, trade_timestamp) FILTER (WHERE price IS NOT NULL) AS price,
  arg_max(diff_percentage, trade_timestamp) FILTER (WHERE diff_percentage IS NOT NULL) AS diff_percentage,
  arg_max(diff_value, trade_timestamp) FILTER (WHERE diff_value IS NOT NULL) AS diff_value
FROM latest GROUP BY symbol""")

CHANGE_DIRECTION_SQL = f"""SELECT *,
  CASE WHEN diff_percentage >= 0.0001 THEN 'up' WHEN diff_percentage < 0.0001 THEN 'not_up' END AS percent_direction,
  CASE WHEN diff_value >= 0.00001 THEN 'up' WHEN diff_value < 0.00001 THEN 'not_up' END AS value_direction
FROM ({LATEST_QUOTE_SQL})"""


def _ladder_sql(side: str, measure: str) -> str:
    cols = ",\n  ".join(
        f"arg_max({side}_{measure}_{n}, trade_timestamp) FILTER (WHERE {side}_{measure}_{n} IS NOT NULL) AS l{n}"
        for n in (1, 2, 3)
    )
    return _with(_TRADES_CTE + f"""
SELECT symbol, level, {measure} FROM (
  SELECT symbol, [l1, l2, l3] AS v FROM (SELECT symbol,
  {cols}
  FROM latest GROUP BY symbol)
), LATERAL (SELECT unnest([1, 2, 3]) AS level, unnest(v) AS {measure})""")


BID_PRICES_SQL = _ladder_sql("buy", "price")
BID_VOLUMES_SQL = _ladder_sql("buy", "volume")
ASK_PRICES_SQL = _ladder_sql("sell", "price")
ASK_VOLUMES_SQL = _ladder_sql("sell", "volume")

BOOK_SENTIMENT_SQL = f"""SELECT symbol, buy_volume_depth_percentage,
  CASE WHEN buy_volume_depth_percentage BETWEEN 0 AND 50 THEN 'Bear'
       WHEN buy_volume_depth_percentage > 50 AND buy_volume_depth_percentage <= 100 THEN 'Bull' END AS sentiment
FROM (
  SELECT d.symbol, arg_max(d.buy_volume_depth_percentage, d.trade_timestamp)
    FILTER (WHERE d.buy_volume_depth_percentage IS NOT NULL) AS buy_volume_depth_percentage
  FROM ({BOOK_DEPTH_SQL}) d
  JOIN ({_with(_TRADES_CTE + ' SELECT "partition", "offset" FROM latest')}) l USING ("partition", "offset")
  GROUP BY d.symbol
)"""

PRICE_SERIES_SQL = _with(_TRADES_CTE + """
SELECT symbol, price::DOUBLE AS value, trade_timestamp FROM latest ORDER BY symbol, trade_timestamp""")

VOLUME_SERIES_SQL = _with(_TRADES_CTE + """
SELECT symbol, total_volume::DOUBLE AS value, trade_timestamp FROM latest ORDER BY symbol, trade_timestamp""")

MARKET_BREADTH_SQL = _with(_TRADES_CTE + """
SELECT day, count(*) AS symbols,
  count(*) FILTER (WHERE c >= 0.0001) AS advancing,
  count(*) FILTER (WHERE c < 0.0001) AS not_advancing,
  count(*) FILTER (WHERE c IS NULL) AS unknown
FROM (
  SELECT symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day,
    arg_max(diff_percentage, trade_timestamp) FILTER (WHERE diff_percentage IS NOT NULL) AS c
  FROM latest GROUP BY ALL
) GROUP BY day""")

TOP_MOVERS_SQL = _with(_TRADES_CTE + """
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, diff_percentage, price FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY diff_percentage DESC, symbol ASC) AS rank FROM (
    SELECT symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day,
      arg_max(diff_percentage, trade_timestamp) AS diff_percentage,
      arg_max(price, trade_timestamp) AS price
    FROM latest WHERE diff_percentage IS NOT NULL GROUP BY ALL
  )
) WHERE rank <= 10""")

# Each distinct envelope counts once in the sum; the reported volume is the latest tick's.
DAILY_VOLUME_RECONCILIATION_SQL = _with("""
SELECT symbol, day, summed_volume, reported_volume, reported_volume - summed_volume AS difference FROM (
  SELECT symbol, day, sum(traded_volume) FILTER (WHERE copy = 1) AS summed_volume,
    arg_max(total_volume, (event_ts, "partition", "offset")) FILTER (WHERE total_volume IS NOT NULL) AS reported_volume
  FROM (
    SELECT *, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day,
      row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS copy
    FROM priced
  )
  GROUP BY symbol, day
)""")

CONTROL_FRAME_LOG_SQL = """SELECT timezone('UTC', received_at) AS received_at, message FROM socket_frames
WHERE message IS NULL OR NOT starts_with(message, 'S#')"""

UNKNOWN_WATCHLIST_SYMBOLS_SQL = """SELECT DISTINCT symbol FROM watchlist
WHERE symbol NOT IN (SELECT symbol FROM symbol_dictionary)"""

REDELIVERED_RECORDS_SQL = """SELECT value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT DISTINCT "partition", "offset", value FROM feed_records)
GROUP BY value HAVING count(*) >= 2"""

FEED_OUTCOME_COUNTS_SQL = f"""WITH q AS ({QUARANTINE_FEED_RECORDS_SQL}),
p AS ({PRICED_TICKS_SQL}),
r AS (SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS kafka_ts FROM feed_records)
SELECT CAST(r.kafka_ts + INTERVAL 7 HOUR AS DATE) AS day,
  coalesce(q.reason, CASE WHEN p."offset" IS NOT NULL THEN 'priced' ELSE 'unpriced' END) AS outcome,
  count(*) AS records
FROM r LEFT JOIN q USING ("partition", "offset") LEFT JOIN p USING ("partition", "offset")
GROUP BY ALL"""


# The market and foreign-flow tables: last qualifying tick per (symbol, second).
_MARKET_CTE = _TRADES_CTE
_FOREIGN_CTE = """,
flow AS (
  SELECT * FROM identified WHERE room IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_timestamp
                             ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) = 1
)"""


def _latest_sql(cte: str, source: str, metrics: list[str]) -> str:
    cols = ",\n  ".join(f"arg_max({m}, trade_timestamp) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in metrics)
    return _with(cte + f"\nSELECT symbol,\n  {cols}\nFROM {source} GROUP BY symbol")


LATEST_MARKET_STATS_SQL = _latest_sql(_MARKET_CTE, "latest", ["high", "low", "avg", "open", "close"])
LATEST_FOREIGN_FLOW_SQL = _latest_sql(_FOREIGN_CTE, "flow", ["room", "buy", "sell"])

DAILY_MARKET_SUMMARY_SQL = _with(_MARKET_CTE + """
SELECT symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day,
  arg_max(high, trade_timestamp) FILTER (WHERE high IS NOT NULL) AS high,
  arg_max(low, trade_timestamp) FILTER (WHERE low IS NOT NULL) AS low,
  arg_max(avg, trade_timestamp) FILTER (WHERE avg IS NOT NULL) AS avg,
  arg_max(open, trade_timestamp) FILTER (WHERE open IS NOT NULL) AS open,
  arg_max(close, trade_timestamp) FILTER (WHERE close IS NOT NULL) AS close,
  max(trade_timestamp) AS last_update
FROM latest GROUP BY ALL""")

# Consecutive distinct receipt times over 120 s apart inside a trading period (local UTC+7, Mon-Fri).
FEED_SILENCE_GAPS_SQL = _with("""
SELECT day, gap_start, gap_end, seconds FROM (
  SELECT day, lag(event_ts) OVER (PARTITION BY day, period ORDER BY event_ts) AS gap_start, event_ts AS gap_end,
    (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY day, period ORDER BY event_ts))) / 1e6 AS seconds
  FROM (
    SELECT DISTINCT event_ts, CAST(event_ts + INTERVAL 7 HOUR AS DATE) AS day,
      CASE WHEN CAST(event_ts + INTERVAL 7 HOUR AS TIME) >= TIME '09:00:00'
            AND CAST(event_ts + INTERVAL 7 HOUR AS TIME) < TIME '11:30:00' THEN 0
           WHEN CAST(event_ts + INTERVAL 7 HOUR AS TIME) >= TIME '13:00:00'
            AND CAST(event_ts + INTERVAL 7 HOUR AS TIME) < TIME '15:00:00' THEN 1 END AS period
    FROM ticks WHERE event_ts IS NOT NULL AND isodow(event_ts + INTERVAL 7 HOUR) <= 5
  ) WHERE period IS NOT NULL
) WHERE seconds > 120""")


def _rolling_sql(source: str, length: int, slide: int, measures: str, extra: str = "") -> str:
    return _with(f""",
src AS ({source}),
placed AS (
  SELECT src.*, w.start_us FROM src,
  LATERAL (SELECT (epoch_us(src.event_ts) // {slide * 1000000} - k) * {slide * 1000000} AS start_us
           FROM range(0, {length // slide}) t(k)) w
  WHERE epoch_us(src.event_ts) < w.start_us + {length * 1000000}
)
SELECT make_timestamp(start_us + {length * 1000000}) AS ingest_time, symbol,
  arg_max(session, (event_ts, "partition", "offset")) AS session,
  {measures}{extra}
FROM placed GROUP BY symbol, start_us""")


_PRICED_WITH_DEPTH = """SELECT *, CASE WHEN b + s <> 0 THEN b::DOUBLE / (b + s) * 100 END AS bp,
         CASE WHEN b + s <> 0 THEN s::DOUBLE / (b + s) * 100 END AS sp
       FROM (SELECT *, buy_volume_1 + buy_volume_2 + buy_volume_3 AS b,
             sell_volume_1 + sell_volume_2 + sell_volume_3 AS s FROM priced)"""
_TRADE_MEASURES = """avg(price) AS rolling_price, avg(diff_value) AS rolling_diff_value, avg(diff_percentage) AS rolling_diff_percentage,
  avg(bp) AS rolling_buy_power, avg(sp) AS rolling_sell_power, sum(traded_volume) AS rolling_volume,
  coalesce(CAST(round(sum(price * traded_volume)) AS BIGINT), 0) AS rolling_total"""
_FOREIGN_SOURCE = "SELECT * FROM identified WHERE room IS NOT NULL"
_FOREIGN_MEASURES = "avg(buy) AS rolling_buy, avg(sell) AS rolling_sell, avg(room) AS rolling_room"

AGGREGATE_TRADES_ROLLING_SQL = _rolling_sql(_PRICED_WITH_DEPTH, 10, 5, _TRADE_MEASURES)
AGGREGATE_FOREIGN_ROLLING_SQL = _rolling_sql(_FOREIGN_SOURCE, 60, 30, _FOREIGN_MEASURES)


def _after_warmup_sql(rolling: str, source: str, warmup: int, columns: str) -> str:
    """Windows kept from ``warmup`` seconds after the first second of their session and local day."""
    return f"""WITH w AS ({rolling}),
s AS (SELECT * FROM ({_with(f" SELECT symbol, session, trade_timestamp FROM ({source})")})),
starts AS (SELECT symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day, session,
                  min(trade_timestamp) AS session_start FROM s GROUP BY ALL)
SELECT {columns} FROM w JOIN starts ON w.symbol = starts.symbol AND w.session = starts.session
  AND CAST(w.last_ts + INTERVAL 7 HOUR AS DATE) = starts.day
WHERE w.ingest_time >= starts.session_start + INTERVAL {warmup} SECOND"""


_LAST_TS = ',\n  arg_max(trade_timestamp, (event_ts, "partition", "offset")) AS last_ts'
AGGREGATE_TRADES_AFTER_WARMUP_SQL = _after_warmup_sql(
    _rolling_sql(_PRICED_WITH_DEPTH, 10, 5, _TRADE_MEASURES, _LAST_TS), "SELECT * FROM priced", 15,
    "w.ingest_time, w.symbol, w.session, rolling_price, rolling_diff_value, rolling_diff_percentage, "
    "rolling_buy_power, rolling_sell_power, rolling_volume, rolling_total",
)
AGGREGATE_FOREIGN_AFTER_WARMUP_SQL = _after_warmup_sql(
    _rolling_sql(_FOREIGN_SOURCE, 60, 30, _FOREIGN_MEASURES, _LAST_TS), _FOREIGN_SOURCE, 90,
    "w.ingest_time, w.symbol, w.session, rolling_buy, rolling_sell, rolling_room",
)

# Watched instruments: watchlist symbols turned into ids through the dictionary.
_WATCHED_IDS = "SELECT DISTINCT d.instrument_id FROM watchlist w JOIN symbol_dictionary d ON d.symbol = w.symbol"

WATCHLIST_TICKS_SQL = _with(f"SELECT {_TICK_COLS} FROM ticks WHERE instrument_id IN ({_WATCHED_IDS})")


STREAM_WATCHLIST_QUOTES_SQL = f"SELECT * FROM ({LATEST_QUOTE_SQL}) WHERE symbol IN (SELECT symbol FROM watchlist)"

# Row counts of the four serving tables: one row per (symbol, second) with a priced tick,
# and per (symbol, second) with a room for foreign flow.
FEED_TO_SERVING_TABLES_SQL = _with("""
SELECT table_name, row_count FROM (
  SELECT 'trades' AS table_name, count(DISTINCT (symbol, trade_timestamp)) AS row_count FROM priced
  UNION ALL SELECT 'order_book', count(DISTINCT (symbol, trade_timestamp)) FROM priced
  UNION ALL SELECT 'market', count(DISTINCT (symbol, trade_timestamp)) FROM priced
  UNION ALL SELECT 'foreign_flow', count(DISTINCT (symbol, trade_timestamp)) FROM identified WHERE room IS NOT NULL
)""")

# Identified ticks per local day of their second: what the archive holds.
ARCHIVE_DECODED_TICKS_SQL = _with("""
SELECT CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day, count(*) AS rows FROM identified GROUP BY 1""")

# Rows of the four serving tables on the latest local day found among identified ticks.
BACKFILL_SERVING_DAY_SQL = _with(""",
d AS (SELECT max(CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE)) AS day FROM identified),
p AS (SELECT * FROM priced WHERE CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) = (SELECT day FROM d)),
f AS (SELECT * FROM identified WHERE room IS NOT NULL
        AND CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) = (SELECT day FROM d))
SELECT table_name, day_rows FROM (
  SELECT 'trades' AS table_name, count(DISTINCT (symbol, trade_timestamp)) AS day_rows FROM p
  UNION ALL SELECT 'order_book', count(DISTINCT (symbol, trade_timestamp)) FROM p
  UNION ALL SELECT 'market', count(DISTINCT (symbol, trade_timestamp)) FROM p
  UNION ALL SELECT 'foreign_flow', count(DISTINCT (symbol, trade_timestamp)) FROM f
)""")

# Each distinct envelope once, at its least log position.
_ONCE = """,
once AS (
  SELECT * FROM identified QUALIFY row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") = 1
)"""

PRICE_CANDLES_SQL = _with(_ONCE + """
SELECT symbol, date_trunc('minute', event_ts) AS bar_start,
  arg_min(price, (event_ts, "partition", "offset")) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (event_ts, "partition", "offset")) AS close,
  TRY_CAST(sum(traded_volume) AS BIGINT) AS volume, sum(price * traded_volume) AS turnover
FROM once WHERE price IS NOT NULL GROUP BY ALL""")

DAILY_ORDER_FLOW_SQL = _with(_ONCE + """,
quoted AS (
  SELECT *, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day,
    last_value(CASE WHEN buy_price_1 IS NOT NULL AND sell_price_1 IS NOT NULL THEN {'b': buy_price_1, 's': sell_price_1} END IGNORE NULLS)
      OVER (PARTITION BY symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) ORDER BY event_ts, "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS q
  FROM once
),
sided AS (
  SELECT *, CASE WHEN price >= q.s THEN 1 WHEN price <= q.b THEN -1 ELSE 0 END AS side
  FROM quoted WHERE price IS NOT NULL AND traded_volume IS NOT NULL
)
SELECT symbol, day,
  coalesce(sum(traded_volume) FILTER (WHERE side = 1), 0)::BIGINT AS bought,
  coalesce(sum(traded_volume) FILTER (WHERE side = -1), 0)::BIGINT AS sold,
  coalesce(sum(traded_volume) FILTER (WHERE side = 0), 0)::BIGINT AS undecided,
  sum(traded_volume * side)::BIGINT AS net
FROM sided GROUP BY ALL""")

INTRADAY_VOLUME_PROFILE_SQL = _with(_ONCE + """,
placed AS (
  SELECT symbol, traded_volume, lt::DATE AS day, hour(lt) * 60 + minute(lt) AS m
  FROM (SELECT *, trade_timestamp + INTERVAL 7 HOUR AS lt FROM once WHERE price IS NOT NULL AND traded_volume IS NOT NULL)
  WHERE isodow(lt) <= 5
)
SELECT symbol, CASE WHEN m < 720 THEN 'morning' ELSE 'afternoon' END AS period,
  (CASE WHEN m < 720 THEN m - 540 ELSE m - 780 END)::INT AS minute,
  sum(traded_volume)::BIGINT AS volume, count(DISTINCT day) AS days,
  sum(traded_volume) / nullif(sum(sum(traded_volume)) OVER (PARTITION BY symbol), 0) AS share
FROM placed WHERE m BETWEEN 540 AND 689 OR m BETWEEN 780 AND 899 GROUP BY symbol, m""")

SENTIMENT_BACKTEST_SQL = _with(_TRADES_CTE + """,
labelled AS (
  SELECT symbol, trade_timestamp, price,
    (buy_volume_1 + buy_volume_2 + buy_volume_3)::DOUBLE / nullif(buy_volume_1 + buy_volume_2 + buy_volume_3
      + sell_volume_1 + sell_volume_2 + sell_volume_3, 0) * 100 AS depth
  FROM latest
),
moved AS (
  SELECT r.symbol, CASE WHEN r.depth <= 50 THEN 'Bear' ELSE 'Bull' END AS sentiment, r.price,
    arg_max(t.price, t.trade_timestamp) AS later
  FROM labelled r JOIN latest t ON t.symbol = r.symbol AND t.trade_timestamp > r.trade_timestamp
    AND t.trade_timestamp <= r.trade_timestamp + INTERVAL 5 MINUTE
  WHERE r.depth BETWEEN 0 AND 100 AND r.price <> 0 GROUP BY r.symbol, r.trade_timestamp, r.depth, r.price
)
SELECT symbol, sentiment, count(*) AS readings, avg(later / price) AS mean_ratio,
  avg(CASE WHEN sentiment = 'Bull' THEN later > price ELSE later < price END::INT) AS foretold
FROM moved GROUP BY ALL""")

STREAM_LIMIT_ALERTS_SQL = _with("""
SELECT symbol, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day, side,
  min(event_ts) AS reached_at, arg_min(price, (event_ts, "partition", "offset")) AS price
FROM (SELECT *, 'ceiling' AS side FROM priced WHERE price = ceiling UNION ALL SELECT *, 'floor' FROM priced WHERE price = floor)
GROUP BY ALL""")

REFRESH_SYMBOL_DICTIONARY_SQL = _with(""",
seen AS (
  SELECT instrument_id, symbol, event_ts, "partition", "offset" FROM ticks
  WHERE symbol IS NOT NULL AND session IS NOT NULL AND event_ts IS NOT NULL AND instrument_id <> ''
    AND instrument_id NOT IN (SELECT instrument_id FROM symbol_dictionary)
  QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT symbol, instrument_id, 'dictionary' AS source FROM symbol_dictionary
UNION ALL SELECT symbol, instrument_id, 'feed' FROM (
  SELECT * FROM seen WHERE symbol NOT IN (SELECT symbol FROM symbol_dictionary)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) = 1
)""")

AUDIT_TRADE_STORE_SQL = _with(_TRADES_CTE + """,
stored AS (SELECT * REPLACE (timezone('UTC', trade_timestamp) AS trade_timestamp) FROM trade_store),
pairs AS (
  SELECT coalesce(l.symbol, s.symbol) AS symbol, coalesce(l.trade_timestamp, s.trade_timestamp) AS second,
    l.symbol IS NOT NULL AS in_log, s.symbol IS NOT NULL AS in_store,
    l.symbol IS NOT NULL AND s.symbol IS NOT NULL AND NOT (
      l.session IS NOT DISTINCT FROM s.session AND l.price IS NOT DISTINCT FROM s.price
      AND (l.traded_volume IS NOT DISTINCT FROM s.traded_volume OR (s.traded_volume IS NULL AND abs(l.traded_volume) > 2147483647))
      AND (l.total_volume IS NOT DISTINCT FROM s.total_volume OR (s.total_volume IS NULL AND abs(l.total_volume) > 2147483647))
      AND (l.total_value IS NOT DISTINCT FROM s.total_value OR (s.total_value IS NULL AND abs(l.total_value) > 2147483647))
      AND l.diff_value::FLOAT IS NOT DISTINCT FROM s.diff_value
      AND l.diff_percentage::FLOAT IS NOT DISTINCT FROM s.diff_percentage) AS differs
  FROM latest l FULL JOIN stored s ON l.symbol = s.symbol AND l.trade_timestamp = s.trade_timestamp
),
keys AS (
  SELECT symbol, second, bool_or(in_log) AS l, bool_or(in_store) AS s, bool_or(differs) AS d, count(*) - 1 AS again FROM pairs GROUP BY ALL
)
SELECT CAST(second + INTERVAL 7 HOUR AS DATE) AS day, symbol, count(*) FILTER (WHERE l) AS logged, count(*) FILTER (WHERE s) AS stored,
  count(*) FILTER (WHERE l AND NOT s) AS missing, count(*) FILTER (WHERE s AND NOT l) AS extra,
  count(*) FILTER (WHERE d) AS different, sum(again)::BIGINT AS repeated
FROM keys GROUP BY ALL""")

MISSED_TRADES_SQL = _with(_ONCE + """,
seen AS (
  SELECT *, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day FROM once WHERE total_volume IS NOT NULL
),
known AS (
  SELECT *, max(total_volume) OVER w AS top, lag(event_ts) OVER (PARTITION BY symbol, day ORDER BY event_ts, "partition", "offset") AS missed_from
  FROM seen WINDOW w AS (PARTITION BY symbol, day ORDER BY event_ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT "partition", "offset", symbol, day, missed_from, event_ts AS missed_until,
  (total_volume::HUGEINT - coalesce(top, 0) - coalesce(traded_volume, 0))::BIGINT AS missed_volume
FROM known WHERE total_volume::HUGEINT - coalesce(top, 0) - coalesce(traded_volume, 0) > 0""")

QUOTED_SPREAD_SQL = _with(_ONCE + """,
quotes AS (
  SELECT *, lt::DATE AS day, CASE WHEN lt::TIME < TIME '12:00' THEN TIME '11:30' ELSE TIME '15:00' END AS closes
  FROM (SELECT *, event_ts + INTERVAL 7 HOUR AS lt FROM once WHERE buy_price_1 > 0 AND sell_price_1 > 0)
  WHERE isodow(lt) <= 5 AND (lt::TIME >= TIME '09:00' AND lt::TIME < TIME '11:30' OR lt::TIME >= TIME '13:00' AND lt::TIME < TIME '15:00')
),
stood AS (
  SELECT *, epoch_us(coalesce(lead(lt) OVER (PARTITION BY symbol, day, closes ORDER BY event_ts, "partition", "offset"), day + closes)) - epoch_us(lt) AS us
  FROM quotes
)
SELECT symbol, day, sum(us) / 1e6 AS quoted_seconds,
  sum(us * (sell_price_1 - buy_price_1) / ((sell_price_1 + buy_price_1) / 2)) / sum(us) AS mean_spread
FROM stood GROUP BY ALL""")

UNUSUAL_VOLUME_SQL = _with(_TRADES_CTE + """,
rows_ AS (
  SELECT symbol, trade_timestamp, total_volume, lt::DATE AS day, lt::TIME AS t
  FROM (SELECT *, trade_timestamp + INTERVAL 7 HOUR AS lt FROM latest WHERE total_volume IS NOT NULL)
),
ranked AS (SELECT symbol, day, row_number() OVER (PARTITION BY symbol ORDER BY day) AS nth FROM (SELECT DISTINCT symbol, day FROM rows_)),
placed AS (SELECT * FROM rows_ JOIN ranked USING (symbol, day)),
compared AS (
  SELECT a.symbol, a.day, a.trade_timestamp, a.total_volume, d.day AS earlier,
    coalesce(arg_max(b.total_volume, b.t), 0) AS reached
  FROM placed a JOIN ranked d ON d.symbol = a.symbol AND d.nth BETWEEN a.nth - 5 AND a.nth - 1
  LEFT JOIN placed b ON b.symbol = d.symbol AND b.day = d.day AND b.t <= a.t
  GROUP BY ALL
),
summed AS (
  SELECT symbol, day, trade_timestamp, total_volume, count(*) AS n, sum(reached) AS s FROM compared GROUP BY ALL
)
SELECT symbol, day, trade_timestamp AS reached_at, total_volume, (s / n)::DOUBLE AS usual_volume
FROM summed WHERE s > 0 AND n * total_volume::HUGEINT >= 3 * s
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY trade_timestamp) = 1""")

RETURN_CORRELATIONS_SQL = _with(""",
open_ AS (
  SELECT symbol, price, event_ts, "partition", "offset", lt::DATE AS day, epoch_us(event_ts) AS us
  FROM (SELECT *, event_ts + INTERVAL 7 HOUR AS lt FROM priced)
  WHERE isodow(lt) <= 5 AND (lt::TIME >= TIME '09:00' AND lt::TIME < TIME '11:30' OR lt::TIME >= TIME '13:00' AND lt::TIME < TIME '15:00')
),
moments AS (
  SELECT symbol, day, unnest(generate_series(day + INTERVAL 2 HOUR, day + INTERVAL 8 HOUR, INTERVAL 5 MINUTE)) AS moment
  FROM (SELECT DISTINCT symbol, day FROM open_)
),
prices AS (
  SELECT m.symbol, m.day, m.moment, arg_max(t.price, (t.event_ts, t."partition", t."offset")) AS price
  FROM moments m LEFT JOIN open_ t ON t.symbol = m.symbol AND t.day = m.day AND t.event_ts < m.moment GROUP BY ALL
),
changes AS (
  SELECT a.symbol, a.moment, a.price / b.price - 1 AS r
  FROM prices a JOIN prices b ON a.symbol = b.symbol AND a.moment = b.moment + INTERVAL 5 MINUTE
  WHERE b.price <> 0 AND a.price IS NOT NULL
    AND ((a.moment + INTERVAL 7 HOUR)::TIME <= TIME '11:30' OR (b.moment + INTERVAL 7 HOUR)::TIME >= TIME '13:00')
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS moments,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM changes a JOIN changes b ON a.moment = b.moment AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2""")

REFERENCE_SQL: dict[str, str] = {
    "missed_trades": MISSED_TRADES_SQL,
    "quoted_spread": QUOTED_SPREAD_SQL,
    "unusual_volume": UNUSUAL_VOLUME_SQL,
    "return_correlations": RETURN_CORRELATIONS_SQL,
    "price_candles": PRICE_CANDLES_SQL,
    "daily_order_flow": DAILY_ORDER_FLOW_SQL,
    "intraday_volume_profile": INTRADAY_VOLUME_PROFILE_SQL,
    "sentiment_backtest": SENTIMENT_BACKTEST_SQL,
    "stream_limit_alerts": STREAM_LIMIT_ALERTS_SQL,
    "refresh_symbol_dictionary": REFRESH_SYMBOL_DICTIONARY_SQL,
    "audit_trade_store": AUDIT_TRADE_STORE_SQL,
    "decode_ticks": DECODE_TICKS_SQL,
    "resolve_symbols": RESOLVE_SYMBOLS_SQL,
    "identified_ticks": IDENTIFIED_TICKS_SQL,
    "priced_ticks": PRICED_TICKS_SQL,
    "trading_hours_ticks": TRADING_HOURS_TICKS_SQL,
    "book_depth": BOOK_DEPTH_SQL,
    "out_of_band_prices": OUT_OF_BAND_PRICES_SQL,
    "quarantine_feed_records": QUARANTINE_FEED_RECORDS_SQL,
    "session_starts": SESSION_STARTS_SQL,
    "unknown_instruments": UNKNOWN_INSTRUMENTS_SQL,
    "latest_quote": LATEST_QUOTE_SQL,
    "change_direction": CHANGE_DIRECTION_SQL,
    "bid_prices": BID_PRICES_SQL,
    "bid_volumes": BID_VOLUMES_SQL,
    "ask_prices": ASK_PRICES_SQL,
    "ask_volumes": ASK_VOLUMES_SQL,
    "book_sentiment": BOOK_SENTIMENT_SQL,
    "price_series": PRICE_SERIES_SQL,
    "volume_series": VOLUME_SERIES_SQL,
    "market_breadth": MARKET_BREADTH_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "daily_volume_reconciliation": DAILY_VOLUME_RECONCILIATION_SQL,
    "control_frame_log": CONTROL_FRAME_LOG_SQL,
    "unknown_watchlist_symbols": UNKNOWN_WATCHLIST_SYMBOLS_SQL,
    "redelivered_records": REDELIVERED_RECORDS_SQL,
    "feed_outcome_counts": FEED_OUTCOME_COUNTS_SQL,
    "latest_market_stats": LATEST_MARKET_STATS_SQL,
    "latest_foreign_flow": LATEST_FOREIGN_FLOW_SQL,
    "daily_market_summary": DAILY_MARKET_SUMMARY_SQL,
    "feed_silence_gaps": FEED_SILENCE_GAPS_SQL,
    "watchlist_ticks": WATCHLIST_TICKS_SQL,
    "stream_latest_quote": LATEST_QUOTE_SQL,
    "stream_watchlist_quotes": STREAM_WATCHLIST_QUOTES_SQL,
    "stream_book_sentiment": BOOK_SENTIMENT_SQL,
    "stream_quarantine": QUARANTINE_FEED_RECORDS_SQL,
    "feed_to_serving_tables": FEED_TO_SERVING_TABLES_SQL,
    "archive_decoded_ticks": ARCHIVE_DECODED_TICKS_SQL,
    "backfill_serving_day": BACKFILL_SERVING_DAY_SQL,
}
