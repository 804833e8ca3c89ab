"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

VIEWS = ["feed_records", "symbol_dictionary", "watchlist", "socket_frames", "trade_store", "reference_store"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{os.path.join(folder, v + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (
        f"spark {len(a)} rows, reference {len(b)} rows; "
        f"only in spark: {sorted(sa - sb, key=str)[:limit]}; only in reference: {sorted(sb - sa, key=str)[:limit]}"
    )
