"""Build small message-log records for tests.  All frames here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tickwise.schema import FEED_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def frame(instrument="hose:1", n_fields=77, **fields) -> str:
    """A pipe-separated frame with ``n_fields`` fields; ``f42="100"`` style overrides by position."""
    parts = [""] * n_fields
    parts[0] = f"S#{instrument}"
    for k, v in fields.items():
        parts[int(k[1:])] = str(v)
    return "|".join(parts)


def full_tick(symbol="AAA", price=100, session="CONT", **extra) -> dict:
    """Field overrides for a complete priced tick with a full book."""
    f = {"f1": symbol, "f42": price, "f43": 10, "f63": session, "f65": 5000,
         "f2": 99, "f3": 100, "f4": 98, "f5": 200, "f6": 97, "f7": 300,
         "f22": 101, "f23": 50, "f24": 102, "f25": 50, "f26": 103, "f27": 100,
         "f52": 1, "f53": 0.5, "f54": 1000, "f55": 100000, "f59": 110, "f60": 90, "f61": 99}
    f.update(extra)
    return f


def envelope(message, ts, number=False) -> bytes:
    stamp = ts if number else str(ts)
    if number:
        return ('{"timestamp": %s, "message": %s}' % (ts, json.dumps(message))).encode()
    return json.dumps({"timestamp": stamp, "message": message}).encode()


def records(spark, rows):
    """rows: (offset, value_bytes) or (offset, value_bytes, partition)."""
    out = []
    for r in rows:
        offset, value = r[0], r[1]
        part = r[2] if len(r) > 2 else 0
        out.append((b"k", value, "t", part, offset, dt.datetime(2025, 3, 3, 3, 0, 0), 0))
    return spark.createDataFrame(out, FEED_SCHEMA)


def epoch(t: dt.datetime) -> float:
    return (t - EPOCH).total_seconds()
