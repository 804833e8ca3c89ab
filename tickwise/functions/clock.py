"""Exchange-local calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange's clock: UTC+7, Monday to Friday.
EXCHANGE_ZONE = "+07:00"
# Continuous trading periods, local time, half-open: [09:00, 11:30) and [13:00, 15:00).
TRADING_PERIODS = [("09:00", "11:30"), ("13:00", "15:00")]

_DAY_US = 86_400_000_000


def local_micros(ts: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Microseconds since the epoch of the wall-clock reading of ``ts`` in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Calendar date of instant ``ts`` in ``zone``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, zone) / F.lit(_DAY_US)).cast("int"))


def local_time_of_day_seconds(ts: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Seconds since local midnight (fraction kept) of instant ``ts`` in ``zone``."""
    return F.pmod(local_micros(ts, zone), F.lit(_DAY_US)) / F.lit(1_000_000)


def is_weekday(day: Column) -> Column:
    """Monday to Friday.  ``dayofweek`` is 1 for Sunday and 7 for Saturday."""
    return F.dayofweek(day).between(2, 6)


def _clock_seconds(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 3600 + int(m) * 60


def trading_period(ts: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Index (0, 1, ...) of the trading period holding ``ts``, or null outside trading hours."""
    tod = local_time_of_day_seconds(ts, zone)
    weekday = is_weekday(local_date(ts, zone))
    out = None
    for i, (start, end) in enumerate(TRADING_PERIODS):
        cond = weekday & (tod >= _clock_seconds(start)) & (tod < _clock_seconds(end))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def in_trading_hours(ts: Column, zone: str = EXCHANGE_ZONE) -> Column:
    return trading_period(ts, zone).isNotNull()
