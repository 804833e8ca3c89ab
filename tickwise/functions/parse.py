"""Lenient, never-raising decoding of text fields.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and work the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any epoch second or feed total, with room for long fractions.
_DECIMAL = "decimal(38,18)"


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


# Decimal number text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding blanks are allowed, as Spark's casts trim them.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Without exponent and short enough to fit a double.
PLAIN_NUMBER_TEXT = r"^\s*[+-]?(\d{1,300}(\.\d*)?|\.\d+)\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def decimal_value(c: Column) -> Column:
    """Text read as an exact decimal, or null.  Rejects NaN, infinities and hex forms."""
    return _try_cast(c, _DECIMAL)


def to_double(c: Column) -> Column:
    """Decimal text to DOUBLE; anything that is not a decimal number, or is beyond a double's range, gives null.

    The pattern test rejects what a bare double cast would accept ('NaN',
    'Infinity', '12d', hex) and is cheaper than a failing cast on empty fields.
    """
    number = _try_cast(c, "double")
    return F.when(c.rlike(PLAIN_NUMBER_TEXT), number).when(c.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def to_bigint(c: Column) -> Column:
    """Decimal text to BIGINT, keeping the integer part ('12.7' is 12).

    Whole numbers take a direct cast; only fractional text goes through an exact decimal.
    """
    return F.when(c.rlike(INTEGER_TEXT), _try_cast(c, "bigint")).when(
        c.rlike(DECIMAL_TEXT), _try_cast(decimal_value(c), "bigint")
    )


def epoch_text_to_timestamp(c: Column) -> Column:
    """Epoch seconds as decimal text to a timestamp truncated to microseconds."""
    micros = _try_cast(decimal_value(c) * F.lit(1000000), "bigint")
    return F.timestamp_micros(micros)


def row_uuid(*cols: Column) -> Column:
    """A repeatable UUID-formatted id derived from the given key columns."""
    h = F.md5(F.concat_ws("\u0001", *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
