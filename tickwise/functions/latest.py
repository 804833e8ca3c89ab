"""Latest-row rules: one row per key, and the latest non-null value of each metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schema import TICK_ORDER


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = TICK_ORDER, earliest: bool = False
) -> DataFrame:
    """Keep, per key, the single row that is last (or first) in ``order``.

    The whole row wins, nulls included, which is how a keyed store's last write
    behaves.  ``row_number() == 1`` plans as a partial ``WindowGroupLimit`` before
    the shuffle on the keys, so repeated rows and same-key rows collapse map-side.
    """
    sort = [F.col(c).asc() if earliest else F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_not_null(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], order: Column | str
) -> DataFrame:
    """Per key and per metric separately, the value from the latest row where it is not null.

    One result row may mix values from several input rows.  ``max_by`` skips rows
    whose ordering is null, so masking the ordering with the metric's nullness
    gives "latest non-null".  It aggregates partially before the shuffle, so a
    hot key costs one row per map task.
    """
    o = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*keys).agg(
        *[F.max_by(F.col(m), F.when(F.col(m).isNotNull(), o)).alias(m) for m in metrics]
    )


def restrict_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Keep the listed symbols (exact match); ``None`` keeps all."""
    if symbols is None:
        return df
    return df.filter(F.col("symbol").isin(list(symbols)))
