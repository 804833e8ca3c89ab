"""Keyed serving tables on Parquet.

A serving table is a folder partitioned by exchange-local ``day``.  Besides its
published columns every row keeps the order columns that decide which row wins a
key, so later batches can be merged without losing the rule.

* Streaming micro-batches **append**; the table is read with the key rule applied
  (``read_keyed``).  Replaying a batch appends identical rows, which the rule
  collapses, so a replay leaves the table unchanged.
* Batch rebuilds are **merged by key** (``merge_rows``) into the days they touch, so
  rows that the log no longer holds survive.
* Named tables are compacted by ``tickwise.sources.catalog.compact_table``.
"""

from __future__ import annotations

import os
import uuid as _uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.functions.latest import latest_per_key
from tickwise.session import shared_dir


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _by_day(df: DataFrame) -> DataFrame:
    """Rows grouped for a day-partitioned write.

    The ``rebalance`` hint shuffles rows by day and lets adaptive execution split
    a large day over several tasks and merge small ones, so each day gets a few
    files of the advisory size instead of one small file per task and day.
    """
    return df.hint("rebalance", "day")


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows under their day.  Files are sorted by symbol and time, so that a reader of one symbol skips most."""
    order = [c for c in ("day", "symbol", "trade_timestamp", "ingest_time") if c in df.columns]
    _by_day(df).sortWithinPartitions(*order).write.mode("append").partitionBy("day").parquet(path)


def replace_days(spark: SparkSession, df: DataFrame, path: str, reads_target: bool = True) -> None:
    """Replace the ``day`` partitions present in ``df``; other days stay as they are.

    When ``df`` reads from ``path`` itself (``reads_target``), the rows are first
    written to a staging folder inside the table (ignored by readers, as its name
    starts with ``_``), since Spark cannot overwrite what it is reading.
    """
    if not reads_target:
        _by_day(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        return
    staging = os.path.join(path, "_staging", _uuid.uuid4().hex)
    df.write.mode("overwrite").parquet(staging)
    staged = _by_day(spark.read.schema(df.schema).parquet(staging))
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    _remove_own(spark, staging)


def read_table(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The stored rows, or None where nothing was ever written.

    With ``schema`` a table that was written without a single row reads as empty.
    """
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def merge_rows(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Write ``rows`` (one per key) into the stored table, replacing rows with the same key; returns ``rows``.

    Stored rows with other keys stay, also on the days that ``rows`` touches; other days are not read.  ``rows`` is
    computed once and kept in the session's checkpoint folder.
    """
    shared_dir(spark)
    rows = rows.checkpoint()
    stored = read_table(spark, path, rows.schema)
    if stored is None:
        replace_days(spark, rows, path, reads_target=False)
        return rows
    days = rows.select("day").distinct()
    kept = stored.join(days, "day", "left_semi").join(rows.select(*keys), list(keys), "left_anti")
    replace_days(spark, kept.select(*rows.columns).unionByName(rows), path)
    return rows


def read_keyed(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], earliest: bool = False,
    schema: str | StructType | None = None,
) -> DataFrame | None:
    """The table with one row per key: the winner under ``order`` among stored rows."""
    df = read_table(spark, path, schema)
    if df is None:
        return None
    return latest_per_key(df, keys, order, earliest=earliest)
