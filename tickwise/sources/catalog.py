"""Serving tables by name: views over their folders that give one row per key whoever wrote last."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schema import AGGREGATE_FOREIGN_COLUMNS, AGGREGATE_TRADES_COLUMNS
from tickwise.sources.store import append_rows

_TICK_ORDER_COLUMNS = "event_ts TIMESTAMP, `partition` INT, `offset` BIGINT"
_BOOK = ", ".join(
    f"{side}_{m}_{n} {'DOUBLE' if m == 'price' else 'BIGINT'}"
    for side in ("buy", "sell") for n in (1, 2, 3) for m in ("price", "volume")
)

# Stored columns of each serving table; ``day`` is the partition column.
TABLE_COLUMNS = {
    "trades": "uuid STRING, trade_timestamp TIMESTAMP, session STRING, symbol STRING, price DOUBLE, "
              "traded_volume BIGINT, diff_percentage DOUBLE, diff_value DOUBLE, total_volume BIGINT, "
              f"total_value BIGINT, {_TICK_ORDER_COLUMNS}",
    "order_book": f"uuid STRING, trade_timestamp TIMESTAMP, session STRING, symbol STRING, {_BOOK}, "
                  "buy_volume_depth_percentage DOUBLE, sell_volume_depth_percentage DOUBLE, "
                  f"{_TICK_ORDER_COLUMNS}",
    "market": "uuid STRING, session STRING, trade_timestamp TIMESTAMP, symbol STRING, high DOUBLE, low DOUBLE, "
              f"avg DOUBLE, open DOUBLE, close DOUBLE, {_TICK_ORDER_COLUMNS}",
    "foreign_flow": "uuid STRING, session STRING, trade_timestamp TIMESTAMP, symbol STRING, room DOUBLE, "
                    f"buy DOUBLE, sell DOUBLE, {_TICK_ORDER_COLUMNS}",
    "daily_reference": "uuid STRING, symbol STRING, ref_price DOUBLE, floor DOUBLE, ceiling DOUBLE, "
                       f"{_TICK_ORDER_COLUMNS}",
}
WINDOW_COLUMNS = {"aggregate_trades": AGGREGATE_TRADES_COLUMNS, "aggregate_foreign": AGGREGATE_FOREIGN_COLUMNS}
_DEFINITION = "tickwise.definition"


@dataclass(frozen=True)
class KeyedTable:
    """What a named table carries with it: where its rows lie, and which of them counts for a key.

    Writers append to ``folder``.  Once compacted, rows older than ``since`` (seconds since the epoch) are read from
    ``compacted`` instead.
    """

    folder: str
    stored: list[str]
    columns: list[str]
    keys: list[str]
    order: list[str]
    earliest: bool = False
    condition: str = "true"
    compacted: str | None = None
    since: float = 0

    def _source(self) -> str:
        """All stored rows.  Files older than ``since`` are left out when the folder is listed."""
        stored = ", ".join(f"`{c}`" for c in self.stored)
        if self.compacted is None:
            return f"SELECT {stored} FROM parquet.`{self.folder}`"
        newer = f"_metadata.file_modification_time >= timestamp_micros({int(self.since * 1e6)})"
        return f"SELECT {stored} FROM parquet.`{self.compacted}` UNION ALL SELECT {stored} FROM parquet.`{self.folder}` WHERE {newer}"

    def _winners(self) -> str:
        ranked = ", ".join(f"`{c}` {'ASC' if self.earliest else 'DESC'}" for c in self.order)
        keys = ", ".join(f"`{c}`" for c in self.keys)
        return f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {ranked}) AS place FROM ({self._source()})) WHERE place = 1"

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self._source())

    def winning_rows(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self._winners()).drop("place")

    def define(self, spark: SparkSession, table: str) -> None:
        """Create the view ``table``, or put this definition in the place of its last one."""
        definition = json.dumps(asdict(self)).replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"`{c}`" for c in self.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{_DEFINITION}' = '{definition}') AS SELECT {columns} FROM ({self._winners()}) WHERE {self.condition}")


def keyed_table(spark: SparkSession, table: str) -> KeyedTable:
    """The definition that a named table carries."""
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == _DEFINITION).first()
    if found is None:
        raise ValueError(f"{table} is not a keyed table made by create_keyed_table")
    return KeyedTable(**json.loads(found["value"]))


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder behind a named table, for writers: rows appended to it count when the name is read next."""
    return keyed_table(spark, table).folder


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a view or table of this name; the files of external tables stay."""
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table}")


def create_keyed_table(
    spark: SparkSession, table: str, rows: DataFrame, path: str, columns: Sequence[str], keys: Sequence[str],
    order: Sequence[str], earliest: bool = False, condition: str = "true",
) -> None:
    """Store ``rows`` by day under ``path`` and name them ``table``.

    Streams and batch jobs find the folder by the name (``table_folder``).  Reading the name lists the folder anew and
    applies the key rule, so rows appended later count at once.  A key whose winning row fails ``condition`` is not shown:
    appending such a row takes the key out of the table.  A file without rows holds the columns of a table that is still
    empty.
    """
    append_rows(rows, path)
    rows.drop("day").limit(0).write.mode("append").parquet(f"{path}/day=1970-01-01")
    KeyedTable(path, rows.columns, list(columns), list(keys), list(order), earliest, condition).define(spark, table)


def compact_table(spark: SparkSession, table: str, overlap_seconds: float = 86_400) -> None:
    """Copy a named table's current rows, one per key, to a new folder, and read them from there.

    No file is changed or removed, so a batch that lands at any moment counts.  Files younger than ``overlap_seconds`` are
    still read beside the copy; it must exceed the time that a writer needs from opening a file to committing it.  Older
    ones are no longer read, and whoever owns the storage may archive them.
    """
    definition, since = keyed_table(spark, table), time.time() - overlap_seconds
    compacted = f"{definition.folder}/_compacted/{uuid.uuid4().hex}"
    winners = definition.winning_rows(spark)
    append_rows(winners, compacted)
    winners.drop("day").limit(0).write.mode("append").parquet(f"{compacted}/day=1970-01-01")
    replace(definition, compacted=compacted, since=since).define(spark, table)
