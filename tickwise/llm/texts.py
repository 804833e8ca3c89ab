"""Reading the columns an operator needs, whatever else a table carries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) only, so that no other column is read or can clash."""
    return docs.select(
        docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text")
    )


def raw_texts(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, UTF-8 text) of each row, one text in memory at a time."""
    texts = batch.column("text")
    kind = pa.large_binary() if texts.type == pa.large_string() else pa.binary()
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts.cast(kind), strict=True):
        yield doc_id, text.as_py() or b""


def small_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Rows whose last field is text or bytes, in batches that hold about ``size`` of it."""
    held, gathered = [], 0
    for row in rows:
        held.append(row)
        gathered += len(row[-1])
        if gathered >= size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, gathered = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def by_batch(rows_of: Callable[[pa.RecordBatch], list[tuple]], schema: pa.Schema) -> Callable:
    """A ``mapInArrow`` function that turns each batch's list of rows into a batch of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rows_of(batch)
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run
