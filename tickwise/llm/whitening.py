"""Embeddings whitened by principal components; each distinct vector is counted, multiplied and whitened once.

Entries are first put on a grid of 1/256, so that equal vectors can be grouped and sums are exact.  The covariance is a
weighted product of centred vectors, added up over blocks.  Only sums and that matrix reach the driver; their size depends
on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 256
# Vectors with an entry beyond this are left out, since their sums might not be exact.
LARGEST_ENTRY = 2.0**31 / GRID
# Components with less than this share of all variance are rounding errors and can't be scaled to one.
LEAST_SHARE = 1e-12


def on_grid(vector: Column) -> Column:
    """A vector's entries as whole numbers of 1/256, rounded down; null unless it is one of finite numbers."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)))
    return F.when((F.size(entries) > 0) & usable, F.transform(entries, lambda c: F.floor(c * GRID)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_rows(parts: pa.Table) -> pa.Table:
    """The sum of one matrix row over all tasks, in the order of the tasks."""
    total = np.stack(parts.sort_by("task").column("part").to_pylist()).sum(axis=0)
    return pa.table({"row": parts.column("row")[:1], "total": pa.array([total])})


def _added_up(vectors: DataFrame, of_block: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``of_block(vectors, weights)``, a matrix with a column for each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_block(_matrix(b.column("vector")), b.column("weight").to_numpy()) for b in batches if b.num_rows)
        if np.ndim(total):
            n = len(total)
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(list(total))], names=["task", "row", "part"])

    number = vectors.schema["vector"].dataType.elementType.simpleString()
    parts = vectors.select("vector", "weight").mapInArrow(run, f"task int, row int, part array<{number}>")
    rows = parts.groupBy("row").applyInArrow(_add_rows, f"row int, total array<{number}>").collect()
    return np.array([r["total"] for r in sorted(rows)])


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of ``vector`` (an array column) under the whole numbers ``weight``."""
    n = vectors.agg(F.sum("weight")).first()[0]
    sums = _added_up(vectors, lambda x, weight: (weight @ x)[None])[0]
    mean = sums / n

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * weight[:, None]).T @ centred

    return n, sums, _added_up(vectors.withColumn("vector", F.col("vector").cast("array<double>")), product) / n


def _squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of ``(n * x - sums) ** 2`` over the dimensions; null where one doesn't fit a long."""
    if x.shape[1] * np.max(np.abs(n * x.astype(float) - sums), initial=0) ** 2 < 2.0**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [d if d < 2**63 else None for d in exact]


def whiten(
    embeddings: DataFrame, components: int = 4, weigh_copies: bool = False, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of every usable vector.

    ``whitened`` holds the vector's coordinates on the first ``components`` principal components, each scaled to variance
    one, and ``explained`` the share of all variance that each component has.  The fit counts each distinct vector once,
    or as often as it occurs with ``weigh_copies``; ``n`` is the sum of these counts.  ``deviation`` is the sum over the
    dimensions of ``(n * x - sum of all x) ** 2``, for x on the grid of 1/256 (null beyond the range of a long).
    ``identity_error`` is the largest difference between the whitened vectors' covariance and the identity.

    Left out are vectors that are null or empty, hold nulls, numbers that aren't finite or are beyond ``LARGEST_ENTRY``,
    or have another length than most (of equally common lengths, the longest counts).  Components without variance are
    left out too: if all vectors are equal, ``whitened`` is empty.  Repeated rows and rows without an id are kept.  An
    empty table gives an empty result.
    """
    # A generator keeps Spark from computing the grid numbers again in every condition on them.
    x = F.explode(F.array(on_grid(embeddings[vector_column]))).alias("x")
    rows = embeddings.select(embeddings[id_column].cast("long").alias("vec_id"), x).where("x is not null")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return rows.selectExpr(
            "vec_id", "0L AS n", "0L AS deviation", "array(0D) AS whitened", "array(0D) AS explained", "0D AS identity_error"
        )
    rows = rows.where(F.size("x") == length["length"])
    weight = F.count(F.lit(1)) if weigh_copies else F.max(F.lit(1)).cast("long")
    distinct = rows.groupBy("x").agg(weight.alias("weight")).checkpoint()
    n, sums, spread = covariance(distinct.withColumnRenamed("x", "vector"))
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    shares = values / max(np.trace(spread), np.finfo(float).tiny)
    used = shares > LEAST_SHARE
    scaled = vectors[:, used] / np.sqrt(values[used])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                whitened = pa.array(list((x - sums / n) @ scaled), pa.list_(pa.float64()))
                deviation = pa.array(_squared_deviations(x, n, sums), pa.int64())
                yield pa.record_batch([batch.column("x"), batch.column("weight"), deviation, whitened], names=["x", "weight", "deviation", "whitened"])

    whitened = distinct.mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>").checkpoint()
    error = 0.0
    if used.any():
        error = float(np.abs(covariance(whitened.select(F.col("whitened").alias("vector"), "weight"))[2] - np.eye(used.sum())).max())
    return rows.join(whitened, "x").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares[used].tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
