"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each table projects vectors on a few random directions and cuts every projection into cells.  A query visits its own
bucket and the perturbed ones around it in the order of how likely they hold a near neighbour, until the visited ones
hold it with a set probability.  Everything found is ranked by its exact score.

Vectors are hashed in octaves of their norm, each scaled to its own largest, so that a few long ones do not press all
others into a few cells.  A query that finds too few neighbours this way is compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import mix

TABLES, PROJECTIONS = 5, 3
# Cell width and the distance of a near neighbour, for vectors scaled to norms between 0.5 and 1.
CELL_WIDTH, NEAR_DISTANCE = 1.2, 1.15
# Probability of finding a near neighbour in one table at which a query stops visiting buckets.
VISITED_SUCCESS = 0.45
# Perturbed buckets lie up to this many cells away in each direction.
REACH = 2
# Buckets with more vectors, or more queries, are split between tasks.
BUCKET_VECTORS = 10_000
# Norms below this many halvings of the largest share the last octave.
LAST_OCTAVE = 30

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)))


@lru_cache(maxsize=8)
def _table(number: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions, with one more for the dimension that turns inner products into distances, and shifts."""
    rng = np.random.Generator(np.random.PCG64([number, dimensions]))
    return rng.standard_normal((dimensions + 1, PROJECTIONS)), rng.random(PROJECTIONS) * CELL_WIDTH


def _bucket(number: int, dimensions: int, octaves: np.ndarray | int, cells: np.ndarray) -> np.ndarray:
    key = np.full(cells.shape[:-1], number * 1_000_003 + dimensions, np.uint64) + (np.asarray(octaves).astype(np.uint64) << np.uint64(40))
    for i in range(PROJECTIONS):
        key = mix(key * np.uint64(31) + cells[..., i].astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def probed_cells(projected: np.ndarray) -> Iterator[np.ndarray]:
    """The cells that each query visits, likeliest first."""
    offsets = np.arange(-REACH, REACH + 1)
    grid = np.array(list(product(range(len(offsets)), repeat=PROJECTIONS)))
    home = np.floor(projected / CELL_WIDTH)
    below = (offsets + home[..., None]) * CELL_WIDTH - projected[..., None]
    chance = _normal((below + CELL_WIDTH) / NEAR_DISTANCE) - _normal(below / NEAR_DISTANCE)
    success = np.prod([chance[:, i, grid[:, i]] for i in range(PROJECTIONS)], axis=0)
    order = np.argsort(-success, axis=1, kind="stable")
    visited = (np.cumsum(np.take_along_axis(success, order, axis=1), axis=1) < VISITED_SUCCESS).sum(axis=1) + 1
    for i, n in enumerate(visited):
        yield home[i] + offsets[grid[order[i, :n]]]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each vector length of a batch."""
    vectors = batch.column("vector")
    lengths = np.array(vectors.value_lengths())
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), n)


_HASHED = "bucket long, vec_id long, vector array<double>"


def _hasher(largest_norm: float, octaves: list[int] | None = None):
    """Buckets of vectors, or those that queries visit in each of ``octaves``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _by_length(batch):
                if octaves is None:
                    own = batch.column("octave").to_numpy()[rows]
                    scaled = matrix / (largest_norm / 2.0 ** own[:, None])
                    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
                else:
                    scaled = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                    rest = 0 * scaled[:, :1]
                for number in range(TABLES):
                    directions, shifts = _table(number, matrix.shape[1])
                    projected = np.hstack([scaled, rest]) @ directions + shifts
                    cells = np.floor(projected / CELL_WIDTH)[:, None] if octaves is None else list(probed_cells(projected))
                    at = pa.array(np.repeat(rows, [len(c) for c in cells]))
                    for octave in [own] if octaves is None else octaves:
                        bucket = _bucket(number, matrix.shape[1], octave, np.concatenate(cells))
                        yield pa.record_batch([pa.array(bucket), batch.column("vec_id").take(at), batch.column("vector").take(at)], names=["bucket", "vec_id", "vector"])

    return run


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _ranker(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Each query's best ``k`` in one bucket."""
        if not queries.num_rows or not vectors.num_rows:
            return _FOUND.empty_table()
        of = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        ids, matrix, out = vectors.column("vec_id").to_numpy(), of(vectors), []
        for query_id, query in zip(queries.column("vec_id").to_numpy(), of(queries), strict=True):
            rough = matrix @ query
            rough[ids == query_id] = -np.inf
            least = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -np.inf
            # Equal vectors may round apart in a matrix product, so near ties are scored again one by one.
            near = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least) if np.isfinite(least) else 1)) & (rough > -np.inf))
            score = (matrix[near] * query).sum(axis=1)
            best = near[(order := np.lexsort((ids[near], -score))[:k])]
            out.append((np.full(len(best), query_id), ids[best], score[order]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], schema=_FOUND)

    return run


def _best_in_buckets(probes: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each query's best ``k`` of the vectors in the buckets it visits.  Every part of a bucket's queries meets every piece of its vectors."""
    number = lambda name: F.ceil(F.count("*") / BUCKET_VECTORS).cast("int").alias(name)
    split = vectors.groupBy("bucket").agg(number("pieces")).join(probes.groupBy("bucket").agg(number("parts")), "bucket").checkpoint()
    one = lambda of: F.pmod(F.hash("vec_id"), F.col(of))
    each = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    probes = probes.join(split, "bucket").select("bucket", each("pieces").alias("piece"), one("parts").alias("part"), "vec_id", "vector")
    vectors = vectors.join(split, "bucket").select("bucket", one("pieces").alias("piece"), each("parts").alias("part"), "vec_id", "vector")
    key = ["bucket", "piece", "part"]
    found = probes.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInArrow(_ranker(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision; ties go to the smaller id, and a row is no neighbour of its own
    id.  Vectors that are null, zero, or hold a null or non-finite component take no part, nor do rows without an id;
    vectors of different lengths are never compared.  Of equal vectors only the first ``k + 1`` ids can be among the
    nearest, so only those are searched.  A query has fewer than ``k`` rows only where there are no more vectors to find.
    """
    vector = F.transform(vectors[vector_column], lambda x: x.cast("double"))
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query")).where(
        "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('Infinity'))"
    )
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    searched = rows.select("vec_id", "vector").distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    largest = searched.select(F.max(norm)).first()[0] or 1.0
    octave = F.when(norm > largest / 2.0**LAST_OCTAVE, F.floor(F.log2(F.lit(largest) / norm))).otherwise(LAST_OCTAVE).cast("int")
    hashed = searched.withColumn("octave", octave)
    octaves = sorted(r[0] for r in hashed.select("octave").distinct().collect())
    queries = rows.where("is_query").select("vec_id", "vector")
    found = _best_in_buckets(queries.mapInArrow(_hasher(largest, octaves), _HASHED), hashed.mapInArrow(_hasher(largest), _HASHED), k).checkpoint()
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(complete, "vec_id", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    same_length = F.size("vector").cast("long").alias("bucket")
    # New columns, since both sides come from the same rows.
    asked = short.select(same_length, *(F.col(c).alias(c) for c in ("vec_id", "vector")))
    rest = _best_in_buckets(asked, searched.select(same_length, "vec_id", "vector"), k)
    return found.join(complete.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(found.columns).unionByName(rest)
