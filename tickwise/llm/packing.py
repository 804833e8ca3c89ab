"""Documents packed into training sequences by a grouping genetic algorithm on islands.

A document's tokens end with a separator.  Only documents longer than a sequence are cut.  The pieces are dealt into
blocks of a few thousand; each block is packed by several islands, which evolve apart and hand their best packing to
the next island between epochs.  Crossover moves whole well-filled sequences from one packing into another, drops the
sequences that held the same pieces, and puts displaced pieces where they fit best.
"""

from __future__ import annotations

import random
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bpe import load_encoding
from tickwise.llm.stretches import has_adjacent_white_space, split_stretches
from tickwise.llm.texts import by_batch, id_and_text

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Pieces in a block: enough for well-filled sequences, few enough for one task.
BLOCK_PIECES = 4000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 6, 4
# Encoded stretches are remembered up to this many, then forgotten together.
REMEMBERED_STRETCHES = 600_000
_ADJACENT = re.compile(r"\s\s")
_CLOSING = frozenset(",.;:!?")


class _Encoded(dict):
    """32-bit ids of each stretch after ``before``, encoded when first met.

    A lone newline, and a closing mark after a letter, are always tokens of their own, so the words beside them are
    looked up without them.
    """

    def __init__(self, encode: Callable[[str], list[int]], before: str = "", plain: _Encoded | None = None) -> None:
        self.encode, self.before, self.plain = encode, before, self if plain is None else plain

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED_STRETCHES:
            self.clear()
        if "\n" in stretch[:-1] and not _ADJACENT.search(self.before + stretch):
            first, *later = stretch.split("\n")
            return self[first] + b"".join([self.plain["\n"] + self.plain[line] for line in later])
        if stretch[-1:] in _CLOSING and stretch[-2:-1].isalpha():
            ids = self[stretch[:-1]] + self.plain[stretch[-1]]
        else:
            ids = array("I", self.encode(self.before + stretch)).tobytes()
        self[stretch] = ids
        return ids


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit numbers."""

    def __init__(self, ranks_path: str) -> None:
        encode = load_encoding(ranks_path).encode_ordinary
        self.first = _Encoded(encode)
        self.later = _Encoded(encode, " ", self.first)

    def encode(self, text: str, adjacent_white_space: bool = True) -> bytes:
        first, *later = split_stretches(text, adjacent_white_space)
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> Encoder:
    return Encoder(ranks_path)

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
])


def cut_pieces(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's pieces: ``doc_id, piece, start, length, ids_crc32``.

    A document of more than a sequence is cut into full sequences, its first piece taking what is left over.
    """

    def rows(batch: pa.RecordBatch) -> list[tuple]:
        encoder, texts, out = _encoder(ranks_path), batch.column("text"), []
        for doc_id, text, odd in zip(batch.column("doc_id").to_pylist(), texts, has_adjacent_white_space(texts), strict=True):
            ids = encoder.encode(text.as_py(), odd) + SEPARATOR_ID.to_bytes(4, "little")
            n, start = len(ids) // 4, 0
            length = (n - 1) % SEQUENCE_TOKENS + 1
            for piece in range(-(-n // SEQUENCE_TOKENS)):
                out.append((doc_id, piece, start, length, crc32(ids[4 * start : 4 * (start + length)])))
                start, length = start + length, SEQUENCE_TOKENS
        return out

    return id_and_text(docs, id_column, text_column).mapInArrow(
        by_batch(rows, _PIECES), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


Packing = list[list[int]]


def best_fit(packing: Packing, pieces: list[int], lengths: list[int]) -> Packing:
    """Put each piece, in the order given, into the fullest sequence that has room for it."""
    room = sorted((SEQUENCE_TOKENS - sum(lengths[i] for i in s), k) for k, s in enumerate(packing))
    for i in pieces:
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            packing.append([i])
            insort(room, (SEQUENCE_TOKENS - lengths[i], len(packing) - 1))
        else:
            left, k = room.pop(at)
            packing[k].append(i)
            insort(room, (left - lengths[i], k))
    return packing


def fitness(packing: Packing, lengths: list[int]) -> tuple[int, float]:
    """Fewer sequences are better; among as many, the more unevenly filled packing, whose gaps are larger."""
    return -len(packing), sum((sum(lengths[i] for i in s) / SEQUENCE_TOKENS) ** 2 for s in packing)


def cross(mother: Packing, father: Packing, lengths: list[int], rng: random.Random) -> Packing:
    fill = lambda s: sum(lengths[i] for i in s)
    full = sorted(father, key=fill, reverse=True)[: max(1, len(father) // 2)]
    injected = rng.sample(full, max(1, len(full) // 2))
    moved = {i for s in injected for i in s}
    kept = [list(s) for s in mother if moved.isdisjoint(s)]
    displaced = [i for s in mother if not moved.isdisjoint(s) for i in s if i not in moved]
    # The emptiest sequences are opened too, which lets displaced pieces close gaps.
    kept.sort(key=fill, reverse=True)
    opened = max(1, len(kept) // 50)
    displaced += [i for s in kept[len(kept) - opened :] for i in s]
    kept = kept[: len(kept) - opened]
    return best_fit(kept + [list(s) for s in injected], sorted(displaced, key=lengths.__getitem__, reverse=True), lengths)


def evolve(lengths: list[int], population: list[Packing], seed: int, generations: int = GENERATIONS) -> list[Packing]:
    """Further generations, best packing first.  Ends early at a packing that no other can beat."""
    rng = random.Random(seed)
    fewest = -(-sum(lengths) // SEQUENCE_TOKENS)
    while len(population) < POPULATION:
        blur = 0.15 * len(population)
        order = sorted(range(len(lengths)), key=lambda i: lengths[i] * (1 + blur * (rng.random() - 0.5)), reverse=True)
        population.append(best_fit([], order, lengths))
        if len(population[-1]) <= fewest:
            break
    by_fitness = lambda p: fitness(p, lengths)
    population.sort(key=by_fitness, reverse=True)
    for _ in range(generations):
        if len(population[0]) <= fewest:
            break
        children = [cross(*rng.sample(population, 2), lengths, rng) for _ in range(POPULATION // 2)]
        population = sorted(population + children, key=by_fitness, reverse=True)[:POPULATION]
    return population


def _packed(packing: Packing, n: int) -> bytes:
    """The sequence of each piece."""
    of = np.zeros(n, "<u4")
    for k, s in enumerate(packing):
        of[s] = k
    return of.tobytes()


def _unpacked(of: bytes) -> Packing:
    out: Packing = []
    for i, k in enumerate(np.frombuffer(of, "<u4").tolist()):
        while len(out) <= k:
            out.append([])
        out[k].append(i)
    return out


_ISLAND = "block long, island int, lengths binary, packings array<binary>"


def _evolved(table: pa.Table) -> pa.Table:
    """One epoch of one island: its own packings and the best of its neighbour's go on."""
    rows = table.to_pylist()
    lengths = np.frombuffer(rows[0]["lengths"], "<u2").tolist()
    population = [_unpacked(p) for row in rows for p in row["packings"]]
    block, island = rows[0]["block"], rows[0]["island"]
    best = evolve(lengths, population, seed=hash((block, island, len(population))))
    out = {"block": block, "island": island, "lengths": rows[0]["lengths"], "packings": [_packed(p, len(lengths)) for p in best]}
    return pa.Table.from_pylist([out], schema=table.schema)


def _lengths_of_block(table: pa.Table) -> pa.Table:
    lengths = np.sort(table.column("length").to_numpy())[::-1].astype("<u2").tobytes()
    rows = [{"block": table.column("block")[0].as_py(), "island": i, "lengths": lengths, "packings": []} for i in range(ISLANDS)]
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.binary()), ("packings", pa.list_(pa.binary())),
    ]))


def _placed(pieces: pa.Table, islands: pa.Table) -> pa.Table:
    """Sequence and offset of every piece of a block, by the best packing of its islands."""
    pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    lengths = pieces.column("length").to_numpy()
    full = int(np.count_nonzero(lengths == SEQUENCE_TOKENS))
    of = np.arange(len(lengths))
    if full < len(lengths):
        packings = [p for row in islands.column("packings").to_pylist() for p in row[:1]]
        rest = lengths[full:].tolist()
        best = max(packings, key=lambda p: fitness(_unpacked(p), rest))
        of[full:] = full + np.frombuffer(best, "<u4").astype(np.int64)
    order = np.argsort(of, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.searchsorted(of[order], of[order])
    offset = np.empty_like(lengths)
    offset[order] = ends - lengths[order] - (ends - lengths[order])[first]
    sequence = (pieces.column("block").to_numpy() << 32) + of
    return pieces.drop_columns(["block"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Sequences hold up to 2048 tokens without gaps.  A null or empty text is a lone separator; repeated rows are packed
    as often as they occur; an empty table gives an empty result.  ``ranks_path`` names a rank file that every
    executor can open.  Texts are encoded once; only lengths and checksums are shuffled.
    """
    pieces = cut_pieces(docs, ranks_path, id_column, text_column).checkpoint()
    blocks = max(1, pieces.where(pieces["length"] < SEQUENCE_TOKENS).count() // BLOCK_PIECES)
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    short = pieces.where(pieces["length"] < SEQUENCE_TOKENS).select("block", "length")
    islands = short.groupBy("block").applyInArrow(_lengths_of_block, _ISLAND)
    for epoch in range(EPOCHS):
        if epoch:
            best = islands.withColumn("packings", F.slice("packings", 1, 1))
            islands = islands.unionByName(best.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int")))
        islands = islands.groupBy("block", "island").applyInArrow(_evolved, _ISLAND).checkpoint()
    return pieces.groupBy("block").cogroup(islands.groupBy("block")).applyInArrow(
        _placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
