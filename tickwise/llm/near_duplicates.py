"""Documents grouped by the Jaccard similarity of their five-word shingles.

1. Documents with equal shingle sets form a class, represented by its smallest id.
2. Every representative puts its shingles into one order that holds for all documents, the most widespread last.  Two
   similar sets always share one of their first few shingles (see ``prefix_lengths``), so no similar pair is missed.
   Whatever such shared keys connect is a family.
3. Within a family, each document searches the inverted lists of its shingles for documents that occur often enough:
   the many short lists are merged by a heap, and the few long ones only probed for what the merge has found.
   A family too large for one task is dealt into pieces, and documents visit only pieces that hold enough of their keys.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.texts import id_and_text
from tickwise.llm.words import blocks, mix, rolling_hash

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# How many widespread shingles one task reports, and how many come last in the common order.  Any order gives the same
# result; a good one keeps pages apart that share only their boilerplate.
REPORTED, WIDESPREAD = 100_000, 300_000
# A family with more shingles than fit one task is searched in blocks of about this many.
BLOCK_SHINGLES = 2_000_000
# Documents of a large family that join each of its blocks, so that alike documents connect across blocks.
PIVOTS = 32
# Tables of ids of up to this many rows are sent to every task, so that texts stay where they are; larger ones are
# joined by a shuffle.
BROADCAST_IDS = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _distinct(shingles: np.ndarray) -> np.ndarray:
    """Sorted and without repeats; quicker than ``np.unique`` on short arrays."""
    shingles = np.sort(shingles)
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer than five words is one shingle."""
    for first, last, block in blocks(texts):
        block.data = _LOWER[block.data]
        words = block.hashes()
        shingles = rolling_hash(words, SHINGLE_WORDS)
        for i in range(last - first):
            a, b = int(block.first[i]), int(block.first[i + 1])
            if b - a >= SHINGLE_WORDS:
                yield _distinct(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield rolling_hash(words[a:b], b - a) if b > a else np.empty(0, np.uint64)


def prefix_lengths(n: int, k: int = 1) -> tuple[int, int]:
    """How many first shingles of a set of ``n`` hold the first ``k`` it shares with a similar set: no smaller, or no larger.

    Similar sets of n and m <= n shingles share at least 0.8 n and, since 1.8 times their overlap is 0.8 (n + m) or
    more, at least 8/9 m.  All but k - 1 of these stand at or behind the k-th shared one.
    """
    return n - -(-2 * LEAST_PERCENT * n // (100 + LEAST_PERCENT)) + k, n - -(-LEAST_PERCENT * n // 100) + k


class _Widespread:
    """The shingles found in the most texts, counted in blocks; those that stand in one text of a block are left out."""

    def __init__(self) -> None:
        self.shingles, self.times = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    def add(self, shingles: np.ndarray) -> None:
        self.waiting.append(shingles)
        self.n_waiting += len(shingles)
        if self.n_waiting >= 1_000_000:
            self.count()

    def count(self) -> None:
        if not self.waiting:
            return
        found, times = np.unique(np.concatenate(self.waiting), return_counts=True)
        self.waiting, self.n_waiting = [], 0
        shingles = np.concatenate([self.shingles, found[times > 1]])
        times = np.concatenate([self.times, times[times > 1]])
        self.shingles, place = np.unique(shingles, return_inverse=True)
        self.times = np.bincount(place, times, len(self.shingles)).astype(np.int64)
        if len(self.shingles) > REPORTED:
            most = np.sort(np.argpartition(self.times, -REPORTED)[-REPORTED:])
            self.shingles, self.times = self.shingles[most], self.times[most]


_SKETCH = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sum_a", pa.int64()), ("sum_b", pa.int64()),
    ("widespread", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text, and a last one without an id for the task's widespread shingles."""
    widespread = _Widespread()
    for batch in batches:
        rows = []
        for doc_id, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text")), strict=True):
            widespread.add(s)
            rows.append((doc_id, len(s), *np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64).tolist(), None, None))
        yield _batch(rows, _SKETCH)
    widespread.count()
    yield _batch([(None, 0, 0, 0, widespread.shingles.view(np.int64), widespread.times)], _SKETCH)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class Order:
    """One order of all shingles: by hash, then the widespread ones, the rarer first."""

    def __init__(self, widespread: np.ndarray) -> None:
        self.places = np.argsort(widespread)
        self.shingles = widespread[self.places]

    def first(self, shingles: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` of a sorted set."""
        if not len(self.shingles):
            return shingles[:n]
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        last = self.shingles[at] == shingles
        rare, widespread = shingles[~last], shingles[last]
        if len(rare) >= n:
            return rare[:n]
        return np.concatenate([rare, widespread[np.argsort(self.places[at[last]])][: n - len(rare)]])


_PREFIX = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("short", pa.int32()), ("keys", pa.list_(pa.int64()))])


def _prefixes(order: Order):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text")), strict=True):
                if len(s):
                    short, long = prefix_lengths(len(s), 1 + len(s) // 20)
                    rows.append((doc_id, len(s), short, order.first(s, long).view(np.int64)))
            yield _batch(rows, _PREFIX)

    return run


class Postings:
    """Inverted lists: the documents of each shingle, in the order they were added, which is that of their sizes."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self.sizes, self.early, self.all = sizes, {}, {}

    def add(self, document: int, shingles: Sequence[int]) -> None:
        size = self.sizes[document]
        short = prefix_lengths(size)[0] - (size - len(shingles))
        for at, s in enumerate(shingles):
            self.all.setdefault(s, []).append(document)
            if at < short:
                self.early.setdefault(s, []).append(document)

    def search(self, document: int, shingles: Sequence[int]) -> list[int]:
        """Added documents similar to another, no smaller one (divide, merge, skip).

        The short lists of its rarest shingles are merged by a heap.  The other lists are only probed for what that has
        found, the shorter first, until too many have missed.
        """
        size = self.sizes[document]
        least = -(-LEAST_PERCENT * size // 100)
        if len(shingles) < least:
            return []
        short = [self.early[s] for s in shingles[: len(shingles) - least + 1] if s in self.early]
        lists = [self.all.get(s, ()) for s in shingles] if short else []
        found = []
        for other, _ in groupby(merge(*short)):
            may_miss = len(shingles) - -(-LEAST_PERCENT * (size + self.sizes[other]) // (100 + LEAST_PERCENT))
            for held in lists:
                if may_miss < 0:
                    break
                at = bisect_left(held, other)
                may_miss -= at == len(held) or held[at] != other
            if may_miss >= 0:
                found.append(other)
        return found


def _by_size(sets: Sequence[Sequence[int]]) -> tuple[list[int], list[int], list[np.ndarray]]:
    """The order of the sets by size; their sizes; and, so ordered, their shingles as numbers, the rarest first.

    Shingles that stand in one set only are left out, since no search can find them.  The numbers stay packed until a set
    is searched: as Python objects, those of a whole block would take several times the memory.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = [len(sets[i]) for i in order]
    shingles, times = np.unique(np.concatenate([sets[i] for i in order]), return_counts=True)
    numbers = np.empty(len(times), np.int64)
    numbers[np.argsort(times, kind="stable")] = np.arange(len(times))
    alone = np.count_nonzero(times == 1)
    found = (numbers[np.searchsorted(shingles, sets[i])] for i in order)
    return order, sizes, [np.sort(n[n >= alone]) for n in found]


class _Groups:
    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, others: Sequence[int]) -> None:
        for j in others:
            self.parent[self.find(j)] = self.find(i)


def similar_groups(sets: Sequence[Sequence[int]]) -> list[int]:
    """The group of each set, where every similar pair is connected.

    A set first searches the leaders, one per group so far.  That joins most alike sets without comparing all pairs.
    If groups then remain beside one of several sets, those outside the largest are compared with all sets, since a link
    between two groups has an end outside the largest.
    """
    order, sizes, sets = _by_size(sets)
    groups, leaders = _Groups(len(sets)), Postings(sizes)
    for i, s in enumerate(map(np.ndarray.tolist, sets)):
        found = leaders.search(i, s)
        groups.join(i, found)
        if not found:
            leaders.add(i, s)
    del leaders
    roots = [groups.find(i) for i in range(len(sets))]
    counts = Counter(roots)
    if 1 < len(counts) < len(sets):
        largest = counts.most_common(1)[0][0]
        settled, strays = Postings(sizes), Postings(sizes)
        for i, s in enumerate(map(np.ndarray.tolist, sets)):
            groups.join(i, strays.search(i, s))
            if roots[i] == largest:
                settled.add(i, s)
            else:
                groups.join(i, settled.search(i, s))
                strays.add(i, s)
    found = [0] * len(sets)
    for i, at in enumerate(order):
        found[at] = order[groups.find(i)]
    return found


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect every similar pair of a block.  Rows come sorted by block, and one block is held at a time."""
    rows = (
        row for batch in batches
        for row in zip(batch.column("block").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("shingles"), strict=True)
    )
    for _, members in groupby(rows, key=lambda row: row[0]):
        ids, sets = [], []
        for _, doc_id, shingles in members:
            ids.append(doc_id)
            sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
        yield _batch([(ids[i], ids[g]) for i, g in enumerate(similar_groups(sets)) if i != g], _LINKS)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("family"), batch.column("size"), sets], names=["doc_id", "family", "size", "shingles"])


def _links_of_strays(rows: pa.Table) -> pa.Table:
    """Links between the visiting documents of a piece and its own."""
    ids, own = rows.column("doc_id").to_pylist(), rows.column("own").to_pylist()
    order, sizes, sets = _by_size([np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")])
    sides, out = {True: Postings(sizes), False: Postings(sizes)}, []
    for i, (at, s) in enumerate(zip(order, map(np.ndarray.tolist, sets), strict=True)):
        out += [(ids[at], ids[order[j]]) for j in sides[not own[at]].search(i, s)]
        sides[own[at]].add(i, s)
    return pa.Table.from_batches([_batch(out, _LINKS)])


def _search_large_families(sets: DataFrame, links: DataFrame, keys: DataFrame) -> DataFrame:
    """Links between pieces of families that were searched in several.

    A family's largest group so far stays where it is.  Each document outside it visits the other pieces of its family
    that hold enough of its keys; its own piece has been searched.  Many visitors of one piece come in several parties, so
    that no task holds more than a piece and a party.
    """
    found = components(links)
    members = sets.select("doc_id", "family", _piece().alias("piece")).distinct()
    grouped = members.join(found, members["doc_id"] == found["node"], "left").select(
        members["*"], F.coalesce("component", "doc_id").alias("group")
    )
    largest = grouped.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    placed = grouped.join(largest, "family").select("doc_id", "family", "piece", (F.col("group") != F.col("largest")).alias("stray"))
    placed_keys = keys.join(_sent_to_all(placed), "doc_id").checkpoint()
    held = placed_keys.groupBy("family", "key", F.col("piece").alias("other")).agg(F.max("in_short").alias("held_in_short"))
    visits = (
        placed_keys.where("stray").join(held, ["family", "key"]).where("other <> piece and (in_short or held_in_short)")
        .groupBy("family", F.col("other").alias("piece"), "doc_id").agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .where(_ENOUGH).checkpoint()
    )
    parties = _sent_to_all(visits.groupBy("family", "piece").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parties")))
    party = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parties")).cast("int").alias("party")
    visiting = visits.join(parties, ["family", "piece"]).select("doc_id", "family", "piece", party)
    visitors = sets.select("doc_id", "family", "shingles").join(_sent_to_all(visiting), ["doc_id", "family"]).select(
        "doc_id", "family", "piece", "party", "shingles", F.lit(False).alias("own")
    )
    own = sets.select("doc_id", "family", _piece().alias("piece"), "shingles").join(parties, ["family", "piece"]).select(
        "doc_id", "family", "piece", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias("party"), "shingles", F.lit(True).alias("own")
    )
    return own.unionByName(visitors).groupBy("family", "piece", "party").applyInArrow(_links_of_strays, "a long, b long")


def _sent_to_all(ids: DataFrame) -> DataFrame:
    """A narrow table, made once and ready to be joined with texts, shingles or keys."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _last_piece():
    return F.floor((F.col("size") - 1) / BLOCK_SHINGLES).cast("int")


def _piece():
    return F.pmod(F.xxhash64("doc_id"), _last_piece() + 1).cast("int")


def _exploded(prefixes: DataFrame) -> DataFrame:
    """One row for each key of each document; ``in_short`` tells whether a larger set may meet it there."""
    return prefixes.select("doc_id", "size", "short", F.posexplode("keys").alias("at", "key")).select(
        "doc_id", "size", "key", (F.col("at") < F.col("short")).alias("in_short")
    )


def _shared_keys(prefixes: DataFrame) -> DataFrame:
    """The keys that several documents hold, of documents with enough of them to be similar to another.

    Two similar sets share 1 + m // 20 keys, m being the smaller size.  As m is at least 0.8 n, that is 1 + n // 25 or
    more.  Long texts that only quote the same passage fall short of it.  Windows move each key once for either count.
    """
    holders, document = Window.partitionBy("key"), Window.partitionBy("doc_id")
    keys = _exploded(prefixes).withColumn("a", F.min("doc_id").over(holders)).withColumn("b", F.max("doc_id").over(holders))
    shared = keys.where("a < b").select("doc_id", "size", "key", "in_short")
    counted = shared.select(F.struct("*").alias("k"), F.count("*").over(document).alias("n"), F.min("size").over(document).alias("size"))
    return counted.where(_ENOUGH).select("k.*").checkpoint()


_ENOUGH = "n >= 1 + floor(size / 25)"


def _links_between_similar(texts: DataFrame, families: DataFrame, keys: DataFrame) -> DataFrame:
    """Links that connect every similar pair of ``families`` (``doc_id, family, size``, the family's shingles)."""
    sets = texts.join(_sent_to_all(families), "doc_id").select("doc_id", "text", "family", "size").mapInArrow(
        _shingle_rows, "doc_id long, family long, size long, shingles binary"
    ).checkpoint()
    small, large = sets.where(F.col("size") <= BLOCK_SHINGLES), sets.where(F.col("size") > BLOCK_SHINGLES)
    whole = small.select("doc_id", "shingles", "family", F.lit(0).alias("piece"))
    if large.isEmpty():
        return _search_blocks(whole)
    dealt = large.withColumn("piece", _piece())
    first = F.row_number().over(Window.partitionBy("family").orderBy("doc_id"))
    pivots = large.select("doc_id", "family", "size").withColumn("nth", first).where(F.col("nth") <= PIVOTS).select("doc_id", "family")
    pivots = large.join(_sent_to_all(pivots.distinct()), ["doc_id", "family"]).withColumn("piece", F.explode(F.sequence(F.lit(0), _last_piece())))
    pieces = dealt.unionByName(pivots.select(dealt.columns)).select("doc_id", "shingles", "family", "piece")
    links = _search_blocks(whole.unionByName(pieces)).checkpoint()
    return links.unionByName(_search_large_families(large, links, keys))


def _search_blocks(sets: DataFrame) -> DataFrame:
    blocks_ = sets.select(F.concat_ws("/", "family", "piece").alias("block"), "doc_id", "shingles")
    return blocks_.repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_links_in_blocks, "a long, b long")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document, the component being its smallest reachable id.

    Two documents link when their sets of five-word shingles (letters A-Z in lower case) have a Jaccard similarity of
    0.8 or more.  A text of one to four words is a single shingle.  One without words links with nothing.  Repeated rows
    share their id's component.  Rows without an id are left out; an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_column, text_column).where("doc_id is not null")
    read = texts.mapInArrow(_sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, widespread array<long>, times array<long>").checkpoint()
    sketches = read.where("doc_id is not null").select("doc_id", "n_shingles", "sum_a", "sum_b")
    counts = read.where("doc_id is null").select(F.explode(F.arrays_zip("widespread", "times")).alias("c"))
    # At most WIDESPREAD numbers reach the driver, whatever the corpus.
    widespread = counts.groupBy("c.widespread").agg(F.sum("c.times").alias("times")).orderBy(F.desc("times"), "widespread").limit(WIDESPREAD)
    order = Order(np.array([r[0] for r in widespread.collect()][::-1], np.int64).view(np.uint64))

    same_set = ["n_shingles", "sum_a", "sum_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")).checkpoint()
    first_ids = classes.select(F.col("first_id").alias("doc_id"))
    copies = sketches.where("n_shingles > 0").select("doc_id").join(first_ids, "doc_id", "left_anti").distinct()
    representatives = texts.join(_sent_to_all(copies), "doc_id", "left_anti")
    keys = _shared_keys(representatives.mapInArrow(_prefixes(order), "doc_id long, size long, short int, keys array<long>"))
    # Similar sets differ in size by a factor of 1.25 at most, so they lie in one band of sizes or in two adjacent ones.
    # Of each key's sets in a band, larger ones meet only the smallest, which connects them all.
    band = F.floor(F.log(1.26, "size"))
    smallest = keys.where("in_short").groupBy("key", band.alias("band")).agg(
        F.min(F.struct("size", "doc_id")).alias("s"), F.max("size").alias("largest")
    )
    may_meet = (band - F.col("band")).between(0, 1) & F.expr(f"size >= s.size and 100 * largest >= {LEAST_PERCENT} * size and doc_id <> s.doc_id")
    met = keys.join(smallest, "key").where(may_meet)
    families = components(met.select(F.col("doc_id").alias("a"), F.col("s.doc_id").alias("b")))
    shingles = families.join(classes, F.col("node") == F.col("first_id"))
    sizes = shingles.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    families = families.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "size")
    similar = components(_links_between_similar(texts, families, keys))
    return (
        sketches.join(classes, same_set, "left").join(similar, F.col("first_id") == similar["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest id.

    Rows without an id all stay.  Rows that repeat both id and text are reduced to one.  Texts that share an id are
    judged one by one.  A null or empty text is like no other.
    """
    own, text = docs[id_column].cast("long"), docs[text_column]
    again = docs.groupBy(own.alias("id")).count().where("count > 1 and id is not null").select("id").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), own.alias("doc_id"), text.alias("text"))
    if again.isEmpty():
        others = group_near_duplicates(rows).where("doc_id <> component_id").select(F.col("doc_id").alias("duplicate_id"))
        others = _sent_to_all(others.distinct())
        return rows.join(others, rows["doc_id"] == others["duplicate_id"], "left_anti").select("row.*")
    rows = rows.withColumn("own_id", F.col("doc_id"))
    several = rows.join(again, rows["doc_id"] == again["id"], "left_semi").dropDuplicates(["doc_id", "text"])
    # Stand-in ids lie above all others and differ for each id and text.
    stand_in = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    rows = rows.join(again, rows["doc_id"] == again["id"], "left_anti").unionByName(several.withColumn("doc_id", stand_in)).checkpoint()
    groups = group_near_duplicates(rows).join(rows.select("doc_id", "own_id"), "doc_id")
    kept = groups.groupBy("component_id").agg(F.min(F.struct("own_id", "doc_id"))["doc_id"].alias("kept_id"))
    return rows.join(kept, rows["doc_id"] == kept["kept_id"], "left_semi").unionByName(rows.where("doc_id is null")).select("row.*")
