"""Passages that repeat across documents, removed from all but the first document.

A passage is a window of 50 words.  Comparing every window of a corpus with every other is not needed:

1. Each window has one marked phrase, the eight-word phrase in it with the smallest hash.  Equal windows have equal
   marked phrases, so only phrases that two documents share can lie in a repeated passage.
2. The shared phrases are dealt out with the documents that hold them.  Each shard compiles its own into one
   Aho-Corasick automaton and streams its documents through it, which finds every occurrence in one pass.
3. The windows around the occurrences are compared across all documents, and each is owned by the smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.texts import id_and_text, raw_texts
from tickwise.llm.words import Block, blocks, rolling_hash

WINDOW_WORDS = 50
PHRASE_WORDS = 8
_PHRASES_IN_WINDOW = WINDOW_WORDS - PHRASE_WORDS + 1
_NUMBER_BITS = np.uint64(20)


def marked_phrases(block: Block) -> np.ndarray:
    """Positions of the marked phrase of every window that lies in one text."""
    phrases = rolling_hash(block.hashes(), PHRASE_WORDS)
    windows = len(phrases) - _PHRASES_IN_WINDOW + 1
    if windows <= 0:
        return np.empty(0, np.int64)
    # The low bits number the positions, so a minimum also says where it stands.
    low = np.uint64((1 << int(_NUMBER_BITS)) - 1)
    least = (phrases & ~low) | (np.arange(len(phrases), dtype=np.uint64) & low)
    covered = 1
    while covered * 2 <= _PHRASES_IN_WINDOW:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if rest := _PHRASES_IN_WINDOW - covered:
        least = np.minimum(least[:-rest], least[rest:])
    start = np.arange(windows)
    whole = np.searchsorted(block.first, start, side="right") == np.searchsorted(block.first, start + WINDOW_WORDS - 1, side="right")
    start = start[whole]
    return np.unique(start + (((least[whole] & low).astype(np.int64) - start) & int(low)))


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's marked phrases, words joined by one space."""
    for batch in batches:
        ids, shards = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("shard").to_numpy()
        for row, _, block in blocks(batch.column("text")):
            at = marked_phrases(block)
            data = block.data.tobytes()
            spans = zip(block.start[at].tolist(), block.end[at + PHRASE_WORDS - 1].tolist(), strict=True)
            of = row + np.searchsorted(block.first, at, side="right") - 1
            yield pa.record_batch(
                [pa.array([b" ".join(data[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string()), pa.array(ids[of]), pa.array(shards[of])],
                names=["phrase", "doc_id", "shard"],
            )


def _with_spaces(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('utf-8', 'replace')} "


def _automaton(phrases: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(f" {phrase} ")
    automaton.make_automaton()
    return automaton


def windows_near(automaton: ahocorasick.Automaton, words: list[bytes]) -> np.ndarray:
    """Whether each 50-word window of a text holds a phrase of the automaton."""
    windows = len(words) - WINDOW_WORDS + 1
    if windows <= 0:
        return np.zeros(0, bool)
    text = _with_spaces(words)
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    if not len(ends):
        return np.zeros(windows, bool)
    lengths = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, len(words))
    first = np.searchsorted(np.cumsum(lengths + 1), ends) - PHRASE_WORDS + 1
    change = np.zeros(windows + 1, np.int64)
    np.add.at(change, np.clip(first - _PHRASES_IN_WINDOW + 1, 0, windows), 1)
    np.add.at(change, np.clip(first + 1, 0, windows), -1)
    return np.cumsum(change[:-1]) > 0


def window_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return rolling_hash(Block(data, np.array([0, len(data)])).hashes(), WINDOW_WORDS)


_WINDOWS = pa.schema([
    ("shard", pa.int32()), ("window", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("near", pa.list_(pa.int64())),
])


def _windows_near_phrases(documents: pa.Table, phrases: pa.Table) -> pa.Table:
    """Each distinct window of a shard that holds a shared phrase, with the first and last document it starts in.

    One more row lists the documents that have such windows (``near``), as no other can lose a passage.
    """
    hashes, doc_ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    if phrases.num_rows and documents.num_rows:
        automaton, unpack = _automaton(phrases.column("phrase").to_pylist()), zstandard.ZstdDecompressor()
        for doc_id, packed in zip(documents.column("doc_id"), documents.column("text"), strict=True):
            text = unpack.decompress(packed.as_py())
            near = windows_near(automaton, text.split())
            if near.any():
                hashes.append(window_hashes(text)[near])
                doc_ids.append(np.full(len(hashes[-1]), doc_id.as_py()))
    window, doc_id = np.concatenate(hashes), np.concatenate(doc_ids)
    order = np.lexsort((doc_id, window))
    window, doc_id = window[order], doc_id[order]
    new = np.ones(len(window) + 1, bool)
    new[1:-1] = window[1:] != window[:-1]
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    if not len(first):
        return _WINDOWS.empty_table()
    shard = documents.column("shard")[0].as_py()
    columns = (np.full(len(first), shard), window[first].view(np.int64), doc_id[first], doc_id[last])
    found = [pa.array(c, f.type) for c, f in zip(columns, _WINDOWS, strict=False)] + [pa.nulls(len(first), _WINDOWS.field("near").type)]
    near = [pa.array([c], f.type) for c, f in zip((shard, shard, None, None, np.unique(doc_id)), _WINDOWS, strict=True)]
    return pa.concat_tables([pa.Table.from_arrays(c, schema=_WINDOWS) for c in (found, near)])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("removed", _SPANS), ("text_sha256", pa.string()),
])


def removed_spans(text: bytes, keep: np.ndarray) -> list[dict[str, int]]:
    """Where the words that are not kept stand in the text, in code points; neighbours make one span."""
    data = np.frombuffer(text, np.uint8)
    block = Block(data, np.array([0, len(data)]))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]).astype(np.int8)))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts, ends = characters[block.start[edges[::2]]], characters[block.end[edges[1::2] - 1]]
    return [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _without_repeats(documents: pa.Table, owned: pa.Table, changed_only: bool) -> pa.Table:
    """The kept words of a shard's documents, given the windows that a smaller document owns."""
    near = {doc_id for ids in owned.column("near").drop_null().to_pylist() for doc_id in ids}
    owned = owned.filter(owned.column("near").is_null())
    hashes = owned.column("window").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owned.column("owner").to_numpy()[order]
    unpack, out = zstandard.ZstdDecompressor(), []
    for doc_id, packed in zip(documents.column("doc_id"), documents.column("text"), strict=True):
        doc_id = doc_id.as_py()
        if changed_only and doc_id not in near:
            continue
        text = unpack.decompress(packed.as_py())
        words = text.split()
        removed, spans, digest = 0, [], None
        if len(hashes) and doc_id in near and len(words) >= WINDOW_WORDS:
            windows = window_hashes(text)
            at = np.minimum(np.searchsorted(hashes, windows), len(hashes) - 1)
            repeats = np.flatnonzero((hashes[at] == windows) & (owners[at] < doc_id))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, repeats, 1)
            np.add.at(change, repeats + WINDOW_WORDS, -1)
            keep = np.cumsum(change[:-1]) == 0
            removed = len(words) - int(keep.sum())
            if removed:
                spans, digest = removed_spans(text, keep), sha256(text).hexdigest()
                words = list(compress(words, keep.tolist()))
        if changed_only and not removed:
            continue
        out.append((doc_id, len(words) + removed, removed, b" ".join(words).decode("utf-8", "replace"), spans, digest))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True) if out else [()] * len(_KEPT), _KEPT, strict=True)], schema=_KEPT)


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = pa.array([press.compress(text) for _, text in raw_texts(batch)], pa.binary())
        yield pa.record_batch([batch.column("shard"), batch.column("doc_id"), texts], names=["shard", "doc_id", "text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", changed_only: bool = False) -> DataFrame:
    """Each document without the 50-word passages that also start in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed``; ``kept``, the words left, joined by single spaces; and ``removed``, the spans of
    the text that go (``start, end`` in code points).  Where there are any, ``text_sha256`` tells the text from others with
    the same id.  Passages are judged on the input, not on what is left.  A null, empty or short text keeps its words.  Rows with the same id are one another's
    equals: neither loses a passage to the other.  Rows without an id are left out.  An empty table gives an empty result.
    With ``changed_only``, documents that lose nothing are left out too, which saves reading most texts again.

    Texts cross the network compressed.  Every exchange is spread over the session's shuffle partitions, and a passage
    that very many documents share is reduced to one row per shard before it is shuffled.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = id_and_text(docs, id_column, text_column).where("doc_id is not null")
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    shared = (
        texts.mapInArrow(_phrase_rows, "phrase string, doc_id long, shard int")
        .groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.collect_set("shard").alias("shards"))
        .where("first < last").select("phrase", F.explode("shards").alias("shard"))
    )
    packed = texts.mapInArrow(_packed_texts, "shard int, doc_id long, text binary")
    windows = packed.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(
        _windows_near_phrases, "shard int, window long, first_doc long, last_doc long, near array<long>"
    )
    owner = F.min("first_doc").over(Window.partitionBy("window"))
    owned = windows.withColumn("owner", owner).where("owner < last_doc or near is not null").select("shard", "window", "owner", "near")
    return packed.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(
        lambda documents, owned: _without_repeats(documents, owned, changed_only),
        "doc_id long, n_words long, n_removed long, kept string, removed array<struct<start: long, end: long>>, text_sha256 string",
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without some spans, given in order; all else stays as it is, white space included."""
    edge = lambda i, name: F.element_at(spans, i)[name].cast("int")
    part = lambda i: F.substring(text, F.when(i > 1, edge(i - 1, "end")).otherwise(0) + 1, edge(i, "start") - F.when(i > 1, edge(i - 1, "end")).otherwise(0))
    rest = F.substring(text, edge(-1, "end") + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.size(spans)), part), ""), rest)).otherwise(text)
