"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever and however often it occurs.

1. Every block of documents becomes positions in the block's own word list.
2. The word lists are shuffled by word, so that each distinct word meets one task, which encodes it once.
3. The ids return to the blocks, and each document is put together by position.

Decoding looks every id up in the table of token bytes.  A word here is a stretch that no pre-token crosses, with the
space before it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.stretches import has_adjacent_white_space, split_stretches
from tickwise.llm.texts import id_and_text

# How texts are split before bytes are merged; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Never in a UTF-8 text, so it separates words.
_BETWEEN = b"\xff"
# What is written and shuffled is compressed hard, since it is read back several times; small tables keep memory low.
_PRESSING = zstandard.ZstdCompressionParameters.from_level(16, window_log=21, chain_log=20, hash_log=19)


def _press(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(compression_params=_PRESSING).compress(data)


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, most of them small, compressed: one byte each, and the rest of those from 255 on."""
    large = (numbers[numbers >= 255] - 255).astype("<u4").view("u1").reshape(-1, 4).T
    small = np.minimum(numbers, 255).astype("u1")
    return len(small).to_bytes(4, "little") + _press(small.tobytes() + large.tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[4:]), "u1")
    n = int.from_bytes(data[:4], "little")
    numbers = raw[:n].astype(np.int64)
    numbers[numbers == 255] += np.ascontiguousarray(raw[n:].reshape(4, -1).T).view("<u4").ravel()
    return numbers


def pack_ids(ids: np.ndarray) -> bytes:
    """Token ids, compressed: two bytes each where all fit, else four."""
    width = 2 if ids.max(initial=0) < 65536 else 4
    return bytes([width]) + _press(ids.astype(f"<u{width}").tobytes())


def unpack_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), f"<u{data[0]}").astype("<u4")


def gather(values: np.ndarray, offsets: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments ``picked`` of ``values`` one after another, and where each ends."""
    lengths = offsets[picked + 1] - offsets[picked]
    ends = np.cumsum(lengths)
    at = np.repeat(offsets[picked] - (ends - lengths), lengths)
    at += np.arange(len(at))
    return values[at], ends


class _Positions(dict):
    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        return at


_BLOCK = "block long, doc_ids array<long>, sizes binary, positions binary, parts binary, words array<binary>"
_BLOCK_SCHEMA = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("positions", pa.binary()), ("parts", pa.binary()), ("words", pa.list_(pa.binary())),
])


def _index_words(batch: pa.RecordBatch, block: int, parts: int) -> pa.RecordBatch:
    """One row for a block of documents: each word's position in the word lists, which are dealt into ``parts`` by word."""
    first, later = _Positions(), _Positions()
    documents = []
    texts = batch.column("text")
    for text, odd in zip(texts, has_adjacent_white_space(texts), strict=True):
        head, *tail = split_stretches(text.as_py(), odd)
        found = np.fromiter(map(later.__getitem__, tail), np.int32, len(tail))
        documents.append(np.concatenate([np.array([-1 - first[head]], np.int32), found]))
    words = [w.encode() for w in first] + [b" " + w.encode() for w in later]
    flat = np.concatenate(documents)
    flat = np.where(flat < 0, -1 - flat, flat + len(first))
    # Frequent words come first, which keeps most positions small.
    order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words))
    words = [words[i] for i in order]
    part = np.fromiter((crc32(w) % parts for w in words), np.int64, len(words))
    by_part = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[by_part], np.arange(parts + 1))
    lists = [_press(_BETWEEN.join([words[i] for i in by_part[a:b]])) if a < b else None for a, b in zip(cuts, cuts[1:], strict=False)]
    row = {
        "block": block, "doc_ids": batch.column("doc_id").to_pylist(), "sizes": pack_numbers(np.array([len(d) for d in documents])),
        "positions": pack_numbers(place[flat]), "parts": pack_numbers(part), "words": lists,
    }
    return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)


_IDS = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("sizes", pa.binary()), ("ids", pa.binary())])


def _word_encoder(ranks_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = load_encoding(ranks_path).encode_ordinary, {}
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for word in zstandard.ZstdDecompressor().decompress(row["words"]).split(_BETWEEN):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(encode(word.decode()), "<u4").tobytes()
                    found.append(ids)
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "part": row["part"], "sizes": pack_numbers(sizes), "ids": pack_ids(np.frombuffer(b"".join(found), "<u4")),
                }], schema=_IDS)

    return run


# Documents put together at once.
_ASSEMBLED_DOCUMENTS = 200
_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])


def _assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
    encoded = words.sort_by("part")
    sizes = np.concatenate([unpack_numbers(x) for x in encoded.column("sizes").to_pylist()])
    ids = np.concatenate([unpack_ids(x) for x in encoded.column("ids").to_pylist()])
    block = blocks.to_pylist()[0]
    by_part = np.argsort(unpack_numbers(block["parts"]), kind="stable")
    place = np.empty_like(by_part)
    place[by_part] = np.arange(len(by_part))
    starts, positions = np.concatenate([[0], np.cumsum(sizes)]), unpack_numbers(block["positions"])
    last = np.concatenate([[0], np.cumsum(unpack_numbers(block["sizes"]))])
    texts = []
    for i in range(0, len(last) - 1, _ASSEMBLED_DOCUMENTS):
        ends = last[i : i + _ASSEMBLED_DOCUMENTS + 1]
        flat, ids_before = gather(ids, starts, place[positions[ends[0] : ends[-1]]])
        offsets = np.concatenate([[0], 4 * ids_before[ends[1:] - ends[0] - 1]]).astype(np.int32)
        texts.append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(flat)]))
    return pa.Table.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.chunked_array(texts, pa.binary())], schema=_ENCODED)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit token ids) of every whole text.

    The ids are those of ``tiktoken`` without special tokens.  A null or empty text has none; repeated rows repeat.  An
    empty table gives an empty result.  ``ranks_path`` names a rank file that every executor can open.  Distinct words
    are spread over the session's shuffle partitions; blocks are the session's Arrow batches.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(b for b in batches if b.num_rows):
            yield _index_words(batch, (TaskContext.get().partitionId() << 32) + i, parts)

    blocks = id_and_text(docs, id_column, text_column).mapInArrow(index, _BLOCK).checkpoint()
    words = blocks.select("block", F.posexplode("words").alias("part", "words")).where("words is not null")
    encoded = words.repartition(parts, "part").mapInArrow(_word_encoder(ranks_path), "block long, part int, sizes binary, ids binary")
    return blocks.drop("words").groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_assemble, "doc_id long, ids binary")


@lru_cache(maxsize=1)
def _token_bytes(ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    encoding = load_encoding(ranks_path)
    tokens = dict(zip(map(encoding.encode_single_token, encoding.token_byte_values()), encoding.token_byte_values(), strict=True))
    table = [tokens.get(i, b"") for i in range(encoding.max_token_value + 1)]
    return np.frombuffer(b"".join(table), "u1"), np.concatenate([[0], np.cumsum([len(t) for t in table])])


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` with ``decoded``, the bytes that the ids stand for; null ids decode to nothing."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.large_binary()), ("decoded", pa.large_binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, offsets = _token_bytes(ranks_path)
        for batch in batches:
            ids = batch.column("ids")
            texts = [gather(values, offsets, np.frombuffer(x.as_py() or b"", "<u4").astype(np.int64))[0].tobytes() for x in ids]
            yield pa.record_batch([batch.column("doc_id"), ids.cast(pa.large_binary()), pa.array(texts, pa.large_binary())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
