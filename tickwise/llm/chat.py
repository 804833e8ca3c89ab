"""Chat transcripts as training text with a loss mask.

Each turn becomes ``<|im_start|>role`` newline, the text, ``<|im_end|>`` newline.  Control strings inside texts are
escaped, so no text can open or close a turn, and reading the output back gives every text unchanged.  A batch is laid
out at once: numpy computes where each header, text and footer goes and scatters their bytes into one Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = b"<|im_start|>", b"<|im_end|>\n"
# Turns are laid out in blocks of about this many text bytes; a longer text is its own block.
BLOCK_BYTES = 2_000_000

# "<|" becomes "<\|" and "<\" becomes "<\\", so an escaped text never holds "<|".  A role also has its newlines escaped.
_ESCAPED = re.compile(rb"<\\([|\\n])")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<([|\\])", r"<\\\1")


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(lambda m: b"\n" if m[1] == b"n" else b"<" + m[1], text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of each text in them."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def _scatter(into: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy segment i of ``data`` to position ``at[i]``."""
    lengths = np.diff(offsets)
    into[np.arange(offsets[0], offsets[-1]) + np.repeat(at - offsets[:-1], lengths)] = data[offsets[0] : offsets[-1]]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of consecutive turns, each turn's offset in them, and where its text starts and ends."""
    roles = pc.replace_substring(escape(roles), "\n", "<\\n")
    heads, head_at = _bytes_of(pc.binary_join_element_wise(OPEN.decode(), roles, "\n", ""))
    bodies, body_at = _bytes_of(escape(texts))
    head, body = np.diff(head_at), np.diff(body_at)
    turns = np.concatenate([[0], np.cumsum(head + body + len(CLOSE))])
    out = np.empty(turns[-1], np.uint8)
    start = turns[:-1] + head
    end = start + body
    _scatter(out, turns[:-1], heads, head_at)
    _scatter(out, start, bodies, body_at)
    out[end[:, None] + np.arange(len(CLOSE))] = np.frombuffer(CLOSE, np.uint8)
    return out, turns, start, end


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            before = sizes[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
            yield batch.slice(row, last - row)
            row = last


_PARTS = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.large_string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, block in enumerate(_blocks(batches)):
        conv = block.column("conv_id").fill_null(-(2**63)).to_numpy()
        firsts = np.concatenate([[0], np.flatnonzero(conv[1:] != conv[:-1]) + 1, [len(conv)]])
        data, turns, start, end = assemble(block.column("role"), block.column("text"))
        offsets = turns[firsts]
        learned = np.flatnonzero(pc.equal(block.column("role"), "assistant").to_numpy(zero_copy_only=False))
        of = np.searchsorted(firsts, learned, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(start[learned] - offsets[of]), pa.array(end[learned] - offsets[of])], names=["start", "end"]
        )
        text = pa.LargeStringArray.from_buffers(len(firsts) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        at = pa.array(firsts[:-1])
        yield pa.record_batch([
            block.column("conv_id").take(at), block.column("turn").take(at), pa.array(np.full(len(at), part)),
            pa.array(np.diff(firsts)), text,
            pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, firsts).astype(np.int32)), spans),
        ], schema=_PARTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as formatted text with the byte ranges that carry loss (the assistant's texts).

    Takes ``conv_id, turn, role, text``; null roles and texts are empty, and turns with the same number are ordered by
    role and text.  Returns ``conv_id, turn, part, n_turns, formatted, loss``.  A conversation is usually one row.  One
    too long for a block, or one that spans tasks, is several: joined in order of (turn, part) they are its text.
    Rows are dealt out by ranges of (conv_id, turn), so one huge conversation is shared between tasks.
    """
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text"),
    )
    return rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _format_batches,
        "conv_id long, turn long, part long, n_turns long, formatted string, loss array<struct<start: long, end: long>>",
    )


class _Reading:
    """What one conversation's formatted parts say, read in order."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = sha256(), sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        data = formatted.encode()
        self.chars += len(formatted)
        for turn in data.split(CLOSE)[:-1]:
            role, _, text = turn[len(OPEN) :].partition(b"\n")
            self.all.update(unescape(role) + b"\n" + unescape(text) + b"\n")
            self.turns += 1
        for span in loss:
            text = unescape(data[span["start"] : span["end"]])
            self.loss.update(text)
            self.loss_chars += len(text.decode())

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, reading = None, None
    for batch in batches:
        done = []
        for conv_id, formatted, loss in zip(*(batch.column(c) for c in ("conv_id", "formatted", "loss")), strict=True):
            conv_id = conv_id.as_py()
            if reading is None or conv_id != current:
                if reading is not None:
                    done.append(reading.row(current))
                current, reading = conv_id, _Reading()
            reading.add(formatted.as_py(), loss.as_py())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, r, strict=True)) for r in done], schema=_DIGESTS)
    if reading is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, reading.row(current), strict=True))], schema=_DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn count, and digests of all turns and of all text under the loss mask.

    A digest runs over a conversation's parts in order, so one task streams them; it holds one part at a time.
    """
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part").mapInArrow(
        _read_batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
