"""Periodic runs: stretches of a text in which a passage of words follows itself again and again.

A suffix automaton grows by one word at a time.  The suffixes of the text so far lie on one path of its links, from the
newest state to the root.  A link-cut tree keeps these paths in segments whose states last occurred at the same place.
Each word recolours the newest path.  Where a segment's state is at least as long as the distance between its previous
and its new end, the passage between the two ends stands there twice in a row; such a square is extended to its run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import id_and_text
from tickwise.llm.words import Block, blocks, mix, rolling_hash

# A run holds its passage at least four times, and six words.
LEAST_TIMES, LEAST_WORDS = 4, 6
# A window of so many words that stands fewer times in a text lies in none of its runs.
_WINDOW_WORDS, _WINDOW_TIMES = 3, 3

Run = tuple[int, int, int]


class SuffixAutomaton:
    """Suffix automaton of a growing word sequence whose states know where they last occurred.

    State 1 is the root and 0 stands for none.  ``left``, ``right`` and ``up`` are the splay trees of the link-cut tree:
    one tree for each segment, ordered by length; the top of a tree has its ``end`` and hangs below another segment.
    """

    def __init__(self) -> None:
        self.length, self.link, self.moves = [0, 0], [0, 0], [{}, {}]
        self.left, self.right, self.up, self.end = [0, 0], [0, 0], [0, 0], [0, -1]
        self.newest, self.words = 1, 0

    def _state(self, length: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.moves.append(moves)
        for column in (self.link, self.left, self.right, self.up, self.end):
            column.append(0)
        return len(self.length) - 1

    def _splay(self, x: int) -> None:
        """Make ``x`` the top of its segment's tree."""
        left, right, up = self.left, self.right, self.up
        y = up[x]
        while y and (left[y] == x or right[y] == x):
            z = up[y]
            inner = z and (left[z] == y or right[z] == y)
            for child, parent in ((y, z), (x, y)) if inner and (left[z] == y) == (left[y] == x) else ((x, y), (x, z)) if inner else ((x, y),):
                above = up[parent]
                if left[parent] == child:
                    moved = left[parent] = right[child]
                    right[child] = parent
                else:
                    moved = right[parent] = left[child]
                    left[child] = parent
                if moved:
                    up[moved] = parent
                if left[above] == parent:
                    left[above] = child
                elif right[above] == parent:
                    right[above] = child
                else:
                    self.end[child] = self.end[parent]
                up[parent], up[child] = child, above
            y = up[x]

    def _split(self, state: int, before: int, word: int) -> int:
        """A copy of ``state`` for its shorter suffixes, linked in above it."""
        copy = self._state(self.length[before] + 1, self.moves[state].copy())
        self.link[copy], self.link[state] = self.link[state], copy
        while before and self.moves[before].get(word) == state:
            self.moves[before][word] = copy
            before = self.link[before]
        self._splay(state)
        shorter = self.left[copy] = self.left[state]
        if shorter:
            self.up[shorter] = copy
        self.left[state], self.up[copy] = copy, state
        return copy

    def append(self, word: int) -> list[tuple[int, int]]:
        """Add a word.  Returns, for each segment of suffixes that occurred before, its previous end and greatest length."""
        length, moves, left, right, up, end = self.length, self.moves, self.left, self.right, self.up, self.end
        before, new = self.newest, self._state(self.words + 1, {})
        while before and word not in moves[before]:
            moves[before][word] = new
            before = self.link[before]
        known = moves[before][word] if before else 1
        if before and length[known] != length[before] + 1:
            known = self._split(known, before, word)
        self.link[new] = up[new] = known
        segments, below = [], new
        while known:
            self._splay(known)
            segments.append((end[known], length[known]))
            end[right[known]] = end[known]
            right[known] = below
            below, known = known, up[known]
        end[below] = self.words
        self._splay(new)
        self.newest, self.words = new, self.words + 1
        return segments


def periodic_runs(words: Sequence[int]) -> list[Run]:
    """``(start, length, period)`` of every run of a word sequence, by start, then period.

    A run has at least six words and four times its smallest period, and no word beside it continues it.
    """
    automaton, found, searched = SuffixAutomaton(), [], {}
    for at, word in enumerate(words):
        for end, length in automaton.append(word):
            period = at - end
            if length < period or searched.get(period, 0) > at:
                continue
            start, stop = at + 1 - 2 * period, at + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            searched[period] = stop
            if stop - start >= max(LEAST_WORDS, LEAST_TIMES * period):
                found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive_stretches(block: Block) -> dict[int, list[tuple[int, int]]]:
    """For each text of a block that may hold runs, the stretches of words outside which it holds none.

    Every window of three words in a run stands in it at least three times.  Equal hashes of different windows can only
    lengthen a stretch.
    """
    text = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
    windows = rolling_hash(block.hashes(), _WINDOW_WORDS)
    if not len(windows):
        return {}
    owner = text[: len(windows)]
    _, kind, times = np.unique(mix(windows + owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    frequent = np.zeros(len(windows) + 2, np.int8)
    frequent[1:-1] = (times[kind] >= _WINDOW_TIMES) & (owner == text[_WINDOW_WORDS - 1 :])
    change = np.diff(frequent)
    starts, stops = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + _WINDOW_WORDS - 1
    stretches: dict[int, list[tuple[int, int]]] = {}
    for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
        if stop - start >= LEAST_WORDS:
            first = int(block.first[text[start]])
            stretches.setdefault(int(text[start]), []).append((start - first, stop - first))
    return stretches


def _runs_of_text(words: list[bytes], stretches: list[tuple[int, int]]) -> list[Run]:
    runs = []
    for first, last in stretches:
        codes: dict[bytes, int] = {}
        stretch = [codes.setdefault(word, len(codes)) for word in words[first:last]]
        runs += [(first + start, length, period) for start, length, period in periodic_runs(stretch)]
    return runs


def _collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return list(compress(words, kept.tolist()))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for first, last, block in blocks(texts):
            stretches, columns = _repetitive_stretches(block), ([], [], [])
            for i, text in enumerate(texts[first:last]):
                words = text.as_py().encode().split()
                runs = _runs_of_text(words, stretches[i]) if i in stretches else []
                for column, value in zip(columns, (len(words), runs, b" ".join(_collapse(words, runs) if runs else words)), strict=True):
                    column.append(value)
            arrays = [pa.array(values, field.type) for values, field in zip(columns, list(_FOUND)[1:], strict=True)]
            yield pa.record_batch([ids[first:last], *arrays], schema=_FOUND)


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document.

    ``runs`` lists ``start`` (number of its first word, from 0), ``length`` and ``period`` of each run, by start, then
    period.  ``collapsed`` is the text with only the first period of every run left, its words joined by one space.
    Words are separated by ASCII white space.  A null, empty or blank text has no words, no runs and an empty
    ``collapsed``.  Repeated rows and rows without an id are kept; an empty table gives an empty result.  A text is
    searched whole by one task.
    """
    return id_and_text(docs, id_column, text_column).mapInArrow(
        _find_runs, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One comparable row for each document: its longest run (ties: smallest start, then period) and two digests.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.  A
    document without runs has nulls for its longest one.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS shorter, r.start, r.period, r.length)))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
