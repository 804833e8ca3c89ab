"""Greedy word-piece token counts in one pass over each word.

The vocabulary is a trie.  Every node holds a failure link (the state reached once the longest pieces before it are
taken off) and how many tokens that takes off, both computed once.  A word's token count is then the sum of the counts
met on the way: no piece is built and no character is read twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.texts import by_batch, id_and_text, raw_texts

# What SentencePiece puts before each word.
WORD_START = "▁"
# Counted words are remembered up to this many, then forgotten together.
REMEMBERED_WORDS = 300_000


class LongestMatchCounter:
    """Counts the pieces of a greedy longest-match split.

    A character that no single-character piece covers counts as its UTF-8 bytes, the fallback of byte-complete
    vocabularies.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        weights = {p: 1 for p in pieces if p}
        for c in {c for p in weights for c in p}:
            weights.setdefault(c, len(c.encode()))
        self.step: dict[tuple[int, str], int] = {}
        self.fail, self.popped = [0], [0]
        ends: dict[int, int] = {}
        for piece, weight in weights.items():
            node = 0
            for c in piece:
                following = self.step.get((node, c))
                if following is None:
                    following = self.step[node, c] = len(self.fail)
                    self.fail.append(0)
                    self.popped.append(0)
                node = following
            ends[node] = weight
        self._link(ends)

    def _link(self, ends: dict[int, int]) -> None:
        children: dict[int, list[tuple[str, int]]] = {}
        for (node, c), child in self.step.items():
            children.setdefault(node, []).append((c, child))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in children.get(parent, ()):
                queue.append(node)
                if node in ends:
                    self.popped[node] = ends[node]
                    continue
                state, popped = self.fail[parent], self.popped[parent]
                while (state, c) not in self.step:
                    popped += self.popped[state]
                    state = self.fail[state]
                self.fail[node], self.popped[node] = self.step[state, c], popped

    def count(self, word: str) -> int:
        node, total, step = 0, 0, self.step
        for c in word:
            following = step.get((node, c))
            while following is None and node:
                total += self.popped[node]
                node = self.fail[node]
                following = step.get((node, c))
            if following is None:
                total += len(c.encode())
            else:
                node = following
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


class _Remembered(dict):
    def __init__(self, counter: LongestMatchCounter) -> None:
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = self[word] = self.counter.count(WORD_START + word.decode("utf-8", "replace"))
        return n


def model_pieces(model_path: str) -> list[str]:
    """The text pieces of a SentencePiece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


@lru_cache(maxsize=1)
def _remembered(model_path: str) -> _Remembered:
    return _Remembered(LongestMatchCounter(model_pieces(model_path)))


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words and greedy tokens of every whole text: ``doc_id, n_words, n_tokens``.

    One row per input row, repeated rows included; a null or blank text has no words and no tokens.  ``model_path``
    names a SentencePiece model that every executor can open.  There is no shuffle.
    """

    def rows(batch: pa.RecordBatch) -> list[tuple]:
        tokens = _remembered(model_path)
        out = []
        for doc_id, text in raw_texts(batch):
            words = text.split()
            out.append((doc_id, len(words), sum(map(tokens.__getitem__, words))))
        return out

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])
    return id_and_text(docs, id_column, text_column).mapInArrow(
        by_batch(rows, schema), "doc_id long, n_words long, n_tokens long"
    )
