"""Byte-pair encoding by a deterministic automaton over tokens, compiled from the tokenizer's merges.

The automaton reads tokens, and every path from its start spells a text in the one way that the merges would.  It begins
as a single state with an arc to itself for each byte.  Each merge of ``a`` and ``b`` then changes it by one gadget: the
arcs labelled ``a`` lead to a copy of their state that has lost its arc ``b``, and wherever ``a`` could be read, the
merged token can be read too.  To encode a word, its matching tokens are followed through the transition table; exactly
one path reaches the end.  To decode, the bytes that label the arcs are put out.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from tickwise.llm.bpe import gather
from tickwise.llm.stretches import has_adjacent_white_space
from tickwise.llm.texts import id_and_text, small_batches

# Encoded stretches are remembered up to this many, then forgotten together.
REMEMBERED_STRETCHES = 500_000
# Where a single space or newline parts two other characters, a new word begins; a stretch after a space leaves it out.
_BETWEEN_WORDS = re.compile(r"(?<!\s) (?=\S)|(?<!\s)(?=\n\S)")


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of the tokenizer file: visible Latin-1 characters stand for themselves, and the
    other bytes, in order, for the characters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _only_begins_words(token: str) -> bool:
    """Whether a token is a space and a visible ASCII character, or more: words are split before such a space."""
    return token[0] == "Ġ" and "!" <= token[1:2] <= "~"


class TokenAutomaton:
    """States and arcs for a vocabulary (token: id) and its merges, first merge first.

    ``arcs[s]`` holds a bit for each token that state ``s`` can read; ``column[id]`` is a token's bit, or -1 if it is only
    read at the start.  All arcs with one label lead to one state, ``target[id]``.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        size = max(vocabulary.values(), default=-1) + 1
        inner = [i for token, i in vocabulary.items() if not _only_begins_words(token)]
        self.column, self.target = [-1] * size, [0] * size
        for bit, i in enumerate(inner):
            self.column[i] = bit
        table = np.zeros((1024, len(inner) // 8 + 1), np.uint8)
        single = [i for token, i in vocabulary.items() if len(token) == 1]
        for i in single:
            table[0, self.column[i] >> 3] |= 1 << (self.column[i] & 7)
        labels, readable = [1 + len(single)], {i: token for token, i in vocabulary.items() if len(token) == 1}
        for a, b in merges:
            left, right, merged = vocabulary[a], vocabulary[b], vocabulary[a + b]
            state, after, bit = self.target[left], self.target[right], self.column[right]
            if left not in readable or not table[state, bit >> 3] >> (bit & 7) & 1:
                continue  # an earlier merge keeps the two from ever meeting
            if labels[state] > 1 or left == right:
                if len(labels) == len(table):
                    table = np.concatenate([table, np.zeros_like(table)])
                table[len(labels)] = table[state]
                labels[state] -= 1
                state = self.target[left] = len(labels)
                labels.append(1)
            table[state, bit >> 3] &= 255 - (1 << (bit & 7))
            readable[merged] = a + b
            self.target[merged] = after
            labels[after] += 1
            if (new := self.column[merged]) >= 0:
                old = self.column[left]
                table[: len(labels), new >> 3] |= (table[: len(labels), old >> 3] >> (old & 7) & 1) << (new & 7)
        self.arcs = [row.tobytes() for row in table[: len(labels)]]
        # Every beginning of a token, with the token's id where it is one.
        self.pieces = {token[:n]: -1 for token in readable.values() for n in range(1, len(token))}
        self.pieces |= {token: i for i, token in readable.items()}
        self.lengths = {i: len(token) for i, token in readable.items()}

    def encode(self, word: str) -> list[int]:
        """The tokens of one word, given in the tokenizer file's alphabet."""
        pieces, size = self.pieces, len(word)
        if pieces.get(word, -1) >= 0:
            return [pieces[word]]
        tokens, choices, failed, at, arcs = [], [], set(), 0, None
        while at < size:
            # What the state can read here, longest last.
            readable = []
            for stop in range(at + 1, size + 1):
                token = pieces.get(word[at:stop])
                if token is None:
                    break
                if token >= 0 and stop not in failed and (arcs is None or (bit := self.column[token]) >= 0 and arcs[bit >> 3] >> (bit & 7) & 1):
                    readable.append((token, stop))
            choices.append(readable)
            # A position is reached by one valid path only, so one that leads nowhere is never tried again.
            while not choices[-1]:
                choices.pop()
                failed.add(at)
                at -= self.lengths[tokens.pop()]
            token, at = choices[-1].pop()
            tokens.append(token)
            arcs = self.arcs[self.target[token]]
        return tokens


# Marks that close a word: each is a word of its own when it ends a stretch and follows a letter.
_CLOSING = frozenset(",.;:!?")


def _is_latin_word(text: str) -> bool:
    return text.isalpha() and max(text) <= "ÿ"


class _Stretches(dict):
    """32-bit ids of each stretch, encoded when first met.  Unless it starts with a newline, it follows a space."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        self.automaton, self.split = automaton, pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}

    def encode(self, text: str) -> bytes:
        if _is_latin_word(text.removeprefix(" ")):
            words = [text.encode().decode("latin-1").translate(self.letters)]
        else:
            words = [word for word, _ in self.split(text)]
        return array("I", chain.from_iterable(map(self.automaton.encode, words))).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED_STRETCHES:
            self.clear()
        if stretch[-1:] in _CLOSING and _is_latin_word(stretch[-2:-1]):
            ids = self[stretch[:-1]] + self.encode(stretch[-1])
        else:
            ids = self.encode(stretch if stretch[:1] == "\n" else " " + stretch)
        self[stretch] = ids
        return ids


class Spelling:
    """The bytes that each id stands for."""

    def __init__(self, labels: dict[int, bytes]) -> None:
        ordered = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self.labels, self.ends = np.frombuffer(b"".join(ordered), "u1"), np.concatenate([[0], np.cumsum([len(x) for x in ordered])])

    def decode(self, ids: bytes) -> str:
        """The text that ids spell; bytes that aren't UTF-8 become replacement characters."""
        return gather(self.labels, self.ends, np.frombuffer(ids, "<u4").astype(np.int64))[0].tobytes().decode(errors="replace")


class Tokenizer:
    """A byte-level BPE tokenizer read from its JSON file, with the automaton compiled from its merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as lines:
            settings = json.load(lines)
        split = settings["pre_tokenizer"] or {}
        if settings["model"]["type"] != "BPE" or settings["normalizer"] or (split.get("type"), split.get("add_prefix_space")) != ("ByteLevel", False):
            raise ValueError(f"{path} isn't a byte-level BPE tokenizer without normalizer and prefix space")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in the text around them")
        vocabulary = settings["model"]["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in settings["model"]["merges"]]
        self.automaton = TokenAutomaton(vocabulary, merges)
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        byte = byte_alphabet()
        labels = {i: bytes(map(byte.__getitem__, token)) for token, i in vocabulary.items() if token not in self.added}
        self.spelling = Spelling(labels | {i: content.encode() for content, i in self.added.items()})

    def encoder(self):
        """A function from a text, and whether it has adjacent white space, to its ids as little-endian 32-bit numbers."""
        known = _Stretches(self.automaton)
        added = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")

        def plain(text: str, adjacent_white_space: bool) -> bytes:
            first, *later = _BETWEEN_WORDS.split(text) if adjacent_white_space else text.replace("\n", " \n").split(" ")
            return known.encode(first) + b"".join(map(known.__getitem__, later))

        def encode(text: str, adjacent_white_space: bool = True) -> bytes:
            ids, start = [], 0
            for found in added.finditer(text):
                ids += [plain(text[start : found.start()], adjacent_white_space), self.added[found[0]].to_bytes(4, "little")]
                start = found.end()
            return b"".join([*ids, plain(text[start:] if start else text, adjacent_white_space)])

        return encode


compile_tokenizer = lru_cache(maxsize=2)(Tokenizer)
_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_DECODED = pa.schema([*_ENCODED, ("decoded", pa.string())])


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit token ids) of every whole text.

    The ids are those of the ``tokenizers`` library without the special tokens that frame a text; a special token's
    string inside a text is read as that token.  A null or empty text has no ids.  Repeated rows and rows without an id
    are kept; an empty table gives an empty result.  The driver reads the tokenizer file and compiles the automaton, whose
    size depends on the vocabulary alone, and broadcasts it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder()
        for batch in batches:
            texts = batch.column("text")
            rows = zip(batch.column("doc_id"), texts, has_adjacent_white_space(texts), strict=True)
            yield from small_batches(((i.as_py(), encode(text.as_py(), odd)) for i, text, odd in rows), _ENCODED)

    return id_and_text(docs, id_column, text_column).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` with ``decoded``, the text that the ids spell, special tokens included; null ids spell nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer_path).spelling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            rows = ((i.as_py(), ids.as_py() or b"") for i, ids in zip(batch.column("doc_id"), batch.column("ids"), strict=True))
            yield from small_batches(((i, ids, decode(ids)) for i, ids in rows), _DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")
