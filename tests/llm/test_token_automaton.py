"""The token automaton against the tokenizers library and against merging pair by pair."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts
from tickwise.llm import token_automaton
from tickwise.llm.queries import tokenizer_file


def merged(word, merges):
    """The word's tokens after each merge in turn, from the left."""
    tokens = list(word)
    for pair in merges:
        at = 0
        while at + 1 < len(tokens):
            if (tokens[at], tokens[at + 1]) == pair:
                tokens[at : at + 2] = ["".join(pair)]
            at += 1
    return tokens


def test_automata_of_random_merges():
    rng = random.Random(1)
    for _ in range(150):
        tokens, merges = list("abc"), []
        for _ in range(rng.randrange(12)):
            pair = (rng.choice(tokens), rng.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = token_automaton.TokenAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(40):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 14)))
            assert [tokens[i] for i in automaton.encode(word)] == merged(word, merges), (word, merges)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def test_random_texts(path):
    rng = random.Random(2)
    library, own = Tokenizer.from_file(path), token_automaton.compile_tokenizer(path)
    encode = own.encoder()
    parts = ["a", "The", "hello", "ing", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\x1c", " ", "é", "日本", "\U0001f600", "'s", "'S", "½", "12", "#$", "."]
    parts += ["<|endoftext|>", "<|endo", "a" * 9, "-" * 7, "Ġ", "́", "\r\n", "\x00", "٣", "Ⅷ", "straße", "qwzrtk,"]
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == ids, text
        assert own.spelling.decode(encode(text)) == library.decode(ids, skip_special_tokens=False)
    for _ in range(500):
        ids = rng.choices(range(50257), k=4)
        assert own.spelling.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_documents(spark, path, monkeypatch):
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), "a\n" * 20_000, "x" * 50_000, "one<|endoftext|>two", "\n".join(map(str, range(9000)))]
    docs = documents(spark, texts)
    rows = token_automaton.decode_documents(token_automaton.encode_documents(docs, path), path).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text
    assert token_automaton.encode_documents(docs.where("false"), path).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_automaton.Tokenizer(tokenizer_file("word_bpe_49k.json"))
