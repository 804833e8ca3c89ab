"""Small documents for the tests.  All texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_2 string, shard string, phrase string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    syllables = ["ka", "lo", "mi", "ré", "tun", "sho", "Ba", "ne", "vi", "zü"]
    return ["".join(syllables[int(d)] for d in str(rng.randrange(vocabulary))) + rng.choice(["", "", "", ",", "."]) for _ in range(n)]


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None, ids: list[int] | None = None):
    """Rows with extra columns whose names an operator might use itself."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", s, None, None, "x", None) for i, t, s in zip(ids, texts, sources or ["a"] * len(texts), strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Copies, near copies, shared passages, and null, empty, blank, very long and repetitive texts."""
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (3, 5, 49, 50, 51, 120, 300, 300, 400)]
    passage = prose(rng, 70)
    texts: list[str | None] = [" ".join(b) for b in base]
    for b in base[5:]:
        for edits in (1, 4, 40):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(999)}"
            texts.append("\n".join(copy))
        texts.append(" ".join(b))
        texts.append(" ".join([*b[:60], *passage, *b[90:]]))
    texts += [None, "", " \t\n ", "one", "one", "ha " * 3000, " ".join(prose(rng, 20_000)), " ".join(passage), " ".join(passage[:50])]
    texts += ["two  spaces and   wide", "x\n\n\ny  \r\n z ", "don't we'll, 12 345.6 \U0001f600\U0001f600 日本語 テキスト", " lead and trail "]
    return texts
