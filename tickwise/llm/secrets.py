"""Secrets in texts: three exact patterns, and strings that a dictionary of their surroundings cannot compress.

An identifier, a path or a word in any language resembles the text around it, so zstandard primed with that text
stores it in a few bytes.  A key or password is new everywhere: nearly every character costs its full information.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import by_batch, id_and_text

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Words that make a string after them on the same line worth measuring.
SENSITIVE_WORDS = ("api", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "private", "pwd",
                   "secret", "signature", "token")
_SENSITIVE = "(?<![A-Za-z])(?:" + "|".join(SENSITIVE_WORDS) + ")"
_AFTER_SENSITIVE = re.compile(_SENSITIVE + r"[^\n]{0,60}\Z", re.IGNORECASE | re.ASCII)
_MOST_BEFORE = 60 + max(map(len, SENSITIVE_WORDS))
# Long strings: first what stands between equals signs, as the value in name=value, then whole runs with such signs.
_LONG_STRINGS = (
    re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"), re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"),
)
# Only texts that match these need the scans above.
_MAY_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
_MAY_ACCESS = "AKIA[A-Z0-9]"
_MAY_HEX = "[0-9a-f]{32}"
_MAY_NOVEL = r"(?i)(" + "|".join(SENSITIVE_WORDS) + r")[^\n]{0,60}[^A-Za-z0-9+/_\n-][A-Za-z0-9+/_=-]{16}"

# Names common in source code and configuration: they compress well wherever they stand.
IDENTIFIERS = (
    "authorization authentication access_token refresh_token client_secret client_id private_key public_key password "
    "username credential signature certificate configuration environment connection application development production "
    "localhost example description documentation implementation getElementById addEventListener StringBuilder "
    "ArrayList HashMap Exception http://www. https:// .html .json abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ "
    "0123456789 "
).encode()
# Text on each side of a candidate that primes the compressor.
SURROUNDING_CHARS = 2000
# Marginal compressed bytes per character from which a string counts as a secret.  Random letters and digits need 0.75.
LEAST_NOVELTY = 0.7


def marginal_bytes(candidate: str, surrounding: str) -> int:
    """Bytes that ``candidate`` adds to text already known to hold ``surrounding`` and the common identifiers."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + surrounding.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=6, dict_data=known, write_content_size=False, write_dict_id=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


def _surrounding(text: str, start: int, end: int) -> str:
    """The text on both sides of a candidate, blank where it holds the candidate again: a copy must not make it known."""
    word, reach = text[start:end], SURROUNDING_CHARS + end - start
    blank = " " * len(word)
    before, after = text[max(0, start - reach) : start].replace(word, blank), text[end : end + reach].replace(word, blank)
    return before[-SURROUNDING_CHARS:] + after[:SURROUNDING_CHARS]


def _novel_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Every long string soon after a sensitive word on its line that its surroundings do not explain."""
    found: list[tuple[int, int, str]] = []
    taken = sorted(taken)
    for strings in _LONG_STRINGS:
        others = sorted(taken + found)
        at = 0
        for m in strings.finditer(text):
            start, end = m.span()
            while at < len(others) and others[at][1] <= start:
                at += 1
            if at < len(others) and others[at][0] < end:
                continue
            word = m[0]
            if not (any(c.isdigit() for c in word) and any(c.isalpha() for c in word)):
                continue
            if not _AFTER_SENSITIVE.search(text, max(0, start - _MOST_BEFORE), start):
                continue
            if marginal_bytes(word, _surrounding(text, start, end)) >= LEAST_NOVELTY * len(word):
                found.append((start, end, "novel"))
    return found


def find_secrets(text: str, assign: bool = True, access: bool = True, hexes: bool = True, novel: bool = True) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, by start and then by the order of ``KINDS``."""
    spans = []
    if assign:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if access:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if hexes:
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if novel:
        spans += _novel_spans(text, spans)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _spans_of(texts: pa.Array) -> list[list[tuple[int, int, str]]]:
    """Secrets of every text; Python's scans run only where a vectorised search says they may match."""
    masks = [pc.match_substring_regex(texts, p).to_pylist() for p in (_MAY_ASSIGN, _MAY_ACCESS, _MAY_HEX, _MAY_NOVEL)]
    return [find_secrets(text.as_py(), *may) if any(may) else [] for text, *may in zip(texts, *masks, strict=True)]


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every secret of every whole text: ``doc_id, secrets array<struct<start, end, kind>>``.

    One row per input row, repeated rows included.  A null, empty or clean text has an empty array.  No shuffle.
    """
    found = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def rows(batch: pa.RecordBatch) -> list[tuple]:
        spans = _spans_of(batch.column("text"))
        named = [[{"start": s, "end": e, "kind": k} for s, e, k in each] for each in spans]
        return list(zip(batch.column("doc_id").to_pylist(), named, strict=True))

    return id_and_text(docs, id_column, text_column).mapInArrow(
        by_batch(rows, pa.schema([("doc_id", pa.int64()), ("secrets", found)])),
        "doc_id long, secrets array<struct<start: long, end: long, kind: string>>",
    )


def mask(text: str, spans: list[tuple[int, int, str]], replacement: str) -> str:
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], replacement]
        elif end <= at:
            continue
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_column: str = "text", replacement: str = "[secret]") -> DataFrame:
    """The same rows and columns, each secret replaced.  A null text stays null."""

    @F.pandas_udf("string")
    def redacted(texts):
        import pandas as pd

        column = pa.array(texts, pa.string())
        spans = _spans_of(column.fill_null(""))
        return pd.Series([mask(t, s, replacement) if s else t for t, s in zip(texts, spans, strict=True)], dtype=object)

    return docs.withColumn(text_column, redacted(docs[text_column]))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts per kind and comparable text forms of the spans that ``scan_secrets`` returns."""
    secrets = found["secrets"]

    def spelled(spans: Column) -> Column:
        one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spelled(F.filter(secrets, lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        spelled(secrets).alias("spans"),
    )
