"""Texts cut where no pre-token of a byte-level BPE can cross, so that equal pieces are encoded once.

Such tokenizers split a text before they merge bytes, and a single space between two other characters always starts a
new pre-token.  A text therefore equals its first stretch plus, for each later one, a space and the stretch.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc

_ADJACENT_WHITE_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]{2}"
_LONE_SPACE = re.compile(r"(?<!\s) (?=\S)")


def has_adjacent_white_space(texts: pa.Array) -> list[bool]:
    return pc.match_substring_regex(texts, _ADJACENT_WHITE_SPACE).to_pylist()


def split_stretches(text: str, adjacent_white_space: bool = True) -> list[str]:
    """The stretches of ``text``; every one but the first follows a space."""
    return _LONE_SPACE.split(text) if adjacent_white_space else text.split(" ")
