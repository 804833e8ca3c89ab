"""License notices in texts, found by their telling words and by how much a known notice helps to compress them.

Each template has words that tell its license from others: names, versions, conditions.  Where a text holds them, the
wording around is compared word by word.  zstandard stores a notice in a few bytes when primed with the same notice, and
hardly gains from another one; where several templates fit one place, the one that saves most bytes is reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tickwise.llm.texts import by_batch, id_and_text

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met"
)
_BSD_CLAUSES = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by the organization. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

# Notices by SPDX identifier: the short statements authors write, and the opening words of the license texts.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    "Zlib": (
        "Released under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely",
    ),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_OPENING + _BSD_CLAUSES + _BSD_DISCLAIMER),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", _BSD_OPENING + _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER),
    "BSD-4-Clause": (
        "Licensed under the BSD 4-Clause License.", _BSD_OPENING + _BSD_CLAUSES + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    ),
    # The opening alone does not say which clauses follow.
    "LicenseRef-BSD": (_BSD_OPENING,),
    "CC0-1.0": (
        "Released under CC0 1.0.", "Licensed under the Creative Commons Zero 1.0 Universal License.",
        "has waived all copyright and related or neighboring rights to this work",
    ),
}
for _v in ("1.1", "2.0"):
    TEMPLATES[f"MPL-{_v}"] = (
        f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {_v}.",
        f"Licensed under the Mozilla Public License, version {_v}.",
    )
for _v in ("1.0", "2.0"):
    TEMPLATES[f"EPL-{_v}"] = (
        f"made available under the terms of the Eclipse Public License v{_v}", f"Licensed under the Eclipse Public License, version {_v}.",
    )
for _id, _kind, _versions in (
    ("GPL", "", "2.0 3.0"), ("LGPL", "Lesser ", "2.1 3.0"), ("LGPL", "Library ", "2.0"), ("AGPL", "Affero ", "3.0"),
):
    for _v in _versions.split():
        TEMPLATES[f"{_id}-{_v}"] = (
            f"This work is licensed under the GNU {_kind}General Public License, version {_v}.",
            f"Licensed under the GNU {_kind}General Public License, version {_v}.",
            f"Licensed under the {_id}, version {_v}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{_kind}General Public License as published by the Free Software Foundation, either version {_v} of the License",
        )
for _id, _kind in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_id}-{_v}"] = (
            f"Licensed under CC {_id} {_v}.", f"Licensed under a Creative Commons {_kind} {_v} International License.",
        )

_NOTICE_WORDS = r"(?i)licen[sc]e|permission|redistribution|free software|public domain|creative commons|waived all|cc[ -]?(by|0)|gpl"
# Words that tell licenses apart.  Those of a template must stand in the text in the same order with no other between.
_TELLING = set(
    "apache mit isc boost zlib unlicense bsd mozilla eclipse gnu gpl lgpl agpl lesser library affero cc commons zero sa nc nd "
    "sharealike noncommercial noderivatives person organization obtaining deal fee anyone alter unencumbered waived neighboring "
    "redistribution redistributions advertising endorse implied".split()
)
# Different spellings of one word.  Words spelled "" are left out.
_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "version": "", "v": "", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl",
    "noderivs": "noderivatives",
}
# A template must save this share of a notice's compressed size.
LEAST_REDUCTION = 0.3
# Share of the template's words that the text must hold in the same order.
LEAST_SAME_WORDS = 0.8
# Words before a license's name among which its opening may stand, as in "licensed under the ... or the MIT License".
_OPENING_WORDS = 12


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    size_reduction: float
    same_words: float
    differing_words: list[str]


def _words(text: str) -> list[tuple[str, int, int]]:
    """(word, start, end): letters in lower case, or a number without a final ".0"."""
    found = []
    for m in re.finditer(r"[A-Za-z]+|[0-9]+(?:\.[0-9]+)*", text):
        word = m[0].lower().removesuffix(".0")
        if word := _SPELLINGS.get(word, word):
            found.append((word, *m.span()))
    return found


def _telling(words: list[str], numbers: bool) -> list[str]:
    return [w for w in words if w in _TELLING or numbers and re.fullmatch(r"[0-9](\.[0-9])?", w)]


def _compressor(known: str = "") -> zstandard.ZstdCompressor:
    options = {"level": 3, "write_content_size": False, "write_dict_id": False}
    if known:
        options["dict_data"] = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(**options)


@lru_cache(maxsize=1)
def _templates() -> tuple[zstandard.ZstdCompressor, list[tuple[str, list[str], list[str], bool, zstandard.ZstdCompressor]]]:
    """An unprimed compressor; and license, words, telling words, whether numbers tell, and compressor of each template."""
    out = []
    for name, texts in TEMPLATES.items():
        for text in texts:
            words = [w for w, _, _ in _words(text)]
            numbers = any(w[0].isdigit() for w in words)
            out.append((name, words, _telling(words, numbers), numbers, _compressor(" ".join(words))))
    return _compressor(), out


def _aligned(template: list[str], i: int, words: list[str], at: int) -> list[tuple[int, int]]:
    """(position in the template, position in the text) of the words both hold in the same order, given one such pair."""
    slack = 4 + len(template) // 4
    left = words[max(0, at - i - max(slack, _OPENING_WORDS)) : at][::-1]
    right = words[at + 1 : at + len(template) - i + slack]
    # The left side is compared backwards, so that of equal words the closest count.
    before = SequenceMatcher(None, template[:i][::-1], left, autojunk=False).get_matching_blocks()
    after = SequenceMatcher(None, template[i + 1 :], right, autojunk=False).get_matching_blocks()
    return sorted(
        [(i - 1 - a - n, at - 1 - b - n) for a, b, size in before for n in range(size)]
        + [(i, at)]
        + [(i + 1 + a + n, at + 1 + b + n) for a, b, size in after for n in range(size)]
    )


def find_notices(text: str) -> list[Notice]:
    """Every notice in a text, by start.  Notices that share their opening words overlap there."""
    alone, templates = _templates()
    placed = _words(text)
    words = [w for w, _, _ in placed]
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[w].append(i)
    fits = []
    for name, template, telling, numbers, primed in templates:
        if not all(w in places for w in telling):
            continue
        rarest = min(telling, key=lambda w: len(places[w]))
        for place in places[rarest]:
            pairs = _aligned(template, template.index(rarest), words, place)
            if len(pairs) < LEAST_SAME_WORDS * len(template):
                continue
            named = [at for i, at in pairs if template[i] in telling]
            if _telling(words[named[0] : named[-1] + 1], numbers) != telling:
                continue
            start, end = pairs[0][1], pairs[-1][1]
            data = " ".join(words[start : end + 1]).encode()
            size = len(alone.compress(data))
            saved = size - len(primed.compress(data))
            if saved < LEAST_REDUCTION * min(size, len(" ".join(template))):
                continue
            same = {i for i, _ in pairs}
            differing = [w for i, w in enumerate(template) if i not in same]
            notice = Notice(placed[start][1], placed[end][2], name, saved / size, len(pairs) / len(template), differing)
            fits.append((saved, notice, named[0], named[-1]))
    best, named_words = [], set()
    for _, notice, first, last in sorted(fits, key=lambda f: (-f[0], f[1])):
        name = range(first, last + 1)
        if named_words.isdisjoint(name):
            named_words.update(name)
            best.append(notice)
    return sorted(best)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every license notice of every whole text, one row each, in no set order.

    Returns ``doc_id, start, end`` (code points), ``license`` (SPDX identifier), ``size_reduction, same_words`` (shares)
    and ``differing_words`` of the template.  Texts that are null, empty or without a notice give no row; repeated rows
    repeat theirs.  There is no shuffle.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()),
        ("size_reduction", pa.float64()), ("same_words", pa.float64()), ("differing_words", pa.list_(pa.string())),
    ])

    def rows(batch: pa.RecordBatch) -> list[tuple]:
        some = batch.filter(pc.match_substring_regex(batch.column("text"), _NOTICE_WORDS))
        out = []
        for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text"), strict=True):
            out += [(doc_id, *notice) for notice in find_notices(text.as_py())]
        return out

    return id_and_text(docs, id_column, text_column).mapInArrow(
        by_batch(rows, schema),
        "doc_id long, start long, end long, license string, size_reduction double, same_words double, differing_words array<string>",
    )
