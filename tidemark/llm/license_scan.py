"""License texts and notices in documents, by patience alignment with templates.

Words that occur once in both the text and the template are anchors. The longest run of
anchors in the same order in both is kept, and the gaps between them are aligned in the
same way. The part of the template that is matched is its coverage. Words that tell a
license or version from its relatives must all match, one after the other.

``SPDX-License-Identifier`` lines name their licenses themselves, so they need no template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.llm.decontamination import Lookup
from tidemark.llm.words import LOWER, WORD_CHARS, Words, annotate, gram_hashes, split_words
from tidemark.sources.tables import read_table

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided """
_BSD_NAMES = """[Neither the name of] the copyright holder nor the names of its contributors [may be used to endorse or promote products]
derived from this software without specific prior written permission."""
_BSD_ADVERTISING = """[All advertising materials mentioning features or use of this software must display] the following acknowledgement:
This product includes software developed by the organization. """
_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "

#: Texts and notices by which works name their license. Words in brackets must match without a gap.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0]", "[Apache 2.0 License]", "[Apache License 2.0]",
        "licenses this file to you under the [Apache License, Version 2.0]",
        "under the [Apache License, Version 2.0] (the License); you may not use this file except in compliance with the License",
        "[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    "MIT": (
        "Released under the [MIT License]", "Licensed under the [MIT License]", "[Distributed under the MIT License]",
        "[under the terms of the MIT License]", "[MIT License Copyright (c)]", "[The MIT License (MIT)]",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        [subject to the following conditions]: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software."""),
    "ISC": (_PERMISSION + "hereby granted, [provided that the above copyright notice] and this permission notice appear in all copies.",),
    "0BSD": (_PERMISSION + "hereby [granted. THE SOFTWARE IS PROVIDED] AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES",),
    "BSD-2-Clause": ("[BSD 2-Clause License]", _BSD + "[with the distribution. THIS SOFTWARE IS PROVIDED BY]",),
    "BSD-3-Clause": ("[BSD 3-Clause License]", "Use of this source code is governed by a [BSD-style license]", _BSD + "with the distribution. " + _BSD_NAMES),
    "BSD-4-Clause": (_BSD + "with the distribution. " + _BSD_ADVERTISING + _BSD_NAMES,),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]", "[Mozilla Public License Version 2.0] 1. Definitions"),
    "EPL-2.0": ("made available under the terms of the [Eclipse Public License 2.0]", "made available under the terms of the [Eclipse Public License v. 2.0]",
                "made available under the terms of the [Eclipse Public License v2.0]"),
    "BSL-1.0": ("under the [Boost Software License, Version 1.0]", "[Boost Software License - Version 1.0] - August 17th, 2003"),
    "Zlib": ("""This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages
        arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions""",),
    "Unlicense": ("This is free and [unencumbered software released into the public domain]",),
    "CC0-1.0": ("[creativecommons.org/publicdomain/zero/1.0]", "[CC0 1.0 Universal]", "has waived all copyright and related or neighboring rights to this work", "Licensed under [CC0 1.0]"),
    "All-rights-reserved": ("[All rights reserved]",),
}
for _name, _family, _version, _date in (
        ("GPL-2.0", "GNU General", "2", "June 1991"), ("GPL-3.0", "GNU General", "3", "29 June 2007"), ("AGPL-3.0", "GNU Affero General", "3", "19 November 2007"),
        ("LGPL-2.0", "GNU Library General", "2", "June 1991"), ("LGPL-2.1", "GNU Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "GNU Lesser General", "3", "29 June 2007")):
    TEMPLATES[_name] = (
        f"This work is licensed under the [{_family} Public License, version {_version}]", f"licensed under the [{_family} Public License, version {_version}]",
        f"licensed under the [{_family} Public License v{_version}]", f"under the terms of the [{_family} Public License, version {_version}]",
        f"""you can redistribute it and/or modify it under the terms of the [{_family} Public License] as published by the Free Software Foundation,
        either [version {_version} of the License]""",
        f"[{_family} Public License Version {_version}, {_date}] Copyright (C) Free Software Foundation, Inc.")
for _name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0"):
    TEMPLATES[_name] += (f"[under the {_name.removesuffix('.0').replace('-', 'v')}]",)
for _code, _terms in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"), ("BY-NC-SA", "-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_code}-{_version}"] = (
            f"[creativecommons.org/licenses/{_code.lower()}/{_version}]", f"Licensed under [CC {_code} {_version}]", f"licensed under a [Creative Commons Attribution{_terms} {_version}]",
            f"licensed under the [Creative Commons Attribution{_terms} {_version}]", f"[Creative Commons Attribution{_terms} {_version}] International Public License")
MIN_COVERAGE = 0.9


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Matched positions in both, in order."""
    low, high = 0, 0
    while low < min(len(text), len(template)) and text[low] == template[low]:
        low += 1
    while high < min(len(text), len(template)) - low and text[-1 - high] == template[-1 - high]:
        high += 1
    ends = [(i, i) for i in range(low)], [(len(text) - i, len(template) - i) for i in range(high, 0, -1)]
    a, b = text[low:len(text) - high], template[low:len(template) - high]
    once = [w for w, n in Counter(b).items() if n == 1 and a.count(w) == 1]
    anchors = sorted((b.index(w), a.index(w)) for w in once)
    piles: list[int] = []  # smallest last position in the text of a run of each length
    tops: list[int] = []
    back: list[int] = []
    for k, (_, at) in enumerate(anchors):
        pile = bisect_left(piles, at)
        back.append(tops[pile - 1] if pile else -1)
        piles[pile:pile + 1], tops[pile:pile + 1] = [at], [k]
    run, k = [], tops[-1] if tops else -1
    while k >= 0:
        run.append(anchors[k][::-1])
        k = back[k]
    middle: list[tuple[int, int]] = []
    if run:
        at, of = 0, 0
        for i, j in [*reversed(run), (len(a), len(b))]:
            middle += [(at + x, of + y) for x, y in align(a[at:i], b[of:j])]
            if i < len(a) or j < len(b):
                middle.append((i, j))
            at, of = i + 1, j + 1
    return ends[0] + [(low + i, low + j) for i, j in middle] + ends[1]


class Template(NamedTuple):
    """The word hashes of a template, and the runs of words (first, after the last) that must match without a gap."""
    license: str
    words: list[int]
    runs: list[tuple[int, int]]

    def holds(self, matched: list[tuple[int, int]]) -> bool:
        at = {j: i for i, j in matched}
        return all(at.get(j, -1) - j == at.get(a, -1) - a and j in at for a, b in self.runs for j in range(a, b))


def best_coverage(text: Sequence[int], template: Template) -> tuple[float, int]:
    """The largest part of the template matched near one place of the text, and the first word matched there.

    Each occurrence of the template's word that is rarest in the text fixes a place."""
    wanted = set(template.words)
    counts = Counter(w for w in text if w in wanted)
    runs = {template.words[j] for a, b in template.runs for j in range(a, b)}
    # A word that must match is at the right place for sure.
    least = min((counts[w], template.words.index(w)) for w in runs or counts)[1]
    size = len(template.words)
    slack = size // 2
    best = (0.0, 0)
    for at in (i for i, w in enumerate(text) if w == template.words[least]):
        start = max(0, at - least - slack)
        matched = align(text[start:max(0, at - least + size + slack)], template.words)
        if matched and template.holds(matched):
            span = matched[-1][0] - matched[0][0] + 1
            best = max(best, (len(matched) / max(size, span), -start - matched[0][0]))
    return best[0], -best[1]


def _split(texts: Sequence[str]) -> Words:
    column = pa.array(texts, pa.large_string())
    data, offsets = np.frombuffer(column.buffers()[2], np.uint8), np.frombuffer(column.buffers()[1], np.int64)
    return split_words(LOWER[data], offsets, WORD_CHARS)


def read_templates(templates: Mapping[str, Sequence[str]]) -> list[Template]:
    out = []
    for name, texts in templates.items():
        for text in texts:
            parts = re.split(r"[\[\]]", text)  # every second part was in brackets
            split = _split(parts)
            out.append(Template(name, split.hashes.tolist(), [(int(split.first[k]), int(split.first[k + 1])) for k in range(1, len(parts), 2)]))
    return out


_SPDX = _split(["SPDX-License-Identifier"]).hashes
_SPDX_ID = rb"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX_LINE = re.compile(rb"[: \t]+(" + _SPDX_ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _SPDX_ID + rb")*)")


def spdx_licenses(line: bytes | memoryview) -> list[str]:
    """Licenses named after ``SPDX-License-Identifier``, without their exceptions and without 'only' or 'or later'."""
    found = _SPDX_LINE.match(line)
    names = re.sub(rb"\s+WITH\s+\S+", b"", found[1]).decode() if found else ""
    ids = [re.sub(r"(-only|-or-later|\+)$", "", name.strip("().")) for name in re.split(r"\s+(?:AND|OR)\s+", names)]
    return list(dict.fromkeys(i for i in ids if i))


_FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()), T.StructField("first_word", T.LongType())]))


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]], keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``keep`` columns and ``licenses``: each license with a template covered to at least ``min_coverage`` or an SPDX line, with its best place.

    Null and empty texts have none. A text is only aligned if enough of the template's words occur in it."""
    wanted = read_templates(templates)
    lookup = Lookup.of(np.unique(np.array([w for t in wanted for w in t.words], np.uint64)))
    members = [np.isin(lookup.keys, np.array(t.words, np.uint64)) for t in wanted]

    def find(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words = split_words(LOWER[data], offsets, WORD_CHARS)
        best: list[dict[str, tuple[float, int]]] = [{} for _ in offsets[1:]]

        def add(row: int, name: str, coverage: float, first: int) -> None:
            best[row][name] = max(best[row].get(name, (0.0, 0)), (coverage, -first))

        at, key = lookup.find(words.hashes)
        owner = np.searchsorted(words.first, at, side="right") - 1
        owner, key = np.divmod(np.unique(owner * len(lookup.keys) + key), max(1, len(lookup.keys)))
        for template, member in zip(wanted, members):
            size = len(template.words)
            present = np.bincount(owner[member[key]], minlength=len(best))
            for row in np.flatnonzero(present + size - member.sum() >= max(min_coverage * size, size - member.sum() + 1)).tolist():
                coverage, first = best_coverage(words.hashes[words.first[row]:words.first[row + 1]].tolist(), template)
                if coverage >= min_coverage:
                    add(row, template.license, coverage, first)
        for start in np.flatnonzero(gram_hashes(words.hashes, len(_SPDX)) == gram_hashes(_SPDX, len(_SPDX))).tolist():
            row = int(np.searchsorted(words.first, start, side="right")) - 1
            if start + len(_SPDX) <= words.first[row + 1]:
                end = words.ends[start + len(_SPDX) - 1]
                for name in spdx_licenses(memoryview(data[end:offsets[row + 1]])):
                    add(row, name, 1.0, start - int(words.first[row]))
        found = [[{"license": name, "coverage": coverage, "first_word": -first} for name, (coverage, first) in row.items()] for row in best]
        return [pa.array(found, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64())])))]

    return annotate(docs, text, find, T.StructType([T.StructField("licenses", _FOUND)]), keep)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license texts and notices in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"), TEMPLATES)
