"""Licence statements in texts.

Lines and paragraphs, then stretches inside them, are compared with licence templates by the Dice
coefficient of their word bigrams. Two sets of very different size cannot be alike, so most templates are ruled out by size.
Some licences differ in one word only: the words that set a template apart from others must agree too.
"""

from __future__ import annotations

import bisect
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.batches import map_texts
from tidewater.llm.words import NOT_ALPHANUMERIC, hashed_words, windows

# Licence names (SPDX style) and the wordings that announce or grant them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved."),
]
# The GNU licences say the same under three names; so do the Creative Commons licences with their conditions.
for _name, _title, _versions in (("GPL", "General", "2 3"), ("LGPL", "Lesser General", "2.1 3"), ("AGPL", "Affero General", "3")):
    for _version in _versions.split():
        _spdx = f"{_name}-{_version}" + ("" if "." in _version else ".0")
        TEMPLATES += [(_spdx, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
                      (_spdx, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} "
                              f"Public License as published by the Free Software Foundation, either version {_version} of the License, "
                              "or (at your option) any later version.")]
for _terms in ("", "-NonCommercial", "-ShareAlike", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"):
    _short = "BY" + "".join("-" + "".join(c for c in term if c.isupper()) for term in _terms.split("-")[1:])
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES += [(f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons Attribution{_terms} {_version} {_area} License."),
                      (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}.")]
ALIKE = 0.5  # templates from here on could be taken for one another
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Template:
    """``needed`` words set a licence apart from others with nearly the same wording; so do ``barred`` ones, which only those have."""

    name: str
    bigrams: frozenset[tuple[str, ...]]
    needed: frozenset[str]
    barred: frozenset[str]

    def told_apart(self, words: set[str]) -> bool:
        """Whether a text like this template is this licence. Its numbers must be the template's own."""
        return self.needed <= words and not self.barred & words and not any(w.isdigit() and w not in self.needed for w in words)


def prepared(templates: list[tuple[str, str]]) -> list[Template]:
    words = [frozenset(_WORD.findall(text.lower())) for _, text in templates]
    pairs = [bigrams(text) for _, text in templates]
    found = []
    for k, (name, _) in enumerate(templates):
        near = [words[i] for i, (other, _) in enumerate(templates) if other != name and dice(pairs[k], pairs[i]) >= ALIKE]
        needed = frozenset(w for w in words[k] if w.isdigit()).union(*(words[k] - other for other in near))
        found.append(Template(name, pairs[k], needed, frozenset().union(*(other - words[k] for other in near))))
    return found


def bigrams(text: str) -> frozenset[tuple[str, ...]]:
    """Pairs of neighbouring words of the normalised text: lower case, no punctuation."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words[:-1], words[1:], strict=True))


def dice(a: frozenset, b: frozenset) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def best_template(text: str, templates: list[Template], threshold: float) -> tuple[float, str] | None:
    """The most alike template at or above ``threshold``; the earlier one of equals."""
    own, words, best = bigrams(text), None, None
    for template in templates:
        small, large = sorted((len(own), len(template.bigrams)))
        if not large or 2 * small < threshold * (small + large):
            continue
        score = dice(own, template.bigrams)
        if score >= threshold and (best is None or score > best[0]):
            words = words or set(_WORD.findall(text.lower()))
            if template.told_apart(words):
                best = (score, template.name)
    return best


def paragraphs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the lines of each paragraph. A line that is empty or only white space ends one."""
    lines, start = [], 0
    for line in text.split("\n"):
        if line.strip():
            lines.append((start, start + len(line)))
        elif lines:
            yield lines
            lines = []
        start += len(line) + 1
    if lines:
        yield lines


def is_free(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span meets none of those taken, which are in order and disjoint."""
    after = bisect.bisect_left(taken, (end,))
    return not after or taken[after - 1][1] <= start


def stretches(text: str, templates: list[Template], threshold: float) -> list[tuple[float, str, int, int]]:
    """Stretches of words that are like a template, as (Dice coefficient, licence, start, end), in text
    order; of overlapping ones that with the most bigrams in common.

    The best stretch begins and ends with bigrams of the template, so only those are tried.
    """
    words = list(_WORD.finditer(text))
    lower = [m.group().lower() for m in words]
    pairs = list(zip(lower[:-1], lower[1:], strict=True))
    users, places = defaultdict(list), [[] for _ in templates]
    for k, template in enumerate(templates):
        for pair in template.bigrams:
            users[pair].append(k)
    for i, pair in enumerate(pairs):
        if pair in users:
            for k in users[pair]:
                places[k].append(i)
    found = []
    for k, template in enumerate(templates):
        wanted = template.bigrams
        least, most = threshold * len(wanted) / (2 - threshold), (2 - threshold) * len(wanted) / threshold
        for n, first in enumerate(places[k]):
            stop = bisect.bisect_right(places[k], first + 2 * most)  # repeated bigrams count once
            if stop - n < least:
                continue
            own, common, at, best = set(), 0, first, None
            for last in places[k][n:stop]:
                for pair in pairs[at:last + 1]:
                    if pair not in own:
                        own.add(pair)
                        common += pair in wanted
                at = last + 1
                score = 2 * common / (len(own) + len(wanted))
                if score >= threshold and (best is None or (common, score) > best[:2]):
                    best = (common, score, last)
            if best and template.told_apart(set(lower[first:best[2] + 2])):
                found.append((*best[:2], -k, template.name, words[first].start(), words[best[2] + 1].end()))
    kept, taken = [], []
    for _, score, _, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], -f[2], f[4])):
        if is_free(taken, start, end):
            bisect.insort(taken, (start, end))
            kept.append((score, name, start, end))
    return sorted(kept, key=lambda f: f[2])


def licences(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
             templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(id_col, licences)``: the licence statements of every row's text, in text order.

    Each has the licence, its Dice coefficient, and its offsets in characters (the end is exclusive).
    A paragraph that matches as a whole is reported once, else its matching lines are, and statements inside longer lines or across lines. Null and
    empty texts have none. Other columns are left out.
    """
    known = prepared(templates)

    def rows(_, texts):
        column = pa.array(texts, pa.string())
        sought = np.unique(windows(hashed_words(pa.array([t for _, t in templates]), NOT_ALPHANUMERIC), 2)[0])
        pairs, text = windows(hashed_words(column, NOT_ALPHANUMERIC), 2)
        maybe = np.zeros(1 << 16, bool)
        maybe[(sought >> np.uint64(48)).astype(int)] = True
        near = np.flatnonzero(maybe[(pairs >> np.uint64(48)).astype(np.int64)])
        able = np.unique(text[near][np.isin(pairs[near], sought)])
        found = [[] for _ in texts]
        for i in able.tolist():
            for lines in paragraphs(texts[i]):
                paragraph = (lines[0][0], lines[-1][1])
                for start, end in [paragraph] if best_template(texts[i][slice(*paragraph)], known, threshold) else lines:
                    if best := best_template(texts[i][start:end], known, threshold):
                        found[i].append({"licence": best[1], "dice": best[0], "start": start, "end": end})
            whole = [(f["start"], f["end"]) for f in found[i]]
            found[i] += [{"licence": name, "dice": score, "start": start, "end": end} for score, name, start, end in stretches(texts[i], known, threshold)
                         if is_free(whole, start, end)]
            found[i].sort(key=lambda f: f["start"])
        return [found]

    return map_texts(df, id_col, text_col, "licences array<struct<licence: string, dice: double, start: int, end: int>>", rows)
