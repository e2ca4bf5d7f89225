"""Finding license notices by patience alignment.

A notice in a text is seldom word for word the standard one.  Text and template are
anchored on the words that both have exactly once; the longest run of anchors in the
same order is kept, and the gaps between them are aligned the same way.  The share of
the template's words that find their place is its coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software"
)
_GRANT_TO_OTHERS = ", and to permit persons to whom the Software is furnished to do so"
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice {shall be included} in all copies or substantial "
    "portions of the Software."
)
_MIT_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in {binary form} must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_ADVERTISING = (
    "3. All {advertising materials} mentioning features or use of this software must display the following acknowledgement: This product includes "
    "software developed by the organization. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products derived from this "
    "software without specific prior written permission. "
)
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu(name: str, title: str, version: str):
    """Statements and file headers of a GNU license, for one version and for later ones too."""
    title = f"{{GNU {title} Public License}}"
    start = f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, "
    end = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
        f"or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details. You should have received a copy of the {title} along with this program."
    )
    opening = "This work is licensed" if name.startswith("GPL") else "Licensed"
    yield name, f"{opening} under the {title}, {{version {version}}}"
    for later in ("or later", "or any later version", "or (at your option) any later version"):
        yield f"{name}-or-later", f"{opening} under the {title}, {{version {version} {later}}}"
    for rest in ("", end):
        yield name, f"{start}{{version {version}}} of the License.{rest}"
        yield f"{name}-or-later", f"{start}either {{version {version}}} of the License, or (at your option) {{any later version}}.{rest}"


def _creative_commons(kind: str, title: str, version: str):
    name = f"CC-{kind}-{version}"
    area = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    yield name, f"Licensed under {{CC {kind} {version}}}"
    yield name, f"This work is licensed under a {{Creative Commons {title} {version}}} {area} License"


#: Notices by SPDX identifier: statements, headers and whole texts.  Words in braces tell
#: a license from its relatives and must stand in the text as they are; those after a
#: minus sign must not follow.
NOTICES = (
    ("Apache-2.0", "Licensed under the {Apache} License, {Version 2.0}"),
    (
        "Apache-2.0",
        "Licensed under the {Apache} License, {Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    *(
        (name, f"{opening} under the {{{title}}} License")
        for name, title in (("MIT", "MIT"), ("MIT-0", "MIT-0"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-4-Clause", "BSD 4-Clause"))
        for opening in ("Released", "Licensed")
    ),
    ("MIT", _GRANT),
    ("MIT", _GRANT + _GRANT_TO_OTHERS + _MIT_CONDITION + _MIT_WARRANTY),
    ("MIT-0", _GRANT + _GRANT_TO_OTHERS + "." + _MIT_WARRANTY + "{-shall be included}"),
    *(
        (name, conditions + warranty)
        for warranty in ("", _BSD_WARRANTY)
        for name, conditions in (
            ("BSD-2-Clause", _BSD_CONDITIONS + "{-neither}{-endorse}{-advertising}"),
            ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + "{-advertising}"),
            ("BSD-4-Clause", _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES),
        )
    ),
    *(
        notice
        for name, title, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.0", "Library General", "2"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
        for notice in _gnu(name, title, version)
    ),
    *((f"MPL-{n}", f"This Source Code Form is subject to the terms of the {{Mozilla Public License}}, {{v. {n}}}") for n in ("1.1", "2.0")),
    *(
        notice
        for kind, title in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for notice in _creative_commons(kind, title, version)
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)

_WORD = re.compile(r"[^\W_]+")
_BRACES = re.compile(r"\{(-?)([^}]*)\}")
_COMMON = frozenset(
    "a an and any are as at be by charge conditions copies copy either file files following for form forms free general hereby in is it later limitation "
    "may met modify not of on or option person program provided public published rights sell source subject terms that the this to under use v version "
    "with without work you your http www org 0 2 3 4".split()
)


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Places in ``text`` and ``template`` that hold the same word, in order."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = [(at[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in at]
        # longest increasing run of text places, by the piles of patience sorting
        tops: list[int] = []
        last: list[int] = []
        before: list[int] = []
        for k, (i, _) in enumerate(anchors):
            pile = bisect_left(tops, i)
            tops[pile:] = [i] if pile == len(tops) else [i, *tops[pile + 1 :]]
            before.append(last[pile - 1] if pile else -1)
            last[pile : pile + 1] = [k]
        k, kept = (last[-1] if last else -1), []
        while k >= 0:
            kept.append(anchors[k])
            k = before[k]
        kept.reverse()
        if kept:
            matched += kept
            edges = [(a - 1, c - 1), *kept, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


class Notice(NamedTuple):
    """``license`` found in the words from ``first`` to ``last``, ``matched`` of them the template's."""

    license: str
    coverage: float
    matched: int
    first: int
    last: int


def find_notices(text: str | None, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.85) -> list[Notice]:
    """Notices that cover at least ``least`` of a template and hold its words in braces; of those that overlap, the longest."""
    text = (text or "").lower()
    words = _WORD.findall(text)
    templates = _templates(notices, least)
    telling = templates[0]
    if telling.isdisjoint(words):
        return []
    places: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        if w in telling:
            places.setdefault(w, []).append(i)
    found, spans = [], []
    for name, template, marks, support, held, barred in templates[1]:
        slack = 2 + len(template) // 5
        begins = _begins(places, marks, support, slack)
        if not begins or not all(p.search(text) for p in held):
            continue
        for begin in begins:
            start = max(0, begin - slack)
            pairs = align(words[start : begin + len(template) + slack], template)
            for run in (_dense(pairs), pairs):
                if len(run) < least * len(template):
                    continue
                spans = spans or [m.span() for m in _WORD.finditer(text)]
                first, last = start + run[0][0], start + run[-1][0]
                begun, ended, after = spans[first][0], spans[last][1], spans[min(last + slack, len(spans) - 1)][1]
                if all(_occurs(p, text, begun, ended) for p in held) and not any(_occurs(p, text, begun, after) for p in barred):
                    found.append(Notice(name, len(run) / len(template), len(run), first, last))
                    break
    chosen: list[Notice] = []
    for n in sorted(set(found), key=lambda n: (-n.matched, n.last - n.first, n)):
        # a notice that lacks its last words may end with the same words of the next one
        if all(min(n.last, c.last) - max(n.first, c.first) + 1 <= (1 - least) * (min(n.last - n.first, c.last - c.first) + 1) for c in chosen):
            chosen.append(n)
    return sorted(chosen, key=lambda n: n.first)


def _dense(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The run of pairs with the most words beyond those between them, without stray words of the next notice."""
    best, score, start, kept = 0, 0, 0, (0, 0)
    for k, (i, _) in enumerate(pairs):
        score -= i - pairs[k - 1][0] - 1 if k else 0
        if score <= 0:
            score, start = 0, k
        score += 1
        if score > best:
            best, kept = score, (start, k + 1)
    return pairs[slice(*kept)]


def _begins(places: dict[str, list[int]], marks: dict[str, int], support: int, slack: int) -> list[int]:
    """Where a template may begin in the text: ``support`` of its telling words agree on it up to ``slack``."""
    present = [w for w in marks if w in places]
    if len(present) < support:
        return []
    votes = sorted((i - marks[w], w) for w in present for i in places[w])
    begins, near, low, high = [], Counter(), 0, 0
    for begin in sorted({b for b, _ in votes}):
        while high < len(votes) and votes[high][0] <= begin + slack:
            near[votes[high][1]] += 1
            high += 1
        while votes[low][0] < begin - slack:
            near[votes[low][1]] -= 1
            if not near[votes[low][1]]:
                del near[votes[low][1]]
            low += 1
        if len(near) >= support:
            begins.append(begin)
    return begins


def _occurs(phrase: re.Pattern, text: str, start: int, stop: int) -> bool:
    at = phrase.search(text, start)
    return at is not None and at.start() < stop


def _phrase(words: str) -> re.Pattern:
    """Finds ``words`` side by side; 2 is also found as 2.0 but not in 2.1, and a version may follow its license without the word."""
    parts = []
    for w in re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", words.lower()):
        if w[0].isdigit():
            parts.append(rf"(?<!\d\.){re.escape(w.removesuffix('.0'))}(?:\.0)*(?!\.?\d)")
        else:
            parts.append("(?:version|v|license)" if w in ("version", "v") else w)
    return re.compile(rf"(?<![^\W_]){r'[\W_]+'.join(parts)}(?![^\W_])")


_split: dict = {}


def _templates(notices, least):
    """The telling words of all templates, and per template what to look for.

    That is its name, its words, the first places of its telling words, how many of these a
    notice has at least, and the phrases it must and must not hold.  A notice may lack some
    words, all of them telling ones, so long templates take long common words as well.
    """
    if (notices, least) not in _split:
        rows = []
        for name, text in notices:
            words = _WORD.findall(_BRACES.sub(lambda m: "" if m[1] else m[2], text).lower())
            held, barred = ([_phrase(m[2]) for m in _BRACES.finditer(text) if m[1] == sign] for sign in ("", "-"))
            lacking = len(words) - math.ceil(least * len(words) - 1e-9)
            order = sorted(set(words), key=lambda w: (w in _COMMON, -len(w), w))
            marks = order[: max(len(set(words) - _COMMON), lacking + 3)]
            rows.append((name, words, {w: words.index(w) for w in marks}, max(1, len(marks) - lacking), held, barred))
        _split[notices, least] = frozenset(w for row in rows for w in row[2]), rows
    return _split[notices, least]


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.85) -> DataFrame:
    """License notices in every text.

    One row for each input row: ``id_column``, ``license`` (the one with the greatest
    coverage, the first of equals; null if there is none), ``coverage`` (0 to 1) and
    ``notices``, all of them with the places of their first and last word.  Null and
    empty texts have none.
    """

    def stream(batches):
        for batch in batches:
            found = [find_notices(t.as_py(), notices, least) for t in batch.column(1)]
            best = [max(f, key=lambda n: n.coverage, default=None) for f in found]
            kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("matched", pa.int32()), ("first", pa.int32()), ("last", pa.int32())]))
            yield pa.record_batch(
                [batch.column(0), pa.array([b and b.license for b in best], pa.string()), pa.array([b.coverage if b else 0.0 for b in best]), pa.array([[n._asdict() for n in f] for f in found], kind)],
                names=[id_column, "license", "coverage", "notices"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(
        stream, f"`{id_column}` {kind}, license string, coverage double, notices array<struct<license:string,coverage:double,matched:int,first:int,last:int>>"
    )
