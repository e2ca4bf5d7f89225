"""Telling a text's language by cross-parsing entropy.

For every language, labelled text is indexed in a suffix automaton.  A new text is
cut greedily into the longest phrases that occur in that labelled text; the better
the languages match, the fewer phrases.  ``phrases * log2(labelled symbols) /
symbols`` estimates the cross entropy, and the language with the lowest one wins.

Many stretches of text are parsed side by side with numpy, one symbol of each at a
time, so a symbol costs nanoseconds and no text is shortened.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRETCH = 256  # symbols parsed one after another; a longer text is several stretches
_GROUP = 1 << 21  # characters parsed together
_BLANK, _OTHER = 0, 1  # symbols for anything but letters, and for letters no labelled text has
_ALPHABET = 80  # letters with a symbol of their own; each rarer one is written with three symbols
_DIGIT = 32  # symbols of either kind that write rarer letters: one kind begins, the other goes on


class Sample(NamedTuple):
    """Labelled text of one language."""

    language: str
    text: str


def draw_samples(labelled: DataFrame, excerpts: int = 160, length: int = 240) -> list[Sample]:
    """Labelled text to learn from: per language at most ``excerpts`` pieces of ``length`` characters.

    ``labelled`` has ``text`` and ``lang``.  Rows without either take no part.  The
    pieces are drawn by hash, each from a place in the text that the hash names, so
    reruns agree and what reaches the driver is bounded for each language.
    """
    h = F.xxhash64("text")
    place = F.pmod(F.shiftright(h, 20), F.greatest(F.length("text") - length, F.lit(1))) + 1
    rows = labelled.filter("text is not null and lang is not null").select(
        "lang", F.pmod(h, F.lit(excerpts)).alias("slot"), h.alias("h"), F.col("text").substr(place.cast("int"), F.lit(length)).alias("piece")
    )
    drawn = rows.groupBy("lang", "slot").agg(F.min(F.struct("h", "piece")).alias("least")).select("lang", "slot", "least.piece").collect()
    texts: dict[str, list] = {}
    for row in sorted(drawn):
        texts.setdefault(row.lang, []).append(row.piece)
    return [Sample(language, "\n".join(pieces)) for language, pieces in sorted(texts.items())]


def _links(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``symbols``; state 0 is the empty match."""
    step, length, suffix, last = [{}], [0], [-1], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        suffix.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = suffix[at]
        if at >= 0:
            to = step[at][symbol]
            if length[to] == length[at] + 1:
                suffix[new] = to
            else:
                twin = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                suffix.append(suffix[to])
                suffix[to] = suffix[new] = twin
                while at >= 0 and step[at].get(symbol) == to:
                    step[at][symbol] = twin
                    at = suffix[at]
        last = new
    return step


class _Model(NamedTuple):
    symbol_of: np.ndarray  # by code point
    width: int
    tables: list[np.ndarray]  # by language: the next state by state and symbol, states as offsets of their rows
    breaks: list[int]  # by language: states from here on begin a phrase
    bits: np.ndarray  # by language: what a phrase costs


@lru_cache(maxsize=2)
def _model(samples: tuple[Sample, ...]) -> _Model:
    """Automata as dense tables; built once in each Python worker."""
    counts = Counter(c for s in samples for c in s.text.lower() if c.isalpha())
    letters = sorted(counts, key=lambda c: (-counts[c], c))
    symbol_of = np.zeros(0x110000, np.min_scalar_type(len(letters) + 2))  # the smaller, the faster to look up
    symbol_of[[i for i in range(0x110000) if chr(i).isalpha()]] = _OTHER
    for i, c in enumerate(letters):
        symbol_of[ord(c)] = i + 2
    end = min(len(letters), _ALPHABET) + 2 + (2 * _DIGIT if len(letters) > _ALPHABET else 0)  # fills stretches up
    width = end + 1
    tables, breaks, bits = [], [], []
    for s in samples:
        symbols = _symbols(s.text.lower(), symbol_of)[0]
        step = _links(symbols.tolist())
        n = len(step)
        # a symbol that ends a phrase leads to a copy of the state that it alone leads to
        table = np.tile(n + np.arange(width), (n + width, 1))
        table[:, [c for c in range(width) if c not in step[0]]] = n + end
        for at, to in enumerate(step):
            table[at, list(to)] = list(to.values())
        for c, to in step[0].items():
            table[n + c] = table[to]
        table[:, end] = n + end  # where a stretch starts, and what follows a symbol that the language lacks
        tables.append((table * width).astype(np.int32).ravel())
        breaks.append(n * width)
        bits.append(np.log2(max(len(symbols), 2)))
    return _Model(symbol_of, width, tables, breaks, np.array(bits))


def _symbols(text: str, symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of ``text``, a single blank for each run of other characters, and which characters they are."""
    found = symbol_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = np.flatnonzero((found != _BLANK) | np.r_[False, found[:-1] != _BLANK]) if len(found) else np.array([], np.int64)
    found, first = found[kept], _ALPHABET + 2
    rare = found >= first
    if rare.any():
        sizes = np.where(rare, 3, 1)
        found, kept = np.repeat(found, sizes), np.repeat(kept, sizes)
        at = (np.cumsum(sizes) - sizes)[rare]
        number = found[at].astype(np.int64) - first
        found[at], found[at + 1], found[at + 2] = first + number // _DIGIT**2, first + _DIGIT + number // _DIGIT % _DIGIT, first + _DIGIT + number % _DIGIT
    return found.astype(np.uint8, copy=False), kept


def _parse(texts: list[str], model: _Model) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its letters, and the phrases each language needs."""
    lowered = [t.lower() for t in texts]
    symbols, kept = _symbols(" ".join(lowered), model.symbol_of)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    borders = np.r_[0, np.searchsorted(kept, ends)]
    letters = np.diff(np.r_[0, np.cumsum(symbols != _BLANK)][borders])
    stretches = -(-np.diff(borders) // _STRETCH)
    owner = np.repeat(np.arange(len(texts)), stretches)
    starts = borders[owner] + _STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    stops = np.minimum(starts + _STRETCH, borders[owner + 1])
    padded = np.r_[symbols, np.zeros(_STRETCH, np.uint8)]
    phrases = np.zeros((len(model.tables), len(owner)), np.int32)
    states = np.repeat(np.array([b + (model.width - 1) * model.width for b in model.breaks], np.int32)[:, None], len(owner), axis=1)
    for i in range(_STRETCH if len(owner) else 0):
        symbol = np.where(starts + i < stops, padded[starts + i], model.width - 1).astype(np.int64)
        for k, table in enumerate(model.tables):
            states[k] = table[symbol + states[k]]
            phrases[k] += states[k] >= model.breaks[k]
    filled_up = np.bincount(owner, _STRETCH - (stops - starts), len(texts))  # each such symbol was counted as a phrase
    return letters, np.stack([np.bincount(owner, p, len(texts)) for p in phrases], axis=1) - filled_up[:, None]


def identify(docs: DataFrame, samples: list[Sample], id_column: str = "doc_id", unknown: str = "und") -> DataFrame:
    """The language of every text: ``id_column``, ``lang_pred``, ``score`` and ``bits_per_symbol``.

    ``score`` (0 to 1) is the winner's share when every language is weighed by
    2 to the power of minus the bits it needs.  Texts that are null or have no letter
    get ``unknown``, score 0 and no bits, as does every text if ``samples`` is empty.
    Ties go to the language that comes first by code point; repeated rows are judged alike.
    """
    samples = tuple(sorted(samples))
    names = [s.language for s in samples]

    def judged(texts: list[str]):
        model = _model(samples)
        letters, phrases = _parse(texts, model)
        bits = phrases * model.bits
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        for i, known in enumerate(letters > 0):
            yield (names[best[i]], float(share[i]), float(least[i] / letters[i])) if known else (unknown, 0.0, None)

    def stream(batches):
        for batch in batches:
            found, group, size = [], [], 0
            for text in batch.column(1):
                group.append(text.as_py() or "")
                size += len(group[-1])
                if size >= _GROUP:
                    found += judged(group) if names else [(unknown, 0.0, None)] * len(group)
                    group, size = [], 0
            found += judged(group) if names and group else [(unknown, 0.0, None)] * len(group)
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64())],
                names=[id_column, "lang_pred", "score", "bits_per_symbol"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(stream, f"`{id_column}` {kind}, lang_pred string, score double, bits_per_symbol double")
