"""Packing tokenised documents into training sequences.

Bounded-space online best fit: every task keeps a fixed number of sequences open in a
bitset keyed by free space.  A piece goes where it leaves the least room; if it fits
nowhere, the fullest sequence closes and a new one opens.  What a task has open at its
end is too little to close well, so those pieces are packed once more, together with
those of other tasks.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tidemill.llm.common import stored

_KNOWN_WORDS = 1_000_000  # token ids of words kept in each Python worker
_REPACKED = 50_000  # left-over pieces that a task packs
_GROUP = 500


#: Normalisers and splitter of vocabularies that ignore case and never join words across blanks.
_BY_WORDS = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"])
#: Code points from here on, blanks that are not ASCII and the letter whose lower case depends on its place go to the tokenizer as they are.
_LEFT_TO_TOKENIZER = regex.compile("[^\x21-\x7e\xa1-\xac\xae-\u058f]|Σ")
#: Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: b if b in _PRINTABLE else 256 + sum(c not in _PRINTABLE for c in range(b)) for b in range(256)}


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenised once.

    That needs a vocabulary whose tokens never span blanks and ignore case, which its own
    description tells; with any other one, texts go to the tokenizer whole.  So does a text
    that may hold a special token.
    """

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}
        about = json.loads(self._whole.to_str())
        steps = [(about[k] or {}).get(all_) or [] for k, all_ in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self._by_words = tuple([x["type"] for x in s] for s in steps) == _BY_WORDS and steps[0][1]["pattern"] == {"Regex": r"\s+"} and not steps[1][1]["add_prefix_space"]
        self._split = regex.compile(steps[1][0]["pattern"]["Regex"]).findall if self._by_words else None

    def _part(self, part: str) -> bytes:
        """Ids of a piece that the vocabulary's splitter made."""
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) > _KNOWN_WORDS:
                self._parts.clear()
            characters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = self._parts[part] = array("I", [t.id for t in self._model.tokenize(characters)]).tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters reach the model unchanged
            return array("I", [t.id for t in self._model.tokenize(word.decode())]).tobytes()
        text = word.decode()
        if _LEFT_TO_TOKENIZER.search(text):
            return self._text(text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).lower()
        return b"".join(map(self._part, self._split(text)))

    def _text(self, text: str) -> bytes:
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        raw = text.encode()
        if not self._by_words or b"<|" in raw:
            return self._text(text)
        words = raw.lower().split()
        found = list(map(self._known.get, words))
        if None in found:
            if len(self._known) > _KNOWN_WORDS:
                self._known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self._known.get(words[i])
                    if found[i] is None:
                        found[i] = self._known[words[i]] = self._word(words[i])
        return b"".join(found)


class OpenSequences:
    """At most ``most`` open sequences of ``size`` tokens; tells where a piece goes."""

    def __init__(self, size: int, most: int | None = None):
        self.size, self.most, self.count, self.made = size, most, 0, 0
        self._free = 0  # bit f is set while a sequence with f free tokens is open
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        at = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free &= ~(1 << free)
        self.count -= 1
        return at

    def place(self, length: int) -> tuple[int, int, list[int]]:
        """(sequence, offset in it, sequences that closed) for a piece of ``length`` tokens."""
        closed = []
        if fitting := self._free >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            at = self._take(free)
        else:
            if self.count == self.most:
                closed.append(self._take((self._free & -self._free).bit_length() - 1))
            at, free = self.made, self.size
            self.made += 1
        offset, free = self.size - free, free - length
        if free:
            self._by_free[free].append(at)
            self._free |= 1 << free
            self.count += 1
        else:
            closed.append(at)
        return at, offset, closed


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(batches, tokenizer: str, size: int, end_id: int) -> Iterator[tuple]:
    """(id, piece, start, ids) of every piece, in order."""
    if tokenizer not in _tokenizers:
        _tokenizers[tokenizer] = WordTokenizer(tokenizer)
    end, step = array("I", [end_id]).tobytes(), 4 * size
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            ids = _tokenizers[tokenizer].ids(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(ids), step)):
                yield key, piece, at // 4, ids[at : at + step]


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", size: int = 2048, end_id: int = 0, open_sequences: int = 64) -> DataFrame:
    """Tokenise and pack all texts into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a vocabulary that every executor can read.  A document
    is its ids followed by ``end_id``; a null or empty text is ``end_id`` alone.  Only
    documents longer than ``size`` are cut, into pieces of ``size`` tokens and a rest.

    One row for each piece: ``id_column``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0).  Repeated rows
    are packed as often as they come.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids", "slot", "sequence_id", "offset"]
    types = [to_arrow_type(docs.schema[id_column].dataType), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def packed(batches):
        first = TaskContext.get().partitionId() << 36
        space, waiting, rows, slot = OpenSequences(size, open_sequences), defaultdict(list), [], first

        def batch():
            return pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=names)

        gc.disable()  # nothing here refers in circles, and the known words are many objects to visit
        try:
            for key, piece, start, ids in _pieces(batches, tokenizer, size, end_id):
                length = len(ids) // 4
                at, offset, closed = space.place(length)
                waiting[at].append((key.as_py(), piece, start, length, ids, slot, first + at, offset))
                slot += 1
                for c in closed:
                    rows += waiting.pop(c)
                if len(rows) > _GROUP:
                    yield batch()
                    rows = []
            rows += [(*row[:6], None, None) for left in waiting.values() for row in left]
            if rows:
                yield batch()
        finally:
            gc.enable()

    def repacked(batches):
        first = (1 << 62) + (TaskContext.get().partitionId() << 36)
        space = OpenSequences(size)
        pieces = sorted((-n, slot) for b in batches for slot, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        places = [(slot, first + at, offset) for n, slot in pieces for at, offset, _ in [space.place(-n)]]
        yield pa.record_batch([pa.array(list(c), pa.int64()) for c in (zip(*places) if places else ((), (), ()))], names=["slot", "sequence_id", "offset"])

    columns = f"id {kind}, piece int, start long, length long, ids binary, slot long, sequence_id long, offset long"
    pieces = stored(docs.select(id_column, "text").mapInArrow(packed, columns), "pieces")
    left = pieces.filter("sequence_id is null")
    tasks = 1 + left.count() // _REPACKED
    places = stored(left.select("slot", "length").repartition(tasks).mapInArrow(repacked, "slot long, sequence_id long, offset long"), "places")
    whole = pieces.filter("sequence_id is not null").unionByName(left.drop("sequence_id", "offset").join(places, "slot"))
    return whole.select(F.col("id").alias(id_column), *[c for c in names[1:] if c != "slot"])
