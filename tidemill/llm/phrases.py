"""Phrases whose words occur together more often than by chance.

Frequent phrases are found by partitioning.  A phrase that occurs ``least`` times in the
corpus occurs at least ``least / shards`` times in one of its shards, so every shard is
mined completely at that lower support, on hashes.  The union of what the shards find
becomes a bit filter, and a second pass counts exactly the phrases that pass it.  A false
hit of the filter costs a count and changes no result.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.llm.common import join_frequent, stored

_BREAK = b"\xff"  # stands between pieces of text; no byte of UTF-8
_PIECES = bytes(255 if c in b".,;:!?\n\v\f\r" else c + 32 if chr(c) in string.ascii_uppercase else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number without pattern
_CHUNK = 1 << 20  # bytes of text looked at together
_GROUP = 1 << 21  # hashes sorted together
_ROW = 1024  # hashes in a row
_BLOCK = 16 << 20  # bytes of text whose hashes meet in one block of a shard
_COUNTED = 400_000  # different phrases that a task counts before it hands them on


def split_words(text: bytes) -> list[bytes]:
    """Words of ``text``, A-Z in lower case, with a break between its pieces."""
    return text.translate(_PIECES).replace(_BREAK, b" \xff ").split()


def phrase_hashes(words: list[bytes], language: str, longest: int) -> list[np.ndarray]:
    """For each length from 1 to ``longest`` a hash of the phrase at every word; 0 where a break cuts it."""
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    whole = single != crc32(_BREAK)
    h, out = (single + np.uint64(crc32(language.encode()) << 32)) * _MIX, []
    for n in range(longest):
        if n:
            h = (h[:-1] ^ (h[:-1] >> np.uint64(29))) * _MIX + single[n:]
            whole = whole[:-1] & (single[n:] != crc32(_BREAK))
        out.append(np.where(whole, ((h ^ (h >> np.uint64(32))) * _MIX) | np.uint64(1), np.uint64(0)))
    return out


def _chunks(batches) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts of one language at a time; ``batches`` have language and text."""
    waiting, size = defaultdict(list), Counter()
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting[language].append(text.as_py() or b"")
            size[language] += len(waiting[language][-1])
            if size[language] >= _CHUNK:
                yield language, split_words(b"\n".join(waiting.pop(language)))
                size[language] = 0
    for language, texts in waiting.items():
        yield language, split_words(b"\n".join(texts))


def _local_filter(texts: DataFrame, longest: int, least: int, shards: int, bits: int) -> np.ndarray:
    """One bit for each range of hashes: set if some shard has a phrase there at its share of ``least``."""
    local = -(-least // shards)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bits = min(bits - 3, max(total // (shards * _BLOCK), 4 * parts).bit_length())
    shift, per_block = np.uint64(64 - block_bits), 1 << (bits - block_bits)

    def hashed(batches):
        """Sorted hashes of this task's phrases, none more often than the local support asks for."""
        shard = TaskContext.get().partitionId() % shards

        def rows(found):
            h = np.sort(np.concatenate(found))
            h = h[np.searchsorted(h, 1) :]  # without those that a break cuts
            h = h[np.r_[np.ones(min(local, len(h)), bool), h[local:] != h[:-local]]]
            block = (h >> shift).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1])]) if len(h) else np.array([], np.int64)
            cuts = [at for s, e in zip(starts, np.r_[starts[1:], len(h)]) for at in range(s, e, _ROW)]
            ends = np.minimum(np.array([*cuts[1:], len(h)]), np.array(cuts) + _ROW) if cuts else []
            return pa.record_batch(
                [pa.array(np.full(len(cuts), shard, np.int32)), pa.array(block[cuts] if cuts else np.array([], np.int64)), pa.array([h[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
                names=["shard", "block", "hashes"],
            )

        found, size = [], 0
        for language, words in _chunks(batches):
            found += phrase_hashes(words, language, longest)
            size += longest * len(words)
            if size >= _GROUP:
                yield rows(found)
                found, size = [], 0
        if found:
            yield rows(found)

    def mined(batches):
        """The filter's bytes for every block."""
        at, held = None, []

        def frequent():
            h = np.sort(np.concatenate(held))
            h = h[: len(h) - local + 1][h[local - 1 :] == h[: len(h) - local + 1]]
            return ((h >> np.uint64(64 - bits)) % np.uint64(per_block)).astype(np.int64)

        def block_row(block, seen):
            return pa.record_batch([pa.array([block]), pa.array([np.packbits(seen, bitorder="little").tobytes()], pa.binary())], names=["block", "bits"])

        seen = None
        for batch in batches:
            for shard, block, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if at != (block, shard):
                    if held:
                        seen[frequent()] = True
                    if at is None or at[0] != block:
                        if at is not None:
                            yield block_row(at[0], seen)
                        seen = np.zeros(per_block, bool)
                    at, held = (block, shard), []
                held.append(np.frombuffer(hashes.as_py(), np.uint64))
        if held:
            seen[frequent()] = True
            yield block_row(at[0], seen)

    spread = texts.mapInArrow(hashed, "shard int, block long, hashes binary").repartition(parts, "block").sortWithinPartitions("block", "shard")
    found = np.zeros(1 << bits >> 3, np.uint8)
    for r in spread.mapInArrow(mined, "block long, bits binary").toLocalIterator():  # in all as many bits as the filter has
        found[r.block * per_block // 8 : (r.block + 1) * per_block // 8] = np.frombuffer(r.bits, np.uint8)
    return found


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, language_column: str = "lang", shards: int = 4, filter_bits: int = 27) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in texts of one language.

    Texts are split at ``.,;:!?`` and line breaks, and the pieces at blanks and tabs; A-Z
    count as lower case.  Returns ``lang`` (``und`` if null), ``phrase`` (joined by a
    blank), ``words`` (its length) and ``n``, the exact number of its occurrences, those
    that overlap included.  Each language with a word also has a row of 0 words, whose
    ``n`` counts all its words.  Repeated rows count as often as they come; null texts
    have no words.

    The filter takes ``2 ** filter_bits`` bits whatever the corpus has.  Larger corpora
    need more of them to spare as many counts.
    """
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    likely = _local_filter(texts, longest, least, shards, filter_bits)

    def counted(batches):
        counts = defaultdict(Counter)

        def rows():
            flat = [(language, phrase, phrase.count(b" ") + 1 if phrase else 0, n) for language, own in counts.items() for phrase, n in own.items()]
            kinds = [pa.string(), pa.binary(), pa.int32(), pa.int64()]
            for i in range(0, len(flat), 50_000):
                yield pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*flat[i : i + 50_000]), kinds)], names=["lang", "phrase", "words", "n"])

        for language, words in _chunks(batches):
            own = counts[language]
            for n, hashes in enumerate(phrase_hashes(words, language, longest), 1):
                if n == 1:
                    own[b""] += int(np.count_nonzero(hashes))
                place = hashes >> np.uint64(64 - filter_bits)
                hits = np.flatnonzero((likely[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) & (hashes != 0))
                own.update([words[i] for i in hits.tolist()] if n == 1 else [b" ".join(words[i : i + n]) for i in hits.tolist()])
            if sum(map(len, counts.values())) > _COUNTED:
                yield from rows()
                counts.clear()
        yield from rows()

    parts = texts.mapInArrow(counted, "lang string, phrase binary, words int, n long")
    sums = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    return sums.filter((F.col("n") >= least) & (F.col("words") > 0) | (F.col("words") == 0) & (F.col("n") > 0))


def top_rows(rows: DataFrame, group: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of every group by ``order``, with their ``rank``.

    Groups are thinned out in random parts first, so the rows of a large one never meet in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    while parts > 1:
        thinned = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
        rows = thinned.withColumn("rank", place).filter(F.col("rank") <= most).drop("_part", "rank")
        parts //= 16
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, covered: int = 50, **mining) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in every language.

    A phrase with ``a`` occurrences is cut in two where ``a * a / (l * r)`` is smallest,
    ``l`` and ``r`` being the occurrences of its parts; a million times that, rounded down,
    is its ``score``.  Phrases within a longer one that has ``covered`` per cent of their
    occurrences or more are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``, ordered by score, then ``a``,
    then the phrase's bytes.  For the texts and ``mining`` see :func:`frequent_phrases`.
    """
    counts = stored(frequent_phrases(docs, longest, least, **mining), "phrases")
    known = counts.filter("words > 0").select(F.struct("lang", "phrase").alias("at"), "n")
    phrases = counts.filter("words > 1").withColumn("list", F.split("phrase", " "))
    span = lambda start, length: F.array_join(F.slice("list", start, length), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(span(F.lit(1), k).alias("first"), span(k + 1, F.col("words") - k).alias("rest")))
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), cuts.alias("cuts"))
    parts = cut.select("lang", "phrase", F.explode(F.array_distinct(F.flatten(F.transform("cuts", lambda c: F.array(c["first"], c["rest"]))))).alias("part"))
    parts = parts.select("lang", "phrase", F.struct("lang", F.col("part").alias("phrase")).alias("at"))
    uses = parts.groupBy("at").agg(F.count("*").alias("uses")).join(known, "at")
    sizes = join_frequent(parts, uses, "at", "uses", parts.count()).groupBy("lang", "phrase").agg(F.map_from_entries(F.collect_list(F.struct("at.phrase", "n"))).alias("sizes"))
    exact = lambda c: c.cast("decimal(15,0)")

    def rated(cut, k):
        l, r = F.col("sizes")[cut["first"]], F.col("sizes")[cut["rest"]]
        score = F.call_function("div", exact(F.col("a")) * exact(F.col("a")) * F.lit(1_000_000).cast("decimal(7,0)"), exact(l) * exact(r))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    longer = phrases.filter("words > 2").select(
        "lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: span(i, m))))).alias("phrase")
    )
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = cut.join(sizes, ["lang", "phrase"]).join(around, ["lang", "phrase"], "left").filter(f"around is null or 100 * around < {covered} * a")
    rows = kept.select("lang", "phrase", "a", F.array_min(F.transform("cuts", rated)).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    top = top_rows(rows, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
