"""Near-duplicate documents by SimHash and deletion variants.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of one of their 32-bit halves.  Each half is therefore indexed under its 32
variants with one bit deleted, equal variants meet in a sort, and the whole
fingerprints are compared there.  Work is done on distinct fingerprints, so exact
copies cost one row, and a variant's group yields links that keep it connected
instead of all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import join_frequent, stored
from tidemill.llm.components import components

_SEED = 42
_HALF = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of ``text``: a bit is 1 if more than half the shingles' XXH64 have it set.

    Words are split at ASCII white space, A-Z lower-cased; fewer words than
    ``shingle`` form one shingle, no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = np.r_[0, ends[: n - 1]].tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts[i : i + 65536], stops[i : i + 65536])), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``id`` and ``print`` (the 64 bits as a long) of every row."""

    def stream(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(stream, f"id {kind}, print long")


def _group_links(prints: np.ndarray, most: int) -> tuple[list, list]:
    """Links that connect a group as all its pairs within ``most`` bits would.

    Searches outwards from one fingerprint at a time among those not reached yet,
    so a dense group costs about one pass.
    """
    a, b, left = [], [], prints
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= most
            if near.any():
                reached = left[near]
                a.append(np.full(len(reached), at))
                b.append(reached)
                front.extend(reached)
                left = left[~near]
    return a, b


def _variant_links(most: int, small: int = 8):
    """Streams fingerprints sorted by variant; yields verified links within each variant."""

    def stream(batches):
        rest_keys, rest = np.array([], np.int64), np.array([], np.uint64)

        def links(keys, prints):
            a, b = [], []
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], np.int64)
            sizes = np.diff(np.r_[starts, len(keys)])
            in_small = np.repeat(sizes <= small, sizes)
            k, p = keys[in_small], prints[in_small]
            for lag in range(1, small):
                near = (k[lag:] == k[:-lag]) & (np.bitwise_count(p[lag:] ^ p[:-lag]) <= most)
                if not len(near):
                    break
                a.append(p[lag:][near])
                b.append(p[:-lag][near])
            for s, n in zip(starts[sizes > small], sizes[sizes > small]):
                more = _group_links(prints[s : s + n], most)
                a += more[0]
                b += more[1]
            if a:
                pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]).view(np.int64), axis=1)
                yield pa.record_batch([pa.array(pairs[0].copy()), pa.array(pairs[1].copy())], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([rest_keys, np.asarray(batch.column(0))])
            prints = np.concatenate([rest, np.asarray(batch.column(1)).view(np.uint64)])
            if not len(keys):
                continue
            cut = np.searchsorted(keys, keys[-1])  # the last group may go on in the next batch
            yield from links(keys[:cut], prints[:cut])
            rest_keys, rest = keys[cut:], prints[cut:]
        yield from links(rest_keys, rest)

    return stream


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at ``most_bits`` differing bits or fewer.

    Returns ``id_column``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest identifier reachable over links.  One row for each input row; null and
    blank texts have fingerprint 0 and are linked like any other.  ``most_bits`` may
    be 0 to 3: beyond that, both halves can differ in two bits.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must be 0 to 3")
    prints = stored(fingerprints(docs, id_column, shingle), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("rows")), "distinct")
    variants = distinct.select("print", F.explode(F.sequence(F.lit(0), F.lit(2 * _HALF - 1))).alias("v")).selectExpr(
        f"((case when v < {_HALF} then print & {2**_HALF - 1} else shiftrightunsigned(print, {_HALF}) end) & ~shiftleft(1L, v % {_HALF})) << 6 | v as variant", "print"
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_variants = variants.repartition(parts, "variant").sortWithinPartitions("variant")
    links = sorted_variants.mapInArrow(_variant_links(most_bits), "a long, b long").distinct()
    roots = components(links)
    grouped = stored(roots.join(distinct, roots.node == distinct["print"]).select("root", "print", "least"), "linked")
    least = stored(grouped.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("prints")), "components")
    linked = join_frequent(grouped, least, "root", "prints", grouped.count()).select("print", "component_id")
    known = stored(distinct.join(linked, "print", "left").select("print", "rows", F.coalesce("component_id", "least").alias("component_id")), "groups")
    return join_frequent(prints, known, "print", "rows", prints.count()).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
