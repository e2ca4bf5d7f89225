"""Drawing documents that resemble a target text distribution.

Words and word pairs fall into a fixed number of buckets.  An array holds for every
bucket how much more frequent it is in the target than in the documents; a document's
weight is the mean over its features.  Seeded Gumbel noise turns weights into draws
without replacement.  The lowest score drawn is found by narrowing a range down with
exact counts, so nothing is sorted but the rows drawn.
"""

from __future__ import annotations

import math
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.llm.common import stored

#: Bytes of lower-cased words; all other ASCII bytes separate them.
_WORD_BYTES = (string.digits + string.ascii_lowercase).encode()
_TO_WORDS = bytes(c if c >= 128 or c in _WORD_BYTES else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_CUTS = 15  # thresholds that one job counts at


def feature_buckets(text: bytes | None, buckets: int) -> np.ndarray:
    """The bucket of every word, then of every pair of neighbours, repeats included."""
    words = (text or b"").translate(_TO_WORDS).split()
    single = list(map(zlib.crc32, words))
    second = list(map(b" %b".__mod__, words[1:]))
    hashes = np.fromiter(single + list(map(zlib.crc32, second, single)), np.uint32, len(words) + len(second))
    return (hashes % buckets).astype(np.uint32 if buckets > 65536 else np.uint16)


def _features(docs: DataFrame, id_column: str, buckets: int) -> DataFrame:
    """``id``, ``n_words`` and ``features``, the packed buckets of every text."""

    def stream(batches):
        for batch in batches:
            found = [feature_buckets(t.as_py(), buckets) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array([(len(f) + 1) // 2 for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
                names=["id", "n_words", "features"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text")).mapInArrow(stream, f"id {kind}, n_words long, features binary")


def _unpacked(column, buckets: int):
    kind = np.uint32 if buckets > 65536 else np.uint16
    return (np.frombuffer(f.as_py(), kind) for f in column)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket: one row a bucket reaches the driver."""

    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for f in _unpacked(batch.column(0), buckets):
                total += np.bincount(f, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its smoothed frequency in the target over that in the source, rounded down."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (s_all + n) / ((float(s) + 1) * (t_all + n)))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel(id_column: str, seed: int) -> Column:
    """1000 times a Gumbel variate that ``seed`` and the identifier name, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def last_drawn(rows: DataFrame, order: list[str], wanted: int) -> list[int] | None:
    """Values of ``order`` (long columns, ascending) in the last of the first ``wanted`` rows.

    Each job counts the rows up to :data:`_CUTS` thresholds, which leaves a sixteenth of
    the range.  Rows tied at one column's threshold are told apart by the next column.
    Returns None if nothing is wanted.
    """
    found: list[int] = []
    for column in order:
        low, high = rows.agg(F.min(column), F.max(column)).first()
        if low is None or wanted <= 0:
            return None
        below = 0  # rows under `low`
        while low < high:
            cuts = sorted({low + (high - low) * (i + 1) // (_CUTS + 1) for i in range(_CUTS)})
            counts = rows.agg(*[F.count(F.when(F.col(column) <= c, 1)) for c in cuts]).first()
            enough = [i for i, n in enumerate(counts) if n >= wanted]
            at = enough[0] if enough else len(cuts)
            low, high, below = (cuts[at - 1] + 1 if at else low), (cuts[at] if enough else high), (counts[at - 1] if at else below)
        found.append(low)
        rows = rows.filter(F.col(column) == low)
        wanted -= below
    return found


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` from 1 by ``order``: sorted within ranges, to which the rows of earlier ranges are added."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.select("*", F.shiftright("place", 33).alias("range")), "ranges")
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"))  # one row for each partition
    before = sizes.select("range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(before), "range").withColumn("rank", rank).drop("place", "range", "before")


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", share: float = 0.25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``share`` of the documents, likelier the more they resemble the texts of ``target``.

    Both tables have a column ``text``; null counts as empty.  Returns ``id_column`` (an
    integer), ``n_features`` (words and pairs), ``weight``, ``score`` and ``rank``: 1 for
    the highest score, ties to the smaller identifier, null if not drawn.  Only documents
    of ``least_words`` words or more can be drawn.  One row for each input row: repeated
    rows have equal scores and are drawn one by one; rows without identifier come last
    among ties.
    """
    features = stored(_features(docs, id_column, buckets), "features")
    wanted = bucket_counts(_features(target.withColumn("id", F.lit(0)), "id", buckets), buckets)
    gain = gains(bucket_counts(features, buckets), wanted)

    def weighed(batches):
        for batch in batches:
            found = list(_unpacked(batch.column(2), buckets))
            weights = [int(gain[f].sum()) // max(len(f), 1) for f in found]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    scores = features.mapInArrow(weighed, f"id {kind}, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + gumbel("id", seed))
    order = ["least_first", "known_id", "row"]
    keys = [(-F.col("score")).alias(order[0]), F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1)).alias(order[1]), F.monotonically_increasing_id().alias(order[2])]
    scores = stored(scores.select("*", *keys), "scores")
    able = scores.filter(F.col("n_words") >= least_words)
    last = last_drawn(able, order, math.floor(share * able.count()))
    upto = F.struct(*order) <= F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(order, last)]) if last else F.lit(False)
    drawn = (F.col("n_words") >= least_words) & upto
    columns = ["id", "n_features", "weight", "score"]
    chosen = _ranked(scores.filter(drawn), order).select(*columns, "rank")
    rest = scores.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return chosen.unionByName(rest).withColumnRenamed("id", id_column)
