"""Approximate nearest neighbours by adaptive scans of probed lists.

Vectors are dealt into lists by their nearest centre, and a query probes the lists whose
centres are nearest to it.  All vectors are turned by one random rotation, after which
the first few dimensions of a difference tell its length up to a known error.  A list is
therefore scanned a block of dimensions at a time, and candidates that are, by a
hypothesis test on their partial distance, too far away are given up early.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from tidemill.llm.common import stored

_BLOCK = 4096  # vectors scanned together
_STEP = 16  # dimensions between two tests
_DOUBT = 2.1  # higher: fewer true neighbours given up, more work


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


def _centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means on the sample; a centre that loses all its vectors stays where it was."""
    distinct = np.unique(sample, axis=0)
    centres = distinct[np.random.default_rng(7).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = _order(sample, centres)[:, 0]
        for k in range(len(centres)):
            if len(own := sample[nearest == k]):
                centres[k] = own.mean(axis=0)
    return centres


def _order(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per vector, the centres from near to far."""
    return np.argsort((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1, kind="stable")


def scan(query: np.ndarray, turned: np.ndarray, columns: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of at least the ``k`` nearest ``vectors``, as far as the tests let them through.

    ``turned`` and ``columns`` (dimensions by vectors) are the rotated query and vectors.
    """
    dims, n = columns.shape
    first = np.arange(min(n, 4 * k))
    reach = ((columns[:, first] - turned[:, None]) ** 2).sum(axis=0)
    limit = np.partition(reach, k - 1)[k - 1] * (1 + 1e-5) if len(first) >= k else np.inf
    left, partial = np.arange(n), np.zeros(n, np.float32)
    for at in range(0, dims, _STEP):
        end = min(at + _STEP, dims)
        block = columns[at:end] if len(left) == n else columns[at:end, left]
        partial = partial + ((block - turned[at:end, None]) ** 2).sum(axis=0)
        most = limit if end == dims else limit * end / dims * (1 + _DOUBT / np.sqrt(end)) ** 2
        near = partial <= most
        left, partial = left[near], partial[near]
    if len(left) > k:
        near = partial <= np.partition(partial, k - 1)[k - 1] * (1 + 1e-4) + 1e-9
        left = left[near]
    return left, np.sqrt(((vectors[left].astype(float) - query.astype(float)) ** 2).sum(axis=1))


def _blocks(dims: int, dtype):
    """Streams rows sorted by list; yields one row for each block of one list."""

    def stream(batches):
        held: list = []
        at, count = None, 0

        def block():
            ids = np.concatenate([h[0] for h in held])
            return pa.record_batch([pa.array([at], pa.int32()), pa.array([ids.tobytes()]), pa.array([np.concatenate([h[1] for h in held]).tobytes()])], names=["list", "ids", "vectors"])

        for batch in batches:
            lists, ids, vectors = np.asarray(batch.column(0)), np.asarray(batch.column(1)), _matrix(batch.column(2), dtype)
            edges = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]]) if len(lists) else []
            for start, end in zip(edges, [*edges[1:], len(lists)]):
                for i in range(start, end, _BLOCK):
                    j = min(i + _BLOCK, end)
                    if held and (lists[i] != at or count + j - i > _BLOCK):
                        yield block()
                        held, count = [], 0
                    at = int(lists[i])
                    held.append((ids[i:j], vectors[i:j]))
                    count += j - i
        if held:
            yield block()

    return stream


def nearest(vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 10, lists: int = 64, probed: float = 0.7, most_sampled: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors (Euclidean distance) found for every row that ``queries`` picks.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``, the distance in
    double precision; ties go to the smaller identifier.  ``probed`` is the share of the
    lists that a query looks into: vectors without any clusters need more than half of
    them for a recall of 0.9.  The centres are fitted on at most ``most_sampled`` vectors;
    every vector is indexed.

    Vectors that are null, zero, hold null or non-finite components or have another
    length than most take no part, nor do rows with a null identifier.  A query's own
    identifier is no candidate; other rows with equal vectors are.  Rows that repeat a
    query's identifier ask once, with the least of their vectors.
    """
    spark = vectors.sparkSession
    result = f"query_id long, `{id_column}` long, score double"
    source = vectors.filter(_usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    common = source.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score double")
    dims, total = common
    source = source.filter(F.size("v") == dims)
    dtype = np.float64 if isinstance(vectors.schema[vector_column].dataType.elementType, DoubleType) else np.float32
    sample = source.select("id", "v").orderBy(F.xxhash64("id", "v"), "id").limit(most_sampled).select("v").toArrow()["v"].combine_chunks()
    centres = _centres(_matrix(sample, np.float32), lists)
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(dims, dims)))[0].astype(np.float32)
    depth = max(k + 1, math.ceil(len(centres) * probed))  # so many lists hold k vectors at least

    def dealt(batches, most=1):
        for batch in batches:
            for part in (batch.slice(i, _BLOCK) for i in range(0, batch.num_rows, _BLOCK)):
                near = _order(_matrix(part.column(1), np.float32), centres)[:, :most].astype(np.int32)
                rows = pa.array(np.repeat(np.arange(part.num_rows), near.shape[1]))
                yield pa.record_batch([pa.array(near.ravel()), part.column(0).take(rows), part.column(1).take(rows)], names=["list", "id", "v"])

    kind = f"list int, id long, v {source.schema['v'].dataType.simpleString()}"
    shards = 1 + total // (lists * _BLOCK)  # a list's vectors lie in so many places, a large list's too
    place = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    packed = "list int, ids binary, vectors binary"
    stored_lists = source.select("id", "v").mapInArrow(dealt, kind).withColumn("shard", place).repartition("list", "shard").sortWithinPartitions("list", "shard", "id")
    blocks = stored(stored_lists.select("list", "id", "v").mapInArrow(_blocks(dims, dtype), packed), "vector-blocks").withColumn("shard", place)
    asking = source.filter("asks").groupBy("id").agg(F.min("v").alias("v")).mapInArrow(lambda batches: dealt(batches, depth), kind).repartition("list").sortWithinPartitions("list", "id")
    questions = stored(asking.mapInArrow(_blocks(dims, dtype), packed), "query-blocks").toDF("list", "query_ids", "queries")
    pairs = blocks.join(questions.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))), ["list", "shard"])

    def search(batches):
        for batch in batches:
            for ids, rows, query_ids, queries in zip(*(batch.column(c) for c in range(4))):
                ids, query_ids = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(query_ids.as_py(), np.int64)
                rows, queries = (np.frombuffer(x.as_py(), dtype).reshape(-1, dims) for x in (rows, queries))
                columns, turned = np.ascontiguousarray((rows.astype(np.float32) @ turn).T), queries.astype(np.float32) @ turn
                found = []
                for query_id, query, t in zip(query_ids, queries, turned):
                    at, far = scan(query, t, columns, rows, k + int((ids == query_id).sum()))
                    other = ids[at] != query_id
                    at, far = at[other], far[other]
                    best = np.lexsort((ids[at], far))[:k]
                    found.append((np.full(len(best), query_id), ids[at[best]], far[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", id_column, "score"])

    found = pairs.select("ids", "vectors", "query_ids", "queries").mapInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_column))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
