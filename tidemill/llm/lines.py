"""Removing lines that many documents share.

Lines become narrow rows (key hash, document, position), so lines are compared without their text.
The rows are range-partitioned by hash and document and sorted down to the
position, so each task streams through whole runs of equal lines and a very
frequent line spreads over several tasks.  The few runs cut by a partition
border are settled by adding up their parts.  What comes back is one compressed
keep bitmap for each document that loses a line.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import BLANKS, spare, stored

_BLANKS = BLANKS.encode()


def _line_rows(batches):
    """Per line with a key: two hash halves, the document's two keys, and the position."""
    for batch in batches:
        ids, marks, texts = (batch.column(c) for c in range(3))
        hashes, counts, positions = bytearray(), [], []
        for text in texts:
            keys = [line.strip(_BLANKS) for line in (text.as_py() or "").encode().lower().split(b"\n")]
            held = [i for i, key in enumerate(keys) if key]
            positions.append(np.array(held, dtype=np.int32))
            counts.append(len(held))
            for i in held:
                hashes += xxhash.xxh3_128_digest(keys[i])
        pairs = np.frombuffer(bytes(hashes), dtype=np.int64).reshape(-1, 2)
        owner = pa.array(np.repeat(np.arange(len(counts)), counts))
        yield pa.record_batch(
            [pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), ids.take(owner), marks.take(owner), pa.array(np.concatenate([*positions, np.array([], dtype=np.int32)]))],
            names=["h1", "h2", "id", "mark", "pos"],
        )


def _shared_runs(least: int):
    """Streams sorted line rows; yields the lines to drop.

    ``sure`` rows lie in runs seen to reach ``least`` documents.  The first and
    last run of a partition may go on elsewhere: a row with a null position
    tells how many documents this part of it holds, and its lines follow as not
    sure.  At most the lines of ``least - 1`` documents wait in memory.
    """

    def stream(batches):
        names = ["h1", "h2", "id", "mark", "pos"]
        held = None  # rows of the last run, while it is short of `least`
        run_docs, run_key, last_doc, first_run = 0, None, None, True

        def rows(table, sure, docs=0):
            n = len(table[0])
            return pa.record_batch([*table, pa.array(np.full(n, sure)), pa.array(np.full(n, docs, dtype=np.int64))], names=[*names, "sure", "docs"])

        def part(key, docs, kind):
            return pa.record_batch([pa.array([key[0]]), pa.array([key[1]]), pa.array([None], kind), pa.array([None], pa.int64()), pa.array([None], pa.int32()), pa.array([False]), pa.array([docs], pa.int64())], names=[*names, "sure", "docs"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(c) for c in range(5)]
            kind = columns[2].type
            h1, h2, mark = (np.asarray(columns[c]) for c in (0, 1, 3))
            n = len(h1)
            new_run = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            new_doc = new_run | np.r_[True, mark[1:] != mark[:-1]]
            if run_key == (h1[0], h2[0]):
                new_run[0] = False
                new_doc[0] = last_doc != mark[0]
            starts = np.flatnonzero(new_run)
            if not len(starts) or starts[0] != 0:
                starts = np.r_[0, starts]
            ends = np.r_[starts[1:], n]
            docs = np.add.reduceat(new_doc.astype(np.int64), starts)
            going_on = not new_run[0]
            if going_on:
                docs[0] += run_docs
            elif run_key is not None:  # the run before ended with the last batch
                if first_run:
                    yield part(run_key, run_docs, kind)
                    if held:
                        yield rows(held, False)
                first_run, held = False, None
            # of the runs that end here, all but the partition's first are complete
            drop = np.zeros(n, dtype=bool)
            for k in np.flatnonzero(docs >= least):
                drop[starts[k] : ends[k]] = True
            if going_on and held:
                if docs[0] >= least:
                    yield rows(held, True)
                    held = None
                elif len(starts) > 1:
                    if first_run:
                        yield rows(held, False)
                    held = None
            if len(starts) > 1 and first_run:
                yield part((h1[0], h2[0]), int(docs[0]), kind)
                if docs[0] < least:
                    yield rows([c.slice(0, int(ends[0])) for c in columns], False)
                first_run = False
            if drop.any():
                chosen = pa.array(np.flatnonzero(drop))
                yield rows([c.take(chosen) for c in columns], True)
            if docs[-1] < least:
                tail = [c.slice(int(starts[-1])) for c in columns]
                held = [pa.concat_arrays([a, b]) for a, b in zip(held, tail)] if held and len(starts) == 1 else tail
            else:
                held = None
            run_key, run_docs, last_doc = (h1[-1], h2[-1]), int(docs[-1]), mark[-1]
        if run_key is not None:
            yield part(run_key, run_docs, kind)
            if held:
                yield rows(held, False)

    return stream


def _bitmaps(batches):
    for batch in batches:
        packed = []
        for positions in batch.column(2):
            keep = np.ones(max(p := positions.as_py()) // 8 * 8 + 8, dtype=np.uint8)  # whole bytes, so that no padding says drop
            keep[p] = 0
            packed.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["id", "mark", "keep"])


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", least_documents: int = 10) -> DataFrame:
    """Bitmaps of the lines that stay, for documents that lose any.

    A line's key is the line without ASCII white space at its ends, A-Z in lower
    case.  Keys found in ``least_documents`` documents or more lose all their
    lines; blank lines have no key and stay.  Returns ``id``, ``mark`` (a hash of
    identifier and text, which tells rows with the same identifier apart) and
    ``keep``: zlib-compressed bits, lowest first, 1 for a line that stays; lines
    beyond the last bit stay.  Exact copies of a row count as one document.
    """
    source = docs.select(F.col(id_column).alias("id"), _mark(id_column).alias("mark"), F.col("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    columns = f"h1 long, h2 long, id {kind}, mark long, pos int"
    lines = source.mapInArrow(_line_rows, columns)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["h1", "h2", "mark"]
    ranged = lines.repartitionByRange(parts, *keys).sortWithinPartitions(*keys, "pos")
    found = stored(ranged.mapInArrow(_shared_runs(least_documents), f"{columns}, sure boolean, docs long"), "shared-lines")
    border = found.filter("not sure")
    shared = border.filter("pos is null").groupBy("h1", "h2").agg(F.sum("docs").alias("n")).filter(F.col("n") >= least_documents)
    gone = found.filter("sure").unionByName(border.filter("pos is not null").join(shared, ["h1", "h2"], "left_semi"))
    lost = gone.groupBy("id", "mark").agg(F.collect_set("pos").alias("lost"))
    return lost.mapInArrow(_bitmaps, f"id {kind}, mark long, keep binary")


def _mark(id_column: str):
    return F.xxhash64(F.col(id_column), F.col("text"))


def _without_lost(own: str):
    """Streams rows with ``<own>text`` and ``<own>keep``; the text loses its lines, and counts come instead of the bitmap."""

    def stream(batches):
        for batch in batches:
            texts, lines, lost = [], [], []
            for text, keep in zip(batch.column(f"{own}text"), batch.column(f"{own}keep")):
                parts = (text.as_py() or "").split("\n")
                n = len(parts)
                if keep.is_valid:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), dtype=np.uint8), bitorder="little")
                    parts = [p for i, p in enumerate(parts) if i >= len(bits) or bits[i]]
                texts.append("\n".join(parts))
                lines.append(n)
                lost.append(n - len(parts))
            kept = [(batch.column(c), c) for c in batch.schema.names if c not in (f"{own}text", f"{own}keep")]
            columns = [c for c, _ in kept] + [pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(lost, pa.int64())]
            yield pa.record_batch(columns, names=[n for _, n in kept] + [f"{own}text", f"{own}lines", f"{own}dropped"])

    return stream


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", least_documents: int = 10) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``.

    All columns stay.  ``_n_lines`` (before dropping) and ``_n_dropped`` are added, with
    further underscores before them if ``docs`` has columns that begin with ``_n_``.
    The other lines keep their order and are joined by line feeds; null and empty
    texts are one empty line.
    """
    own, counts = spare("_line_", docs.columns), spare("_n_", docs.columns)
    bitmaps = keep_bitmaps(docs, id_column, least_documents).select(*[F.col(c).alias(f"{own}{c}") for c in ("id", "mark", "keep")])
    other = [f"`{c}`" for c in docs.columns if c != "text"]
    joined = docs.join(bitmaps, F.col(id_column).eqNullSafe(F.col(f"{own}id")) & (_mark(id_column) == F.col(f"{own}mark")), "left")
    joined = joined.select(*other, F.col("text").alias(f"{own}text"), f"{own}keep")
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*other).schema] + [f"{own}text string, {own}lines long, {own}dropped long"])
    out = joined.mapInArrow(_without_lost(own), fields)
    kept = [F.col(f"{own}text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return out.select(*kept, F.col(f"{own}lines").alias(f"{counts}lines"), F.col(f"{own}dropped").alias(f"{counts}dropped"))
