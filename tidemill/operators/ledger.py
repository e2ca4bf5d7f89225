"""The offset ledger: what each batch consumed, and where to resume.

The legacy ledger stores one row per micro-batch: ``ledger_id`` (rising with
write order), ``start_offset`` and ``end_offset`` as JSON
``{"topic": {"partition": next_offset}}`` (the word ``earliest`` in a reset
row) and a ``status`` (9 current, 1 superseded).  A crash can leave no row or
the wrong row marked current, so positions are derived from the offsets, never
from ``status``: for each topic partition, the end named by the latest row
after the last reset.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill import fs

OFFSETS_TYPE = "map<string, map<string, bigint>>"
RESET = "earliest"


def record_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition of a batch: least offset, next offset to read
    (greatest + 1) and the number of distinct records.  Every record counts,
    malformed or empty ones included.  A map-side combined aggregate."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("n_records"),
    )


def parse_offsets(text: Column) -> Column:
    """Offset JSON as ``map<topic, map<partition, offset>>``; NULL for a
    reset row or NULL text."""
    return F.when(text.isNotNull() & (text != RESET), F.from_json(text, OFFSETS_TYPE))


def offsets_text(offsets: dict[tuple[str, int], int]) -> str | None:
    """Offsets by (topic, partition) as the ledger writes them: compact JSON,
    topics in byte order and partitions by number.  None if there are none."""
    topics: dict[str, dict[str, int]] = {}
    for topic, partition in sorted(offsets, key=lambda at: (at[0].encode(), at[1])):
        topics.setdefault(topic, {})[str(partition)] = offsets[topic, partition]
    return json.dumps(topics, separators=(",", ":"), ensure_ascii=False) if topics else None


def explode_offsets(ledger: DataFrame, col: str, out: str) -> DataFrame:
    """One row per (ledger row, topic, partition) named in the JSON of ``col``."""
    m = ledger.select("ledger_id", parse_offsets(F.col(col)).alias("_m"))
    t = m.select("ledger_id", F.explode("_m").alias("topic", "_p"))
    return t.select(
        "ledger_id", "topic", F.explode("_p").alias("_part", out)
    ).select("ledger_id", "topic", F.col("_part").cast("int").alias("partition"), out)


def last_reset_id(ledger: DataFrame) -> Column:
    """Scalar subquery: the greatest reset row's ledger_id, or NULL."""
    return ledger.where(F.col("end_offset") == RESET).agg(F.max("ledger_id")).scalar()


def current_position(ledger: DataFrame) -> DataFrame:
    """Next offset to consume per topic partition, from rows after the last
    reset; no rows means start from the earliest offset everywhere."""
    reset = last_reset_id(ledger)
    counted = ledger.where(reset.isNull() | (F.col("ledger_id") > reset))
    ends = explode_offsets(counted, "end_offset", "position")
    latest = ends.groupBy("topic", "partition").agg(F.max(F.struct("ledger_id", "position")).alias("_w"))
    return latest.select("topic", "partition", F.col("_w.position").alias("position"), F.col("_w.ledger_id").alias("ledger_id"))


def position_offsets(positions: DataFrame) -> dict[tuple[str, int], int]:
    """The positions on the driver: one entry per topic partition."""
    return {(r.topic, r.partition): r.position for r in positions.select("topic", "partition", "position").collect()}


#: Stands for the earliest offset of a partition in a subscription's start position.
EARLIEST = -2


def starting_offsets_json(positions: DataFrame, partitions: DataFrame) -> str:
    """Kafka ``startingOffsets`` for the positions; ``earliest`` when there are none.

    A subscription refuses a start position that lacks a partition of its topics or
    names others, so it covers exactly ``partitions`` (``topic``, ``partition``).
    """
    known = position_offsets(positions)
    if not known:
        return RESET
    return offsets_text({(r.topic, r.partition): known.get((r.topic, r.partition), EARLIEST) for r in partitions.collect()}) or RESET


def unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records, of a batch or a stream, that a reader starting at ``positions``
    consumes: all of a partition without one."""
    at = positions.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("position").alias("_from"))
    j = records.join(at, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")), "left")
    return j.where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))).drop("_t", "_p", "_from")


def legacy_current(ledger: DataFrame) -> DataFrame:
    """The rows the old loader regarded as current (status 9)."""
    return ledger.where(F.col("status") == 9).select("ledger_id", "end_offset")


def with_entry(ledger: DataFrame, start: str | None, end: str) -> DataFrame:
    """The ledger after one more entry: every row kept and superseded, and the
    new one current, with the next ledger_id."""
    next_id = ledger.agg(F.coalesce(F.max("ledger_id"), F.lit(0)) + 1).scalar()
    kept = ledger.select("ledger_id", "start_offset", "end_offset", F.lit(1).alias("status"))
    new = ledger.sparkSession.range(1).select(
        next_id.cast("bigint").alias("ledger_id"),
        F.lit(start).cast("string").alias("start_offset"),
        F.lit(end).alias("end_offset"),
        F.lit(9).alias("status"),
    )
    return kept.unionByName(new)


def reset(ledger: DataFrame) -> DataFrame:
    """The ledger after a reset: the next reader starts from the earliest offsets."""
    return with_entry(ledger, RESET, RESET)


def gaps(ledger: DataFrame) -> DataFrame:
    """Breaks where a row's start is missing or differs from the previous
    row's end, per topic partition, in ledger_id order."""
    rows = ledger.where(F.col("end_offset") != RESET)
    ends = explode_offsets(rows, "end_offset", "end")
    starts = explode_offsets(rows, "start_offset", "start")
    j = ends.join(starts, ["ledger_id", "topic", "partition"], "left")
    w = Window.partitionBy("topic", "partition").orderBy("ledger_id")
    j = j.withColumn("prev_ledger_id", F.lag("ledger_id").over(w)).withColumn("prev_end", F.lag("end").over(w))
    return j.where(
        F.col("prev_ledger_id").isNotNull() & (F.col("start").isNull() | (F.col("start") != F.col("prev_end")))
    ).select("topic", "partition", "prev_ledger_id", "ledger_id", "prev_end", "start")


def batch_ranges(ledger: DataFrame) -> DataFrame:
    """The offset range of every batch cut in the ledger, per partition.

    Cuts are taken in ledger_id order, reset rows skipped.  A cut's batch
    holds the offsets below its end not in an earlier batch, so its range is
    ``[greatest earlier end, end)``; empty ranges are dropped.  One row per
    (cut, topic, partition): the ledger's size, not the feed's.
    """
    ends = explode_offsets(ledger.where(F.col("end_offset") != RESET), "end_offset", "hi")
    w = Window.partitionBy("topic", "partition").orderBy("ledger_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ends.withColumn("lo", F.max("hi").over(w))
    return ranges.where(F.col("lo").isNull() | (F.col("hi") > F.col("lo")))


#: Offsets in a block.  Records and ranges meet by block, so no record is compared with every range of its partition.
OFFSET_BLOCK = 1 << 14


def in_ranges(records: DataFrame, ranges: DataFrame, how: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Join records with the offset ranges (``topic``, ``partition``, ``lo``, ``hi``) that hold them.

    ``hi`` is not part of a range.  The other columns of ``ranges`` are added (or none,
    for ``how`` = ``left_anti``); ranges that hold the same record give a row each.
    """
    of = lambda c: F.floor(c / F.lit(block))
    blocks = F.explode(F.sequence(of(F.col("lo")), of(F.col("hi") - 1))).alias("_b")
    held = ranges.where("hi > lo").select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), blocks, *[c for c in ranges.columns if c not in ("topic", "partition")])
    held = held.withColumnsRenamed({"lo": "_lo", "hi": "_hi"})
    at = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (of(F.col("offset")) == F.col("_b"))
    out = records.join(held, at & (F.col("offset") >= F.col("_lo")) & (F.col("offset") < F.col("_hi")), how)
    return out if how == "left_anti" else out.drop("_t", "_p", "_b", "_lo", "_hi")


def assign_batches(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``batch``: the ledger_id of the cut whose range holds the record,
    NULL for records after every cut.  Ranges of one partition are disjoint."""
    cuts = ranges.select("topic", "partition", F.coalesce("lo", F.lit(0)).alias("lo"), "hi", F.col("ledger_id").alias("batch"))
    return in_ranges(records, cuts, "left")


def offset_runs(records: DataFrame, block: int = 1 << 20) -> DataFrame:
    """The positions of ``records`` as runs of consecutive offsets: ``topic``, ``partition``, ``lo``, ``hi``.

    Runs end at the border of a block, so that no task sorts a whole partition.
    """
    places = records.select("topic", "partition", "offset").distinct().withColumn("_b", F.floor(F.col("offset") / F.lit(block)))
    nth = F.row_number().over(Window.partitionBy("topic", "partition", "_b").orderBy("offset"))
    runs = places.withColumn("_run", F.col("offset") - nth).groupBy("topic", "partition", "_b", "_run")
    return runs.agg(F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi")).drop("_b", "_run")


def committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The files that a stream over a folder has read: ``batch_id`` and ``path``, of committed batches only.

    Read from the stream's own checkpoint, which lists the files of each batch.
    """
    committed = [int(n) for n in fs.list_file_names(spark, f"{checkpoint}/commits") if n.isdecimal()]
    entry = F.from_json("value", "path string, batchId bigint")
    log = spark.read.text(f"{checkpoint}/sources/0").where(F.col("value").startswith("{")).select(entry.alias("e"))
    return log.select(F.col("e.batchId").alias("batch_id"), "e.path").distinct().where(F.col("batch_id") <= max(committed, default=-1))


def _json_offsets(offsets: Column) -> Column:
    """Ledger JSON for an array of ``(topic, partition, offset)`` structs."""
    topics = F.array_sort(F.array_distinct(F.transform(offsets, lambda o: o["topic"])))
    own = lambda t: F.filter(offsets, lambda o: o["topic"] == t)
    parts = lambda t: F.map_from_entries(F.transform(F.array_sort(own(t)), lambda o: F.struct(o["partition"].cast("string"), o["offset"])))
    return F.to_json(F.map_from_entries(F.transform(topics, lambda t: F.struct(t, parts(t)))))


def checkpoint_ledger(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """The ledger that committed batches amount to: ``batch_id``, ``start_offset``, ``end_offset``.

    ``records`` have ``batch_id`` and their position.  A batch ends at the next offset to
    read in each of ``partitions`` (``topic``, ``partition``, ``first``), which is
    ``first`` where nothing was read yet, and starts where the batch before ends.
    """
    ends = records.groupBy("batch_id", "topic", "partition").agg((F.max("offset") + 1).alias("end"))
    every = records.select("batch_id").distinct().join(F.broadcast(partitions))  # one row a batch and partition
    so_far = Window.partitionBy("topic", "partition").orderBy("batch_id")
    offset = F.coalesce(F.max("end").over(so_far), F.col("first")).alias("offset")
    reached = every.join(ends, ["batch_id", "topic", "partition"], "left").select("batch_id", "topic", "partition", offset)
    entries = reached.groupBy("batch_id").agg(_json_offsets(F.collect_list(F.struct("topic", "partition", "offset"))).alias("end_offset"))
    return entries.select("batch_id", F.lag("end_offset").over(Window.orderBy("batch_id")).alias("start_offset"), "end_offset")


def agrees(recorded: Column, found: Column) -> Column:
    """Whether both offset texts are NULL, or ``found`` has what ``recorded`` says of every partition that it names."""
    ours = parse_offsets(found)
    same = F.forall(F.map_entries(parse_offsets(recorded)), lambda t: F.forall(F.map_entries(t["value"]), lambda p: F.coalesce(ours[t["key"]][p["key"]] == p["value"], F.lit(False))))
    return recorded.isNull() & found.isNull() | F.coalesce(same, F.lit(False))


def group_positions(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where consumer groups stand, from their ``commits`` (``consumer_group``, ``commit_id``, ``end_offset``).

    Returns each group's ``position`` per topic partition, which is what its latest commit
    after its last reset says, and the topics that it has ever named.
    """
    reset = F.max(F.when(F.col("end_offset") == RESET, F.col("commit_id"))).alias("_reset")
    named = commits.select("consumer_group", "commit_id", F.explode(parse_offsets(F.col("end_offset"))).alias("topic", "_p"))
    ends = named.select("consumer_group", "commit_id", "topic", F.explode("_p").alias("_part", "position"))
    valid = ends.join(commits.groupBy("consumer_group").agg(reset), "consumer_group").where(F.col("_reset").isNull() | (F.col("commit_id") > F.col("_reset")))
    latest = valid.groupBy("consumer_group", "topic", F.col("_part").cast("int").alias("partition")).agg(F.max_by("position", "commit_id").alias("position"))
    return latest, named.select("consumer_group", "topic").distinct()


def group_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """What each consumer group has not read of the topics that it reads, and what was dropped before it could.

    ``records`` are distinct positions with their ``timestamp``.  Each is counted once,
    between two neighbouring positions of its partition; groups then add up these counts,
    so the work does not grow with records times groups.
    """
    positions, topics = group_positions(commits)
    at = ["topic", "partition"]
    cuts = positions.groupBy(*at).agg(F.collect_set("position").alias("_cuts"))  # one number a group
    passed = F.array_max(F.filter("_cuts", lambda c: c <= F.col("offset")))
    spans = records.join(cuts, at, "left").groupBy(*at, passed.alias("_from"))
    spans = spans.agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_oldest"), F.min("offset").alias("_first"))
    own = spans.join(topics, "topic").join(positions, ["consumer_group", *at], "left")
    ahead = F.col("position").isNull() | (F.col("_from") >= F.col("position"))
    return own.groupBy("consumer_group", *at, "position").agg(
        F.coalesce(F.sum(F.when(ahead, F.col("_n"))), F.lit(0)).alias("n_unread"),
        F.min(F.when(ahead, F.col("_oldest"))).alias("oldest_unread"),
        F.greatest(F.min("_first") - F.coalesce("position", F.min("_first")), F.lit(0)).alias("n_dropped"),
    )
