"""Jobs over the offset ledger: positions, resets, gaps, lag and replays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.envelope import parse_envelopes, whole_number
from tidemill.operators import ledger
from tidemill.operators.changes import dispatch_actions, loadable, with_status
from tidemill.operators.keyed import TIE_BREAK, latest_per_key
from tidemill.operators.merge import survivors
from tidemill.operators.reports import exact_quantiles
from tidemill.operators.targets import typed_rows
from tidemill.plans.common import COMMITS_TABLE, FEED_TABLE, LEDGER_TABLE, MEMBER, Feed
from tidemill.plans.ingest import landed, prepare
from tidemill.plans.keyed import loaded_keyed_tables
from tidemill.session import new_run_dir
from tidemill.sinks.keyed import changed_keys
from tidemill.sinks.warehouse import Warehouse
from tidemill.sources.feed import FEED_SCHEMA, distinct_records, stream_feed
from tidemill.streaming.ingest import drain_from_ledger
from tidemill.streaming.loader import BatchLoader, StagedLoader, table_counts
from tidemill.streaming.staging import load_staged_files


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return Feed(spark, folder).table(LEDGER_TABLE)


def record_batch_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Append to the ledger what each topic partition contributed to a batch
    (the whole feed), and read the entry back."""
    wh = Warehouse(spark, new_run_dir(spark, "offsets"))
    wh.append(wh.ledger_path, ledger.record_offsets(Feed(spark, folder).distinct()), 0)
    return wh.read_appended(wh.ledger_path)


def current_ledger_position(spark: SparkSession, folder: str) -> DataFrame:
    """Next offset to consume per topic partition, derived from the offsets."""
    return ledger.current_position(_ledger(spark, folder))


def legacy_current_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the old loader marked current (status 9)."""
    return ledger.legacy_current(_ledger(spark, folder))


def _open_ledger(wh: Warehouse, log: DataFrame) -> None:
    wh.write_version(wh.positions_path, log.select("ledger_id", "start_offset", "end_offset", "status"), 0)


def reset_ledger_position(spark: SparkSession, folder: str) -> DataFrame:
    """Record a reset in a stored ledger: history kept, one new ``earliest`` row."""
    wh = Warehouse(spark, new_run_dir(spark, "reset"))
    _open_ledger(wh, _ledger(spark, folder))
    wh.write_version(wh.positions_path, ledger.reset(wh.read_version(wh.positions_path, 0)), 1)
    return wh.read_version(wh.positions_path, 1)


def ingest_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything after the ledger's positions and record it there.  A second
    run starts from the new entry and finds nothing left.  Returns the ledger."""
    feed, wh, loader, checkpoint = prepare(spark, folder, "continue")
    _open_ledger(wh, feed.table(LEDGER_TABLE))
    for attempt in ("first", "second"):
        drain_from_ledger(stream_feed(spark, f"{feed.folder}/{FEED_TABLE}.parquet"), loader, f"{checkpoint}-{attempt}")
    return wh.read_version(wh.positions_path, wh.current_version(wh.positions_path))


def ledger_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks where a batch's start is not the previous batch's end."""
    return ledger.gaps(_ledger(spark, folder))


def consumer_lag_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Records between the ledger's position and the end of each partition."""
    feed = Feed(spark, folder)
    ends = feed.raw.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"), F.min("offset").alias("_first"))
    pos = ledger.current_position(feed.table(LEDGER_TABLE)).select("topic", "partition", "position")
    j = ends.join(pos, ["topic", "partition"], "left").withColumn("position", F.coalesce("position", "_first"))
    return j.select("topic", "partition", "log_end", "position", (F.col("log_end") - F.col("position")).alias("lag"))


def lag_per_consumer_group(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group lies behind in every partition it reads, and how much was dropped before it was read."""
    feed = Feed(spark, folder)
    return ledger.group_lag(feed.distinct("timestamp"), feed.table(COMMITS_TABLE))


def in_two_sittings(feed: Feed) -> tuple[DataFrame, DataFrame]:
    """The raw records before the ledger's positions, and the rest."""
    at = ledger.current_position(feed.table(LEDGER_TABLE)).select("topic", "partition", "position")
    raw = feed.raw.join(at, ["topic", "partition"], "left")
    first = F.col("position").isNotNull() & (F.col("offset") < F.col("position"))
    return raw.where(first).drop("position"), raw.where(~first).drop("position")


def roll_back_last_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed in two batches, undo the second one and load it again; row counts after each of these."""
    feed, wh, loader, _ = prepare(spark, folder, "roll-back")
    first, second = in_two_sittings(feed)
    loader(first, 0)
    loader(second, 1)
    loader.undo(1)
    undone = table_counts(wh).withColumnRenamed("n_rows", "n_undone")
    loader(second, 1)
    both = undone.join(table_counts(wh).withColumnRenamed("n_rows", "n_redone"), "target", "full")
    return both.select("target", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_undone", "n_redone")])


def keys_changed_by_last_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the keyed tables in two batches; the keys whose rows the second one really changed."""
    feed = Feed(spark, folder)
    wh = Warehouse(spark, new_run_dir(spark, "changed"))
    current = lambda: {t: wh.current_version(wh.table_path(t)) for t in wh.targets()}
    versions = []
    for records in in_two_sittings(feed):
        loaded_keyed_tables(Feed(spark, feed.folder, records=distinct_records(records), specs=feed.specs), wh)
        versions.append(current())
    before, after = versions
    changed = [changed_keys(wh, feed.specs[t], before.get(t), v).select(F.lit(t).alias("target"), "*") for t, v in after.items()]
    return reduce(DataFrame.unionByName, changed)


def load_delay_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """How long changes waited from their commit at the source until the ledger recorded
    their batch, in milliseconds, per batch and target."""
    feed = Feed(spark, folder)
    log = feed.table(LEDGER_TABLE)
    batched = ledger.assign_batches(feed.records, ledger.batch_ranges(log)).where(F.col("batch").isNotNull())
    parsed = parse_envelopes(batched).withColumn("committed", whole_number(F.col("_env.es")))
    rows = loadable(with_status(dispatch_actions(parsed, feed.specs), feed.specs)).select(F.col("batch").alias("ledger_id"), "target", "committed")
    written = log.select("ledger_id", F.floor(F.unix_micros("written_at") / F.lit(1000)).alias("written"))
    delays = rows.join(written, "ledger_id").select("ledger_id", "target", F.try_subtract("written", "committed").alias("delay"))
    found = exact_quantiles(delays.where(F.col("delay").isNotNull()), ["ledger_id", "target"], "delay", {"median_ms": 50, "p95_ms": 95})
    return found.withColumnRenamed("max", "max_ms")


def take_over(feed: Feed, wh: Warehouse, staged: str, run: str) -> DataFrame:
    """Load the text files under ``staged``, then all records that the ledger has not consumed,
    and record those in the ledger.  Row counts after each of the two.

    ``run`` is a folder for checkpoints: called again with it, this finds nothing to load.
    """
    if wh.current_version(wh.positions_path) is None:
        _open_ledger(wh, feed.table(LEDGER_TABLE))
    load_staged_files(feed.spark, staged, f"{run}/staged", StagedLoader(wh, feed.specs))
    backlog = table_counts(wh).withColumnRenamed("n_rows", "n_staged")
    start = wh.current_version(wh.positions_path)
    drain_from_ledger(stream_feed(feed.spark, f"{feed.folder}/{FEED_TABLE}.parquet"), BatchLoader(wh, feed.specs), f"{run}/feed-{start}")
    both = table_counts(wh).join(backlog, "target", "left")
    return both.select("target", F.coalesce("n_staged", F.lit(0)).alias("n_staged"), "n_rows")


def replay_offset_range(spark: SparkSession, folder: str, ledger_id: int | None = None) -> DataFrame:
    """Exactly the records of one recorded batch, by its start and end
    offsets; by default the latest row holding both as JSON."""
    feed = Feed(spark, folder)
    log = feed.table(LEDGER_TABLE)
    usable = log.where(ledger.parse_offsets(F.col("start_offset")).isNotNull() & ledger.parse_offsets(F.col("end_offset")).isNotNull())
    chosen = usable.where(F.col("ledger_id") == (F.lit(ledger_id) if ledger_id is not None else usable.agg(F.max("ledger_id")).scalar()))
    starts = ledger.explode_offsets(chosen, "start_offset", "lo")
    ends = ledger.explode_offsets(chosen, "end_offset", "hi")
    ranges = starts.join(ends, ["ledger_id", "topic", "partition"]).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "lo", "hi"
    )
    r = feed.distinct("timestamp")
    cond = (r["topic"] == F.col("_t")) & (r["partition"] == F.col("_p")) & (r["offset"] >= F.col("lo")) & (r["offset"] < F.col("hi"))
    return r.join(ranges, cond).select("topic", "partition", "offset", "timestamp")


def compare_checkpoint(feed: Feed, checkpoint: str) -> DataFrame:
    """The offsets that a stream over a folder of feed files committed, batch by batch,
    beside the ledger row that cut the same records."""
    spark = feed.spark
    files = ledger.committed_files(spark, checkpoint)
    paths = [r.path for r in files.select("path").collect()]
    read = spark.read.schema(FEED_SCHEMA).parquet(*paths).select("topic", "partition", "offset", F.col("_metadata.file_path").alias("path"))
    name = lambda c: F.regexp_extract(c, "[^/]+$", 0)
    records = read.join(F.broadcast(files.select("batch_id", name(F.col("path")).alias("_name"))), name(F.col("path")) == F.col("_name"))
    first = feed.raw.groupBy("topic", "partition").agg(F.min("offset").alias("first"))
    log = feed.table(LEDGER_TABLE)
    cut = ledger.assign_batches(records, ledger.batch_ranges(log)).groupBy("batch_id").agg(F.min("batch").alias("ledger_id"))
    recorded = log.select("ledger_id", F.col("start_offset").alias("_start"), F.col("end_offset").alias("_end"))
    both = ledger.checkpoint_ledger(records, first).join(cut, "batch_id").join(recorded, "ledger_id", "left")
    same = lambda old, new: (F.col("ledger_id").isNotNull() & ledger.agrees(F.col(old), F.col(new)))
    return both.select("batch_id", "start_offset", "end_offset", "ledger_id", same("_start", "start_offset").alias("same_start"), same("_end", "end_offset").alias("same_end"))


def starting_offsets_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The start position that a new Kafka subscription takes to go on from the ledger."""
    feed = Feed(spark, folder)
    partitions = feed.raw.select("topic", "partition").distinct()
    return spark.createDataFrame([(ledger.starting_offsets_json(ledger.current_position(feed.table(LEDGER_TABLE)), partitions),)], "starting_offsets string")


def resume_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Records that a stream started at the ledger's positions delivers."""
    stream = stream_feed(spark, f"{folder.rstrip('/')}/{FEED_TABLE}.parquet").select("topic", "partition", "offset", "timestamp")
    return landed(ledger.unread(stream, ledger.current_position(_ledger(spark, folder))), "resume")


def member_table_by_ledger_batches(spark: SparkSession, folder: str) -> DataFrame:
    """crm.member after applying the feed batch by batch, as the ledger cut it.

    Rather than looping over batches, each row's fate is decided at once: a
    stored row survives when no batch has a winner for its id; a row appended
    in batch ``b`` survives when no batch ``>= b`` has one; a batch's winner
    survives when no later batch has one.  NULL ids match nothing.
    """
    feed = Feed(spark, folder)
    spec = feed.specs[MEMBER]
    ranges = ledger.batch_ranges(feed.table(LEDGER_TABLE))
    last = F.lit(2**62)
    batched = ledger.assign_batches(feed.records, ranges).withColumn("batch", F.coalesce("batch", last))
    scoped = Feed(spark, folder, records=batched)
    status = scoped.status_rows
    cols = spec.columns
    app = typed_rows(status, spec, "append", with_location=["batch"])
    ups = typed_rows(status, spec, "upsert", with_location=["batch", *TIE_BREAK])
    win = latest_per_key(ups, ["batch", "id"], "updatetime", [c for c in cols if c != "id"] + ["topic", "partition", "offset", "pos"], None)
    last_win = win.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("batch").alias("_last"))
    stored = survivors(feed.snapshot, last_win.select("id"), ["id"]).select(*cols)
    app_keep = (
        app.join(last_win, ["id"], "left").where(F.col("_last").isNull() | (F.col("_last") < F.col("batch"))).select(*cols)
    )
    win_keep = win.join(last_win, ["id"], "left").where(F.col("id").isNull() | (F.col("_last") == F.col("batch"))).select(*cols)
    return stored.unionByName(app_keep).unionByName(win_keep)


#: Reference SQL (DuckDB): offset range and record count per topic partition.
OFFSETS_PER_PARTITION = """
SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS n_records
FROM change_messages
GROUP BY topic, "partition"
"""

#: Reference SQL (DuckDB): ledger rows marked current by the old loader.
ROWS_MARKED_CURRENT = """
SELECT ledger_id, end_offset FROM offset_log WHERE status = 9
"""

#: Reference SQL (DuckDB): next offset per topic partition after the last reset.
LEDGER_POSITIONS = """
WITH r AS (SELECT max(ledger_id) AS rid FROM offset_log WHERE end_offset = 'earliest'),
c AS (
  SELECT ledger_id, CAST(end_offset AS JSON) AS j FROM offset_log
  WHERE end_offset <> 'earliest' AND ledger_id > coalesce((SELECT rid FROM r), -9223372036854775807)
),
t AS (SELECT ledger_id, j, unnest(json_keys(j)) AS topic FROM c),
p AS (SELECT ledger_id, j, topic, unnest(json_keys(json_extract(j, '$."' || topic || '"'))) AS part FROM t)
SELECT topic, CAST(part AS INTEGER) AS "partition",
       arg_max(CAST(json_extract_string(j, '$."' || topic || '"."' || part || '"') AS BIGINT), ledger_id) AS position,
       max(ledger_id) AS ledger_id
FROM p
GROUP BY topic, part
"""
