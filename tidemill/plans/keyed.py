"""Jobs over keyed upsert rows: newest per key, ties, missing versions, key
estimates and the per-target upsert."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.functions.envelope import cell_text
from tidemill.operators import ledger
from tidemill.operators.changes import dispatch_actions, loadable, with_deletes, with_status
from tidemill.operators.keyed import TIE_BREAK, any_per_key, json_key, latest_per_key, version_ties, with_key_and_version
from tidemill.operators.targets import CHANGE, target_changes, winners
from tidemill.plans.common import LEDGER_TABLE, MEMBER, Feed
from tidemill.session import new_run_dir, stored
from tidemill.sinks.keyed import seed, upsert, upsert_batches
from tidemill.sinks.warehouse import Warehouse

LOCATION = ["topic", "partition", "offset", "pos"]


def latest_changes(feed: Feed) -> DataFrame:
    return latest_per_key(feed.keyed_rows, ["target", "row_key"], "version", [*LOCATION, "version"], "n_changes")


def latest_change_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest upsert change row per keyed target and key."""
    out = latest_changes(Feed(spark, folder))
    return out.select("target", "row_key", "topic", "partition", "offset", "pos", "version", "n_changes")


def any_change_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One arbitrary upsert change row per key, where any will do."""
    return any_per_key(Feed(spark, folder).keyed_rows, ["target", "row_key"], LOCATION, "n_changes")


def version_ties_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose newest version is shared by several upsert rows."""
    t = version_ties(Feed(spark, folder).keyed_rows, ["target", "row_key"], "version")
    return t.select("target", "row_key", "version", "tied")


def updates_missing_version(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rows without a version value, and whether one still won."""
    feed = Feed(spark, folder)
    missing = feed.keyed_rows.where(F.col("version").isNull())
    won = latest_changes(feed).select("target", "row_key", *LOCATION, F.lit(True).alias("won"))
    j = missing.join(won, ["target", "row_key", *LOCATION], "left")
    return j.select(*LOCATION, "target", "row_key", F.coalesce("won", F.lit(False)).alias("won"))


def approx_changed_keys_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys each target's appends and upserts change (a
    HyperLogLog++ sketch, combined map-side), with the exact row count."""
    feed = Feed(spark, folder)
    rows = with_key_and_version(loadable(feed.status_rows), feed.specs)
    key = F.when(F.col("row_key").isNull(), cell_text(F.col("_row")["id"])).when(~F.col("_key_has_null"), F.col("row_key"))
    return rows.groupBy("target").agg(
        F.approx_count_distinct(key, rsd=0.01).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def unknown_key_updates_inserted(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert winners whose key matched no stored or appended row."""
    feed = Feed(spark, folder)
    keyed = {t: s for t, s in feed.specs.items() if s.upsertable}
    app = loadable(feed.status_rows).where((F.col("action") == "append") & F.col("target").isin(list(keyed)))
    base = with_key_and_version(app, feed.specs).where(~F.col("_key_has_null")).select("target", "row_key")
    if MEMBER in keyed:
        snap = feed.snapshot.where(F.col("id").isNotNull()).select(F.lit(MEMBER).alias("target"), json_key([F.col("id")]).alias("row_key"))
        base = base.unionByName(snap)
    win = latest_changes(feed)
    return win.join(base, ["target", "row_key"], "left_anti").select("target", "row_key", "version")


def loaded_keyed_tables(feed: Feed, wh: Warehouse, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply the feed as one batch to every target with keys and a version; the changes of each.

    ``rows`` are its loadable rows, if they are stored already.
    """
    rows = stored(loadable(feed.status_rows), "rows") if rows is None else rows
    changes = {t: target_changes(rows, s) for t, s in sorted(feed.specs.items()) if s.upsertable}
    for target, own in changes.items():
        if target == MEMBER:
            seed(wh, feed.specs[target], feed.snapshot)
        upsert(wh, feed.specs[target], own)
    return changes


def upsert_all_keyed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed as one batch to every target with keys and a version,
    committing a version of each, and report its size."""
    feed = Feed(spark, folder)
    wh = Warehouse(spark, new_run_dir(spark, "upsert-all"))
    out = []
    for target, changes in loaded_keyed_tables(feed, wh).items():
        n_rows = wh.read(target).count()
        n_winners = winners(changes, feed.specs[target]).count()
        base = changes.where(F.col(f"`{CHANGE}`.action") == "append").count() + (feed.snapshot.count() if target == MEMBER else 0)
        out.append((target, n_rows, base + n_winners - n_rows, n_winners))
    return spark.createDataFrame(out, "target string, n_rows bigint, n_replaced bigint, n_winners bigint")


def parsed_of(feed: Feed, targets: Iterable[str]) -> DataFrame:
    """The feed's parsed messages for ``targets``; those of other tables are gone before their rows are taken apart."""
    return feed.parsed.where(F.concat("database", F.lit("."), "table").isin(*targets))


def changes_and_deletes(feed: Feed, targets: Sequence[str] | None = None) -> DataFrame:
    """The feed's loadable rows, and beside them the deletes that pass the same checks (action ``delete``).

    With ``targets``, only their rows are taken apart and checked.
    """
    parsed = feed.parsed if targets is None else parsed_of(feed, targets)
    return loadable(with_status(with_deletes(dispatch_actions(parsed, feed.specs)), feed.specs))


def deleted_keys(feed: Feed, targets: list[str], changes: DataFrame | None = None) -> DataFrame:
    """Keys whose last change at the source is a delete: ``target``, ``row_key`` and ``deleted_version``.

    ``changes`` are the feed's :func:`changes_and_deletes`, if they are stored already.
    """
    changes = changes_and_deletes(feed, targets) if changes is None else changes
    keyed = with_key_and_version(changes.where(F.col("target").isin(targets)), feed.specs).where(~F.col("_key_has_null"))
    last = latest_per_key(keyed, ["target", "row_key"], "version", ["version", "action"], None)
    return last.where(F.col("action") == "delete").select("target", "row_key", F.col("version").alias("deleted_version"))


def warehouse_rows_deleted_at_source(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that a loaded table holds although their last change at the source is a delete."""
    feed = Feed(spark, folder)
    wh = Warehouse(spark, new_run_dir(spark, "deleted"))
    changes = stored(changes_and_deletes(feed), "changes")  # the feed is parsed once for both uses
    targets = list(loaded_keyed_tables(feed, wh, changes.where(F.col("action") != "delete")))
    gone = stored(deleted_keys(feed, targets, changes), "deleted")
    held = [wh.read(t).select(F.lit(t).alias("target"), json_key([F.col(k) for k in feed.specs[t].key_columns]).alias("row_key")) for t in targets]
    rows = reduce(DataFrame.unionByName, held).join(gone, ["target", "row_key"])
    return rows.groupBy("target", "row_key", "deleted_version").agg(F.count("*").alias("n_rows"))


def keyed_changes_by_batch(feed: Feed) -> DataFrame:
    """Loadable rows of the targets with keys and a version, each with the ``number`` of its batch.

    Batches are numbered from 0, as the ledger cut them; those without records are skipped.
    Only positions are read to number them, so messages are read and parsed in one pass.
    """
    cuts = ledger.batch_ranges(feed.table(LEDGER_TABLE))
    batched = lambda records: ledger.assign_batches(records, cuts).withColumn("batch", F.coalesce("batch", F.lit(2**62)))
    numbered = batched(feed.distinct()).select("batch").distinct().withColumn("number", F.row_number().over(Window.orderBy("batch")) - 1)  # one row a batch
    records = batched(feed.records).join(F.broadcast(numbered), "batch").drop("batch")
    scoped = Feed(feed.spark, feed.folder, records=records, specs=feed.specs)
    parsed = parsed_of(scoped, [t for t, s in feed.specs.items() if s.upsertable])
    rows = loadable(with_status(dispatch_actions(parsed, feed.specs), feed.specs))
    return rows.select("target", "action", "status", *TIE_BREAK, "number", "_row")


def load_by_ledger_batches(feed: Feed, wh: Warehouse) -> None:
    """Apply the feed to every target with keys and a version, batch by batch as the ledger
    cut them.  The batch numbers, from 0, name the versions."""
    rows = stored(keyed_changes_by_batch(feed), "rows", ["target"])
    keyed = {t: s for t, s in feed.specs.items() if s.upsertable}
    if MEMBER in keyed:
        seed(wh, keyed[MEMBER], feed.snapshot)
    for_each(lambda spec: upsert_batches(wh, spec, target_changes(rows, spec, [*TIE_BREAK, "number"])), keyed.values())


def for_each(work: Callable, items: Iterable) -> list:
    """``work`` of every item, at the same time: targets do not depend on each other."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(work, items))


def committed_versions(wh: Warehouse) -> DataFrame:
    """Every readable version that a numbered batch committed, with its row count."""
    versions = lambda t: wh.history(t).where("batch <> ''").select(F.lit(t).alias("target"), F.col("batch").cast("bigint").alias("batch_id"), "n_rows")
    return reduce(DataFrame.unionByName, for_each(versions, wh.targets()))


def keyed_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that a batch committed of a keyed table, with its row count."""
    wh = Warehouse(spark, new_run_dir(spark, "versions"))
    load_by_ledger_batches(Feed(spark, folder), wh)
    return committed_versions(wh)


def remove_old_table_versions(spark: SparkSession, folder: str, keep: int = 3) -> DataFrame:
    """Load the keyed tables batch by batch, then delete all but the ``keep`` newest versions of each; what is left."""
    wh = Warehouse(spark, new_run_dir(spark, "pruned"))
    load_by_ledger_batches(Feed(spark, folder), wh)
    for_each(lambda target: wh.remove_old_versions(target, keep), wh.targets())
    return committed_versions(wh)
