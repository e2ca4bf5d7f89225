"""Jobs that pair the stored member table with the feed's newest member
changes: survivors, pairings, full alignment, column patch, stale updates, and
the upsert itself (dry run, overwrite) plus compaction and monthly layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import merge
from tidemill.operators.targets import CHANGE, target_changes, winners
from tidemill.plans.common import MEMBER, Feed
from tidemill.plans.tables import orders_table_after_feed
from tidemill.session import new_run_dir, stored
from tidemill.sinks.keyed import seed, upsert
from tidemill.sinks.warehouse import Warehouse, month_of

KEY = ["id"]


def member_winners(feed: Feed) -> DataFrame:
    """The newest update of each member, one row an id; stored, as merges read it more than once."""
    spec = feed.specs[MEMBER]
    return stored(winners(target_changes(feed.status_rows, spec), spec), "winners")


def stored_rows_without_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stored members no update touches: the survivors of an upsert."""
    feed = Feed(spark, folder)
    return merge.survivors(feed.snapshot, member_winners(feed), KEY)


def stored_rows_with_update(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored member paired with its newest update, if any."""
    feed = Feed(spark, folder)
    p = merge.pair_with_update(feed.snapshot.select("id", "nickname", "updatetime"), member_winners(feed), KEY, ["nickname", "updatetime"])
    return p.select("id", "nickname", "updatetime", "new_nickname", "new_updatetime", "has_update")


def stored_rows_matching_update(spark: SparkSession, folder: str) -> DataFrame:
    """Only the stored members an update replaces, beside the new values."""
    feed = Feed(spark, folder)
    cols = ["nickname", "city", "updatetime"]
    m = merge.matching_update(feed.snapshot, member_winners(feed), KEY, cols)
    return m.select("id", "old_nickname", "new_nickname", "old_city", "new_city", "old_updatetime", "new_updatetime")


def snapshot_full_outer_align(spark: SparkSession, folder: str) -> DataFrame:
    """Stored members aligned with the newest versions, ids from either side."""
    feed = Feed(spark, folder)
    a = merge.align_full_outer(feed.snapshot, member_winners(feed), KEY, ["nickname", "updatetime"])
    return a.select("id", "in_old", "in_new", "old_nickname", "new_nickname", "old_updatetime", "new_updatetime")


def patch_member_keep_old_on_null(spark: SparkSession, folder: str) -> DataFrame:
    """Stored members patched column by column; a NULL never overwrites."""
    feed = Feed(spark, folder)
    return merge.patch_keep_old(feed.snapshot, member_winners(feed), KEY).select(*feed.snapshot.columns)


def stale_updates_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where the applied update is older than the stored row it replaced."""
    feed = Feed(spark, folder)
    stored = (
        feed.snapshot.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("updatetime").alias("stored_updatetime"))
        .where(F.col("stored_updatetime").isNotNull())
    )
    w = member_winners(feed).where(F.col("id").isNotNull()).select("id", F.col("updatetime").alias("applied_updatetime"))
    j = stored.join(w, KEY)
    return j.where(F.col("applied_updatetime").isNull() | (F.col("applied_updatetime") < F.col("stored_updatetime"))).select(
        "id", "stored_updatetime", "applied_updatetime"
    )


def upsert_member_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The merged member table exactly as the upsert would write it; nothing
    is written or deleted."""
    feed = Feed(spark, folder)
    return merge.merge_keyed(feed.snapshot, member_winners(feed), KEY)


def upsert_member_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's member updates into the stored member table and read it back.

    The merge becomes the table's next version: until it is committed, the version
    before is what readers see.
    """
    feed = Feed(spark, folder)
    spec = feed.specs[MEMBER]
    wh = Warehouse(spark, new_run_dir(spark, "upsert-member"))
    seed(wh, spec, feed.snapshot)
    updates = target_changes(feed.status_rows, spec).where(F.col(f"`{CHANGE}`.action") == "upsert")
    upsert(wh, spec, stored(updates, "updates"))
    return wh.read(MEMBER)


def compact_target_files(spark: SparkSession, folder: str, n_files: int = 4) -> DataFrame:
    """Rewrite a stored table into at most ``n_files`` files, same rows.

    The compacted copy is written as the table's next version, so readers
    never see a half-written table; ``repartition(n)`` balances file sizes.
    """
    feed = Feed(spark, folder)
    wh = Warehouse(spark, new_run_dir(spark, "compact"))
    path = wh.table_path(MEMBER)
    wh.write_version(path, feed.snapshot, 0)
    stored = wh.read_version(path, 0)
    wh.write_version(path, stored.repartition(int(n_files)), 1)
    return wh.read_version(path, wh.current_version(path))


def write_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loaded orders table partitioned by month of creation and
    report each partition written (read back from the written layout)."""
    wh = Warehouse(spark, new_run_dir(spark, "orders-by-month"))
    path = wh.table_path("retail.orders")
    rows = orders_table_after_feed(spark, folder).withColumn("part_month", month_of("createtime"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part_month")
        .parquet(path)
    )
    back = spark.read.schema(rows.schema).parquet(path)
    return back.groupBy("part_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
