"""Applying changes to stored tables: partitions by month, and upserts that rewrite only the buckets with changed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.changes import LOCATION, loadable, with_status
from tidemill.operators.keyed import json_key
from tidemill.operators.staged import dispatch_staged
from tidemill.operators.merge import merge_batches
from tidemill.operators.targets import CHANGE, load_target, target_changes, winners
from tidemill.sinks.warehouse import SINCE, UNTIL, Warehouse, month_of
from tidemill.sources.specs import TableSpec

PART_COLUMN = "part_month"
#: Row counts beside a target's own columns; no declared column has a blank in its name.
ROWS = "row counts"


def with_partition(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, str | None]:
    """Add the month partition of the spec's partition column, if any.  Keyed tables have buckets instead."""
    if not spec.partition_column:
        return rows, None
    return rows.withColumn(PART_COLUMN, month_of(spec.partition_column)), PART_COLUMN


def seed(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Start a keyed target from existing rows (version 0), unless it has a committed version."""
    path = warehouse.table_path(spec.target)
    if not warehouse.versions(path):
        warehouse.write_version(path, rows, warehouse.next_version(path), keys=spec.key_columns)


def widened(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with the columns that the spec has gained since, all NULL."""
    return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name not in rows.columns])


def upsert(warehouse: Warehouse, spec: TableSpec, changes: DataFrame, batch: str = "") -> None:
    """Commit a version of the target after its :func:`~tidemill.operators.targets.target_changes`.

    Only the buckets that hold keys of ``changes`` are read and written.  A batch that
    has committed is skipped.  ``changes`` are read several times: store or persist them.
    """
    path = warehouse.table_path(spec.target)
    if batch and warehouse.has_committed(path, batch):
        return
    current = warehouse.current_version(path)
    buckets = stored = None
    if current is not None:
        buckets = warehouse.buckets_of(path, changes, spec.key_columns)
        stored = widened(warehouse.read_version(path, current, buckets), spec)
    warehouse.write_version(path, load_target(changes, spec, stored), warehouse.next_version(path), batch, spec.key_columns, buckets)


def upsert_batches(warehouse: Warehouse, spec: TableSpec, changes: DataFrame) -> None:
    """Apply many batches to the target, one on top of the other, and commit a version after each.

    ``changes`` are :func:`~tidemill.operators.targets.target_changes` whose last tie-break
    is ``number``, the batch.  All versions are written at once, each row once, so thousands
    of batches take as many Spark jobs as one.  Batches up to the last committed one are skipped.
    """
    path, number = warehouse.table_path(spec.target), F.col(f"`{CHANGE}`.number")
    numbers = sorted(r.n for r in changes.select(number.alias("n")).distinct().collect())  # one row a batch
    done = set(warehouse.commits(path).values())
    last_done = max((n for n in numbers if str(n) in done), default=-1)
    numbers = [n for n in numbers if n > last_done]
    if not numbers:
        return
    first = warehouse.next_version(path) - numbers[0]
    own = changes.where(number > last_done).withColumn(SINCE, (number + first).cast("bigint"))
    rows = own.where(F.col(f"`{CHANGE}`.action") == "append").select(SINCE, *spec.columns)
    current, buckets = warehouse.current_version(path), None
    if current is not None:
        buckets = warehouse.buckets_of(path, own, spec.key_columns)
        stored = widened(warehouse.read_version(path, current, buckets), spec)
        rows = rows.unionByName(stored.select(F.lit(None).cast("bigint").alias(SINCE), *spec.columns))
    table = merge_batches(rows, winners(own, spec, [SINCE]), spec.key_columns, SINCE, UNTIL)
    versions = {first + n: str(n) for n in numbers}
    last = max(versions)
    warehouse.write_version(path, table, last, versions.pop(last), spec.key_columns, buckets, versions)


def release_quarantined(warehouse: Warehouse, spec: TableSpec, reason: str) -> None:
    """Load the rows of a keyed target that were set aside for ``reason`` and now pass the checks of ``spec``.

    They count as one further batch.  It is written down before it is loaded, so each
    row is released once: a run that was cut off is finished by the next one, and rows
    that still fail stay in the quarantine.
    """
    wh, path = warehouse, warehouse.releases_path(spec.target)

    def load(number: int) -> None:
        rows = wh.read_appended(path).where(F.col("release") == number)
        status = with_status(dispatch_staged(rows, {spec.target: spec}), {spec.target: spec})
        upsert(wh, spec, target_changes(status, spec), f"release-{number}")

    done = 0
    aside = wh.read_appended(wh.quarantine_path).where((F.col("reason") == reason) & F.col("route").startswith(spec.target.replace(".", "-") + "-"))
    if wh.has_appended(path):
        released = wh.read_appended(path)
        done = released.agg(F.max("release")).first()[0]
        load(done)  # skipped if it was committed
        aside = aside.join(released.select(*LOCATION), LOCATION, "left_anti")
    status = with_status(dispatch_staged(aside.drop("reason").withColumnRenamed("payload", "line"), {spec.target: spec}), {spec.target: spec})
    fit = loadable(status).select(*LOCATION, "route", "line", F.lit(done + 1).alias("release"))
    wh.append(path, fit, done + 1)
    if not wh.read_appended(path).where(F.col("release") == done + 1).isEmpty():
        load(done + 1)


def changed_keys(warehouse: Warehouse, spec: TableSpec, before: int | None, after: int) -> DataFrame:
    """Keys whose rows differ between two versions of a keyed target, with their row counts in each.

    Only buckets that were written in between are read.  Rows are compared with all their
    columns and as often as they occur; keys that hold a NULL are left out.
    """
    path, keys = warehouse.table_path(spec.target), list(spec.key_columns)
    places = [warehouse.manifest(path, v)["at"] if v is not None else {} for v in (before, after)]
    buckets = [int(b) for b in {**places[0], **places[1]} if places[0].get(b) != places[1].get(b)]
    side = lambda v, *n: widened(warehouse.read_version(path, v, buckets), spec).select(*spec.columns, F.struct(F.lit(n[0]).alias("before"), F.lit(n[1]).alias("after")).alias(ROWS))
    both = side(after, 0, 1) if before is None else side(before, 1, 0).unionByName(side(after, 0, 1))
    counts = lambda: [F.sum(f"`{ROWS}`.{n}").alias(n) for n in ("before", "after")]
    rows = both.dropna(subset=keys).groupBy(*spec.columns).agg(F.struct(*counts()).alias(ROWS))
    differ = F.bool_or(F.col(f"`{ROWS}`.before") != F.col(f"`{ROWS}`.after"))
    per_key = rows.groupBy(F.struct(*keys).alias("key")).agg(*counts(), differ.alias("differ")).where("differ")
    return per_key.select(json_key([F.col(f"key.{k}") for k in keys]).alias("row_key"), F.col("before").alias("n_before"), F.col("after").alias("n_after"))
