"""Erasing rows for good: from the current data of a warehouse and from all that it keeps of earlier data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.session import stored
from tidemill.sinks.warehouse import Warehouse

#: What a row is erased by, beside its own columns; no declared column has a blank in its name.
ERASED = "erased by"
#: The folder of a row's batch, likewise.
PLACE = "stored in"


def _split(rows: DataFrame, held: Sequence[Column], ids: DataFrame, how: str) -> DataFrame:
    """Rows of which one of the ``held`` values is in ``ids`` (``left_semi``), or none is (``left_anti``)."""
    by = ids.select(F.col(ids.columns[0]).alias(ERASED))
    out = rows
    if how == "left_anti":
        for value in held:
            out = out.withColumn(ERASED, value).join(by, ERASED, how).drop(ERASED)
        return out
    values = F.array_distinct(F.array(*held))  # a row is in the result once for each value that matches
    return out.withColumn(ERASED, F.explode(values)).join(by, ERASED, how).drop(ERASED)


def erase_keyed(warehouse: Warehouse, target: str, keys: Sequence[str], held: Column, ids: DataFrame) -> None:
    """Erase the rows of a keyed target whose value ``held`` is in ``ids``, and every older version.

    Only buckets with such rows are written anew.  The new version goes under the name of
    the last batch, which therefore still counts as loaded.
    """
    wh, path = warehouse, warehouse.table_path(target)
    current = wh.current_version(path)
    buckets = wh.buckets_of(path, _split(wh.read_version(path, current), [held], ids, "left_semi"), keys)
    if buckets:
        rest = _split(wh.read_version(path, current, buckets), [held], ids, "left_anti")
        wh.write_version(path, rest, wh.next_version(path), wh.commits(path)[current], keys, buckets)
    wh.remove_old_versions(target, keep=1)
    if len(wh.versions(path)) > 1:
        raise RuntimeError(f"{target} has older versions that this run did not write; they may still hold erased rows")


def erase_appended(warehouse: Warehouse, path: str, held: Sequence[Column], ids: DataFrame) -> None:
    """Erase the rows of an append-only table of which one of the ``held`` values is in ``ids``.

    Only the batches with such rows are written anew, undone ones included; the rows that
    stay are first written elsewhere.  A batch that loses all its rows leaves an empty file.
    """
    spark, depth = warehouse.spark, len(warehouse.partition_columns(path))
    read = lambda *folders: spark.read.option("mergeSchema", "true").option("basePath", path).parquet(*folders)
    place = F.regexp_extract("_metadata.file_path", f"((/[^/]*){{{depth}}})/[^/]*$", 1)  # the batch's folder below path
    hit = {r[PLACE] for r in _split(read(path).withColumn(PLACE, place), held, ids, "left_semi").select(f"`{PLACE}`").distinct().collect()}
    if not hit:
        return
    rest = stored(_split(read(*[path + p for p in sorted(hit)]).withColumn(PLACE, place), held, ids, "left_anti"), "kept")
    left = {r[PLACE] for r in rest.select(f"`{PLACE}`").distinct().collect()}
    parts = warehouse.partition_columns(path)
    rest = rest.drop(PLACE)
    rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    for emptied in sorted(hit - left):
        rest.drop(*parts).limit(0).write.mode("overwrite").parquet(path + emptied)
