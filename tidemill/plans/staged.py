"""Jobs over staged change rows: route keys, duplicate files, the backlog
inventory and the backlog load."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.functions.names import split_route_key
from tidemill.operators.inference import column_names, infer_columns, inferred_value
from tidemill.operators.staged import dispatch_staged
from tidemill.plans.common import STAGED_TABLE, Feed
from tidemill.session import new_run_dir, stored
from tidemill.sinks.warehouse import Warehouse


def split_keys(staged: DataFrame) -> DataFrame:
    g = staged.groupBy("route").agg(F.count(F.lit(1)).alias("n_lines"))
    n, db, tbl, op = split_route_key(F.col("route"))
    return g.select("route", n.alias("n_parts"), db.alias("database"), tbl.alias("table"), op.alias("op"), "n_lines")


def split_staged_route_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged route key split back into database, table and operation."""
    return split_keys(Feed(spark, folder).table(STAGED_TABLE))


#: So many line numbers are sorted together.
_BLOCK = 4096


def numbered_lines(staged: DataFrame) -> DataFrame:
    """``staged`` with ``_n``, each line's place in its file (from 1) by ``line_no``.

    Lines are numbered within blocks of line numbers, to which the lines of earlier
    blocks are added, so a file of any length is sorted by many tasks.
    """
    keys = ["route", "file_name", "_block"]
    lines = staged.withColumn("_block", F.floor(F.col("line_no") / _BLOCK))
    earlier = Window.partitionBy("route", "file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"))
    before = blocks.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    placed = lines.withColumn("_in_block", F.row_number().over(Window.partitionBy(*keys).orderBy("line_no", "line")))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    return placed.join(before, same).select(*staged.columns, (F.col("_before") + F.col("_in_block")).alias("_n"))


def duplicate_files(staged: DataFrame) -> DataFrame:
    """Groups of two or more files of one route with equal content (their
    lines in order).  A file's content is compared by its line count and the
    combined SHA-256 digests of its numbered lines, so no row holds a file."""
    marked = F.concat(F.col("_n").cast("string"), F.when(F.col("line").isNull(), "-").otherwise(F.concat(F.lit("+"), "line")))
    digests = numbered_lines(staged).withColumn("_digest", F.sha2(marked, 256))
    parts = [f"_part{i}" for i in range(4)]
    per_file = digests.groupBy("route", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("file_time").alias("file_time"),
        *(F.bit_xor(F.conv(F.substring("_digest", 1 + 15 * i, 15), 16, 10).cast("bigint")).alias(p) for i, p in enumerate(parts)),
    )
    g = per_file.groupBy("route", "n_lines", *parts).agg(
        F.array_sort(F.collect_list("file_name")).alias("file_names"),
        F.min("file_time").alias("first_time"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.where(F.col("_n") >= 2).select("route", "file_names", "n_lines", "first_time")


def staged_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files whose lines repeat another file of the same route."""
    return duplicate_files(Feed(spark, folder).table(STAGED_TABLE))


def load_staged_inserts_inferred(spark: SparkSession, folder: str, prefix: str = "staged_") -> DataFrame:
    """Load staged inserts into tables made from the columns and types that their lines
    show, whatever a spec declares; each column with its type and how many rows fill it."""
    lines = dispatch_staged(Feed(spark, folder).table(STAGED_TABLE), {}).where(F.col("action") == "append")
    rows = stored(lines.select("target", "_row"), "inserts")
    columns: dict[str, dict[str, str]] = {}
    for r in infer_columns(rows).orderBy("target", "field").collect():  # the schemas of the tables
        columns.setdefault(r.target, {})[r.field] = r.data_type
    wh, reports = Warehouse(spark, new_run_dir(spark, "inferred"), prefix), []
    for target, fields in columns.items():
        names = column_names(list(fields))
        own = rows.where(F.col("target") == target).select(*[inferred_value(f, t).alias(names[f]) for f, t in fields.items()])
        wh.append(wh.table_path(target), own, 0)
        table = spark.table(wh.register(target))
        counts = table.agg(F.count("*").alias("n"), *[F.count(F.col(f"`{names[f]}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        report = [
            F.struct(F.lit(f).alias("column_name"), F.lit(table.schema[names[f]].dataType.simpleString()).alias("data_type"), F.col("n").alias("n_rows"), F.col(f"c{i}").alias("n_filled"))
            for i, f in enumerate(fields)
        ]
        reports.append(counts.select(F.lit(target).alias("target"), F.inline(F.array(*report))))
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], "target string, column_name string, data_type string, n_rows bigint, n_filled bigint")


def inventory(staged: DataFrame) -> DataFrame:
    """Per route: files, lines, empty lines, oldest and newest file time."""
    return staged.groupBy("route").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("line") == "", 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.min("file_time").alias("oldest_file"),
        F.max("file_time").alias("newest_file"),
    )


#: Reference SQL (DuckDB): route keys split at every hyphen.
STAGED_ROUTE_PARTS = """
SELECT route,
       CAST(len(string_split(route, '-')) AS INTEGER) AS n_parts,
       CASE WHEN len(string_split(route, '-')) = 3 THEN string_split(route, '-')[1] END AS database,
       CASE WHEN len(string_split(route, '-')) = 3 THEN string_split(route, '-')[2] END AS "table",
       CASE WHEN len(string_split(route, '-')) = 3 THEN string_split(route, '-')[3] END AS op,
       count(*) AS n_lines
FROM staged_lines
GROUP BY route
"""
