"""Warehouse tables that survive replays and lost executors.

Layout under ``root``: ``<prefix><db>.db/<table>`` per target, plus
``quarantine`` and ``ledger``.  Two kinds of table:

* **Append-only** tables (inserts, quarantine, ledger) are partitioned by
  the batch (after any declared partition column) and written with dynamic
  partition overwrite: re-running a batch replaces exactly the partitions it
  wrote, so a replay leaves one copy and touches nothing else.
* **Keyed** tables are divided into buckets by a hash of their keys.  A batch writes
  the buckets that hold its keys to a fresh folder ``v=<version>`` and leaves the others
  where they are; then a file ``_commits/<version>-<batch>`` says where every bucket of
  the version lies.  Versions stay readable, the table being read is never the one being
  written, a batch cut off mid-write is redone, and one that committed is skipped.
  Many batches can be committed in one write.  Each row is then stored once, with the
  versions that have it, and a file ``_commits/<first>..<last>`` names the batches before the last.

A batch is named by the run it belongs to and its number there.  Every stream
checkpoint is a run of its own, so several of them can load one warehouse.

The last batch can be undone: one file in ``undone`` names it, and from then on no
reader sees what it wrote to any table.  Loaded again, it gets a new name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill import fs
from tidemill.functions.names import NAME_PATTERN

#: Partition column of append-only tables; no loadable field has this name.
BATCH_COLUMN = "_load-batch"
#: Partition column of keyed tables.
BUCKET_COLUMN = "_key-bucket"
#: Beside the rows of batches that were committed together: the version that brought a row, and the one that replaced it.
SINCE, UNTIL = "since version", "until version"
#: Comment of the views by which keyed tables can be queried.
VIEW_COMMENT = "Current version of a keyed table, kept by tidemill"
_SERIES = re.compile(r"\d+\.\.\d+$")
_PLAIN = re.compile(NAME_PATTERN.replace(r"\A", "^").replace(r"\z", "$"))


def month_of(col: str) -> F.Column:
    """``yyyy-MM`` of a timestamp column, NULL when it is NULL."""
    return F.date_format(F.col(col), "yyyy-MM")


def key_bucket(keys: Sequence[str], n: int) -> F.Column:
    """The bucket of a row with typed ``keys``, one of ``n``; without keys there is one bucket."""
    return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int") if keys else F.lit(0)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, prefix: str = "ods_", buckets: int = 8):
        """``buckets``: how many a new keyed table gets.  A batch rewrites at least one of
        them, so large tables want many."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.buckets = buckets
        self._made: set[str] = set()  # folders that this object created; only they are ever deleted

    # -- naming -----------------------------------------------------------
    def table_name(self, target: str) -> str:
        db, _, table = target.partition(".")
        if not (_PLAIN.match(db) and _PLAIN.match(table)):
            raise ValueError(f"not a loadable target name: {target!r}")
        return f"{self.prefix}{db}.{table}"

    def table_path(self, target: str) -> str:
        db, _, table = self.table_name(target).partition(".")
        return f"{self.root}/{db}.db/{table}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def consumed_path(self) -> str:
        """Runs of offsets that each batch loaded."""
        return f"{self.root}/consumed"

    @property
    def load_log_path(self) -> str:
        """Where the lines of every staged file went."""
        return f"{self.root}/load_log"

    def releases_path(self, target: str) -> str:
        """Rows of a target that were taken out of the quarantine again."""
        return f"{self.root}/releases/{target}"

    @property
    def positions_path(self) -> str:
        """Ledger of the positions that readers continue from, rewritten as a keyed table is."""
        return f"{self.root}/positions"

    def targets(self) -> list[str]:
        """Every target written so far, from the warehouse's folders, but those that only undone batches wrote."""
        databases = [d for d in fs.list_dir_names(self.spark, self.root) if d.startswith(self.prefix) and d.endswith(".db")]
        found = [f"{d[len(self.prefix) : -3]}.{t}" for d in databases for t in fs.list_dir_names(self.spark, f"{self.root}/{d}")]
        return [t for t in found if self.is_written(self.table_path(t))] if self.undone() else found

    def is_written(self, path: str) -> bool:
        return bool(self.versions(path)) if self.is_keyed(path) else self.has_appended(path)

    # -- undoing a batch --------------------------------------------------
    def undone(self) -> set[str]:
        """Names of the batches that were undone."""
        return {n for n in fs.list_file_names(self.spark, f"{self.root}/undone") if not n.endswith((".draft", ".crc"))}

    def undo(self, batch: str) -> None:
        """Take ``batch`` back from all tables, the quarantine and the ledger.

        They change together, since a single file says so.  Keyed tables return to the
        version before, so that must still exist, and no later batch may have been loaded into them.
        """
        for target in self.targets():
            path = self.table_path(target)
            commits = self.commits(path)
            if batch in list(commits.values())[:-1]:
                raise ValueError(f"{target} has later batches than {batch}; undo those first")
            if batch in commits.values() and any(s["last"] == max(commits) for s in self._series(path)):
                raise ValueError(f"{target} got {batch} in one write with earlier batches")
            if batch in commits.values() and self.manifest(path, max(commits)).get("after") not in (None, *commits):
                raise ValueError(f"{target} no longer has the version before {batch}")
        fs.write_text(self.spark, f"{self.root}/undone/{batch}", "")

    def attempt(self, batch: str) -> str:
        """The name under which ``batch`` is to be loaded: its own, or a new one after each undo."""
        undone, name, n = self.undone(), batch, 0
        while name in undone:
            n += 1
            name = f"{batch}.{n}"
        return name

    # -- append-only tables ---------------------------------------------------
    def append(self, path: str, df: DataFrame, batch: int | str, partition_by: str | None = None) -> None:
        """Append ``df`` as ``batch``; a second write of the same batch
        replaces the first."""
        parts = ([partition_by] if partition_by else []) + [BATCH_COLUMN]
        (
            df.withColumn(BATCH_COLUMN, F.lit(f"batch-{batch}"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(path)
        )

    def has_appended(self, path: str) -> bool:
        """Whether any batch brought rows; one without rows leaves an empty folder."""
        undone = self.undone()
        return bool(self.batch_folders(path, undone)) if undone else any("=" in name for name in fs.list_dir_names(self.spark, path))

    def batch_folders(self, path: str, but: Iterable[str] = ()) -> list[str]:
        """The folder of every batch (and declared partition) in an append-only table, without the batches ``but``."""
        inner = [n for n in fs.list_dir_names(self.spark, path) if "=" in n]
        skipped = {f"{BATCH_COLUMN}=batch-{b}" for b in but}
        if all(n.startswith(f"{BATCH_COLUMN}=") for n in inner):
            return [f"{path}/{n}" for n in inner if n not in skipped]
        return [folder for n in inner for folder in self.batch_folders(f"{path}/{n}", but)]

    def read_appended(self, path: str, schema: T.StructType | None = None, but: str | None = None) -> DataFrame:
        """All appended rows, without those of batch ``but``, whose files may be written anew meanwhile."""
        if not self.has_appended(path):
            if schema is None:
                raise FileNotFoundError(path)
            return self.spark.createDataFrame([], schema)
        undone = self.undone()
        folders = self.batch_folders(path, undone) if undone else [path]
        rows = self.spark.read.option("mergeSchema", "true").option("basePath", path).parquet(*folders)
        return (rows if but is None else rows.where(F.col(f"`{BATCH_COLUMN}`") != f"batch-{but}")).drop(BATCH_COLUMN)

    # -- keyed, versioned tables ---------------------------------------------
    def commits(self, path: str) -> dict[int, str]:
        """Batches by the version that each committed, oldest first, without undone ones."""
        undone = self.undone()
        return {version: batch for version, batch in self._all_commits(path).items() if batch not in undone}

    def _all_commits(self, path: str) -> dict[int, str]:
        names = self._commit_names(path)
        found = {int(n.partition("-")[0]): n.partition("-")[2] for n in names if not _SERIES.match(n)}
        for s in self._series(path, names):
            found |= s["batches"]
        return dict(sorted(found.items()))

    def _commit_names(self, path: str) -> list[str]:
        return [n for n in fs.list_file_names(self.spark, f"{path}/_commits") if not n.endswith((".draft", ".crc"))]

    def _series(self, path: str, names: list[str] | None = None) -> list[dict]:
        """Batches that were committed in one write with a later one, which is version ``last``.

        ``batches`` are those before it, by version; ``folder`` has the rows that were
        replaced meanwhile, in the buckets ``replaced``.  They count once ``last`` is committed.
        """
        names = self._commit_names(path) if names is None else names
        single = {int(n.partition("-")[0]) for n in names if not _SERIES.match(n)}
        found = []
        for n in names:
            if _SERIES.match(n) and int(n.partition("..")[2]) in single:
                s = json.loads(fs.read_text(self.spark, f"{path}/_commits/{n}"))
                found.append(s | {"name": n, "batches": {int(v): b for v, b in s["batches"].items()}})
        return found

    def _series_of(self, path: str, version: int) -> dict | None:
        return next((s for s in self._series(path) if version in s["batches"]), None)

    def versions(self, path: str) -> list[int]:
        """Committed versions, oldest first."""
        return list(self.commits(path))

    def has_committed(self, path: str, batch: str) -> bool:
        """Whether some version of the table already holds ``batch``."""
        return batch in self.commits(path).values()

    def version_path(self, path: str, version: int) -> str:
        return f"{path}/v={version:09d}"

    def current_version(self, path: str) -> int | None:
        return max(self.versions(path), default=None)

    def next_version(self, path: str) -> int:
        """The number for a new version; that of an undone one is not used again."""
        return max(self._all_commits(path), default=-1) + 1

    def manifest(self, path: str, version: int) -> dict:
        """``buckets`` (how many), ``schema``, ``after`` (the version before, if any), and ``at``:
        the version that wrote each bucket with rows."""
        commits, series = self.commits(path), self._series_of(path, version)
        if series is None:
            return self._manifest(path, version, commits[version])
        last = self._manifest(path, series["last"], self._all_commits(path)[series["last"]])
        own = {b for b, v in last["at"].items() if v == series["last"]} | {str(-1 - b) for b in series["replaced"]}
        return last | {"after": max((v for v in commits if v < version), default=None), "at": last["at"] | dict.fromkeys(own, version)}

    def _manifest(self, path: str, version: int, batch: str) -> dict:
        return json.loads(fs.read_text(self.spark, f"{path}/_commits/{version:09d}-{batch}"))

    def bucket_paths(self, path: str, version: int, buckets: Iterable[int] | None = None) -> list[str]:
        at = self.manifest(path, version)["at"]
        chosen = at if buckets is None else [str(b) for b in buckets if str(b) in at]
        return [f"{self.version_path(path, at[b])}/{BUCKET_COLUMN}={b}" for b in chosen]

    def read_version(self, path: str, version: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """A version of the table, or only some of its buckets."""
        series = self._series_of(path, version)
        if series:
            rows = self._series_rows(path, series, buckets)
            return rows.where((F.coalesce(SINCE, F.lit(version)) <= version) & (F.coalesce(UNTIL, F.lit(version + 1)) > version)).drop(SINCE, UNTIL)
        schema = T.StructType.fromJson(self.manifest(path, version)["schema"])
        paths = self.bucket_paths(path, version, buckets)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*paths).select(*[f"`{c}`" for c in schema.names])

    def _series_rows(self, path: str, series: dict, buckets: Iterable[int] | None = None) -> DataFrame:
        """Every row that some version of a series has, once, with the versions that brought and replaced it (if any)."""
        schema = T.StructType.fromJson(self.manifest(path, series["last"])["schema"]).add(SINCE, T.LongType()).add(UNTIL, T.LongType())
        replaced = [b for b in series["replaced"] if buckets is None or -1 - b in set(buckets)]
        paths = self.bucket_paths(path, series["last"], buckets) + [f"{path}/{series['folder']}/{BUCKET_COLUMN}={b}" for b in replaced]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def buckets_of(self, path: str, rows: DataFrame, keys: Sequence[str]) -> list[int]:
        """Buckets of a stored table that hold the typed ``keys`` of ``rows``."""
        n = self.manifest(path, self.current_version(path))["buckets"]
        return sorted(r.b for r in rows.select(key_bucket(keys, n).alias("b")).distinct().collect())

    def write_version(
        self,
        path: str,
        df: DataFrame,
        version: int,
        batch: str = "",
        keys: Sequence[str] = (),
        buckets: Iterable[int] | None = None,
        earlier: dict[int, str] | None = None,
    ) -> None:
        """Commit ``df`` as the table's ``version``.

        With ``buckets``, ``df`` holds all rows of those buckets, and the others stay as
        the version before has them.

        With ``earlier``, batches by version, those are committed too.  ``df`` then also has
        the rows that they brought and a later one replaced, and says so in :data:`SINCE`
        and :data:`UNTIL`.
        """
        current = self.current_version(path)
        before = self.manifest(path, current) if current is not None and buckets is not None else {"at": {}}
        n = before.get("buckets") or (self.buckets if keys else 1)
        bucket = key_bucket(keys, n)
        if earlier:  # replaced rows lie apart, in buckets from -1 downwards
            bucket = F.when(F.col(UNTIL).isNull(), bucket).otherwise(-1 - bucket)
        rows = df.withColumn(BUCKET_COLUMN, bucket)
        if keys:
            rows = rows.hint("rebalance", F.col(BUCKET_COLUMN))  # files of a good size, however large a bucket is
        if not fs.exists(self.spark, self.version_path(path, version)):
            self._made.add(self.version_path(path, version))
        rows.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(self.version_path(path, version))
        written = self._buckets_in(self.version_path(path, version))
        at = {b: v for b, v in before["at"].items() if int(b) not in set(buckets or ())} | {str(b): version for b in written if b >= 0}
        if earlier:
            self._write_series(path, {"last": version, "batches": earlier, "folder": f"v={version:09d}", "replaced": [b for b in written if b < 0]})
        manifest = {"buckets": n, "schema": df.drop(SINCE, UNTIL).schema.jsonValue(), "after": current, "at": at}
        fs.write_text(self.spark, f"{path}/_commits/{version:09d}-{batch}", json.dumps(manifest))

    def _buckets_in(self, folder: str) -> list[int]:
        return [int(name.partition("=")[2]) for name in fs.list_dir_names(self.spark, folder) if "=" in name]

    def _write_series(self, path: str, series: dict) -> None:
        fs.write_text(self.spark, f"{path}/_commits/{min(series['batches']):09d}..{series['last']:09d}", json.dumps(series))

    def _series_counts(self, path: str, series: dict) -> dict[int, int]:
        """Rows in each version of a series, from how many rows every version brought and replaced."""
        first = min(series["batches"])
        steps = F.array(F.struct(F.greatest(SINCE, F.lit(first)).alias("v"), F.lit(1).alias("n")), F.struct(F.col(UNTIL).alias("v"), F.lit(-1).alias("n")))
        change = dict(self._series_rows(path, series).select(F.inline(steps)).where("v IS NOT NULL").groupBy("v").agg(F.sum("n")).collect())
        return dict(zip(sorted(series["batches"]), accumulate(change.get(v, 0) for v in sorted(series["batches"]))))

    def history(self, target: str) -> DataFrame:
        """Every committed version of a keyed target: ``version``, ``batch`` and ``n_rows``.

        Each stored row is counted once or twice, however many versions share it.
        """
        path = self.table_path(target)
        commits = self.commits(path)
        in_series = {v: n for s in self._series(path) for v, n in self._series_counts(path, s).items()}
        manifests = {v: self.manifest(path, v)["at"] for v in commits if v not in in_series}
        places = {(b, v) for at in manifests.values() for b, v in at.items()}
        counts = {}
        if places:
            files = [f"{self.version_path(path, v)}/{BUCKET_COLUMN}={b}" for b, v in sorted(places)]
            rows = self.spark.read.option("basePath", path).parquet(*files)
            counts = {(str(r.b), int(r.v)): r.n for r in rows.groupBy(F.col(f"`{BUCKET_COLUMN}`").alias("b"), "v").agg(F.count("*").alias("n")).collect()}
        n_rows = in_series | {v: sum(counts.get(place, 0) for place in at.items()) for v, at in manifests.items()}
        found = [(v, batch, n_rows[v]) for v, batch in commits.items()]
        return self.spark.createDataFrame(found, "version bigint, batch string, n_rows bigint")

    def remove_old_versions(self, target: str, keep: int = 3) -> list[int]:
        """Delete all but the ``keep`` newest versions of a keyed target, with every stored bucket that none of those needs.

        Returns the versions removed.  Only versions that this object wrote are deleted, so
        one that loads for a long time cleans up after itself and leaves other writers'
        data alone.  Commits go first: a removal that is cut off leaves no version half
        readable, and the next one deletes the buckets left over.  Readers of removed
        versions fail, so let ``keep`` cover the batches that a long query may span.
        """
        if keep < 1:
            raise ValueError("the current version cannot be removed")
        path = self.table_path(target)
        everything, kept, series = self._all_commits(path), set(self.versions(path)[-keep:]), self._series(path)
        home = {v: s["last"] for s in series for v in s["batches"]}  # the version whose folder holds it
        removed = [v for v in everything if v not in kept and self.version_path(path, home.get(v, v)) in self._made]
        for s in series:
            self._shorten_series(path, s, set(removed))
        for v in removed:
            if v not in home:
                fs.delete(self.spark, f"{path}/_commits/{v:09d}-{everything[v]}")
        series = self._series(path)
        left = {v: batch for v, batch in self._all_commits(path).items() if not any(v in s["batches"] for s in series)}
        needed = {(int(b), v) for w in left for b, v in self._manifest(path, w, left[w])["at"].items()}
        needed |= {(b, s["last"]) for s in series if s["folder"] == f"v={s['last']:09d}" for b in s["replaced"]}
        for v in range(max(everything, default=-1) + 1):  # later folders are being written
            folder = self.version_path(path, v)
            if folder not in self._made:
                continue
            buckets = self._buckets_in(folder)
            unused = [b for b in buckets if (b, v) not in needed]
            if v not in left and len(unused) == len(buckets):
                fs.delete(self.spark, folder)
                self._made.discard(folder)
                continue
            for b in unused:
                fs.delete(self.spark, f"{folder}/{BUCKET_COLUMN}={b}")
        for folder in [f for f in list(self._made) if f.startswith(f"{path}/replaced-") and f not in {f"{path}/{s['folder']}" for s in series}]:
            fs.delete(self.spark, folder)
            self._made.discard(folder)
        return removed

    def _shorten_series(self, path: str, series: dict, removed: set[int]) -> None:
        """Take the versions ``removed`` out of a series; replaced rows that the others need are stored anew."""
        left = {v: batch for v, batch in series["batches"].items() if v not in removed}
        if len(left) == len(series["batches"]):
            return
        if left:
            first, folder = min(left), f"replaced-{min(left):09d}-{series['last']:09d}"
            old = [f"{path}/{series['folder']}/{BUCKET_COLUMN}={b}" for b in series["replaced"]]
            if old:
                self._made.add(f"{path}/{folder}")
                rows = self.spark.read.option("basePath", f"{path}/{series['folder']}").parquet(*old).where(F.col(UNTIL) > first)
                rows.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(f"{path}/{folder}")
            self._write_series(path, series | {"batches": left, "folder": folder, "replaced": self._buckets_in(f"{path}/{folder}")})
        fs.delete(self.spark, f"{path}/_commits/{series['name']}")

    # -- any table --------------------------------------------------------
    def is_keyed(self, path: str) -> bool:
        return "_commits" in fs.list_dir_names(self.spark, path)

    def read(self, target: str) -> DataFrame:
        """Current contents of a target table."""
        path = self.table_path(target)
        if self.is_keyed(path):
            v = self.current_version(path)
            if v is None:
                raise FileNotFoundError(path)
            return self.read_version(path, v)
        return self.read_appended(path)

    def partition_columns(self, path: str) -> list[str]:
        """What an append-only table is divided by, outermost first."""
        columns = []
        while inner := [n for n in fs.list_dir_names(self.spark, path) if "=" in n]:
            columns.append(inner[0].partition("=")[0])
            path = f"{path}/{inner[0]}"
        return columns

    def register(self, target: str) -> str:
        """Make the target's current data queryable as ``<prefix><db>.<table>``,
        creating the database if absent; returns that name.

        Append-only targets become external tables, keyed ones views of their current
        version; defining them anew touches no data.  Whatever else has that name is left alone.
        """
        name, path = self.table_name(target), self.table_path(target)
        db = name.split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
        known = self.spark.catalog.getTable(name) if self.spark.catalog.tableExists(name) else None
        if known and not (known.tableType == "EXTERNAL" or known.tableType == "VIEW" and known.description == VIEW_COMMENT):
            raise ValueError(f"{name} exists and is not kept by this warehouse")
        if known:
            self.spark.sql(f"DROP {'VIEW' if known.tableType == 'VIEW' else 'TABLE'} {name}")
        schema = self.read(target).schema
        if self.is_keyed(path):
            files = self.bucket_paths(path, self.current_version(path))
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
            none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
            source = f"SELECT {columns} FROM parquet.`{path}/{{{','.join(f[len(path) + 1 :] for f in files)}}}`" if files else f"SELECT {none} WHERE false"
            self.spark.sql(f"CREATE VIEW {name} COMMENT '{VIEW_COMMENT}' AS {source}")
            return name
        parts = self.partition_columns(path)
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name not in parts] + [f"`{p}` string" for p in parts]
        by = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        self.spark.sql(f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet {by} LOCATION '{path}'")
        if parts:
            self.spark.catalog.recoverPartitions(name)
            self._forget_undone(name)
        return name

    def _forget_undone(self, name: str) -> None:
        """Take the partitions of undone batches out of a catalog table; their files stay."""
        undone = {f"batch-{b}" for b in self.undone()}
        for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect() if undone else []:
            values = dict(p.split("=", 1) for p in r.partition.split("/"))
            if values[BATCH_COLUMN] in undone:
                text = lambda v: "null" if v in ("null", "__HIVE_DEFAULT_PARTITION__") else f"'{v}'"
                self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({', '.join(f'`{c}` = {text(v)}' for c, v in values.items())})")
