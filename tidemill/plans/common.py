"""The shared front of every job: records, parsed envelopes, change rows with
their actions and typing status.  Each step is a lazy DataFrame, so a job pays
only for what it uses and Catalyst prunes the rest."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.envelope import parse_envelopes
from tidemill.operators.changes import dispatch_actions, explode_change_rows, with_status
from tidemill.operators.keyed import with_key_and_version
from tidemill.sources.feed import distinct_records, read_feed
from tidemill.sources.specs import TableSpec, load_specs
from tidemill.sources.tables import read_table

FEED_TABLE = "change_messages"
SPECS_TABLE = "table_specs"
SNAPSHOT_TABLE = "member_snapshot"
LEDGER_TABLE = "offset_log"
COMMITS_TABLE = "group_commits"
STAGED_TABLE = "staged_lines"
MEMBER = "crm.member"


class Feed:
    """Lazy views of one change feed and its table specs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        records: DataFrame | None = None,
        specs: dict[str, TableSpec] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._records = records
        if specs is not None:
            self.__dict__["specs"] = specs

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_feed(self.spark, f"{self.folder}/{FEED_TABLE}.parquet")

    @cached_property
    def records(self) -> DataFrame:
        return self._records if self._records is not None else distinct_records(self.raw)

    def distinct(self, *cols: str) -> DataFrame:
        """Distinct records projected to their position and ``cols``.

        Copies at one position are identical, so removing duplicates after the
        projection equals removing them first, and the scan reads only these
        columns."""
        if self._records is not None:
            return self._records.select("topic", "partition", "offset", *cols)
        return self.raw.select("topic", "partition", "offset", *cols).distinct()

    @cached_property
    def specs(self) -> dict[str, TableSpec]:
        return load_specs(self.table(SPECS_TABLE))

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_envelopes(self.records)

    @cached_property
    def changes(self) -> DataFrame:
        return explode_change_rows(self.parsed)

    @cached_property
    def dispatched(self) -> DataFrame:
        return dispatch_actions(self.parsed, self.specs)

    @cached_property
    def status_rows(self) -> DataFrame:
        return with_status(self.dispatched, self.specs)

    @cached_property
    def keyed_rows(self) -> DataFrame:
        """Upsert rows that typed cleanly, with ``row_key`` and ``version``."""
        from pyspark.sql import functions as F

        ups = self.status_rows.where((F.col("action") == "upsert") & (F.col("status") == "ok"))
        return with_key_and_version(ups, self.specs)

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.table(SNAPSHOT_TABLE)
