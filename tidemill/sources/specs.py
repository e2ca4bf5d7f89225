"""Table specs: what each warehouse target declares.

A spec names the target ``<db>.<table>``, its key columns, its version column,
an optional partition column and the Spark DDL of the typed row.  Specs are
configuration, one row per target table, so they are brought to the driver to
shape the plan (one typed projection per target).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    target: str
    db_name: str
    table_name: str
    key_columns: tuple[str, ...]
    version_column: str | None
    partition_column: str | None
    schema: T.StructType
    #: False for a spec made up from the fields seen, whose values stay text.
    declared: bool = True

    @property
    def upsertable(self) -> bool:
        """Updates can be merged only when keys and a version are declared."""
        return bool(self.key_columns) and self.version_column is not None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, name: str) -> T.DataType:
        return self.schema[name].dataType


def parse_ddl(ddl: str) -> T.StructType:
    """Parse ``"id BIGINT, name STRING"`` into a StructType."""
    return T._parse_datatype_string(ddl)


def load_specs(specs: DataFrame) -> dict[str, TableSpec]:
    """Collect the spec table, keyed by target."""
    out: dict[str, TableSpec] = {}
    for r in specs.collect():
        out[r["target"]] = TableSpec(
            target=r["target"],
            db_name=r["db_name"],
            table_name=r["table_name"],
            key_columns=tuple(r["key_columns"] or ()),
            version_column=r["version_column"],
            partition_column=r["partition_column"],
            schema=parse_ddl(r["schema_ddl"]),
        )
    return out


def specs_table(spark: SparkSession, specs: dict[str, TableSpec]) -> DataFrame:
    """What rows are checked against, one row a target: ``spec_target`` and ``spec``
    with the type of every field, the keys, the version column and whether updates apply."""
    rows = [(t, ({f.name: f.dataType.simpleString() for f in s.schema}, list(s.key_columns), s.version_column, s.upsertable)) for t, s in sorted(specs.items())]
    return spark.createDataFrame(rows, "spec_target string, spec struct<fields:map<string,string>, keys:array<string>, version:string, upsertable:boolean>")


def string_spec(target: str, fields: list[str]) -> TableSpec:
    """A spec for a target that declares none: every field seen, as text."""
    db, _, table = target.partition(".")
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return TableSpec(target, db, table, (), None, None, schema, declared=False)
