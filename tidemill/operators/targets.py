"""Typed rows of one target and the rules that load a batch into it.

A batch loads a target in two steps: every append row is added (repeats kept),
then the newest upsert per key replaces every stored or appended row with that
key, or is added.  Targets without keys and a version only append.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.typing import value_sql
from tidemill.operators.changes import LOCATION, loadable
from tidemill.operators.keyed import TIE_BREAK, latest_per_key
from tidemill.operators.merge import merge_keyed
from tidemill.sources.specs import TableSpec, string_spec


#: Beside a target's own columns, where its change rows come from; no declared column has a blank in its name.
CHANGE = "feed change"


def fields_seen(rows: DataFrame, target: str) -> list[str]:
    """Field names of the rows of a target without a spec, in the order in which the
    source first has them (then by how many rows do, and by name).  Collected to the driver: the result is a
    schema, one entry per distinct field name."""
    names = rows.where(F.col("target") == target).select(F.posexplode("fields").alias("i", "field"))
    return [r["field"] for r in names.groupBy("field").agg(F.min("i").alias("i"), F.count("*").alias("n")).orderBy("i", F.desc("n"), "field").collect()]


def spec_for(specs: dict[str, TableSpec], rows: DataFrame, target: str) -> TableSpec:
    """The declared spec, or an all-text spec of the fields seen."""
    return specs.get(target) or string_spec(target, fields_seen(rows, target))


def carried_name(column: str, spec: TableSpec) -> str:
    """What a feed position column is called beside the target's own columns."""
    return f"feed {column}" if column in spec.columns else column


def typed_rows(status_rows: DataFrame, spec: TableSpec, action: str | tuple, with_location: bool | list = False) -> DataFrame:
    """A target's loadable rows of one action (or several), typed by its spec."""
    rows = loadable(status_rows).where((F.col("target") == spec.target) & F.col("action").isin(*([action] if isinstance(action, str) else action)))
    carried = with_location if isinstance(with_location, list) else (LOCATION + ["timestamp"] if with_location else [])
    extra = [F.col(c).alias(carried_name(c, spec)) for c in carried]
    return rows.select(*extra, *[F.expr(value_sql(f.name, f.dataType)).alias(f.name) for f in spec.schema.fields])


def target_changes(status_rows: DataFrame, spec: TableSpec, tie_break: Sequence[str] = TIE_BREAK) -> DataFrame:
    """All loadable rows of a target in one pass: its columns, and :data:`CHANGE` with
    their action and the columns that order equal versions."""
    rows = loadable(status_rows).where(F.col("target") == spec.target)
    return rows.select(F.struct("action", *tie_break).alias(CHANGE), *[F.expr(value_sql(f.name, f.dataType)).alias(f.name) for f in spec.schema.fields])


def winners(changes: DataFrame, spec: TableSpec, each: Sequence[str] = ()) -> DataFrame:
    """The newest upsert row per key (and per value of the columns ``each``) among :func:`target_changes`."""
    order = [f"`{CHANGE}`.{f.name}" for f in changes.schema[CHANGE].dataType.fields if f.name != "action"]
    keys = list(spec.key_columns)
    upserts = changes.where(F.col(f"`{CHANGE}`.action") == "upsert")
    newest = latest_per_key(upserts, [*each, *keys], spec.version_column, [c for c in spec.columns if c not in keys], None, order)
    return newest.select(*each, *spec.columns)


def load_target(changes: DataFrame, spec: TableSpec, stored: DataFrame | None) -> DataFrame:
    """``stored`` after a batch's :func:`target_changes` are applied."""
    appends = changes.where(F.col(f"`{CHANGE}`.action") == "append").select(*spec.columns)
    base = appends if stored is None else stored.select(*spec.columns).unionByName(appends)
    return merge_keyed(base, winners(changes, spec), spec.key_columns) if spec.upsertable else base
