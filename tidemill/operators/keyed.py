"""Per-key reductions over change rows: the newest change per key, any change
per key, version ties and missing versions.

Keys are the target's declared key columns, typed by its spec and compared as
typed values; NULL keys group together.  The newest row has the greatest
version (NULL lowest), then the greatest offset, pos, partition and topic, a
total order, so the choice repeats on every run.

The reduction is an aggregate of ``max(struct(order..., payload...))``, not a
window: Spark combines it map-side before the shuffle, so a hot key that holds
a large share of all changes is reduced to one row per task before it moves,
and no task ever holds all of a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.materialize import computed_once
from tidemill.functions.typing import by_type_sql, text_sql
from tidemill.operators.changes import with_spec
from tidemill.sources.specs import TableSpec

#: Tie-break after the version: later offset, then array position, partition, topic.
TIE_BREAK = ["offset", "pos", "partition", "topic"]


def json_key(values: Sequence[Column]) -> Column:
    """JSON array text of typed key values, e.g. ``[7]`` or ``[5,77]``; a NULL
    value is written ``null``."""
    pieces = []
    for v in values:
        j = F.to_json(F.array(v))
        pieces.append(j.substr(F.lit(2), F.length(j) - 2))
    return F.concat(F.lit("["), F.concat_ws(",", *pieces), F.lit("]"))


def with_key_and_version(rows: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Add ``row_key`` (JSON text of the typed keys, NULL if the target declares none),
    ``_key_has_null`` and ``version`` (typed) to rows that passed their checks."""
    key_types = [s.type_of(k) for s in specs.values() for k in s.key_columns]
    version_types = [s.type_of(s.version_column) for s in specs.values() if s.version_column]

    def json_text(t) -> str:  # of one typed value, without the array around it
        array = f"to_json(array(try_cast({text_sql('_row[k]')} AS {t.simpleString()})))"
        return f"substr({array}, 2, length({array}) - 2)"

    parts = by_type_sql("spec.fields[k]", key_types, json_text, "'null'")
    version = by_type_sql("spec.fields[spec.version]", version_types, lambda t: f"try_cast({text_sql('_row[spec.version]')} AS {t.simpleString()})", "CAST(NULL AS TIMESTAMP_NTZ)")
    added = {
        "row_key": F.when(F.size("spec.keys") > 0, F.expr(f"concat('[', array_join(transform(spec.keys, k -> {parts}), ','), ']')")),
        "_key_has_null": F.expr("exists(spec.keys, k -> _row[k] IS NULL)"),
        "version": F.expr(version),
    }
    return computed_once(with_spec(rows, specs, F.col("target")), added).drop("spec")


def latest_per_key(
    rows: DataFrame,
    group_cols: Sequence[str],
    version_col: str,
    payload_cols: Sequence[str],
    count_col: str | None = "n_changes",
    tie_break: Sequence[str] = TIE_BREAK,
) -> DataFrame:
    """One row per group: the newest by ``version_col`` (NULL lowest), then
    the greatest ``tie_break`` columns in order (by default offset, pos,
    partition, topic).  ``payload_cols`` are carried from the winning row;
    ``count_col`` counts the group's rows."""
    order = [F.col(version_col).alias("_o0")] + [F.col(c).alias(f"_o{i + 1}") for i, c in enumerate(tie_break)]
    payload = [F.col(c).alias(c) for c in payload_cols]
    aggs = [F.max(F.struct(*order, *payload)).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = rows.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col(f"_w.{c}").alias(c) for c in payload_cols]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def any_per_key(rows: DataFrame, group_cols: Sequence[str], payload_cols: Sequence[str], count_col: str = "n_changes") -> DataFrame:
    """One arbitrary row per group, the cheap form of deduplication, with the
    group's row count."""
    out = rows.groupBy(*group_cols).agg(
        F.any_value(F.struct(*[F.col(c) for c in payload_cols])).alias("_w"),
        F.count(F.lit(1)).alias(count_col),
    )
    return out.select(*group_cols, *[F.col(f"_w.{c}").alias(c) for c in payload_cols], count_col)


def version_ties(rows: DataFrame, group_cols: Sequence[str], version_col: str = "version") -> DataFrame:
    """Groups where two or more rows share the greatest non-NULL version.

    Rows are counted per group and version, then each group keeps its greatest
    version with the count.  Both steps combine map-side, so no task holds the
    rows of a frequent key.
    """
    counts = rows.where(F.col(version_col).isNotNull()).groupBy(*group_cols, version_col).agg(F.count(F.lit(1)).alias("tied"))
    top = counts.groupBy(*group_cols).agg(F.max(F.struct(version_col, "tied")).alias("_top"))
    return top.select(*group_cols, f"_top.{version_col}", "_top.tied").where(F.col("tied") >= 2)
