"""From parsed envelopes to change rows, their actions and their typing status.

Each element of an envelope's ``data`` array is one change row, located by
``(topic, partition, offset, pos)``.  Every change row gets exactly one action:

1. malformed record -> quarantine ``malformed`` (one row per record, ``pos`` NULL)
2. database or table NULL -> quarantine ``missing_name``
3. database or table empty or not a plain identifier -> quarantine ``bad_name``
4. element not a JSON object -> quarantine ``bad_row``
5. op exactly ``INSERT`` -> append
6. op exactly ``UPDATE`` and the target declares keys and a version -> upsert
7. op exactly ``UPDATE`` otherwise -> quarantine ``no_key``
8. any other op -> quarantine ``unsupported_op``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.envelope import MISSING, cell_text, decode_payload, element_json, route_key, row_cells, source_time
from tidemill.functions.materialize import computed_once
from tidemill.functions.names import name_status
from tidemill.functions.typing import by_type_sql, converts_sql
from tidemill.sources.specs import TableSpec, specs_table

LOCATION = ["topic", "partition", "offset", "pos"]

#: Columns of a parsed record that its change rows do not carry on.
_RECORD_ONLY = ("key", "value", "timestampType", "malformed", "n_rows", "_data", "_env")


def explode_change_rows(parsed: DataFrame) -> DataFrame:
    """One row per element of each well-formed envelope's ``data`` array.

    ``database``, ``table`` and ``op`` have NULL replaced by ``none``;
    ``route`` joins them with ``-``; ``row_json`` is the element as JSON text.
    The envelope's other fields stay in ``_env``.  Absent, null or empty ``data``
    gives no rows.
    """
    rows = parsed.where(~F.col("malformed")).select(
        "*", F.posexplode("_data").alias("pos", "_elem")
    )
    return rows.select(
        *[c for c in parsed.columns if c not in ("value", "database", "table", "op", "_data")],
        F.col("pos").cast("int").alias("pos"),
        F.coalesce("database", F.lit(MISSING)).alias("database"),
        F.coalesce("table", F.lit(MISSING)).alias("table"),
        F.coalesce("op", F.lit(MISSING)).alias("op"),
        route_key(F.col("database"), F.col("table"), F.col("op")).alias("route"),
        element_json(F.col("_elem")).alias("row_json"),
    )


def with_spec(rows: DataFrame, specs: dict[str, TableSpec], target: Column) -> DataFrame:
    """Add ``spec``, what the row's target declares; NULL if it declares nothing.

    The specs are one row a table and go to the rows, so plans do not grow with them.
    """
    table = F.broadcast(specs_table(rows.sparkSession, specs))
    return rows.join(table, target == F.col("spec_target"), "left").drop("spec_target")


def dispatch_actions(parsed: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Every change row with its action, reason and target, plus one
    ``malformed`` quarantine row per malformed record.

    Output columns: those of the record but its key and value, ``pos``, ``database``,
    ``table``, ``op`` (parsed, NULL kept), ``route``, ``action``, ``reason``, ``target``,
    ``spec`` (see :func:`with_spec`), ``_row`` (the row's cells, NULL unless an object) and
    the internal ``_elem`` and ``_text``.  Change rows and malformed records come out
    of one generator pass, so each record is parsed once.
    """
    items = F.when(
        F.col("malformed"),
        F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("variant").alias("e"))),
    ).otherwise(F.transform("_data", lambda e, i: F.struct(i.cast("int").alias("pos"), e.alias("e"))))
    keep = [c for c in parsed.columns if c not in _RECORD_ONLY]
    text = decode_payload() if "value" in parsed.columns else F.lit(None).cast("string")
    rows = parsed.select(*keep, "malformed", text.alias("_text"), F.explode(items).alias("_item"))
    rows = rows.select(
        *keep,
        "malformed",
        "_text",
        F.col("_item.pos").alias("pos"),
        F.col("_item.e").alias("_elem"),
        F.when(~F.col("malformed"), route_key(F.col("database"), F.col("table"), F.col("op"))).alias("route"),
        F.concat(F.col("database"), F.lit("."), F.col("table")).alias("_name"),
    )
    rows = with_spec(computed_once(rows, {"_row": row_cells(F.col("_elem"))}), specs, F.col("_name"))
    names, op = name_status(F.col("database"), F.col("table")), F.col("op")
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(names != "ok", names)
        .when(F.col("_row").isNull(), F.lit("bad_row"))
        .when((op == "INSERT") | (op == "UPDATE") & F.coalesce(F.col("spec.upsertable"), F.lit(False)), F.lit(None))
        .when(op == "UPDATE", F.lit("no_key"))
        .otherwise(F.lit("unsupported_op"))
    )
    action = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).when(op == "INSERT", F.lit("append")).otherwise(F.lit("upsert"))
    rows = rows.withColumn("reason", reason.cast("string")).withColumn("action", action)
    return rows.withColumn("target", F.when(F.col("reason").isNull(), F.col("_name"))).drop("malformed", "_name")


def with_deletes(dispatched: DataFrame) -> DataFrame:
    """Dispatched rows in which deletes of targets with keys and a version are changes too (action ``delete``).

    They can then be checked and typed like any other change.
    """
    delete = (F.col("reason") == "unsupported_op") & (F.col("op") == "DELETE") & F.coalesce(F.col("spec.upsertable"), F.lit(False))
    name = F.concat(F.col("database"), F.lit("."), F.col("table"))
    found = {"action": F.when(delete, F.lit("delete")).otherwise(F.col("action")), "target": F.when(delete, name).otherwise(F.col("target"))}
    return dispatched.withColumns({**found, "reason": F.when(~F.coalesce(delete, F.lit(False)), F.col("reason"))})


def _in_source_order() -> Column:
    """Field names of the row in the order in which its message has them."""
    path = F.concat(F.lit("$.data["), F.col("pos").cast("string"), F.lit("]"))
    return F.json_object_keys(F.call_function("get_json_object", F.col("_text"), path))


def with_status(dispatched: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Add ``status`` and ``bad_field`` for append and upsert rows (NULL for
    quarantined rows), and drop what later steps do not need.

    A row is ``unknown_field`` when it holds a field that its target's spec lacks, else
    ``bad_value`` when a non-null value fails to convert, else ``ok``.  ``bad_field`` names
    the offending field, the least in byte order when there are several.  Targets without
    a spec are always ``ok``; their rows have their field names in ``fields``, as sent.
    These rows and all that are not ``ok`` keep their JSON text in ``payload``.
    """
    types = [f.dataType for s in specs.values() for f in s.schema.fields]
    fits = by_type_sql("c.type", types, lambda t: converts_sql("c.value", t), "true")
    cells = "transform(map_entries(_row), e -> struct(e.key AS key, e.value AS value, spec.fields[e.key] AS type))"  # each type is looked up once
    bad = f"transform(filter({cells}, c -> c.value IS NOT NULL AND c.type IS NOT NULL AND NOT {fits}), c -> c.key)"
    applied = F.col("action") != "quarantine"
    checked = computed_once(
        dispatched,
        {
            "_unknown": F.when(applied, F.expr("array_min(array_except(map_keys(_row), map_keys(spec.fields)))")),
            "_bad": F.when(applied, F.expr(f"array_min({bad})")),
        },
    )
    status = (
        F.when(F.col("_unknown").isNotNull(), F.lit("unknown_field"))
        .when(F.col("_bad").isNotNull(), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    rows = checked.withColumn("status", F.when(applied, status)).withColumn("bad_field", F.when(applied, F.coalesce("_unknown", "_bad")))
    loaded = applied & (F.col("status") == "ok")
    order = F.json_object_keys("_text") if "line" in dispatched.columns else _in_source_order()
    return (
        rows.withColumn("fields", F.when(loaded & F.col("spec").isNull(), order))
        .withColumn("payload", F.when(~loaded | F.col("spec").isNull(), set_aside_text()))
        .withColumn("_row", F.when(loaded, F.col("_row")))
        .drop("_unknown", "_bad", "_elem", "_text", "spec")
    )


def loadable(status_rows: DataFrame) -> DataFrame:
    """Append and upsert rows that typed cleanly."""
    return status_rows.where((F.col("action") != "quarantine") & (F.col("status") == "ok"))


def set_aside_text() -> Column:
    """What the quarantine keeps of a dispatched row: the message of a malformed record, else the element's JSON."""
    return F.when((F.col("reason") == "malformed") | F.col("_elem").isNull(), F.col("_text")).otherwise(element_json(F.col("_elem")))


def set_aside(rows: DataFrame) -> DataFrame:
    """The rows with a typing ``status`` that are not loaded, each with its ``reason``."""
    failed = (F.col("action") != "quarantine") & (F.col("status") != "ok")
    return rows.where((F.col("action") == "quarantine") | failed).withColumn("reason", F.when(failed, F.col("status")).otherwise(F.col("reason")))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Everything the loader sets aside, with a reason: rows dispatched to
    quarantine and, where ``rows`` have a typing ``status``, append or upsert
    rows whose typing failed (reason = their status).  ``payload`` is the raw message text for
    malformed records, else the element's JSON."""
    columns = ["topic", "partition", "offset", "pos", "route", "reason"]
    if "status" in rows.columns:
        return set_aside(rows).select(*columns, "payload")
    return rows.where(F.col("action") == "quarantine").select(*columns, set_aside_text().alias("payload"))


def changed_fields(parsed: DataFrame) -> DataFrame:
    """One row per field that an update changed, with its text before and after.

    ``parsed`` are envelopes read with their field ``old``, an array beside ``data`` that
    holds the former values of the fields changed.  Updates of tables whose names are not
    valid, and elements that lack a partner or are no objects, give no rows.
    """
    updates = parsed.where(~F.col("malformed") & (F.col("op") == "UPDATE") & (name_status(F.col("database"), F.col("table")) == "ok"))
    old = F.call_function("try_variant_get", F.col("_env.old"), F.lit("$"), F.lit("array<variant>"))
    rows = updates.select("topic", "partition", "offset", "database", "table", "_data", old.alias("_old"), source_time(F.col("_env.es")).alias("changed_at"))
    pairs = F.transform("_data", lambda e, i: F.struct(i.cast("int").alias("pos"), e.alias("new"), F.get("_old", i).alias("old")))
    rows = rows.where(F.col("_old").isNotNull()).select("topic", "partition", "offset", "database", "table", "changed_at", F.inline(pairs))
    rows = computed_once(rows, {"_new": row_cells(F.col("new")), "_was": row_cells(F.col("old"))}).where(F.col("_new").isNotNull())
    rows = rows.select("*", F.explode("_was").alias("field", "_before"))
    return rows.select(
        *LOCATION,
        "database",
        "table",
        cell_text(F.col("_new")["id"]).alias("row_id"),
        "field",
        cell_text(F.col("_before")).alias("old_value"),
        cell_text(F.col("_new")[F.col("field")]).alias("new_value"),
        "changed_at",
    )
