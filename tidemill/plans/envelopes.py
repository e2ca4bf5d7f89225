"""Jobs over decoded, parsed and exploded envelopes and their dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import envelope
from tidemill.functions.envelope import MARK, cell, cell_kind, cell_text, decode_payload, source_time, variant_text, whole_number
from tidemill.functions.names import name_status, target_table_name
from tidemill.operators.changes import changed_fields, quarantine_rows
from tidemill.operators.reports import hour_of_epoch_millis
from tidemill.plans.common import Feed
from tidemill.session import new_run_dir
from tidemill.sinks.warehouse import Warehouse

DISPATCH_COLUMNS = ["topic", "partition", "offset", "pos", "database", "table", "op", "action", "reason", "target"]


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every message value as UTF-8 text, repeats included."""
    raw = Feed(spark, folder).raw
    return raw.select("topic", "partition", "offset", decode_payload().alias("payload"))


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record: parsed names, operation, row count and
    whether the message is malformed."""
    p = Feed(spark, folder).parsed
    return p.select("topic", "partition", "offset", "malformed", "database", "table", "op", "n_rows")


def explode_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each well-formed envelope's data array."""
    c = Feed(spark, folder).changes
    return c.select("topic", "partition", "offset", "pos", "database", "table", "op", "route", "row_json")


def dispatch_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change row with exactly one action and, when set aside, a reason."""
    return Feed(spark, folder).dispatched.select(*DISPATCH_COLUMNS)


def type_rows_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Typing status of every append and upsert row against its target's spec."""
    s = Feed(spark, folder).status_rows
    return s.where(F.col("action") != "quarantine").select(
        "topic", "partition", "offset", "pos", "target", "status", "bad_field"
    )


def route_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every route key with its change rows and contributing records."""
    c = Feed(spark, folder).changes
    per_record = c.groupBy("route", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("route").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_records"))


def validate_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Each (database, table) pair of well-formed records and whether its rows
    may reach a warehouse table."""
    p = Feed(spark, folder).parsed.where(~F.col("malformed"))
    g = p.groupBy("database", "table").agg(F.count(F.lit(1)).alias("n_records"))
    return g.select("database", "table", name_status(F.col("database"), F.col("table")).alias("status"), "n_records")


def target_table_names(spark: SparkSession, folder: str, prefix: str = "ods_") -> DataFrame:
    """The warehouse table each valid source table loads into."""
    d = Feed(spark, folder).dispatched.where(F.col("action").isin("append", "upsert"))
    g = d.groupBy("database", "table").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("database", "table", target_table_name(prefix, F.col("database"), F.col("table")).alias("target_name"), "n_rows")


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined change rows per reason and source table."""
    q = Feed(spark, folder).dispatched.where(F.col("action") == "quarantine")
    per_record = q.groupBy("reason", "database", "table", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("reason", "database", "table").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_records")
    )


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every change the loader cannot apply to the quarantine dataset
    (append-only, one partition per batch) and return it read back."""
    feed = Feed(spark, folder)
    q = quarantine_rows(feed.dispatched)
    wh = Warehouse(spark, new_run_dir(spark, "quarantine"))
    wh.append(wh.quarantine_path, q, batch=0)
    return wh.read_appended(wh.quarantine_path).select("topic", "partition", "offset", "pos", "route", "reason", "payload")


def delete_changes_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Source deletes the loader does not apply, per table and row id."""
    d = Feed(spark, folder).dispatched
    keep = (
        (F.col("op") == "DELETE")
        & (name_status(F.col("database"), F.col("table")) == "ok")
        & F.col("_row").isNotNull()
    )
    return d.where(keep).select(
        "topic", "partition", "offset", "pos", "database", "table", cell_text(F.col("_row")["id"]).alias("row_id")
    )


def ddl_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-change statements carried in the feed, which are set aside."""
    p = Feed(spark, folder).parsed.where(~F.col("malformed"))
    is_ddl = cell(F.col("_env.isDdl")) == MARK + "true"
    return p.where(is_ddl).select(
        "topic",
        "partition",
        "offset",
        "database",
        "table",
        "op",
        variant_text(F.col("_env.sql")).alias("statement"),
        source_time(F.col("_env.es")).alias("source_time"),
    )


def change_rows_per_source_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows per table, operation and hour of source commit time."""
    c = Feed(spark, folder).changes
    rows = c.where(cell_kind(cell(F.col("_env.es"))) == "number").select("database", "table", "op", hour_of_epoch_millis(whole_number(F.col("_env.es"))).alias("hour"))
    return rows.groupBy("database", "table", "op", "hour").agg(F.count(F.lit(1)).alias("n_rows"))


def infer_route_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Fields each target's change rows carry and the JSON kinds of their
    values, for creating tables that declare no schema."""
    d = Feed(spark, folder).dispatched.where(F.col("action").isin("append", "upsert"))
    fields = d.select("target", F.explode("_row").alias("field", "v")).select("target", "field", F.when(F.col("v").isNull(), F.lit("null")).otherwise(cell_kind(F.col("v"))).alias("kind"))
    g = fields.groupBy("target", "field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("kind") == "null", 1).otherwise(0)).cast("bigint").alias("n_null"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
    )
    return g.select("target", "field", "n_rows", "n_null", F.array_sort("kinds").alias("kinds"))


def schema_drift_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fields arriving in change rows that the target's declared schema lacks."""
    rows = Feed(spark, folder).dispatched.where(F.col("action").isin("append", "upsert") & F.col("spec").isNotNull())
    undeclared = F.expr("filter(map_keys(_row), k -> NOT map_contains_key(spec.fields, k))")
    return (
        rows.select("target", "timestamp", F.explode(undeclared).alias("field"))
        .groupBy("target", "field")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


#: Reference SQL (DuckDB, tables as views): every message value as text.
DECODED_PAYLOADS = """
SELECT topic, "partition", "offset", decode(value) AS payload
FROM change_messages
"""


def field_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that updates at the source changed, with its values before and after."""
    return changed_fields(envelope.parse_envelopes(Feed(spark, folder).records, more_fields=["old"]))
