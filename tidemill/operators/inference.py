"""Finding the columns and types of tables that declare none, from their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.envelope import cell_kind, cell_text

#: Types in the order in which they are tried.
TYPES = ("boolean", "bigint", "double", "string")


def infer_columns(rows: DataFrame) -> DataFrame:
    """``target``, ``field`` and ``data_type`` for every field in the cells of ``rows``.

    The type is the first of :data:`TYPES` that fits all non-null values: true and false;
    JSON numbers without fraction or exponent in 64-bit range; JSON numbers; anything.  A
    field that is always null is a string.  Each task reduces its rows to one per field,
    so a table of any size is read once and nothing but its field names is shuffled.
    """
    v = F.col("v")
    kind, text = cell_kind(v), cell_text(v)
    whole = (kind == "number") & text.rlike(r"\A-?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    fields = rows.select("target", F.explode("_row").alias("field", "v"))
    found = fields.groupBy("target", "field").agg(
        F.bool_and(kind == "boolean").alias("boolean"), F.bool_and(F.when(v.isNotNull(), whole)).alias("bigint"), F.bool_and(kind == "number").alias("double")
    )
    return found.select("target", "field", F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in TYPES[:-1]], F.lit("string")).alias("data_type"))


def inferred_value(field: str, data_type: str) -> Column:
    """A field of a row as the type found for it; arrays and objects stay JSON text."""
    text = cell_text(F.col("_row")[field])
    return text if data_type == "string" else text.try_cast(data_type)


def column_names(fields: list[str]) -> dict[str, str]:
    """A column for every field.  Tables do not tell columns apart by case, so of fields that differ only by it all but the first get a number."""
    names, seen = {}, {}
    for field in fields:
        n = seen[field.lower()] = seen.get(field.lower(), 0) + 1
        names[field] = field if n == 1 and field else f"{field} ({n})"
    return names
