"""Decoding and parsing change envelopes.

An envelope is one JSON object per message with (at least) ``database``,
``table``, ``type`` and ``data`` (an array of row objects).  A message is
*malformed* when its value is NULL, empty or not valid JSON, is not an object,
repeats a field name inside any object, or has a ``data`` field that is neither
null nor an array.  Parsing goes through Spark's VARIANT type, which rejects
duplicate field names.

A variant rounds long numbers and forgets how a number was written.  So that every
digit survives, numbers and booleans are turned into marked strings before the parse
(:func:`protect_numbers`) and written as they were sent afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.materialize import computed_once

#: Envelope fields the loader reads; others are ignored.
ENVELOPE_FIELDS = "struct<database:variant, table:variant, type:variant, data:variant, es:variant, isDdl:variant, sql:variant>"

#: Follows a text in the array that it is parsed in.
_END = "end of the one document"

#: Begins a string that stands for a JSON value of another kind.
MARK = "\x01"

#: A number or boolean, and before it whole strings and whatever else is neither.  Each match starts where the last one ended.
_NEXT_VALUE = (
    r'\G((?:[^"0-9\-tf]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(true|false|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))"
)

#: Placeholder for a missing database, table or operation in a route key.
MISSING = "none"


def decode_payload(col: str = "value") -> Column:
    """Binary message value as UTF-8 text, byte for byte; NULL stays NULL."""
    return F.col(col).cast("string")


def protect_numbers(text: Column) -> Column:
    """JSON text with every number and boolean as a string that begins with :data:`MARK`.

    Text that is no valid JSON stays invalid: only values that JSON allows are
    touched, and only where a value ends.
    """
    return F.regexp_replace(text, _NEXT_VALUE, r'$1"\\u0001$2"')


def restore_numbers(text: Column) -> Column:
    """Undoes :func:`protect_numbers` in the JSON text of a variant."""
    return F.regexp_replace(text, r'"\\u0001([^"]*+)"', "$1")


def boxed_json(text: Column) -> Column:
    """``text`` as the first element of a variant array; NULL if it is no JSON.

    Its numbers are protected.

    The parser stops after one document and ignores what follows it.  Within an
    array nothing can follow unnoticed: see :func:`only_document`.
    """
    return F.call_function("try_parse_json", F.concat(F.lit("["), protect_numbers(text), F.lit(f', "{_END}"]')))


def only_document(boxed: Column, kind: str = "variant") -> Column:
    """The one JSON document in the text that :func:`boxed_json` parsed, as
    ``kind``; NULL if the text holds more than that."""
    end = F.call_function("try_variant_get", boxed, F.lit("$[1]"), F.lit("string"))
    more = F.call_function("try_variant_get", boxed, F.lit("$[2]"), F.lit("variant"))
    return F.when((end == _END) & more.isNull(), F.call_function("try_variant_get", boxed, F.lit("$[0]"), F.lit(kind)))


def cell(v: Column) -> Column:
    """A parsed value as text: strings as they are, other kinds as JSON text after :data:`MARK`, null as NULL."""
    text = F.call_function("variant_get", v, F.lit("$"), F.lit("string"))
    nested = F.substring(F.call_function("schema_of_variant", v), 1, 3).isin("OBJ", "ARR")
    return F.when(nested, F.concat(F.lit(MARK), restore_numbers(text))).otherwise(text)


def cell_kind(c: Column) -> Column:
    """JSON kind of a :func:`cell`: string, number, boolean, object or array; NULL for NULL."""
    first = F.substring(c, 2, 1)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(~F.startswith(c, F.lit(MARK)), F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .otherwise(F.lit("number"))
    )


def cell_text(c: Column) -> Column:
    """A JSON string as is; any other JSON value as its compact JSON text, numbers as they were sent."""
    return F.when(F.startswith(c, F.lit(MARK)), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def variant_text(v: Column) -> Column:
    """:func:`cell_text` of a parsed value; NULL when absent or JSON null."""
    return cell_text(cell(v))


def element_json(v: Column) -> Column:
    """The compact JSON text of a parsed value."""
    return restore_numbers(F.to_json(v))


def row_cells(element: Column) -> Column:
    """A change row as ``map<field, cell>`` (see :func:`cell`); NULL unless it is a JSON object."""
    fields = lambda kind: F.call_function("try_variant_get", element, F.lit("$"), F.lit(f"map<string,{kind}>"))
    nested = F.call_function("schema_of_variant", element).rlike(": (?:OBJECT|ARRAY)<")  # one look at the whole row
    return F.when(nested, F.transform_values(fields("variant"), lambda _, v: cell(v))).otherwise(fields("string"))


def parse_envelopes(records: DataFrame, payload: Column | None = None, more_fields: Sequence[str] = ()) -> DataFrame:
    """Add the parsed envelope to each record.

    Adds ``malformed`` (boolean), ``database``, ``table``, ``op`` (text, NULL
    when absent), ``n_rows`` and the internal columns ``_data``
    (array<variant>) and ``_env`` (the envelope struct, with ``more_fields`` if
    asked for).  For malformed records the names and ``n_rows`` are NULL.
    """
    payload = decode_payload() if payload is None else payload
    fields = ENVELOPE_FIELDS[:-1] + "".join(f", {f}: variant" for f in more_fields) + ">"
    out = computed_once(records, {"_boxed": boxed_json(payload)})
    out = computed_once(out, {"_env": only_document(F.col("_boxed"), fields)}).drop("_boxed")
    data = F.col("_env.data")
    data_arr = F.call_function("try_variant_get", data, F.lit("$"), F.lit("array<variant>"))
    names = {"database": "database", "table": "table", "op": "type"}
    out = computed_once(out, {"_data_arr": data_arr, **{f"_{c}": cell(F.col(f"_env.{field}")) for c, field in names.items()}})
    bad_data = data.isNotNull() & ~F.call_function("is_variant_null", data) & F.col("_data_arr").isNull()
    malformed = F.col("_env").isNull() | F.coalesce(bad_data, F.lit(False))
    ok = ~malformed
    out = computed_once(
        out,
        {
            "malformed": malformed,
            "_data": F.when(ok, F.col("_data_arr")),
            **{c: F.when(ok, cell_text(F.col(f"_{c}"))) for c in names},
        },
    ).drop("_data_arr", *[f"_{c}" for c in names])
    return out.withColumn(
        "n_rows", F.when(~F.col("malformed"), F.when(F.col("_data").isNull(), F.lit(0)).otherwise(F.size("_data"))).cast("int")
    )


def whole_number(v: Column) -> Column:
    """A JSON number without fraction or exponent as a bigint, else NULL."""
    return F.when(cell_kind(cell(v)) == "number", cell_text(cell(v)).try_cast("bigint"))


def source_time(env_field: Column) -> Column:
    """An epoch-milliseconds envelope field (``es``, ``ts``) as a timestamp,
    NULL unless it holds a whole JSON number."""
    return F.timestamp_millis(whole_number(env_field))


def route_key(database: Column, table: Column, op: Column) -> Column:
    """``<database>-<table>-<op>`` with a missing part written as ``none``.

    The NULLs are replaced first because ``concat_ws`` would skip them.
    """
    return F.concat_ws("-", *(F.coalesce(c, F.lit(MISSING)) for c in (database, table, op)))
