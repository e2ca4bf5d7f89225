"""Checking and typing change rows against declared columns.

A change row is a map from field to cell (see
:func:`tidemill.functions.envelope.row_cells`).  For each declared type the value
converts by strict rules:

* BIGINT / INT / SMALLINT / TINYINT: a JSON string or number holding a whole
  number in range, optional minus sign, no spaces.
* DECIMAL(p,s): decimal text or a number with at most ``s`` fraction digits and
  ``p - s`` integer digits.
* TIMESTAMP_NTZ / TIMESTAMP: text ``yyyy-MM-dd HH:mm:ss`` naming a real instant;
  DATE: text ``yyyy-MM-dd``.
* STRING: a JSON string as is, a number as its JSON text.
* BOOLEAN: a JSON boolean, or the text ``true`` or ``false``.
* Other types: whatever Spark's cast of a string or number accepts.

Missing and null fields become NULL.  The expressions are written as Spark SQL text,
which the JVM parses at once, instead of being built one Python call at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

_WHOLE = r"\A-?[0-9]+\z"
_DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_sql(cell: str) -> str:
    """SQL: the text of a cell that holds a string, number or boolean."""
    return f"ltrim('\\u0001', {cell})"


def converts_sql(cell: str, dtype: T.DataType) -> str:
    """SQL: whether a non-null cell converts to ``dtype``."""
    text = text_sql(cell)
    marked = lambda firsts: f"(startswith({cell}, '\\u0001') AND substr({cell}, 2, 1) IN ({firsts}))"
    cast = f"try_cast({text} AS {dtype.simpleString()}) IS NOT NULL"
    matches = lambda pattern: f"{text} rlike r'{pattern}'"
    plain = "NOT " + marked("'t', 'f', '{', '['")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        rules = [plain, matches(_WHOLE), cast]
    elif isinstance(dtype, T.DecimalType):
        digits = rf"\A-?0*[0-9]{{0,{dtype.precision - dtype.scale}}}(\.[0-9]{{0,{dtype.scale}}})?\z"
        rules = [plain, matches(_DECIMAL_TEXT), matches(digits), cast]
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        rules = [f"NOT startswith({cell}, '\\u0001')", matches(_DATE_TEXT if isinstance(dtype, T.DateType) else _DATETIME_TEXT), cast]
    elif isinstance(dtype, T.StringType):
        rules = [plain]
    elif isinstance(dtype, T.BooleanType):
        rules = [f"{text} IN ('true', 'false')"]
    else:
        rules = [plain, cast]
    return "(" + " AND ".join(rules) + ")"


def by_type_sql(type_name: str, types: Iterable[T.DataType], branch, default: str) -> str:
    """SQL: ``branch(dtype)`` for the type that ``type_name`` names.

    There is one branch for each type that occurs, however many tables declare it.
    """
    distinct = {t.simpleString(): t for t in types}
    branches = " ".join(f"WHEN {sql_string(name)} THEN {branch(t)}" for name, t in sorted(distinct.items()))
    return f"CASE {type_name} {branches} ELSE {default} END" if branches else default


def value_sql(name: str, dtype: T.DataType, row: str = "_row") -> str:
    """SQL: a field of a row that passed its checks, as ``dtype``."""
    cell = f"{row}[{sql_string(name)}]"
    if isinstance(dtype, T.StringType):  # of targets without a spec, any value
        return f"CASE WHEN startswith({cell}, '\\u0001') THEN substr({cell}, 2) ELSE {cell} END"
    return f"try_cast({text_sql(cell)} AS {dtype.simpleString()})"
