"""Checks and transformations of source and target names.

Database and table names come from the data and end up in paths and SQL, so
only plain identifiers may reach a warehouse table: ASCII letters, digits and
underscores.  The word ``none`` is a valid name; only a real NULL is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain identifier: ASCII letters, digits and underscores, nothing else.
NAME_PATTERN = r"\A[A-Za-z0-9_]+\z"


def is_plain_name(c: Column) -> Column:
    return c.rlike(NAME_PATTERN)


def name_status(database: Column, table: Column) -> Column:
    """``missing_name`` if either is NULL, ``bad_name`` if either is empty or
    holds other characters, else ``ok``."""
    return (
        F.when(database.isNull() | table.isNull(), F.lit("missing_name"))
        .when(~is_plain_name(database) | ~is_plain_name(table), F.lit("bad_name"))
        .otherwise(F.lit("ok"))
    )


def split_route_key(route: Column) -> tuple[Column, Column, Column, Column]:
    """Split a staged route key at every ``-``, keeping empty pieces.

    Returns ``(n_parts, database, table, op)``; the parts are NULL unless there
    are exactly three pieces, since a hyphen inside a name shifts them.
    """
    parts = F.split(route, "-", -1)
    n = F.size(parts)
    three = n == 3
    return (
        n.cast("int"),
        F.when(three, F.get(parts, 0)),
        F.when(three, F.get(parts, 1)),
        F.when(three, F.get(parts, 2)),
    )


def target_table_name(prefix: str, database: Column, table: Column) -> Column:
    """``<prefix><database>.<table>``, without changes of case or spacing."""
    return F.concat(F.lit(prefix), database, F.lit("."), table)
