"""Helpers the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.session import stored

__all__ = ["BLANKS", "BLANK_CLASS", "ascii_lower", "bind", "join_frequent", "spare", "stored", "word_count"]

#: The ASCII white space that separates words, as text and as a regex class body.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"\x20\x09-\x0D"


def spare(prefix: str, columns: list[str]) -> str:
    """``prefix`` with as many underscores before it as it takes for no column to begin so."""
    while any(c.lower().startswith(prefix) for c in columns):
        prefix = f"_{prefix}"
    return prefix


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK_CLASS}]+")), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_frequent(rows: DataFrame, facts: DataFrame, key: str, frequency: str, total: int) -> DataFrame:
    """``rows`` joined with ``facts``, one for each ``key``, which say how many rows have it.

    At most a thousand keys can have over a thousandth of the ``total`` rows each: their
    facts are sent to the rows.  Only rows with other keys are shuffled.
    """
    frequent = F.col(frequency) * 1000 > total
    hot = F.broadcast(facts.filter(frequent).drop(frequency))
    rare = rows.join(hot, key, "left_anti").join(facts.filter(~frequent).drop(frequency), key)
    return rows.join(hot, key).unionByName(rare)
