"""Exact duplicates by progressive refinement.

Equal texts have equal lengths and equal openings.  Rows are therefore grouped by
length first, then by a hash of their opening, and only texts that still share a group
are read and hashed in full.  All of it is built-in Spark expressions; what is grouped
and joined are narrow rows without text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import ascii_lower, join_frequent, stored


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # without other characters than ASCII, lower() does the same and is faster
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(ascii_lower(text))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", also: Sequence[str] = (), opening: int = 200, most_sent: int = 1_000_000) -> DataFrame:
    """For every row the one that stays of those with equal text.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty.
    Returns ``id_column``, ``keep_id`` (the largest identifier in the group), ``group_size``
    and ``kept``, then the columns named in ``also``.  One row for each input row.  Of rows
    that repeat an identifier and its text one is kept; a null identifier is the smallest.

    Groups that share length and opening are sent to the rows if there are at most
    ``most_sent`` of them (8 bytes each); beyond that every text is hashed in full, which
    gives the same result.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).alias("size")
    alike = F.xxhash64(size, ascii_lower(F.substring(text, 1, opening))).alias("alike")
    groups = stored(docs.groupBy(size, alike).agg(F.count("*").alias("rows")).filter("rows > 1").select("alike").distinct(), "alike")
    facts = docs.select(alike, F.col(id_column).alias("id"), F.struct(F.lit(0).alias("none"), *also).alias("also"), F.col("text"))
    if groups.count() <= most_sent:
        facts = facts.join(F.broadcast(groups.withColumn("shared", F.lit(True))), "alike", "left")
    else:
        facts = facts.withColumn("shared", F.lit(True))
    digest = F.when(F.col("shared"), F.sha2(normalised(F.col("text")), 256))
    rows = stored(facts.select(digest.alias("digest"), "id", F.monotonically_increasing_id().alias("row"), "also"), "digests")
    shared = rows.filter("digest is not null")
    winners = shared.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"), F.count("*").alias("rows"))
    found = join_frequent(shared, winners, "digest", "rows", rows.count()).select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "also"
    )
    alone = rows.filter("digest is null").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "also")
    return found.unionByName(alone).select(F.col("id").alias(id_column), "keep_id", "group_size", "kept", *[F.col("also")[c].alias(c) for c in also])

