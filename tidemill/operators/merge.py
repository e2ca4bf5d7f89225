"""Merging a batch's newest changes into a stored keyed table.

Rules:

1. Only the newest change per key counts.
2. It replaces the whole stored row, NULLs included, and every stored copy of
   its key.
3. A change for an unknown key is inserted.
4. The stored version is never compared, so a stale change still wins.
5. A NULL key matches nothing: stored NULL-key rows stay and the NULL-key
   winner is added.
6. Nothing is deleted.

The merge is ``stored LEFT ANTI JOIN winners`` (the survivors) ``UNION ALL
winners``.  Both sides of the anti join are unique or nearly unique by key, so
the shuffle has no hot key; when the winners are small, adaptive execution
turns the join into a broadcast at run time from their measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def survivors(stored: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows that no winner replaces (NULL keys always survive)."""
    return stored.join(winners.select(*keys), list(keys), "left_anti").select(*stored.columns)


def replaced(stored: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows that a winner replaces."""
    return stored.join(winners.select(*keys), list(keys), "left_semi").select(*stored.columns)


def merge_keyed(stored: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored table after the winners are applied."""
    return survivors(stored, winners, keys).unionByName(winners.select(*stored.columns))


def merge_batches(rows: DataFrame, winners: DataFrame, keys: Sequence[str], since: str, until: str) -> DataFrame:
    """What a stored table holds after each of many batches, by the rules above.

    ``rows`` are the stored rows, whose column ``since`` is NULL, and the appended ones;
    ``winners`` are the newest changes per key of every batch.  For these, ``since`` is the
    batch.  Each row is returned once, with the batch that replaced it as ``until`` (NULL if
    none did).  Work and size grow with the changes, not with the number of batches.
    """
    won = "is winner"  # like since and until, no name that a declared column can have
    both = rows.withColumn(won, F.lit(False)).unionByName(winners.withColumn(won, F.lit(True)))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    spread = F.when(null_key, F.xxhash64(*rows.columns))  # these match nothing, so they need not meet
    later = Window.partitionBy(*keys, spread).orderBy(F.desc(since), F.desc(won)).rowsBetween(Window.unboundedPreceding, -1)
    replaced = both.withColumn(until, F.min(F.when(F.col(won) & ~null_key, F.col(since))).over(later)).drop(won)
    return replaced.where(F.col(until).isNull() | ~F.col(since).eqNullSafe(F.col(until)))


def pair_with_update(stored: DataFrame, winners: DataFrame, keys: Sequence[str], new_cols: Sequence[str]) -> DataFrame:
    """Every stored row, with ``new_<c>`` from its key's winner if any and a
    ``has_update`` flag.  A left outer join; stored duplicates stay."""
    right = winners.select(*keys, *[F.col(c).alias(f"new_{c}") for c in new_cols], F.lit(True).alias("has_update"))
    out = stored.join(right, list(keys), "left")
    return out.withColumn("has_update", F.coalesce("has_update", F.lit(False)))


def matching_update(stored: DataFrame, winners: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Only the stored rows a winner replaces, side by side with the winner's
    values (an inner join)."""
    old = stored.select(*keys, *[F.col(c).alias(f"old_{c}") for c in cols])
    new = winners.select(*keys, *[F.col(c).alias(f"new_{c}") for c in cols])
    return old.join(new, list(keys), "inner")


def align_full_outer(stored: DataFrame, winners: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys from either side: matched pairs, unmatched stored rows and
    unmatched winners.  Keys are the stored side's, else the winner's."""
    o = stored.select(*keys, *cols, F.lit(True).alias("_in"))
    n = winners.select(*keys, *cols, F.lit(True).alias("_in"))
    o = o.select(*[F.col(c).alias(f"o_{c}") for c in o.columns])
    n = n.select(*[F.col(c).alias(f"n_{c}") for c in n.columns])
    cond = None
    for k in keys:
        c = F.col(f"o_{k}") == F.col(f"n_{k}")
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(f"o_{k}"), F.col(f"n_{k}")).alias(k) for k in keys],
        F.col("o__in").isNotNull().alias("in_old"),
        F.col("n__in").isNotNull().alias("in_new"),
        *[F.col(f"o_{c}").alias(f"old_{c}") for c in cols],
        *[F.col(f"n_{c}").alias(f"new_{c}") for c in cols],
    )


def patch_keep_old(stored: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Column-level patch: each non-key column takes the winner's value unless
    it is NULL, else keeps the stored one.  Keys from either side stay."""
    cols = [c for c in stored.columns if c not in keys]
    a = align_full_outer(stored, winners, keys, cols)
    return a.select(*keys, *[F.coalesce(F.col(f"new_{c}"), F.col(f"old_{c}")).alias(c) for c in cols])
