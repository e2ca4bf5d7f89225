"""Computing expensive columns once per row.

Catalyst pushes a filter down through the projections below it and, in doing
so, substitutes each referenced column by its defining expression.  When a
filter tests a column derived from a JSON parse or a typing check, the parse
or check is copied into the filter and evaluated twice, and deep chains of
such columns grow into expressions too large for code generation.

:func:`computed_once` computes the given columns inside a one-row outer
generator.  A filter on them stays above the generator and refers to its
output, so every expression runs exactly once per row.  (An outer generator
also gets no inferred ``size > 0`` filter, which would evaluate the input.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row."""
    if not columns:
        return df
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    out = df.select("*", F.explode_outer(F.array(packed)).alias("_once"))
    keep = [c for c in df.columns if c not in columns]
    return out.select(*keep, *[F.col(f"_once.{name}").alias(name) for name in columns])
