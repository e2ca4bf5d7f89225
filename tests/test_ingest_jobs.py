"""Laws that hold between the ingest jobs, and between the views of a merge."""

import pytest

from feeds import folder
from tidemill.plans import keyed, merges
from tidemill.plans.common import Feed

SMALL = folder("sf0.001")


def counts(df):
    return {r.target: r.n_rows for r in df.collect()}


def test_stored_rows_are_either_replaced_or_kept(spark):
    stored = spark.read.parquet(f"{SMALL}/member_snapshot.parquet").count()
    kept, replaced = merges.stored_rows_without_update(spark, SMALL).count(), merges.stored_rows_matching_update(spark, SMALL).count()
    assert replaced > 0 and kept + replaced == stored
    assert merges.stored_rows_with_update(spark, SMALL).count() == stored


def test_version_ties(spark):
    rows = Feed(spark, SMALL).keyed_rows.select("target", "row_key", "version").collect()
    versions = {}
    for r in rows:
        versions.setdefault((r.target, r.row_key), []).append(r.version)
    want = {}
    for key, seen in versions.items():
        dated = [v for v in seen if v is not None]
        if dated and dated.count(max(dated)) >= 2:
            want[key] = dated.count(max(dated))
    got = keyed.version_ties(Feed(spark, SMALL).keyed_rows, ["target", "row_key"]).collect()
    assert want and {(r.target, r.row_key): r.tied for r in got} == want
