"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from feeds import folder
from tidemill.plans import envelopes, ledger, reports, staged

CASES = [
    (envelopes.decode_payloads, envelopes.DECODED_PAYLOADS),
    (reports.duplicate_record_report, reports.REPEATED_POSITIONS),
    (reports.producer_retry_report, reports.PRODUCER_RETRIES),
    (reports.keys_spanning_partitions, reports.KEYS_IN_SEVERAL_PARTITIONS),
    (reports.hot_keys_top10, reports.TOP_TEN_KEYS),
    (reports.late_record_report, reports.LATE_RECORDS),
    (ledger.record_batch_offsets, ledger.OFFSETS_PER_PARTITION),
    (ledger.legacy_current_offsets, ledger.ROWS_MARKED_CURRENT),
    (ledger.current_ledger_position, ledger.LEDGER_POSITIONS),
    (staged.split_staged_route_keys, staged.STAGED_ROUTE_PARTS),
]


def duck(sql, where):
    con = duckdb.connect()
    for t in ("change_messages", "offset_log", "staged_lines", "table_specs", "member_snapshot"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{where}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    where = folder("sf0.01")
    got = [tuple(r) for r in job(spark, where).collect()]
    assert norm(got) == norm(duck(sql, where))
