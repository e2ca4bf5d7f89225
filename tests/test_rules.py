import functools
"""The loader's rules on small made-up feeds: envelope outcomes, upsert rules,
column patch, and the ledger position."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from feeds import envelope, feed, rows_of, spec
from tidemill.operators import ledger, merge
from tidemill.operators.targets import load_target, target_changes
from tidemill.plans.common import Feed

@functools.cache
def specs():
    return {
        "a.t": spec("a.t", "id BIGINT, name STRING, updatetime TIMESTAMP_NTZ", ["id"], "updatetime"),
        "a.u": spec("a.u", "id BIGINT, name STRING"),
    }


def dispatch(spark, payloads):
    f = Feed(spark, None, records=feed(spark, payloads), specs=specs())
    return {(r.offset, r.pos): (r.action, r.reason) for r in f.status_rows.collect()}, f


def test_envelope_outcomes(spark):
    # Made-up envelopes covering each dispatch rule.
    payloads = [
        envelope("a", "t", "INSERT", [{"id": "1"}, {"id": "2"}]),
        envelope("a", "t", "UPDATE", [{"id": "1"}]),
        envelope("a", "u", "UPDATE", [{"id": "1"}]),
        envelope("a", "t", "DELETE", [{"id": "1"}]),
        envelope("a", "t", "insert", [{"id": "1"}]),
        envelope("a", "t", 0, [{"id": "1"}]),
        {"table": "t", "type": "INSERT", "data": [{"id": "1"}]},
        {"Database": "a", "table": "t", "type": "INSERT", "data": [{"id": "1"}]},
        envelope("my-db", "t", "INSERT", [{"id": "1"}]),
        envelope("../x", "t", "INSERT", [{"id": "1"}]),
        envelope("a", "t", "INSERT", []),
        {"database": "a", "table": "t", "type": "INSERT", "data": None},
        envelope("a", "t", "INSERT", [None, 5]),
        {"database": "a", "table": "t", "type": "INSERT", "data": {"id": "1"}},
        '{"database":"a","table":"t","type":"INSERT","data":[{"id":"1","id":"2"}]}',
        '{"database":"a","table":"t","type":"INSERT","data":[{"id":"1"}',
        "nope",
        "",
        None,
        envelope("none", "t", "INSERT", [{"id": "3"}]),
    ]
    got, _ = dispatch(spark, payloads)
    assert got[(0, 0)] == ("append", None) and got[(0, 1)] == ("append", None)
    assert got[(1, 0)] == ("upsert", None)
    assert got[(2, 0)] == ("quarantine", "no_key")
    assert got[(3, 0)] == got[(4, 0)] == got[(5, 0)] == ("quarantine", "unsupported_op")
    assert got[(6, 0)] == got[(7, 0)] == ("quarantine", "missing_name")
    assert got[(8, 0)] == got[(9, 0)] == ("quarantine", "bad_name")
    assert not any(k[0] in (10, 11) for k in got)
    assert got[(12, 0)] == got[(12, 1)] == ("quarantine", "bad_row")
    for off in (13, 14, 15, 16, 17, 18):
        assert got[(off, None)] == ("quarantine", "malformed")
    assert got[(19, 0)] == ("append", None)
    assert len(got) == 20  # every change row and malformed record exactly once


def test_values_survive(spark):
    # A made-up row with a long decimal, a null field, a newline and CJK text.
    text = '{"database":"a","table":"v","type":"INSERT","data":[{"p":12345678901234567.891,"n":null,"t":"x\\ny 中"}]}'
    f = Feed(spark, None, records=feed(spark, [text]), specs=specs())
    import json
    from decimal import Decimal

    row = f.changes.select("row_json").first()[0]
    assert json.loads(row, parse_float=Decimal) == {"p": Decimal("12345678901234567.891"), "n": None, "t": "x\ny 中"}


def _upsert(spark, stored_rows, updates):
    records = feed(spark, [envelope("a", "t", "UPDATE", [u]) for u in updates])
    f = Feed(spark, None, records=records, specs=specs())
    stored = spark.createDataFrame(stored_rows, "id bigint, name string, updatetime timestamp_ntz")
    return Counter(tuple(r) for r in load_target(target_changes(f.status_rows, specs()["a.t"]), specs()["a.t"], stored).collect())


def ts(day):
    return datetime(2026, 3, day)


def u(i, name, day):
    return {"id": None if i is None else str(i), "name": name, "updatetime": None if day is None else f"2026-03-{day:02d} 00:00:00"}


def test_upsert_rules(spark):
    stored = [(1, "a", ts(1)), (2, "b", ts(1)), (2, "b2", ts(1)), (3, "c", ts(9)), (4, "d", ts(1)), (6, "f", ts(1)), (None, "n", ts(1))]
    updates = [u(1, "A1", 2), u(1, "A2", 3), u(2, "B", 2), u(3, "C", 2), u(5, "E1", 2), u(5, "E2", 2), u(6, None, None), u(None, "N", 2)]
    got = _upsert(spark, stored, updates)
    assert got == Counter([
        (1, "A2", ts(3)),          # newest wins
        (2, "B", ts(2)),           # stored duplicates collapse
        (3, "C", ts(2)),           # a stale update still wins
        (4, "d", ts(1)),           # untouched
        (5, "E2", ts(2)),          # new key; a tie goes to the later offset
        (6, None, None),           # NULLs overwrite
        (None, "n", ts(1)), (None, "N", ts(2)),  # NULL keys match nothing
    ])


def test_upsert_twice_is_stable_for_non_null_keys(spark):
    stored = [(1, "a", ts(1)), (2, "b", ts(1))]
    updates = [u(1, "A", 2), u(3, "C", 2)]
    once = _upsert(spark, stored, updates)
    twice = _upsert(spark, list(once), updates)
    assert once == twice


def test_patch_keeps_old_values_on_null(spark):
    old = spark.createDataFrame([(1, "w"), (2, "l"), (3, "z")], "id bigint, name string")
    new = spark.createDataFrame([(2, "L"), (3, None), (4, "f")], "id bigint, name string")
    assert rows_of(merge.patch_keep_old(old, new, ["id"])) == [(1, "w"), (2, "L"), (3, "z"), (4, "f")]


def test_full_outer_align_keeps_both_sides(spark):
    old = spark.createDataFrame([(1, "w"), (None, "x")], "id bigint, name string")
    new = spark.createDataFrame([(1, "W"), (2, "v"), (None, "y")], "id bigint, name string")
    got = merge.align_full_outer(old, new, ["id"], ["name"]).collect()
    assert len(got) == 4
    assert sorted((r.in_old, r.in_new) for r in got) == [(False, True), (False, True), (True, False), (True, True)]


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "ledger_id bigint, start_offset string, end_offset string, status int")


def test_ledger_positions(spark):
    empty = _ledger(spark, [])
    assert ledger.current_position(empty).count() == 0
    l1 = [(1, None, '{"t":{"0":10,"1":4}}', 9)]
    got = {(r.topic, r.partition): r.position for r in ledger.current_position(_ledger(spark, l1)).collect()}
    assert got == {("t", 0): 10, ("t", 1): 4}
    l2 = [(1, None, '{"t":{"0":10,"1":4}}', 1), (2, '{"t":{"0":10}}', '{"t":{"0":15}}', 9)]
    got = {(r.topic, r.partition): r.position for r in ledger.current_position(_ledger(spark, l2)).collect()}
    assert got == {("t", 0): 15, ("t", 1): 4}
    after_reset = ledger.reset(_ledger(spark, l2))
    assert after_reset.count() == 3
    assert ledger.current_position(after_reset).count() == 0
    assert after_reset.where("status = 9").count() == 1


def test_ledger_gaps(spark):
    rows = [
        (1, None, '{"t":{"0":10}}', 1),
        (2, '{"t":{"0":10}}', '{"t":{"0":20}}', 1),
        (4, '{"t":{"0":30}}', '{"t":{"0":40}}', 9),
    ]
    got = [tuple(r) for r in ledger.gaps(_ledger(spark, rows)).collect()]
    assert got == [("t", 0, 2, 4, 20, 30)]


def test_record_offsets_counts_every_record(spark):
    records = feed(spark, ["nope", None, envelope("a", "t", "INSERT", [])], start=5)
    got = [tuple(r) for r in ledger.record_offsets(records).collect()]
    assert got == [("t", 0, 5, 8, 3)]
