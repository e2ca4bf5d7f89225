"""Jobs compared with the plain-Python model of the rules (tests/brute.py) on
the smallest tables and on the odd tables (NULLs, repeats, repeated keys)."""

import json
import os
from collections import Counter
from decimal import Decimal

import pytest

import brute
from feeds import folder
from tidemill.plans import envelopes, keyed

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(folder(f))]


def _num(x):
    return Decimal(x) if isinstance(x, (int, float)) else x


def _parsed(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


@pytest.mark.parametrize("name", FOLDERS)
def test_parse_envelopes(spark, name):
    got = {
        (r.topic, r.partition, r.offset): (r.malformed, r.database, r.table, r.op, r.n_rows)
        for r in envelopes.parse_envelopes(spark, folder(name)).collect()
    }
    want = {}
    for r in brute.records(folder(name)):
        bad, db, tbl, op, data, _ = brute.parse(r["value"])
        want[(r["topic"], r["partition"], r["offset"])] = (
            bad, db, tbl, op, None if bad else len(data or [])
        )
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_explode_keeps_every_field_and_digit(spark, name):
    got = {
        (r.topic, r.partition, r.offset, r.pos): (r.route, _parsed(r.row_json))
        for r in envelopes.explode_change_rows(spark, folder(name)).collect()
    }
    want = {}
    for c in brute.changes(folder(name)):
        if c["reason"] == "malformed":
            continue
        route = "-".join(x if x is not None else "none" for x in (c["db"], c["tbl"], c["op"]))
        want[c["loc"]] = (route, _parsed(json.dumps(c["elem"], default=str)) if not isinstance(c["elem"], Decimal) else c["elem"])
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert json.dumps(got[k][1], sort_keys=True, default=str) == json.dumps(want[k][1], sort_keys=True, default=str)


@pytest.mark.parametrize("name", FOLDERS)
def test_dispatch_and_typing(spark, name):
    got = {
        (r.topic, r.partition, r.offset, r.pos): (r.action, r.reason, r.target)
        for r in envelopes.dispatch_actions(spark, folder(name)).collect()
    }
    model = brute.changes(folder(name))
    want = {c["loc"]: (c["action"], c["reason"], c["target"]) for c in model}
    assert got == want
    typed = {
        (r.topic, r.partition, r.offset, r.pos): (r.status, r.bad_field)
        for r in envelopes.type_rows_by_spec(spark, folder(name)).collect()
    }
    assert typed == {c["loc"]: (c["status"], c["bad_field"]) for c in model if c["action"] != "quarantine"}


def test_latest_change_is_the_model_winner(spark):
    got = {(r.target, r.row_key): (r.offset, r.pos, r.n_changes) for r in keyed.latest_change_per_key(spark, folder("sf0.001")).collect()}
    sp = brute.specs(folder("sf0.001"))
    groups = {}
    for c in brute.changes(folder("sf0.001")):
        if c["action"] != "upsert" or c["status"] != "ok":
            continue
        s = sp[c["target"]]
        cols = [n for n, _ in s["schema"]]
        t = brute.typed(c, s)
        key = json.dumps([t[cols.index(k)] for k in s["keys"]], separators=(",", ":"))
        v = t[cols.index(s["version"])]
        order = (v is not None, str(v), c["loc"][2], c["loc"][3], c["loc"][1], c["loc"][0])
        g = groups.setdefault((c["target"], key), [None, 0, None])
        g[1] += 1
        if g[0] is None or order > g[0]:
            g[0], g[2] = order, (c["loc"][2], c["loc"][3])
    want = {k: (v[2][0], v[2][1], v[1]) for k, v in groups.items()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_member_table_by_ledger_batches(spark, name):
    from tidemill.plans import ledger

    got = Counter(tuple(r) for r in ledger.member_table_by_ledger_batches(spark, folder(name)).collect())
    assert got == brute.member_by_ledger_batches(folder(name))


def test_route_keys_and_validation(spark):
    where = folder("sf0.001")
    model = brute.changes(where)
    rows = [c for c in model if c["reason"] != "malformed"]
    routes = Counter()
    recs = {}
    for c in rows:
        r = "-".join(x if x is not None else "none" for x in (c["db"], c["tbl"], c["op"]))
        routes[r] += 1
        recs.setdefault(r, set()).add(c["loc"][:3])
    got = {r.route: (r.n_rows, r.n_records) for r in envelopes.route_keys(spark, where).collect()}
    assert got == {r: (n, len(recs[r])) for r, n in routes.items()}

    pairs = Counter()
    for r in brute.records(where):
        bad, db, tbl, *_ = brute.parse(r["value"])
        if not bad:
            pairs[(db, tbl)] += 1
    got = {(r.database, r.table): (r.status, r.n_records) for r in envelopes.validate_routes(spark, where).collect()}
    def status(db, tbl):
        if db is None or tbl is None:
            return "missing_name"
        return "ok" if brute.NAME.fullmatch(db) and brute.NAME.fullmatch(tbl) else "bad_name"
    assert got == {k: (status(*k), n) for k, n in pairs.items()}


def test_reject_counts(spark):
    where = folder("sf0.001")
    n = Counter()
    recs = {}
    for c in brute.changes(where):
        if c["action"] == "quarantine":
            k = (c["reason"], c["db"], c["tbl"])
            n[k] += 1
            recs.setdefault(k, set()).add(c["loc"][:3])
    got = {(r.reason, r.database, r.table): (r.n_rows, r.n_records) for r in envelopes.reject_counts_by_reason(spark, where).collect()}
    assert got == {k: (v, len(recs[k])) for k, v in n.items()}


def test_deletes_set_aside(spark):
    where = folder("sf0.001")
    want = {
        c["loc"]: brute.text_of(c["elem"].get("id"))
        for c in brute.changes(where)
        if c["op"] == "DELETE" and c["reason"] not in ("missing_name", "bad_name", "malformed") and isinstance(c["elem"], dict)
    }
    got = {(r.topic, r.partition, r.offset, r.pos): r.row_id for r in envelopes.delete_changes_set_aside(spark, where).collect()}
    assert got == want
