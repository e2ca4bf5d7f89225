"""Jobs that write tables or report on them, compared with the plain-Python model."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import brute
from feeds import folder
from tidemill.plans import envelopes, keyed, ledger, merges, reports, staged, text

SMALL = folder("sf0.001")
SPECS = brute.specs(SMALL)
KEYED = {t: s for t, s in SPECS.items() if s["keys"] and s["version"]}


def applied(target=None, action=None, status="ok", where=SMALL):
    return [c for c in brute.changes(where) if c["action"] != "quarantine" and (target or c["target"]) == c["target"] and (action or c["action"]) == c["action"] and (status or c["status"]) == c["status"]]


def snapshot():
    return [tuple(r.values()) for r in brute.read(SMALL, "member_snapshot")]


def stored(target):
    return brute.table_after_feed(SMALL, target, snapshot() if target == "crm.member" else None)


def key_of(target, values):
    names = [n for n, _ in SPECS[target]["schema"]]
    key = [values[names.index(k)] for k in SPECS[target]["keys"]]
    return None if None in key else json.dumps(key, separators=(",", ":"))


def version_of(target, values):
    return values[[n for n, _ in SPECS[target]["schema"]].index(SPECS[target]["version"])]


def newest(rows):
    """Per target and key, NULLs included, the last of (target, typed values, location, extra)."""
    best = {}
    for target, values, (topic, partition, offset, pos), extra in rows:
        names = [n for n, _ in SPECS[target]["schema"]]
        key = target, tuple(values[names.index(k)] for k in SPECS[target]["keys"])
        v = version_of(target, values)
        order = v is not None, v or datetime.min, offset, pos, partition, topic
        if key not in best or order > best[key][0]:
            best[key] = order, values, extra
    return best


def winners():
    return newest((c["target"], brute.typed(c, SPECS[c["target"]]), c["loc"], None) for c in applied(action="upsert"))


def test_staged_inserts_in_inferred_tables(spark):
    tables = defaultdict(list)
    for r in brute.read(SMALL, "staged_lines"):
        parts = r["route"].split("-")
        try:
            row = json.loads(r["line"], object_pairs_hook=brute._no_dups)
        except (ValueError, brute.Dup):
            continue
        if len(parts) == 3 and parts[2] == "INSERT" and isinstance(row, dict) and all(brute.NAME.fullmatch(p) and p != "none" for p in parts[:2]):
            tables[".".join(parts[:2])].append(row)
    want = {(t, f): (len(rows), sum(r.get(f) is not None for r in rows)) for t, rows in tables.items() for f in {f for r in rows for f in r}}
    got = staged.load_staged_inserts_inferred(spark, SMALL).collect()
    assert {(r.target, r.column_name): (r.n_rows, r.n_filled) for r in got} == want and {r.data_type for r in got} == {"string"}


def test_keys_deleted_at_the_source(spark):
    rows = [(c["target"], brute.typed(c, SPECS[c["target"]]), c["loc"], False) for c in applied() if c["target"] in KEYED]
    for c in brute.changes(SMALL):
        spec = KEYED.get(f"{c['db']}.{c['tbl']}")
        if spec and c["op"] == "DELETE" and isinstance(c["elem"], dict) and set(c["elem"]) <= {n for n, _ in spec["schema"]} and not any(brute.convert(c["elem"].get(n), t)[0] for n, t in spec["schema"]):
            rows.append((f"{c['db']}.{c['tbl']}", brute.typed(c, spec), c["loc"], True))
    held = Counter((t, key_of(t, r)) for t in KEYED for r in stored(t).elements())
    want = {(t, key_of(t, v), version_of(t, v), held[t, key_of(t, v)]) for (t, _), (_, v, deleted) in newest(rows).items() if deleted and key_of(t, v) and held[t, key_of(t, v)]}
    assert {tuple(r) for r in keyed.warehouse_rows_deleted_at_source(spark, SMALL).collect()} == want


def test_deleted_keys_need_one_pass_over_the_feed(spark, monkeypatch):
    """Loading and looking for deletes share the checked rows, so the feed is parsed and stored once."""
    seen = []
    store = keyed.stored
    monkeypatch.setattr(keyed, "stored", lambda df, label: seen.append(df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")) or store(df, label))
    keyed.warehouse_rows_deleted_at_source(spark, SMALL)
    assert sum(seen) == 1


def test_every_version_of_keyed_tables(spark):
    got = {(r.target, r.batch_id): r.n_rows for r in keyed.keyed_table_versions(spark, SMALL).collect()}
    assert {t for t, _ in got} == {c["target"] for c in applied() if c["target"] in KEYED}
    assert got[max(k for k in got if k[0] == "crm.member")] == sum(brute.member_by_ledger_batches(SMALL).values())


def test_start_position_names_every_partition(spark):
    known = brute.ledger_positions(SMALL)
    want = defaultdict(dict)
    for topic, partition in {(r["topic"], r["partition"]) for r in brute.records(SMALL)}:
        want[topic][str(partition)] = known.get((topic, partition), -2)
    assert json.loads(ledger.starting_offsets_from_ledger(spark, SMALL).first()[0]) == want


def test_reports_on_updates(spark):
    won = winners()
    groups = defaultdict(list)
    for c in applied(action="upsert"):
        names = [n for n, _ in SPECS[c["target"]]["schema"]]
        values = brute.typed(c, SPECS[c["target"]])
        groups[c["target"], tuple(values[names.index(k)] for k in SPECS[c["target"]]["keys"])].append((c["loc"], values))
    text_key = lambda k: json.dumps(list(k), separators=(",", ":"))
    got = keyed.any_change_per_key(spark, SMALL).collect()
    assert {(r.target, r.row_key): r.n_changes for r in got} == {(t, text_key(k)): len(v) for (t, k), v in groups.items()}
    places = {(t, text_key(k)): {loc for loc, _ in v} for (t, k), v in groups.items()}
    assert all((r.topic, r.partition, r.offset, r.pos) in places[r.target, r.row_key] for r in got)
    missing = {loc: won[key][1] == values for key, own in groups.items() for loc, values in own if version_of(key[0], values) is None}
    assert {(r.topic, r.partition, r.offset, r.pos) for r in keyed.updates_missing_version(spark, SMALL).collect()} == set(missing)
    new = {(t, text_key(k)) for t, k in won if None in k or text_key(k) not in {key_of(t, r) for r in before(t)}}
    assert {(r.target, r.row_key) for r in keyed.unknown_key_updates_inserted(spark, SMALL).collect()} == new
    dated = defaultdict(list)
    for row in snapshot():
        if row[0] is not None and row[-1] is not None:
            dated[row[0]].append(row[-1])
    stale = {(i, max(seen), w[1][-1]) for i, seen in dated.items() if (w := won.get(("crm.member", (i,)))) and (w[1][-1] is None or w[1][-1] < max(seen))}
    assert {tuple(r) for r in merges.stale_updates_applied(spark, SMALL).collect()} == stale


def before(target):
    """Stored and appended rows, to which updates are applied."""
    return (snapshot() if target == "crm.member" else []) + [brute.typed(c, SPECS[target]) for c in applied(target, "append")]


def test_upserts(spark):
    won = winners()
    keys = {k[0] for t, k in won if t == "crm.member" and k[0] is not None}
    want = Counter([r for r in snapshot() if r[0] not in keys] + [v for (t, _), (_, v, _) in won.items() if t == "crm.member"])
    for job in (merges.upsert_member_table, merges.upsert_member_dry_run):
        assert Counter(tuple(r) for r in job(spark, SMALL).collect()) == want
    got = {r.target: (r.n_rows, r.n_replaced, r.n_winners) for r in keyed.upsert_all_keyed_tables(spark, SMALL).collect()}
    for t in KEYED:
        n, w = sum(stored(t).values()), sum(1 for k in won if k[0] == t)
        assert got[t] == (n, len(before(t)) + w - n, w)


def test_field_and_name_reports(spark):
    rows = applied(status=None)
    kinds = defaultdict(list)
    for c in rows:
        for f, v in c["elem"].items():
            kinds[c["target"], f].append(brute.kind(v))
    got = {(r.target, r.field): (r.n_rows, r.n_null, r.kinds) for r in envelopes.infer_route_schemas(spark, SMALL).collect()}
    assert got == {k: (len(v), v.count("null"), sorted(set(v) - {"null"})) for k, v in kinds.items()}
    unknown = {k: len(v) for k, v in kinds.items() if k[0] in SPECS and k[1] not in dict(SPECS[k[0]]["schema"])}
    assert {(r.target, r.field): r.n_rows for r in envelopes.schema_drift_rows(spark, SMALL).collect()} == unknown
    names = Counter((c["db"], c["tbl"]) for c in rows)
    assert {tuple(r) for r in envelopes.target_table_names(spark, SMALL, "p_").collect()} == {(d, t, f"p_{d}.{t}", n) for (d, t), n in names.items()}
    keys = defaultdict(set)
    for c in applied():
        spec = SPECS.get(c["target"])
        keys[c["target"]].add(key_of(c["target"], brute.typed(c, spec)) if spec and spec["keys"] else brute.text_of(c["elem"].get("id")))
    for r in keyed.approx_changed_keys_per_table(spark, SMALL).collect():
        assert r.n_rows == len(applied(r.target)) and abs(r.approx_keys - len(keys[r.target] - {None})) <= 0.05 * len(keys[r.target]) + 1


def test_feed_reports(spark):
    hours, ddl, spread = Counter(), set(), defaultdict(lambda: [0, 0, Counter()])
    for r in brute.records(SMALL):
        bad, db, tbl, op, data, env = brute.parse(r["value"])
        at = spread[r["topic"], r["partition"]]
        at[0] += 1
        at[1] += len(data or [])
        at[2].update([r["key"]] if r["key"] is not None else [])
        if bad:
            continue
        if isinstance(env.get("es"), int):
            hours[db or "none", tbl or "none", op or "none", env["es"] // 3_600_000] += len(data or [])
        if env.get("isDdl") is True:
            ddl.add((r["topic"], r["partition"], r["offset"], env.get("sql")))
    got = envelopes.change_rows_per_source_hour(spark, SMALL).collect()
    assert {(r.database, r.table, r.op, r.hour.replace(tzinfo=timezone.utc).timestamp() // 3600): r.n_rows for r in got} == {k: n for k, n in hours.items() if n}
    assert {(r.topic, r.partition, r.offset, r.statement) for r in envelopes.ddl_change_log(spark, SMALL).collect()} == ddl
    got = {(r.topic, r.partition): (r.n_records, r.n_rows, round(r.top_key_share, 9)) for r in reports.partition_skew_report(spark, SMALL).collect()}
    assert got == {k: (n, rows, round(max(c.values(), default=0) / n, 9)) for k, (n, rows, c) in spread.items()}


def test_offsets_left_and_replayed(spark):
    offsets = defaultdict(list)
    for r in brute.records(SMALL):
        offsets[r["topic"], r["partition"]].append(r["offset"])
    at = brute.ledger_positions(SMALL)
    want = {k: (max(o) + 1, at.get(k, min(o)), max(o) + 1 - at.get(k, min(o))) for k, o in offsets.items()}
    assert {(r.topic, r.partition): (r.log_end, r.position, r.lag) for r in ledger.consumer_lag_per_partition(spark, SMALL).collect()} == want
    log = [r for r in brute.read(SMALL, "offset_log") if all(x and x != "earliest" for x in (r["start_offset"], r["end_offset"]))]
    last = max(log, key=lambda r: r["ledger_id"])
    start, end = (json.loads(last[c]) for c in ("start_offset", "end_offset"))
    want = {(t, p, o) for (t, p), own in offsets.items() for o in own if start.get(t, {}).get(str(p), 2**63) <= o < end.get(t, {}).get(str(p), 0)}
    assert want and {tuple(r)[:3] for r in ledger.replay_offset_range(spark, SMALL).collect()} == want
