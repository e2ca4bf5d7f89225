"""Looking after a loaded warehouse: undoing a batch, removing old versions, and reports on changes,
delays and readers, compared with the plain-Python model."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from feeds import  folder, spec
from tidemill import fs
from tidemill.operators.targets import CHANGE
from tidemill.plans import envelopes, keyed, ledger
from tidemill.plans.common import Feed
from tidemill.session import new_run_dir, shared_root
from tidemill.sinks.keyed import seed, upsert, upsert_batches
from tidemill.sinks.warehouse import Warehouse

SMALL, ODD = folder("sf0.001"), folder("odd")
EPOCH = datetime(1970, 1, 1)


def in_first_sitting(where):
    at = brute.ledger_positions(where)
    return lambda r: r["offset"] < at.get((r["topic"], r["partition"]), -1)


def snapshot(where, target="crm.member"):
    return [tuple(r.values()) for r in brute.read(where, "member_snapshot")] if target == "crm.member" else []


def keyed_specs(where):
    return {t: s for t, s in brute.specs(where).items() if s["keys"] and s["version"]}


@pytest.mark.parametrize("where", [SMALL, ODD])
def test_changed_fields(spark, where):
    want = {}
    for r in brute.records(where):
        bad, db, tbl, op, data, env = brute.parse(r["value"])
        if bad or op != "UPDATE" or not (db and tbl and brute.NAME.fullmatch(db) and brute.NAME.fullmatch(tbl)) or not isinstance(env.get("old"), list):
            continue
        es = env.get("es")
        at = EPOCH + timedelta(milliseconds=es) if isinstance(es, int) and not isinstance(es, bool) else None
        for pos, (new, old) in enumerate(zip(data or [], env["old"])):
            if isinstance(new, dict) and isinstance(old, dict):
                for f, v in old.items():
                    want[r["topic"], r["partition"], r["offset"], pos, f] = db, tbl, brute.text_of(new.get("id")), brute.text_of(v), brute.text_of(new.get(f)), at
    got = envelopes.field_change_audit(spark, where).collect()
    assert want and len(got) == len(want)
    assert {(r.topic, r.partition, r.offset, r.pos, r.field): (r.database, r.table, r.row_id, r.old_value, r.new_value, r.changed_at) for r in got} == want


@pytest.mark.parametrize("where", [SMALL, ODD])
def test_lag_of_consumer_groups(spark, where):
    log, groups = defaultdict(list), defaultdict(list)
    for r in brute.records(where):
        log[r["topic"], r["partition"]].append((r["offset"], r["timestamp"]))
    for c in sorted(brute.read(where, "group_commits"), key=lambda c: c["commit_id"]):
        groups[c["consumer_group"]].append(c["end_offset"])
    want = {}
    for group, commits in groups.items():
        topics, at = set(), {}
        for text in commits:
            if text == "earliest":
                at = {}
                continue
            for topic, parts in json.loads(text).items():
                topics.add(topic)
                at.update({(topic, int(p)): o for p, o in parts.items()})
        for place, own in log.items():
            if place[0] in topics:
                position = at.get(place)
                left = [x for x in own if position is None or x[0] >= position]
                dropped = max(0, min(own)[0] - position) if position is not None else 0
                want[group, *place] = position, len(left), min((t for _, t in left), default=None), dropped
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ledger.lag_per_consumer_group(spark, where).collect()}
    naive = lambda t: t and t.astimezone(timezone.utc).replace(tzinfo=None)
    assert want and {k: (p, n, naive(t), d) for k, (p, n, t, d) in got.items()} == {k: (p, n, naive(t), d) for k, (p, n, t, d) in want.items()}


def test_delay_until_recorded(spark):
    cuts = [r for r in sorted(brute.read(SMALL, "offset_log"), key=lambda r: r["ledger_id"]) if r["end_offset"] != "earliest"]
    committed = {(r["topic"], r["partition"], r["offset"]): (brute.parse(r["value"])[5] or {}).get("es") for r in brute.records(SMALL)}
    delays = defaultdict(list)
    for c in brute.changes(SMALL):
        es = committed[c["loc"][:3]]
        cut = next((x for x in cuts if c["loc"][2] < json.loads(x["end_offset"]).get(c["loc"][0], {}).get(str(c["loc"][1]), -1)), None)
        if cut and c["action"] != "quarantine" and c["status"] == "ok" and type(es) is int:
            written = (cut["written_at"].astimezone(timezone.utc).replace(tzinfo=None) - EPOCH) // timedelta(milliseconds=1)
            delays[cut["ledger_id"], c["target"]].append(written - es)
    at = lambda own, percent: sorted(own)[math.ceil(len(own) * percent / 100) - 1]
    want = {k: (len(d), at(d, 50), at(d, 95), max(d)) for k, d in delays.items()}
    assert want and {tuple(r)[:2]: tuple(r)[2:] for r in ledger.load_delay_per_batch(spark, SMALL).collect()} == want


@pytest.mark.parametrize("where", [SMALL, ODD])
def test_keys_that_the_last_batch_changed(spark, where):
    first, want = in_first_sitting(where), {}
    for target, s in keyed_specs(where).items():
        one = brute.table_after_feed(where, target, snapshot(where, target), first)
        two = brute.table_after_feed(where, target, list(one.elements()), lambda r: not first(r))
        at = [[n for n, _ in s["schema"]].index(k) for k in s["keys"]]
        rows = defaultdict(lambda: (Counter(), Counter()))
        for side, table in enumerate((one, two)):
            for row, n in table.items():
                rows[tuple(row[i] for i in at)][side][row] += n
        want.update({(target, json.dumps(list(k), separators=(",", ":"))): (a.total(), b.total()) for k, (a, b) in rows.items() if a != b and None not in k})
    got = ledger.keys_changed_by_last_batch(spark, where).collect()
    assert want and len(got) == len(want) and {(r.target, r.row_key): (r.n_before, r.n_after) for r in got} == want


@pytest.fixture
def shop(spark):
    """Specs of a made-up shop with a keyed table and an insert-only one."""
    return {
        "shop.item": spec("shop.item", "id BIGINT, name STRING, at TIMESTAMP_NTZ", ["id"], "at"),
        "shop.visit": spec("shop.visit", "id BIGINT, at TIMESTAMP_NTZ", partition="at"),
    }


def item(i, name, minute):
    return {"id": i, "name": name, "at": f"2026-01-01 00:{minute:02}:00"}


def contents(wh):
    tables = {t: Counter(str(sorted(r.asDict().items())) for r in wh.read(t).collect()) for t in wh.targets()}
    for path in (wh.quarantine_path, wh.ledger_path, wh.consumed_path):
        tables[path] = Counter(str(r.asDict() | {"written_at": None}) for r in wh.read_appended(path).drop("written_at").collect()) if wh.has_appended(path) else Counter()
    return tables


def test_rolled_back_feed(spark):
    first = in_first_sitting(SMALL)
    got = {r.target: (r.n_undone, r.n_redone) for r in ledger.roll_back_last_batch(spark, SMALL).collect()}
    for target in brute.specs(SMALL):
        one = brute.table_after_feed(SMALL, target, snapshot(SMALL, target), first)
        two = brute.table_after_feed(SMALL, target, list(one.elements()), lambda r: not first(r))
        assert got.get(target, (0, 0)) == (one.total(), two.total())
    aside = lambda keep: sum(c["action"] == "quarantine" or c["status"] != "ok" for c in brute.changes(SMALL, keep))
    assert got["quarantine"] == (aside(first), aside(None))


def test_old_versions_are_removed(spark):
    every = {tuple(r) for r in keyed.keyed_table_versions(spark, SMALL).collect()}
    newest = defaultdict(list)
    for target, batch, n in sorted(every, reverse=True):
        newest[target].append((target, batch, n))
    for keep in (1, 2):
        assert {tuple(r) for r in keyed.remove_old_table_versions(spark, SMALL, keep).collect()} == {v for own in newest.values() for v in own[:keep]}


def test_loading_versions_stores_rows_of_keyed_tables_only(spark):
    """Neither whole messages nor rows of tables without versions are written on the way."""
    root = f"{shared_root(spark)}/tidemill"
    before = set(fs.list_dir_names(spark, root))
    keyed.load_by_ledger_batches(Feed(spark, SMALL), Warehouse(spark, new_run_dir(spark, "versions")))
    made = {n.partition("-")[0]: f"{root}/{n}" for n in fs.list_dir_names(spark, root) if n not in before}
    assert set(made) == {"rows", "versions"}
    found = {r.target for r in spark.read.parquet(made["rows"]).select("target").distinct().collect()}
    assert found == {t for t, s in Feed(spark, SMALL).specs.items() if s.upsertable}


def test_batches_applied_together_give_the_versions_of_single_ones(spark, shop):
    """A made-up table with repeated and NULL keys; every version is compared, also after a removal and a later batch."""
    at = lambda minute: datetime(2026, 1, 1, 0, minute)
    item_spec, together, single = shop["shop.item"], *[Warehouse(spark, new_run_dir(spark, "versions")) for _ in range(2)]
    path = together.table_path("shop.item")
    change = "struct<action:string,offset:bigint,pos:int,partition:int,topic:string,number:bigint>"
    rows = [((action, i, 0, 0, "t", n), key, f"{action}-{i}", at(minute)) for i, (n, action, key, minute) in enumerate([
        (0, "append", 1, 0), (0, "append", 1, 0), (0, "upsert", 2, 1), (0, "append", None, 0), (2, "upsert", 1, 1), (2, "append", 1, 9), (2, "upsert", None, 1),
        (3, "append", 1, 0), (3, "append", 3, 0), (5, "upsert", 1, 5), (5, "upsert", 1, 3), (5, "upsert", None, 1), (6, "append", 2, 0), (8, "upsert", 2, 0), (8, "upsert", 3, 0),
    ])]
    changes = spark.createDataFrame(rows, f"`{CHANGE}` {change}, id bigint, name string, at timestamp_ntz")
    start = spark.createDataFrame([(1, "old", at(0)), (4, "old", at(0)), (None, "old", at(0))], "id bigint, name string, at timestamp_ntz")
    for wh in (together, single):
        seed(wh, item_spec, start)
    for _ in range(2):  # the second time, all batches are there already
        upsert_batches(together, item_spec, changes)
    for n in (0, 2, 3, 5, 6, 8):
        upsert(single, item_spec, changes.where(f"`{CHANGE}`.number = {n}"), str(n))

    def versions(wh):
        found = {batch: Counter(tuple(r) for r in wh.read_version(path_of(wh), v).collect()) for v, batch in wh.commits(path_of(wh)).items()}
        assert {r.batch: r.n_rows for r in wh.history("shop.item").collect()} == {batch: rows.total() for batch, rows in found.items()}
        return found

    path_of = lambda wh: wh.table_path("shop.item")
    want = versions(single)
    assert list(want) == ["", "0", "2", "3", "5", "6", "8"] and versions(together) == want
    together.remove_old_versions("shop.item", 3)
    assert versions(together) == {n: want[n] for n in ("5", "6", "8")} and together.remove_old_versions("shop.item", 3) == []
    assert not {r.name for r in spark.read.option("recursiveFileLookup", "true").schema("name string").parquet(f"{path}/[vr]*").collect()} & {"append-0", "append-7", "upsert-4"}
    with pytest.raises(ValueError):
        together.undo("8")
    for wh in (together, single):
        upsert(wh, item_spec, changes.where(f"`{CHANGE}`.number = 2"), "9")
    assert versions(together) == {n: rows for n, rows in versions(single).items() if n in ("5", "6", "8", "9")}
    together.remove_old_versions("shop.item", 1)
    assert list(versions(together)) == ["9"] and [n for n in fs.list_file_names(spark, f"{path}/_commits") if ".." in n] == []


def test_deletes_of_one_table_leave_other_tables_unread(spark):
    """Rows of other tables are gone before their fields are taken apart."""
    where = Feed(spark, SMALL)
    rows = lambda df: Counter(str(r) for r in df.where("target = 'crm.member'").collect())
    own = keyed.changes_and_deletes(where, ["crm.member"])
    assert {r.target for r in own.select("target").distinct().collect()} == {"crm.member"}
    assert rows(own) == rows(keyed.changes_and_deletes(where)) and own.where("action = 'delete'").count() > 0


def names_member(c, erased):
    """Whether a change that was set aside names an erased member."""
    e = c["elem"]
    whole = lambda v: v is not None and brute.kind(v) in ("string", "number") and brute.convert(v, "BIGINT")[1] in erased
    return isinstance(e, dict) and (whole(e.get("member_id")) or (c["db"], c["tbl"]) == ("crm", "member") and whole(e.get("id")))
