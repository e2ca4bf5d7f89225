"""A plain-Python model of the loader's rules, row by row, used as the oracle
for jobs whose result no SQL states compactly.  It reads the same Parquet
tables with pyarrow and shares no code with the library."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import lru_cache

import pyarrow.parquet as pq

NAME = re.compile(r"[A-Za-z0-9_]+")


class Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Dup()
    return dict(pairs)


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(folder, keep=None):
    seen = {}
    for r in read(folder, "change_messages"):
        if keep is not None and not keep(r):
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), default=str)


def parse(value):
    """(malformed, database, table, op, data-list-or-None, envelope)."""
    if value is None:
        return True, None, None, None, None, None
    try:
        obj = json.loads(value.decode("utf-8"), object_pairs_hook=_no_dups, parse_float=Decimal)
    except (Dup, ValueError, UnicodeDecodeError):
        return True, None, None, None, None, None
    if not isinstance(obj, dict):
        return True, None, None, None, None, None
    data = obj.get("data")
    if data is not None and not isinstance(data, list):
        return True, None, None, None, None, None
    return False, text_of(obj.get("database")), text_of(obj.get("table")), text_of(obj.get("type")), data, obj


def parse_ddl(ddl):
    out = []
    for name, typ in re.findall(r"(\w+)\s+([A-Z_]+(?:\(\d+,\s*\d+\))?)", ddl):
        out.append((name, typ))
    return out


def specs(folder):
    out = {}
    for r in read(folder, "table_specs"):
        out[r["target"]] = {
            "keys": list(r["key_columns"] or []),
            "version": r["version_column"],
            "schema": parse_ddl(r["schema_ddl"]),
        }
    return out


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float, Decimal)):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def convert(v, typ):
    """(failed, value)."""
    if v is None:
        return False, None
    k = kind(v)
    t = v if k == "string" else (text_of(v) if k == "number" else None)
    if typ in ("BIGINT", "INT"):
        lim = 2**63 if typ == "BIGINT" else 2**31
        if t is not None and re.fullmatch(r"-?[0-9]+", t) and -lim <= int(t) < lim:
            return False, int(t)
        return True, None
    if typ.startswith("DECIMAL"):
        p, s = map(int, re.findall(r"\d+", typ))
        m = t is not None and re.fullmatch(r"-?([0-9]+)(?:\.([0-9]+))?", t)
        if m and len(m.group(1).lstrip("0")) <= p - s and len(m.group(2) or "") <= s:
            return False, Decimal(t).quantize(Decimal(1).scaleb(-s))
        return True, None
    if typ == "TIMESTAMP_NTZ":
        if k == "string" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
            try:
                return False, datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return True, None
        return True, None
    if typ == "STRING":
        return (False, t) if t is not None else (True, None)
    raise NotImplementedError(typ)


def changes(folder, keep=None):
    """All dispatched rows: dicts with location, names, action, reason,
    target, element, status, bad_field."""
    return list(_changes(folder)) if keep is None else _dispatched(folder, keep)


@lru_cache(maxsize=4)
def _changes(folder):
    return tuple(_dispatched(folder, None))


def _dispatched(folder, keep):
    sp = specs(folder)
    out = []
    for r in records(folder, keep):
        loc = (r["topic"], r["partition"], r["offset"])
        bad, db, tbl, op, data, env = parse(r["value"])
        if bad:
            out.append(dict(loc=loc + (None,), db=None, tbl=None, op=None, action="quarantine", reason="malformed", target=None, elem=None, status=None, bad_field=None, ts=r["timestamp"]))
            continue
        for pos, e in enumerate(data or []):
            row = dict(loc=loc + (pos,), db=db, tbl=tbl, op=op, elem=e, target=None, status=None, bad_field=None, ts=r["timestamp"])
            if db is None or tbl is None:
                a, why = "quarantine", "missing_name"
            elif not NAME.fullmatch(db) or not NAME.fullmatch(tbl):
                a, why = "quarantine", "bad_name"
            elif not isinstance(e, dict):
                a, why = "quarantine", "bad_row"
            elif op == "INSERT":
                a, why = "append", None
            elif op == "UPDATE" and f"{db}.{tbl}" in sp and sp[f"{db}.{tbl}"]["keys"] and sp[f"{db}.{tbl}"]["version"]:
                a, why = "upsert", None
            elif op == "UPDATE":
                a, why = "quarantine", "no_key"
            else:
                a, why = "quarantine", "unsupported_op"
            row.update(action=a, reason=why)
            if a != "quarantine":
                row["target"] = f"{db}.{tbl}"
                spec = sp.get(row["target"])
                row["status"], row["bad_field"] = "ok", None
                if spec:
                    cols = [c for c, _ in spec["schema"]]
                    unknown = sorted(k for k in e if k not in cols)
                    failed = sorted(c for c, t in spec["schema"] if convert(e.get(c), t)[0])
                    if unknown:
                        row["status"], row["bad_field"] = "unknown_field", unknown[0]
                    elif failed:
                        row["status"], row["bad_field"] = "bad_value", failed[0]
            out.append(row)
    return out


def typed(row, spec):
    return tuple(convert(row["elem"].get(c), t)[1] for c, t in spec["schema"])


def table_after_feed(folder, target, stored=None, keep=None):
    """Multiset of rows of ``target`` after the feed (the records ``keep``
    accepts) as one batch."""
    sp = specs(folder)[target]
    cols = [c for c, _ in sp["schema"]]
    rows = [c for c in changes(folder, keep) if c["target"] == target and c["status"] == "ok"]
    base = list(stored or []) + [typed(c, sp) for c in rows if c["action"] == "append"]
    if not (sp["keys"] and sp["version"]):
        return Counter(base)
    ki = [cols.index(k) for k in sp["keys"]]
    vi = cols.index(sp["version"])
    best = {}
    for c in rows:
        if c["action"] != "upsert":
            continue
        t = typed(c, sp)
        key = tuple(t[i] for i in ki)
        order = (t[vi] is not None, t[vi] or datetime.min, c["loc"][2], c["loc"][3], c["loc"][1], c["loc"][0])
        if key not in best or order > best[key][0]:
            best[key] = (order, t)
    winners = {k: t for k, (_, t) in best.items()}
    def matched(t):
        key = tuple(t[i] for i in ki)
        return None not in key and key in winners
    return Counter([t for t in base if not matched(t)] + list(winners.values()))


def member_after_feed(folder):
    snap = [tuple(r.values()) for r in read(folder, "member_snapshot")]
    return table_after_feed(folder, "crm.member", snap)


def ledger_positions(folder):
    """Next offset per (topic, partition) from the ledger rows after the last reset."""
    rows = sorted(read(folder, "offset_log"), key=lambda r: r["ledger_id"])
    resets = [r["ledger_id"] for r in rows if r["end_offset"] == "earliest"]
    last = max(resets) if resets else None
    pos = {}
    for r in rows:
        if r["end_offset"] == "earliest" or (last is not None and r["ledger_id"] <= last):
            continue
        for topic, parts in json.loads(r["end_offset"]).items():
            for p, off in parts.items():
                pos[(topic, int(p))] = off
    return pos


def member_after_two_sittings(folder):
    """crm.member after the records below the ledger positions, then the rest."""
    pos = ledger_positions(folder)
    first = lambda r: (r["topic"], r["partition"]) in pos and r["offset"] < pos[(r["topic"], r["partition"])]
    snap = [tuple(r.values()) for r in read(folder, "member_snapshot")]
    one = table_after_feed(folder, "crm.member", snap, first)
    return table_after_feed(folder, "crm.member", list(one.elements()), lambda r: not first(r))


def member_by_ledger_batches(folder):
    """crm.member after applying each ledger cut's batch in ledger_id order."""
    cuts = [r for r in sorted(read(folder, "offset_log"), key=lambda r: r["ledger_id"]) if r["end_offset"] != "earliest"]
    batch_of = {}
    for r in records(folder):
        key = (r["topic"], r["partition"], r["offset"])
        batch_of[key] = len(cuts)
        for i, c in enumerate(cuts):
            end = json.loads(c["end_offset"]).get(r["topic"], {}).get(str(r["partition"]))
            if end is not None and r["offset"] < end:
                batch_of[key] = i
                break
    table = [tuple(r.values()) for r in read(folder, "member_snapshot")]
    for b in sorted(set(batch_of.values())):
        keep = lambda r, b=b: batch_of[(r["topic"], r["partition"], r["offset"])] == b
        table = list(table_after_feed(folder, "crm.member", table, keep).elements())
    return Counter(table)
