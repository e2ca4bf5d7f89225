"""Continuing from the ledger, tables by name, and the history of orders."""

import pytest

from feeds import folder
from feeds import feed, spec
from tidemill.operators import ledger
from tidemill.operators.targets import typed_rows
from tidemill.plans import ledger as ledger_jobs
from tidemill.plans.common import Feed
from tidemill.sinks.warehouse import Warehouse

SMALL = folder("sf0.001")


def test_offsets_are_written_in_order():
    assert ledger.offsets_text({("b", 10): 1, ("b", 9): 2, ("a", 0): 3}) == '{"a":{"0":3},"b":{"9":2,"10":1}}'
    assert ledger.offsets_text({}) is None


def test_ingest_continues_from_the_ledger_and_records_it(spark):
    f = Feed(spark, SMALL)
    log = f.table("offset_log")
    before = ledger.position_offsets(ledger.current_position(log))
    ends = dict(before)
    for r in f.raw.select("topic", "partition", "offset").collect():
        ends[r.topic, r.partition] = max(ends.get((r.topic, r.partition), 0), r.offset + 1)
    rows = {r.ledger_id: r for r in ledger_jobs.ingest_from_ledger(spark, SMALL).collect()}
    new = rows.pop(max(rows))
    assert (new.start_offset, new.end_offset, new.status) == (ledger.offsets_text(before), ledger.offsets_text(ends), 9)
    assert {i: (r.start_offset, r.end_offset, r.status) for i, r in rows.items()} == {r.ledger_id: (r.start_offset, r.end_offset, 1) for r in log.collect()}


def test_resumed_stream_reads_what_the_ledger_lacks(spark):
    f = Feed(spark, SMALL)
    at = ledger.position_offsets(ledger.current_position(f.table("offset_log")))
    want = {(r.topic, r.partition, r.offset) for r in f.raw.select("topic", "partition", "offset").collect() if r.offset >= at.get((r.topic, r.partition), 0)}
    got = [tuple(r)[:3] for r in ledger_jobs.resume_from_ledger(spark, SMALL).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_reset_starts_from_the_earliest_offsets(spark):
    after = ledger_jobs.reset_ledger_position(spark, SMALL)
    assert ledger.current_position(after).count() == 0
    assert after.count() == Feed(spark, SMALL).table("offset_log").count() + 1


def test_a_table_of_someone_else_is_left_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "other_")
    wh.write_version(wh.table_path("a.b"), spark.range(2), 0)
    spark.sql(f"CREATE DATABASE other_a LOCATION '{tmp_path}/managed'")
    spark.range(3).write.saveAsTable("other_a.b")
    with pytest.raises(ValueError):
        wh.register("a.b")
    assert spark.table("other_a.b").count() == 3


def test_numbers_keep_every_digit(spark):
    s = spec("shop.t", "id BIGINT, note STRING")
    values = ["1" * 45, "1e3", "1.50", "-0", "0.10E-2", "true", '"1.0, 2"', "[1.50, {\"a\": 2e1}]"]  # made up for the test
    message = '{"database":"shop","table":"t","type":"INSERT","ts":1,"data":[{"id":%d,"note":%s}]}'
    f = Feed(spark, None, records=feed(spark, [message % (i, v) for i, v in enumerate(values)]), specs={"shop.t": s})
    rows = {r.offset: r for r in f.changes.collect()}
    assert [rows[i].row_json for i in range(len(values))] == ['{"id":%d,"note":%s}' % (i, v.replace(", {", ",{").replace(": 2", ":2")) for i, v in enumerate(values)]
    status = {r.offset: (r.status, r.payload) for r in f.status_rows.collect()}
    assert [status[i][0] for i in range(len(values))] == ["ok"] * 5 + ["bad_value", "ok", "bad_value"]
    assert status[7][1] == '{"id":7,"note":[1.50,{"a":2e1}]}'
    assert {r.id: r.note for r in typed_rows(f.status_rows, s, "append").collect()} == {**dict(enumerate(values[:5])), 6: "1.0, 2"}


def test_numbers_that_are_no_json_stay_malformed(spark):
    for_value = '{"database":"shop","table":"t","type":"INSERT","data":[{"id":%s}]}'
    bad = ["01", "1.", "--1", "1 2", ".5", "1e", "+1", "x1", '"a"1', "1x"]
    f = Feed(spark, None, records=feed(spark, [for_value % v for v in bad] + ['{1:2,"data":[]}', for_value % "1"]), specs={})
    assert [r.malformed for r in f.parsed.orderBy("offset").collect()] == [True] * 11 + [False]


def test_plans_do_not_grow_with_the_number_of_tables(spark):
    def lines(n):
        specs = {f"a.t{i}": spec(f"a.t{i}", "id BIGINT, name STRING, updatetime TIMESTAMP_NTZ", ["id"], "updatetime") for i in range(n)}
        f = Feed(spark, None, records=feed(spark, ["nope"]), specs=specs)
        return [len(df._jdf.queryExecution().optimizedPlan().toString()) for df in (f.status_rows, f.keyed_rows)]

    few, many = lines(7), lines(700)
    assert all(b < 1.05 * a for a, b in zip(few, many))
