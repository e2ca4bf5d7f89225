"""The batch loader: tables, quarantine and ledger, and replaying a batch."""

import functools
import json
import tempfile

from feeds import envelope, feed, spec

@functools.cache
def specs():
    return {
        "a.t": spec("a.t", "id BIGINT, name STRING, updatetime TIMESTAMP_NTZ", ["id"], "updatetime"),
        "a.log": spec("a.log", "id BIGINT, createtime TIMESTAMP_NTZ", partition="createtime"),
    }


def _batch(spark):
    # Made-up feed: inserts, an update, a log row, a bad row and a malformed message.
    return feed(spark, [
        envelope("a", "t", "INSERT", [{"id": "1", "name": "x", "updatetime": "2026-03-01 00:00:00"}]),
        envelope("a", "t", "UPDATE", [{"id": "1", "name": "y", "updatetime": "2026-03-02 00:00:00"}]),
        envelope("a", "log", "INSERT", [{"id": "7", "createtime": "2026-02-03 04:05:06"}]),
        envelope("a", "t", "INSERT", [{"id": "oops"}]),
        "nope",
    ])


def test_own_columns_do_not_replace_the_feed_position(spark):
    from tidemill.operators.targets import target_changes, winners
    from tidemill.plans.common import Feed

    own = {"a.t": spec("a.t", "id BIGINT, offset BIGINT, updatetime TIMESTAMP_NTZ", ["id"], "updatetime")}
    rows = [envelope("a", "t", "UPDATE", [{"id": "1", "offset": o, "updatetime": "2026-03-01 00:00:00"}]) for o in ("9", "5")]
    status = Feed(spark, None, records=feed(spark, rows), specs=own).status_rows
    assert [r.offset for r in winners(target_changes(status, own["a.t"]), own["a.t"]).select("offset").collect()] == [5]


def test_messages_with_more_than_one_document_are_malformed(spark):
    from tidemill.functions.envelope import parse_envelopes

    one = json.dumps(envelope("a", "t", "INSERT", [{"id": "1"}]))
    rows = [one, one + one, one + " xyz", one + "," + one, one + "]", f" {one}\n", ""]
    got = parse_envelopes(feed(spark, rows)).orderBy("offset").select("malformed").collect()
    assert [r.malformed for r in got] == [False, True, True, True, True, False, True]
