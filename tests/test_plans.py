"""Physical plans stay in the JVM and read only the columns they need."""

import re

from feeds import folder
from tidemill.plans.common import Feed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_names_of_a_message_are_read_once(spark):
    assert plan_text(Feed(spark, folder("sf0.001")).parsed).count("schemaOfVariant(_env") == 3


def test_type_of_a_field_is_looked_up_once(spark):
    assert len(re.findall(r"spec#\d+\.fields\[", plan_text(Feed(spark, folder("sf0.001")).status_rows))) == 1


def test_ledger_scan_is_pruned(spark):
    from tidemill.plans import ledger

    p = plan_text(ledger.record_batch_offsets(spark, folder("sf0.001")))
    assert "value" not in p.split("ReadSchema:")[1].split("\n")[0]
