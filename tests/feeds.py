"""Helpers that build small made-up feeds for tests and find the stored tables."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from tidemill.sources.feed import FEED_SCHEMA
from tidemill.sources.specs import TableSpec, parse_ddl


DATA = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA, name)


def feed(spark, payloads, topic="t", partition=0, start=0):
    """Kafka-shaped records; a payload is a dict (dumped as JSON), text, or None."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, (dict, list)) else p
        value = bytearray(text.encode("utf-8")) if text is not None else None
        rows.append((None, value, topic, partition, start + i, datetime(2026, 3, 2, 0, 0, i % 60), 0))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def envelope(db, table, op, rows):
    return {"database": db, "table": table, "type": op, "data": rows}


def spec(target, ddl, keys=(), version=None, partition=None):
    db, _, table = target.partition(".")
    return TableSpec(target, db, table, tuple(keys), version, partition, parse_ddl(ddl))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())
