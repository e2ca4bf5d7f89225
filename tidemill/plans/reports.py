"""Feed diagnostics: repeats, producer retries, late records, hot keys and
partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import reports
from tidemill.plans.common import Feed


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once, as a replayed dump leaves them."""
    return reports.duplicate_records(Feed(spark, folder).raw)


def producer_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a producer sent twice to one partition."""
    return reports.producer_retries(Feed(spark, folder).distinct("key", "value"))


def late_record_report(spark: SparkSession, folder: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Records whose timestamp lags behind earlier offsets of their partition."""
    return reports.late_records(Feed(spark, folder).distinct("timestamp"), threshold_seconds)


def hot_keys_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten message keys with the most records."""
    return reports.hot_keys(Feed(spark, folder).distinct("key"), 10)


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How records and change rows spread over topic partitions."""
    return reports.partition_skew(Feed(spark, folder).parsed)


def keys_spanning_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys whose records sit in more than one partition."""
    return reports.keys_spanning_partitions(Feed(spark, folder).distinct("key"))


#: Reference SQL (DuckDB): positions stored more than once.
REPEATED_POSITIONS = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM change_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

#: Reference SQL (DuckDB): same key and value at several offsets of a partition.
PRODUCER_RETRIES = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", key, value
  FROM change_messages WHERE value IS NOT NULL
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM d
GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
"""

#: Reference SQL (DuckDB): keys whose records lie in several topic partitions.
KEYS_IN_SEVERAL_PARTITIONS = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", key
  FROM change_messages WHERE key IS NOT NULL
)
SELECT decode(key) AS key_text,
       CAST(count(DISTINCT (topic, "partition")) AS INTEGER) AS n_partitions,
       count(*) AS records
FROM d
GROUP BY key
HAVING count(DISTINCT (topic, "partition")) >= 2
"""

#: Reference SQL (DuckDB): the ten keys with the most distinct records.
TOP_TEN_KEYS = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM change_messages),
k AS (SELECT key, count(*) AS records FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key) AS INTEGER) AS rank,
       decode(key) AS key_text, records,
       records / (SELECT count(*) FROM d) AS share
FROM k
ORDER BY records DESC, key
LIMIT 10
"""

#: Reference SQL (DuckDB): records more than a minute behind an earlier offset.
LATE_RECORDS = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_messages),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM d
)
SELECT topic, "partition", "offset", epoch_ms(ahead) - epoch_ms("timestamp") AS behind_ms
FROM w
WHERE epoch_ms(ahead) - epoch_ms("timestamp") > 60000
"""
