"""The change feed: Kafka topics, or a Parquet table with Kafka's record columns.

Kafka delivers ``key, value, topic, partition, offset, timestamp, timestampType``.
Offline, the same columns sit in Parquet files and are read as a batch or as a
file stream; everything downstream is identical.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_ID = ["topic", "partition", "offset"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Kafka-shaped Parquet file or folder as a batch."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def distinct_records(feed: DataFrame) -> DataFrame:
    """Count each (topic, partition, offset) once.

    A replayed dump can hold the same record twice at the same position, and
    such copies are identical in every column, so removing exact duplicate
    rows keeps one of each.  ``distinct`` groups on all columns, which Spark
    runs as a hash aggregate combined map-side (dropping duplicates by the
    three position columns alone would carry the binary payload in an
    aggregation buffer, which forces a sort-based aggregate).  The grouping
    key includes the unique position, so no key is hot.
    """
    return feed.distinct()


def stream_feed(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Kafka-shaped Parquet table: one file, or a folder of files that
    may still grow.

    ``topics`` keeps only subscribed topics, as a Kafka subscription
    does.  Files are taken oldest first; a checkpoint remembers which were read.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = path.rstrip("/")
    stream = reader.parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, a single file is accepted too
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    return stream


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics as one stream (needs the Kafka connector jar).

    ``starting_offsets`` applies only when the query has no checkpoint yet;
    after that the checkpoint decides.  Pass the JSON from
    :func:`tidemill.operators.ledger.starting_offsets_json` to resume from
    the ledger instead.  No rate limit is set unless given in ``options``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_batch(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str,
    ending_offsets: str,
) -> DataFrame:
    """Read a bounded offset range from Kafka as a batch (connector jar needed)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )
