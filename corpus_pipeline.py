"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last
return the columns of ``docs``.  :func:`run` writes what a stage returns to the shared
folder and reads it for the next one, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import jobs, lines, mixing, packing, quality, simhash
from tidemill.llm.common import spare, stored, word_count
from tidemill.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, in the given columns."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def reject_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return _with_text(lines.drop_shared_lines(docs, least_documents=10), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest identifier.

    Rows are told apart by a key of their own, so of rows that repeat an identifier one
    stays at most, and a row without identifier stays if its group has none with one.
    """
    row = spare("_row", docs.columns)
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(keyed.select(order.alias("_order"), "text"), "_order", shingle=3, most_bits=3)
    first = groups.filter(F.col("_order.row") == F.col("component_id.row")).select(F.col("_order.row").alias(row))
    return keyed.join(first, row, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of their sources takes them."""
    mixed = spare("mixed", docs.columns)
    taken = mixing.mix(docs, F.array("source"), word_count(F.col("text")), column=mixed).filter(F.col(mixed)["copies"] > 0)
    return taken.withColumn(mixed, F.explode(F.sequence(F.lit(1), F.col(mixed)["copies"]))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
