"""The corpus operators applied to a folder of Parquet tables.

Each job takes ``(spark, folder)`` and returns its whole result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import exact, hosts, language, licenses, lines, mixing, neighbours, packing, phrases, quality, resampling, simhash, toxicity
from tidemill.llm.common import word_count
from tidemill.sources.tables import read_table

#: Parts of the web that are wanted or unwanted as a whole.
URL_RULES = [
    hosts.Rule("block", "net"),
    hosts.Rule("allow", "example.net", "/en/"),
    hosts.Rule("block", "example.com", "/de/"),
    hosts.Rule("allow", "org", "/fr/"),
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, by its identifier."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents")
    samples = language.draw_samples(docs.filter(_fold(5) != 0))
    found = language.identify(docs, samples)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_symbol")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the keep decision for every document."""
    return quality.judge(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three of four folds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.filter(_fold(4) != 2)))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    out = lines.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"), least_documents=10)
    return out.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page."""
    return hosts.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, most_bits=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    packed = packing.pack(read_table(spark, folder, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_table(spark, folder, "documents")
    m = mixing.mix(docs.select("doc_id", "source", "text"), F.array("source"), word_count(F.col("text")))
    return m.select("doc_id", "mixed.size", F.col("mixed.source_size")[0].alias("source_size"), F.col("mixed.target")[0].alias("target"), (F.col("mixed.size") * F.col("mixed.copies")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text, and the text's digest."""
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", F.sha2(exact.normalised(F.col("text")), 256))
    return exact.exact_duplicates(docs, also=["text_sha256"])


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of every language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
