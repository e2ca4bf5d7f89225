"""Plain-text round trip of document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import new_run_dir
from tidemill.sources.tables import read_table, read_text_lines

#: Line breaks: CRLF, LF or CR.
LINE_BREAK = r"\r\n|\n|\r"


def split_lines(text: F.Column) -> F.Column:
    """Split text at every line break, keeping empty pieces."""
    return F.split(text, LINE_BREAK, -1)


def documents_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every line of document text as text files and read them back,
    one row per line."""
    docs = read_table(spark, folder, "documents").where(F.col("text").isNotNull())
    lines = docs.select(F.explode(split_lines(F.col("text"))).alias("value"))
    path = new_run_dir(spark, "text") + "/documents"
    lines.write.mode("overwrite").text(path)
    return read_text_lines(spark, path)
