import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("source", StringType()), StructField("sequence_id", StringType())])

#: Made-up rows: nulls, blanks, repeated rows and ties; ``sequence_id`` clashes with a result column.
ODD = [
    (1, None, "a", "x"), (2, "", "a", None), (3, " \n\t ", None, "x"), (4, "one", "b", "x"), (4, "one", "b", "x"),
    (None, "no identifier here", "b", "x"), (5, "word " * 30_000, "b", "x"), (6, "Ünï çødé 漢字 🙂\n\n" * 3, "c", "x"), (7, "ONE", "a", "x"),
]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
