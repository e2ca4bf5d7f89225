"""Session helpers: where a job may write its tables, checkpoints and scratch data.

All writes go under the shared folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name storage every executor can reach (HDFS, object
storage); it is read from the session and never guessed.  Only a local-mode
session without the setting gets a fresh temporary folder, which is what tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidemill-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared root."""
    return f"{shared_root(spark)}/tidemill/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later steps read the files, so what led to them runs once and a
    lost executor costs a re-read.  Who then asks for some values of the columns ``by``
    reads only their rows.
    """
    path = new_run_dir(df.sparkSession, label)
    (df.hint("rebalance", *map(F.col, by)) if by else df).write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
