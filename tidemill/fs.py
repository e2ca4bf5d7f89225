"""Small file-system queries through Hadoop's FileSystem, so they work on any
storage Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _resolve(spark, path)
    return bool(fs.exists(jpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = _resolve(spark, path)
    fs.mkdirs(jpath)


def list_file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; empty when it does not exist."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    fs, jpath = _resolve(spark, path)
    draft = jpath.suffix(".draft")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    if not fs.rename(draft, jpath):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, jpath = _resolve(spark, path)
    source = fs.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def set_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Date a file: when it was last changed, in seconds since 1970."""
    fs, jpath = _resolve(spark, path)
    fs.setTimes(jpath, seconds * 1000, -1)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file, or a folder with all it holds.  Callers pass only what they made themselves."""
    fs, jpath = _resolve(spark, path)
    fs.delete(jpath, True)
