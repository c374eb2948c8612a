"""File-system helpers shared by the streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(spark: SparkSession, reader: DataStreamReader | DataFrameReader, path: str):
    """Read Parquet from a folder, or from one file as its folder filtered to that name.

    File stream sources watch folders; a table stored as one file is read
    through its parent folder with a file-name filter.
    """
    path = path.rstrip("/")
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
