"""Tables kept as numbered, immutable Parquet versions under one folder.

Each write goes to a new ``v=<number>`` folder; Spark's job commit drops a
``_SUCCESS`` marker only after every file is in place, and readers take
the highest version that carries it.  So a reader sees either the old or
the new table, never a half-written one, and rewriting the same version
after a failure (a replayed micro-batch) yields the same result.  Nothing
is deleted: old versions stay for readers still using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="


class VersionedTable:
    """A folder of committed versions of one table."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest(self, below: int | None = None) -> int | None:
        """The newest committed version (strictly below ``below`` when given)."""
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def path_of(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def read(self, version: int | None = None) -> DataFrame:
        """One committed version (the newest by default); an empty table when there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path_of(v))

    def read_all(self, versions: list[int]) -> DataFrame:
        """The rows of several committed versions; an empty table for none."""
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path_of, versions))

    def write(self, df: DataFrame, version: int) -> None:
        """Write (or rewrite, after a failure) one version; it becomes visible on commit."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path_of(version))
