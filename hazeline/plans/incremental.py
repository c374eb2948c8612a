"""Merge newly landed crawl files into the readings table, restartably.

Each distinct ``src_file`` of the crawled lines is one landed batch.  A run
applies the files not applied yet (in ascending name order, optionally a
limited number per run): their valid lines are upserted by
(city, obs_date), an incoming line replacing the stored row when its
(src_file, line_no) is greater.  Because the winner of a day is the
greatest (src_file, line_no), applying files one by one, all at once or
again gives the same table, equal to a full load of every line.

Storage is merge-on-read.  A run writes only its own lines, resolved to one
per day, as the delta partition ``run=N``, and then commits by writing
version N of the applied-files list.  The table is the resolution of the
committed deltas (and of the latest compacted base, if any): deltas of a
run that never committed are ignored, and rerunning it overwrites its own
partition.  A run therefore writes in proportion to what landed, not to the
table; ``compact`` folds the committed deltas into a new base version when
reads should become cheaper.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hazeline.schema import READINGS_COLUMNS, READINGS_SCHEMA
from hazeline.sources.csv_lines import REASON_BAD_DATE, parse_lines, resolve_latest
from hazeline.sources.files import exists
from hazeline.sources.versioned import VersionedTable

STORED_SCHEMA = StructType(
    [*READINGS_SCHEMA.fields, StructField("src_file", StringType()), StructField("line_no", LongType())]
)
DELTA_SCHEMA = StructType([*STORED_SCHEMA.fields, StructField("run", IntegerType())])
APPLIED_SCHEMA = StructType([StructField("src_file", StringType())])


class CrawlMerge:
    """The readings table kept up to date from landed crawl files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.deltas_root = f"{self.root}/deltas"
        self.applied = VersionedTable(spark, f"{self.root}/applied", APPLIED_SCHEMA)
        self.base = VersionedTable(spark, f"{self.root}/base", STORED_SCHEMA)

    def current_version(self) -> int | None:
        """The newest committed run."""
        return self.applied.latest()

    def _deltas(self, after: int | None, upto: int) -> DataFrame:
        if not exists(self.spark, self.deltas_root):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(self.deltas_root).where(F.col("run") <= upto)
        if after is not None:
            deltas = deltas.where(F.col("run") > after)
        return deltas.select(*STORED_SCHEMA.fieldNames())

    def stored(self) -> DataFrame:
        """The current table with each row's winning (src_file, line_no)."""
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        base_version = self.base.latest(below=v + 1)
        rows = self._deltas(base_version, v)
        if base_version is not None:
            rows = self.base.read(base_version).unionByName(rows)
        return resolve_latest(rows)

    def table(self) -> DataFrame:
        """The current readings table (empty before the first run)."""
        return self.stored().select(*READINGS_COLUMNS)

    def pending_files(self, rows: DataFrame) -> list[str]:
        """Landed files not applied yet, ascending (file names only, one per landed batch)."""
        v = self.current_version()
        applied = self.applied.read(v) if v is not None else self.spark.createDataFrame([], APPLIED_SCHEMA)
        pending = rows.select("src_file").distinct().join(applied, "src_file", "left_anti")
        return sorted(r.src_file for r in pending.collect())

    def run(self, rows: DataFrame, files_per_run: int | None = None) -> DataFrame:
        """Apply pending files (all, or the first ``files_per_run``); return the current table."""
        files = self.pending_files(rows)
        if files_per_run is not None:
            files = files[:files_per_run]
        if not files:
            return self.table()
        v = self.current_version()
        new_version = 0 if v is None else v + 1
        lines = parse_lines(rows.where(F.col("src_file").isin(files)))
        lines.where(F.col("reason") == REASON_BAD_DATE).select("src_file", "line_no", "city", "reason").write.mode(
            "overwrite"
        ).parquet(f"{self.root}/quarantine/run={new_version}")
        incoming = resolve_latest(lines.where(F.col("reason").isNull())).select(*STORED_SCHEMA.fieldNames())
        (
            incoming.withColumn("run", F.lit(new_version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run")
            .parquet(self.deltas_root)
        )
        applied_before = self.applied.read(v) if v is not None else self.spark.createDataFrame([], APPLIED_SCHEMA)
        now_applied = applied_before.unionByName(self.spark.createDataFrame([(f,) for f in files], APPLIED_SCHEMA))
        self.applied.write(now_applied, new_version)
        return self.table()

    def compact(self) -> None:
        """Fold every committed delta into a base version, so reads resolve fewer rows."""
        v = self.current_version()
        if v is not None and self.base.latest() != v:
            self.base.write(self.stored(), v)
