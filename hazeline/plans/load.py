"""Load jobs that write tables: the readings and the update log with their quarantines, and the stream seed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hazeline.schema import READINGS_COLUMNS
from hazeline.sources.csv_lines import REASON_BAD_DATE, REASON_HEADER, parse_lines, resolve_latest
from hazeline.sources.tables import save_table
from hazeline.streaming.updates import parse_updates

LOAD_REPORT_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ["lines_read", "header_lines", "quarantined", "loaded"]]
)


def load_readings_table(spark: SparkSession, rows: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Overwrite ``table`` with the readings and ``quarantine_table`` with unloadable lines.

    The lines are parsed once (persisted, spilling to disk) for both
    writes; returns one row: lines read, header lines, quarantined lines and
    readings rows loaded.
    """
    lines = parse_lines(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save_table(
            lines.where(F.col("reason") == REASON_BAD_DATE).select("src_file", "line_no", "city", "reason"),
            quarantine_table,
        )
        save_table(resolve_latest(lines.where(F.col("reason").isNull())).select(*READINGS_COLUMNS), table)
        read, headers, bad = lines.agg(
            F.count(F.lit(1)),
            F.count_if(F.col("reason") == REASON_HEADER),
            F.count_if(F.col("reason") == REASON_BAD_DATE),
        ).first()
    finally:
        lines.unpersist()
    loaded = spark.table(table).count()
    return spark.createDataFrame([(read, headers, bad, loaded)], LOAD_REPORT_SCHEMA)


def write_stream_seed(seed: DataFrame, table: str, export_path: str) -> None:
    """Overwrite the seed table and append the same rows to the stream's export folder.

    The export folder is append-only: each run adds new files and a file
    stream over it picks up only files it has not seen.
    """
    save_table(seed, table)
    seed.sparkSession.table(table).write.mode("append").parquet(export_path)


def load_updates(log: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode the update log once into the folder ``path``; returns accepted and quarantined messages.

    Quarantined ones keep their offset, reason and payload; ``path`` is replaced.
    """
    parsed = parse_updates(log)
    accepted = F.col("reason").isNull()
    parsed.withColumn("payload", F.when(~accepted, F.col("payload"))).withColumn("accepted", accepted).write.mode("overwrite").partitionBy("accepted").parquet(path)
    stored = log.sparkSession.read.schema(parsed.withColumn("accepted", accepted).schema).parquet(path)
    good = stored.where("accepted").select("log_offset", "city", "year", "month", "avg_month_aqi", "updated_at")
    return good, stored.where("not accepted").select("log_offset", "reason", "payload")
