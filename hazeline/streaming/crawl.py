"""Monthly mean AQI maintained incrementally as crawl files land.

Each micro-batch of landed lines is parsed as the loader does.  Its valid
lines are reduced to one winner per (city, day) and appended to a state
folder of immutable deltas partitioned by (year, month, batch).  For the
months the batch touches, the current winner of every day is the line of
the greatest (src_file, line_no) over all deltas of that month, read with
partition pruning; those months' means are recomputed and replace their
rows in a versioned mart table.  So a late or revised line corrects its
month instead of duplicating it, and the result does not depend on how
lines are cut into batches.

A replayed batch overwrites only its own delta partitions (dynamic
partition overwrite) and rewrites the same mart version, so a restart
from the stream checkpoint changes nothing.  Invalid lines are written to
a quarantine folder per batch.  All of it is JVM-side DataFrame work: no
per-group Python, and no rewrite of days the batch does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from hazeline.functions.frames import keep_latest
from hazeline.sources.csv_lines import REASON_BAD_DATE, parse_lines
from hazeline.sources.versioned import VersionedTable

MART_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_aqi", DoubleType()),
    ]
)
MONTH_KEYS = ["city", "year", "month"]


def month_lines(rows: DataFrame) -> DataFrame:
    """Valid crawled lines keyed by month: city, year, month, day, src_file, line_no, aqi."""
    return (
        parse_lines(rows)
        .where(F.col("reason").isNull())
        .select(
            "city",
            F.year("obs_date").alias("year"),
            F.month("obs_date").alias("month"),
            F.dayofmonth("obs_date").alias("day"),
            "src_file",
            "line_no",
            "aqi",
        )
    )


def day_winners(lines: DataFrame) -> DataFrame:
    """One line per (city, day): the greatest (src_file, line_no)."""
    return keep_latest(
        lines, ["city", "year", "month", "day"], [F.col("src_file").desc(), F.col("line_no").desc()]
    )


def month_means(winners: DataFrame) -> DataFrame:
    """Mean AQI of each month's winning lines (null when all are null)."""
    return winners.groupBy(*MONTH_KEYS).agg(F.avg("aqi").alias("month_aqi"))


def upsert_batch(spark: SparkSession, state_root: str, mart: VersionedTable, quarantine_root: str):
    """A foreachBatch function applying one batch of landed lines to the state and the mart."""

    def apply(rows: DataFrame, batch_id: int) -> None:
        parse_lines(rows).where(F.col("reason") == REASON_BAD_DATE).select(
            "src_file", "line_no", "city", "reason"
        ).write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
        winners = day_winners(month_lines(rows)).withColumn("batch", F.lit(batch_id)).persist()
        previous = mart.read(mart.latest(below=batch_id))
        months = [(r.year, r.month) for r in winners.select("year", "month").distinct().collect()]
        if not months:
            winners.unpersist()
            mart.write(previous, batch_id)
            return
        (
            winners.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month", "batch")
            .parquet(state_root)
        )
        touched = winners.select(*MONTH_KEYS).distinct()
        in_months = F.lit(False)
        for year, month in months:
            in_months = in_months | ((F.col("year") == year) & (F.col("month") == month))
        deltas = spark.read.parquet(state_root).where(in_months & (F.col("batch") <= batch_id))
        current = month_means(day_winners(deltas.join(touched, MONTH_KEYS, "left_semi")))
        kept = previous.join(touched, MONTH_KEYS, "left_anti")
        mart.write(kept.unionByName(current.select(*MART_SCHEMA.fieldNames())), batch_id)
        winners.unpersist()

    return apply


def run_monthly_stream(spark: SparkSession, rows_stream: DataFrame, work: str, available_now: bool = True):
    """Start the mart stream; returns (queries, mart table)."""
    mart = VersionedTable(spark, f"{work}/mart", MART_SCHEMA)
    writer = rows_stream.writeStream.foreachBatch(
        upsert_batch(spark, f"{work}/state", mart, f"{work}/quarantine")
    ).option("checkpointLocation", f"{work}/checkpoints/mart")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return [writer.start()], mart


def _seed_sql() -> str:
    from hazeline.sources.csv_lines import with_readings

    return with_readings(
        """SELECT CAST(row_number() OVER (ORDER BY city, year, month) AS INT) AS id, city, year, month, month_aqi,
  0 AS processed
FROM (SELECT city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
        avg(aqi) AS month_aqi FROM readings GROUP BY ALL)"""
    )


STREAM_SEED_ROWS_SQL = _seed_sql()
