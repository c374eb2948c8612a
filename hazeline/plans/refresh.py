"""Recompute and replace every mart table from the readings in one run.

The readings are written once as a snapshot table (a lost executor
recomputes from it, not from the raw lines).  Two aggregates over the snapshot,
one by month and one for the rest, hold the measures of nine marts, which are
then picked from their few rows; the rank changes read the snapshot again.  Each mart is
written as a new managed table version ``<name>__v<N>``; the name
readers use is a view that is then re-pointed at the new version, a
single catalog operation, so readers see either the old or the new
version of a mart, never a partial one.  Old versions are kept.

Optional copies: Hive-format tables in a second database (needs a
Hive-enabled session), and the numbered marts written to a relational
database through ``hazeline.sources.jdbc``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hazeline.operators import marts, reports

RESULT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def _next_version(spark: SparkSession, database: str) -> int:
    found = [t.name for t in spark.catalog.listTables(database)]
    numbers = [int(m.group(1)) for n in found if (m := re.search(r"__v(\d+)$", n))]
    return max(numbers, default=0) + 1


def refresh_marts(
    spark: SparkSession,
    readings: DataFrame,
    database: str,
    location: str | None = None,
    hive_database: str | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Write the ten marts as managed tables of ``database``; one row per table with its row count."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    version = _next_version(spark, database)
    snapshot_name = f"{database}.readings__v{version}"
    readings.write.mode("overwrite").saveAsTable(snapshot_name)
    snapshot = spark.table(snapshot_name)
    summary_name = f"{database}.summaries__v{version}"
    marts.summaries(snapshot).write.mode("overwrite").saveAsTable(summary_name)
    summary = spark.table(summary_name)
    counts = []
    for name, build in marts.MART_BUILDERS.items():
        versioned = f"{database}.{name}__v{version}"
        mart = marts.mart_from_summaries(name, summary) if name in marts.SUMMARY_MARTS else build(snapshot)
        mart.write.mode("overwrite").saveAsTable(versioned)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {versioned}")
        counts.append((name, spark.table(versioned).count()))
        if hive_database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {hive_database}")
            spark.table(versioned).write.mode("overwrite").format("hive").saveAsTable(f"{hive_database}.{name}")
    if jdbc:
        from hazeline.sources.jdbc import overwrite_table

        numbered = {
            "monthly_pm_numbered": reports.numbered_monthly_pm(spark.table(f"{database}.monthly_pm")),
            "band_counts_numbered": reports.numbered_band_counts(marts.band_counts(snapshot)),
        }
        for table, df in numbered.items():
            overwrite_table(df, jdbc["url"], table, jdbc.get("properties", {}))
    return spark.createDataFrame(counts, RESULT_SCHEMA)
