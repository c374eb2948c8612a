"""Catalog helpers: SQL over a named view, and saving managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a managed Parquet table, creating its database if needed.

    ``partition_by`` (for example ``["year"]``) lets later filters prune files.
    """
    if "." in name:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.', 1)[0]}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
