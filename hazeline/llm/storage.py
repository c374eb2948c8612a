"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazeline.session import work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    Later steps then read rows instead of repeating the work, and a lost
    executor costs nothing but its running tasks.
    """
    path = f"{work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
