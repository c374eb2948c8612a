"""DataFrame-level building blocks reused by many operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.session import work_dir


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give descending columns for "latest").

    ``row_number() == 1`` is planned as a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most one row per key: a key with
    millions of copies never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, pos: str = "pos"
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1 in ``pos``.

    Planned as partial and final WindowGroupLimit, so a hot group sends at
    most ``n`` rows per map task through the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


def in_ranges(df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` dealt into ranges of (within, order), and the size of each range.

    The rows are written once with the number of their range in ``_range``, so
    that every later pass sees the same ranges.  The second table has one row
    per range and ``within`` group in it: ``_n`` rows, after ``_before`` rows of
    the same group in earlier ranges.  With ``weight`` a row stands for so many.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'ranges')}/rows"
    df.repartitionByRange(*within, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range", *within).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    return rows, sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def number_in_ranges(
    rows: DataFrame, sizes: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), id_col: str = "id"
) -> DataFrame:
    """Number the rows of the ranges in ``sizes`` from 1 in ``order`` (see ``in_ranges``)."""
    own = Window.partitionBy("_range", *within).orderBy(*order)
    joined = rows.join(sizes.select("_range", *within, "_before"), ["_range", *within])
    return joined.withColumn(id_col, F.col("_before") + F.row_number().over(own)).drop("_range", "_before")


def number_rows(df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, 3 ... without gaps in ``order``, from 1 again for each group of ``within``.

    A window over the whole table, or over a group that grows with it, would
    be one task.  Here each task numbers one range of the order and adds the
    sizes of earlier ranges.  ``order`` must be unique within a group, and the
    columns of ``within`` not null.
    """
    rows, sizes = in_ranges(df, order, within)
    return number_in_ranges(rows, sizes, order, within, id_col)
