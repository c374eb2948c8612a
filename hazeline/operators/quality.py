"""Cross-checks between the two crawls of daily readings, and month-over-month trends.

The CSV crawl and the fetched history pages both report daily readings;
where both hold a (city, day), the values should agree.  Both sides have
one row per (city, day), so the join key is spread evenly and a sort-merge
join on it needs no skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.schema import READINGS_COLUMNS
from hazeline.sources.csv_lines import with_readings

MEASURES = [c for c in READINGS_COLUMNS if c not in ("city", "obs_date")]


def reading_source_agreement(csv_readings: DataFrame, page_readings: DataFrame) -> DataFrame:
    """Per (city, day) in both crawls: whether all measures agree, and which differ.

    Two nulls agree; a null and a value differ.
    """
    a = csv_readings.select("city", "obs_date", *[F.col(c).alias(f"csv_{c}") for c in MEASURES])
    b = page_readings.select("city", "obs_date", *[F.col(c).alias(f"page_{c}") for c in MEASURES])
    joined = a.join(b, ["city", "obs_date"])
    differs = [F.when(~F.col(f"csv_{c}").eqNullSafe(F.col(f"page_{c}")), F.lit(c)) for c in MEASURES]
    diff = F.filter(F.array(*differs), lambda x: x.isNotNull())
    return joined.select("city", "obs_date", (F.size(diff) == 0).alias("agree"), diff.alias("differing"))


def monthly_trend_change(month_aqi: DataFrame) -> DataFrame:
    """Month-over-month change of each city's mean AQI, with the length of the current run.

    ``change`` is this month's mean minus the previous month present (null
    for a city's first month or a null mean on either side); ``direction``
    is up, down or flat; ``run`` counts consecutive months, ending here, with
    the same direction.  Windows are per city over its months, a partition
    bounded by the months covered.
    """
    by_city = Window.partitionBy("city").orderBy("year", "month")
    change = F.col("month_aqi") - F.lag("month_aqi").over(by_city)
    with_change = month_aqi.withColumn("change", change).withColumn(
        "direction",
        F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").when(F.col("change") == 0, "flat"),
    )
    # Gaps and islands: a new island starts wherever the direction differs from the previous month's.
    prev_dir = F.lag("direction").over(by_city)
    starts = F.when(prev_dir.eqNullSafe(F.col("direction")), F.lit(0)).otherwise(F.lit(1))
    islands = with_change.withColumn("_start", starts).withColumn(
        "_island", F.sum("_start").over(by_city.rowsBetween(Window.unboundedPreceding, 0))
    )
    run = F.row_number().over(Window.partitionBy("city", "_island").orderBy("year", "month"))
    return islands.select(
        "city", "year", "month", "month_aqi", "change", "direction",
        F.when(F.col("direction").isNotNull(), run).cast("int").alias("run"),
    )


# --- reference SQL (DuckDB)

MONTHLY_TREND_CHANGE_SQL = with_readings(
    """SELECT city, year, month, month_aqi, change, direction,
  CAST(CASE WHEN direction IS NOT NULL THEN row_number() OVER (PARTITION BY city, island ORDER BY year, month) END AS INT) AS run
FROM (SELECT *, sum(CASE WHEN prev_dir IS NOT DISTINCT FROM direction THEN 0 ELSE 1 END)
        OVER (PARTITION BY city ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS island
      FROM (SELECT *, lag(direction) OVER (PARTITION BY city ORDER BY year, month) AS prev_dir
            FROM (SELECT *, CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
                  FROM (SELECT *, month_aqi - lag(month_aqi) OVER (PARTITION BY city ORDER BY year, month) AS change
                        FROM (SELECT city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
                                avg(aqi) AS month_aqi FROM readings GROUP BY ALL)))))"""
)


def _agreement_sql() -> str:
    from hazeline.sources.pages import EXTRACT_PAGE_READINGS_SQL

    diffs = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in MEASURES)
    return with_readings(
        f"""SELECT a.city, a.obs_date, len(d) = 0 AS agree, d AS differing
FROM (SELECT a.city, a.obs_date, list_filter([{diffs}], lambda x: x IS NOT NULL) AS d
      FROM readings a JOIN pages b ON a.city = b.city AND a.obs_date = b.obs_date) a""",
        f"pages AS ({EXTRACT_PAGE_READINGS_SQL})",
    )


READING_SOURCE_AGREEMENT_SQL = _agreement_sql()


def city_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Per city and month, from its first to its last reading month: days covered and missing.

    Months without any reading appear with 0 days covered, which tells a
    missing crawl from a gap in the data.  Each city's month list is a
    ``sequence`` over its own span (bounded by the months it covers), joined
    to the per-month day counts on (city, month).
    """
    month_start = F.trunc("obs_date", "month")
    per_month = readings.groupBy("city", month_start.alias("month_start")).agg(
        F.count(F.lit(1)).alias("days_covered")
    )
    spans = per_month.groupBy("city").agg(F.min("month_start").alias("_first"), F.max("month_start").alias("_last"))
    months = spans.select(
        "city", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        months.join(per_month, ["city", "month_start"], "left")
        .select(
            "city",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            days_in_month.alias("days_in_month"),
            F.coalesce(F.col("days_covered"), F.lit(0)).cast("bigint").alias("days_covered"),
        )
        .withColumn("days_missing", (F.col("days_in_month") - F.col("days_covered")).cast("bigint"))
    )


CITY_COVERAGE_GAPS_SQL = with_readings(
    """SELECT m.city, CAST(year(m.ms) AS INT) AS year, CAST(month(m.ms) AS INT) AS month,
  CAST(day(last_day(m.ms)) AS INT) AS days_in_month, CAST(coalesce(c.n, 0) AS BIGINT) AS days_covered,
  CAST(day(last_day(m.ms)) - coalesce(c.n, 0) AS BIGINT) AS days_missing
FROM (SELECT city, CAST(unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS DATE) AS ms
      FROM (SELECT city, date_trunc('month', obs_date) AS ms FROM readings) GROUP BY city) m
LEFT JOIN (SELECT city, CAST(date_trunc('month', obs_date) AS DATE) AS ms, count(*) AS n FROM readings GROUP BY ALL) c
  ON c.city = m.city AND c.ms = m.ms"""
)
