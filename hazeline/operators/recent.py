"""Per-city recent views: latest reading, last seven readings, chart trend, forecast, context.

"Last n" always counts readings rows, not calendar days.  Readings hold one
row per (city, day); the top-n selections are ``row_number() <= n`` filters
that Spark plans as partial and final WindowGroupLimit, so a city with many
rows forwards at most n rows per map task through the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.frames import in_ranges, keep_latest, top_n_per_group
from hazeline.functions.scales import AQI_CUTS, grade
from hazeline.schema import GRADES, READINGS_COLUMNS
from hazeline.sources.csv_lines import with_readings

def newest_first() -> list:
    return [F.col("obs_date").desc()]

# Forecast factors for a rising, falling and flat trend.
RISING, FALLING, FLAT = "上升", "下降", "平稳"
FACTOR = {RISING: 1.05, FALLING: 0.95, FLAT: 1.0}
CAUTION_ABOVE = 100


def latest_reading(readings: DataFrame) -> DataFrame:
    """Each city's newest readings row, all columns unchanged."""
    return keep_latest(readings, ["city"], newest_first()).select(*READINGS_COLUMNS)


def recent_history(readings: DataFrame, n: int = 7) -> DataFrame:
    """Each city's last ``n`` readings, ``pos`` 1 for the newest."""
    return top_n_per_group(readings, ["city"], newest_first(), n).select(
        "city", "obs_date", "pos", "aqi", "pm25", "pm10", "o3", "co"
    )


def recent_trend(readings: DataFrame, n: int = 7) -> DataFrame:
    """Each city's last ``n`` AQI values, ``idx`` 0 for the oldest, labelled MM-dd; null AQI is 0."""
    last = top_n_per_group(readings, ["city"], newest_first(), n)
    count = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return last.select(
        "city",
        (count - F.col("pos")).cast("int").alias("idx"),
        "obs_date",
        F.date_format("obs_date", "MM-dd").alias("label"),
        F.coalesce(F.col("aqi"), F.lit(0)).alias("aqi"),
    )


def trend_forecast(readings: DataFrame) -> DataFrame:
    """Next-day AQI estimate from each city's last three readings.

    a0 is the newest AQI and a2 the third newest.  Rising when a0 > a2,
    falling when a0 < a2, else flat; the estimate is
    ``trunc((a0 + a1 + a2) / 3 * f)`` with f = 1.05, 0.95 or 1.0, graded on
    the AQI scale with a caution above 100.  Cities with fewer than three
    rows, or a null AQI among them, get no forecast.
    """
    last3 = top_n_per_group(readings, ["city"], newest_first(), 3)
    a = {i: F.max(F.when(F.col("pos") == i + 1, F.col("aqi"))) for i in range(3)}
    per_city = (
        last3.groupBy("city")
        .agg(F.count("aqi").alias("_n"), a[0].alias("a0"), a[1].alias("a1"), a[2].alias("a2"))
        .where(F.col("_n") == 3)
    )
    trend = (
        F.when(F.col("a0") > F.col("a2"), F.lit(RISING))
        .when(F.col("a0") < F.col("a2"), F.lit(FALLING))
        .otherwise(F.lit(FLAT))
    )
    factor = (
        F.when(F.col("trend") == RISING, F.lit(FACTOR[RISING]))
        .when(F.col("trend") == FALLING, F.lit(FACTOR[FALLING]))
        .otherwise(F.lit(FACTOR[FLAT]))
    )
    mean3 = sum((F.col(c).cast("double") for c in ("a0", "a1", "a2")), F.lit(0.0)) / F.lit(3.0)
    return (
        per_city.withColumn("trend", trend)
        .withColumn("predicted_aqi", (mean3 * factor).try_cast("int"))
        .select(
            "city",
            "trend",
            "predicted_aqi",
            grade("predicted_aqi", AQI_CUTS, GRADES).alias("level"),
            (F.col("predicted_aqi") > F.lit(CAUTION_ABOVE)).alias("caution"),
        )
    )


def city_context(readings: DataFrame, n: int = 7) -> DataFrame:
    """Per city: newest values, truncated mean AQI (0 when none), row count, last n (date, aqi).

    Two aggregates keyed by city, joined one row to one row: the whole-city
    figures (combined on the map side) and the last ``n`` rows.
    """
    totals = readings.groupBy("city").agg(
        F.coalesce(F.avg("aqi").cast("int"), F.lit(0)).alias("mean_aqi"),
        F.count(F.lit(1)).alias("rows"),
    )
    last = top_n_per_group(readings, ["city"], newest_first(), n)
    newest = F.struct(*[F.col(c) for c in ["obs_date", "aqi", "pm25", "pm10", "o3", "co"]])
    recent = last.groupBy("city").agg(
        F.max_by(newest, F.col("obs_date")).alias("_new"),
        F.sort_array(F.collect_list(F.struct("obs_date", "aqi")), asc=False).alias("history"),
    )
    return recent.join(totals, "city").select(
        "city",
        "_new.obs_date",
        "_new.aqi",
        "_new.pm25",
        "_new.pm10",
        "_new.o3",
        "_new.co",
        "mean_aqi",
        "rows",
        "history",
    )


def readings_page(readings: DataFrame, page: str | None, size: int = 20) -> DataFrame:
    """One page of ``size`` readings ordered by city then date, with page, pages and total.

    A missing or non-integer page is page 1; an integer below 1 or above the
    last page is the last page.  Only a count per city and month is ordered; its
    running total finds the few months that hold the page.
    """
    month = F.trunc("obs_date", "month")
    counts, sizes = in_ranges(readings.groupBy("city", month.alias("_month")).agg(F.count(F.lit(1)).alias("_days")), ["city", "_month"], weight="_days")
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    pages = max(1, math.ceil(total / size))
    served = 1
    if page is not None:
        text = page.strip()
        body = text[1:] if text[:1] in "+-" else text
        if body and body.isascii() and body.isdigit():
            served = int(text)
            if served < 1 or served > pages:
                served = pages
    first, last = (served - 1) * size + 1, served * size
    held = sizes.where((F.col("_before") < last) & (F.col("_before") + F.col("_n") >= first)).select("_range", "_before")
    up_to = F.sum("_days").over(Window.partitionBy("_range").orderBy("city", "_month"))
    months = counts.join(held, "_range").withColumn("_until", F.col("_before") + up_to)
    months = months.where((F.col("_until") >= first) & (F.col("_until") - F.col("_days") < last))
    # No more months than rows on a page.
    chosen = F.broadcast(months.select("city", "_month", (F.col("_until") - F.col("_days")).alias("_from")))
    position = F.col("_from") + F.row_number().over(Window.partitionBy("city", "_month").orderBy("obs_date"))
    numbered = readings.withColumn("_month", month).join(chosen, ["city", "_month"]).withColumn("_pos", position)
    return numbered.where(F.col("_pos").between(first, last)).orderBy("_pos").select(
        *READINGS_COLUMNS,
        F.lit(served).cast("int").alias("page"),
        F.lit(pages).cast("int").alias("pages"),
        F.lit(total).cast("bigint").alias("total"),
    )


# --- reference SQL (DuckDB)

_LAST7 = "(SELECT *, row_number() OVER (PARTITION BY city ORDER BY obs_date DESC) AS pos FROM readings)"

LATEST_READING_SQL = with_readings(
    f"SELECT city, obs_date, quality, aqi, aqi_rank, pm25, pm10, so2, no2, co, o3 FROM {_LAST7} WHERE pos = 1"
)

RECENT_HISTORY_SQL = with_readings(
    f"SELECT city, obs_date, CAST(pos AS INT) AS pos, aqi, pm25, pm10, o3, co FROM {_LAST7} WHERE pos <= 7"
)

RECENT_TREND_SQL = with_readings(
    f"""SELECT city, CAST(count(*) OVER (PARTITION BY city) - pos AS INT) AS idx, obs_date,
  strftime(obs_date, '%m-%d') AS label, coalesce(aqi, 0) AS aqi
FROM {_LAST7} WHERE pos <= 7"""
)

TREND_FORECAST_SQL = with_readings(
    f"""SELECT city, trend, p AS predicted_aqi,
  CASE WHEN p <= 50 THEN '优' WHEN p <= 100 THEN '良' WHEN p <= 150 THEN '轻度污染' WHEN p <= 200 THEN '中度污染'
       WHEN p <= 300 THEN '重度污染' ELSE '严重污染' END AS level, p > 100 AS caution
FROM (SELECT city, trend, CAST(trunc(CAST(a0 + a1 + a2 AS DOUBLE) / 3.0
        * CASE trend WHEN '上升' THEN 1.05 WHEN '下降' THEN 0.95 ELSE 1.0 END) AS INT) AS p
      FROM (SELECT city, a0, a1, a2, CASE WHEN a0 > a2 THEN '上升' WHEN a0 < a2 THEN '下降' ELSE '平稳' END AS trend
            FROM (SELECT city, count(aqi) AS n, max(aqi) FILTER (WHERE pos = 1) AS a0,
                    max(aqi) FILTER (WHERE pos = 2) AS a1, max(aqi) FILTER (WHERE pos = 3) AS a2
                  FROM {_LAST7} WHERE pos <= 3 GROUP BY city) WHERE n = 3))"""
)

CITY_CONTEXT_SQL = with_readings(
    f"""SELECT l.city, l.obs_date, l.aqi, l.pm25, l.pm10, l.o3, l.co, t.mean_aqi, t.rows, h.history
FROM {_LAST7} l
JOIN (SELECT city, coalesce(CAST(trunc(avg(aqi)) AS INT), 0) AS mean_aqi, CAST(count(*) AS BIGINT) AS rows
      FROM readings GROUP BY city) t ON t.city = l.city
JOIN (SELECT city, list({{'obs_date': obs_date, 'aqi': aqi}} ORDER BY obs_date DESC) AS history
      FROM {_LAST7} WHERE pos <= 7 GROUP BY city) h ON h.city = l.city
WHERE l.pos = 1"""
)

READINGS_PAGE_SQL = with_readings(
    """SELECT city, obs_date, quality, aqi, aqi_rank, pm25, pm10, so2, no2, co, o3,
  1 AS page, CAST(greatest(1, ceil(total / 20)) AS INT) AS pages, total
FROM (SELECT *, CAST(count(*) OVER () AS BIGINT) AS total FROM readings)
ORDER BY city, obs_date LIMIT 20"""
)
