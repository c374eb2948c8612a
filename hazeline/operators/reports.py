"""Reports over the marts: leaderboards, summaries, shares, top-k lists and numbered copies.

These read the small mart tables (one row per city and month, or per
band), not the readings.  Numberings that span all cities go through
``number_rows``, which numbers ranges of cities in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.frames import in_ranges, number_in_ranges, number_rows, top_n_per_group
from hazeline.functions.scales import good_days_band
from hazeline.sources.csv_lines import with_readings


def good_days_leaderboard(good_days: DataFrame) -> DataFrame:
    """Cities ranked within each month by good-air days (ties by city), with % of the best.

    ``position`` increases by one per city, so ties get different positions;
    ``pct_of_best`` is 0 when the month's best is 0.
    """
    month, order = ["year", "month"], [F.col("good_days").desc(), F.col("city")]
    rows, sizes = in_ranges(good_days, order, month)
    ranked = number_in_ranges(rows, sizes, order, month, "position")
    best = rows.groupBy(*month).agg(F.max("good_days").alias("_best"))
    return ranked.join(best, month).select(
        "year",
        "month",
        "city",
        "good_days",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.try_divide(F.col("good_days").cast("double"), "_best") * 100.0, F.lit(0.0)).alias("pct_of_best"),
    )


def period_ranking(good_days: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """One month's leaderboard with each city's position in the month before and its climb since.

    ``year`` and ``month`` are those of the newest month unless given.  A city
    without a row in the month before has no ``previous_position`` and ``climb``.
    """
    if year is None or month is None:
        newest = latest_period(good_days).first() or {"year": 0, "month": 0}
        year, month = newest["year"] if year is None else year, newest["month"] if month is None else month
    number, chosen = F.col("year") * 12 + F.col("month"), year * 12 + month
    ranked = good_days_leaderboard(good_days.where(number.isin(chosen, chosen - 1)))
    before = ranked.where(number == chosen - 1).select("city", F.col("position").alias("previous_position"))
    return ranked.where(number == chosen).join(before, "city", "left").select(
        "year", "month", "city", "good_days", "position", "pct_of_best", "previous_position",
        (F.col("previous_position") - F.col("position")).alias("climb"),
    )


def month_summary(good_days: DataFrame) -> DataFrame:
    """Per month: cities, total and largest good days, and the leading city (ties by city)."""
    return good_days.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("good_days").alias("total_days"),
        F.max("good_days").alias("max_days"),
        F.min_by("city", F.struct(-F.col("good_days"), F.col("city"))).alias("best_city"),
    )


def good_days_distribution(good_days: DataFrame) -> DataFrame:
    """Cities per band of good-air days in each month (right-closed bands, empty bands absent)."""
    return good_days.groupBy("year", "month", good_days_band("good_days").alias("band")).agg(
        F.count(F.lit(1)).alias("cities")
    )


def period_options(good_days: DataFrame) -> DataFrame:
    """Distinct years (newest first), months and cities (ascending) offered as report filters."""
    option = lambda kind, value, order: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), order.alias("_order"))
    year, month = F.col("year"), F.col("month")
    options = F.array(option("year", year, -year), option("month", month, month), option("city", F.col("city"), F.lit(0)))
    distinct = good_days.select(F.inline(options)).distinct()
    return number_rows(distinct, ["_order", "value"], ["kind"], "pos").select("kind", "value", F.col("pos").cast("int").alias("pos"))


def latest_period(good_days: DataFrame) -> DataFrame:
    """The newest (year, month) present; no row for empty input."""
    return good_days.select("year", "month").orderBy(F.col("year").desc(), F.col("month").desc()).limit(1)


def band_shares(band_counts: DataFrame) -> DataFrame:
    """Each band's count, its scale's total and its share in percent to one decimal.

    The share is rounded half away from zero on the exact fraction
    (integer arithmetic), so it does not depend on floating-point noise.
    """
    total = F.sum("n").over(Window.partitionBy("scale"))
    with_total = band_counts.withColumn("total", total)
    tenths = F.expr("div(n * 2000 + total, total * 2)")
    return with_total.select("scale", "bucket", "n", "total", (tenths / 10.0).alias("pct"))


def cleanest_cities(city_avg: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the lowest mean AQI (exact mean ordering, then city), mean truncated."""
    top = city_avg.where(F.col("avg_aqi").isNotNull()).orderBy("avg_aqi", "city").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("avg_aqi", "city")).alias("position"),
        "city",
        F.col("avg_aqi").cast("int").alias("avg_aqi"),
    )


def top_cities_by_gas(peaks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest peak SO2, and separately NO2 (ties by city)."""
    gases = F.array(*[F.struct(F.lit(gas).alias("gas"), F.col(f"max_{gas}").alias("peak")) for gas in ("so2", "no2")])
    rows = peaks.select("city", F.inline(gases)).where(F.col("peak").isNotNull())
    return top_n_per_group(rows, ["gas"], [F.col("peak").desc(), F.col("city")], k, "position").select("gas", "position", "city", "peak")


def numbered_band_counts(band_counts: DataFrame) -> DataFrame:
    """Band counts numbered 1, 2, ... per scale in code-point order of the label."""
    ids = F.row_number().over(Window.partitionBy("scale").orderBy("bucket"))
    return band_counts.select("scale", ids.alias("id"), "bucket", "n")


def numbered_monthly_pm(pm: DataFrame) -> DataFrame:
    """Monthly particulate means numbered 1, 2, ... by city, year and month."""
    return number_rows(pm, ["city", "year", "month"]).select(
        F.col("id").cast("int").alias("id"), "city", "year", "month", "avg_pm25", "avg_pm10"
    )


def city_year_series(pm: DataFrame, city: str | None = None, year: int | None = None) -> DataFrame:
    """Monthly particulate means labelled '{month}月', in month order within city and year.

    ``city`` and ``year`` optionally keep one city and/or year.
    """
    if city is not None:
        pm = pm.where(F.col("city") == city)
    if year is not None:
        pm = pm.where(F.col("year") == year)
    return pm.select(
        "city",
        "year",
        "month",
        F.concat(F.col("month").cast("string"), F.lit("月")).alias("label"),
        "avg_pm25",
        "avg_pm10",
    ).orderBy("city", "year", "month")


def search_cities(peaks: DataFrame, term: str) -> DataFrame:
    """Peak-gas rows whose city contains ``term``, ignoring case; an empty term keeps all."""
    if term == "":
        return peaks
    # One lower-case letter for every letter, wherever it stands in a word.
    folded = lambda c: F.lower(F.translate(c, "İΣ", "iσ"))
    return peaks.where(folded(F.col("city")).contains(folded(F.lit(term))))


def approx_aqi_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily AQI per city.

    ``percentile_approx`` keeps a mergeable sketch per city, combined on the
    map side; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("aqi").isNotNull())
        .groupBy("city")
        .agg(F.count("aqi").alias("n"), q.alias("_q"))
        .select("city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# --- reference SQL (DuckDB)

_GOOD_DAYS_CTE = """good AS (
  SELECT city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
         CAST(count(*) FILTER (WHERE aqi < 50) AS BIGINT) AS good_days
  FROM readings GROUP BY ALL)"""


def _with_good_days(sql: str) -> str:
    return with_readings(sql, _GOOD_DAYS_CTE)


GOOD_DAYS_LEADERBOARD_SQL = _with_good_days(
    """SELECT year, month, city, good_days,
  CAST(row_number() OVER (PARTITION BY year, month ORDER BY good_days DESC, city) AS INT) AS position,
  coalesce(CAST(good_days AS DOUBLE) / nullif(max(good_days) OVER (PARTITION BY year, month), 0) * 100.0, 0.0)::DOUBLE AS pct_of_best
FROM good"""
)

PERIOD_RANKING_SQL = f"""
WITH ranked AS (SELECT *, year * 12 + month AS number FROM ({GOOD_DAYS_LEADERBOARD_SQL}) l)
SELECT n.year, n.month, n.city, n.good_days, n.position, n.pct_of_best,
  b.position AS previous_position, b.position - n.position AS climb
FROM ranked n LEFT JOIN ranked b ON b.city = n.city AND b.number = n.number - 1
WHERE n.number = (SELECT max(number) FROM ranked)
"""

MONTH_SUMMARY_SQL = _with_good_days(
    """SELECT year, month, CAST(count(*) AS BIGINT) AS cities, CAST(sum(good_days) AS BIGINT) AS total_days,
  max(good_days) AS max_days, arg_min(city, (-good_days, city)) AS best_city
FROM good GROUP BY year, month"""
)

GOOD_DAYS_DISTRIBUTION_SQL = _with_good_days(
    """SELECT year, month, CASE WHEN good_days <= 5 THEN '0-5天' WHEN good_days <= 10 THEN '6-10天'
  WHEN good_days <= 15 THEN '11-15天' WHEN good_days <= 20 THEN '16-20天' WHEN good_days <= 25 THEN '21-25天'
  ELSE '26-30天' END AS band, CAST(count(*) AS BIGINT) AS cities
FROM good GROUP BY ALL"""
)

PERIOD_OPTIONS_SQL = _with_good_days(
    """SELECT 'year' AS kind, CAST(year AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY year DESC) AS INT) AS pos
FROM (SELECT DISTINCT year FROM good)
UNION ALL
SELECT 'month', CAST(month AS VARCHAR), CAST(row_number() OVER (ORDER BY month) AS INT) FROM (SELECT DISTINCT month FROM good)
UNION ALL
SELECT 'city', city, CAST(row_number() OVER (ORDER BY city) AS INT) FROM (SELECT DISTINCT city FROM good)"""
)

LATEST_PERIOD_SQL = _with_good_days("SELECT year, month FROM good ORDER BY year DESC, month DESC LIMIT 1")

_HIST_CTE = f"""SELECT 'co' AS scale, bucket, CAST(count(*) AS BIGINT) AS n FROM (SELECT CASE
  WHEN co >= 0 AND co < 0.25 THEN '0-0.25' WHEN co >= 0.25 AND co < 0.5 THEN '0.25-0.5'
  WHEN co >= 0.5 AND co < 0.75 THEN '0.5-0.75' WHEN co >= 0.75 AND co < 1 THEN '0.75-1' ELSE '1以上' END AS bucket
  FROM readings) GROUP BY bucket
UNION ALL
SELECT 'o3', bucket, CAST(count(*) AS BIGINT) FROM (SELECT CASE
  WHEN o3 >= 0 AND o3 < 25 THEN '0-25' WHEN o3 >= 25 AND o3 < 50 THEN '25-50'
  WHEN o3 >= 50 AND o3 < 75 THEN '50-75' WHEN o3 >= 75 AND o3 < 100 THEN '75-100' ELSE '100以上' END AS bucket
  FROM readings) GROUP BY bucket"""

BAND_SHARES_SQL = with_readings(
    f"""SELECT scale, bucket, n, total, ((n * 2000 + total) // (total * 2)) / 10.0::DOUBLE AS pct
FROM (SELECT *, CAST(sum(n) OVER (PARTITION BY scale) AS BIGINT) AS total FROM ({_HIST_CTE}))"""
)

NUMBERED_BAND_COUNTS_SQL = with_readings(
    f"""SELECT scale, CAST(row_number() OVER (PARTITION BY scale ORDER BY bucket) AS INT) AS id, bucket, n
FROM ({_HIST_CTE})"""
)

CLEANEST_CITIES_SQL = with_readings(
    """SELECT CAST(row_number() OVER (ORDER BY a, city) AS INT) AS position, city, CAST(trunc(a) AS INT) AS avg_aqi
FROM (SELECT city, avg(aqi) AS a FROM readings GROUP BY city HAVING avg(aqi) IS NOT NULL
      ORDER BY a, city LIMIT 5)"""
)

TOP_CITIES_BY_GAS_SQL = with_readings(
    """SELECT 'so2' AS gas, CAST(row_number() OVER (ORDER BY max_so2 DESC, city) AS INT) AS position, city, max_so2 AS peak
FROM (SELECT * FROM peaks WHERE max_so2 IS NOT NULL ORDER BY max_so2 DESC, city LIMIT 5)
UNION ALL
SELECT 'no2', CAST(row_number() OVER (ORDER BY max_no2 DESC, city) AS INT), city, max_no2
FROM (SELECT * FROM peaks WHERE max_no2 IS NOT NULL ORDER BY max_no2 DESC, city LIMIT 5)""",
    "peaks AS (SELECT city, max(so2) AS max_so2, max(no2) AS max_no2 FROM readings GROUP BY city)",
)

_PM_SELECT = """SELECT city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10 FROM readings GROUP BY ALL"""

NUMBERED_MONTHLY_PM_SQL = with_readings(
    f"""SELECT CAST(row_number() OVER (ORDER BY city, year, month) AS INT) AS id, city, year, month, avg_pm25, avg_pm10
FROM ({_PM_SELECT})"""
)

CITY_YEAR_SERIES_SQL = with_readings(
    f"""SELECT city, year, month, CAST(month AS VARCHAR) || '月' AS label, avg_pm25, avg_pm10
FROM ({_PM_SELECT})"""
)

SEARCH_CITIES_SQL = with_readings(
    """SELECT city, max(so2) AS max_so2, max(no2) AS max_no2 FROM readings
GROUP BY city HAVING contains(lower(city), lower('江'))"""
)

APPROX_AQI_QUANTILES_SQL = with_readings(
    """SELECT city, CAST(count(*) AS BIGINT) AS n,
  CAST(max(aqi) FILTER (WHERE r = CAST(ceil(0.5 * c) AS BIGINT)) AS INT) AS p50,
  CAST(max(aqi) FILTER (WHERE r = CAST(ceil(0.9 * c) AS BIGINT)) AS INT) AS p90,
  CAST(max(aqi) FILTER (WHERE r = CAST(ceil(0.99 * c) AS BIGINT)) AS INT) AS p99
FROM (SELECT city, aqi, row_number() OVER (PARTITION BY city ORDER BY aqi) AS r, count(*) OVER (PARTITION BY city) AS c
      FROM readings WHERE aqi IS NOT NULL)
GROUP BY city"""
)
