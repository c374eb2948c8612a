"""Per-row grades and advice: AQI levels, particulate status, gas levels, protective advice.

These are projections (no shuffle) built from the scales in
``hazeline.functions.scales``; null input gives null grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import scales
from hazeline.schema import GRADES
from hazeline.sources.csv_lines import with_readings


def aqi_grades(readings: DataFrame) -> DataFrame:
    """Six-level AQI grade of every reading, with its colour and advice (right-closed)."""
    idx = scales.aqi_level_index("aqi")
    return readings.select("city", "obs_date", "aqi", idx.alias("level_index")).select(
        "city",
        "obs_date",
        "aqi",
        "level_index",
        scales.label_of(F.col("level_index"), GRADES).alias("level"),
        scales.label_of(F.col("level_index"), scales.AQI_COLORS).alias("color"),
        scales.label_of(F.col("level_index"), scales.AQI_ADVICE).alias("advice"),
    )


def particulate_status(readings: DataFrame) -> DataFrame:
    """PM2.5 and PM10 of every reading graded excellent, good or over the limit."""
    return readings.select(
        "city",
        "obs_date",
        "pm25",
        "pm10",
        scales.pm25_status("pm25").alias("pm25_status"),
        scales.pm10_status("pm10").alias("pm10_status"),
    )


def gas_grades(peaks: DataFrame) -> DataFrame:
    """Six-level grades of each city's peak SO2 and NO2 and the worse of the two."""
    so2 = scales.so2_level_index("max_so2")
    no2 = scales.no2_level_index("max_no2")
    return peaks.select(
        "city",
        "max_so2",
        "max_no2",
        scales.label_of(so2, GRADES).alias("so2_level"),
        scales.label_of(no2, GRADES).alias("no2_level"),
        scales.worse_level(so2, no2).alias("overall_level"),
    )


def health_advice(readings: DataFrame) -> DataFrame:
    """Mask, ventilation and outdoor-exercise advice codes from every reading's AQI."""
    return readings.select(
        "city",
        "obs_date",
        "aqi",
        scales.grade("aqi", scales.MASK_CUTS, scales.MASK_LABELS).alias("mask"),
        scales.grade("aqi", scales.VENTILATION_CUTS, scales.VENTILATION_LABELS).alias("ventilation"),
        scales.grade("aqi", scales.OUTDOOR_CUTS, scales.OUTDOOR_LABELS).alias("outdoor"),
    )


# --- reference SQL (DuckDB)

_GRADE_SQL = """CASE WHEN {v} IS NULL THEN NULL WHEN {v} <= {c0} THEN 1 WHEN {v} <= {c1} THEN 2
  WHEN {v} <= {c2} THEN 3 WHEN {v} <= {c3} THEN 4 WHEN {v} <= {c4} THEN 5 ELSE 6 END"""


def _grade_sql(v: str, cuts: list) -> str:
    return _GRADE_SQL.format(v=v, c0=cuts[0], c1=cuts[1], c2=cuts[2], c3=cuts[3], c4=cuts[4])


def _list_sql(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


AQI_GRADES_SQL = with_readings(
    f"""SELECT city, obs_date, aqi, CAST(lvl AS INT) AS level_index,
  {_list_sql(GRADES)}[lvl] AS level, {_list_sql(scales.AQI_COLORS)}[lvl] AS color,
  {_list_sql(scales.AQI_ADVICE)}[lvl] AS advice
FROM (SELECT *, {_grade_sql('aqi', scales.AQI_CUTS)} AS lvl FROM readings)"""
)

PARTICULATE_STATUS_SQL = with_readings(
    """SELECT city, obs_date, pm25, pm10,
  CASE WHEN pm25 IS NULL THEN NULL WHEN pm25 <= 35 THEN '优秀' WHEN pm25 <= 75 THEN '良好' ELSE '超标' END AS pm25_status,
  CASE WHEN pm10 IS NULL THEN NULL WHEN pm10 <= 50 THEN '优秀' WHEN pm10 <= 150 THEN '良好' ELSE '超标' END AS pm10_status
FROM readings"""
)

GAS_GRADES_SQL = with_readings(
    f"""SELECT city, max_so2, max_no2, {_list_sql(GRADES)}[s] AS so2_level, {_list_sql(GRADES)}[n] AS no2_level,
  {_list_sql(GRADES)}[greatest(coalesce(s, n), coalesce(n, s))] AS overall_level
FROM (SELECT city, max_so2, max_no2, {_grade_sql('max_so2', scales.SO2_CUTS)} AS s,
        {_grade_sql('max_no2', scales.NO2_CUTS)} AS n
      FROM (SELECT city, max(so2) AS max_so2, max(no2) AS max_no2 FROM readings GROUP BY city))"""
)

HEALTH_ADVICE_SQL = with_readings(
    """SELECT city, obs_date, aqi,
  CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN 'none' WHEN aqi <= 150 THEN 'sensitive_groups' ELSE 'n95' END AS mask,
  CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 100 THEN 'open_windows' ELSE 'close_and_purify' END AS ventilation,
  CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 150 THEN 'moderate' ELSE 'avoid' END AS outdoor
FROM readings"""
)


def monthly_grade_days(readings: DataFrame) -> DataFrame:
    """Days per AQI grade for each city and month (grades without days absent).

    One aggregate with map-side combine; the grade comes from the AQI, not
    from the published grade text.  Days with a null AQI are not counted.
    """
    return (
        readings.where(F.col("aqi").isNotNull())
        .select(
            "city",
            F.year("obs_date").alias("year"),
            F.month("obs_date").alias("month"),
            scales.aqi_level_index("aqi").alias("level_index"),
        )
        .groupBy("city", "year", "month", "level_index")
        .agg(F.count(F.lit(1)).alias("days"))
        .select("city", "year", "month", "level_index",
                scales.label_of(F.col("level_index"), GRADES).alias("level"), "days")
    )


MONTHLY_GRADE_DAYS_SQL = with_readings(
    f"""SELECT city, year, month, CAST(lvl AS INT) AS level_index, {_list_sql(GRADES)}[lvl] AS level,
  CAST(count(*) AS BIGINT) AS days
FROM (SELECT city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
        {_grade_sql('aqi', scales.AQI_CUTS)} AS lvl FROM readings WHERE aqi IS NOT NULL)
GROUP BY ALL"""
)


def monthly_exceedance_days(readings: DataFrame) -> DataFrame:
    """Days per city and month with PM2.5 or PM10 over the limit (the '超标' status).

    Limits are the top cut points of the particulate scales (above 75 for
    PM2.5, above 150 for PM10); days with a null value are not counted.
    One aggregate with map-side combine.
    """
    return (
        readings.select("city", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "pm25", "pm10")
        .groupBy("city", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("pm25") > scales.PM25_CUTS[-1]).alias("pm25_over"),
            F.count_if(F.col("pm10") > scales.PM10_CUTS[-1]).alias("pm10_over"),
            F.count_if((F.col("pm25") > scales.PM25_CUTS[-1]) | (F.col("pm10") > scales.PM10_CUTS[-1])).alias(
                "any_over"
            ),
        )
    )


MONTHLY_EXCEEDANCE_DAYS_SQL = with_readings(
    """SELECT city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  CAST(count(*) AS BIGINT) AS days,
  CAST(count(*) FILTER (WHERE pm25 > 75) AS BIGINT) AS pm25_over,
  CAST(count(*) FILTER (WHERE pm10 > 150) AS BIGINT) AS pm10_over,
  CAST(count(*) FILTER (WHERE pm25 > 75 OR pm10 > 150) AS BIGINT) AS any_over
FROM readings GROUP BY ALL"""
)
