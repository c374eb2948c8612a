"""The mart tables: city and monthly aggregates, band histograms and rank changes.

All marts read the typed readings table (one row per city and day).  Each
``groupBy`` runs as a partial aggregate before the shuffle, so a city that
holds a large share of the rows is combined on the map side first.  Means,
minima and maxima skip nulls; a group whose values are all null gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.scales import GOOD_DAY_BELOW, co_band, o3_band
from hazeline.sources.csv_lines import with_readings

MONTH_KEYS = ["city", "year", "month"]


def exact_mean(c: str) -> Column:
    """Mean of a double column through an exact decimal sum.

    A double sum depends on the order partitions are combined in; the decimal
    sum does not, so the mean is the same however the data is partitioned.
    Values too large for the decimal fall back to the plain mean.
    """
    exact = F.col(c).try_cast("decimal(38,10)")
    total = F.when(F.count(exact) == F.count(c), F.try_sum(exact).cast("double"))
    return F.coalesce(F.try_divide(total, F.count(c).cast("double")), F.avg(c))


def with_month(readings: DataFrame) -> DataFrame:
    """Readings plus the calendar year and month of obs_date."""
    return readings.withColumn("year", F.year("obs_date")).withColumn("month", F.month("obs_date"))


def city_avg_aqi(readings: DataFrame) -> DataFrame:
    """Mean daily AQI per city, dirtiest first (nulls last, then city)."""
    return (
        readings.groupBy("city")
        .agg(F.avg("aqi").alias("avg_aqi"))
        .orderBy(F.col("avg_aqi").desc_nulls_last(), "city")
    )


def city_avg_pollutants(readings: DataFrame) -> DataFrame:
    """Mean PM2.5, PM10, SO2, NO2, CO and O3 per city, negatives included."""
    return readings.groupBy("city").agg(
        F.avg("pm25").alias("avg_pm25"),
        F.avg("pm10").alias("avg_pm10"),
        F.avg("so2").alias("avg_so2"),
        F.avg("no2").alias("avg_no2"),
        exact_mean("co").alias("avg_co"),
        F.avg("o3").alias("avg_o3"),
    )


def monthly_aqi_range(readings: DataFrame) -> DataFrame:
    """Highest and lowest daily AQI per city and calendar month, compared as numbers."""
    return with_month(readings).groupBy(*MONTH_KEYS).agg(
        F.max("aqi").alias("max_aqi"), F.min("aqi").alias("min_aqi")
    )


def monthly_pm(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 and PM10 per city and calendar month."""
    return with_month(readings).groupBy(*MONTH_KEYS).agg(
        F.avg("pm25").alias("avg_pm25"), F.avg("pm10").alias("avg_pm10")
    )


def monthly_good_days(readings: DataFrame, below: int = GOOD_DAY_BELOW) -> DataFrame:
    """Days with AQI strictly below ``below`` per city and month; months without one give 0.

    The condition sits inside the aggregate: filtering first would lose the
    months that have readings but no good day.
    """
    return with_month(readings).groupBy(*MONTH_KEYS).agg(
        F.count_if(F.col("aqi") < F.lit(below)).alias("good_days")
    )


def city_peak_gases(readings: DataFrame) -> DataFrame:
    """Peak daily SO2 and NO2 per city."""
    return readings.groupBy("city").agg(F.max("so2").alias("max_so2"), F.max("no2").alias("max_no2"))


def reading_bands(readings: DataFrame) -> DataFrame:
    """Every reading with its CO and O3 band (null and negative go to the top band)."""
    return readings.select(
        "city", "obs_date", "co", "o3", co_band("co").alias("co_bucket"), o3_band("o3").alias("o3_bucket")
    )


def co_histogram(readings: DataFrame) -> DataFrame:
    """Readings per CO band over all cities; bands without readings are absent."""
    return readings.groupBy(co_band("co").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def o3_histogram(readings: DataFrame) -> DataFrame:
    """Readings per O3 band over all cities; bands without readings are absent."""
    return readings.groupBy(o3_band("o3").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def band_counts(readings: DataFrame) -> DataFrame:
    """Readings per band of both scales, ``co`` and ``o3``, from one pass."""
    scales = F.array(*[F.struct(F.lit(s).alias("scale"), band(s).alias("bucket")) for s, band in (("co", co_band), ("o3", o3_band))])
    return readings.select(F.inline(scales)).groupBy("scale", "bucket").agg(F.count(F.lit(1)).alias("n"))


def monthly_aqi(readings: DataFrame) -> DataFrame:
    """Mean daily AQI per city and calendar month, unrounded: the source of the update stream."""
    return with_month(readings).groupBy(*MONTH_KEYS).agg(F.avg("aqi").alias("month_aqi"))


def rank_change(readings: DataFrame) -> DataFrame:
    """Previous reading's published rank minus this one, per city in date order.

    The subtraction comes first; afterwards a null previous rank or change
    (first row, a null rank on either side, or one beyond 32 bits) becomes 0.  The window is
    partitioned by city: readings hold at most one row per city and calendar
    day, so a city's partition is bounded by the days it covers.
    """
    w = Window.partitionBy("city").orderBy("obs_date")
    prev = F.lag("aqi_rank").over(w)
    return readings.select(
        "city",
        "obs_date",
        "aqi_rank",
        F.coalesce(prev, F.lit(0)).alias("prev_rank"),
        F.coalesce(F.try_subtract(prev, F.col("aqi_rank")), F.lit(0)).alias("rank_change"),
    )


MART_BUILDERS = {
    "city_avg_aqi": city_avg_aqi,
    "city_avg_pollutants": city_avg_pollutants,
    "monthly_aqi_range": monthly_aqi_range,
    "monthly_pm": monthly_pm,
    "monthly_good_days": monthly_good_days,
    "city_peak_gases": city_peak_gases,
    "co_histogram": co_histogram,
    "o3_histogram": o3_histogram,
    "monthly_aqi": monthly_aqi,
    "rank_change": rank_change,
}

SUMMARY_KEYS = [*MONTH_KEYS, "co_bucket", "o3_bucket"]
# The marts that are one group-by each: their keys and columns among those of ``summaries``.
SUMMARY_MARTS = {
    "city_avg_aqi": (["city"], {"avg_aqi": "avg_aqi"}),
    "city_avg_pollutants": (["city"], {f"avg_{c}": f"avg_{c}" for c in ["pm25", "pm10", "so2", "no2", "co", "o3"]}),
    "monthly_aqi_range": (MONTH_KEYS, {"max_aqi": "max_aqi", "min_aqi": "min_aqi"}),
    "monthly_pm": (MONTH_KEYS, {"avg_pm25": "avg_pm25", "avg_pm10": "avg_pm10"}),
    "monthly_good_days": (MONTH_KEYS, {"good_days": "good_days"}),
    "city_peak_gases": (["city"], {"max_so2": "max_so2", "max_no2": "max_no2"}),
    "co_histogram": (["co_bucket"], {"n": "n"}),
    "o3_histogram": (["o3_bucket"], {"n": "n"}),
    "monthly_aqi": (MONTH_KEYS, {"month_aqi": "avg_aqi"}),
}


def summaries(readings: DataFrame) -> DataFrame:
    """The measures of the plain marts per city, city and month, CO band and O3 band.

    ``level`` tells which of these a row belongs to (see ``mart_from_summaries``).
    The days of a month are spread over the input, so tasks can combine little of
    a month before the shuffle and send many rows.  Months are therefore summed
    up apart from the other levels, with only the measures that monthly marts
    have; a measure that no mart reads at a level is null there.
    """
    rows = with_month(readings).withColumn("co_bucket", co_band("co")).withColumn("o3_bucket", o3_band("o3"))
    measures = {
        "n": F.count(F.lit(1)),
        **{f"avg_{c}": F.avg(c) for c in ["aqi", "pm25", "pm10", "so2", "no2", "o3"]},
        "avg_co": exact_mean("co"),
        **{f"max_{c}": F.max(c) for c in ["aqi", "so2", "no2"]},
        "min_aqi": F.min("aqi"),
        "good_days": F.count_if(F.col("aqi") < F.lit(GOOD_DAY_BELOW)),
    }

    def per(*levels: list[str]) -> DataFrame:
        read = {c for keys, columns in SUMMARY_MARTS.values() if keys in levels for c in columns.values()}
        return rows.groupingSets(levels, *SUMMARY_KEYS).agg(
            F.grouping_id().alias("level"), *[m.alias(c) for c, m in measures.items() if c in read]
        )

    return per(["city"], ["co_bucket"], ["o3_bucket"]).unionByName(per(MONTH_KEYS), allowMissingColumns=True)


def mart_from_summaries(name: str, rows: DataFrame) -> DataFrame:
    """The mart ``name`` read from the rows of ``summaries``."""
    keys, measures = SUMMARY_MARTS[name]
    level = sum(1 << i for i, key in enumerate(reversed(SUMMARY_KEYS)) if key not in keys)
    named = [F.col(k).alias("bucket" if k.endswith("_bucket") else k) for k in keys]
    return rows.where(F.col("level") == level).select(*named, *[F.col(c).alias(out) for out, c in measures.items()])


# --- reference SQL (DuckDB) of each mart, over ``aqi_csv_rows``

_MONTH = "city, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month"

CITY_AVG_AQI_SQL = with_readings("SELECT city, avg(aqi) AS avg_aqi FROM readings GROUP BY city")

CITY_AVG_POLLUTANTS_SQL = with_readings(
    """SELECT city, avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10, avg(so2) AS avg_so2,
  avg(no2) AS avg_no2,
  CAST(CAST(sum(CAST(co AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) / count(co) AS avg_co,
  avg(o3) AS avg_o3
FROM readings GROUP BY city"""
)

MONTHLY_AQI_RANGE_SQL = with_readings(
    f"SELECT {_MONTH}, max(aqi) AS max_aqi, min(aqi) AS min_aqi FROM readings GROUP BY ALL"
)

MONTHLY_PM_SQL = with_readings(
    f"SELECT {_MONTH}, avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10 FROM readings GROUP BY ALL"
)

MONTHLY_GOOD_DAYS_SQL = with_readings(
    f"SELECT {_MONTH}, CAST(count(*) FILTER (WHERE aqi < 50) AS BIGINT) AS good_days "
    "FROM readings GROUP BY ALL"
)

CITY_PEAK_GASES_SQL = with_readings(
    "SELECT city, max(so2) AS max_so2, max(no2) AS max_no2 FROM readings GROUP BY city"
)

CO_BAND_SQL = """CASE WHEN co >= 0 AND co < 0.25 THEN '0-0.25' WHEN co >= 0.25 AND co < 0.5 THEN '0.25-0.5'
  WHEN co >= 0.5 AND co < 0.75 THEN '0.5-0.75' WHEN co >= 0.75 AND co < 1 THEN '0.75-1'
  ELSE '1以上' END"""
O3_BAND_SQL = """CASE WHEN o3 >= 0 AND o3 < 25 THEN '0-25' WHEN o3 >= 25 AND o3 < 50 THEN '25-50'
  WHEN o3 >= 50 AND o3 < 75 THEN '50-75' WHEN o3 >= 75 AND o3 < 100 THEN '75-100'
  ELSE '100以上' END"""

READING_BANDS_SQL = with_readings(
    f"SELECT city, obs_date, co, o3, {CO_BAND_SQL} AS co_bucket, {O3_BAND_SQL} AS o3_bucket FROM readings"
)

CO_HISTOGRAM_SQL = with_readings(
    f"SELECT {CO_BAND_SQL} AS bucket, CAST(count(*) AS BIGINT) AS n FROM readings GROUP BY 1"
)

O3_HISTOGRAM_SQL = with_readings(
    f"SELECT {O3_BAND_SQL} AS bucket, CAST(count(*) AS BIGINT) AS n FROM readings GROUP BY 1"
)

MONTHLY_AQI_SQL = with_readings(
    f"SELECT {_MONTH}, avg(aqi) AS month_aqi FROM readings GROUP BY ALL"
)

RANK_CHANGE_SQL = with_readings(
    """SELECT city, obs_date, aqi_rank,
  CAST(coalesce(lag(aqi_rank) OVER w, 0) AS INT) AS prev_rank,
  CAST(coalesce(lag(aqi_rank) OVER w - aqi_rank, 0) AS INT) AS rank_change
FROM readings WINDOW w AS (PARTITION BY city ORDER BY obs_date)"""
)
