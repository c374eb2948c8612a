"""Named jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the raw source tables as Parquet, one per
name: ``aqi_csv_rows``, ``aqi_updates``, ``aqi_pages``, ``city_codes``,
``weather_payloads`` and ``questions``.  Jobs that write (CSV folders,
tables, streaming sinks and checkpoints) write under a fresh folder of the
shared ``spark.checkpoint.dir``.

Run one from the command line with ``python -m hazeline.queries NAME BASE_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import advisory, grades, marts, quality, recent, reports
from hazeline.functions.frames import number_rows
from hazeline.plans.load import load_readings_table, load_updates, write_stream_seed
from hazeline.plans.incremental import CrawlMerge
from hazeline.session import work_dir
from hazeline.sources.files import stream_parquet
from hazeline.sources.tables import save_table
from hazeline.streaming import crawl, updates
from hazeline.plans.refresh import refresh_marts as refresh_mart_tables
from hazeline.sources import csv_files, csv_lines, pages


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw source table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed readings table loaded from the crawled CSV lines."""
    return csv_lines.load_readings(read_source(spark, base_dir, "aqi_csv_rows"))


def readings_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings computed once, written as Parquet to a fresh shared work folder, and read back.

    Jobs that read the readings in several branches would otherwise re-read
    and re-parse the raw lines once per branch (each branch prunes different
    columns, so Spark cannot reuse one exchange).  The written table also
    cuts the lineage, so a lost executor re-reads rows instead of re-parsing.
    """
    path = f"{work_dir(spark, 'readings-snapshot')}/readings"
    readings(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- loading


def new_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A database of its own under the shared work folder: its name and folder."""
    work = work_dir(spark, label)
    name = f"hazeline_{label.replace('-', '_')}_{work.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work}/{name}.db'")
    return name, work


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the crawled lines into a readings table and return it: one row per (city, obs_date), the latest crawl winning.

    The same database gets ``quarantine`` (lines that cannot be loaded) and
    ``load_report`` (lines read, loaded and quarantined).
    """
    database, _ = new_database(spark, "load")
    report = load_readings_table(spark, read_source(spark, base_dir, "aqi_csv_rows"), f"{database}.readings", f"{database}.quarantine")
    save_table(report, f"{database}.load_report")
    return spark.table(f"{database}.readings")


def dedup_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each distinct typed line (null equals null); differing same-day lines stay."""
    return csv_lines.dedup_readings(read_source(spark, base_dir, "aqi_csv_rows"))


def complete_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings rows with a value in every column."""
    return csv_lines.complete_readings(readings(spark, base_dir))


def load_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing file: lines, header lines, bad dates and values, repeats and superseded lines."""
    return csv_lines.load_quality_report(read_source(spark, base_dir, "aqi_csv_rows"))


def extract_page_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily readings of every loadable table row of the latest page fetches."""
    return pages.extract_page_readings(read_source(spark, base_dir, "aqi_pages"))


def page_extraction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows were loaded or skipped, and how many pages had no table, by status."""
    return pages.page_extraction_counts(read_source(spark, base_dir, "aqi_pages"))


def readings_with_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a unique 64-bit id (increasing within a partition, not consecutive)."""
    return readings(spark, base_dir).select(F.monotonically_increasing_id().alias("id"), "*")


def export_readings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the readings as a headed CSV folder (overwrite) and return the rows read back."""
    path = f"{work_dir(spark, 'readings-csv')}/csv"
    written = csv_files.write_readings_csv(readings(spark, base_dir), path, mode="overwrite")
    back = csv_files.read_readings_csv(spark, path)
    read = back.count()
    if written != read:
        raise RuntimeError(f"CSV export wrote {written} rows but {read} were read back")
    return back


def read_inferred_model_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the readings as CSV, then read the model input back with inferred column types."""
    path = f"{work_dir(spark, 'model-csv')}/csv"
    csv_files.write_readings_csv(readings(spark, base_dir), path, mode="overwrite")
    return csv_files.read_csv_inferred(spark, path)


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the ten mart tables of a database kept under the shared work folder."""
    work = work_dir(spark, "marts")
    database = "hazeline_marts_" + work.rsplit("-", 1)[1]
    return refresh_mart_tables(spark, readings(spark, base_dir), database, location=f"{work}/{database}.db")


def load_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawled lines that cannot be loaded, with src_file, line_no, city and reason."""
    return csv_lines.quarantined_lines(read_source(spark, base_dir, "aqi_csv_rows"))


def monthly_grade_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per AQI grade for each city and month (grades without days absent)."""
    return grades.monthly_grade_days(readings(spark, base_dir))


def monthly_exceedance_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per city and month with PM2.5 or PM10 over the limit."""
    return grades.monthly_exceedance_days(readings(spark, base_dir))


def update_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected update-log records per reason."""
    return updates.rejection_counts(read_source(spark, base_dir, "aqi_updates"))


# --- marts


def city_avg_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily AQI per city, dirtiest first (nulls last, then city)."""
    return marts.city_avg_aqi(readings(spark, base_dir))


def city_avg_pollutants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean PM2.5, PM10, SO2, NO2, CO and O3 per city, negatives included."""
    return marts.city_avg_pollutants(readings(spark, base_dir))


def monthly_aqi_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest daily AQI per city and calendar month, compared as numbers."""
    return marts.monthly_aqi_range(readings(spark, base_dir))


def monthly_pm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean PM2.5 and PM10 per city and calendar month."""
    return marts.monthly_pm(readings(spark, base_dir))


def monthly_good_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with AQI strictly below ``below`` per city and month; months without one give 0."""
    return marts.monthly_good_days(readings(spark, base_dir))


def city_peak_gases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak daily SO2 and NO2 per city."""
    return marts.city_peak_gases(readings(spark, base_dir))


def reading_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its CO and O3 band (null and negative go to the top band)."""
    return marts.reading_bands(readings(spark, base_dir))


def co_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per CO band over all cities; bands without readings are absent."""
    return marts.co_histogram(readings(spark, base_dir))


def o3_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per O3 band over all cities; bands without readings are absent."""
    return marts.o3_histogram(readings(spark, base_dir))


def monthly_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily AQI per city and calendar month, unrounded: the source of the update stream."""
    return marts.monthly_aqi(readings(spark, base_dir))


def rank_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous reading's published rank minus this one, per city in date order."""
    return marts.rank_change(readings(spark, base_dir))


def good_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly good-days mart that the leaderboard reports read."""
    return marts.monthly_good_days(readings(spark, base_dir))


# --- grades


def aqi_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-level AQI grade of every reading, with its colour and advice (right-closed)."""
    return grades.aqi_grades(readings(spark, base_dir))


def particulate_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """PM2.5 and PM10 of every reading graded excellent, good or over the limit."""
    return grades.particulate_status(readings(spark, base_dir))


def gas_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-level grades of each city's peak SO2 and NO2 and the worse of the two."""
    return grades.gas_grades(marts.city_peak_gases(readings(spark, base_dir)))


def health_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mask, ventilation and outdoor-exercise advice codes from every reading's AQI."""
    return grades.health_advice(readings(spark, base_dir))


# --- reports


def good_days_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities ranked within each month by good-air days (ties by city), with % of the best."""
    return reports.good_days_leaderboard(good_days(spark, base_dir))


def period_ranking(spark: SparkSession, base_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """One month's good-days leaderboard, the newest by default, with each city's move since the month before."""
    return reports.period_ranking(good_days(spark, base_dir), year, month)


def month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: cities, total and largest good days, and the leading city (ties by city)."""
    return reports.month_summary(good_days(spark, base_dir))


def good_days_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities per band of good-air days in each month (right-closed bands, empty bands absent)."""
    return reports.good_days_distribution(good_days(spark, base_dir))


def period_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct years (newest first), months and cities (ascending) offered as report filters."""
    return reports.period_options(good_days(spark, base_dir))


def latest_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest (year, month) present; no row for empty input."""
    return reports.latest_period(good_days(spark, base_dir))


def band_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each band's count, its scale's total and its share in percent to one decimal."""
    return reports.band_shares(marts.band_counts(readings(spark, base_dir)))


def numbered_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band counts numbered 1, 2, ... per scale in code-point order of the label."""
    return reports.numbered_band_counts(marts.band_counts(readings(spark, base_dir)))


def cleanest_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` cities with the lowest mean AQI (exact mean ordering, then city), mean truncated."""
    return reports.cleanest_cities(marts.city_avg_aqi(readings(spark, base_dir)))


def top_cities_by_gas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` cities with the highest peak SO2, and separately NO2 (ties by city)."""
    return reports.top_cities_by_gas(marts.city_peak_gases(readings(spark, base_dir)))


def numbered_monthly_pm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly particulate means numbered 1, 2, ... by city, year and month."""
    return reports.numbered_monthly_pm(marts.monthly_pm(readings(spark, base_dir)))


def city_year_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly particulate means labelled '{month}月', in month order within city and year."""
    return reports.city_year_series(marts.monthly_pm(readings(spark, base_dir)))


def search_cities(spark: SparkSession, base_dir: str, term: str = "江") -> DataFrame:
    """Peak-gas rows whose city contains ``term``, ignoring case; an empty term keeps all."""
    return reports.search_cities(marts.city_peak_gases(readings(spark, base_dir)), term)


def approx_aqi_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily AQI per city."""
    return reports.approx_aqi_quantiles(readings(spark, base_dir))


# --- recent views


def latest_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's newest readings row, all columns unchanged."""
    return recent.latest_reading(readings(spark, base_dir))


def recent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's last ``n`` readings, ``pos`` 1 for the newest."""
    return recent.recent_history(readings(spark, base_dir))


def recent_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's last ``n`` AQI values, ``idx`` 0 for the oldest, labelled MM-dd; null AQI is 0."""
    return recent.recent_trend(readings(spark, base_dir))


def trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day AQI estimate from each city's last three readings."""
    return recent.trend_forecast(readings(spark, base_dir))


def city_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: newest values, truncated mean AQI (0 when none), row count, last n (date, aqi)."""
    return recent.city_context(readings(spark, base_dir))


def readings_page(spark: SparkSession, base_dir: str, page: str | None = "1") -> DataFrame:
    """One page of ``size`` readings ordered by city then date, with page, pages and total."""
    return recent.readings_page(readings(spark, base_dir), page)


# --- weather and questions


def current_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted answers (strict JSON object, status "1", non-empty lives) with the first entry's texts."""
    return advisory.current_weather(read_source(spark, base_dir, "weather_payloads"))


def city_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's exact-text area code (or null) and its newest current weather (or nulls)."""
    return advisory.city_weather(
        readings(spark, base_dir),
        read_source(spark, base_dir, "city_codes"),
        current_weather(spark, base_dir),
    )


def weather_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature, sky and outdoor advice per city from its weather and latest AQI."""
    r = readings_snapshot(spark, base_dir)
    weather = advisory.city_weather(
        r, read_source(spark, base_dir, "city_codes"), current_weather(spark, base_dir)
    )
    return advisory.weather_advice(weather, recent.latest_reading(r))


def question_intents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each question's normalised text and intent by the ordered keyword rules."""
    return advisory.question_intents(read_source(spark, base_dir, "questions"))


def requested_city_mean_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean AQI (0.0 when none) and row count for every distinct trimmed city users asked about."""
    return advisory.requested_city_mean_aqi(read_source(spark, base_dir, "questions"), readings(spark, base_dir))


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every question from its city's facts; flag what cannot be answered."""
    r = readings_snapshot(spark, base_dir)
    weather = advisory.city_weather(
        r, read_source(spark, base_dir, "city_codes"), current_weather(spark, base_dir)
    )
    facts = advisory.city_facts(
        recent.city_context(r),
        weather,
        recent.trend_forecast(r),
        advisory.weather_advice(weather, recent.latest_reading(r)),
    )
    cleanest = advisory.render_cleanest(reports.cleanest_cities(marts.city_avg_aqi(r)))
    questions = read_source(spark, base_dir, "questions")
    return advisory.answer_questions(questions, advisory.question_intents(questions), facts, cleanest)


def city_briefings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact briefing per city: current values and grade, mean, weather if any, last three AQIs."""
    r = readings_snapshot(spark, base_dir)
    weather = advisory.city_weather(
        r, read_source(spark, base_dir, "city_codes"), current_weather(spark, base_dir)
    )
    return advisory.city_briefings(recent.city_context(r), weather)


# --- model


# --- update log and streams


def source_path(base_dir: str, name: str) -> str:
    """Path of one raw source table of ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def decode_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages: log_offset, city, year, month, avg_month_aqi (2 decimals), updated_at; the others are quarantined."""
    return load_updates(read_source(spark, base_dir, "aqi_updates"), f"{work_dir(spark, 'updates')}/messages")[0]


def latest_aqi_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole log into the serving table and the quarantine (checkpointed); return the table's final state."""
    work, source = work_dir(spark, "latest-aqi"), source_path(base_dir, "aqi_updates")
    query, serving = updates.run_latest_per_city(spark, updates.read_log_stream(spark, source), work)
    quarantine = updates.run_quarantine(updates.read_log_stream(spark, source), work)
    query.awaitTermination()
    quarantine.awaitTermination()
    return updates.serving_rows(serving)


def raw_update_tap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the raw log to a second, exactly-once Parquet sink and return what it holds."""
    work = work_dir(spark, "raw-tap")
    query = updates.run_raw_tap(updates.read_log_stream(spark, source_path(base_dir, "aqi_updates")), work)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/tap").select("log_offset", "broker_ts", "payload")


def latest_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state row with the greatest updated_at (ties: first city by code point)."""
    return updates.latest_update(latest_aqi_per_city(spark, base_dir))


def seed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly AQI numbered by city, year and month, every row marked unsent."""
    mart = marts.monthly_aqi(readings(spark, base_dir))
    return number_rows(mart, ["city", "year", "month"]).select(
        F.col("id").cast("int").alias("id"), "city", "year", "month", "month_aqi", F.lit(0).alias("processed")
    )


def stream_seed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the numbered, unsent monthly AQI rows as seed table and stream export; return the table."""
    database, work = new_database(spark, "seed")
    write_stream_seed(seed_rows(spark, base_dir), f"{database}.seed", f"{work}/export")
    return spark.table(f"{database}.seed")


def publish_month_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the seed rows append-only, stream each once as a city-keyed JSON message, return the sink."""
    work = work_dir(spark, "publish")
    export = f"{work}/export"
    seed_rows(spark, base_dir).write.mode("append").parquet(export)
    seed_stream = spark.readStream.schema(spark.read.parquet(export).schema).parquet(export)
    query = updates.run_publisher(seed_stream, work)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/messages").select(
        "id", "city", "year", "month", "month_aqi", "msg_key", "payload"
    )


def stream_monthly_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed crawl lines into the monthly AQI mart and return the final mart."""
    work = work_dir(spark, "monthly-stream")
    path = source_path(base_dir, "aqi_csv_rows")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    queries_, mart = crawl.run_monthly_stream(spark, stream_parquet(spark, reader, path), work)
    for query in queries_:
        query.awaitTermination()
    return mart.read()


def merge_crawl_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every landed file not yet applied to a fresh readings table and return it."""
    merge = CrawlMerge(spark, work_dir(spark, "crawl-merge"))
    return merge.run(read_source(spark, base_dir, "aqi_csv_rows"))


# --- cross-checks


def reading_source_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and day in both the CSV crawl and the fetched pages: do the two agree."""
    return quality.reading_source_agreement(readings(spark, base_dir), extract_page_readings(spark, base_dir))


def monthly_trend_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change of each city's mean AQI, with the length of the current run."""
    return quality.monthly_trend_change(marts.monthly_aqi(readings(spark, base_dir)))


def city_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and month, from its first to its last reading month: days covered and missing."""
    return quality.city_coverage_gaps(readings(spark, base_dir))


def weather_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: its newest weather answer's date against its latest reading's date."""
    return advisory.weather_freshness(city_weather(spark, base_dir), latest_reading(spark, base_dir))


def main(argv: list[str]) -> int:
    """Run the job named in ``argv[1]`` over the tables in ``argv[2]`` and show its rows."""
    if len(argv) != 3:
        print("usage: python -m hazeline.queries NAME BASE_DIR", file=sys.stderr)
        return 2
    from hazeline.session import build_session

    name, base = argv[1], argv[2]
    job = globals().get(name)
    if job is None or name.startswith("_") or not callable(job):
        print(f"unknown job {name}", file=sys.stderr)
        return 2
    spark = build_session()
    job(spark, base).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv))
