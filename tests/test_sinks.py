"""CSV folders, row ids and mart refreshes: round trips and laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of
from hazeline import queries
from hazeline.operators import marts
from hazeline.plans.refresh import refresh_marts
from hazeline.schema import READINGS_SCHEMA
from hazeline.sources import csv_files, csv_lines

# Made-up readings for the test: text with commas, quotes, a line break and a trailing space.
ODD_ROWS = [
    ("A,B", dt.date(2025, 1, 1), '良 "quoted"', -5, None, 0, 1, 2, 3, -0.25, -1),
    ("line\nbreak", dt.date(2024, 12, 31), None, None, None, None, None, None, None, None, None),
    ("澄湾", dt.date(2019, 1, 1), "优 ", 50, 1, 35, 50, 40, 40, 0.99, 100),
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, READINGS_SCHEMA)
    path = str(tmp_path / "csv")
    csv_files.write_readings_csv(df, path, "overwrite")
    assert_same_rows(csv_files.read_readings_csv(spark, path), ODD_ROWS)
    csv_files.write_readings_csv(df, path, "append")
    assert csv_files.read_readings_csv(spark, path).count() == 2 * len(ODD_ROWS)
    csv_files.write_readings_csv(df.limit(1), path, "overwrite")
    assert csv_files.read_readings_csv(spark, path).count() == 1
    inferred = csv_files.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["aqi"] == "int"


def test_export_equals_readings(spark):
    base = data_dir("odd")
    assert_matches_sql(queries.export_readings_csv(spark, base), csv_lines.READINGS_SQL, base)


def test_row_ids_unique(spark):
    base = data_dir("sf0.01")
    df = queries.readings_with_ids(spark, base)
    stats = df.agg(F.count("id"), F.countDistinct("id"), F.count(F.lit(1))).first()
    assert stats[0] == stats[1] == stats[2] == queries.load_readings(spark, base).count()
    assert df.columns[0] == "id" and df.columns[1:] == READINGS_SCHEMA.fieldNames()


def test_refresh_replaces_every_mart(spark, tmp_path):
    base = data_dir("sf0.001")
    readings = queries.load_readings(spark, base)
    db = "refresh_test_db"
    result = {r.table_name: r.row_count for r in refresh_marts(
        spark, readings, db, location=str(tmp_path / "db")).collect()}
    assert set(result) == set(marts.MART_BUILDERS)
    for name, build in marts.MART_BUILDERS.items():
        assert result[name] == build(readings).count()
        assert_same_rows(spark.table(f"{db}.{name}"), rows_of(build(readings)))
    second = refresh_marts(spark, readings.where("city <> 'x'"), db, location=str(tmp_path / "db"))
    assert second.count() == 10
    assert spark.catalog.tableExists(f"{db}.city_avg_aqi__v1") and spark.catalog.tableExists(f"{db}.city_avg_aqi__v2")
    plan = spark.sql(f"SHOW CREATE TABLE {db}.city_avg_aqi").first()[0]
    assert "city_avg_aqi__v2" in plan


def test_landing_csv_files_bind_by_header(spark, tmp_path):
    # Made-up landing files: a byte-order mark, a header repeated before each city block,
    # and the two column orders crawls have used.
    first = (
        "\ufeffcity,date,AQI,airQuality,rank,PM2.5,PM10,So2,No2,Co,O3\n"
        "A,2025-01-01,57,良,3,20,30,4,5,0.5,60\n"
        "city,date,AQI,airQuality,rank,PM2.5,PM10,So2,No2,Co,O3\n"
        "B,2025-01-01,-,,9,1,2,3,4,-0.1,-5\n"
    )
    second = (
        "city,date,airQuality,AQI,rank,PM,PM10,So2,No2,Co,O3\n"
        "A,2025-01-01,优,42,3,20,30,4,5,0.5,60\n"
        "C,2025-01-02,轻度污染,101,7,21,31,4,5,0.5,60\n"
    )
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "aqi_001.csv").write_text(first, encoding="utf-8")
    (folder / "aqi_002.csv").write_text(second, encoding="utf-8")
    lines = csv_files.read_landing_csv(spark, str(folder))
    assert {(r.src_file.rsplit("/", 1)[1], r.line_no, r.city) for r in lines.collect()} == {
        ("aqi_001.csv", 2, "A"), ("aqi_001.csv", 3, "city"), ("aqi_001.csv", 4, "B"), ("aqi_002.csv", 2, "A"), ("aqi_002.csv", 3, "C")}
    assert {(r.aqi_text, r.quality_text) for r in lines.where("city IN ('A', 'C')").collect()} == {("57", "良"), ("42", "优"), ("101", "轻度污染")}
    got = {r.city: r for r in csv_lines.load_readings(lines).collect()}
    assert (got["A"].aqi, got["A"].quality) == (42, "优")
    assert (got["C"].aqi, got["C"].quality) == (101, "轻度污染")
    assert (got["B"].aqi, got["B"].quality, got["B"].co, got["B"].o3) == (None, None, -0.1, -5)


def test_load_job_writes_tables_and_reports(spark, tmp_path):
    from hazeline.plans.load import load_readings_table, write_stream_seed

    base = data_dir("odd")
    rows = queries.read_source(spark, base, "aqi_csv_rows")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS load_test LOCATION '{tmp_path}/load_test.db'")
    report = load_readings_table(spark, rows, "load_test.readings", "load_test.quarantine").first()
    parsed = csv_lines.parse_lines(rows)
    assert report.lines_read == rows.count()
    assert report.header_lines == parsed.where("reason = 'header'").count()
    assert report.quarantined == spark.table("load_test.quarantine").count() == csv_lines.quarantined_lines(rows).count()
    assert_same_rows(spark.table("load_test.readings"), rows_of(csv_lines.load_readings(rows)))
    seed = queries.stream_seed_rows(spark, base)
    export = str(tmp_path / "export")
    write_stream_seed(seed, "load_test.seed", export)
    write_stream_seed(seed, "load_test.seed", export)
    assert spark.table("load_test.seed").count() == seed.count()
    assert spark.read.parquet(export).count() == 2 * seed.count()


def test_sql_over_view_and_partitioned_save(spark, tmp_path):
    from hazeline.sources.tables import save_table, sql_over_view

    readings = marts.with_month(queries.load_readings(spark, data_dir("sf0.001")))
    top = sql_over_view(readings, "readings_view", "SELECT city, count(*) AS n FROM readings_view GROUP BY city")
    assert {r.city: r.n for r in top.collect()} == {
        r.city: r["count"] for r in readings.groupBy("city").count().collect()
    }
    assert spark.catalog.dropTempView("readings_view")  # else every database of the session lists it
    spark.sql(f"CREATE DATABASE IF NOT EXISTS save_test LOCATION '{tmp_path}/save_test.db'")
    save_table(readings, "save_test.readings_by_year", partition_by=["year"])
    year = readings.select(F.min("year")).first()[0]
    pruned = spark.table("save_test.readings_by_year").where(F.col("year") == year)
    assert pruned.count() == readings.where(F.col("year") == year).count()
    assert "PartitionFilters: [isnotnull(year" in pruned._jdf.queryExecution().executedPlan().toString()
