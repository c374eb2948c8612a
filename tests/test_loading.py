"""Loader, repeats, completeness, quality report and paging against reference SQL; edge lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir, rows_of
from hazeline import queries
from hazeline.functions.frames import number_rows
from hazeline.operators import recent
from hazeline.sources import csv_lines

CASES = [
    ("load_readings", csv_lines.READINGS_SQL),
    ("dedup_readings", csv_lines.DEDUP_READINGS_SQL),
    ("complete_readings", csv_lines.COMPLETE_READINGS_SQL),
    ("load_quality_report", csv_lines.LOAD_QUALITY_REPORT_SQL),
    ("readings_page", recent.READINGS_PAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_loading_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    assert_matches_sql(getattr(queries, name)(spark, base), sql, base)


RAW_COLUMNS = ["src_file", "line_no", "city", "date_text", "aqi_text", "quality_text", "rank_text",
               "pm25_text", "pm10_text", "so2_text", "no2_text", "co_text", "o3_text"]


def raw(spark, lines):
    return spark.createDataFrame(lines, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in RAW_COLUMNS))


HEADER = ["city", "date", "AQI", "airQuality", "rank", "PM2.5", "PM10", "So2", "No2", "Co", "O3"]


def test_edge_lines(spark):
    # Made-up crawled lines for the test, deliberately corrupted: BOM header, impossible and
    # slashed dates, full-width digits, a letter O for zero, a truncated line and a later re-crawl.
    lines = [
        ("f1", 1, "\ufeffcity", *HEADER[1:]),
        ("f1", 2, "A", "2025-1-5", "57", "良", "3", "20", "30", "4", "5", "0.5", "60"),
        ("f1", 3, "A", "2025-02-30", "57", "良", "3", "20", "30", "4", "5", "0.5", "60"),
        ("f1", 4, "A", "2024/07/15", "57", "良", "3", "20", "30", "4", "5", "0.5", "60"),
        ("f1", 5, *HEADER),
        ("f1", 6, "B", "2025-01-05", "５７", "-", "", "1O5", "-", "-1", "N/A", "-0.05", "-5"),
        ("f1", 7, "C", "2025-01-05", None, None, None, None, None, None, None, None, None),
        ("f2", 1, "A", "2025-01-05", "99", "良 ", "3", "20", "30", "4", "5", "1", "60"),
    ]
    got = rows_of(csv_lines.load_readings(raw(spark, lines)).orderBy("city"))
    d = dt.date(2025, 1, 5)
    assert got == [
        ("A", d, "良 ", 99, 3, 20, 30, 4, 5, 1.0, 60),
        ("B", d, None, None, None, None, None, -1, None, -0.05, -5),
        ("C", d, None, None, None, None, None, None, None, None, None),
    ]
    bad = {(r.line_no, r.reason) for r in csv_lines.quarantined_lines(raw(spark, lines)).collect()}
    assert bad == {(3, "bad_date"), (4, "bad_date")}


def test_page_parameter_rules(spark):
    base = data_dir("sf0.001")
    first = queries.readings_page(spark, base, "x").collect()
    assert first[0].page == 1 and len(first) == 20
    pages = first[0].pages
    assert queries.readings_page(spark, base, "999999999").first().page == pages
    assert queries.readings_page(spark, base, " 3 ").first().page == min(3, pages)
    assert queries.readings_page(spark, base, "-2").first().page == pages
    assert queries.readings_page(spark, base, None).first().page == 1
    ordered = sorted((r.city, r.obs_date) for r in queries.load_readings(spark, base).collect())
    for page in (2, pages):
        served = [(r.city, r.obs_date) for r in queries.readings_page(spark, base, str(page)).collect()]
        assert served == ordered[(page - 1) * 20 : page * 20]


def test_rows_are_numbered_over_ranges_and_groups(spark):
    rows = spark.createDataFrame([(i % 3, f"n{i * 7919 % 1000:03d}") for i in range(1000)], "g int, name string")
    by_name = {r.name: r.id for r in number_rows(rows, ["name"]).collect()}
    assert by_name == {f"n{i:03d}": i + 1 for i in range(1000)}
    for g in range(3):
        own = sorted((r.id, r.name) for r in number_rows(rows, [F.desc("name")], ["g"]).collect() if r.g == g)
        names = sorted((r.name for r in rows.collect() if r.g == g), reverse=True)
        assert own == list(enumerate(names, 1))
    assert number_rows(rows.limit(0), ["name"]).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_matches_reference_sql(spark, sf):
    base = data_dir(sf)
    assert_matches_sql(queries.load_quarantine(spark, base), csv_lines.QUARANTINED_LINES_SQL, base)


def test_rejection_counts_cover_every_rejected_record(spark):
    base = data_dir("odd")
    counts = queries.update_rejections(spark, base).collect()
    total = sum(r.n for r in counts)
    log = queries.read_source(spark, base, "aqi_updates")
    assert total + queries.decode_updates(spark, base).count() == log.count()
    assert {r.reason for r in counts} <= {"malformed", "no_city", "bad_year", "bad_month", "no_aqi", "bad_aqi", "bad_time"}


def test_quality_counts_with_copied_positions(spark):
    line = ("A", "2025-01-05", "57", "良", "3", "20", "30", "4", "5", "0.5", "60")
    lines = [
        ("f1", 1, *line), ("f1", 1, *line),  # two copies of one line: neither repeats the other
        ("f2", 1, *line),                    # repeats f1:1 and supersedes it for the day
        ("f2", 2, "A", "2025-01-06", *line[2:]), ("f2", 2, "A", "2025-01-06", *line[2:]),
    ]
    got = {r.src_file: r for r in csv_lines.load_quality_report(raw(spark, lines)).collect()}
    assert (got["f1"].lines, got["f1"].repeated_lines, got["f1"].superseded) == (2, 0, 2)
    assert (got["f2"].lines, got["f2"].repeated_lines, got["f2"].superseded) == (3, 1, 0)


def test_quality_report_shuffles_the_cells_of_a_line_once(spark):
    line = ("A", "2025-01-05", "57", "良", "3", "20", "30", "4", "5", "0.5", "60")
    report = csv_lines.load_quality_report(raw(spark, [("f1", 1, *line)]))
    plan = report._jdf.queryExecution().executedPlan().toString()
    dealt = [step for step in plan.splitlines() if "Exchange hashpartitioning(" in step]
    assert sum("o3_text" in step for step in dealt) == 1
    assert sum("_obs_date" in step for step in dealt) == 1


def test_quality_counts_with_missing_positions_and_cells(spark):
    # Made-up lines for the test: a missing line number comes before every other one,
    # missing cells equal each other, and lines without a file are reported apart.
    line = ("A", "2025-01-05", None, "良", "3", "20", "30", "4", "5", None, "60")
    lines = [
        ("f1", None, *line), ("f1", None, *line), ("f1", 1, *line),
        ("f2", 1, *line), ("f2", 2, "A", None, *line[2:]), ("f2", 3, "A", None, *line[2:]),
        ("f3", 1, *HEADER),
        (None, 1, "B", *line[1:]),
    ]
    got = {r.src_file: (r.lines, r.bad_date, r.repeated_lines, r.superseded)
           for r in csv_lines.load_quality_report(raw(spark, lines)).collect()}
    assert got == {"f1": (3, 0, 1, 3), "f2": (3, 2, 2, 0), "f3": (1, 0, 0, 0), None: (1, 0, 1, 1)}
    assert csv_lines.load_quality_report(raw(spark, lines).limit(0)).count() == 0
