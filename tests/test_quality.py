"""Crawl agreement, monthly trend runs and weather freshness against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, data_dir
from hazeline import queries
from hazeline.operators import advisory, quality
from hazeline.schema import READINGS_SCHEMA

CASES = [
    ("reading_source_agreement", quality.READING_SOURCE_AGREEMENT_SQL),
    ("monthly_trend_change", quality.MONTHLY_TREND_CHANGE_SQL),
    ("weather_freshness", advisory.WEATHER_FRESHNESS_SQL),
    ("city_coverage_gaps", quality.CITY_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    assert_matches_sql(getattr(queries, name)(spark, base), sql, base)


def test_agreement_treats_two_nulls_as_equal(spark):
    d = dt.date(2025, 1, 1)
    a = spark.createDataFrame([("A", d, None, 50, 1, 2, 3, 4, 5, 0.5, None)], READINGS_SCHEMA)
    b = spark.createDataFrame([("A", d, None, 50, 1, 2, 3, 4, 6, 0.5, 7)], READINGS_SCHEMA)
    r = quality.reading_source_agreement(a, b).first()
    assert (r.agree, r.differing) == (False, ["no2", "o3"])
    assert quality.reading_source_agreement(a, a).first().agree is True


def test_trend_runs(spark):
    means = [(1, 50.0), (2, 60.0), (3, 70.0), (4, 65.0), (5, 65.0), (6, None), (7, 80.0)]
    df = spark.createDataFrame([("A", 2025, m, v) for m, v in means], "city string, year int, month int, month_aqi double")
    got = [(r.month, r.direction, r.run) for r in quality.monthly_trend_change(df).orderBy("month").collect()]
    assert got == [(1, None, None), (2, "up", 1), (3, "up", 2), (4, "down", 1), (5, "flat", 1), (6, None, None), (7, None, None)]


def test_coverage_includes_empty_months(spark):
    rows = [("A", dt.date(2024, 12, 31), None, 1, 1, 1, 1, 1, 1, 0.1, 1),
            ("A", dt.date(2025, 2, 1), None, 1, 1, 1, 1, 1, 1, 0.1, 1)]
    got = [(r.year, r.month, r.days_in_month, r.days_covered, r.days_missing)
           for r in quality.city_coverage_gaps(spark.createDataFrame(rows, READINGS_SCHEMA)).orderBy("year", "month").collect()]
    assert got == [(2024, 12, 31, 1, 30), (2025, 1, 31, 0, 31), (2025, 2, 28, 1, 27)]
