"""Marts against their reference SQL on the shared tables, plus edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of
from hazeline import queries
from hazeline.operators import grades, marts, recent, reports
from hazeline.schema import READINGS_SCHEMA

CASES = [
    ("city_avg_aqi", marts.CITY_AVG_AQI_SQL),
    ("city_avg_pollutants", marts.CITY_AVG_POLLUTANTS_SQL),
    ("monthly_aqi_range", marts.MONTHLY_AQI_RANGE_SQL),
    ("monthly_pm", marts.MONTHLY_PM_SQL),
    ("monthly_good_days", marts.MONTHLY_GOOD_DAYS_SQL),
    ("city_peak_gases", marts.CITY_PEAK_GASES_SQL),
    ("reading_bands", marts.READING_BANDS_SQL),
    ("co_histogram", marts.CO_HISTOGRAM_SQL),
    ("o3_histogram", marts.O3_HISTOGRAM_SQL),
    ("monthly_aqi", marts.MONTHLY_AQI_SQL),
    ("rank_change", marts.RANK_CHANGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    assert_matches_sql(getattr(queries, name)(spark, base), sql, base)


def d(s):
    return dt.date.fromisoformat(s)


# Hand-made readings covering every cut point of the marts.
EDGE_ROWS = [
    ("A", d("2025-01-29"), "优", 49, 10, 35, 50, 50, 40, 0.0, 0),
    ("A", d("2025-01-30"), "优", 50, 7, 36, 51, 10, 20, 0.25, 25),
    ("A", d("2025-01-31"), "轻度污染", 120, None, 75, 150, 12, 30, 0.5, 50),
    ("A", d("2025-02-03"), "良", 99, 20, 76, 151, 9, 41, 0.75, 75),
    ("B", d("2025-01-29"), "严重污染", 301, 300, 250, 400, 476, 80, 1.0, 100),
    ("B", d("2025-01-30"), "良", 99, 150, 70, 90, 20, 30, None, None),
    ("B", d("2025-01-31"), "优", 35, 12, 20, 30, 8, 15, -0.1, -1),
    ("C", d("2025-01-31"), "中度污染", 200, 250, 150, 220, 150, 566, 0.99, 99),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, READINGS_SCHEMA)


def test_city_avg_aqi_order(edge):
    assert [(r.city, r.avg_aqi) for r in marts.city_avg_aqi(edge).collect()] == [
        ("C", 200.0), ("B", 145.0), ("A", 79.5)
    ]


def test_monthly_range_is_numeric(edge):
    got = {(r.city, r.month): (r.max_aqi, r.min_aqi) for r in marts.monthly_aqi_range(edge).collect()}
    assert got[("A", 1)] == (120, 49) and got[("B", 1)] == (301, 35) and got[("C", 1)] == (200, 200)


def test_good_days_keep_zero_months(edge):
    got = {(r.city, r.month): r.good_days for r in marts.monthly_good_days(edge).collect()}
    assert got == {("A", 1): 1, ("B", 1): 1, ("C", 1): 0, ("A", 2): 0}


def test_histograms_left_closed_with_top_catch_all(edge):
    co = {r.bucket: r.n for r in marts.co_histogram(edge).collect()}
    o3 = {r.bucket: r.n for r in marts.o3_histogram(edge).collect()}
    assert co == {"0-0.25": 1, "0.25-0.5": 1, "0.5-0.75": 1, "0.75-1": 2, "1以上": 3}
    assert o3 == {"0-25": 1, "25-50": 1, "50-75": 1, "75-100": 2, "100以上": 3}
    assert sum(co.values()) == len(EDGE_ROWS)


def test_rank_change_subtracts_then_fills(edge):
    got = [
        (r.prev_rank, r.rank_change)
        for r in marts.rank_change(edge).where("city = 'A'").orderBy("obs_date").collect()
    ]
    assert got == [(0, 0), (10, 3), (7, 0), (0, 0)]


def test_empty_input_gives_empty_marts(spark):
    empty = spark.createDataFrame([], READINGS_SCHEMA)
    for build in marts.MART_BUILDERS.values():
        assert build(empty).count() == 0


def test_forecast_gas_grades_and_leaderboard_edges(edge):
    fc = {r.city: (r.trend, r.predicted_aqi, r.level, r.caution) for r in recent.trend_forecast(edge).collect()}
    assert fc == {"A": ("上升", 94, "良", False), "B": ("下降", 137, "轻度污染", True)}
    gas = {r.city: r.overall_level for r in grades.gas_grades(marts.city_peak_gases(edge)).collect()}
    assert gas == {"A": "良", "B": "中度污染", "C": "严重污染"}
    board = {(r.month, r.city): (r.position, r.pct_of_best)
             for r in reports.good_days_leaderboard(marts.monthly_good_days(edge)).collect()}
    assert board == {(1, "A"): (1, 100.0), (1, "B"): (2, 100.0), (1, "C"): (3, 0.0), (2, "A"): (1, 0.0)}


def test_marts_from_summaries_equal_their_own_queries(spark):
    # Made-up readings for the test: a missing city, day and measures, an empty city and a repeated day.
    odd = [
        (None, d("2025-01-29"), None, 40, 1, 2, 3, 4, 5, 0.5, 6), ("", d("2025-01-29"), "", 60, 1, 2, 3, 4, 5, 1e30, 6),
        ("A", None, None, 70, 1, 2, 3, 4, 5, 0.1, 6), ("D", d("2025-01-29"), *[None] * 9), EDGE_ROWS[0],
    ]
    for rows in (EDGE_ROWS + odd, []):
        readings = spark.createDataFrame(rows, READINGS_SCHEMA)
        summary = marts.summaries(readings)
        for name in marts.SUMMARY_MARTS:
            want = marts.MART_BUILDERS[name](readings)
            assert_same_rows(marts.mart_from_summaries(name, summary), rows_of(want), columns=want.columns)


def test_months_are_summed_up_without_the_measures_of_other_marts(edge):
    months = marts.summaries(edge).where("month IS NOT NULL")
    assert {(r.avg_co, r.avg_so2, r.max_no2) for r in months.collect()} == {(None, None, None)}
