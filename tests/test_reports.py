"""Grades, reports and recent views against their reference SQL, plus edge rows."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from hazeline import queries
from hazeline.functions.scales import NO2_CUTS, SO2_CUTS
from hazeline.operators import grades, recent, reports
from hazeline.schema import GRADES

CASES = [
    ("aqi_grades", grades.AQI_GRADES_SQL),
    ("particulate_status", grades.PARTICULATE_STATUS_SQL),
    ("gas_grades", grades.GAS_GRADES_SQL),
    ("health_advice", grades.HEALTH_ADVICE_SQL),
    ("good_days_leaderboard", reports.GOOD_DAYS_LEADERBOARD_SQL),
    ("period_ranking", reports.PERIOD_RANKING_SQL),
    ("month_summary", reports.MONTH_SUMMARY_SQL),
    ("good_days_distribution", reports.GOOD_DAYS_DISTRIBUTION_SQL),
    ("period_options", reports.PERIOD_OPTIONS_SQL),
    ("latest_period", reports.LATEST_PERIOD_SQL),
    ("band_shares", reports.BAND_SHARES_SQL),
    ("numbered_band_counts", reports.NUMBERED_BAND_COUNTS_SQL),
    ("cleanest_cities", reports.CLEANEST_CITIES_SQL),
    ("top_cities_by_gas", reports.TOP_CITIES_BY_GAS_SQL),
    ("numbered_monthly_pm", reports.NUMBERED_MONTHLY_PM_SQL),
    ("city_year_series", reports.CITY_YEAR_SERIES_SQL),
    ("search_cities", reports.SEARCH_CITIES_SQL),
    ("approx_aqi_quantiles", reports.APPROX_AQI_QUANTILES_SQL),
    ("latest_reading", recent.LATEST_READING_SQL),
    ("recent_history", recent.RECENT_HISTORY_SQL),
    ("recent_trend", recent.RECENT_TREND_SQL),
    ("trend_forecast", recent.TREND_FORECAST_SQL),
    ("city_context", recent.CITY_CONTEXT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    assert_matches_sql(getattr(queries, name)(spark, base), sql, base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_grade_days_match_reference_sql(spark, sf):
    base = data_dir(sf)
    assert_matches_sql(queries.monthly_grade_days(spark, base), grades.MONTHLY_GRADE_DAYS_SQL, base)


def test_gas_grade_cut_points(spark):
    rows = []
    for i, (s, n) in enumerate(zip(SO2_CUTS, NO2_CUTS)):
        rows.append((f"on{i}", s, n, GRADES[i]))
        rows.append((f"above{i}", s + 1, n + 1, GRADES[i + 1]))
    peaks = spark.createDataFrame([(c, s, n) for c, s, n, _ in rows] + [("none", None, None)],
                                  "city string, max_so2 int, max_no2 int")
    got = {r.city: (r.so2_level, r.no2_level, r.overall_level) for r in grades.gas_grades(peaks).collect()}
    for city, _, _, level in rows:
        assert got[city] == (level, level, level)
    assert got["none"] == (None, None, None)
    mixed = spark.createDataFrame([("m", 10, 566), ("h", None, 81)], "city string, max_so2 int, max_no2 int")
    got = {r.city: r.overall_level for r in grades.gas_grades(mixed).collect()}
    assert got == {"m": "严重污染", "h": "轻度污染"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_exceedance_days_match_reference_sql(spark, sf):
    base = data_dir(sf)
    assert_matches_sql(queries.monthly_exceedance_days(spark, base), grades.MONTHLY_EXCEEDANCE_DAYS_SQL, base)


def test_ranking_of_a_chosen_month(spark):
    rows = [("A", 2024, 12, 3), ("B", 2024, 12, 9), ("A", 2025, 1, 8), ("B", 2025, 1, 2), ("C", 2025, 1, 2), ("C", 2024, 11, 9), ("A", 2025, 3, 0)]
    good_days = spark.createDataFrame(rows, "city string, year int, month int, good_days long")
    ranking = lambda **period: [(r.city, r.position, r.previous_position, r.climb) for r in reports.period_ranking(good_days, **period).orderBy("position").collect()]
    assert ranking(month=1) == [("A", 1, 2, 1), ("B", 2, 1, -1), ("C", 3, None, None)]
    assert ranking() == [("A", 1, None, None)]
    assert ranking(year=2024, month=10) == []
    assert reports.period_ranking(good_days.limit(0)).collect() == []
