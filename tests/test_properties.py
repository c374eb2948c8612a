"""Properties over generated crawled lines: partitioning independence, totals and keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of
from hazeline.operators import marts
from hazeline.sources import csv_lines

COLUMNS = ("src_file string, line_no bigint, city string, date_text string, aqi_text string, quality_text string, "
           "rank_text string, pm25_text string, pm10_text string, so2_text string, no2_text string, "
           "co_text string, o3_text string")

# Made-up cell values for the test, clean and deliberately dirty.
INT_CELLS = st.sampled_from(["0", "49", "50", "51", "100", "301", "-5", "", "-", "N/A", "５７", "1O5", None])
CO_CELLS = st.sampled_from(["0", "0.25", "0.5", "0.99", "1", "-0.1", "", "-", None])
DATES = st.sampled_from(["2025-01-01", "2025-1-2", "2025-01-31", "2025-02-01", "2025-02-30", "2024/07/15", "x"])
CITIES = st.sampled_from(["A", "B", "澄湾", "city", "\ufeffcity"])
LINE = st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(1, 40), CITIES, DATES, INT_CELLS,
                 st.sampled_from(["优", "良", "", "-", "优 "]), INT_CELLS, INT_CELLS, INT_CELLS, INT_CELLS,
                 INT_CELLS, CO_CELLS, INT_CELLS)


def _unique_positions(lines):
    seen, out = set(), []
    for line in lines:
        if (line[0], line[1]) not in seen:
            seen.add((line[0], line[1]))
            out.append(line)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=60))
def test_load_is_partitioning_independent_and_keyed(spark, lines):
    lines = _unique_positions(lines)
    rows = spark.createDataFrame(lines, COLUMNS)
    one = csv_lines.load_readings(rows.coalesce(1))
    many = csv_lines.load_readings(rows.repartition(7, "line_no"))
    assert sorted(rows_of(one), key=repr) == sorted(rows_of(many), key=repr)
    keys = one.groupBy("city", "obs_date").count().where("count > 1").count()
    assert keys == 0
    n = one.count()
    assert marts.co_histogram(one).agg(F.sum("n")).first()[0] in (n, None if n == 0 else n)
    assert marts.o3_histogram(one).agg(F.sum("n")).first()[0] in (n, None if n == 0 else n)
    report = csv_lines.load_quality_report(rows).agg(F.sum("lines"), F.sum("header_lines"), F.sum("bad_date"),
                                                     F.sum("superseded")).first()
    assert report[0] == len(lines)
    assert report[0] - report[1] - report[2] - report[3] == n
