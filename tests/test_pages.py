"""Page extraction against reference SQL, and hand-made pages with every kind of dirt."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, data_dir
from hazeline import queries
from hazeline.sources import pages


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pages_match_reference_sql(spark, sf):
    base = data_dir(sf)
    assert_matches_sql(queries.extract_page_readings(spark, base), pages.EXTRACT_PAGE_READINGS_SQL, base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_page_counts_match_reference_sql(spark, sf):
    base = data_dir(sf)
    assert_matches_sql(queries.page_extraction_counts(spark, base), pages.PAGE_EXTRACTION_COUNTS_SQL, base)


HEADER_ROW = "<tr><td>日期</td><td>质量等级</td><td>AQI</td><td>排名</td><td>PM2.5</td><td>PM10</td>" \
             "<td>So2</td><td>No2</td><td>Co</td><td>O3</td></tr>"


def test_dirty_page_cells(spark):
    # A made-up page for the test with upper-case tags, attributes, links, spans, entities,
    # a short row, an impossible date and an extra cell; plus a made-up error page.
    page = (
        "<html><TABLE class='b'>" + HEADER_ROW
        + "<TR><TD class=\"c\">\n  <a href='/d'>2025-01-02</a>\n</TD><td><span style='x'>&#20248;</span></td>"
          "<td>&nbsp;42&nbsp;</td><td>-</td><td>10</td><td>20</td><td>3</td><td>4</td><td>0.5</td><td>6</td></TR>"
        + "<tr><td>2025-01-03</td><td>良</td><td>55</td></tr>"
        + "<tr><td>2025-02-30</td><td>良</td><td>55</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td></tr>"
        + "<tr><td>2025-01-04</td><td>良 &amp; 优</td><td>１２</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td><td>extra</td></tr>"
        + "</TABLE></html>"
    )
    error_page = "<html><body><p>404</p></body></html>"
    t0, t1 = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)
    df = spark.createDataFrame(
        [
            (1, "A", "u1", t0, "<table>" + HEADER_ROW + "<tr>" + "<td>2025-01-09</td>" * 10 + "</tr></table>"),
            (2, "A", "u1", t1, page),
            (3, "B", "u2", t0, error_page),
        ],
        "page_id bigint, city string, page_url string, fetched_at timestamp_ntz, html string",
    )
    got = sorted(pages.extract_page_readings(df).collect(), key=lambda r: r.obs_date)
    assert [(r.page_id, r.obs_date, r.quality, r.aqi, r.aqi_rank, r.co) for r in got] == [
        (2, dt.date(2025, 1, 2), "优", 42, None, 0.5),
        (2, dt.date(2025, 1, 4), "良 & 优", None, 1, 1.0),
    ]
    counts = {r.status: r.n for r in pages.page_extraction_counts(df).collect()}
    assert counts == {"ok": 2, "short_row": 1, "bad_date": 1, "no_table": 1}
