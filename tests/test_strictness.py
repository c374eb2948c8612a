"""Malformed, mistyped and extreme input, with the expected values written out (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hazeline.functions.parsing import date_from_text, int_from_text
from hazeline.operators import advisory, reports
from hazeline.sources import pages
from hazeline.streaming import updates

GOOD = {"id": 1, "city": "甲", "year": 2025, "month": 3, "month_AQI": 51.25, "updatetime": "2025-12-01 10:00:59"}


def message(**changes) -> str:
    return json.dumps(GOOD | changes)


@pytest.mark.parametrize(("payload", "reason"), [
    (message(), None),
    (message(year="2025"), None),
    (message().replace('"', "'"), "malformed"),
    (message() + " more", "malformed"),
    (message() + "," + message(), "malformed"),
    ("", "malformed"),
    (message(city=5), "no_city"),
    (message(city=True), "no_city"),
    (message(city={"x": 1}), "no_city"),
    (message(updatetime="2025-12-01 10:00:60"), "bad_time"),
    (message(year="2025\n"), "bad_year"),
    (message(year=-5, month=-1), None),
    (message(year=2025.0), "bad_year"),
    (message(year=10**12), "bad_year"),
    (message(month_AQI=True), "bad_aqi"),
    (message(month_AQI="1e999"), "bad_aqi"),
    (message(month_AQI=None), "no_aqi"),
    (message(updatetime=20251201), "bad_time"),
    (message()[:-1] + ', "note": 1, "note": [2]}', None),
    (message()[:-1], "malformed"),
    (message() + "]", "malformed"),
    ("[" + message() + "]", "malformed"),
    ("null", "malformed"),
    (None, "malformed"),
])
def test_update_messages(spark, payload, reason):
    log = spark.createDataFrame([(1, payload)], "log_offset long, payload string")
    assert [r.reason for r in updates.parse_updates(log).collect()] == [reason]


def test_messages_keep_a_null_mean(spark):
    rows = spark.createDataFrame([(1, "甲", 2025, 3, None)], "id int, city string, year int, month int, month_aqi double")
    assert json.loads(updates.message_columns(rows).first().payload)["month_AQI"] is None


def test_cells_with_a_line_break_are_no_values(spark):
    row = spark.createDataFrame([("57\n", "2025-01-05\n", "57", "2025-01-05")], "a string, b string, c string, d string")
    got = row.select(int_from_text("a").alias("a"), date_from_text("b").alias("b"), int_from_text("c").alias("c"), date_from_text("d").alias("d")).first()
    assert tuple(got) == (None, None, 57, dt.date(2025, 1, 5))


def test_messages_and_weather_answers_are_parsed_once(spark):
    log = spark.createDataFrame([(1, message())], "log_offset long, payload string")
    answers = spark.createDataFrame([(1, "1", None, "{}")], "payload_id long, adcode string, fetched_at timestamp_ntz, body string")
    for parsed in (updates.decode_updates(log), updates.rejected_updates(log), advisory.current_weather(answers)):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1 and "parse_json(" not in plan


def test_only_the_first_weather_entry_matters(spark):
    body = {"status": "1", "lives": [{"weather": "晴", "temperature": 21, "humidity": None}, 7, "x"]}
    odd = [body, body | {"lives": [7]}, body | {"lives": []}, body | {"lives": {"weather": "晴"}}, {"status": "1"}]
    table = spark.createDataFrame([(i, "1", None, json.dumps(b)) for i, b in enumerate(odd)], "payload_id long, adcode string, fetched_at timestamp_ntz, body string")
    got = [(r.payload_id, r.weather, r.temperature, r.humidity) for r in advisory.current_weather(table).orderBy("payload_id").collect()]
    assert got == [(0, "晴", "21", ""), (1, "", "", "")]


def test_weather_answers_must_be_strict(spark):
    body = {"status": "1", "lives": [{"city": "甲", "weather": "晴"}]}
    texts = [json.dumps(body), json.dumps(body | {"status": 1}), json.dumps(body).replace('"', "'"), json.dumps(body) + "x"]
    rows = [(i, "110000", dt.datetime(2025, 12, 1), t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "payload_id long, adcode string, fetched_at timestamp_ntz, body string")
    assert [r.payload_id for r in advisory.current_weather(table).collect()] == [0]


def test_search_ignores_case_letter_by_letter(spark):
    cities = spark.createDataFrame([("İzmir",), ("ΑΣΑ",), ("甲",)], "city string")
    found = lambda term: [r.city for r in reports.search_cities(cities, term).collect()]
    assert found("iz") == ["İzmir"] and found("ΑΣ") == ["ΑΣΑ"] and len(found("")) == 3


def test_a_row_without_its_end_tag_does_not_swallow_the_next(spark):
    cells = "".join(f"<td>{x}</td>" for x in ["{day}", "优", 40, 1, 2, 3, 4, 5, 0.5, 6])
    page = "<table><tr><th>day</th></tr><tr>" + cells.replace("{day}", "2025-01-01") + "<tr>" + cells.replace("{day}", "2025-01-02") + "</table>"
    table = spark.createDataFrame([(1, "甲", "u", dt.datetime(2025, 2, 1), page)], "page_id long, city string, page_url string, fetched_at timestamp_ntz, html string")
    assert sorted(r.obs_date.day for r in pages.extract_page_readings(table).collect()) == [1, 2]


def test_rows_and_cells_without_end_tags(spark):
    # A made-up page cut off inside its last row, with references, tags and white space in the cells.
    values = ["优&amp;", "<b>40</b>", "&#49;", "\u3000 2&nbsp;", "3", "4", "5", "0.5", "6"]
    row = lambda day: f"<TR class=x><TD>{day}" + "".join(f"\n<td>{v}" for v in values)
    page = "<table><tr><th>day" + row("2025-01-01") + "</tr>" + row("2025-01-02") + "<tr><td>short" + row("2025-01-03")
    fetches = [(1, page, 1), (2, page.replace("40", "41"), 2), (3, "<p>error", 2), (4, "", 3)]
    rows = [(i, "甲", f"u{min(i, 3)}" if i > 2 else "u1", dt.datetime(2025, 2, day), text) for i, text, day in fetches]
    table = spark.createDataFrame(rows, "page_id long, city string, page_url string, fetched_at timestamp_ntz, html string")
    got = sorted(map(tuple, pages.extract_page_readings(table).collect()))
    assert got == [(2, "甲", dt.date(2025, 1, d), "优&", 41, 1, 2, 3, 4, 5, 0.5, 6) for d in (1, 2, 3)]
    assert {r.status: r.n for r in pages.page_extraction_counts(table).collect()} == {"ok": 3, "short_row": 1, "no_table": 1}


def test_no_shuffle_carries_pages(spark):
    table = spark.createDataFrame([], "page_id long, city string, page_url string, fetched_at timestamp_ntz, html string")
    plan = pages.extract_page_readings(table.repartition(3))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "html" not in plan.split("Generate")[0]
