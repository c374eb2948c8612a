"""Weather, intents, requested-city means and answers: reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, data_dir, duck_for
from hazeline import queries
from hazeline.operators import advisory

CASES = [
    ("current_weather", advisory.CURRENT_WEATHER_SQL),
    ("city_weather", advisory.CITY_WEATHER_SQL),
    ("weather_advice", advisory.WEATHER_ADVICE_SQL),
    ("question_intents", advisory.QUESTION_INTENTS_SQL),
    ("requested_city_mean_aqi", advisory.REQUESTED_CITY_MEAN_AQI_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_advisory_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    assert_matches_sql(getattr(queries, name)(spark, base), sql, base)


def test_intent_order_and_normalisation(spark):
    # Made-up user questions for the test.
    texts = {
        1: "现在怎么样", 2: "PM2.5高吗", 3: "PM10高吗", 4: "明天会好转吗", 5: "要戴口罩吗",
        6: "会下雨吗", 7: "哪个城市最好", 8: "为什么有霾", 9: "过去一周的记录", 10: "你好",
        11: "未来的空气质量", 12: " \t\n ", 13: "　Pm25？ ", 14: "ＰＭ２．５高吗",
    }
    df = spark.createDataFrame(list(texts.items()), "question_id bigint, question string")
    got = {r.question_id: r.intent for r in advisory.question_intents(df).collect()}
    assert got == {
        1: "overview", 2: "pm25", 3: "pm10", 4: "forecast", 5: "health", 6: "weather", 7: "compare",
        8: "causes", 9: "history", 10: "help", 11: "overview", 12: None, 13: "pm25", 14: "help",
    }


def test_weather_payload_rules(spark):
    # Made-up weather answers for the test: accepted, failed, empty, truncated and missing-field bodies.
    bodies = [
        (1, "1", '{"status": "1", "lives": [{"weather": "小雨转晴", "temperature": " 9 ", "humidity": "80"}]}'),
        (2, "1", '{"status": "0", "info": "INVALID_USER_KEY"}'),
        (3, "1", '{"status": "1", "lives": []}'),
        (4, "1", '{"status": "1", "lives": [{"weather": "晴"'),
        (5, "2", '{"status": "1", "lives": [{"weather": "\\u6674", "temperature": "31"}]}'),
    ]
    ts = dt.datetime(2025, 12, 1)
    df = spark.createDataFrame([(i, a, ts, b) for i, a, b in bodies],
                               "payload_id bigint, adcode string, fetched_at timestamp_ntz, body string")
    got = {r.payload_id: r for r in advisory.current_weather(df).collect()}
    assert sorted(got) == [1, 5]
    assert got[1].winddirection == "" and got[5].weather == "晴"
    cities = spark.createDataFrame([("A",), ("B",), ("C",)], "city string")
    codes = spark.createDataFrame([("A", "1"), ("B", "2")], "city string, adcode string")
    latest = spark.createDataFrame([("A", 100), ("B", 101), ("C", None)], "city string, aqi int")
    adv = {r.city: r for r in advisory.weather_advice(
        advisory.city_weather(cities, codes, advisory.current_weather(df)), latest).collect()}
    assert (adv["A"].temperature_c, adv["A"].temperature_advice, adv["A"].sky_advice, adv["A"].outdoor_ok) == (
        9.0, "cold", "rain", True)
    assert (adv["B"].temperature_advice, adv["B"].sky_advice, adv["B"].outdoor_ok) == ("hot", "clear", False)
    assert adv["C"].weather is None and adv["C"].outdoor_ok is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_answer_statuses_match_reference_sql(spark, sf):
    base = data_dir(sf)
    assert_matches_sql(queries.answer_questions(spark, base).drop("answer"), advisory.ANSWER_STATUS_SQL, base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_answer_status_rules(spark, sf):
    base = data_dir(sf)
    got = queries.answer_questions(spark, base)
    rows = got.collect()
    con = duck_for(base)
    assert len(rows) == con.execute("SELECT count(*) FROM questions").fetchall()[0][0]
    by_status = {}
    for r in rows:
        by_status.setdefault(r.status, []).append(r)
        assert (r.answer is None) == (r.status == "blank")
    assert set(by_status) <= {"blank", "no_data", "bad_aqi", "short_history", "no_weather", "ok"}
    assert all(r.intent is None for r in by_status.get("blank", []))
    for r in by_status.get("ok", [])[:200]:
        assert r.city in r.answer or r.intent == "compare"


def test_briefings_cover_every_city(spark):
    base = data_dir("sf0.01")
    b = queries.city_briefings(spark, base).collect()
    ctx = {r.city: r for r in queries.city_context(spark, base).collect()}
    assert {r.city for r in b} == set(ctx)
    for r in b:
        c = ctx[r.city]
        assert r.city in r.briefing and str(c.mean_aqi) in r.briefing
        if len(c.history) >= 3:
            assert r.last_three == [h.aqi for h in c.history[:3]]
        else:
            assert r.last_three is None


def test_temperature_boundaries(spark):
    # Made-up weather answers for the test at 9, 10, 30 and 31 degrees.
    ts = dt.datetime(2025, 12, 1)
    temps = {"1": "9", "2": "10", "3": "30", "4": "31.0"}
    bodies = [(i, code, ts, '{"status": "1", "lives": [{"weather": "阴", "temperature": "%s"}]}' % t)
              for i, (code, t) in enumerate(temps.items(), start=1)]
    df = spark.createDataFrame(bodies, "payload_id bigint, adcode string, fetched_at timestamp_ntz, body string")
    cities = spark.createDataFrame([(c,) for c in "ABCD"], "city string")
    codes = spark.createDataFrame(list(zip("ABCD", temps)), "city string, adcode string")
    latest = spark.createDataFrame([(c, 50) for c in "ABCD"], "city string, aqi int")
    adv = {r.city: (r.temperature_advice, r.sky_advice) for r in advisory.weather_advice(
        advisory.city_weather(cities, codes, advisory.current_weather(df)), latest).collect()}
    assert adv == {"A": ("cold", None), "B": ("mild", None), "C": ("mild", None), "D": ("hot", None)}
