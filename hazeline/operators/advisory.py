"""Weather, advice, question intents, answers and briefings, as table jobs.

Stored current-weather answers and stored user questions are processed in
bulk: every question is joined to its city's context (one row per city),
so the per-city tables are built once and the questions stream past them.
The per-city side holds one row per city; Spark broadcasts it when its
measured size is under the broadcast threshold and otherwise sort-merge
joins, splitting a hot city's questions across tasks with adaptive skew
handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import scales
from hazeline.functions.parsing import json_text, json_type, with_json_fields
from hazeline.functions.text import WHITE_SPACE_CLASS, normalise_question, strip_white_space
from hazeline.schema import GRADES

WEATHER_FIELDS = ["weather", "temperature", "winddirection", "windpower", "humidity", "reporttime"]

# Ordered intent rules: the first intent with a keyword contained in the
# normalised question wins; anything else is "help".
INTENT_RULES: list[tuple[str, list[str]]] = [
    ("overview", ["空气质量", "空气怎么样", "空气状况", "今天", "现在"]),
    ("pm25", ["pm2.5", "pm25"]),
    ("pm10", ["pm10"]),
    ("forecast", ["预测", "预报", "明天", "未来", "趋势"]),
    ("health", ["防护", "建议", "注意", "口罩", "健康"]),
    ("weather", ["天气", "温度", "下雨", "刮风"]),
    ("compare", ["对比", "比较", "排名", "哪个城市"]),
    ("causes", ["污染源", "为什么", "原因", "哪里来"]),
    ("history", ["历史", "过去", "之前"]),
]
FALLBACK_INTENT = "help"

# Weather advice: below 10 °C is cold, above 30 °C hot; rain wins over clear sky.
COLD_BELOW, HOT_ABOVE = 10.0, 30.0
RAIN, CLEAR = "雨", "晴"
OUTDOOR_MAX_AQI = 100
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MISSING = "n/a"


def current_weather(payloads: DataFrame) -> DataFrame:
    """Accepted answers (strict JSON object, status "1", non-empty lives) with the first entry's texts.

    A missing field of the entry becomes the empty string.
    """
    parsed = with_json_fields(payloads, "body", "status variant, lives array<variant>", "b")
    status = F.col("b.status")
    accepted = parsed.where((json_type(status) == "STRING") & (json_text(status) == "1") & (F.size("b.lives") > 0))
    first = F.get("b.lives", F.lit(0))
    return accepted.select(
        "payload_id",
        "adcode",
        "fetched_at",
        *[F.coalesce(F.try_variant_get(first, f"$.{f}", "string"), F.lit("")).alias(f) for f in WEATHER_FIELDS],
    )


def latest_weather_per_code(weather: DataFrame) -> DataFrame:
    """The newest accepted answer per area code (greatest fetched_at, then payload_id).

    ``max_by`` aggregates partially before the shuffle, so a code with many
    stored answers collapses on the map side.
    """
    cols = ["fetched_at", *WEATHER_FIELDS]
    newest = F.max_by(F.struct(*cols), F.struct("fetched_at", "payload_id"))
    return weather.groupBy("adcode").agg(newest.alias("w")).select("adcode", *[F.col(f"w.{c}").alias(c) for c in cols])


def city_weather(cities: DataFrame, city_codes: DataFrame, weather: DataFrame,
                 default_code: str | None = None) -> DataFrame:
    """Each city's exact-text area code (or null) and its newest current weather (or nulls).

    A city without a code gets no weather unless ``default_code`` is given.
    """
    codes = city_codes.select("city", "adcode")
    with_codes = cities.select("city").distinct().join(codes, "city", "left")
    if default_code is not None:
        with_codes = with_codes.withColumn("adcode", F.coalesce(F.col("adcode"), F.lit(default_code)))
    return (
        with_codes
        .join(latest_weather_per_code(weather), "adcode", "left")
        .select("city", "adcode", "fetched_at", *WEATHER_FIELDS)
    )


def temperature_value(text: Column) -> Column:
    """Temperature text trimmed of white space and read as a decimal number, else null."""
    t = strip_white_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def weather_advice(weather: DataFrame, latest: DataFrame) -> DataFrame:
    """Temperature, sky and outdoor advice per city from its weather and latest AQI."""
    joined = weather.join(latest.select("city", "aqi"), "city", "left")
    t = F.col("temperature_c")
    return joined.withColumn("temperature_c", temperature_value(F.col("temperature"))).select(
        "city",
        "weather",
        "temperature_c",
        "aqi",
        F.when(t < COLD_BELOW, "cold").when(t > HOT_ABOVE, "hot").when(t.isNotNull(), "mild").alias(
            "temperature_advice"
        ),
        F.when(F.col("weather").contains(RAIN), "rain")
        .when(F.col("weather").contains(CLEAR), "clear")
        .alias("sky_advice"),
        (F.col("aqi") <= OUTDOOR_MAX_AQI).alias("outdoor_ok"),
    )


def intent_of(norm: Column, rules: Sequence[tuple[str, Sequence[str]]] = INTENT_RULES) -> Column:
    """First intent whose keyword occurs in the normalised text; null for empty text."""
    expr = F.when((norm == "") | norm.isNull(), F.lit(None).cast("string"))
    for intent, words in rules:
        hit = F.lit(False)
        for w in words:
            hit = hit | norm.contains(w)
        expr = expr.when(hit, F.lit(intent))
    return expr.otherwise(F.lit(FALLBACK_INTENT))


def question_intents(questions: DataFrame, rules: Sequence[tuple[str, Sequence[str]]] = INTENT_RULES) -> DataFrame:
    """Each question's normalised text and intent by the ordered keyword rules."""
    return questions.select("question_id", normalise_question("question").alias("norm")).withColumn(
        "intent", intent_of(F.col("norm"), rules)
    )


def requested_city_mean_aqi(questions: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean AQI (0.0 when none) and row count for every distinct trimmed city users asked about."""
    asked = (
        questions.select(strip_white_space("city").alias("city"))
        .where(F.col("city").isNotNull() & (F.col("city") != ""))
        .distinct()
    )
    per_city = readings.groupBy("city").agg(F.count(F.lit(1)).alias("rows"), F.avg("aqi").alias("mean_aqi"))
    return asked.join(per_city, "city", "left").select(
        "city",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("mean_aqi"), F.lit(0.0)).alias("mean_aqi"),
    )


def _num(c: Column) -> Column:
    """A value as text for an answer, with a fixed placeholder for null."""
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def _decimal(c: Column) -> Column:
    """A fractional value as decimal text, never with an exponent."""
    digits = F.rtrim(F.format_string("%.18f", c), F.lit("0"))
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(c.cast("string").contains("E"), plain).otherwise(_num(c))


def city_facts(context: DataFrame, weather: DataFrame, forecast: DataFrame, advice: DataFrame) -> DataFrame:
    """One row per city with every fact an answer can need (all one-row-per-city joins)."""
    level_idx = scales.aqi_level_index(F.col("aqi"))
    return (
        context.join(weather.select("city", "weather", "temperature"), "city", "left")
        .join(forecast.select("city", "trend", "predicted_aqi"), "city", "left")
        .join(advice.select("city", "temperature_advice", "sky_advice", "outdoor_ok"), "city", "left")
        .withColumn("level", scales.label_of(level_idx, GRADES))
        .withColumn("advice", scales.label_of(level_idx, scales.AQI_ADVICE))
        .withColumn("pm25_status", scales.pm25_status("pm25"))
        .withColumn("pm10_status", scales.pm10_status("pm10"))
        .withColumn("mask", scales.grade("aqi", scales.MASK_CUTS, scales.MASK_LABELS))
    )


def _history_text() -> Column:
    items = F.transform(
        "history",
        lambda h: F.concat(F.date_format(h["obs_date"], "MM-dd"), F.lit(" AQI "), _num(h["aqi"])),
    )
    return F.array_join(items, "; ")


def answer_questions(
    questions: DataFrame,
    intents: DataFrame,
    facts: DataFrame,
    cleanest_text: str,
) -> DataFrame:
    """Answer every question from its city's facts; flag what cannot be answered.

    ``status`` is the first rule that holds: blank (no intent), no_data (no
    city or no readings), bad_aqi (latest AQI null), short_history (forecast
    without a forecast row), no_weather (weather intent without weather),
    else ok.  ``cleanest_text`` is the rendered list of cleanest cities,
    the same for every question.
    """
    q = questions.select("question_id", strip_white_space("city").alias("city")).join(
        intents.select("question_id", "intent"), "question_id"
    )
    joined = q.join(facts.withColumn("_known", F.lit(True)), "city", "left")
    intent = F.col("intent")
    status = (
        F.when(intent.isNull(), "blank")
        .when(F.col("city").isNull() | F.col("_known").isNull(), "no_data")
        .when(F.col("aqi").isNull(), "bad_aqi")
        .when((intent == "forecast") & F.col("trend").isNull(), "short_history")
        .when((intent == "weather") & F.col("weather").isNull(), "no_weather")
        .otherwise("ok")
    )
    city = F.col("city")
    overview = F.format_string(
        "%s: AQI %s (%s), PM2.5 %s, PM10 %s, O3 %s, CO %s. Weather: %s. %s",
        city, _num(F.col("aqi")), F.col("level"), _num(F.col("pm25")), _num(F.col("pm10")),
        _num(F.col("o3")), _decimal(F.col("co")), F.coalesce(F.col("weather"), F.lit(MISSING)), F.col("advice"),
    )
    ok_answer = (
        F.when(intent == "overview", overview)
        .when(intent == "pm25", F.format_string("%s: PM2.5 is %s μg/m³ (%s).", city, _num(F.col("pm25")),
                                                F.coalesce(F.col("pm25_status"), F.lit(MISSING))))
        .when(intent == "pm10", F.format_string("%s: PM10 is %s μg/m³ (%s).", city, _num(F.col("pm10")),
                                                F.coalesce(F.col("pm10_status"), F.lit(MISSING))))
        .when(intent == "forecast", F.format_string("%s: trend %s, tomorrow's AQI estimated at %s.", city,
                                                    F.col("trend"), _num(F.col("predicted_aqi"))))
        .when(intent == "health", F.format_string("%s: AQI %s (%s). %s Mask: %s.", city, _num(F.col("aqi")),
                                                  F.col("level"), F.col("advice"), F.col("mask")))
        .when(intent == "weather", F.format_string(
            "%s: %s, %s °C. Outdoor activity %s (AQI %s).", city, F.col("weather"),
            F.coalesce(F.col("temperature"), F.lit(MISSING)),
            F.when(F.col("outdoor_ok"), "recommended").otherwise("not recommended"), _num(F.col("aqi"))))
        .when(intent == "compare", F.format_string("Cleanest cities: %s. %s mean AQI: %s.",
                                                   F.lit(cleanest_text), city, _num(F.col("mean_aqi"))))
        .when(intent == "causes", F.format_string(
            "%s: fine particles mostly come from traffic, industry, heating and dust; "
            "still air and humidity hold them near the ground.", city))
        .when(intent == "history", F.format_string("%s, last readings (newest first): %s.", city, _history_text()))
        .otherwise(F.format_string(
            "%s: AQI %s (%s). Ask about air quality, PM2.5, PM10, the forecast, health advice, "
            "weather, city rankings, pollution causes or history.", city, _num(F.col("aqi")), F.col("level")))
    )
    answer = (
        F.when(F.col("status") == "blank", F.lit(None).cast("string"))
        .when(F.col("status") == "no_data", F.format_string(
            "No readings for %s.", F.coalesce(city, F.lit("this city"))))
        .when(F.col("status") == "bad_aqi", F.format_string("The latest AQI of %s is missing.", city))
        .when(F.col("status") == "short_history", F.format_string(
            "%s has fewer than three recent readings with an AQI; no forecast.", city))
        .when(F.col("status") == "no_weather", F.format_string("No current weather for %s.", city))
        .otherwise(ok_answer)
    )
    return joined.withColumn("status", status).select(
        "question_id", "city", "intent", "status", answer.alias("answer")
    )


def city_briefings(context: DataFrame, weather: DataFrame) -> DataFrame:
    """One fact briefing per city: current values and grade, mean, weather if any, last three AQIs."""
    level = scales.aqi_level(F.col("aqi"))
    joined = context.join(weather.select("city", "weather", "temperature"), "city", "left")
    has_weather = F.col("weather").isNotNull()
    last_three = F.when(F.size("history") >= 3, F.transform(F.slice("history", 1, 3), lambda h: h["aqi"]))
    three_text = F.array_join(F.transform("last_three", lambda a: _num(a)), ", ")
    briefing = F.concat_ws(
        " ",
        F.format_string(
            "%s on %s: AQI %s (%s), PM2.5 %s, PM10 %s, O3 %s, CO %s; all-time mean AQI %s.",
            F.col("city"), _num(F.col("obs_date")), _num(F.col("aqi")), F.coalesce(level, F.lit(MISSING)),
            _num(F.col("pm25")), _num(F.col("pm10")), _num(F.col("o3")), _decimal(F.col("co")), _num(F.col("mean_aqi")),
        ),
        F.when(has_weather, F.format_string("Weather: %s, %s °C.", F.col("weather"), F.col("temperature"))),
        F.when(F.col("last_three").isNotNull(), F.format_string("Last three AQIs: %s.", three_text)),
    )
    return (
        joined.withColumn("has_weather", has_weather)
        .withColumn("last_three", last_three)
        .select("city", "has_weather", "last_three", briefing.alias("briefing"))
    )


def render_cleanest(cleanest: DataFrame) -> str:
    """The cleanest-cities list as one line (a top-k of at most a handful of rows)."""
    rows = cleanest.orderBy("position").collect()
    return ", ".join(f"{r.position}. {r.city} ({r.avg_aqi})" for r in rows) or MISSING


# --- reference SQL (DuckDB), over the source tables

_WS = WHITE_SPACE_CLASS

_CURRENT_WEATHER_SELECT = """SELECT payload_id, adcode, fetched_at,
  coalesce(json_extract_string(body, '$.lives[0].weather'), '') AS weather,
  coalesce(json_extract_string(body, '$.lives[0].temperature'), '') AS temperature,
  coalesce(json_extract_string(body, '$.lives[0].winddirection'), '') AS winddirection,
  coalesce(json_extract_string(body, '$.lives[0].windpower'), '') AS windpower,
  coalesce(json_extract_string(body, '$.lives[0].humidity'), '') AS humidity,
  coalesce(json_extract_string(body, '$.lives[0].reporttime'), '') AS reporttime
FROM (SELECT * FROM weather_payloads WHERE json_valid(body))
WHERE json_type(body) = 'OBJECT' AND json_extract_string(body, '$.status') = '1'
  AND json_type(body, '$.lives') = 'ARRAY' AND json_array_length(body, '$.lives') > 0"""

CURRENT_WEATHER_SQL = _CURRENT_WEATHER_SELECT


_CITY_WEATHER_SELECT = """SELECT c.city, k.adcode, w.fetched_at, w.weather, w.temperature, w.winddirection,
  w.windpower, w.humidity, w.reporttime
FROM (SELECT DISTINCT city FROM readings) c
LEFT JOIN city_codes k ON k.city = c.city
LEFT JOIN (SELECT * FROM cw QUALIFY row_number() OVER (PARTITION BY adcode ORDER BY fetched_at DESC, payload_id DESC) = 1) w
  ON w.adcode = k.adcode"""

_LATEST_SELECT = "SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY city ORDER BY obs_date DESC) = 1"


def _weather_sql(body: str) -> str:
    from hazeline.sources.csv_lines import with_readings

    return with_readings(
        body,
        f"cw AS ({_CURRENT_WEATHER_SELECT})",
        f"cwx AS ({_CITY_WEATHER_SELECT})",
        f"latest AS ({_LATEST_SELECT})",
    )


CITY_WEATHER_SQL = _weather_sql("SELECT * FROM cwx")

WEATHER_ADVICE_SQL = _weather_sql(
    f"""SELECT x.city, x.weather, x.temperature_c, l.aqi,
  CASE WHEN x.temperature_c < 10 THEN 'cold' WHEN x.temperature_c > 30 THEN 'hot'
       WHEN x.temperature_c IS NOT NULL THEN 'mild' END AS temperature_advice,
  CASE WHEN contains(x.weather, '雨') THEN 'rain' WHEN contains(x.weather, '晴') THEN 'clear' END AS sky_advice,
  l.aqi <= 100 AS outdoor_ok
FROM (SELECT city, weather, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
        THEN TRY_CAST(t AS DOUBLE) END AS temperature_c
      FROM (SELECT *, regexp_replace(temperature, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM cwx)) x
LEFT JOIN latest l ON l.city = x.city"""
)


def _intent_case(norm: str) -> str:
    parts = []
    for intent, words in INTENT_RULES:
        cond = " OR ".join(f"contains({norm}, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{intent}'")
    return f"CASE WHEN {norm} = '' THEN NULL " + " ".join(parts) + f" ELSE '{FALLBACK_INTENT}' END"


QUESTION_INTENTS_SQL = f"""SELECT question_id, norm, {_intent_case('norm')} AS intent
FROM (SELECT question_id, lower(regexp_replace(question, '^{_WS}+|{_WS}+$', '', 'g')) AS norm FROM questions)"""


def _requested_sql() -> str:
    from hazeline.sources.csv_lines import with_readings

    return with_readings(
        f"""SELECT a.city, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows, coalesce(r.mean_aqi, 0.0) AS mean_aqi
FROM (SELECT DISTINCT regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city FROM questions
      WHERE city IS NOT NULL AND regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') <> '') a
LEFT JOIN (SELECT city, count(*) AS rows, avg(aqi) AS mean_aqi FROM readings GROUP BY city) r ON r.city = a.city"""
    )


REQUESTED_CITY_MEAN_AQI_SQL = _requested_sql()


def weather_freshness(weather: DataFrame, latest: DataFrame, stale_after_days: int = 1) -> DataFrame:
    """Per city: its newest weather answer's date against its latest reading's date.

    ``lag_days`` is the reading day minus the weather day (null without
    weather); ``stale`` is true when there is no weather or it is more than
    ``stale_after_days`` days older than the latest reading.
    """
    joined = weather.select("city", "fetched_at").join(latest.select("city", "obs_date"), "city", "left")
    lag = F.datediff(F.col("obs_date"), F.to_date("fetched_at"))
    return joined.select(
        "city",
        "obs_date",
        "fetched_at",
        lag.alias("lag_days"),
        (F.col("fetched_at").isNull() | (lag > stale_after_days)).alias("stale"),
    )


WEATHER_FRESHNESS_SQL = _weather_sql(
    """SELECT x.city, l.obs_date, x.fetched_at, CAST(l.obs_date - CAST(x.fetched_at AS DATE) AS INT) AS lag_days,
  x.fetched_at IS NULL OR (l.obs_date - CAST(x.fetched_at AS DATE)) > 1 AS stale
FROM cwx x LEFT JOIN latest l ON l.city = x.city"""
)


def _answer_status_sql() -> str:
    return _weather_sql(
        f"""SELECT q.question_id, q.city, i.intent,
  CASE WHEN i.intent IS NULL THEN 'blank'
       WHEN q.city IS NULL OR l.city IS NULL THEN 'no_data'
       WHEN l.aqi IS NULL THEN 'bad_aqi'
       WHEN i.intent = 'forecast' AND f.city IS NULL THEN 'short_history'
       WHEN i.intent = 'weather' AND w.weather IS NULL THEN 'no_weather'
       ELSE 'ok' END AS status
FROM (SELECT question_id, regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city FROM questions) q
JOIN ({QUESTION_INTENTS_SQL}) i ON i.question_id = q.question_id
LEFT JOIN latest l ON l.city = q.city
LEFT JOIN cwx w ON w.city = q.city
LEFT JOIN (SELECT city FROM (SELECT city, count(aqi) AS n, count(*) AS r FROM
             (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY city ORDER BY obs_date DESC) <= 3)
           GROUP BY city) WHERE n = 3) f ON f.city = q.city"""
    )


ANSWER_STATUS_SQL = _answer_status_sql()
