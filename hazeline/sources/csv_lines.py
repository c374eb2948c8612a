"""Crawled CSV lines to the typed daily readings table.

Input is one row per line of a landing CSV file with its eleven cells as
text (``src_file, line_no, city, date_text, aqi_text, quality_text,
rank_text, pm25_text, pm10_text, so2_text, no2_text, co_text, o3_text``).
Cells are bound by name, never by position, so files whose column order
differs load the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.frames import keep_latest
from hazeline.functions.parsing import (
    date_from_text,
    double_from_text,
    int_from_text,
    is_header_city,
    text_or_null,
)
from hazeline.schema import READINGS_COLUMNS

# Text cell of each readings column.
CELL_OF = {
    "quality": "quality_text",
    "aqi": "aqi_text",
    "aqi_rank": "rank_text",
    "pm25": "pm25_text",
    "pm10": "pm10_text",
    "so2": "so2_text",
    "no2": "no2_text",
    "co": "co_text",
    "o3": "o3_text",
}
DATA_CELLS = ["city", "date_text", *CELL_OF.values()]

# Quarantine reasons.
REASON_HEADER = "header"
REASON_BAD_DATE = "bad_date"


def typed_cells() -> list:
    """The eleven readings columns typed from the text cells of a CSV line."""
    return [
        F.col("city"),
        date_from_text("date_text").alias("obs_date"),
        text_or_null("quality_text").alias("quality"),
        int_from_text("aqi_text").alias("aqi"),
        int_from_text("rank_text").alias("aqi_rank"),
        int_from_text("pm25_text").alias("pm25"),
        int_from_text("pm10_text").alias("pm10"),
        int_from_text("so2_text").alias("so2"),
        int_from_text("no2_text").alias("no2"),
        double_from_text("co_text").alias("co"),
        int_from_text("o3_text").alias("o3"),
    ]


def parse_lines(rows: DataFrame) -> DataFrame:
    """Every line typed, with ``reason`` null for a loadable line.

    ``reason`` is ``header`` for a repeated header line (with or without the
    byte-order mark) and ``bad_date`` for a data line without a real day.
    """
    typed = rows.select("src_file", "line_no", is_header_city("city").alias("_header"), *typed_cells())
    reason = (
        F.when(F.col("_header"), F.lit(REASON_HEADER))
        .when(F.col("obs_date").isNull(), F.lit(REASON_BAD_DATE))
    )
    return typed.withColumn("reason", reason).drop("_header")


def resolve_latest(lines: DataFrame) -> DataFrame:
    """One row per (city, obs_date): the line of the greatest (src_file, line_no)."""
    return keep_latest(
        lines, ["city", "obs_date"], [F.col("src_file").desc(), F.col("line_no").desc()]
    )


def load_readings(rows: DataFrame) -> DataFrame:
    """Typed readings, one row per (city, obs_date), the latest crawl winning.

    Header lines are dropped and lines without a valid date are left out
    (see ``quarantined_lines``).  City text is kept exactly.
    """
    valid = parse_lines(rows).where(F.col("reason").isNull())
    return resolve_latest(valid).select(*READINGS_COLUMNS)


def quarantined_lines(rows: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with src_file, line_no and reason."""
    return (
        parse_lines(rows)
        .where(F.col("reason") == REASON_BAD_DATE)
        .select("src_file", "line_no", "city", "reason")
    )


def parse_all_lines(rows: DataFrame) -> DataFrame:
    """Every non-header line typed into the eleven readings columns, bad dates kept."""
    return parse_lines(rows).where(F.col("reason").isNull() | (F.col("reason") != REASON_HEADER))


def dedup_readings(rows: DataFrame) -> DataFrame:
    """One copy of each distinct typed line (null equals null); differing same-day lines stay.

    ``dropDuplicates`` aggregates partially before the shuffle, so many
    copies of one line collapse on the map side.
    """
    return parse_all_lines(rows).select(*READINGS_COLUMNS).dropDuplicates()


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings rows with a value in every column."""
    return readings.na.drop(how="any")


def _leaders_per_file(lines: DataFrame, keys: list[str], order: list, out: str) -> DataFrame:
    """Per landing file, how many of its lines come first in their group under ``order``.

    Copies of one line share a position, so all of them lead; hence ``rank``.
    ``rank() == 1`` is planned as a partial WindowGroupLimit before the one
    shuffle, so each map task forwards only its first position of a group,
    however many lines the group has.
    """
    position = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    leaders = lines.withColumn("_rank", position).where(F.col("_rank") == 1)
    return leaders.groupBy("src_file").agg(F.count(F.lit(1)).alias(out))


def load_quality_report(rows: DataFrame) -> DataFrame:
    """Per landing file: lines, header lines, bad dates and values, repeats and superseded lines.

    ``repeated_lines`` counts data lines whose eleven cells equal those of a
    line at a smaller (src_file, line_no) anywhere in the table, and
    ``superseded`` counts valid lines that lose their (city, obs_date) to a
    line at a greater position.  In a group of equal lines (or of lines of
    one day) every line but those at the first (or winning) position counts,
    so per file the count is its lines minus the group leaders it holds.
    """
    header = is_header_city("city")
    aqi = F.col("aqi_text")
    bad_aqi = aqi.isNotNull() & ~aqi.isin("", "-") & int_from_text(aqi).isNull()
    missing = F.lit(False)
    for c in CELL_OF.values():
        missing = missing | F.col(c).isNull() | F.col(c).isin("", "-")

    flagged = rows.select(
        "src_file", "line_no", *DATA_CELLS,
        header.alias("_header"),
        date_from_text("date_text").alias("_obs_date"),
        bad_aqi.alias("_bad_aqi"),
        missing.alias("_missing"),
    )
    data = ~F.col("_header")
    per_file = flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_header")).alias("header_lines"),
        F.count_if(data & F.col("_obs_date").isNull()).alias("bad_date"),
        F.count_if(data & F.col("_bad_aqi")).alias("bad_aqi"),
        F.count_if(data & F.col("_missing")).alias("missing_cells"),
        F.count_if(data).alias("_data_lines"),
        F.count_if(data & F.col("_obs_date").isNotNull()).alias("_dated_lines"),
    )
    lines = flagged.where(data)
    first_copies = _leaders_per_file(lines, DATA_CELLS, ["src_file", "line_no"], "_leads")
    day_winners = _leaders_per_file(
        lines.where(F.col("_obs_date").isNotNull()), ["city", "_obs_date"],
        [F.desc("src_file"), F.desc("line_no")], "_wins",
    )
    return (
        per_file.join(first_copies, "src_file", "left")
        .join(day_winners, "src_file", "left")
        .select(
            "src_file", "lines", "header_lines", "bad_date", "bad_aqi", "missing_cells",
            (F.col("_data_lines") - F.coalesce(F.col("_leads"), F.lit(0))).alias("repeated_lines"),
            (F.col("_dated_lines") - F.coalesce(F.col("_wins"), F.lit(0))).alias("superseded"),
        )
    )


# Reference SQL (DuckDB) of the loader, over a view ``aqi_csv_rows``.  Other
# reference queries wrap it as ``WITH readings AS (...)``.
READINGS_SQL = r"""
WITH lines AS (
  SELECT *,
    (CASE WHEN starts_with(city, chr(65279)) THEN substr(city, 2) ELSE city END) = 'city' AS is_header
  FROM aqi_csv_rows
), parsed AS (
  SELECT src_file, line_no, city,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN TRY(make_date(CAST(split_part(date_text, '-', 1) AS INT),
                         CAST(split_part(date_text, '-', 2) AS INT),
                         CAST(split_part(date_text, '-', 3) AS INT))) END AS obs_date,
    CASE WHEN quality_text NOT IN ('', '-') THEN quality_text END AS quality,
    CASE WHEN regexp_full_match(aqi_text, '-?[0-9]+') THEN TRY_CAST(aqi_text AS INT) END AS aqi,
    CASE WHEN regexp_full_match(rank_text, '-?[0-9]+') THEN TRY_CAST(rank_text AS INT) END AS aqi_rank,
    CASE WHEN regexp_full_match(pm25_text, '-?[0-9]+') THEN TRY_CAST(pm25_text AS INT) END AS pm25,
    CASE WHEN regexp_full_match(pm10_text, '-?[0-9]+') THEN TRY_CAST(pm10_text AS INT) END AS pm10,
    CASE WHEN regexp_full_match(so2_text, '-?[0-9]+') THEN TRY_CAST(so2_text AS INT) END AS so2,
    CASE WHEN regexp_full_match(no2_text, '-?[0-9]+') THEN TRY_CAST(no2_text AS INT) END AS no2,
    CASE WHEN regexp_full_match(co_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(co_text AS DOUBLE) END AS co,
    CASE WHEN regexp_full_match(o3_text, '-?[0-9]+') THEN TRY_CAST(o3_text AS INT) END AS o3
  FROM lines WHERE NOT is_header
)
SELECT city, obs_date, quality, aqi, aqi_rank, pm25, pm10, so2, no2, co, o3
FROM parsed WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY src_file DESC, line_no DESC) = 1
"""


def with_readings(sql: str, *ctes: str) -> str:
    """A reference query over ``readings`` (and further named CTEs) over ``aqi_csv_rows``."""
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH readings AS ({READINGS_SQL}){extra}\n{sql}"


# Typed lines of the reference loader, before the per-day resolution.
_TYPED_LINES_SQL = READINGS_SQL.split("SELECT city, obs_date, quality")[0].rstrip() + "\n"

DEDUP_READINGS_SQL = (
    _TYPED_LINES_SQL
    + "SELECT DISTINCT city, obs_date, quality, aqi, aqi_rank, pm25, pm10, so2, no2, co, o3 FROM parsed"
)

COMPLETE_READINGS_SQL = with_readings(
    """SELECT * FROM readings WHERE city IS NOT NULL AND obs_date IS NOT NULL AND quality IS NOT NULL
  AND aqi IS NOT NULL AND aqi_rank IS NOT NULL AND pm25 IS NOT NULL AND pm10 IS NOT NULL AND so2 IS NOT NULL
  AND no2 IS NOT NULL AND co IS NOT NULL AND o3 IS NOT NULL"""
)

LOAD_QUALITY_REPORT_SQL = r"""
WITH lines AS (
  SELECT *,
    (CASE WHEN starts_with(city, chr(65279)) THEN substr(city, 2) ELSE city END) = 'city' AS is_header,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN TRY(make_date(CAST(split_part(date_text, '-', 1) AS INT),
                         CAST(split_part(date_text, '-', 2) AS INT),
                         CAST(split_part(date_text, '-', 3) AS INT))) END AS obs_date
  FROM aqi_csv_rows
), flagged AS (
  SELECT *,
    aqi_text IS NOT NULL AND aqi_text NOT IN ('', '-')
      AND (NOT regexp_full_match(aqi_text, '-?[0-9]+') OR TRY_CAST(aqi_text AS INT) IS NULL) AS bad_aqi,
    (aqi_text IS NULL OR aqi_text IN ('', '-')) OR (quality_text IS NULL OR quality_text IN ('', '-'))
      OR (rank_text IS NULL OR rank_text IN ('', '-')) OR (pm25_text IS NULL OR pm25_text IN ('', '-'))
      OR (pm10_text IS NULL OR pm10_text IN ('', '-')) OR (so2_text IS NULL OR so2_text IN ('', '-'))
      OR (no2_text IS NULL OR no2_text IN ('', '-')) OR (co_text IS NULL OR co_text IN ('', '-'))
      OR (o3_text IS NULL OR o3_text IN ('', '-')) AS missing,
    CASE WHEN NOT is_header THEN rank() OVER (
      PARTITION BY is_header, city, date_text, aqi_text, quality_text, rank_text, pm25_text, pm10_text,
                   so2_text, no2_text, co_text, o3_text
      ORDER BY src_file, line_no) END AS copy_rank,
    CASE WHEN NOT is_header AND obs_date IS NOT NULL THEN rank() OVER (
      PARTITION BY is_header, obs_date IS NULL, city, obs_date ORDER BY src_file DESC, line_no DESC) END AS day_rank
  FROM lines
)
SELECT src_file, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE is_header) AS BIGINT) AS header_lines,
  CAST(count(*) FILTER (WHERE NOT is_header AND obs_date IS NULL) AS BIGINT) AS bad_date,
  CAST(count(*) FILTER (WHERE NOT is_header AND bad_aqi) AS BIGINT) AS bad_aqi,
  CAST(count(*) FILTER (WHERE NOT is_header AND missing) AS BIGINT) AS missing_cells,
  CAST(count(*) FILTER (WHERE copy_rank > 1) AS BIGINT) AS repeated_lines,
  CAST(count(*) FILTER (WHERE day_rank > 1) AS BIGINT) AS superseded
FROM flagged GROUP BY src_file
"""

QUARANTINED_LINES_SQL = (
    _TYPED_LINES_SQL
    + "SELECT src_file, line_no, city, 'bad_date' AS reason FROM parsed WHERE obs_date IS NULL"
)
