"""Fetched monthly history pages to typed daily readings.

Pages sharing a URL are fetches of one city-month; only the latest fetch
(greatest fetched_at, then page_id) is used.  Table rows are split out of
the HTML with regular expressions on the JVM; every ``<tr>`` after the
first is a data row whose first ten ``<td>`` cells are date, grade, AQI,
rank, PM2.5, PM10, SO2, NO2, CO and O3.  Every page is read where it lies:
only its typed rows are shuffled to the choice of fetches, never the HTML.
Cell text (inner tags removed, character references decoded, Unicode white
space trimmed) is typed by the loader's rules; only rows with references
other than the no-break space pass through Python.  Rows with fewer than ten cells, rows without a valid date
and pages without a table are counted, not loaded.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from hazeline.functions.frames import keep_latest
from hazeline.functions.parsing import date_from_text, double_from_text, int_from_text, text_or_null
from hazeline.functions.text import WHITE_SPACE_CLASS, strip_white_space

# End tags may be missing: a row also ends at the next row or with its table or
# page, and a cell at the next cell or with its row.
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|</table\s*>|\z)"
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)(?=</td\s*>|<t[dh]\b|\z)"
CELLS_PER_ROW = 10
# Position of each readings column among a row's cells.
CELL_ORDER = ["obs_date", "quality", "aqi", "aqi_rank", "pm25", "pm10", "so2", "no2", "co", "o3"]

# The decoding helper runs in Python workers; ship this module by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(StringType()))
def decode_references(cells: pd.Series) -> pd.Series:
    """Named and numeric character references of each row's cells decoded; null rows stay null."""
    return cells.map(lambda row: None if row is None else [html.unescape(c) for c in row])


def cell_texts(raw: Column) -> Column:
    """The texts of a row's raw cells."""
    plain = F.transform(raw, lambda c: F.replace(F.regexp_replace(c, "<[^>]*>", ""), F.lit("&nbsp;"), F.lit("\u00a0")))
    coded = F.when(F.exists(plain, lambda c: c.contains("&")), plain)
    return F.transform(F.coalesce(decode_references(coded), plain), strip_white_space)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The id of the latest fetch of each page URL (ties: greatest page_id)."""
    fetches = pages.select("page_id", "page_url", "fetched_at")
    return keep_latest(fetches, ["page_url"], [F.col("fetched_at").desc(), F.col("page_id").desc()]).select("page_id")


def page_rows(pages: DataFrame, cell_order: list[str] = CELL_ORDER) -> DataFrame:
    """Every data row of the latest fetches, typed, with a status.

    ``status`` is ``ok``, ``short_row`` (fewer than ten cells) or
    ``bad_date``; a page without any table row appears once as ``no_table``.
    """
    found = pages.select("page_id", "city", F.regexp_extract_all("html", F.lit(ROW_PATTERN), 1).alias("rows"))
    # A page without any row still gives one, at no position; its header row gives none.
    rows = found.select("page_id", "city", F.posexplode_outer("rows").alias("pos", "row")).where("pos is null or pos > 0")
    rows = rows.select("page_id", "city", "pos", F.regexp_extract_all("row", F.lit(CELL_PATTERN), 1).alias("raw_cells"))
    short = F.when(F.col("pos").isNull(), "no_table").when(F.size("cells") < CELLS_PER_ROW, "short_row")
    typed = rows.select("page_id", "city", "pos", cell_texts(F.col("raw_cells")).alias("cells")).select("page_id", "city", "cells", short.alias("_short"))
    if sorted(cell_order) != sorted(CELL_ORDER):
        raise ValueError(f"cell_order must name each of {CELL_ORDER} once")
    cell = {name: F.get("cells", F.lit(i)) for i, name in enumerate(cell_order)}
    typed = typed.select(
        "page_id",
        "city",
        "_short",
        F.when(F.col("_short").isNull(), date_from_text(cell["obs_date"])).alias("obs_date"),
        text_or_null(cell["quality"]).alias("quality"),
        int_from_text(cell["aqi"]).alias("aqi"),
        int_from_text(cell["aqi_rank"]).alias("aqi_rank"),
        int_from_text(cell["pm25"]).alias("pm25"),
        int_from_text(cell["pm10"]).alias("pm10"),
        int_from_text(cell["so2"]).alias("so2"),
        int_from_text(cell["no2"]).alias("no2"),
        double_from_text(cell["co"]).alias("co"),
        int_from_text(cell["o3"]).alias("o3"),
    )
    status = F.coalesce(F.col("_short"), F.when(F.col("obs_date").isNull(), F.lit("bad_date")), F.lit("ok"))
    return typed.withColumn("status", status).drop("_short", "cells").join(latest_fetches(pages), "page_id", "left_semi")


def extract_page_readings(pages: DataFrame, cell_order: list[str] = CELL_ORDER) -> DataFrame:
    """Typed daily readings of every loadable table row of the latest page fetches.

    ``cell_order`` names the readings column of each of the ten cells; by
    default date, grade, AQI, rank, PM2.5, PM10, SO2, NO2, CO, O3.
    """
    return page_rows(pages, cell_order).where(F.col("status") == "ok").select(
        "page_id", "city", "obs_date", "quality", "aqi", "aqi_rank", "pm25", "pm10", "so2", "no2", "co", "o3"
    )


def page_extraction_counts(pages: DataFrame) -> DataFrame:
    """How many rows were loaded or skipped, and how many pages had no table, by status."""
    return page_rows(pages).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


# --- reference SQL (DuckDB) over ``aqi_pages``; it decodes the references
# these pages use (no-break space and decimal character references).

_WS = WHITE_SPACE_CLASS
_DECODE = r"""list_reduce(
    list_transform(string_split(replace(regexp_replace(raw, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&#'),
      lambda p, i: CASE WHEN i = 1 THEN p
                   WHEN regexp_matches(p, '^[0-9]+;') THEN chr(CAST(regexp_extract(p, '^([0-9]+);', 1) AS INT)) || regexp_replace(p, '^[0-9]+;', '')
                   ELSE '&#' || p END),
    lambda a, b: a || b)"""

EXTRACT_PAGE_READINGS_SQL = rf"""
WITH latest AS (
  SELECT * FROM aqi_pages QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, page_id DESC) = 1
), trs AS (
  SELECT page_id, city, unnest(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) AS row,
         generate_subscripts(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), 1) AS pos
  FROM latest
), cells AS (
  SELECT page_id, city,
    list_transform(regexp_extract_all(row, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1),
      lambda raw: regexp_replace({_DECODE}, '^{_WS}+|{_WS}+$', '', 'g')) AS c
  FROM trs WHERE pos > 1
), typed AS (
  SELECT page_id, city,
    CASE WHEN regexp_full_match(c[1], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      THEN TRY(make_date(CAST(split_part(c[1], '-', 1) AS INT), CAST(split_part(c[1], '-', 2) AS INT),
                         CAST(split_part(c[1], '-', 3) AS INT))) END AS obs_date,
    CASE WHEN c[2] NOT IN ('', '-') THEN c[2] END AS quality,
    CASE WHEN regexp_full_match(c[3], '-?[0-9]+') THEN TRY_CAST(c[3] AS INT) END AS aqi,
    CASE WHEN regexp_full_match(c[4], '-?[0-9]+') THEN TRY_CAST(c[4] AS INT) END AS aqi_rank,
    CASE WHEN regexp_full_match(c[5], '-?[0-9]+') THEN TRY_CAST(c[5] AS INT) END AS pm25,
    CASE WHEN regexp_full_match(c[6], '-?[0-9]+') THEN TRY_CAST(c[6] AS INT) END AS pm10,
    CASE WHEN regexp_full_match(c[7], '-?[0-9]+') THEN TRY_CAST(c[7] AS INT) END AS so2,
    CASE WHEN regexp_full_match(c[8], '-?[0-9]+') THEN TRY_CAST(c[8] AS INT) END AS no2,
    CASE WHEN regexp_full_match(c[9], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c[9] AS DOUBLE) END AS co,
    CASE WHEN regexp_full_match(c[10], '-?[0-9]+') THEN TRY_CAST(c[10] AS INT) END AS o3
  FROM cells WHERE len(c) >= 10
)
SELECT * FROM typed WHERE obs_date IS NOT NULL
"""

PAGE_EXTRACTION_COUNTS_SQL = rf"""
WITH latest AS (
  SELECT * FROM aqi_pages QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, page_id DESC) = 1
), trs AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) AS row,
         generate_subscripts(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), 1) AS pos
  FROM latest
), cells AS (
  SELECT list_transform(regexp_extract_all(row, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1),
      lambda raw: regexp_replace({_DECODE}, '^{_WS}+|{_WS}+$', '', 'g')) AS c
  FROM trs WHERE pos > 1
), statuses AS (
  SELECT CASE WHEN len(c) < 10 THEN 'short_row'
              WHEN NOT regexp_full_match(c[1], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                OR TRY(make_date(CAST(split_part(c[1], '-', 1) AS INT), CAST(split_part(c[1], '-', 2) AS INT),
                                 CAST(split_part(c[1], '-', 3) AS INT))) IS NULL THEN 'bad_date'
              ELSE 'ok' END AS status
  FROM cells
  UNION ALL
  SELECT 'no_table' FROM latest WHERE len(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) = 0
)
SELECT status, CAST(count(*) AS BIGINT) AS n FROM statuses GROUP BY status
"""
