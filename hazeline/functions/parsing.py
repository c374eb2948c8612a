"""Column builders that type crawled text cells.

Every builder is a pure Spark expression (JVM side, inside whole-stage
codegen) and returns null instead of raising on bad text, so it works with
ANSI mode on and on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted shapes of a cell: an optional minus and ASCII digits for integers;
# the same with an optional fraction for decimals; a four-digit year and a
# one- or two-digit month and day for dates.
INT_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Cell values that mean "no value" for text cells.
MISSING_TEXT = ["", "-"]

BOM = "\ufeff"


_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}


def with_json_fields(df: DataFrame, text: str, fields: str, out: str = "json") -> DataFrame:
    """``df`` with the named fields of a JSON text in ``out``, parsed once per row.

    ``fields`` lists them with their types, such as ``city variant``; a variant
    keeps the type the text gives.  ``out`` is null unless the text is exactly
    one strict JSON object: no single quotes or NaN, nothing after it.  Other
    fields are skipped, repeated ones too.
    """
    # Inside a list of a larger object, a second value or a stray end shows.
    whole = F.concat(F.lit('{"one":['), F.col(text), F.lit('],"end":0}'))
    parsed = F.from_json(whole, f"one array<struct<{fields}>>, end int, _corrupt string", _JSON_OPTIONS)
    # The one-element generator keeps later filters from repeating the parse.
    rows = df.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    single = F.col("_parsed._corrupt").isNull() & (F.size("_parsed.one") == 1)
    return rows.withColumn(out, F.when(single, F.get("_parsed.one", F.lit(0)))).drop("_parsed")


def json_type(value: Column) -> Column:
    """The type of a JSON value: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``VOID`` and so on."""
    return F.schema_of_variant(value)


def json_text(value: Column) -> Column:
    """A JSON string, unescaped, or a number or truth value as text."""
    return F.try_variant_get(value, "$", "string")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: Column | str) -> Column:
    """Integer value of a cell, or null unless it is an optional '-' and ASCII digits."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def double_from_text(c: Column | str) -> Column:
    """Decimal value of a cell, or null unless it is '-'?digits with an optional fraction."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def date_from_text(c: Column | str) -> Column:
    """Calendar day of a 'yyyy-M-d' cell; null for other shapes and impossible days."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def text_or_null(c: Column | str) -> Column:
    """The cell unchanged, or null when it is empty or '-'."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TEXT), c)


def is_missing_cell(c: Column | str) -> Column:
    """True when a cell is null, empty or '-'."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXT)


def is_header_city(c: Column | str) -> Column:
    """True for the city cell of a repeated header line (one leading BOM allowed)."""
    c = _col(c)
    return c.isin("city", BOM + "city")
