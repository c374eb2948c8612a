"""Grading scales as data, and one banding helper that serves them all.

A scale is a list of cut points and labels.  ``grade`` closes bands on the
right (a value on a cut point takes the lower band) and ``band`` closes them
on the left with an explicit lower bound, sending everything outside the
listed bands (including negatives and nulls) to a catch-all label.  Both
compile to one ``CASE WHEN`` chain that stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.schema import GRADES

# --- right-closed scales: value <= cut takes the band; above the last cut takes the last label
# AQI grades: 50, 100, 150, 200, 300 and above.
AQI_CUTS = [50, 100, 150, 200, 300]
AQI_COLORS = ["green", "yellow", "orange", "red", "purple", "maroon"]
# Protective advice per AQI grade (our wording), best to worst.
AQI_ADVICE = [
    "Air is clean; outdoor activity is fine for everyone.",
    "Air is acceptable; unusually sensitive people should limit long exertion outdoors.",
    "Sensitive groups should cut down long or heavy exertion outdoors.",
    "Everyone should reduce outdoor exertion; sensitive groups should stay indoors.",
    "Avoid outdoor activity; keep windows closed and use air purification.",
    "Stay indoors and avoid all outdoor activity.",
]
# PM2.5 and PM10 status: excellent, good, over the limit.
PARTICULATE_LABELS = ["优秀", "良好", "超标"]
PM25_CUTS = [35, 75]
PM10_CUTS = [50, 150]
# Peak SO2 and NO2 grades (six levels, the AQI grade names).
SO2_CUTS = [50, 150, 475, 800, 1600]
NO2_CUTS = [40, 80, 180, 280, 565]
# Advice codes from AQI.
MASK_CUTS, MASK_LABELS = [50, 150], ["none", "sensitive_groups", "n95"]
VENTILATION_CUTS, VENTILATION_LABELS = [100], ["open_windows", "close_and_purify"]
OUTDOOR_CUTS, OUTDOOR_LABELS = [150], ["moderate", "avoid"]
# Bands of good-air days in a month.
GOOD_DAYS_CUTS = [5, 10, 15, 20, 25]
GOOD_DAYS_LABELS = ["0-5天", "6-10天", "11-15天", "16-20天", "21-25天", "26-30天"]

# --- left-closed bands from 0: lower <= value < upper; everything else is the top label
CO_EDGES = [0, 0.25, 0.5, 0.75, 1]
CO_LABELS = ["0-0.25", "0.25-0.5", "0.5-0.75", "0.75-1"]
CO_TOP = "1以上"
O3_EDGES = [0, 25, 50, 75, 100]
O3_LABELS = ["0-25", "25-50", "50-75", "75-100"]
O3_TOP = "100以上"

# Good-air day: AQI strictly below this value (a grade-1 AQI of exactly 50 is not one).
GOOD_DAY_BELOW = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_index(value: Column | str, cuts: Sequence[float]) -> Column:
    """1-based band index on a right-closed scale; null for null input."""
    value = _col(value)
    expr = None
    for i, cut in enumerate(cuts, start=1):
        cond = value <= F.lit(cut)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.when(value.isNotNull(), F.lit(len(cuts) + 1))


def grade(value: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of a right-closed scale; null for null input."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("a scale needs one more label than cut points")
    return label_of(grade_index(value, cuts), labels)


def label_of(index: Column, labels: Sequence[str]) -> Column:
    """Label at a 1-based index (null index gives null)."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), index)


def band(value: Column | str, edges: Sequence[float], labels: Sequence[str], other: str,
         invalid: str | None = None) -> Column:
    """Left-closed bands ``edges[i] <= value < edges[i+1]``; anything else is ``other``.

    By default null and values below the first edge also fall into ``other``
    (the top band); give ``invalid`` to label them separately.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("left-closed bands need one label per pair of edges")
    value = _col(value)
    expr = None
    if invalid is not None:
        expr = F.when(value.isNull() | (value < F.lit(edges[0])), F.lit(invalid))
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def co_band(co: Column | str = "co", invalid: str | None = None) -> Column:
    return band(co, CO_EDGES, CO_LABELS, CO_TOP, invalid)


def o3_band(o3: Column | str = "o3", invalid: str | None = None) -> Column:
    return band(o3, O3_EDGES, O3_LABELS, O3_TOP, invalid)


def aqi_level_index(aqi: Column | str = "aqi") -> Column:
    return grade_index(aqi, AQI_CUTS)


def aqi_level(aqi: Column | str = "aqi") -> Column:
    return grade(aqi, AQI_CUTS, GRADES)


def pm25_status(pm25: Column | str = "pm25") -> Column:
    return grade(pm25, PM25_CUTS, PARTICULATE_LABELS)


def pm10_status(pm10: Column | str = "pm10") -> Column:
    return grade(pm10, PM10_CUTS, PARTICULATE_LABELS)


def so2_level_index(so2: Column | str = "max_so2") -> Column:
    return grade_index(so2, SO2_CUTS)


def no2_level_index(no2: Column | str = "max_no2") -> Column:
    return grade_index(no2, NO2_CUTS)


def worse_level(i: Column, j: Column) -> Column:
    """Grade name of the worse of two 1-based grade indexes (nulls ignored)."""
    return label_of(F.greatest(i, j), GRADES)


def good_days_band(days: Column | str = "good_days") -> Column:
    return grade(days, GOOD_DAYS_CUTS, GOOD_DAYS_LABELS)
