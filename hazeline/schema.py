"""Schemas and fixed vocabularies shared by every module."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The typed daily readings table: one row per (city, obs_date).
READINGS_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("obs_date", DateType()),
        StructField("quality", StringType()),
        StructField("aqi", IntegerType()),
        StructField("aqi_rank", IntegerType()),
        StructField("pm25", IntegerType()),
        StructField("pm10", IntegerType()),
        StructField("so2", IntegerType()),
        StructField("no2", IntegerType()),
        StructField("co", DoubleType()),
        StructField("o3", IntegerType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# The six published grades, best to worst (excellent, good, light, moderate,
# heavy and severe pollution).
GRADES = ["优", "良", "轻度污染", "中度污染", "重度污染", "严重污染"]

# Integer measures of a reading, in table order.
INT_MEASURES = ["aqi", "aqi_rank", "pm25", "pm10", "so2", "no2", "o3"]

# Pollutant measures used as model features, in feature order.
POLLUTANTS = ["pm25", "pm10", "so2", "no2", "co", "o3"]
