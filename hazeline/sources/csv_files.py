"""Readings as headed UTF-8 CSV folders, and reading them back by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeline.schema import READINGS_SCHEMA


def write_readings_csv(readings: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write readings as comma-separated UTF-8 files, each with one header line; returns how many rows.

    Dates are yyyy-MM-dd, nulls are empty fields, and text holding commas,
    quotes or line breaks is quoted.  ``overwrite`` replaces the folder,
    ``append`` adds files.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode is 'overwrite' or 'append'")
    counted = Observation()
    (
        readings.select(*READINGS_SCHEMA.fieldNames())
        .observe(counted, F.count(F.lit(1)).alias("rows"))
        .write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return counted.get["rows"]


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings CSV folder, binding columns by header name, under the readings schema."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [f.name for f in READINGS_SCHEMA.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return raw.select(
        *[
            (F.col(f.name) if f.dataType.simpleString() == "string" else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in READINGS_SCHEMA.fields
        ]
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder with column types inferred from the values (an extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).option("multiLine", True).csv(path)


# Header words of a landing CSV file and the text cell each one fills.  The
# extractor writes ``city,date,AQI,airQuality,rank,PM2.5,PM10,So2,No2,Co,O3``;
# older loaders expect ``airQuality`` before ``AQI`` and ``PM`` for PM2.5.
# Binding by header word makes both orders load the same way.
HEADER_CELLS = {
    "city": "city",
    "date": "date_text",
    "AQI": "aqi_text",
    "airQuality": "quality_text",
    "rank": "rank_text",
    "PM2.5": "pm25_text",
    "PM": "pm25_text",
    "PM10": "pm10_text",
    "So2": "so2_text",
    "No2": "no2_text",
    "Co": "co_text",
    "O3": "o3_text",
}
LINE_CELLS = ["city", "date_text", "aqi_text", "quality_text", "rank_text", "pm25_text", "pm10_text",
              "so2_text", "no2_text", "co_text", "o3_text"]


# Cells read per line; landing files have eleven.
MAX_CELLS = 32


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landing CSV files as crawled lines: src_file, line_no and the eleven text cells.

    Every file's cells are bound by the words of its own first line (a leading
    byte-order mark is ignored), never by position, so files of both orders can
    share a folder.  Header lines repeated inside a file stay as lines and are
    dropped by the loader.  ``line_no`` counts within the file; its header is line 1.
    """
    raw = (
        spark.read.schema(", ".join(f"c{i} string" for i in range(MAX_CELLS)))
        .option("encoding", "UTF-8")
        .option("multiLine", True)  # one task reads a whole file, so its lines are numbered in file order
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    lines = raw.select(
        F.input_file_name().alias("src_file"), F.monotonically_increasing_id().alias("_order"), F.array(*raw.columns).alias("_cells")
    )
    cell_of = F.create_map(*[F.lit(x) for pair in HEADER_CELLS.items() for x in pair])
    named = F.transform("_cells", lambda word: F.try_element_at(cell_of, F.trim(F.translate(word, "\ufeff", ""))))
    files = lines.groupBy("src_file").agg(F.min("_order").alias("_first"), F.min_by(named, "_order").alias("_names"))
    lacking = files.select("src_file", F.array_except(F.array(*map(F.lit, LINE_CELLS)), "_names").alias("cells")).where(F.size("cells") > 0).first()
    if lacking:
        raise ValueError(f"the header of {lacking.src_file} lacks cells for {lacking.cells}")
    place = lambda name: (F.array_position("_names", F.lit(name)) - 1).cast("int")
    return lines.join(files, "src_file").where("_order > _first").select(
        "src_file", (F.col("_order") - F.col("_first") + 1).alias("line_no"), *[F.get("_cells", place(c)).alias(c) for c in LINE_CELLS]
    )
