"""The monthly-AQI update log: decode, keep the latest per city, tap raw records, publish.

The log is an ordered sequence of (log_offset, broker_ts, payload) records:
a Kafka topic, or an append-only folder of files with the same columns.
Every transform here is a plain DataFrame function, so it runs on the log
read as a batch or as a stream.

The serving state holds one row per city: the accepted message with the
greatest offset, whatever its month or timestamp.  Spark keeps it as keyed
streaming state and hands each batch's changed cities, and no others, to the
serving table, which stores them as the batch's own version.  Readers take each
city's row with the greatest offset, so a replayed batch changes nothing; every
``WHOLE_EVERY`` batches one version holds all cities, and older ones are no
longer read.  Rejected records go to a quarantine through a stream of their
own.  A restart resumes both from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hazeline.functions.parsing import json_text, json_type, with_json_fields
from hazeline.sources.files import stream_parquet
from hazeline.sources.versioned import VersionedTable

LOG_SCHEMA = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("broker_ts", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

# Variants keep the type of a value, so that a string can be told from a number;
# for the others the text alone shows whether it is a number or a time.
TOLD_BY_TYPE = ["city", "year", "month"]
PAYLOAD_FIELDS = "city variant, year variant, month variant, month_AQI string, updatetime string"

# Every so many batches the serving table is written whole.
WHOLE_EVERY = 50

DIGITS = r"\A[0-9]+\z"
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
UPDATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

STATE_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("avg_month_aqi", DoubleType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("log_offset", LongType()),
    ]
)


def _local_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp; null unless it names a real time."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(UPDATE_TIME), ts)


def _whole_number(name: str) -> Column:
    """A JSON integer, or a string of ASCII digits, as an int; null if it is neither or too large."""
    kind, text = F.col(f"f.{name}_type"), F.col(f"f.{name}")
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(DIGITS)), text.try_cast("int"))


def _finite_number(text: Column) -> Column:
    """Decimal text as a finite double."""
    double = text.try_cast("double")
    return F.when(text.rlike(NUMBER) & (F.abs(double) < F.lit(float("inf"))), double)


def parse_updates(log: DataFrame) -> DataFrame:
    """Every log record with its typed fields and a rejection ``reason`` (null when accepted).

    Each payload is parsed once; fields other than the five are ignored.
    """
    parsed = with_json_fields(log.select("log_offset", "payload"), "payload", PAYLOAD_FIELDS, "j")
    found = [c for f in TOLD_BY_TYPE for c in (json_type(F.col(f"j.{f}")).alias(f"{f}_type"), json_text(F.col(f"j.{f}")).alias(f))]
    found += [F.col("j.month_AQI"), F.col("j.updatetime")]
    # One-element generators keep later steps from repeating this work for every use of a value.
    texts = parsed.select("log_offset", "payload", F.explode(F.array(F.struct(F.col("j").isNull().alias("malformed"), *found))).alias("f"))
    typed = F.struct(
        F.when(F.col("f.city_type") == "STRING", F.col("f.city")).alias("city"),
        _whole_number("year").alias("year"),
        _whole_number("month").alias("month"),
        F.round(_finite_number(F.col("f.month_AQI")), 2).alias("avg_month_aqi"),
        _local_time(F.col("f.updatetime")).alias("updated_at"),
        F.col("f.malformed"),
        F.col("f.month_AQI").isNull().alias("no_aqi"),
    )
    rows = texts.select("log_offset", "payload", F.explode(F.array(typed)).alias("t")).select("log_offset", "payload", "t.*")
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("city").isNull() | (F.col("city") == ""), "no_city")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("month").isNull(), "bad_month")
        .when(F.col("no_aqi"), "no_aqi")
        .when(F.col("avg_month_aqi").isNull(), "bad_aqi")
        .when(F.col("updated_at").isNull(), "bad_time")
    )
    return rows.withColumn("reason", reason).drop("malformed", "no_aqi")


def decode_updates(log: DataFrame) -> DataFrame:
    """Accepted messages: log_offset, city, year, month, avg_month_aqi (2 decimals), updated_at."""
    return parse_updates(log).where(F.col("reason").isNull()).select(
        "log_offset", "city", "year", "month", "avg_month_aqi", "updated_at"
    )


def rejected_updates(log: DataFrame) -> DataFrame:
    """Rejected messages with their offset, reason and raw payload."""
    return parse_updates(log).where(F.col("reason").isNotNull()).select("log_offset", "reason", "payload")


def latest_per_city(decoded: DataFrame) -> DataFrame:
    """One row per city: the accepted message with the greatest log_offset."""
    newest = F.max_by(F.struct(*[c for c in STATE_SCHEMA.fieldNames() if c != "city"]), F.col("log_offset"))
    return decoded.groupBy("city").agg(newest.alias("s")).select("city", "s.*")


def serving_rows(serving: VersionedTable, below: int | None = None) -> DataFrame:
    """The serving state: each city's newest row (as of the batches before ``below``)."""
    batches = [v for v in serving.versions() if below is None or v < below]
    whole = max((v for v in batches if v % WHOLE_EVERY == 0), default=0)
    return latest_per_city(serving.read_all([v for v in batches if v >= whole]))


def latest_update(state: DataFrame) -> DataFrame:
    """The state row with the greatest updated_at (ties: first city by code point)."""
    return (
        state.orderBy(F.col("updated_at").desc(), F.col("city"))
        .limit(1)
        .select("city", "year", "month", "avg_month_aqi", "updated_at")
    )


def read_log_stream(spark: SparkSession, source: str, options: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The update log as a stream from the earliest offset.

    ``source`` is a folder (or file) of Parquet records with the log
    columns, or ``kafka`` with the connector's options, in which case the
    Kafka offset is the log offset and the value the payload.
    """
    if source == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("offset").alias("log_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
            F.col("value").cast("string").alias("payload"),
        )
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_parquet(spark, reader, source)


def upsert_batch(serving: VersionedTable):
    """A foreachBatch function: put one batch's changed cities into the serving table, atomically."""

    def apply(changed: DataFrame, batch_id: int) -> None:
        if batch_id % WHOLE_EVERY == 0:
            changed = latest_per_city(serving_rows(serving, below=batch_id).unionByName(changed))
        serving.write(changed, batch_id)

    return apply


def _start(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def run_latest_per_city(spark: SparkSession, log: DataFrame, work: str, available_now: bool = True):
    """Start the stream that keeps the serving table; returns (query, serving table).

    Read the table with ``serving_rows``.
    """
    serving = VersionedTable(spark, f"{work}/serving", STATE_SCHEMA)
    changed = latest_per_city(decode_updates(log)).writeStream.outputMode("update").foreachBatch(upsert_batch(serving))
    return _start(changed.option("checkpointLocation", f"{work}/checkpoints/serving"), available_now), serving


def run_quarantine(log: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps rejected records with offset, reason and payload (exactly once)."""
    writer = rejected_updates(log).writeStream.format("parquet").option("path", f"{work}/quarantine")
    return _start(writer.option("checkpointLocation", f"{work}/checkpoints/quarantine"), available_now)


def run_raw_tap(log: DataFrame, work: str, available_now: bool = True):
    """Start the stream that copies raw records unchanged to a Parquet folder (exactly once)."""
    writer = (
        log.select("log_offset", "broker_ts", "payload")
        .writeStream.format("parquet")
        .option("path", f"{work}/tap")
        .option("checkpointLocation", f"{work}/checkpoints/tap")
    )
    return _start(writer, available_now)


def message_columns(rows: DataFrame) -> DataFrame:
    """Seed rows as messages keyed by city: JSON payload stamped with the send time."""
    sent = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    payload = F.to_json(
        F.struct(
            F.col("id"),
            F.col("city"),
            F.col("year"),
            F.col("month"),
            F.col("month_aqi").alias("month_AQI"),
            sent.alias("updatetime"),
        ),
        {"ignoreNullFields": "false"},
    )
    return rows.select(
        "id", "city", "year", "month", "month_aqi", F.col("city").alias("msg_key"), payload.alias("payload")
    )


def run_publisher(rows: DataFrame, work: str, sink: str = "files", options: dict | None = None,
                  available_now: bool = True):
    """Start the stream that sends each new seed row once; Kafka, or an exactly-once file sink."""
    messages = message_columns(rows)
    if sink == "kafka":
        writer = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        ).writeStream.format("kafka").options(**(options or {}))
    else:
        writer = messages.writeStream.format("parquet").option("path", f"{work}/messages")
    writer = writer.option("checkpointLocation", f"{work}/checkpoints/publisher")
    return _start(writer, available_now)


# --- reference SQL (DuckDB) over ``aqi_updates``

DECODE_UPDATES_SQL = r"""
WITH v AS (
  SELECT log_offset, payload FROM aqi_updates
  WHERE json_valid(payload) AND NOT regexp_matches(payload, '[:,\[]\s*-?(NaN|Infinity)')
), f AS (
  SELECT log_offset, json_type(payload) AS t,
    json_type(payload, '$.city') AS city_t, json_extract_string(payload, '$.city') AS city,
    json_type(payload, '$.year') AS year_t, json_extract_string(payload, '$.year') AS year_s,
    json_type(payload, '$.month') AS month_t, json_extract_string(payload, '$.month') AS month_s,
    json_type(payload, '$.month_AQI') AS aqi_t, json_extract_string(payload, '$.month_AQI') AS aqi_s,
    json_type(payload, '$.updatetime') AS ut_t, json_extract_string(payload, '$.updatetime') AS ut
  FROM v
), typed AS (
  SELECT log_offset, city,
    CASE WHEN year_t <> 'VARCHAR' OR regexp_full_match(year_s, '[0-9]+') THEN TRY_CAST(year_s AS INT) END AS year,
    CASE WHEN month_t <> 'VARCHAR' OR regexp_full_match(month_s, '[0-9]+') THEN TRY_CAST(month_s AS INT) END AS month,
    CASE WHEN aqi_t IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           OR (aqi_t = 'VARCHAR' AND regexp_full_match(aqi_s, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
         THEN TRY_CAST(aqi_s AS DOUBLE) END AS aqi,
    aqi_s,
    CASE WHEN ut_t = 'VARCHAR' AND regexp_full_match(ut, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY(make_timestamp(CAST(substr(ut, 1, 4) AS BIGINT), CAST(substr(ut, 6, 2) AS BIGINT),
                                 CAST(substr(ut, 9, 2) AS BIGINT), CAST(substr(ut, 12, 2) AS BIGINT),
                                 CAST(substr(ut, 15, 2) AS BIGINT), CAST(substr(ut, 18, 2) AS DOUBLE))) END AS updated_at
  FROM f
  WHERE t = 'OBJECT' AND city_t = 'VARCHAR' AND city <> ''
    AND year_t IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND month_t IN ('BIGINT', 'UBIGINT', 'VARCHAR')
)
SELECT log_offset, city, year, month,
  CAST(round(TRY_CAST(aqi_s AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_month_aqi,
  CAST(updated_at AS TIMESTAMP) AS updated_at
FROM typed
WHERE year IS NOT NULL AND month IS NOT NULL AND aqi IS NOT NULL AND isfinite(aqi) AND updated_at IS NOT NULL
"""

LATEST_AQI_PER_CITY_SQL = f"""
SELECT city, year, month, avg_month_aqi, updated_at, log_offset FROM ({DECODE_UPDATES_SQL}) d
QUALIFY row_number() OVER (PARTITION BY city ORDER BY log_offset DESC) = 1
"""

LATEST_UPDATE_SQL = f"""
SELECT city, year, month, avg_month_aqi, updated_at FROM ({LATEST_AQI_PER_CITY_SQL}) s
ORDER BY updated_at DESC, city LIMIT 1
"""

RAW_UPDATE_TAP_SQL = "SELECT log_offset, broker_ts, payload FROM aqi_updates"


def rejection_counts(log: DataFrame) -> DataFrame:
    """Rejected update-log records per reason, with the first and last offset of each."""
    return rejected_updates(log).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset")
    )


def run_update_streams(spark: SparkSession, source: str, work: str, available_now: bool = True):
    """Start the serving stream, the quarantine and the raw tap over one log.

    Returns (queries, serving table); each query has its own checkpoint, so
    any of them can be stopped and resumed on its own.
    """
    serving_query, serving = run_latest_per_city(spark, read_log_stream(spark, source), work, available_now)
    others = [run(read_log_stream(spark, source), work, available_now) for run in (run_quarantine, run_raw_tap)]
    return [serving_query, *others], serving
