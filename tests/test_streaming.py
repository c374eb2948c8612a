"""Update log and crawl streams: reference SQL, batch independence, restart and replay."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of
from hazeline import queries
from hazeline.plans import load
from hazeline.plans.incremental import CrawlMerge
from hazeline.sources import csv_lines
from hazeline.operators import marts
from hazeline.streaming import crawl, updates

CASES = [
    ("decode_updates", updates.DECODE_UPDATES_SQL),
    ("latest_aqi_per_city", updates.LATEST_AQI_PER_CITY_SQL),
    ("latest_update", updates.LATEST_UPDATE_SQL),
    ("raw_update_tap", updates.RAW_UPDATE_TAP_SQL),
    ("stream_seed_rows", crawl.STREAM_SEED_ROWS_SQL),
    ("stream_monthly_aqi", marts.MONTHLY_AQI_SQL),
    ("merge_crawl_files", csv_lines.READINGS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    assert_matches_sql(getattr(queries, name)(spark, base), sql, base)


def _log(spark, payloads):
    return spark.createDataFrame(
        [(i, None, p) for i, p in enumerate(payloads, start=1)], "log_offset bigint, broker_ts timestamp_ntz, payload string"
    )


def test_decode_edge_messages(spark):
    # Made-up update messages for the test, some deliberately broken (missing or null AQI,
    # not JSON, NaN, an impossible time).
    msgs = [
        '{"id":1,"city":"A","year":2025,"month":2,"month_AQI":99.0,"updatetime":"2025-03-01 10:00:00"}',
        '{"id":2,"city":"A","year":2025,"month":1,"month_AQI":50.125,"updatetime":"2025-03-01 10:00:05"}',
        '{"id":3,"city":"B","year":"2025","month":1,"month_AQI":"145","updatetime":"2025-03-01 10:00:05"}',
        '{"id":4,"city":"B","year":2025,"month":2,"updatetime":"2025-03-01 10:00:10"}',
        '{"id":5,"city":"C","year":2025,"month":1,"month_AQI":null,"updatetime":"2025-03-01 10:00:10"}',
        "not json",
        '{"id":7,"city":"C","year":2025,"month":1,"month_AQI":NaN,"updatetime":"2025-03-01 10:00:10"}',
        '{"id":8,"city":"C","year":2025,"month":1,"month_AQI":1.0,"updatetime":"2025-02-30 10:00:10"}',
        '{"id":9,"city":"\\u6f84\\u6e7e","year":2025,"month":1,"month_AQI":1.0,"updatetime":"2025-02-03 10:00:10"}',
    ]
    log = _log(spark, msgs)
    state = {r.city: (r.year, r.month, r.avg_month_aqi) for r in updates.latest_per_city(updates.decode_updates(log)).collect()}
    assert state == {"A": (2025, 1, 50.13), "B": (2025, 1, 145.0), "澄湾": (2025, 1, 1.0)}
    reasons = {r.log_offset: r.reason for r in updates.rejected_updates(log).collect()}
    assert reasons == {4: "no_aqi", 5: "no_aqi", 6: "malformed", 7: "malformed", 8: "bad_time"}
    top = updates.latest_update(updates.latest_per_city(updates.decode_updates(log).where("log_offset <= 3")))
    assert top.first().city == "A"


def _split_to_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, so a stream sees several batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    files = []
    for i in range(1, parts + 1):
        (name,) = [n for n in os.listdir(f"{folder}/part-{i:03d}") if n.endswith(".parquet")]
        files.append(f"{folder}/part-{i:03d}/{name}")
    return files


def test_serving_state_is_batch_and_restart_independent(spark, tmp_path):
    base = data_dir("odd")
    log = spark.read.parquet(os.path.join(base, "aqi_updates.parquet"))
    expected = updates.latest_per_city(updates.decode_updates(log))
    src = str(tmp_path / "log")
    parts = _split_to_files(log, str(tmp_path / "stage"), 4, "log_offset")
    os.makedirs(src)
    work = str(tmp_path / "work")
    # First run sees two files, then stops; the restart from the checkpoint sees the rest.
    for i, part in enumerate(parts):
        os.rename(part, f"{src}/{i:03d}.parquet")
        if i in (1, 3):
            stream = updates.read_log_stream(spark, src, max_files_per_trigger=1)
            query, serving = updates.run_latest_per_city(spark, stream, work)
            query.awaitTermination()
    assert len(serving.versions()) == 4
    assert_same_rows(updates.serving_rows(serving), rows_of(expected))
    # Replaying an applied batch changes nothing, nor does an older record arriving again.
    for i in (0, 3):
        changed = updates.latest_per_city(updates.decode_updates(spark.read.parquet(f"{src}/{i:03d}.parquet")))
        updates.upsert_batch(serving)(changed, i)
        updates.upsert_batch(serving)(changed, i + 10)
    assert_same_rows(updates.serving_rows(serving), rows_of(expected))


@pytest.mark.parametrize("whole_every", [1, 2, 50])
def test_a_batch_writes_only_its_changed_cities(spark, tmp_path, monkeypatch, whole_every):
    monkeypatch.setattr(updates, "WHOLE_EVERY", whole_every)
    message = lambda city, aqi: json.dumps({"city": city, "year": 2025, "month": 1, "month_AQI": aqi, "updatetime": "2025-02-01 00:00:00"})
    batches = [[("A", 1), ("B", 2), ("C", 3)], [("B", 4)], [("A", 5), ("A", 6)], [("D", 7)]]
    offset, want = 0, {}
    for i, batch in enumerate(batches):
        rows = [(offset + k, None, message(*m)) for k, m in enumerate(batch)]
        offset += len(batch)
        want |= dict(batch)
        spark.createDataFrame(rows, updates.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        query, serving = updates.run_latest_per_city(spark, updates.read_log_stream(spark, str(tmp_path / "log")), str(tmp_path / "work"))
        query.awaitTermination()
        assert {r.city: r.avg_month_aqi for r in updates.serving_rows(serving).collect()} == want
        held = {r.city for r in serving.read(i).collect()}
        assert held == (set(want) if i % whole_every == 0 else {c for c, _ in batch})


def test_monthly_stream_is_batch_and_restart_independent(spark, tmp_path):
    base = data_dir("odd")
    rows = spark.read.parquet(os.path.join(base, "aqi_csv_rows.parquet"))
    expected = marts.monthly_aqi(csv_lines.load_readings(rows))
    parts = _split_to_files(rows, str(tmp_path / "stage"), 3, F.col("src_file").desc())
    src = str(tmp_path / "rows")
    os.makedirs(src)
    work = str(tmp_path / "work")
    for i, part in enumerate(parts):
        os.rename(part, f"{src}/{i:03d}.parquet")
        reader = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
        qs, mart = crawl.run_monthly_stream(spark, reader.parquet(src), work)
        for q in qs:
            q.awaitTermination()
    assert len(mart.versions()) == 3
    assert_same_rows(mart.read(), rows_of(expected))
    # Replaying an applied batch rewrites its own state partitions and mart version identically.
    apply = crawl.upsert_batch(spark, f"{work}/state", mart, f"{work}/quarantine")
    apply(spark.read.parquet(f"{src}/000.parquet"), 0)
    apply(spark.read.parquet(f"{src}/002.parquet"), 2)
    assert_same_rows(mart.read(), rows_of(expected))


def test_crawl_merge_incremental_restart_and_rerun(spark, tmp_path):
    base = data_dir("odd")
    rows = spark.read.parquet(os.path.join(base, "aqi_csv_rows.parquet"))
    expected = rows_of(csv_lines.load_readings(rows))
    merge = CrawlMerge(spark, str(tmp_path / "merge"))
    runs = 0
    while merge.pending_files(rows):
        merge.run(rows, files_per_run=25)
        runs += 1
        # A fresh object over the same folder resumes where the last run stopped.
        merge = CrawlMerge(spark, str(tmp_path / "merge"))
    assert runs > 1
    assert_same_rows(merge.table(), expected)
    v = merge.current_version()
    merge.run(rows)
    assert merge.current_version() == v
    # Deltas of a run whose applied-files list never committed are ignored.
    stray = merge.stored().limit(5).withColumn("aqi", F.lit(-1)).withColumn("line_no", F.lit(10**9))
    stray.withColumn("run", F.lit(v + 1)).write.mode("append").partitionBy("run").parquet(merge.deltas_root)
    assert merge.current_version() == v
    assert_same_rows(merge.table(), expected)
    # Compaction folds the committed deltas into a base version without changing the table.
    merge.compact()
    merge.compact()
    assert merge.base.latest() == v
    assert_same_rows(merge.table(), expected)


def test_registered_loads_keep_what_they_reject(spark):
    base = data_dir("odd")
    tables = lambda: {(d.name, t.name) for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)}
    before = tables()
    loaded = queries.load_readings(spark, base)
    (database,) = {d for d, _ in tables() - before}
    lines = spark.read.parquet(os.path.join(base, "aqi_csv_rows.parquet"))
    assert_same_rows(spark.table(f"{database}.quarantine"), rows_of(csv_lines.quarantined_lines(lines)))
    report = spark.table(f"{database}.load_report").first()
    assert (report.lines_read, report.loaded) == (lines.count(), loaded.count())
    before = tables()
    seed = queries.stream_seed_rows(spark, base)
    (found,) = tables() - before
    assert_same_rows(spark.table(".".join(found)), rows_of(seed))


def test_update_log_and_its_quarantine_are_written(spark, tmp_path):
    log = spark.read.parquet(os.path.join(data_dir("odd"), "aqi_updates.parquet"))
    accepted, rejected = load.load_updates(log, str(tmp_path / "messages"))
    assert_same_rows(accepted, rows_of(updates.decode_updates(log)))
    assert_same_rows(rejected, rows_of(updates.rejected_updates(log)))
    assert accepted.count() + rejected.count() == log.count()


def test_publisher_sends_each_row_once(spark, tmp_path):
    base = data_dir("sf0.001")
    seed = queries.stream_seed_rows(spark, base)
    export = str(tmp_path / "export")
    seed.write.mode("append").parquet(export)
    work = str(tmp_path / "work")
    for _ in range(2):
        stream = spark.readStream.schema(seed.schema).parquet(export)
        updates.run_publisher(stream, work).awaitTermination()
    sent = spark.read.parquet(f"{work}/messages")
    assert sent.count() == seed.count() == sent.select("id").distinct().count()
    by_id = {r.id: r for r in seed.collect()}
    for r in sent.collect():
        msg = json.loads(r.payload)
        s = by_id[msg["id"]]
        assert (msg["city"], msg["year"], msg["month"], msg["month_AQI"]) == (s.city, s.year, s.month, s.month_aqi)
        assert r.msg_key == s.city and len(msg["updatetime"]) == 19


def test_decode_runs_on_a_stream_and_tap_runs_alongside(spark, tmp_path):
    base = data_dir("odd")
    source = os.path.join(base, "aqi_updates.parquet")
    stream = updates.read_log_stream(spark, source)
    query = (
        updates.decode_updates(stream).writeStream.format("memory").queryName("decoded_updates_test")
        .option("checkpointLocation", str(tmp_path / "decode_ckpt")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    batch = updates.decode_updates(spark.read.parquet(source))
    assert_same_rows(spark.table("decoded_updates_test"), rows_of(batch))
    started, serving = updates.run_update_streams(spark, source, str(tmp_path / "both"))
    for query in started:
        query.awaitTermination()
    rejected = updates.rejected_updates(spark.read.parquet(source))
    assert_same_rows(spark.read.parquet(str(tmp_path / "both" / "quarantine")), rows_of(rejected))
    assert spark.read.parquet(str(tmp_path / "both" / "tap")).count() == spark.read.parquet(source).count()
    assert_same_rows(updates.serving_rows(serving), rows_of(updates.latest_per_city(batch)))
