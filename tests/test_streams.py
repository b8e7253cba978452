"""Streaming jobs: final sinks against expected-result SQL, and the same sinks after batching, replays and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ashsense.plans import streams as ST
from ashsense.sources.tables import read_table
from ashsense.streaming import export as X

from conftest import assert_same, duck

CASES = {
    "stream_ingest_telemetry": (ST.stream_ingest_telemetry_job, ST.STREAM_INGEST_TELEMETRY_SQL),
    "stream_latest_state": (ST.stream_latest_state_job, ST.STREAM_LATEST_STATE_SQL),
    "stream_hourly_asset_stats": (ST.stream_hourly_asset_stats_job, ST.STREAM_HOURLY_ASSET_STATS_SQL),
    "upsert_telemetry": (ST.upsert_telemetry_job, ST.UPSERT_TELEMETRY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table_set", ["sf0001", "odd"])
def test_matches_expected_sql(spark, name, table_set, request):
    folder = request.getfixturevalue(table_set)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)


def _landing_files(spark, folder, parts):
    """The export cut into row_no ranges, one Parquet file per range, in a new folder.

    Each file also repeats some lines of the range before, so copies of a line arrive in different batches.
    """
    log = read_table(spark, folder, "separator_log")
    lo, hi = log.agg(F.min("row_no"), F.max("row_no")).first()
    step = (hi - lo) // parts + 1
    staging = tempfile.mkdtemp(prefix="export-parts-")
    files = []
    for i in range(parts):
        out = os.path.join(staging, f"part-{i:03d}")
        part = F.floor((F.col("row_no") - lo) / step)
        log.where((part == i) | ((part == i - 1) & (F.col("row_no") % 5 == 0))).coalesce(1).write.parquet(out)
        files.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return files


def test_batches_restarts_and_replays_give_the_same_sinks(spark, odd):
    files = _landing_files(spark, odd, 5)
    landing = tempfile.mkdtemp(prefix="landing-")
    base = tempfile.mkdtemp(prefix="stream-state-")
    raw, quarantine, checkpoint = f"{base}/raw", f"{base}/quarantine", f"{base}/checkpoint"
    hourly, hourly_cp = f"{base}/hourly", f"{base}/hourly-cp"
    state, lines, latest_cp = f"{base}/state", f"{base}/lines", f"{base}/latest-cp"
    # first run sees two files, then stops; the restart sees the rest
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, f"{i:03d}.parquet"))
        if i in (1, 4):
            X.run_batches(X.export_stream(spark, landing), checkpoint, X.ingest_batch(raw, quarantine))
            X.run_batches(X.export_stream(spark, landing), hourly_cp, X.partial_batch(hourly, X.hourly_partial))
            X.run_batches(X.export_stream(spark, landing), latest_cp, X.latest_batch(state, lines))
    # a batch handled twice (as after a failure before its commit) changes nothing
    replay = spark.read.parquet(files[0])
    X.ingest_batch(raw, quarantine)(replay, 0)
    con = duck(odd)
    assert_same(X.deduplicated_raw(spark, raw), con, ST.STREAM_INGEST_TELEMETRY_SQL)
    assert_same(X.merge_hourly(X.read_batches(spark, hourly)), con, ST.STREAM_HOURLY_ASSET_STATS_SQL)
    assert_same(X.merge_latest(X.read_batches(spark, state), X.read_batches(spark, lines)), con, ST.STREAM_LATEST_STATE_SQL)
    nulls = con.execute("SELECT count(DISTINCT row_no) FROM separator_log WHERE ts IS NULL").fetchone()[0]
    assert X.quarantined(spark, quarantine).count() == nulls


def test_upsert_resumes_and_records_progress(spark, sf0001):
    files = _landing_files(spark, sf0001, 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    base = tempfile.mkdtemp(prefix="upsert-")
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(landing, f"{i:03d}.parquet"))
    ST.upsert_telemetry(spark, landing, sf0001, base)
    first = X.last_merged_row(spark, f"{base}/progress")
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(landing, f"{i:03d}.parquet"))
    final = ST.upsert_telemetry(spark, landing, sf0001, base)
    assert X.last_merged_row(spark, f"{base}/progress") > first
    assert_same(final, duck(sf0001), ST.UPSERT_TELEMETRY_SQL)


def test_small_files_share_a_batch(spark, sf0001):
    landing, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    read_table(spark, sf0001, "separator_log").repartition(4).write.mode("overwrite").parquet(landing)
    ST.upsert_telemetry(spark, landing, sf0001, base)
    assert len([d for d in os.listdir(f"{base}/target") if d.startswith("batch=")]) == 1
