"""Streaming jobs over the export table of a folder, each writing under a fresh folder of the shared space.

A job streams ``separator_log`` to completion (available-now trigger) and
returns its final sink as a DataFrame.  Pointing the same functions in
``ashsense.streaming.export`` at a folder where export files keep arriving,
with a continuous trigger, gives the live versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..sources.tables import read_table, table_path
from ..streaming import export as X
from ..streaming import scoring
from . import models
from . import telemetry as T

# Column order of the upserted telemetry table.
UPSERT_COLUMNS = (
    "asset_id", "ts", "row_no", "feeder", "speed", "lab_yield", "feed", "belt_gap", "neg_ma", "pos_ma", "neg_kv", "pos_kv",
    "e1_torque", "e2_torque", "ambient_temp", "feed_rh", "feed_temp", "slave_speed", "min_blower", "min_pump", "car_blower",
    "car_pump", "belt_ft", "lab_p_loi", "lab_c_loi", "lab_f_loi", "lab_pc_loi", "lab_c_fi", "lab_f_fi", "lab_p_fi",
)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def stream_ingest_telemetry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated raw lines (latest row_no per asset and time); lines without a time go to the quarantine sink, once each."""
    base = new_output_dir(spark, "ingest")
    raw, quarantine = f"{base}/raw", f"{base}/quarantine"
    X.run_batches(X.export_stream(spark, X.single_file_glob(table_path(folder, "separator_log")), None), f"{base}/checkpoint", X.ingest_batch(raw, quarantine))
    X.write_sink(X.quarantined(spark, quarantine), f"{base}/final/quarantine")
    return X.write_sink(X.deduplicated_raw(spark, raw), f"{base}/final/raw")


def stream_latest_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, the latest known value of each key sensor, the last time and the line count."""
    checkpoint, out = _paths(spark, "latest-state")
    X.run_batches(X.export_stream(spark, X.single_file_glob(table_path(folder, "separator_log")), None), checkpoint, X.latest_batch(f"{out}/state", f"{out}/lines"))
    return X.merge_latest(X.read_batches(spark, f"{out}/state"), X.read_batches(spark, f"{out}/lines"))


def stream_hourly_asset_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-asset lines, mean belt speed and valid yield samples; each hour is written once, when its input has ended."""
    checkpoint, out = _paths(spark, "hourly")
    X.run_batches(X.export_stream(spark, X.single_file_glob(table_path(folder, "separator_log")), None), checkpoint, X.partial_batch(out, X.hourly_partial))
    return X.write_sink(X.merge_hourly(X.read_batches(spark, out)), f"{out}-final")


def upsert_telemetry(spark: SparkSession, source: str, folder: str, base: str) -> DataFrame:
    """Merge export batches arriving under ``source`` into the typed telemetry table under ``base``.

    Re-running with the same ``base`` resumes after the last merged batch;
    the tag tables of ``folder`` name the columns.
    """
    tag_map, catalog = read_table(spark, folder, "tag_map"), read_table(spark, folder, "tag_catalog")

    def type_lines(batch: DataFrame) -> DataFrame:
        return T.load_telemetry(batch, tag_map, catalog).telemetry

    handle = X.upsert_batch(f"{base}/target", f"{base}/progress", f"{base}/quarantine", type_lines)
    X.run_batches(X.export_stream(spark, source, None), f"{base}/checkpoint", handle)
    return X.merged_target(spark, f"{base}/target", UPSERT_COLUMNS)


def upsert_telemetry_job(spark: SparkSession, folder: str) -> DataFrame:
    """The export of ``folder`` merged into a fresh typed telemetry table."""
    return upsert_telemetry(spark, X.single_file_glob(table_path(folder, "separator_log")), folder, new_output_dir(spark, "upsert"))


def stream_scores(spark: SparkSession, source: str, folder: str, model_dir: str, base: str) -> DataFrame:
    """Score export lines arriving under ``source`` with the saved one-component yield model.

    Re-running with the same ``base`` resumes after the last scored batch, with
    the sensors and sessions as they were then.  Live lines keep their own
    cadence and short sessions stay, since both repairs need later lines.
    """
    tag_map, catalog = read_table(spark, folder, "tag_map"), read_table(spark, folder, "tag_catalog")
    model = models.load_model(spark, model_dir)
    handle = scoring.scoring_batch(
        f"{base}/scores",
        f"{base}/carried",
        models.FEATURES,
        lambda batch: T.load_telemetry(batch, tag_map, catalog).telemetry,
        T.operating_condition(),
        lambda rows: models.score_one_component(rows, model),
    )
    X.run_batches(X.export_stream(spark, source, None), f"{base}/checkpoint", handle)
    return X.read_batches(spark, f"{base}/scores")


def stream_score_soft_sensor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted lab yield of every operating line of the export, scored as it streams in."""
    base = new_output_dir(spark, "live-scores")
    models.save_model(models.fit_one_component(models.training_rows(T.clean_from(spark, folder))), f"{base}/model")
    return stream_scores(spark, X.single_file_glob(table_path(folder, "separator_log")), folder, f"{base}/model", base)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the final sinks.

_SENS = ("ash_feeder_pv", "belt_speed_pv", "belt_gap", "hv_neg_ma", "hv_pos_ma")

STREAM_INGEST_TELEMETRY_SQL = """SELECT * FROM separator_log WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY row_no DESC) = 1"""


def _latest_sql() -> str:
    cols = ", ".join(
        f"arg_max(CASE WHEN isnan({s}) THEN NULL ELSE {s} END, (ts, row_no)) FILTER (WHERE {s} IS NOT NULL AND NOT isnan({s}) AND ts IS NOT NULL) AS {s}"
        for s in _SENS
    )
    return f"SELECT asset_id, max(ts) AS last_ts, {cols}, count(DISTINCT row_no) AS lines FROM separator_log GROUP BY asset_id"


STREAM_LATEST_STATE_SQL = _latest_sql()

STREAM_HOURLY_ASSET_STATS_SQL = """WITH lines AS (
  SELECT * FROM separator_log WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY row_no) = 1
)
SELECT asset_id, date_trunc('hour', ts) AS hour_start, count(*) AS lines,
  avg(belt_speed_pv) FILTER (WHERE NOT isnan(belt_speed_pv)) AS mean_speed,
  count(*) FILTER (WHERE q_y > 0 AND NOT isnan(q_y)) AS yield_samples
FROM lines GROUP BY ALL"""

UPSERT_TELEMETRY_SQL = f"WITH {T.LOAD_TELEMETRY_CTE}\nSELECT {', '.join(UPSERT_COLUMNS)} FROM loaded"
