"""From the raw wide export to clean operating runs.

``load_telemetry`` types, de-duplicates and renames the export;
``repair_cadence`` turns one-minute stretches into 10-second rows;
``clean_telemetry`` fills recorded-on-change sensors, keeps normal operation
and splits it into gap-free sessions of a minimum length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MICROS, micros, nan_to_null
from ..operators import ordered, scan
from ..sources import metadata
from ..session import cut_lineage, input_bytes, passing_stage, stage
from ..sources.tables import read_table, table_path

# Export headers for the primary feeder reading and its fallback.
PRIMARY_FEEDER = "ash_feeder_pv"
FALLBACK_FEEDER = "feed_pv"
# Catalog names of sensors that the models do not use.
UNUSED_SENSORS = ("ambient_rh", "trans_rh", "trans_temp", "m1_speed")
# Catalog names of the two modelled lab targets: product yield and product LOI.
TARGETS = ("lab_yield", "lab_p_loi")
# Normal-operation bounds: feeder above 150, belt gap below 550, both currents above 100.
OPERATING_BOUNDS = {"feeder": (">", 150.0), "belt_gap": ("<", 550.0), "neg_ma": (">", 100.0), "pos_ma": (">", 100.0)}
# The 17 candidate sensors of the soft-sensor models, by catalog name.
CANDIDATE_SENSORS = (
    "feeder",
    "speed",
    "belt_gap",
    "neg_ma",
    "pos_ma",
    "neg_kv",
    "pos_kv",
    "e1_torque",
    "e2_torque",
    "ambient_temp",
    "feed_rh",
    "feed_temp",
    "slave_speed",
    "min_blower",
    "min_pump",
    "car_blower",
    "car_pump",
)
KEY_SENSORS = ("feeder", "speed", "belt_gap", "neg_ma", "pos_ma")
LAB_PREFIX = "lab_"


@dataclass
class Loaded:
    """The typed telemetry table with what loading set aside."""

    telemetry: DataFrame
    quarantine: DataFrame
    unmapped_headers: list[str] = field(default_factory=list)


def load_telemetry(
    log: DataFrame,
    tag_map: DataFrame,
    catalog: DataFrame,
    drop: Sequence[str] = UNUSED_SENSORS,
    primary: str = PRIMARY_FEEDER,
    fallback: str = FALLBACK_FEEDER,
    hours: int | None = None,
) -> Loaded:
    """Typed telemetry: one row per (asset_id, ts), columns named by the catalog.

    Rows without a time are set aside; of several lines for one asset and
    time the one with the largest ``row_no`` wins (repeats, re-sends and
    corrections).  NaN becomes NULL.  The primary feeder falls back to the
    second feed tag.  Headers without a catalog name are reported.  With
    ``hours``, telemetry is dealt by asset and hour over that many partitions
    and keeps the hour, ready for :func:`~ashsense.session.stage`.
    """
    headers = [c for c in log.columns if c not in ("row_no", "asset_id", "ts")]
    names = metadata.header_names(tag_map, catalog, headers)
    unmapped = [h for h in headers if h not in names]
    quarantine = log.where(F.col("ts").isNull())
    kept = [h for h in headers if h in names and names[h] not in drop]
    spare = [fallback] if fallback in headers and fallback not in kept else []
    timed = log.where(F.col("ts").isNotNull()).select("row_no", "asset_id", "ts", *kept, *spare)
    if hours:
        timed = timed.withColumn(scan.HOUR, scan.hour_of()).repartition(hours, "asset_id", scan.HOUR)
    hour = [scan.HOUR] if hours else []
    latest = ordered.dedup_keep_last(timed, ["asset_id", *hour, "ts"], ["row_no"])
    cols = []
    for h in kept:
        value = nan_to_null(h)
        if h == primary and fallback in latest.columns:
            value = F.coalesce(value, nan_to_null(fallback))
        cols.append(value.alias(names[h]))
    telemetry = latest.select("asset_id", *hour, "ts", "row_no", *cols)
    return Loaded(telemetry, quarantine, unmapped)


def lab_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(LAB_PREFIX)]


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("asset_id", scan.HOUR, "ts", "row_no", "session_id")]


def cadence_anchors(telemetry: DataFrame, step_s: int = 60, ahead: int = 3) -> DataFrame:
    """Anchor rows: the next three rows of the asset are exactly 60, 120 and 180 s later."""
    return ordered.detect_cadence(telemetry, ["asset_id"], "ts", step_s, ahead)


def repair_cadence(telemetry: DataFrame, targets: Sequence[str] = TARGETS, step_s: int = 10, anchor_step_s: int = 60, hours: int | None = None) -> DataFrame:
    """Fill one-minute stretches with 10-second rows copied from the next anchor.

    The grid spans first to last anchor without limit.  Grid rows replace
    loaded rows at the same time; the targets are never copied: every row
    takes them from the loaded row at exactly its time, if any.

    Every row supplies the grid instants of its own hour since the row before
    it, so rows stay where they are.  Only instants of hours without a later
    row are dealt anew, one line per hour, over ``hours`` partitions.
    """
    keys, step, hour_us = ["asset_id"], step_s * MICROS, scan.HOUR_S * MICROS
    others = [c for c in telemetry.columns if c not in ("asset_id", scan.HOUR, "ts") and c not in targets]
    d = telemetry if scan.HOUR in telemetry.columns else telemetry.withColumn(scan.HOUR, scan.hour_of())
    d = ordered.starts_cadence(d, keys, "ts", anchor_step_s, 3, "_anchor")
    start = d.where("_anchor").groupBy(*keys).agg((F.floor(F.min(micros("ts")) / step) * step).alias("_start"))
    o = scan.by_time(keys, "ts")
    d = scan.with_neighbour(d, o, {"_before": micros("ts")})
    d = scan.running_last(d, o, {"_next": F.when(F.col("_anchor"), F.struct(*others))}, reverse=True)
    d = d.join(F.broadcast(start), on=keys, how="left").withColumn("_us", micros("ts"))
    # the first instant that this row has to supply, and the first of its hour
    d = d.withColumn("_from", F.greatest((F.floor(F.col("_before") / step) + 1) * step, F.col("_start")))
    d = d.withColumn("_opens", F.col(scan.HOUR) * F.lit(hour_us))

    def instants(first: F.Column, last: F.Column) -> F.Column:
        return F.when(F.col("_next").isNotNull() & (first <= last), F.sequence(first, last, F.lit(step)))

    here = F.coalesce(instants(F.greatest("_from", "_opens"), F.floor(F.col("_us") / step) * step), F.array().cast("array<bigint>"))
    near = d.withColumn("_grid", here).withColumn("_at", F.explode(F.array_union("_grid", F.array("_us"))))
    copied = (F.col("_at") != F.col("_us")) | F.array_contains("_grid", F.col("_us"))
    near = near.select(
        *keys,
        scan.HOUR,
        F.timestamp_micros("_at").alias("ts"),
        *[F.when(copied, F.col("_next").getField(c)).otherwise(F.col(c)).alias(c) for c in others],
        *[F.when(F.col("_at") == F.col("_us"), F.col(t)).alias(t) for t in targets],
    )

    gaps = d.where(F.col("_next").isNotNull() & (F.col("_from") < F.col("_opens")))
    gaps = gaps.select(*keys, "_next", "_from", "_opens", F.explode(F.sequence(F.floor(F.col("_from") / hour_us), F.col(scan.HOUR) - 1)).alias(scan.HOUR))
    by = [*keys, scan.HOUR]
    gaps = gaps.repartition(hours, *by) if hours else gaps.repartition(*by)
    opens = F.col(scan.HOUR) * F.lit(hour_us)
    gaps = gaps.withColumn("_at", F.explode(instants(F.greatest("_from", opens), opens + F.lit(hour_us - step))))
    far = gaps.select(*by, F.timestamp_micros("_at").alias("ts"), *[f"_next.{c}" for c in others], *[F.lit(None).cast("double").alias(t) for t in targets])
    return near.unionByName(far).select(*telemetry.columns)


def zero_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zero (invalid) lab values become NULL; NaN too."""
    return df.withColumns({c: F.nullif(nan_to_null(c), F.lit(0.0)) for c in cols})


def operating_condition(bounds: dict = OPERATING_BOUNDS) -> F.Column:
    """Conjunction of strict bounds; a missing value fails."""
    cond = F.lit(True)
    for c, (op, v) in bounds.items():
        x = F.col(c)
        term = (x > F.lit(v)) if op == ">" else (x < F.lit(v))
        cond = cond & F.coalesce(term, F.lit(False))
    return cond


def fill_and_filter(repaired: DataFrame, targets: Sequence[str] = TARGETS, bounds: dict = OPERATING_BOUNDS) -> DataFrame:
    """Zero targets to NULL, forward-fill every non-lab column per asset, keep normal operation."""
    d = zero_to_null(repaired, targets)
    fill = [c for c in value_columns(d) if not c.startswith(LAB_PREFIX)]
    d = ordered.forward_fill(d, ["asset_id"], fill)
    return d.where(operating_condition(bounds))


def operating_sessions(kept: DataFrame, gap_s: float = 10) -> DataFrame:
    """Session ids over kept rows: a new session after a step longer than ``gap_s``."""
    return ordered.sessionize_gap(kept, ["asset_id"], {"session_id": gap_s})


def session_sizes(sessions: DataFrame, min_rows: int = 100) -> DataFrame:
    """Rows, first and last time of each session, and whether it is long enough to keep."""
    return sessions.groupBy("asset_id", "session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).withColumn("kept", F.col("rows") >= F.lit(min_rows))


def clean_telemetry(
    repaired: DataFrame,
    targets: Sequence[str] = TARGETS,
    bounds: dict = OPERATING_BOUNDS,
    gap_s: float = 10,
    min_rows: int = 100,
) -> DataFrame:
    """Long, gap-free runs of normal operation with a ``session_id``.

    Filling precedes filtering, and sessions are found among kept rows, so
    one rejected row splits a run.  Sessions shorter than ``min_rows`` are
    dropped; ids are not renumbered.
    """
    kept = cut_lineage(fill_and_filter(repaired, targets, bounds), "operating")
    return sessions_of(kept, repaired.columns, gap_s, min_rows)


def sessions_of(kept: DataFrame, columns: Sequence[str], gap_s: float = 10, min_rows: int = 100, buckets: int | None = None) -> DataFrame:
    """Sessions of kept rows, keeping those of at least ``min_rows`` rows.

    ``buckets`` tells in how many buckets of asset and hour the rows are kept.
    """
    if scan.HOUR not in kept.columns:
        kept = kept.withColumn(scan.HOUR, scan.hour_of())
    sessions = operating_sessions(kept, gap_s)
    # long sessions are looked up by the hours they cover, where their rows already are
    long = session_sizes(sessions, min_rows).where("kept")
    hours = F.explode(F.sequence(scan.hour_of("first_ts"), scan.hour_of("last_ts"))).alias(scan.HOUR)
    by = ["asset_id", scan.HOUR]
    long = long.select("asset_id", "session_id", hours)
    long = (long.repartition(buckets, *by) if buckets else long).groupBy(*by).agg(F.collect_list("session_id").alias("_long"))
    out = sessions.join(long, on=by).where(F.array_contains("_long", F.col("session_id")))
    cols = [c for c in columns if c not in ("asset_id", scan.HOUR, "ts", "row_no")]
    return out.select("asset_id", *[c for c in columns if c == scan.HOUR], "ts", "session_id", *cols)


# Column order of the clean table: key sensors, the two targets, then the rest.
def clean_order(cols: Sequence[str]) -> list[str]:
    front = [c for c in (*KEY_SENSORS, *TARGETS) if c in cols]
    return front + [c for c in cols if c not in front]


def load_tables(spark: SparkSession, folder: str) -> Loaded:
    return load_telemetry(read_table(spark, folder, "separator_log"), read_table(spark, folder, "tag_map"), read_table(spark, folder, "tag_catalog"))


def table_inputs(folder: str) -> tuple[str, ...]:
    return tuple(table_path(folder, t) for t in ("separator_log", "tag_map", "tag_catalog"))


#: Bytes of export per bucket of the series tables; sparse readings take many times that space in memory.
BUCKET_BYTES = 4 << 20


def hour_buckets(spark: SparkSession, folder: str) -> int:
    """In how many buckets of asset and hour the series of ``folder`` are kept."""
    size = input_bytes(spark, table_path(folder, "separator_log"))
    return max(1, -(-size // BUCKET_BYTES), min(spark.sparkContext.defaultParallelism, size // (BUCKET_BYTES // 8)))


def _series(spark: SparkSession, folder: str, name: str, build, lasting: bool = False) -> DataFrame:
    """A stage table kept in buckets of asset and hour, with the hour as a column; ``build`` gets the number of buckets."""
    n = hour_buckets(spark, folder)
    return stage(spark, name, table_inputs(folder), lambda: build(n), lasting, (n, "asset_id", scan.HOUR))


def telemetry_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry of the tables in ``folder`` with the hour of each row (a lasting table)."""

    def build(hours: int) -> DataFrame:
        tables = [read_table(spark, folder, t) for t in ("separator_log", "tag_map", "tag_catalog")]
        return load_telemetry(*tables, hours=hours).telemetry

    return _series(spark, folder, "telemetry", build, lasting=True)


def telemetry_from(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry of the tables in ``folder``."""
    return telemetry_hours(spark, folder).drop(scan.HOUR)


def quarantined_from(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines without a readable time, as exported (a lasting table)."""
    return stage(spark, "telemetry-quarantine", table_inputs(folder), lambda: load_tables(spark, folder).quarantine, lasting=True)


def unmapped_from(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of the export or the tag map that supply no column (a lasting table with the column ``header``)."""

    def build():
        mapped = metadata.resolve_tag_map(read_table(spark, folder, "tag_map"), read_table(spark, folder, "tag_catalog"))
        exported = spark.createDataFrame([(h,) for h in load_tables(spark, folder).unmapped_headers], "header string")
        return mapped.where(F.col("name").isNull()).select(F.col("historian_tag").alias("header")).union(exported).distinct()

    return stage(spark, "telemetry-unmapped", table_inputs(folder), build, lasting=True)


def repaired_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry with one-minute stretches repaired, with the hour of each row (a stage table)."""

    def build(hours: int) -> DataFrame:
        t = telemetry_hours(spark, folder)
        return repair_cadence(t, hours=hours).select("asset_id", scan.HOUR, "ts", "row_no", *clean_order(value_columns(t)))

    return _series(spark, folder, "repaired", build)


def repaired_from(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry with one-minute stretches repaired."""
    return repaired_hours(spark, folder).drop(scan.HOUR)


def kept_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Filled rows in normal operation, before sessions, with the hour of each row (a stage table)."""
    with passing_stage(spark, "repaired", table_inputs(folder)):
        return _series(spark, folder, "operating", lambda n: fill_and_filter(repaired_hours(spark, folder)))


def kept_from(spark: SparkSession, folder: str) -> DataFrame:
    """Filled rows in normal operation, before sessions."""
    return kept_hours(spark, folder).drop(scan.HOUR)


def clean_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Clean telemetry of the tables in ``folder`` with the hour of each row (a lasting table)."""

    def build(hours: int) -> DataFrame:
        kept = kept_hours(spark, folder)
        return sessions_of(kept, kept.columns, buckets=hours)

    with passing_stage(spark, "operating", table_inputs(folder)):
        return _series(spark, folder, "clean", build, lasting=True)


def clean_from(spark: SparkSession, folder: str) -> DataFrame:
    """Clean telemetry of the tables in ``folder``."""
    return clean_hours(spark, folder).drop(scan.HOUR)


def load_telemetry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry, one row per asset and time, in catalog names.

    Lines without a time and headers without a name are written beside it; see
    :func:`quarantined_from` and :func:`unmapped_from`.
    """
    quarantined_from(spark, folder)
    unmapped_from(spark, folder)
    return telemetry_from(spark, folder)


def repair_cadence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry with one-minute stretches filled to the 10 s grid."""
    return repaired_from(spark, folder)


def clean_telemetry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long gap-free runs of normal operation with a session id."""
    return clean_from(spark, folder)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the telemetry jobs return on the
# separator tables; the test-suite compares the Spark jobs with it.

# Export header to catalog name on the shipped tag map and catalog, export order.
EXPORT_NAMES = (
    ("ash_feeder_pv", "feeder"),
    ("feed_pv", "feed"),
    ("belt_speed_pv", "speed"),
    ("belt_gap", "belt_gap"),
    ("hv_neg_ma", "neg_ma"),
    ("hv_pos_ma", "pos_ma"),
    ("hv_neg_kv", "neg_kv"),
    ("hv_pos_kv", "pos_kv"),
    ("e1_torque", "e1_torque"),
    ("e2_torque", "e2_torque"),
    ("ambient_temp", "ambient_temp"),
    ("feed_rh", "feed_rh"),
    ("feed_temp", "feed_temp"),
    ("slave_belt_speed", "slave_speed"),
    ("min_blower_press", "min_blower"),
    ("min_pump_amps", "min_pump"),
    ("car_blower_press", "car_blower"),
    ("car_pump_amps", "car_pump"),
    ("belt_ft", "belt_ft"),
    ("q_y", "lab_yield"),
    ("q_p_loi", "lab_p_loi"),
    ("q_c_loi", "lab_c_loi"),
    ("q_f_loi", "lab_f_loi"),
    ("q_pc_loi", "lab_pc_loi"),
    ("q_c_fi", "lab_c_fi"),
    ("q_f_fi", "lab_f_fi"),
    ("q_p_fi", "lab_p_fi"),
)
LOADED_NAMES = tuple(n for _, n in EXPORT_NAMES)
CLEAN_NAMES = tuple(clean_order(LOADED_NAMES))
FILLED_NAMES = tuple(n for n in CLEAN_NAMES if not n.startswith(LAB_PREFIX))


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _load_select() -> str:
    cols = []
    for h, n in EXPORT_NAMES:
        if h == PRIMARY_FEEDER:
            cols.append(f"coalesce({_nn(h)}, {_nn(FALLBACK_FEEDER)}) AS {n}")
        else:
            cols.append(f"{_nn(h)} AS {n}")
    return ", ".join(cols)


LOAD_TELEMETRY_CTE = f"""
loaded AS (
  SELECT asset_id, ts, row_no, {_load_select()}
  FROM separator_log WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY row_no DESC) = 1
)"""

LOAD_TELEMETRY_SQL = f"WITH {LOAD_TELEMETRY_CTE}\nSELECT * FROM loaded"

DETECT_CADENCE_CTE = f"""{LOAD_TELEMETRY_CTE},
lead3 AS (
  SELECT *, epoch_us(lead(ts, 1) OVER w) - epoch_us(ts) AS d1,
         epoch_us(lead(ts, 2) OVER w) - epoch_us(ts) AS d2,
         epoch_us(lead(ts, 3) OVER w) - epoch_us(ts) AS d3
  FROM loaded WINDOW w AS (PARTITION BY asset_id ORDER BY ts)
),
anchors AS (
  SELECT * EXCLUDE (d1, d2, d3) FROM lead3 WHERE d1 = 60000000 AND d2 = 120000000 AND d3 = 180000000
)"""

DETECT_CADENCE_SQL = f"WITH {DETECT_CADENCE_CTE}\nSELECT asset_id, ts FROM anchors"

_OTHERS = ", ".join(c for c in ("row_no",) + LOADED_NAMES if c not in TARGETS)

REPAIR_CADENCE_CTE = f"""{DETECT_CADENCE_CTE},
spans AS (
  SELECT *, lag(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY ts) AS prev_us FROM anchors
),
bounds AS (
  SELECT *, CASE WHEN prev_us IS NULL THEN (epoch_us(ts) // 10000000) * 10000000
                 ELSE (prev_us // 10000000 + 1) * 10000000 END AS g_first,
            (epoch_us(ts) // 10000000) * 10000000 AS g_last
  FROM spans
),
grid AS (
  SELECT asset_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(g) AS ts, {_OTHERS}
  FROM bounds, unnest(range(g_first, g_last + 1, 10000000)) AS u(g)
  WHERE g_first <= g_last
),
repaired AS (
  SELECT asset_id, ts, {_OTHERS}, lab_yield, lab_p_loi FROM (
    SELECT g.asset_id, g.ts, {", ".join("g." + c for c in _OTHERS.split(", "))}, l.lab_yield, l.lab_p_loi
    FROM grid g LEFT JOIN loaded l ON g.asset_id = l.asset_id AND g.ts = l.ts
    UNION ALL
    SELECT l.asset_id, l.ts, {", ".join("l." + c for c in _OTHERS.split(", "))}, l.lab_yield, l.lab_p_loi
    FROM loaded l ANTI JOIN grid g ON g.asset_id = l.asset_id AND g.ts = l.ts
  )
)"""

REPAIR_CADENCE_SQL = f"WITH {REPAIR_CADENCE_CTE}\nSELECT asset_id, ts, row_no, {', '.join(CLEAN_NAMES)} FROM repaired"

_FILLS = ", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
    for c in FILLED_NAMES
)
_LABS = ", ".join(
    f"CASE WHEN {c} = 0 THEN NULL ELSE {c} END AS {c}" if c in TARGETS else c for c in CLEAN_NAMES if c.startswith(LAB_PREFIX)
)

CLEAN_TELEMETRY_CTE = f"""{REPAIR_CADENCE_CTE},
filled AS (
  SELECT asset_id, ts, {_FILLS}, {_LABS} FROM repaired
),
kept AS (
  SELECT * FROM filled WHERE feeder > 150 AND belt_gap < 550 AND neg_ma > 100 AND pos_ma > 100
),
stepped AS (
  SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY asset_id ORDER BY ts)) > 10000000 THEN 1 ELSE 0 END AS brk
  FROM kept
),
sessioned AS (
  SELECT * EXCLUDE (brk), 1 + sum(brk) OVER (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
  FROM stepped
),
clean AS (
  SELECT asset_id, ts, session_id, {', '.join(CLEAN_NAMES)} FROM sessioned
  QUALIFY count(*) OVER (PARTITION BY asset_id, session_id) >= 100
)"""

CLEAN_TELEMETRY_SQL = f"WITH {CLEAN_TELEMETRY_CTE}\nSELECT * FROM clean"
