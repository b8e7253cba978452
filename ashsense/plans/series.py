"""Row-level series jobs over the export, the typed telemetry and the clean runs.

Each ``*_job(spark, folder)`` reads the tables of ``folder`` and returns one
result table; the DataFrame-level operators they call live in
``ashsense.operators`` and ``ashsense.plans.telemetry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import boxcox, mass_balance, nan_to_null, yield_from_loi
from ..operators import ordered, scan
from ..sources.tables import read_table
from . import telemetry as T

# Export columns in the order the de-duplicated export is reported.
DEDUP_ORDER = (
    "row_no",
    "asset_id",
    "ts",
    "belt_speed_pv",
    "ash_feeder_pv",
    "feed_pv",
    "belt_gap",
    "hv_neg_ma",
    "hv_pos_ma",
    "hv_neg_kv",
    "hv_pos_kv",
    "e1_torque",
    "e2_torque",
    "ambient_temp",
    "feed_rh",
    "feed_temp",
    "slave_belt_speed",
    "min_blower_press",
    "min_pump_amps",
    "car_blower_press",
    "car_pump_amps",
    "ambient_rh",
    "trans_air_rh",
    "trans_air_temp",
    "m1_speed",
    "belt_ft",
    "q_y",
    "q_p_loi",
    "q_c_loi",
    "q_f_loi",
    "q_pc_loi",
    "q_c_fi",
    "q_f_fi",
    "q_p_fi",
)
# The separator that holds the largest share of the export in the shipped tables.
BUSY_ASSET = 500001


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The export with repeated lines collapsed: lines with equal ``row_no`` are copies."""
    return read_table(spark, folder, "separator_log").dropDuplicates(["row_no"])


def dedup_keep_last_job(spark: SparkSession, folder: str) -> DataFrame:
    """One export line per asset and time: the latest correction (largest ``row_no``) wins; NaN kept."""
    log = read_table(spark, folder, "separator_log").where(F.col("ts").isNotNull())
    return ordered.dedup_keep_last(log, ["asset_id", "ts"], ["row_no"]).select(*DEDUP_ORDER)


def coalesce_feeder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Primary feeder reading, falling back to the belt-scale feed where it is missing or NaN."""
    d = export_lines(spark, folder)
    primary, fallback = nan_to_null(T.PRIMARY_FEEDER), nan_to_null(T.FALLBACK_FEEDER)
    return d.select(
        "row_no",
        "asset_id",
        F.coalesce(primary, fallback).alias("feeder"),
        (primary.isNull() & fallback.isNotNull()).alias("from_fallback"),
    )


def zero_to_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zero and NaN lab yield and product LOI become NULL."""
    d = export_lines(spark, folder)
    return d.select("row_no", *[F.nullif(nan_to_null(c), F.lit(0.0)).alias(c) for c in ("q_y", "q_p_loi")])


def time_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the asset's previous reading."""
    t = T.telemetry_hours(spark, folder).select("asset_id", scan.HOUR, "ts")
    return ordered.time_diff(t, ["asset_id"]).select("asset_id", "ts", "diff_s")


def forward_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key sensors carried forward: a blank means unchanged since the last reading."""
    t = T.telemetry_hours(spark, folder).select("asset_id", scan.HOUR, "ts", *T.KEY_SENSORS)
    return ordered.forward_fill(t, ["asset_id"], list(T.KEY_SENSORS)).select("asset_id", "ts", *T.KEY_SENSORS)


def filter_operating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filled key sensors in normal operation (strict bounds, a missing value fails)."""
    return forward_fill_job(spark, folder).where(T.operating_condition())


def sessionize_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ids at gaps of 10, 60 and 10,000 s."""
    t = T.telemetry_hours(spark, folder).select("asset_id", scan.HOUR, "ts")
    gaps = {"session_10": 10, "session_60": 60, "session_10000": 10000}
    return ordered.sessionize_gap(t, ["asset_id"], gaps).select("asset_id", "ts", *gaps)


def sessionize_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Belt cycles: a new cycle wherever the filled belt-travel counter drops."""
    t = T.telemetry_hours(spark, folder).select("asset_id", scan.HOUR, "ts", "belt_ft")
    t = ordered.forward_fill(t, ["asset_id"], ["belt_ft"])
    return ordered.sessionize_reset(t, ["asset_id"], "belt_ft").select("asset_id", "ts", "belt_ft", "cycle_id")


def session_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each operating session's size and extent, and whether it meets the minimum length."""
    sessions = T.operating_sessions(T.kept_hours(spark, folder).select("asset_id", scan.HOUR, "ts"))
    return T.session_sizes(sessions).select("asset_id", "session_id", "rows", "first_ts", "last_ts", "kept")


def labelled_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a zero yield; ``labelled`` marks a present, non-zero yield."""
    t = T.telemetry_from(spark, folder).select("asset_id", "ts", "lab_yield")
    t = t.where(~F.col("lab_yield").eqNullSafe(F.lit(0.0)))
    return t.withColumn("labelled", F.col("lab_yield").isNotNull())


MODEL_COLUMNS = (*T.KEY_SENSORS, "lab_yield")


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with every modelling column present."""
    c = T.clean_from(spark, folder).select("asset_id", "ts", *MODEL_COLUMNS)
    return c.na.drop(subset=list(MODEL_COLUMNS))


def sigma_filter(df: DataFrame, col: str, k: float = 3.0, keys: tuple[str, ...] = ("asset_id",)) -> DataFrame:
    """Keep rows within ``k`` sample standard deviations of the group mean (computed once).

    The statistics are a small per-group aggregate joined back; a group
    with one row has no deviation and keeps its row.
    """
    stats = df.groupBy(*keys).agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_s"))
    d = df.join(stats, on=list(keys), how="left")
    keep = F.col("_s").isNull() | (F.abs(F.col(col) - F.col("_m")) <= F.lit(k) * F.col("_s"))
    return d.where(keep).drop("_m", "_s")


def sigma_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lab LOI rows within three standard deviations of the asset's mean."""
    t = T.telemetry_from(spark, folder).select("asset_id", "ts", "lab_p_loi")
    t = t.where(F.col("lab_p_loi").isNotNull() & (F.col("lab_p_loi") != 0))
    return sigma_filter(t, "lab_p_loi")


def slice_series(df: DataFrame, after: int | DataFrame | None = None, session: int | None = None, order: str = "row_no", session_col: str = "session_id") -> DataFrame:
    """Rows after an export line number (a constant or a per-asset table), or the rows of one session."""
    d = df
    if isinstance(after, DataFrame):
        d = d.join(after.withColumnRenamed(after.columns[-1], "_after"), on=[c for c in after.columns[:-1]], how="inner")
        d = d.where(F.col(order) > F.col("_after")).drop("_after")
    elif after is not None:
        d = d.where(F.col(order) > F.lit(after))
    if session is not None:
        d = d.where(F.col(session_col) == F.lit(session))
    return d


def lower_median(df: DataFrame, col: str, keys: tuple[str, ...] = ("asset_id",)) -> DataFrame:
    """Exact lower median of a unique integer column per group, without collecting any group.

    Positions come from a distributed scan; the median is the value at
    position ``(n - 1) // 2``.
    """
    o = scan.by_number(keys, col)
    p = scan.add_position(df.select(*keys, col), o, "_pos")
    n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    p = p.join(n, on=list(keys), how="inner").where(F.col("_pos") == F.floor((F.col("_n") - 1) / 2))
    return p.select(*keys, F.col(col).alias("median"))


def slice_series_job(spark: SparkSession, folder: str, asset_id: int = BUSY_ASSET) -> DataFrame:
    """The busy asset's export lines after the median line number of that asset."""
    d = export_lines(spark, folder).where(F.col("ts").isNotNull()).where(F.col("asset_id") == F.lit(asset_id))
    d = d.select("row_no", "asset_id", "ts")
    med = lower_median(d, "row_no")
    return slice_series(d, after=med).select("row_no", "asset_id", "ts")


BALANCE_COLUMNS = ("product", "carbon", "good_product", "bad_product", "good_carbon", "bad_carbon")


def mass_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed split into product and carbon, and each into good and bad parts."""
    t = T.telemetry_from(spark, folder)
    cols = mass_balance("feeder", "lab_yield", "lab_p_loi", "lab_c_loi")
    return t.select("asset_id", "ts", *[cols[c].alias(c) for c in BALANCE_COLUMNS])


def yield_from_loi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yield implied by carbon, feed and product LOI, beside the measured yield."""
    d = export_lines(spark, folder)
    valid = F.lit(True)
    for c in ("q_c_loi", "q_f_loi", "q_p_loi"):
        valid = valid & F.coalesce(nan_to_null(c) != 0, F.lit(False))
    d = d.where(valid)
    return d.select(
        "row_no",
        "asset_id",
        yield_from_loi("q_c_loi", "q_f_loi", "q_p_loi").alias("implied_yield"),
        F.nullif(nan_to_null("q_y"), F.lit(0.0)).alias("q_y"),
    )


def detect_cadence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Anchor rows that start a stretch of one-minute readings."""
    t = T.telemetry_hours(spark, folder).select("asset_id", scan.HOUR, "ts")
    return T.cadence_anchors(t).select("asset_id", "ts")


ROLLED = ("feeder", "speed", "neg_ma")


def rolling_mean_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Trailing 10-row means of key sensors within each session."""
    c = T.clean_hours(spark, folder).select("asset_id", scan.HOUR, "session_id", "ts", *ROLLED)
    c = ordered.run_position(c, ["asset_id", "session_id"], "ts", "_rp")
    d = ordered.rolling_mean(c, ["asset_id", "session_id"], "_rp", list(ROLLED), n)
    return d.select("asset_id", "ts", *ROLLED, *[f"{x}_full" for x in ROLLED])


def backward_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row's next lab yield in its session."""
    c = T.clean_hours(spark, folder).select("asset_id", scan.HOUR, "session_id", "ts", "lab_yield")
    d = ordered.backward_fill(c, ["asset_id", "session_id"], {"next_yield": F.col("lab_yield")})
    return d.select("asset_id", "ts", "session_id", "next_yield")


def lead_target_job(spark: SparkSession, folder: str, lag: int = 6) -> DataFrame:
    """Lab yield moved ``lag`` rows earlier within each session."""
    c = T.clean_hours(spark, folder).select("asset_id", scan.HOUR, "session_id", "ts", "lab_yield")
    c = ordered.run_position(c, ["asset_id", "session_id"], "ts", "_rp")
    d = ordered.shift_rows(c, ["asset_id", "session_id"], "_rp", {"lead_yield": ("lab_yield", -lag)})
    return d.select("asset_id", "ts", "lead_yield")


def row_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based time-order position of each labelled clean row, with the asset's count."""
    c = T.clean_from(spark, folder).where(F.col("lab_yield").isNotNull()).select("asset_id", "ts")
    return _positioned(c)


def _positioned(rows: DataFrame) -> DataFrame:
    p = ordered.add_position(rows, ["asset_id"], "ts", "pos")
    n = rows.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))
    return p.join(n, on="asset_id", how="inner").select("asset_id", "ts", "pos", "n")


def standard_scale(df: DataFrame, cols: list[str], keys: tuple[str, ...] = ("asset_id",), suffix: str = "_z") -> DataFrame:
    """Z-scores with the population standard deviation per group; NULL where it is 0."""
    stats = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    d = df.join(stats, on=list(keys), how="left")
    d = d.withColumns({f"{c}{suffix}": F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.nullif(F.col(f"_s_{c}"), F.lit(0.0))) for c in cols})
    return d.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def standard_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset z-scores of the key sensors."""
    c = T.clean_from(spark, folder).select("asset_id", "ts", *T.KEY_SENSORS)
    return standard_scale(c, list(T.KEY_SENSORS)).select("asset_id", "ts", *[f"{x}_z" for x in T.KEY_SENSORS])


# Fixed Box-Cox lambdas of the two high-voltage currents.
BOXCOX_LAMBDAS = {"neg_ma": 0.5, "pos_ma": 0.0}


def boxcox_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Box-Cox transforms of both currents with fixed lambdas."""
    c = T.clean_from(spark, folder)
    return c.select("asset_id", "ts", *[boxcox(k, lam).alias(f"{k}_bc") for k, lam in BOXCOX_LAMBDAS.items()])


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the row-level jobs.

_LOAD = T.LOAD_TELEMETRY_CTE
_CLEAN = T.CLEAN_TELEMETRY_CTE


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _ffill(c: str, part: str = "asset_id") -> str:
    return f"last_value({c} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"


_LINES = "lines AS (SELECT * FROM separator_log QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY row_no) = 1)"
_KEYS5 = ", ".join(T.KEY_SENSORS)

DEDUP_KEEP_LAST_SQL = f"""SELECT {", ".join(DEDUP_ORDER)} FROM separator_log WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY row_no DESC) = 1"""

COALESCE_FEEDER_SQL = f"""WITH {_LINES}
SELECT row_no, asset_id, coalesce({_nn("ash_feeder_pv")}, {_nn("feed_pv")}) AS feeder,
       ({_nn("ash_feeder_pv")}) IS NULL AND ({_nn("feed_pv")}) IS NOT NULL AS from_fallback
FROM lines"""

ZERO_TO_NULL_SQL = f"""WITH {_LINES}
SELECT row_no, nullif({_nn("q_y")}, 0) AS q_y, nullif({_nn("q_p_loi")}, 0) AS q_p_loi FROM lines"""

TIME_DIFF_SQL = f"""WITH {_LOAD}
SELECT asset_id, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY asset_id ORDER BY ts))) / 1e6 AS diff_s FROM loaded"""

FORWARD_FILL_SQL = f"""WITH {_LOAD}
SELECT asset_id, ts, {", ".join(_ffill(c) for c in T.KEY_SENSORS)} FROM loaded"""

FILTER_OPERATING_SQL = f"""WITH {_LOAD},
ff AS (SELECT asset_id, ts, {", ".join(_ffill(c) for c in T.KEY_SENSORS)} FROM loaded)
SELECT * FROM ff WHERE feeder > 150 AND belt_gap < 550 AND neg_ma > 100 AND pos_ma > 100"""


def _gap_ids() -> str:
    parts = []
    for g in (10, 60, 10000):
        parts.append(
            f"1 + sum(CASE WHEN dt > {g * 1000000} THEN 1 ELSE 0 END) OVER (PARTITION BY asset_id ORDER BY ts "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_{g}"
        )
    return ", ".join(parts)


SESSIONIZE_GAP_SQL = f"""WITH {_LOAD},
d AS (SELECT asset_id, ts, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY asset_id ORDER BY ts)) AS dt FROM loaded)
SELECT asset_id, ts, {_gap_ids()} FROM d"""

SESSIONIZE_RESET_SQL = f"""WITH {_LOAD},
f AS (SELECT asset_id, ts, {_ffill("belt_ft")} FROM loaded),
s AS (SELECT *, CASE WHEN belt_ft < lag(belt_ft) OVER (PARTITION BY asset_id ORDER BY ts) THEN 1 ELSE 0 END AS st FROM f)
SELECT asset_id, ts, belt_ft,
       1 + sum(st) OVER (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cycle_id
FROM s"""

SESSION_SIZES_SQL = f"""WITH {_CLEAN}
SELECT asset_id, session_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, count(*) >= 100 AS kept
FROM sessioned GROUP BY asset_id, session_id"""

LABELLED_ROWS_SQL = f"""WITH {_LOAD}
SELECT asset_id, ts, lab_yield, lab_yield IS NOT NULL AS labelled FROM loaded WHERE lab_yield IS DISTINCT FROM 0"""

DROP_INCOMPLETE_SQL = f"""WITH {_CLEAN}
SELECT asset_id, ts, {", ".join(MODEL_COLUMNS)} FROM clean WHERE {" AND ".join(c + " IS NOT NULL" for c in MODEL_COLUMNS)}"""

SIGMA_FILTER_SQL = f"""WITH {_LOAD},
l AS (SELECT asset_id, ts, lab_p_loi FROM loaded WHERE lab_p_loi IS NOT NULL AND lab_p_loi <> 0),
s AS (SELECT asset_id, avg(lab_p_loi) AS m, stddev_samp(lab_p_loi) AS sd FROM l GROUP BY asset_id)
SELECT l.asset_id, l.ts, l.lab_p_loi FROM l JOIN s USING (asset_id) WHERE s.sd IS NULL OR abs(l.lab_p_loi - s.m) <= 3 * s.sd"""

SLICE_SERIES_SQL = f"""WITH {_LINES},
b AS (SELECT row_no, asset_id, ts FROM lines WHERE ts IS NOT NULL AND asset_id = {BUSY_ASSET}),
m AS (SELECT quantile_disc(row_no, 0.5) AS med FROM b)
SELECT row_no, asset_id, ts FROM b, m WHERE row_no > med"""

MASS_BALANCE_SQL = f"""WITH {_LOAD},
p AS (SELECT asset_id, ts, feeder, lab_p_loi, lab_c_loi, lab_yield * feeder AS product FROM loaded),
c AS (SELECT *, feeder - product AS carbon FROM p)
SELECT asset_id, ts, product, carbon, product * (1 - lab_p_loi) AS good_product, product * lab_p_loi AS bad_product,
       carbon * (1 - lab_c_loi) AS good_carbon, carbon * lab_c_loi AS bad_carbon FROM c"""

YIELD_FROM_LOI_SQL = f"""WITH {_LINES},
v AS (SELECT row_no, asset_id, {_nn("q_c_loi")} AS c, {_nn("q_f_loi")} AS f, {_nn("q_p_loi")} AS p, nullif({_nn("q_y")}, 0) AS q_y FROM lines)
SELECT row_no, asset_id, CASE WHEN c = p THEN NULL ELSE (c - f) / (c - p) END AS implied_yield, q_y
FROM v WHERE c <> 0 AND f <> 0 AND p <> 0"""

DETECT_CADENCE_SQL = T.DETECT_CADENCE_SQL


def _roll(c: str) -> str:
    w = "OVER (PARTITION BY asset_id, session_id ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    return f"avg({c}) {w} AS {c}", f"CASE WHEN count({c}) {w} = 10 THEN avg({c}) {w} END AS {c}_full"


ROLLING_MEAN_SQL = f"""WITH {_CLEAN}
SELECT asset_id, ts, {", ".join(_roll(c)[0] for c in ROLLED)}, {", ".join(_roll(c)[1] for c in ROLLED)} FROM clean"""

BACKWARD_FILL_SQL = f"""WITH {_CLEAN}
SELECT asset_id, ts, session_id,
       first_value(lab_yield IGNORE NULLS) OVER (PARTITION BY asset_id, session_id ORDER BY ts
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_yield
FROM clean"""

LEAD_TARGET_SQL = f"""WITH {_CLEAN}
SELECT asset_id, ts, lead(lab_yield, 6) OVER (PARTITION BY asset_id, session_id ORDER BY ts) AS lead_yield FROM clean"""

ROW_POSITION_CTE = f"""{_CLEAN},
positioned AS (
  SELECT asset_id, ts, (row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1)::BIGINT AS pos,
         count(*) OVER (PARTITION BY asset_id) AS n
  FROM clean WHERE lab_yield IS NOT NULL
)"""

ROW_POSITION_SQL = f"WITH {ROW_POSITION_CTE}\nSELECT * FROM positioned"


def _z(c: str) -> str:
    sd = f"stddev_pop({c}) OVER (PARTITION BY asset_id)"
    return f"CASE WHEN {sd} = 0 THEN NULL ELSE ({c} - avg({c}) OVER (PARTITION BY asset_id)) / {sd} END AS {c}_z"


STANDARD_SCALE_SQL = f"""WITH {_CLEAN}
SELECT asset_id, ts, {", ".join(_z(c) for c in T.KEY_SENSORS)} FROM clean"""

BOXCOX_TRANSFORM_SQL = f"""WITH {_CLEAN}
SELECT asset_id, ts, CASE WHEN neg_ma > 0 THEN (pow(neg_ma, 0.5) - 1) / 0.5 END AS neg_ma_bc,
       CASE WHEN pos_ma > 0 THEN ln(pos_ma) END AS pos_ma_bc FROM clean"""
