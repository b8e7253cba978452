"""Operating data for same-row target studies: filled rows with sessions and mass balance, and their profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import mass_balance, nan_to_null
from ..operators import ordered, scan
from ..session import cut_lineage
from ..sources.tables import EXPORT_DOUBLES, read_table
from . import telemetry as T

BALANCE = ("product", "carbon", "good_product", "bad_product", "good_carbon", "bad_carbon")
MIN_FEED = 100.0
SESSION_GAP_S = 10_000
RUN_GAP_S = 60


def prepare_operations(telemetry: DataFrame, min_feed: float = MIN_FEED, gap_s: float = SESSION_GAP_S) -> DataFrame:
    """Rows with feeder above ``min_feed``, non-lab columns filled forward, time steps, sessions and mass balance."""
    kept = telemetry.where(F.col("feeder") > min_feed)
    fill = [c for c in T.value_columns(kept) if not c.startswith(T.LAB_PREFIX)]
    d = ordered.forward_fill(kept, ["asset_id"], fill)
    d = ordered.time_diff(d, ["asset_id"])
    d = ordered.sessionize_gap(d, ["asset_id"], {"session_id": gap_s})
    bal = mass_balance("feeder", "lab_yield", "lab_p_loi", "lab_c_loi")
    return d.select(
        "asset_id", "ts", "diff_s", "session_id", "feeder", "lab_yield", "lab_p_loi", "lab_c_loi", *[bal[c].alias(c) for c in BALANCE]
    )


def prepare_operations_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_operations(T.telemetry_from(spark, folder))


def explore_operations(log: DataFrame, run_gap_s: float = RUN_GAP_S) -> DataFrame:
    """Per asset and double column, statistics of the export filled forward in line order, and the asset's run count.

    Copies of a line are dropped, NaN is read as NULL, every column (time
    included) is carried forward in line order, runs split where the time
    jumps more than ``run_gap_s``, and rows still holding a NULL are dropped
    before the statistics.
    """
    doubles = [c for c in EXPORT_DOUBLES if c in log.columns]
    lines = log.groupBy("asset_id", "row_no").agg(F.first("ts", ignorenulls=True).alias("ts"), *[F.first(nan_to_null(c)).alias(c) for c in doubles])
    o = scan.by_number(("asset_id",), "row_no")
    # written once: both the run count and the statistics read the filled lines
    filled = cut_lineage(scan.running_last(lines, o, {c: F.col(c) for c in ("ts", *doubles)}), "filled-lines")
    stepped = scan.with_neighbour(filled, o, {"_prev_ts": F.col("ts")})
    jump = F.col("ts") > F.col("_prev_ts") + F.make_interval(secs=F.lit(run_gap_s))
    runs = stepped.where(F.col("ts").isNotNull()).groupBy("asset_id").agg((F.lit(1) + F.count(F.when(jump, 1))).alias("runs"))
    complete = filled.na.drop(subset=["ts", *doubles])
    long = complete.select("asset_id", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in doubles])).alias("_c"))
    v = F.col("_c.v")
    g = long.groupBy("asset_id", F.col("_c.column").alias("column")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(v).alias("distinct"),
        F.count(F.when(v == 0, 1)).alias("zeros"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    out = g.join(runs, on="asset_id", how="left")
    return out.select("asset_id", "column", "rows", "distinct", "zeros", "mean", "std", "min", "max", F.col("runs").cast("long").alias("runs"))


def explore_operations_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore_operations(read_table(spark, folder, "separator_log"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).


def _ff(c: str, order: str = "ts") -> str:
    return f"last_value({c} IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _prepare_sql() -> str:
    fill = [c for c in T.LOADED_NAMES if not c.startswith(T.LAB_PREFIX)]
    return f"""WITH {T.LOAD_TELEMETRY_CTE},
kept AS (SELECT * FROM loaded WHERE feeder > {MIN_FEED}),
filled AS (SELECT asset_id, ts, {", ".join(f"{_ff(c)} AS {c}" for c in fill)}, lab_yield, lab_p_loi, lab_c_loi FROM kept),
stepped AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY asset_id ORDER BY ts))) / 1e6 AS diff_s FROM filled
), sess AS (
  SELECT *, 1 + count(*) FILTER (WHERE diff_s > {SESSION_GAP_S}) OVER (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id FROM stepped
)
SELECT asset_id, ts, diff_s, session_id, feeder, lab_yield, lab_p_loi, lab_c_loi,
  lab_yield * feeder AS product, feeder - lab_yield * feeder AS carbon,
  lab_yield * feeder * (1 - lab_p_loi) AS good_product, lab_yield * feeder * lab_p_loi AS bad_product,
  (feeder - lab_yield * feeder) * (1 - lab_c_loi) AS good_carbon, (feeder - lab_yield * feeder) * lab_c_loi AS bad_carbon
FROM sess"""


PREPARE_OPERATIONS_SQL = _prepare_sql()


def _explore_sql() -> str:
    nn = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in EXPORT_DOUBLES)
    filled = ", ".join(f"{_ff(c, 'row_no')} AS {c}" for c in ("ts", *EXPORT_DOUBLES))
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ("ts", *EXPORT_DOUBLES))
    union = "\n  UNION ALL ".join(f"SELECT asset_id, '{c}' AS \"column\", {c} AS v FROM complete" for c in EXPORT_DOUBLES)
    return f"""WITH lines AS (
  SELECT asset_id, row_no, ts, {nn} FROM separator_log QUALIFY row_number() OVER (PARTITION BY asset_id, row_no ORDER BY ts NULLS LAST) = 1
), filled AS (SELECT asset_id, row_no, {filled} FROM lines),
runs AS (
  SELECT asset_id, 1 + count(*) FILTER (WHERE ts > prev + INTERVAL {RUN_GAP_S} SECOND) AS runs
  FROM (SELECT asset_id, ts, lag(ts) OVER (PARTITION BY asset_id ORDER BY row_no) AS prev FROM filled) WHERE ts IS NOT NULL GROUP BY 1
), complete AS (SELECT * FROM filled WHERE {complete}),
long AS (
  {union}
)
SELECT asset_id, "column", count(*) AS rows, count(DISTINCT v) AS "distinct", count(*) FILTER (WHERE v = 0) AS zeros,
  avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max, any_value(runs.runs) AS runs
FROM long LEFT JOIN runs USING (asset_id) GROUP BY asset_id, "column\""""


EXPLORE_OPERATIONS_SQL = _explore_sql()
