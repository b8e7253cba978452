"""Fleet reports: the best lag spec per asset, repaired lab labels and the daily production balance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MICROS, micros, percent_as_fraction
from ..operators import scan
from ..session import stage
from ..sources.tables import read_table
from . import alignment, sweep
from . import telemetry as T

#: Scores this close to the best one tie with it.
TIE = 1e-9
#: Labs that hold fractions; the fineness labs do not.
FRACTION_LABS = ("lab_yield", "lab_p_loi", "lab_c_loi", "lab_f_loi", "lab_pc_loi")


def utc_day(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def sweep_report(sweeps: Mapping[str, DataFrame], keys: Sequence[str] = ("asset_id",)) -> DataFrame:
    """Per asset and target, the sensor, lag and window with the best score.

    ``sweeps`` maps a target to its lag and window sweep.  Ties go to the
    alphabetically first sensor, then the smaller lag and window.  An asset
    without any score for a target has no row for it.
    """
    by = [*keys, "target"]
    scored = reduce(DataFrame.unionByName, [s.where("abs_corr is not null").withColumn("target", F.lit(t)) for t, s in sweeps.items()])
    best = scored.groupBy(*by).agg(F.max("abs_corr").alias("_best"))
    near = scored.join(best, by).where(F.col("_best") - F.col("abs_corr") < TIE)
    first = near.groupBy(*by).agg(F.min(F.struct("feature", "lag", "window", "abs_corr", "n")).alias("_f"))
    return first.select(*by, "_f.feature", "_f.lag", F.col("_f.window").alias("window_s"), F.col("_f.abs_corr").alias("value"), "_f.n")


def sweep_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best lag spec per asset for product yield and product LOI."""
    return sweep_report({t: sweep.sweep_from(spark, folder, t) for t in T.TARGETS})


def repair_labels(telemetry: DataFrame, labs: Sequence[str] = FRACTION_LABS) -> DataFrame:
    """One row per lab value: as recorded, and as a fraction where a percent was entered."""
    long = telemetry.unpivot(["asset_id", "ts"], list(labs), "lab", "recorded").where("recorded is not null")
    return long.select("asset_id", "ts", "lab", "recorded", percent_as_fraction("recorded").alias("value"), (F.col("recorded") > 1).alias("repaired"))


def repaired_labels_from(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired labels for training (a lasting table)."""
    return stage(spark, "repaired-labels", T.table_inputs(folder), lambda: repair_labels(T.telemetry_from(spark, folder)), lasting=True)


def label_repairs_from(spark: SparkSession, folder: str) -> DataFrame:
    """How many values were repaired, per asset and lab (a stage table)."""

    def build():
        return repaired_labels_from(spark, folder).groupBy("asset_id", "lab").agg(F.count("*").alias("labels"), F.count_if("repaired").alias("repaired"))

    return stage(spark, "label-repairs", T.table_inputs(folder), build)


def yield_label_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fraction lab value, with percents rescaled; :func:`label_repairs_from` has the counts."""
    label_repairs_from(spark, folder)
    return repaired_labels_from(spark, folder)


def daily_production_balance(clean: DataFrame, separators: DataFrame) -> DataFrame:
    """Tonnes fed, and split into product and carbon by the next lab yield, per asset and UTC day.

    A row lasts until the next row of its session.  The feeder reads tonnes
    per hour times ten.  Rows without a later sample in the session count as
    fed but not as sampled.  An asset that ``separators`` does not list has no
    site; of several sites for one asset the alphabetically first counts.
    """
    run = scan.by_time(("asset_id", "session_id"), "ts")
    d = clean.select("asset_id", "session_id", "ts", "feeder", "lab_yield")
    d = scan.with_neighbour(d, run, {"_next": micros("ts")}, reverse=True)
    d = scan.running_last(d, run, {"_label": "lab_yield"}, reverse=True)
    hours = F.coalesce(F.col("_next") - micros("ts"), F.lit(0)) / F.lit(3600.0 * MICROS)
    d = d.select("asset_id", utc_day("ts").alias("day"), hours.alias("h"), (F.col("feeder") / 10 * hours).alias("feed"), percent_as_fraction("_label").alias("y"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    days = d.groupBy("asset_id", "day").agg(
        total("h").alias("run_hours"),
        total("feed").alias("feed_t"),
        total(F.when(F.col("y").isNotNull(), F.col("feed"))).alias("sampled_feed_t"),
        total(F.col("y") * F.col("feed")).alias("product_t"),
    )
    sites = separators.groupBy("asset_id").agg(F.min("site_code").alias("site_code"))
    return days.join(sites, "asset_id", "left").select(
        "asset_id", "day", "site_code", "run_hours", "feed_t", "sampled_feed_t", "product_t", (F.col("sampled_feed_t") - F.col("product_t")).alias("carbon_t")
    )


def daily_production_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """The production balance of every separator and day."""
    return daily_production_balance(T.clean_from(spark, folder), read_table(spark, folder, "separators"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

SWEEP_REPORT_SQL = f"""WITH scored AS (
  SELECT 'lab_yield' AS target, * FROM ({sweep.LAG_WINDOW_SWEEP_SQL}) UNION ALL SELECT 'lab_p_loi', * FROM ({sweep.LAG_WINDOW_SWEEP_LOI_SQL})
), near AS (
  SELECT *, max(abs_corr) OVER (PARTITION BY asset_id, target) - abs_corr AS off FROM scored WHERE abs_corr IS NOT NULL
)
SELECT asset_id, target, feature, lag, "window" AS window_s, abs_corr AS value, n FROM near WHERE off < 1e-9
QUALIFY row_number() OVER (PARTITION BY asset_id, target ORDER BY feature, lag, "window") = 1"""

YIELD_LABEL_REPAIR_SQL = f"""WITH {T.LOAD_TELEMETRY_CTE}, long AS (
  {" UNION ALL ".join(f"SELECT asset_id, ts, '{c}' AS lab, {c} AS recorded FROM loaded" for c in FRACTION_LABS)}
)
SELECT *, CASE WHEN recorded > 1 THEN recorded / 100 ELSE recorded END AS value, recorded > 1 AS repaired FROM long WHERE recorded IS NOT NULL"""

DAILY_PRODUCTION_BALANCE_SQL = f"""WITH {alignment.ASOF_NEXT_SAMPLE_CTE}, lasting AS (
  SELECT asset_id, CAST(ts AS DATE) AS day, feeder / 10 AS rate, CASE WHEN label > 1 THEN label / 100 ELSE label END AS y,
    coalesce(epoch_us(lead(ts) OVER (PARTITION BY asset_id, session_id ORDER BY ts)) - epoch_us(ts), 0) / 3.6e9 AS h
  FROM next_sample
), days AS (
  SELECT asset_id, day, sum(h) AS run_hours, sum(rate * h) AS feed_t, coalesce(sum(rate * h) FILTER (WHERE y IS NOT NULL), 0) AS sampled_feed_t,
    coalesce(sum(y * rate * h), 0) AS product_t
  FROM lasting GROUP BY asset_id, day
), sites AS (SELECT asset_id, min(site_code) AS site_code FROM separators GROUP BY asset_id)
SELECT asset_id, day, site_code, run_hours, feed_t, sampled_feed_t, product_t, sampled_feed_t - product_t AS carbon_t
FROM days LEFT JOIN sites USING (asset_id)"""
