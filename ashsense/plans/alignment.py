"""Sample alignment and training-set jobs.

Clean rows are aligned with the next lab yield sample of their session,
sample periods are numbered, and per-period look-back aggregates of lagged
sensors become one training row per sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import align, ordered, scan
from ..session import stage
from ..sources import metadata
from ..sources.tables import read_table, table_path
from . import telemetry as T

TARGET = "lab_yield"
PERIOD_COLUMNS = ("asset_id", "ts", "sample_ts", "countdown", "period_no", "period_sample")


def _inputs(folder: str, spec: bool = False) -> tuple[str, ...]:
    names = ("separator_log", "tag_map", "tag_catalog") + (("lag_spec",) if spec else ())
    return tuple(table_path(folder, t) for t in names)


def sample_periods(clean: DataFrame, target: str = TARGET) -> DataFrame:
    """Clean rows aligned with their next sample, with both period numberings.

    ``period_no`` follows the countdown rule (a sample right after another
    kept sample row shares its period, across sessions); ``period_sample``
    gives every distinct sample its own period.
    """
    d = align.next_sample(clean, target)
    d = align.number_periods(d)
    return align.number_samples(d)


def periods_from(spark: SparkSession, folder: str, target: str = TARGET) -> DataFrame:
    """Aligned and numbered clean rows, with the clean columns (a stage table)."""
    return stage(spark, f"periods-{target}", _inputs(folder), lambda: sample_periods(T.clean_hours(spark, folder), target).drop(scan.HOUR))


def spec_from(spark: SparkSession, folder: str, target: str = TARGET) -> list[dict]:
    """The usable lag-spec lines of a target, best first."""
    return metadata.spec_lines(read_table(spark, folder, "lag_spec"), target)


def asof_next_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row with its session's next lab yield sample and the seconds until it."""
    d = align.next_sample(T.clean_hours(spark, folder).select("asset_id", scan.HOUR, "session_id", "ts", TARGET), TARGET)
    return d.select("asset_id", "ts", "session_id", "sample_ts", "label", "countdown")


def number_sample_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sample period numbers by the countdown rule and by distinct sample."""
    return periods_from(spark, folder).select(*PERIOD_COLUMNS)


MEAN_SENSORS = T.KEY_SENSORS


def period_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each key sensor over each sample period, with the period's row count."""
    d = align.period_means(periods_from(spark, folder), list(MEAN_SENSORS))
    return d.select("asset_id", "period_no", "rows", *[f"{f}_mean" for f in MEAN_SENSORS])


def lookback_agg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each spec feature's aggregate over its own look-back window, per period."""
    spec = spec_from(spark, folder)
    d = align.lookback_agg(periods_from(spark, folder), spec)
    return d.select("asset_id", "period_no", *_unique([s["feature"] for s in spec]))


def _unique(xs: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for x in xs:
        if x not in seen:
            seen.append(x)
    return seen


def distinct_period_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of each sample period."""
    return align.distinct_period_labels(periods_from(spark, folder)).select("asset_id", "period_no", "label")


def first_per_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of each sample period."""
    d = align.first_per_period(periods_from(spark, folder), ["ts", "sample_ts", "countdown"])
    return d.select("asset_id", "period_no", "ts", "sample_ts", "countdown")


def attach_period_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with its period's mean belt speed."""
    d = align.attach_period_stats(periods_from(spark, folder), {"speed_period_mean": F.avg("speed")})
    return d.select("asset_id", "ts", "period_no", "speed", "speed_period_mean")


def filter_lookback_job(spark: SparkSession, folder: str, seconds: float = 300) -> DataFrame:
    """Rows within five minutes before their sample."""
    return align.filter_lookback(periods_from(spark, folder).select(*PERIOD_COLUMNS), seconds)


def lag_features(
    clean: DataFrame, lags: Mapping[str, int], suffix: str = "_lag", keys: Sequence[str] = ("asset_id", "session_id")
) -> DataFrame:
    """Delay each sensor by its own number of rows within the session (halo windows over run positions)."""
    d = ordered.run_position(clean, keys, "ts", "_rp")
    d = ordered.shift_rows(d, keys, "_rp", {f"{name}{suffix}": (name, lag) for name, lag in lags.items()})
    return d.drop("_rp")


def spec_lags(spec: Sequence[Mapping]) -> dict[str, int]:
    """Sensor name to lag rows, the first spec line of a sensor winning."""
    out: dict[str, int] = {}
    for line in spec:
        out.setdefault(line["name"], int(line["lag"]))
    return out


def lag_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each spec sensor delayed by its spec lag within the session."""
    lags = spec_lags(spec_from(spark, folder))
    c = T.clean_hours(spark, folder).select("asset_id", scan.HOUR, "session_id", "ts", *lags)
    d = lag_features(c, lags)
    return d.select("asset_id", "ts", "session_id", *[f"{n}_lag" for n in lags])


def build_training_set(
    clean: DataFrame,
    spec: Sequence[Mapping],
    target: str = TARGET,
    const_lag: int | None = None,
    const_window: int | None = None,
    keys: Sequence[str] = ("asset_id",),
) -> DataFrame:
    """One training row per sample period from lagged, window-aggregated spec features.

    Rows are projected to the spec sensors and the target first, aligned
    with their next sample, numbered into periods, and each feature's sensor is
    delayed by that feature's lag within the session.  Rows with a missing
    delayed value are dropped; each spec feature becomes its aggregate over
    the period's rows within its window; each period keeps its earliest
    row, and rows with any missing value are dropped.
    """
    lines = [dict(s) for s in spec]
    if const_window is not None:
        for s in lines:
            s["window"] = const_window
    delayed: dict[str, tuple[str, int]] = {}
    for s in lines:
        delayed.setdefault(s["feature"], (s["name"], int(s["lag"]) if const_lag is None else const_lag))
    features = list(delayed)
    # one column per sensor and lag, however many features use it
    columns = {(name, lag): f"{name}_lag{lag}" for name, lag in delayed.values()}
    hour = [c for c in clean.columns if c == scan.HOUR]
    base = clean.select(*keys, *hour, "session_id", "ts", *_unique([name for name, _ in delayed.values()]), target)
    d = align.next_sample(base, target, keys=(*keys, "session_id"))
    d = align.number_periods(d, keys)
    d = ordered.run_position(d, (*keys, "session_id"), "ts", "_rp")
    d = ordered.shift_rows(d, (*keys, "session_id"), "_rp", {column: shift for shift, column in columns.items()})
    d = d.na.drop(subset=list(columns.values()))
    aggs = align.spec_aggregates(lines, source={f: columns[shift] for f, shift in delayed.items()})
    first = F.min_by(F.struct("ts", "sample_ts", "countdown", "session_id", F.col("label").alias(target)), F.col("ts")).alias("_first")
    per = d.groupBy(*keys, "period_no").agg(first, *aggs)
    out = per.select(*keys, "period_no", "_first.*", *features)
    return out.na.drop()


def training_set_from(spark: SparkSession, folder: str, target: str = TARGET) -> DataFrame:
    """Training rows of a target from the tables in ``folder`` (a stage table)."""

    def build():
        spec = spec_from(spark, folder, target)
        return build_training_set(T.clean_hours(spark, folder), spec, target)

    return stage(spark, f"training-{target}", _inputs(folder, spec=True), build)


def build_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """One lab-yield training row per sample period."""
    return training_set_from(spark, folder)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the alignment jobs.

ASOF_NEXT_SAMPLE_CTE = f"""{T.CLEAN_TELEMETRY_CTE},
next_sample AS (
  SELECT *,
    first_value(CASE WHEN lab_yield IS NOT NULL THEN ts END IGNORE NULLS) OVER w AS sample_ts,
    first_value(lab_yield IGNORE NULLS) OVER w AS label
  FROM clean
  WINDOW w AS (PARTITION BY asset_id, session_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
aligned AS (
  SELECT *, (epoch_us(sample_ts) - epoch_us(ts)) / 1e6 AS countdown FROM next_sample WHERE sample_ts IS NOT NULL
),
countdown_steps AS (
  SELECT *, CASE WHEN countdown > lag(countdown) OVER (PARTITION BY asset_id ORDER BY ts) THEN 1 ELSE 0 END AS st FROM aligned
),
periods AS (
  SELECT * EXCLUDE (st),
    1 + sum(st) OVER (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_no,
    dense_rank() OVER (PARTITION BY asset_id ORDER BY sample_ts) AS period_sample
  FROM countdown_steps
)"""

ASOF_NEXT_SAMPLE_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT asset_id, ts, session_id, sample_ts, label, countdown FROM aligned"""

NUMBER_SAMPLE_PERIODS_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT asset_id, ts, sample_ts, countdown, period_no, period_sample FROM periods"""

PERIOD_MEANS_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT asset_id, period_no, count(*) AS rows, {", ".join(f"avg({f}) AS {f}_mean" for f in MEAN_SENSORS)}
FROM periods GROUP BY asset_id, period_no"""

DISTINCT_PERIOD_LABELS_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT DISTINCT asset_id, period_no, label FROM periods"""

FIRST_PER_PERIOD_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT asset_id, period_no, ts, sample_ts, countdown FROM periods
QUALIFY row_number() OVER (PARTITION BY asset_id, period_no ORDER BY ts) = 1"""

ATTACH_PERIOD_STATS_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT asset_id, ts, period_no, speed, avg(speed) OVER (PARTITION BY asset_id, period_no) AS speed_period_mean FROM periods"""

FILTER_LOOKBACK_SQL = f"""WITH {ASOF_NEXT_SAMPLE_CTE}
SELECT asset_id, ts, sample_ts, countdown, period_no, period_sample FROM periods WHERE countdown <= 300"""
