"""Time-series operators on per-asset series, built on the distributed scans.

Each function takes the series keys (for example ``("asset_id",)`` or
``("asset_id", "session_id")``) and the unique timestamp column; none of
them partitions a window by the keys alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS, micros, seconds_between
from . import scan

DEFAULT_BUCKET_S = 3600


def time_diff(df: DataFrame, keys: Sequence[str], ts: str = "ts", name: str = "diff_s", bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Seconds since the previous row of the series; NULL on its first row."""
    o = scan.by_time(tuple(keys), ts, bucket_s)
    d = scan.with_neighbour(df, o, {"_td_prev": F.col(ts)})
    return d.withColumn(name, seconds_between("_td_prev", ts)).drop("_td_prev")


def forward_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts", bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Replace each column by its last non-null value at or before the row, across any gap."""
    if not cols:
        return df
    o = scan.by_time(tuple(keys), ts, bucket_s)
    d = scan.running_last(df, o, {f"_ff_{c}": F.col(c) for c in cols})
    return d.withColumns({c: F.col(f"_ff_{c}") for c in cols}).drop(*[f"_ff_{c}" for c in cols])


def backward_fill(
    df: DataFrame, keys: Sequence[str], cols: Mapping[str, str | Column], ts: str = "ts", bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Add, per output name, the first non-null value of an expression at or after the row."""
    o = scan.by_time(tuple(keys), ts, bucket_s)
    return scan.running_last(df, o, cols, reverse=True)


def sessionize_gap(
    df: DataFrame, keys: Sequence[str], gaps: Mapping[str, float], ts: str = "ts", bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """1-based run ids that step wherever the time since the previous row exceeds a gap.

    ``gaps`` maps each output column to its gap in seconds; a step of
    exactly the gap does not split.
    """
    o = scan.by_time(tuple(keys), ts, bucket_s)
    d = scan.with_neighbour(df, o, {"_sg_prev": micros(ts)})
    d = d.withColumn("_sg_dt", micros(ts) - F.col("_sg_prev"))
    d = scan.running_sum(d, o, {name: F.when(F.col("_sg_dt") > F.lit(int(g * MICROS)), 1).otherwise(0) for name, g in gaps.items()})
    return d.withColumns({name: (F.col(name) + 1).cast("long") for name in gaps}).drop("_sg_prev", "_sg_dt")


def sessionize_reset(
    df: DataFrame, keys: Sequence[str], counter: str, name: str = "cycle_id", ts: str = "ts", bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """1-based cycle ids that step wherever a counter is below its previous value."""
    o = scan.by_time(tuple(keys), ts, bucket_s)
    return scan.count_steps(df, o, name, {"c": F.col(counter)}, lambda prev, cur: cur["c"] < prev["c"])


def starts_cadence(df: DataFrame, keys: Sequence[str], ts: str = "ts", step_s: int = 60, ahead: int = 3, name: str = "starts", bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Add whether the next ``ahead`` rows lie exactly ``step_s``, ``2 * step_s``, ... seconds later.

    The last rows of a bucket also look at the first times of the next one.
    """
    if ahead * step_s > bucket_s:
        raise ValueError("reach exceeds the bucket width")
    us, width, step = micros(ts), F.lit(bucket_s * MICROS), step_s * MICROS
    d = scan.in_buckets(df, scan.by_time(tuple(keys), ts, bucket_s))
    early = d.where(us - F.col(scan.BUCKET) * width < F.lit(ahead * step))
    early = early.groupBy(*keys, scan.BUCKET).agg(F.slice(F.sort_array(F.collect_list(us)), 1, ahead).alias("_sc_next"))
    d = d.join(early.withColumn(scan.BUCKET, F.col(scan.BUCKET) - 1), on=[*keys, scan.BUCKET], how="left")
    w = Window.partitionBy(*keys, scan.BUCKET).orderBy(ts)
    here = [f"_sc_{k}" for k in range(1, ahead + 1)]
    d = d.withColumns({c: F.lead(us, k).over(w) for k, c in enumerate(here, 1)})
    left = sum((F.col(c).isNotNull().cast("int") for c in here), F.lit(0))
    later = [F.coalesce(F.col(c), F.when(left < k, F.get("_sc_next", F.lit(k - 1) - left))) == us + F.lit(k * step) for k, c in enumerate(here, 1)]
    return d.withColumn(name, F.coalesce(reduce(and_, later), F.lit(False))).drop(scan.BUCKET, "_sc_next", *here)


def detect_cadence(df: DataFrame, keys: Sequence[str], ts: str = "ts", step_s: int = 60, ahead: int = 3, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Rows whose next ``ahead`` rows lie exactly ``step_s``, ``2 * step_s``, ... seconds later."""
    return starts_cadence(df, keys, ts, step_s, ahead, "_starts", bucket_s).where("_starts").drop("_starts")


def add_position(df: DataFrame, keys: Sequence[str], ts: str = "ts", name: str = "pos", bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Dense 0-based position in time order within the series."""
    return scan.add_position(df, scan.by_time(tuple(keys), ts, bucket_s), name)


def shift_rows(df: DataFrame, keys: Sequence[str], pos: str, shifts: Mapping[str, tuple[str | Column, int]]) -> DataFrame:
    """Values from a fixed number of rows away within the series: positive offsets look back, negative ahead.

    ``shifts`` maps output names to (expression, offset); ``pos`` is the
    dense position within ``keys``.  NULL where the other row does not exist.
    """
    before = max([o for _, o in shifts.values() if o > 0], default=0)
    after = max([-o for _, o in shifts.values() if o < 0], default=0)

    def cols(w):
        out = {}
        for name, (expr, off) in shifts.items():
            e = F.col(expr) if isinstance(expr, str) else expr
            out[name] = F.lag(e, off).over(w) if off >= 0 else F.lead(e, -off).over(w)
        return out

    return scan.rows_window(df, tuple(keys), pos, cols, before=before, after=after)


def rolling_mean(df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], n: int, full_suffix: str | None = "_full") -> DataFrame:
    """Trailing mean over the row and up to ``n - 1`` rows before it in the series, skipping nulls.

    With ``full_suffix`` a second set of columns is added that is NULL
    unless all ``n`` rows exist and are non-null.
    """

    def out(w):
        frame = w.rowsBetween(-(n - 1), 0)
        res = {c: F.avg(F.col(c)).over(frame) for c in cols}
        if full_suffix:
            res.update({c + full_suffix: F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame)) for c in cols})
        return res

    return scan.rows_window(df, tuple(keys), pos, out, before=n - 1)


def run_position(df: DataFrame, keys: Sequence[str], ts: str = "ts", name: str = "run_pos", bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Dense 0-based position within each run (``keys`` include the run id)."""
    return scan.add_position(df, scan.by_time(tuple(keys), ts, bucket_s), name)


def dedup_keep_last(df: DataFrame, keys: Sequence[str], priority: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest priority tuple.

    Whole rows are sorted once, after they were dealt by the fine-grained key.
    """
    w = Window.partitionBy(*keys).orderBy(*priority)
    return df.withColumn("_dk", F.lead(F.lit(1)).over(w)).where(F.col("_dk").isNull()).drop("_dk")
