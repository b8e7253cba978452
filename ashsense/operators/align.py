"""Aligning frequent sensor rows with rare lab samples.

A lab result describes the material that passed the sensors shortly
before it was taken.  These operators give each row its next sample in the
session, number the *sample periods* (the rows leading up to and including
a sample) and aggregate features over a look-back window per period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import seconds_between
from . import ordered, scan

AGGREGATES = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "median": F.median,
}


def next_sample(
    df: DataFrame,
    target: str,
    keys: Sequence[str] = ("asset_id", "session_id"),
    ts: str = "ts",
    label: str = "label",
) -> DataFrame:
    """Each row's next sample in its run: ``sample_ts``, ``label`` and ``countdown`` seconds.

    The sample of a row is the first row at or after it whose target is
    present; rows with none later in the run are dropped.  A backward fill,
    done as a reverse distributed scan.
    """
    d = ordered.backward_fill(df, keys, {"sample_ts": F.when(F.col(target).isNotNull(), F.col(ts)), label: F.col(target)}, ts)
    d = d.where(F.col("sample_ts").isNotNull())
    return d.withColumn("countdown", seconds_between(ts, "sample_ts"))


def number_periods(df: DataFrame, keys: Sequence[str] = ("asset_id",), ts: str = "ts", name: str = "period_no") -> DataFrame:
    """1-based period ids that step wherever the countdown rises above the previous row's.

    Runs across sessions, so a sample right after another kept sample row
    shares its period.
    """
    o = scan.by_time(tuple(keys), ts)
    return scan.count_steps(df, o, name, {"c": F.col("countdown")}, lambda prev, cur: cur["c"] > prev["c"])


def number_samples(df: DataFrame, keys: Sequence[str] = ("asset_id",), ts: str = "ts", name: str = "period_sample") -> DataFrame:
    """1-based rank of each row's sample time among the asset's distinct sample times.

    Sample rows (countdown 0) carry each distinct sample time exactly once, so
    a row's sample comes right after all samples before the row.
    """
    taken = F.when(F.col(ts) == F.col("sample_ts"), 1).otherwise(0)
    d = scan.running_sum(df, scan.by_time(tuple(keys), ts), {name: taken})
    return d.withColumn(name, (F.col(name) + 1 - taken).cast("long"))


def period_means(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ("asset_id",), period: str = "period_no") -> DataFrame:
    """Mean of each feature per period, named ``<feature>_mean``, with the period's row count."""
    return df.groupBy(*keys, period).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(f).alias(f"{f}_mean") for f in features])


def spec_aggregates(spec: Sequence[Mapping], source: Mapping[str, str] | None = None, countdown: str = "countdown") -> list[Column]:
    """One conditional aggregate per spec line: its aggregate of its sensor over its look-back window.

    ``spec`` lines carry ``feature``, ``name``, ``agg`` and ``window`` (10 s
    steps).  ``source`` maps a feature to the column holding its sensor's values.
    """
    out = []
    seen = set()
    for line in spec:
        feat = line["feature"]
        if feat in seen:
            continue
        seen.add(feat)
        fn = AGGREGATES.get(line["agg"])
        if fn is None:
            raise ValueError(f"unknown aggregate {line['agg']!r} in {feat!r}")
        column = (source or {}).get(feat, line["name"])
        window_s = 10 * int(line["window"])
        out.append(fn(F.when(F.col(countdown) <= F.lit(float(window_s)), F.col(column))).alias(feat))
    return out


def lookback_agg(df: DataFrame, spec: Sequence[Mapping], keys: Sequence[str] = ("asset_id",), period: str = "period_no") -> DataFrame:
    """Per period, each spec feature's aggregate over the rows within its window before the sample."""
    return df.groupBy(*keys, period).agg(*spec_aggregates(spec))


def distinct_period_labels(df: DataFrame, keys: Sequence[str] = ("asset_id",), period: str = "period_no", label: str = "label") -> DataFrame:
    """Distinct (period, label) pairs; a merged period may carry two labels."""
    return df.select(*keys, period, label).distinct()


def first_per_period(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("asset_id",), period: str = "period_no", ts: str = "ts") -> DataFrame:
    """Each period's earliest row (its ``ts`` is the period's start)."""
    packed = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(ts)).alias("_first")
    d = df.groupBy(*keys, period).agg(packed)
    return d.select(*keys, period, *[F.col("_first").getField(c).alias(c) for c in cols])


def attach_period_stats(df: DataFrame, stats: Mapping[str, Column], keys: Sequence[str] = ("asset_id",), period: str = "period_no") -> DataFrame:
    """Copy per-period aggregates onto every row of the period (aggregate, then join back)."""
    agg = df.groupBy(*keys, period).agg(*[c.alias(n) for n, c in stats.items()])
    return df.join(agg, on=[*keys, period], how="left")


def filter_lookback(df: DataFrame, seconds: float, countdown: str = "countdown") -> DataFrame:
    """Rows within ``seconds`` before their sample; sample rows always stay."""
    return df.where(F.col(countdown) <= F.lit(float(seconds)))
