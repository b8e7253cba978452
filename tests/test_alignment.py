"""Training sets against a plain Python version, with one sensor at two lags."""

from __future__ import annotations

import random
import statistics

import pytest

from ashsense.plans import alignment

SPEC = [
    {"feature": "speed_mean", "name": "speed", "agg": "mean", "lag": 2, "window": 4},
    {"feature": "speed_std", "name": "speed", "agg": "std", "lag": 5, "window": 6},
    {"feature": "gap_mean", "name": "gap", "agg": "mean", "lag": 0, "window": 3},
]


def expected(rows):
    """One training row per period: {(asset, period): (ts, sample_ts, yield, features)}."""
    out = {}
    for asset in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == asset), key=lambda r: r[2])
        aligned, period, before = [], 1, None
        for r in series:
            run = [q for q in series if q[1] == r[1]]
            sample = next((q for q in run if q[2] >= r[2] and q[5] is not None), None)
            if sample is None:
                continue
            countdown = sample[2] - r[2]
            period += before is not None and countdown > before
            before = countdown
            at = run.index(r)
            delayed = [run[at - s["lag"]][3 if s["name"] == "speed" else 4] if at >= s["lag"] else None for s in SPEC]
            if None not in delayed:
                aligned.append((period, r[2], sample[2], sample[5], countdown, delayed))
        for p in {a[0] for a in aligned}:
            own = [a for a in aligned if a[0] == p]
            features = []
            for i, s in enumerate(SPEC):
                values = [a[5][i] for a in own if a[4] <= 10 * s["window"]]
                if s["agg"] == "std":
                    features.append(statistics.stdev(values) if len(values) > 1 else None)
                else:
                    features.append(statistics.fmean(values) if values else None)
            if None not in features:
                out[asset, p] = (*min(own, key=lambda a: a[1])[1:4], features)
    return out


def test_each_feature_has_its_own_lag(spark):
    pick = random.Random(3)
    rows = []
    for asset in (1, 2):
        for t in range(150):
            speed = None if pick.random() < 0.03 else pick.uniform(50, 90)
            rows.append((asset, 1 + t // 60, 10 * t + (500 if t >= 60 else 0), speed, pick.uniform(1, 5), pick.random() if pick.random() < 0.08 else None))
    clean = spark.createDataFrame(rows, "asset_id long, session_id long, s long, speed double, gap double, lab_yield double")
    clean = clean.selectExpr("asset_id", "session_id", "timestamp_seconds(s) AS ts", "speed", "gap", "lab_yield")
    got = alignment.build_training_set(clean, SPEC).selectExpr("*", "unix_seconds(ts) AS t", "unix_seconds(sample_ts) AS sample_t").collect()
    want = expected(rows)
    assert len(want) > 10 and {(r.asset_id, r.period_no) for r in got} == set(want)
    for r in got:
        t, sample_t, label, features = want[r.asset_id, r.period_no]
        assert (r.t, r.sample_t, r.lab_yield) == (t, sample_t, label)
        assert [r[s["feature"]] for s in SPEC] == pytest.approx(features)
