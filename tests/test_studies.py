"""The five-fold search against direct refits, and the studies built on it, on made-up samples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_models import nipals

from ashsense.ml import crossfold
from ashsense.plans import studies
from ashsense.plans import telemetry as T

FEATURES = ("f0", "f1", "f2", "f3")


def samples(spark, sizes, seed=3):
    pick = np.random.default_rng(seed)
    rows = []
    for asset, n in enumerate(sizes):
        x = pick.normal(size=(n, 4)) * [1, 20, 0.1, 1] + [0, 5, 1, 0]
        x[:, 3] = 0.1
        y = 2 * x[:, 0] - 0.1 * x[:, 1] + 5 * x[:, 2] + pick.normal(0, 0.5, n)
        rows += [(asset, i, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "asset_id long, t int, f0 double, f1 double, f2 double, f3 double, y double")
    return rows, df.selectExpr("asset_id", "timestamp_seconds(t * 10) AS ts", *FEATURES, "y")


def refit(x, y, test_x, test_y, scaled, components):
    """R-squared on the test rows of a model fitted directly on the others."""
    mean, scale = x.mean(0), np.where(np.ptp(x, axis=0) > 0, x.std(0, ddof=1), 1.0) if scaled else np.ones(x.shape[1])
    slopes = nipals((x - mean) / scale, y - y.mean(), components) / scale
    error = test_y - y.mean() - (test_x - mean) @ slopes
    return 1 - (error**2).sum() / ((test_y - test_y.mean()) ** 2).sum()


def test_search_equals_direct_refits(spark):
    rows, df = samples(spark, [60, 47, 3, 1])
    got = {r.asset_id: r for r in crossfold.tune(studies.earliest_train(df, 0.7), FEATURES, "y").collect()}
    assert set(got) == {0, 1, 2, 3} and got[3].slopes is None and got[2].n_train == 2
    for asset in (0, 1):
        data = np.array([r[2:] for r in rows if r[0] == asset])
        x, y = data[:, :4], data[:, 4]
        cut = math.floor(0.7 * len(y))
        folds = np.array_split(np.arange(cut), 5)
        means = {}
        for scaled in (True, False):
            for c in (1, 2, 3):
                means[scaled, c] = np.mean([refit(np.delete(x[:cut], f, 0), np.delete(y[:cut], f), x[f], y[f], scaled, c) for f in folds])
        r = got[asset]
        assert r.cv_r2 == pytest.approx(max(means.values()), rel=1e-7) and means[r.scaled, r.components] == pytest.approx(r.cv_r2, rel=1e-7)
        assert (r.n_train, r.m) == (cut, len(y) - cut)
        assert r.r2 == pytest.approx(refit(x[:cut], y[:cut], x[cut:], y[cut:], r.scaled, r.components), rel=1e-7)
        assert r.slopes[3] == 0


def test_choices_of_features_share_one_pass(spark):
    _, df = samples(spark, [60, 47])
    rows = studies.earliest_train(df, 0.7).withColumn("bent", F.exp("f0"))
    found = crossfold.tune(rows, ["f0", "f1", "f2", "bent"], "y", choices={1.0: ["f0", "f1", "f2"], 2.0: ["bent", "f2"]})
    got = {(r.asset_id, r.choice): r for r in found.collect()}
    assert len(got) == 4
    for choice, features in ((1.0, ["f0", "f1", "f2"]), (2.0, ["bent", "f2"])):
        for r in crossfold.tune(rows, features, "y").collect():
            same = got[r.asset_id, choice]
            assert (same.scaled, same.components, same.slopes) == (r.scaled, r.components, pytest.approx(r.slopes))


def test_random_parts(spark):
    _, df = samples(spark, [60, 4])
    parts = {}
    for r in studies.random_train(df).collect():
        parts.setdefault(r.asset_id, []).append(r.part)
    assert parts[0].count(0) == 20 and sorted(parts[0].count(k) for k in range(1, 6)) == [8] * 5
    assert parts[1].count(0) == 2 and len(parts[1]) == 4


def test_lambda_is_chosen_without_the_later_samples(spark):
    pick = np.random.default_rng(6)
    rows = []
    for asset in range(3):
        for i in range(200):
            current, other = float(pick.uniform(0.2, 9)), float(pick.normal())
            rows.append((asset, i, current, other, float(5 + np.log(current) + 0.1 * other + pick.normal(0, 0.02))))
    rows.append((7, 1, 1.0, 1.0, None))
    df = spark.createDataFrame(rows, "asset_id long, t int, amps double, other double, loi double").selectExpr("asset_id", "timestamp_seconds(t) AS ts", "amps", "other", "loi")
    study = lambda d: {r.asset_id: r for r in studies.loi_study(d, ("amps", "other"), "loi", ("amps",)).collect()}
    found = study(df)
    assert found.pop(7)["lambda"] is None
    assert all(abs(r["lambda"]) <= 0.1 and r.r2 > 0.95 and set(r.slopes) == {"amps", "other"} for r in found.values())
    changed = study(df.withColumn("loi", F.when(F.col("ts").cast("long") >= 160, 10 - F.col("loi")).otherwise(F.col("loi"))))
    assert all(changed[a]["lambda"] == r["lambda"] and changed[a].r2 < r.r2 for a, r in found.items())


def test_yield_study_scores_the_whole_clean_history(spark, sf0001):
    d = studies.yield_same_row_study_job(spark, sf0001)
    assert d.columns == ["asset_id", "ts", "prediction", "lab_yield", "scaled", "components", "holdout_r2"]
    clean = T.clean_from(spark, sf0001)
    assert d.count() == clean.count() and d.join(clean, ["asset_id", "ts"], "left_anti").count() == 0
