"""PLS fits against a brute-force NIPALS in NumPy, and splits and folds against direct Python versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ashsense.plans import alignment, models, splits
from ashsense.plans import series as S
from ashsense.plans import telemetry as T

from conftest import assert_same, duck

FEATS = list(T.CANDIDATE_SENSORS)


def nipals(X, y, k):
    X, y = X.copy(), y.copy()
    W, P, Q = [], [], []
    norm0 = np.linalg.norm(X.T @ y)
    for _ in range(k):
        xy = X.T @ y
        # X'y that is zero up to rounding ends the components
        if np.linalg.norm(xy) <= 1e-12 * norm0:
            break
        w = xy / np.linalg.norm(xy)
        t = X @ w
        tt = t @ t
        p, q = X.T @ t / tt, y @ t / tt
        X, y = X - np.outer(t, p), y - q * t
        W.append(w), P.append(p), Q.append(q)
    W, P = np.array(W).T, np.array(P).T
    return W @ np.linalg.solve(P.T @ W, np.array(Q))


def standardised(g):
    X = g[FEATS].to_numpy(float)
    y = g["lab_yield"].to_numpy(float)
    m, s = X.mean(0), X.std(0, ddof=1)
    s[~(s > 0)] = 1.0
    return X, y, m, s


@pytest.mark.parametrize("table_set", ["sf0001", "odd"])
def test_pls_and_one_component_scores_match_numpy(spark, table_set, request):
    folder = request.getfixturevalue(table_set)
    train = models.training_rows(T.clean_from(spark, folder)).select("asset_id", "ts", "lab_yield", *FEATS).toPandas()
    coefs = models.pls_fit_job(spark, folder).toPandas()
    hist = models.score_history_one_component_job(spark, folder).toPandas()
    for a, g in train.groupby("asset_id"):
        if len(g) < 2:
            assert (coefs.asset_id == a).sum() == 0
            continue
        X, y, m, s = standardised(g)
        Z, yc = (X - m) / s, y - y.mean()
        B = nipals(Z, yc, 3)
        got = coefs[coefs.asset_id == a].set_index("feature").loc[FEATS]
        assert got.coef_scaled.to_numpy() == pytest.approx(B, rel=1e-7, abs=1e-9)
        assert got.coef_raw.to_numpy() == pytest.approx(B / s, rel=1e-7, abs=1e-9)
        assert got.intercept.iloc[0] == pytest.approx(y.mean() - (B / s) @ m, rel=1e-7, abs=1e-9)
        w = Z.T @ yc
        w = w / np.linalg.norm(w)
        t = Z @ w
        pred = y.mean() + (t @ yc) / (t @ t) * t
        h = hist[hist.asset_id == a].set_index("ts").loc[g.ts]
        assert h.prediction.to_numpy() == pytest.approx(pred, rel=1e-7, abs=1e-9)


def test_reload_scores_equal_direct_scores(spark, sf0001):
    a = models.score_history_one_component_job(spark, sf0001)
    b = models.reload_and_score_job(spark, sf0001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_evaluate_holdout_matches_numpy(spark, sf0001):
    train = models.training_rows(T.clean_from(spark, sf0001)).select("asset_id", "ts", "lab_yield", *FEATS).toPandas()
    got = {r["asset_id"]: r for r in models.evaluate_holdout_job(spark, sf0001).collect()}
    for a, g in train.groupby("asset_id"):
        g = g.sort_values("ts")
        cut = math.floor(0.75 * len(g))
        fit, test = g.iloc[:cut], g.iloc[cut:]
        if len(test) == 0:
            continue
        r = got[a]
        assert (r["n_train"], r["m"]) == (cut, len(test))
        if cut < 2:
            continue
        X, y, m, s = standardised(fit)
        Z, yc = (X - m) / s, y - y.mean()
        w = Z.T @ yc
        w = w / np.linalg.norm(w)
        t = Z @ w
        pred = y.mean() + (t @ yc) / (t @ t) * (((test[FEATS].to_numpy(float) - m) / s) @ w)
        truth = test["lab_yield"].to_numpy(float)
        sse = ((truth - pred) ** 2).sum()
        sst = ((truth - truth.mean()) ** 2).sum()
        assert r["rmse"] == pytest.approx(math.sqrt(sse / len(test)), rel=1e-7)
        if sst > 1e-15:
            assert r["r2"] == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-9)
        assert r["lo"] == pytest.approx(min(truth.min(), pred.min()))
        assert r["hi"] == pytest.approx(max(truth.max(), pred.max()))


def test_split_chronological_and_folds(spark, sf001):
    rows = alignment.training_set_from(spark, sf001).select("asset_id", "period_no", "ts").toPandas()
    split = splits.split_chronological_job(spark, sf001)
    got = {(r["asset_id"], r["period_no"]): r["part"] for r in split.collect()}
    want = {}
    for a, g in rows.groupby("asset_id"):
        g = g.sort_values(["ts", "period_no"])
        cut = math.floor(0.75 * len(g))
        for i, p in enumerate(g.period_no):
            want[(a, p)] = "train" if i < cut else "test"
    assert got == want
    # small test blocks so that every asset of the small tables has folds
    folds = splits.time_series_folds(split, folds=2, test_size=5).collect()
    expect = set()
    for a, g in rows.groupby("asset_id"):
        g = g.sort_values(["ts", "period_no"])
        tr = [p for p in g.period_no if want[(a, p)] == "train"]
        if len(tr) <= 10:
            continue
        for f in (1, 2):
            start = len(tr) - (3 - f) * 5
            for i, p in enumerate(tr):
                if i < start + 5:
                    expect.add((a, f, p, "train" if i < start else "test"))
    assert {tuple(r) for r in folds} == expect


@pytest.mark.parametrize("table_set", ["sf0001", "odd"])
def test_kfold_matches_expected_sql(spark, table_set, request):
    folder = request.getfixturevalue(table_set)
    assert_same(splits.kfold_job(spark, folder), duck(folder), splits.KFOLD_SQL)


def test_split_random_is_exact_and_stable(spark, sf001):
    a = splits.split_random_job(spark, sf001)
    counts = {r["asset_id"]: r["n"] for r in S.row_position_job(spark, sf001).select("asset_id", "n").distinct().collect()}
    tests = {r["asset_id"]: r["c"] for r in a.where("part = 'test'").groupBy("asset_id").count().withColumnRenamed("count", "c").collect()}
    assert all(tests.get(k, 0) == math.ceil(0.33 * n) for k, n in counts.items())
    b = splits.split_random(S.row_position_job(spark, sf001).repartition(3))
    assert a.exceptAll(b).count() == 0


def test_forest_importances_are_shares(spark, sf0001):
    d = models.rf_importance_job(spark, sf0001).toPandas()
    for _, g in d.groupby("asset_id"):
        assert len(g) == len(FEATS)
        assert (g.importance >= 0).all()
        assert g.importance.sum() == pytest.approx(1.0) or g.importance.sum() == 0
        assert sorted(g["rank"]) == list(range(1, len(FEATS) + 1))


def test_holdout_error_relative_to_the_feed(spark, sf0001):
    from pyspark.sql import functions as F

    rows = models.training_rows(models._clean(spark, sf0001))
    half = models.evaluate_ratio(rows.withColumn("feed", F.lit(2.0)), "feed").collect()
    whole = {r.asset_id: r for r in models.evaluate_holdout(rows).collect()}
    assert half
    for r in half:
        w = whole[r.asset_id]
        assert r.n_ratio == w.m and r.r2 == pytest.approx(w.r2)
        assert r.rmse_ratio == pytest.approx(w.rmse / 2) if w.rmse is not None else r.rmse_ratio is None
    assert all(r.n_ratio == 0 and r.rmse_ratio is None for r in models.evaluate_ratio(rows.withColumn("feed", F.lit(0.0)), "feed").collect())
