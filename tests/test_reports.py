"""Fleet reports, the nightly backtest, the export reader and the operating-state tree."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from ashsense.plans import backtest, reports

from conftest import assert_same, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize("table_set", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.yield_label_repair_job, reports.YIELD_LABEL_REPAIR_SQL),
        (reports.daily_production_balance_job, reports.DAILY_PRODUCTION_BALANCE_SQL),
    ],
)
def test_reports_match_expected_sql(spark, job, sql, table_set, request):
    folder = request.getfixturevalue(table_set)
    assert_same(job(spark, folder), duck(folder), sql)


def test_sweep_report_matches_expected_sql(spark, sf0001):
    assert_same(reports.sweep_report_job(spark, sf0001), duck(sf0001), reports.SWEEP_REPORT_SQL)


def _refit(x: np.ndarray, y: np.ndarray, new: np.ndarray) -> np.ndarray | None:
    """Predictions of a one-component model fitted on ``x`` and ``y``, from the data matrix itself."""
    if len(y) < 2 or np.ptp(y) == 0:
        return None
    use = np.ptp(x, axis=0) > 0
    mean, scale = x[:, use].mean(axis=0), x[:, use].std(axis=0, ddof=1)
    z = (x[:, use] - mean) / scale
    w = z.T @ (y - y.mean())
    w /= np.linalg.norm(w)
    t = z @ w
    return y.mean() + (t @ y / (t @ t)) * ((new[:, use] - mean) / scale) @ w


def test_backtest_against_refits(spark):
    pick = np.random.default_rng(5)
    rows = []
    for asset, days in ((1, [1, 3, 5, 1, 4]), (2, [2, 2]), (3, [1])):
        for day, n in enumerate(days):
            for i in range(n):
                a, b = pick.normal(size=2)
                rows.append((asset, dt.datetime(2026, 3, 1 + day, 23, i, tzinfo=UTC), float(0.7 + 0.1 * a + 0.02 * pick.normal()), float(a), float(b), 0.1 if day < 3 else float(b)))
    got = backtest.nightly_backtest(spark.createDataFrame(rows, "asset_id long, ts timestamp, y double, a double, b double, c double"), ["a", "b", "c"], "y").collect()
    assert len(got) == 8
    for r in got:
        mine = [x for x in rows if x[0] == r.asset_id]
        past, today = (np.array([x[2:] for x in mine if test(x[1].date())]).reshape(-1, 4) for test in (lambda d: d < r.day, lambda d: d == r.day))
        want = _refit(past[:, 1:], past[:, 0], today[:, 1:])
        assert (r.n_train, r.samples) == (len(past), len(today))
        if want is None:
            assert r.rmse is None and r.bias is None
        else:
            error = want - today[:, 0]
            assert math.isclose(r.bias, error.mean(), abs_tol=1e-9) and math.isclose(r.rmse, np.sqrt((error**2).mean()), abs_tol=1e-9)
