"""Profiling and correlation jobs against expected-result SQL, and the approximate statistics against exact ones."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest

from ashsense.operators import stats


def test_pair_correlations_merge_the_moments_of_all_tasks(spark):
    x, y = (lambda i: float(i * 37 % 101)), (lambda i: None if i % 3 == 0 else 1e6 + i * i % 59)
    rows = [(i % 2 or None, x(i), y(i), 0.1) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, x double, y double, c double").repartition(7)
    got = {row.g: row for row in stats.pair_correlations(df, ["g"], [("x", "y"), ("x", "c")]).collect()}
    assert set(got) == {1, None}
    for g, row in got.items():
        both = [(x(i), y(i)) for i in range(600) if (i % 2 or None) == g and y(i) is not None]
        assert row.n == [len(both), 300] and row.r[1] is None
        assert math.isclose(row.r[0], statistics.correlation(*zip(*both)), rel_tol=1e-9)


def test_exact_quantiles_on_a_large_group_use_the_bracket(spark):
    # 30 000 values in one group, more than the whole-ranking threshold, with repeats
    n = 30_000
    df = spark.range(n).selectExpr("1 AS g", "CAST(id % 7919 AS DOUBLE) * 0.5 AS value")
    got = stats.exact_quantiles(df, ["g"], "value", [0.0, 0.1, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"]).collect()[0]
    values = sorted((i % 7919) * 0.5 for i in range(n))

    def q(p):
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return values[lo] + (pos - lo) * (values[hi] - values[lo])

    assert [got[c] for c in "abcde"] == pytest.approx([q(p) for p in (0.0, 0.1, 0.5, 0.9, 1.0)])


def test_exact_quantiles_of_small_groups_beside_a_large_one(spark):
    groups = {1: [5.0], 2: [4.0, 1.0], 3: [float(i * 7 % 11) for i in range(50)], 4: [float(i * 37 % 10_007) for i in range(stats.SMALL + 1)], 5: [None]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, value double")
    got = {r.g: [r.a, r.b, r.c] for r in stats.exact_quantiles(df, ["g"], "value", [0.0, 0.25, 0.9], ["a", "b", "c"]).collect()}
    assert set(got) == {1, 2, 3, 4}
    for g, found in got.items():
        assert found == pytest.approx(np.quantile(groups[g], [0.0, 0.25, 0.9]))
