"""Forests for many assets at once, and models with sensors that don't vary, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ashsense.ml import forest
from ashsense.plans import models

FEATURES = ("a", "b", "c", "d")


def fleet(assets: int, rows: int, seed: int = 1):
    """Rows whose label follows one sensor in steps: ``a`` for even assets, ``c`` for odd ones."""
    pick = np.random.default_rng(seed)
    for asset in range(assets):
        x = pick.normal(size=(rows, 4)).round(3)
        y = np.where(x[:, 2 * (asset % 2)] > 0.3, 2.0, 0.0) + 0.3 * (x[:, 1] > 0) + pick.normal(0, 0.1, rows)
        for i in range(rows):
            yield asset, i, float(y[i]), *map(float, x[i])


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(list(fleet(12, 150)), "asset_id long, ts long, lab_yield double, a double, b double, c double, d double").cache()


def test_planted_importance(spark, rows):
    lonely = spark.createDataFrame([(99, 1, 0.5, 1.0, 1.0, 1.0, 1.0), (98, 1, None, 1.0, 1.0, 1.0, 1.0)], rows.schema)
    found = {}
    for r in forest.importances(rows.union(lonely), FEATURES, trees=15, depth=4, order=["ts"]).collect():
        found.setdefault(r.asset_id, {})[r.feature] = r.importance
    assert len(found) == 14 and set(found.pop(99).values()) == {0.0} == set(found.pop(98).values())
    for asset, shares in found.items():
        assert sum(shares.values()) == pytest.approx(1)
        assert shares["ac"[asset % 2]] > 0.8 and sorted(shares, key=shares.get)[-2] == "b"


def test_rows_are_kept_once_for_all_trees(rows, monkeypatch):
    """Blocks of an asset agree with the asset as a whole, and no table grows with rows times trees."""
    written = []

    def counted(df, name):
        kept = cut(df, name)
        written.append(kept.count())
        return kept

    cut = forest.cut_lineage
    monkeypatch.setattr(forest, "cut_lineage", counted)
    found = lambda: {(r.asset_id, r.feature): r.importance for r in forest.importances(rows.where("asset_id < 3"), FEATURES, trees=20, depth=3, order=["ts"]).collect()}
    whole = found()
    assert max(written) == 3 * 150
    monkeypatch.setattr(forest, "BLOCK_ROWS", 40)
    assert found() == pytest.approx(whole)


def test_split_is_the_best_one(spark):
    pick = np.random.default_rng(4)
    state = [(int(pick.integers(2)), int(pick.integers(1, 3)), int(pick.integers(1, 4)), int(pick.integers(0, 3)), float(pick.normal()), [int(v) for v in pick.integers(0, 5, 3)]) for _ in range(400)]
    df = spark.createDataFrame(state, "asset_id long, tree int, node int, w int, y double, bins array<tinyint>")
    got = {(r.asset_id, r.tree, r.node): (r.feature, r.last, r.gain) for r in forest._splits(df, "asset_id").collect()}
    assert len(got) == 12
    for node, (feature, last, gain) in got.items():
        own = [r for r in state if r[:3] == node and r[3]]
        w, y, bins = np.array([r[3] for r in own]), np.array([r[4] for r in own]), np.array([r[5] for r in own])
        error = lambda m: (w[m] * (y[m] - np.average(y[m], weights=w[m])) ** 2).sum()
        gains = {}
        for f in range(3):
            for b in range(4):
                left = bins[:, f] <= b
                if w[left].sum() >= forest.LEAST and w[~left].sum() >= forest.LEAST:
                    gains[f, b] = error(w > 0) - error(left) - error(~left)
        assert gain == pytest.approx(max(gains.values())) == gains[feature, last]


def test_forest_predicts_unseen_rows(rows):
    train, test = rows.where("ts < 110"), rows.where("ts >= 110")
    found = forest.tune_trees(train, test, FEATURES, "lab_yield", trees=(5, 15), depths=(1, 3), order=["ts"]).collect()
    assert len(found) == 12 * 4 and all(r.m == 40 for r in found)
    assert min(r.r2 for r in found if r.depth == 3 and r.trees == 15) > 0.8


def test_sensor_constant_in_training_has_no_weight(spark):
    """A sensor stuck at one reading while the model is fitted may move later; that must not move the prediction."""
    pick = np.random.default_rng(2)
    data = [(asset, i, float(y), 0.1, float(x)) for asset in range(60) for i, (x, y) in enumerate(pick.normal(size=(17 + asset, 2)))]
    train = spark.createDataFrame(data, "asset_id long, ts long, lab_yield double, stuck double, speed double")
    model = models.fit_one_component(train, ("stuck", "speed"))
    later = train.withColumn("stuck", F.lit(0.2))
    score = lambda rows: {(r.asset_id, r.ts): r.prediction for r in models.score_one_component(rows, model, ("stuck", "speed")).collect()}
    assert score(train) == pytest.approx(score(later), rel=1e-12)
