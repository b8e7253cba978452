"""How the yield soft sensor would have done if it had been retrained every night.

A one-component PLS model, its errors included, depends on the rows only
through their counts, means and cross-products.  So one aggregate per asset and
day is all that reads the rows.  What follows adds up days in order, on one
small row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import percent_as_fraction
from ..ml import pls
from . import models
from . import telemetry as T
from .reports import utc_day


def _slopes(n: int, cross: np.ndarray, varies: np.ndarray) -> np.ndarray | None:
    """Slopes per sensor of the one-component model, or None if there is no direction to fit."""
    p = len(cross) - 1
    use = varies[:p]
    if n < 2 or not varies[p] or not use.any():
        return None
    scale = np.where(use, np.sqrt(np.diag(cross)[:p] / (n - 1)), 1.0)
    zy = np.where(use, cross[:p, p] / scale, 0.0)
    zz = np.where(np.outer(use, use), cross[:p, :p] / np.outer(scale, scale), 0.0)
    spread = zy @ zz @ zy
    return zy * (zy @ zy) / spread / scale if spread > 0 else None


def nightly_backtest(rows: DataFrame, features: Sequence[str], target: str, key: str = "asset_id") -> DataFrame:
    """Each day's samples predicted by the model of all earlier days.

    ``rows`` has ``key``, ``ts``, ``target`` and ``features``, none null.  One
    row per asset and UTC day: ``n_train`` earlier rows, ``samples`` of the
    day, and ``rmse`` and ``bias`` of prediction minus target, null where the
    earlier rows give no model.  A sensor that was constant so far has no weight.
    """
    p = len(features)

    def walk(sums: pd.DataFrame) -> pd.DataFrame:
        n, mean, cross = 0, np.zeros(p + 1), np.zeros((p + 1, p + 1))
        low, high = np.full(p + 1, np.inf), np.full(p + 1, -np.inf)
        out = []
        for day, parts in sums.groupby("day"):
            today = pls.Moments.total(parts["moments"], p + 1)
            m, off = today.n, today.mean - mean
            slopes = _slopes(n, cross, high > low)
            rmse = bias = np.nan
            if slopes is not None:
                error = np.append(slopes, -1.0)
                bias = error @ off
                rmse = np.sqrt(max(0.0, error @ today.cross @ error) / m + bias**2)
            out.append((sums[key].iloc[0], day, n, m, rmse, bias))
            cross += today.cross + np.outer(off, off) * (n * m / (n + m))
            mean += off * (m / (n + m))
            n += m
            low, high = np.minimum(low, today.low), np.maximum(high, today.high)
        return pd.DataFrame(out, columns=[key, "day", "n_train", "samples", "rmse", "bias"])

    dated = rows.select(key, utc_day("ts").alias("day"), target, *features)
    return pls.moments(dated, (key, "day"), features, target).groupBy(key).applyInPandas(walk, f"{key} long, day date, n_train long, samples long, rmse double, bias double")


def nightly_retrain_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest of the one-component yield model; yields entered as percents count as fractions."""
    rows = models.training_rows(T.clean_from(spark, folder)).withColumn(models.TARGET, percent_as_fraction(models.TARGET))
    return nightly_backtest(rows, models.FEATURES, models.TARGET)
