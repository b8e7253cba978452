"""PLS tuned by k-fold search from mergeable moments.

Each part of the training rows is summed up once: counts, means and centred
cross-products.  The moments of a training set are those of its parts merged,
and a part's own moments give the squared error of any linear model on it.  So
one aggregate over the rows serves every fold, scaling and component count,
the final fit and the holdout score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import pls

FOLDS = 5

_RESULT = "scaled boolean, components int, cv_r2 double, n_train long, m long, r2 double, rmse double, intercept double, slopes array<double>"


def part_of(pos: Column, n_train: Column, folds: int = FOLDS) -> Column:
    """Contiguous parts 1 to ``folds`` of the positions below ``n_train``, the first ones longer; 0 from there on."""
    size, longer = F.floor(n_train / folds), n_train % folds
    first = longer * (size + 1)
    part = F.when(pos < first, F.floor(pos / (size + 1))).otherwise(longer + F.floor((pos - first) / F.greatest(size, F.lit(1)))) + 1
    return F.when(pos < n_train, part).otherwise(0).cast("int")


class Moments(pls.Moments):
    """Moments of the features and, last, the target, with the models that they give."""

    def candidates(self, scaled: bool, most: int) -> list[np.ndarray]:
        """Slopes of the models with 1, 2, ... components; none for a target or sensors that don't vary."""
        varies = self.high > self.low
        if self.n < 2 or not varies[-1]:
            return []
        cross = np.where(np.outer(varies, varies), self.cross, 0.0)
        scale = np.where(varies[:-1], np.sqrt(np.diag(cross)[:-1] / (self.n - 1)), 1.0) if scaled else np.ones(len(varies) - 1)
        return [slopes / scale for slopes in pls.pls1_path(cross[:-1, :-1] / np.outer(scale, scale), cross[:-1, -1] / scale, most)]

    def error(self, slopes: np.ndarray, fitted: Moments) -> tuple[float, float]:
        """R-squared (nan if the target doesn't vary) and RMSE here of a model fitted elsewhere."""
        weights = np.append(slopes, -1.0)
        squared = max(0.0, weights @ self.cross @ weights) + self.n * (weights @ (self.mean - fitted.mean)) ** 2
        return 1 - squared / self.cross[-1, -1] if self.high[-1] > self.low[-1] else np.nan, np.sqrt(squared / self.n)


def _search(parts: dict[int, Moments], most: int) -> tuple:
    """The candidate with the best mean R-squared over the parts, fitted on all of them and scored on part 0."""
    folds, holdout = [parts[k] for k in sorted(parts) if k], parts.get(0)
    found: dict[tuple, list[float]] = {}
    for k, test in enumerate(folds):
        others = folds[:k] + folds[k + 1 :]
        if others:
            train = sum(others[1:], others[0])
            for scaled in (True, False):
                for c, slopes in enumerate(train.candidates(scaled, most), 1):
                    found.setdefault((scaled, c), []).append(test.error(slopes, train)[0])
    # A candidate that some fold can't fit is no candidate; folds whose target doesn't vary have no score.
    means = {c: np.nanmean(r2) for c, r2 in found.items() if len(r2) == len(folds) and not np.all(np.isnan(r2))}
    scaled, c = min(means, key=lambda key: (-means[key], key[1], not key[0])) if means else (True, 1)
    every = sum(folds[1:], folds[0]) if folds else None
    path = every.candidates(scaled, c) if every else []
    n, m = every.n if every else 0, holdout.n if holdout else 0
    if not path:
        return None, None, None, n, m, None, None, None, None
    slopes = path[-1]
    r2, rmse = holdout.error(slopes, every) if holdout else (np.nan, np.nan)
    number = lambda x: None if np.isnan(x) else float(x)
    return scaled, len(path), number(means.get((scaled, c), np.nan)), n, m, number(r2), number(rmse), float(every.mean[-1] - slopes @ every.mean[:-1]), slopes.tolist()


def tune(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = ("asset_id",),
    most: int | None = None,
    choices: Mapping[float, Sequence[str]] | None = None,
) -> DataFrame:
    """One tuned model per group of ``keys``.

    ``rows`` has ``part`` (see :func:`part_of`; 0 is held out) and no nulls in
    features or target.  ``scaled`` and ``components`` (at most ``most``, else
    one per feature) have the best mean R-squared ``cv_r2`` over the folds.
    ``r2`` and ``rmse`` are those of the held-out rows, which have no part in
    the choice.  A group too small for any model keeps its row, with nulls.
    With ``choices``, there is one model for each ``choice`` of some of the
    features, all from the same sums.
    """
    keys, features = list(keys), list(features)
    numbered = {choice: [*map(features.index, columns), len(features)] for choice, columns in (choices or {None: features}).items()}
    chosen = [T.StructField("choice", T.DoubleType())] if choices else []
    schema = T.StructType([rows.schema[k] for k in keys] + chosen + list(T.StructType.fromDDL(_RESULT).fields))

    def per_group(sums: pd.DataFrame) -> pd.DataFrame:
        parts = {int(part): Moments.total(found, len(features) + 1) for part, found in sums.groupby("part")["moments"]}
        out = []
        for choice, at in numbered.items():
            found = _search({part: whole.of_columns(at) for part, whole in parts.items()}, most or len(at) - 1)
            out.append([*sums[keys].iloc[0], *([choice] if choices else []), *found])
        return pd.DataFrame(out, columns=schema.names)

    return pls.moments(rows, [*keys, "part"], features, target).groupBy(*keys).applyInPandas(per_group, schema)


def predicted(features: Sequence[str]) -> Column:
    """The prediction of a joined model; null where a sensor or the model is missing."""
    return sum((F.col("slopes")[i] * F.col(f) for i, f in enumerate(features)), F.col("intercept"))
