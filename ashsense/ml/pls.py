"""Partial least squares regression (PLS1) per group, from cross-product moments.

PLS1 depends on the data only through the centred cross-products of the
standardised features and the target, so the heavy work is one pass that sums
up the training rows in each task, whatever the size of a group.  The small
per-group linear algebra, on a matrix of features x features, runs in
``applyInPandas`` over the few rows of moments of a group.  The components follow the kernel form of the NIPALS
algorithm, which gives the same weights, loadings and coefficients as
deflating the data matrix.  Scoring is a plain column expression joined
with the fitted weights, so it stays in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.stats import HELD_GROUPS

# Output of a fit: one row per group and feature.
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("coef_scaled", T.DoubleType()),
        T.StructField("coef_raw", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("y_mean", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("q", T.DoubleType()),
    ]
)


class Moments:
    """Count, means, centred cross-products and ranges of some columns, for rows that were summed up together."""

    def __init__(self, n: int, mean: np.ndarray, cross: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.n, self.mean, self.cross, self.low, self.high = n, mean, cross, low, high

    @classmethod
    def of_rows(cls, x: np.ndarray) -> Moments:
        """Moments of the rows of ``x``.  Values are taken relative to the smallest, so a constant has squares of exactly 0."""
        low = x.min(axis=0)
        off = x - low
        mean = off.mean(axis=0)
        off -= mean
        return cls(len(x), low + mean, off.T @ off, low, x.max(axis=0))

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.low, self.high, self.cross[np.triu_indices(len(self.mean))]])

    @classmethod
    def total(cls, parts: Iterable[np.ndarray], width: int) -> Moments:
        """The moments of all rows behind packed ``parts`` over ``width`` columns."""
        found = []
        for part in parts:
            n, (mean, low, high), upper = int(part[0]), np.reshape(part[1 : 3 * width + 1], (3, width)), np.zeros((width, width))
            upper[np.triu_indices(width)] = part[3 * width + 1 :]
            found.append(cls(n, mean, upper + np.triu(upper, 1).T, low, high))
        return sum(found[1:], found[0])

    def __add__(self, other: Moments) -> Moments:
        n, off = self.n + other.n, other.mean - self.mean
        cross = self.cross + other.cross + np.outer(off, off) * (self.n * other.n / n)
        return type(self)(n, self.mean + off * (other.n / n), cross, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def of_columns(self, at: Sequence[int]) -> Moments:
        return type(self)(self.n, self.mean[at], self.cross[np.ix_(at, at)], self.low[at], self.high[at])


def moments(rows: DataFrame, keys: Sequence[str], features: Sequence[str], target: str) -> DataFrame:
    """Packed ``moments`` of the features and, last, the target; :meth:`Moments.total` adds up the few rows of a group.

    ``rows`` has no nulls in them; rows without a key are left out.  Rows of a
    group are brought together first, and a large group is spread over several
    tasks, so what travels are the rows themselves and a few sums per group.
    """
    keys = list(keys)
    rows = rows.na.drop(subset=keys).select(*keys, *features, target).hint("rebalance", *keys)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, Moments] = {}

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame([[*key, found.packed()] for key, found in held.items()], columns=[*keys, "moments"])

        for batch in batches:
            values = batch.iloc[:, len(keys) :].to_numpy(dtype=float)
            for key, at in batch.groupby(keys, sort=False).indices.items():
                key, found = key if isinstance(key, tuple) else (key,), Moments.of_rows(values[at])
                held[key] = held[key] + found if key in held else found
            if len(held) > HELD_GROUPS:
                yield passed_on()
                held.clear()
        if held:
            yield passed_on()

    return rows.mapInPandas(summed, T.StructType([*[rows.schema[k] for k in keys], T.StructField("moments", T.ArrayType(T.DoubleType()))]))


def matrices(found: Moments, scale_features: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cross-products of (scaled) features and with the target, means and scales; the target is the last column.

    Features with one value have no variation to scale.
    """
    p = len(found.mean) - 1
    varies = found.high[:p] > found.low[:p]
    xx = np.where(np.outer(varies, varies), found.cross[:p, :p], 0.0)
    xy = np.where(varies, found.cross[:p, p], 0.0)
    std = np.sqrt(np.diag(xx) / (found.n - 1)) if found.n > 1 else np.zeros(p)
    scale = np.where(np.isfinite(std) & (std > 0), std, 1.0) if scale_features else np.ones(p)
    return xx / np.outer(scale, scale), xy / scale, found.mean[:p], scale


def pls1_path(zz: np.ndarray, zy: np.ndarray, k: int) -> list[np.ndarray]:
    """Coefficients with 1, 2, ... components (fewer if X'y vanishes), from Z'Z and Z'y."""
    p = len(zy)
    xty = zy.copy()
    norm0 = np.linalg.norm(xty)
    rs, ps, qs, path = [], [], [], []
    for _ in range(min(k, p)):
        norm = np.linalg.norm(xty)
        if norm0 == 0 or norm <= 1e-12 * norm0:
            break
        w = xty / norm
        r = w.copy()
        for rj, pj in zip(rs, ps):
            r = r - (pj @ w) * rj
        tt = r @ zz @ r
        if tt <= 0:
            break
        pa = zz @ r / tt
        qa = (r @ xty) / tt
        xty = xty - pa * qa * tt
        rs.append(r)
        ps.append(pa)
        qs.append(qa)
        path.append(np.column_stack(rs) @ np.array(qs))
    return path


def pls1(zz: np.ndarray, zy: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients on standardised features and the first weight vector, from Z'Z and Z'y."""
    norm = np.linalg.norm(zy)
    path = pls1_path(zz, zy, k)
    return path[-1] if path else np.zeros(len(zy)), zy / norm if norm > 0 else np.full(len(zy), np.nan)


def fit(mom: DataFrame, keys: Sequence[str], features: Sequence[str], components: int) -> DataFrame:
    """One row per group and feature with means, scales, first weights and coefficients.

    Groups with fewer than two rows are left out.  ``weight`` is NULL when
    Z'y is zero (no direction to fit).  ``q`` = (w'Z'y) / (w'Z'Z w) is the
    target's loading on the first component.
    """
    keys, names = list(keys), list(features)
    schema = T.StructType([mom.schema[k] for k in keys] + list(MODEL_SCHEMA.fields))

    def per_group(parts: pd.DataFrame) -> pd.DataFrame:
        found = Moments.total(parts["moments"], len(names) + 1)
        if found.n < 2:
            return pd.DataFrame(columns=schema.names)
        zz, zy, mean, scale = matrices(found)
        b, w = pls1(zz, zy, components)
        spread, y_mean = w @ zz @ w, float(found.mean[-1])
        model = {"feature": names, "mean": mean, "scale": scale, "weight": w, "coef_scaled": b, "coef_raw": b / scale}
        model |= {"intercept": y_mean - float(b / scale @ mean), "y_mean": y_mean, "n": found.n, "q": w @ zy / spread if spread > 0 else np.nan}
        return pd.DataFrame({k: parts[k].iloc[0] for k in keys} | model)[schema.names]

    return mom.groupBy(*keys).applyInPandas(per_group, schema)


def wide_model(model: DataFrame, keys: Sequence[str], features: Sequence[str], value: str) -> DataFrame:
    """Per group, one column per feature of ``value`` (with the group's intercept, mean target and q if present)."""
    keys = list(keys)
    d = model.groupBy(*keys).pivot("feature", list(features)).agg(F.first(value))
    return d.select(*keys, *[F.col(f).alias(f"_{value}_{f}") for f in features])


def linear_score(features: Sequence[str], value: str, base: Column, factor: Column, standardise: bool) -> Column:
    """``base + factor * sum(coef * x)`` over features, with x standardised if asked; NULL if any feature is NULL."""
    total = F.lit(0.0)
    for f in features:
        x = (F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_scale_{f}") if standardise else F.col(f)
        total = total + F.col(f"_{value}_{f}") * x
    return base + factor * total


PATH_SCHEMA = T.StructType(
    [
        T.StructField("scaled", T.BooleanType()),
        T.StructField("components", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coef_scaled", T.DoubleType()),
        T.StructField("coef_raw", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)


def fit_path(mom: DataFrame, keys: Sequence[str], features: Sequence[str], max_components: int, scalings: Sequence[bool] = (True, False)) -> DataFrame:
    """Coefficients of every candidate (scaling, component count) per group, from one row of moments each.

    A component count the data cannot support (X'y already zero) is left out.
    """
    keys, names = list(keys), list(features)
    schema = T.StructType([mom.schema[k] for k in keys] + list(PATH_SCHEMA.fields))

    def per_group(parts: pd.DataFrame) -> pd.DataFrame:
        found, key = Moments.total(parts["moments"], len(names) + 1), [parts[k].iloc[0] for k in keys]
        out = []
        for scaled in scalings if found.n >= 2 else ():
            zz, zy, mean, scale = matrices(found, scaled)
            for k, b in enumerate(pls1_path(zz, zy, max_components), start=1):
                raw = b / scale
                intercept = float(found.mean[-1]) - float(raw @ mean)
                out += [(*key, bool(scaled), k, name, float(b[i]), float(raw[i]), intercept) for i, name in enumerate(names)]
        return pd.DataFrame(out, columns=schema.names)

    return mom.groupBy(*keys).applyInPandas(per_group, schema)
