"""Column statistics that stay distributed however large one group is.

Exact quantiles are found by bracketing: an approximate percentile pass
gives, per group, a value range that must contain the wanted rank; one
pass counts the values below the range, and only the few values inside it
are ranked.  No group's full set of values is ever gathered in one task.

Correlations of many pairs come from moments: each task sums up its own rows
for all pairs at once, and only those sums are merged per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accuracy of the bracketing pass: each range holds about 6 / ACCURACY of a group.
ACCURACY = 10_000
# Groups smaller than this are ranked whole (they fit a task by definition).
SMALL = ACCURACY
# Groups whose moments a task holds before it passes them on.
HELD_GROUPS = 1000


def unpivot(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Long form (keys, name, value) of ``cols``, NaN read as NULL."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(value)) for c in cols])
    return df.select(*keys, F.explode(pairs).alias("_u")).select(*keys, f"_u.{name}", f"_u.{value}")


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles per group by linear interpolation at rank ``p * (m - 1)`` of the ``m`` sorted values.

    Returns ``keys`` plus one column per name; NULL for groups without values.
    """
    keys = list(keys)
    v = long.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    eps = 3.0 / ACCURACY
    edges = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-eps, eps)})
    idx = {e: i for i, e in enumerate(edges)}
    g = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"), F.percentile_approx("_v", list(edges), ACCURACY).alias("_e"))
    # below SMALL values the bracket could be narrower than two ranks: sort them all, once for all quantiles
    small = F.col("_m") < F.lit(SMALL)
    wanted = F.array(
        *[
            F.struct(
                F.lit(i).alias("_q"),
                F.col("_e")[idx[min(max(p - eps, 0.0), 1.0)]].alias("_lo"),
                F.col("_e")[idx[min(max(p + eps, 0.0), 1.0)]].alias("_hi"),
                (F.lit(p) * (F.col("_m") - 1)).alias("_pos"),
            )
            for i, p in enumerate(probs)
        ]
    )
    # the lowest and highest quantile edges are the exact min and max
    b = g.where(~small).select(*keys, "_m", F.explode(wanted).alias("_w")).select(*keys, "_m", "_w.*")
    joined = v.join(b, on=keys, how="inner")
    below = joined.groupBy(*keys, "_q").agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    inside = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    w = Window.partitionBy(*keys, "_q").orderBy("_v")
    ranked = inside.withColumn("_r", F.row_number().over(w) - 1).join(below, on=[*keys, "_q"], how="inner")
    ranked = ranked.withColumn("_rank", F.col("_r") + F.col("_below"))
    lo_rank, hi_rank = F.floor("_pos"), F.ceil("_pos")
    picked = ranked.where((F.col("_rank") == lo_rank) | (F.col("_rank") == hi_rank)).groupBy(*keys, "_q").agg(
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("_rank") == lo_rank, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_rank") == hi_rank, F.col("_v"))).alias("_b"),
    )
    q = picked.select(*keys, "_q", (F.col("_a") + (F.col("_pos") - F.floor("_pos")) * (F.col("_b") - F.col("_a"))).alias("_x"))
    large = q.groupBy(*keys).pivot("_q", list(range(len(probs)))).agg(F.first("_x")).select(
        *keys, *[F.col(str(i)).alias(n) for i, n in enumerate(names)]
    )

    def at(p: float) -> Column:
        pos = F.lit(p) * (F.size("_s") - 1)
        low, high = (F.get("_s", f(pos).cast("int")) for f in (F.floor, F.ceil))
        return low + (pos - F.floor(pos)) * (high - low)

    whole = v.join(g.where(small).select(*keys), on=keys, how="inner").groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_s"))
    return large.unionByName(whole.select(*keys, *[at(p).alias(n) for p, n in zip(probs, names)]))


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` on [lo, hi]; the maximum goes to the last bin, a constant axis to bin 1."""
    raw = F.lit(1) + F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def _pair_moments(x: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Per pair of columns: rows where both are present, their means, squares and products about the means.

    Columns with gaps in the same rows share one matrix product.  Values are
    taken relative to the smallest, so a constant has squares of exactly 0.
    """
    present = ~np.isnan(x)
    _, shown, kind = np.unique(np.packbits(present, axis=0), axis=1, return_index=True, return_inverse=True)
    kind = kind.ravel()
    both = np.sort(np.stack([kind[first], kind[second]]), axis=0)
    out = np.zeros((6, len(first)))
    for i, j in set(zip(*both.tolist())):
        rows, at = x[present[:, shown[i]] & present[:, shown[j]]], (both[0] == i) & (both[1] == j)
        if len(rows):
            low = rows.min(axis=0)
            mean = (rows - low).mean(axis=0)
            off = rows - low - mean
            cross, a, b = off.T @ off, first[at], second[at]
            out[:, at] = [np.full(len(a), len(rows)), (low + mean)[a], (low + mean)[b], cross[a, a], cross[b, b], cross[a, b]]
    return out


def merged_moments(one: np.ndarray | None, two: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    if one is None:
        return two
    n = one[0] + two[0]
    a, b = (np.where((one[0] > 0) & (two[0] > 0), two[k] - one[k], 0.0) for k in (1, 2))
    share, weight = two[0] / np.maximum(n, 1), one[0] * two[0] / np.maximum(n, 1)
    means = [np.where(one[0] > 0, one[k] + d * share, two[k]) for k, d in ((1, a), (2, b))]
    return np.stack([n, *means, one[3] + two[3] + a * a * weight, one[4] + two[4] + b * b * weight, one[5] + two[5] + a * b * weight])


def pair_correlations(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per group, arrays over ``pairs``: Pearson correlation ``r`` (NULL if undefined) and the rows ``n`` with both values.

    NaN counts as missing.
    """
    keys = list(keys)
    cols = list(dict.fromkeys(c for pair in pairs for c in pair))
    first, second = (np.array([cols.index(pair[k]) for pair in pairs]) for k in (0, 1))
    rows = df.select(*keys, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    key_fields = [rows.schema[k] for k in keys]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame([[*key, found.ravel()] for key, found in held.items()], columns=[*keys, "moments"])

        for batch in batches:
            values = batch.iloc[:, len(keys) :].to_numpy(dtype=float)
            for key, at in batch.groupby(keys, sort=False, dropna=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                held[key] = merged_moments(held.get(key), _pair_moments(values[at], first, second))
            if len(held) > HELD_GROUPS:
                yield passed_on()
                held.clear()
        if held:
            yield passed_on()

    def correlated(parts: pd.DataFrame) -> pd.DataFrame:
        total = None
        for found in parts["moments"]:
            total = merged_moments(total, np.asarray(found).reshape(6, -1))
        n, _, _, aa, bb, ab = total
        defined = (n >= 2) & (aa > 0) & (bb > 0)
        r = ab / np.sqrt(np.where(defined, aa * bb, 1.0))
        return pd.DataFrame([[*parts[keys].iloc[0], [float(x) if ok else None for x, ok in zip(r, defined)], n.astype("int64")]], columns=[*keys, "r", "n"])

    moments = rows.mapInPandas(summed, T.StructType([*key_fields, T.StructField("moments", T.ArrayType(T.DoubleType()))]))
    result = T.StructType([*key_fields, T.StructField("r", T.ArrayType(T.DoubleType())), T.StructField("n", T.ArrayType(T.LongType()))])
    return moments.groupBy(*keys).applyInPandas(correlated, result)
