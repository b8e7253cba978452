"""Regression forests for a whole fleet, grown level by level.

All trees of all assets grow at once.  Features are put into quantile bins per
asset first.  The label sums per tree, node, feature and bin then give the best
split of every node of a level.  So the number of jobs depends on the depth
alone, not on the number of assets or trees, and no task needs all rows of an
asset.

Importances need no row once its splits are known.  There each row is kept once
for all trees, in blocks of bounded size; a block finds the nodes of its rows
from the splits so far and only sums of blocks that share an asset are merged.

Bootstrap weights come from a hash of the row and the tree, so a repeated or
retried run grows the same trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, drop_stages

#: Quantile bins per feature.
BINS = 16
DEPTH = 6
#: Least weight of training rows on either side of a split.
LEAST = 2
#: Chances that a Poisson draw with mean 1 is at most 0, 1, 2, ...
_POISSON = (0.36788, 0.73576, 0.9197, 0.98101, 0.99634, 0.99941, 0.99992)
#: Rows of an asset whose label sums one task makes at a time.
BLOCK_ROWS = 1 << 16
#: Rows times trees that are summed up together.
SUMMED_AT_ONCE = 1 << 18


def _binned(rows: DataFrame, features: Sequence[str], label: str, key: str, order: Sequence[str]) -> DataFrame:
    """Rows with their features' bins, a hash, and the label less the asset's mean; ``held_out`` rows don't shape either."""
    rows = rows.na.drop(subset=[key, label, *features])
    quantiles = [i / BINS for i in range(1, BINS)]
    edges = rows.where("not held_out").groupBy(key).agg(F.avg(label).alias("mean"), F.array(*[F.percentile_approx(f, quantiles, 1000) for f in features]).alias("edges"))
    below = lambda feature: lambda edge: edge < F.col(feature)
    own = [F.size(F.filter(F.array_distinct(F.col("edges")[i]), below(f))).cast("tinyint") for i, f in enumerate(features)]
    return rows.join(edges, key).select(key, "held_out", (F.col(label) - F.col("mean")).alias("y"), F.array(*own).alias("bins"), F.xxhash64(*order, *features).alias("hash"))


def _draw(tree: str | Column, seed: int) -> Column:
    """A number from 0 to 1 for each row and tree."""
    return F.pmod(F.xxhash64("hash", tree, F.lit(seed)), F.lit(1 << 32)) / (1 << 32)


def _weight(draw: Column) -> Column:
    return reduce(lambda total, chance: total + (draw >= chance).cast("int"), _POISSON, F.lit(0))


def _planted(rows: DataFrame, trees: int, seed: int) -> DataFrame:
    """Each row in the root of each tree, with its bootstrap weight (0 if held out)."""
    weight = _weight(_draw("tree", seed))
    planted = rows.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).withColumn("node", F.lit(1))
    return planted.withColumn("w", F.when(F.col("held_out"), 0).otherwise(weight)).where("w > 0 or held_out")


def _splits(state: DataFrame, key: str) -> DataFrame:
    """The best split of each node, if one helps: feature (by position), last bin of the left side, and gain."""
    node = [key, "tree", "node"]
    cells = state.where("w > 0").select(*node, "w", "y", F.posexplode("bins").alias("feature", "bin"))
    cells = cells.groupBy(*node, "feature", "bin").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("s"))
    # One row per bin of a feature in a node: small windows.
    whole = Window.partitionBy(*node, "feature")
    left = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.select(*node, "feature", "bin", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("n", "s") for name, w in (("left", left), ("all", whole))])
    n, s = F.col("n_all") - F.col("n_left"), F.col("s_all") - F.col("s_left")
    sides = cells.where((F.col("n_left") >= LEAST) & (n >= LEAST))
    gain = F.col("s_left") ** 2 / F.col("n_left") + s**2 / n - F.col("s_all") ** 2 / F.col("n_all")
    best = sides.groupBy(*node).agg(F.max(F.struct(gain.alias("gain"), (-F.col("feature")).alias("feature"), (-F.col("bin")).alias("bin"))).alias("best"))
    return best.where("best.gain > 1e-12").select(*node, (-F.col("best.feature")).alias("feature"), (-F.col("best.bin")).alias("last"), "best.gain")


def _grown(state: DataFrame, depth: int, key: str, keep: bool) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Per level: the splits and the rows in their new nodes; with ``keep``, also rows in nodes that don't split."""
    for _ in range(depth):
        splits = cut_lineage(_splits(state, key), "splits")
        side = (F.element_at("bins", F.col("feature") + 1) > F.col("last")).cast("int")
        moved = state.join(splits, [key, "tree", "node"], "left" if keep else "inner")
        moved = moved.withColumn("node", F.when(F.col("feature").isNull(), F.col("node")).otherwise(F.col("node") * 2 + side)).select(*state.columns)
        after = cut_lineage(moved, "nodes")
        drop_stages(state)
        state = after
        yield splits, state


def _label_sums(bins: np.ndarray, y: np.ndarray, w: np.ndarray, path: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The next level's nodes that have rows, with their weights and weighted labels (2, node, feature, bin).

    Each column of ``w`` is a tree and ``path`` has the splits of each level so
    far.  Nodes are counted through from tree to tree.
    """
    row, at = np.nonzero(w)
    weight = w[row, at].astype(float)
    for feature, last in path:
        split = feature[at] >= 0
        row, at, weight = row[split], at[split], weight[split]
        at = 2 * at + (bins[row, feature[at]] > last[at])
    nodes, at = np.unique(at, return_inverse=True)
    shape = (len(nodes), bins.shape[1], BINS)
    cell = ((at[:, None] * shape[1] + np.arange(shape[1])) * BINS + bins[row]).ravel()
    return nodes, np.stack([np.bincount(cell, np.repeat(v, shape[1]), np.prod(shape)).reshape(shape) for v in (weight, weight * y[row])])


def _spread(values: np.ndarray, nodes: np.ndarray, trees: int, width: int, empty: float = 0) -> np.ndarray:
    """One line per tree with the values of its ``width`` nodes, ``empty`` for those that have no rows."""
    out = np.full((trees * width, *values.shape[1:]), empty, dtype=values.dtype)
    out[nodes] = values
    return out.reshape(trees, -1)


def _best_splits(sums: np.ndarray) -> dict[str, np.ndarray]:
    """Each node's best split from its label sums, as in :func:`_splits`; ``feature`` is -1 where none helps."""
    n, s = np.cumsum(sums, axis=3)
    n_all, s_all = n[:, :, -1:], s[:, :, -1:]
    usable = (n >= LEAST) & (n_all - n >= LEAST)
    left, right = np.where(usable, n, 1), np.where(usable, n_all - n, 1)
    gain = np.where(usable, s**2 / left + (s_all - s) ** 2 / right - s_all**2 / np.maximum(n_all, 1), 0.0).reshape(len(n), n[0].size if len(n) else 1)
    best = gain.argmax(axis=1)
    gain = gain[np.arange(len(n)), best]
    return {"feature": np.where(gain > 1e-12, best // BINS, -1), "last": best % BINS, "gain": gain}


def _in_blocks(rows: DataFrame, trees: int, seed: int, key: str) -> DataFrame:
    """Binned rows with their weight in each tree, dealt to the ``blocks`` of their asset."""
    draws = F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda tree: _draw(tree, seed))
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    return rows.join(sizes, key).select(key, "blocks", F.pmod("hash", "blocks").alias("block"), "y", "bins", F.transform(draws, lambda draw: _weight(draw).cast("tinyint")).alias("w"))


def _split_schema(rows: DataFrame, key: str) -> T.StructType:
    """Per asset, tree and level: each node's best split."""
    ints, doubles = T.ArrayType(T.IntegerType()), T.ArrayType(T.DoubleType())
    fields = {"tree": T.IntegerType(), "level": T.IntegerType(), "feature": ints, "last": ints, "gain": doubles}
    return T.StructType([rows.schema[key], *[T.StructField(name, kind) for name, kind in fields.items()]])


def _next_level(rows: DataFrame, before: DataFrame, level: int, key: str) -> DataFrame:
    """The splits of all trees at ``level``, given those of the levels ``before``: per asset and tree, one array entry per node."""
    splits = _split_schema(rows, key)
    schema = T.StructType([*splits, T.StructField("sums", T.ArrayType(T.DoubleType())), T.StructField("features", T.IntegerType())])

    def summed(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame(columns=schema.names)
        bins, w, y = np.stack(block["bins"]), np.stack(block["w"]), block["y"].to_numpy()
        known = known.sort_values(["level", "tree"])
        path = [[np.stack(known.loc[known["level"] == at, c]) for c in ("feature", "last")] for at in range(level)]
        out, some = [], max(1, SUMMED_AT_ONCE // len(y))
        for first in range(0, w.shape[1], some):
            part = slice(first, first + some)
            nodes, sums = _label_sums(bins, y, w[:, part], [(feature[part].ravel(), last[part].ravel()) for feature, last in path])
            grown = (nodes, w[:, part].shape[1], 1 << level)
            if block["blocks"].iloc[0] == 1:
                found = {c: _spread(v, *grown, -1 if c == "feature" else 0) for c, v in _best_splits(sums).items()}
            else:
                found = {"sums": np.hstack([_spread(v, *grown) for v in sums])}
            for i in range(grown[1]):
                out.append(dict.fromkeys(schema.names) | {key: block[key].iloc[0], "tree": first + i + 1, "level": level, "features": bins.shape[1]} | {c: v[i] for c, v in found.items()})
        return pd.DataFrame(out, columns=schema.names)

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        first = parts.iloc[0]
        sums = np.sum(parts["sums"].to_list(), axis=0).reshape(2, 1 << level, first["features"], BINS)
        return pd.DataFrame([{key: first[key], "tree": first["tree"], "level": level, **_best_splits(sums)}], columns=splits.names)

    blocks = rows.select(key, "blocks").distinct().select(key, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    by = [key, "block"]
    found = cut_lineage(rows.groupBy(*by).cogroup(before.join(blocks, key).groupBy(*by)).applyInPandas(summed, schema), "label-sums")
    whole = found.where("sums is null").select(*splits.names)
    return whole.union(found.where("sums is not null").groupBy(key, "tree").applyInPandas(merged, splits))


def importances(rows: DataFrame, features: Sequence[str], label: str = "lab_yield", trees: int = 100, depth: int = DEPTH, seed: int = 42, key: str = "asset_id", order: Sequence[str] = ()) -> DataFrame:
    """Per asset and feature, its share of the forest's reduction in squared error.

    Shares are averaged over the trees that split at all and sum to 1; all are
    0 if none does.  Rows with a null are left out of the fit, but their asset
    stays.  ``order`` names further columns that tell rows with equal features
    apart.
    """
    binned = cut_lineage(_binned(rows.withColumn("held_out", F.lit(False)), features, label, key, order), "binned")
    blocks = cut_lineage(_in_blocks(binned, trees, seed, key), "blocks")
    splits = rows.sparkSession.createDataFrame([], _split_schema(blocks, key))
    for level in range(depth):
        splits = splits.union(cut_lineage(_next_level(blocks, splits, level, key), "splits"))
    gains = splits.select(key, "tree", F.explode(F.arrays_zip("feature", "gain")).alias("split")).select(key, "tree", "split.*").where("feature >= 0")
    shares = gains.groupBy(key, "tree", "feature").agg(F.sum("gain").alias("gain"))
    shares = shares.withColumn("share", F.col("gain") / F.sum("gain").over(Window.partitionBy(key, "tree")))
    total = shares.groupBy(key).agg(F.countDistinct("tree").alias("grown"))
    shares = shares.groupBy(key, "feature").agg(F.sum("share").alias("share")).join(total, key).select(key, "feature", (F.col("share") / F.col("grown")).alias("importance"))
    named = rows.select(key).distinct().select(key, F.posexplode(F.array(*[F.lit(f) for f in features])).alias("feature", "name"))
    return named.join(shares, [key, "feature"], "left").select(key, F.col("name").alias("feature"), F.coalesce("importance", F.lit(0.0)).alias("importance"))


def tune_trees(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, trees: Sequence[int] = (20, 50), depths: Sequence[int] = (3, 5), seed: int = 42, key: str = "asset_id", order: Sequence[str] = ()) -> DataFrame:
    """Scores on ``test`` of forests with each number of trees and each depth, grown on ``train``.

    One forest serves all candidates: its first trees, cut at the given depth,
    are the smaller forests.  Returns one row per asset and candidate with the
    number of test rows, R-squared (null if the test labels are constant) and
    RMSE.  Assets without usable rows in both parts have none.
    """
    both = train.withColumn("held_out", F.lit(False)).unionByName(test.withColumn("held_out", F.lit(True)))
    rows = cut_lineage(_binned(both, features, label, key, order).withColumn("id", F.monotonically_increasing_id()), "binned")
    state = cut_lineage(_planted(rows, max(trees), seed), "nodes")
    results = []
    for level, (splits, state) in enumerate(_grown(state, max(depths), key, keep=True), 1):
        drop_stages(splits)
        if level not in depths:
            continue
        node = [key, "tree", "node"]
        values = state.where("w > 0").groupBy(*node).agg((F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("value"))
        reached = state.where("held_out").join(values, node)
        guesses = reached.groupBy(key, "id", "y").agg(*[F.avg(F.when(F.col("tree") <= n, F.col("value"))).alias(f"of_{n}") for n in trees])
        error = lambda n: F.col("y") - F.col(f"of_{n}")
        sums = guesses.groupBy(key).agg(F.count("*").alias("m"), (F.var_pop("y") * F.count("*")).alias("spread"), *[F.sum(error(n) ** 2).alias(f"of_{n}") for n in trees])
        candidates = F.explode(F.array(*[F.struct(F.lit(n).alias("trees"), F.col(f"of_{n}").alias("sse")) for n in trees])).alias("c")
        scored = sums.select(key, "m", "spread", candidates).select(key, F.lit("forest").alias("model"), "c.trees", F.lit(level).alias("depth"), "m", F.when(F.col("spread") > 0, 1 - F.col("c.sse") / F.col("spread")).alias("r2"), F.sqrt(F.col("c.sse") / F.col("m")).alias("rmse"))
        results.append(cut_lineage(scored, "tree-scores"))
    return reduce(DataFrame.union, results)
