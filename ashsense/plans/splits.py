"""Train/test splits and cross-validation folds per asset.

Positions come from the distributed ordered scan, so even the busiest
asset is numbered without putting its rows in one task; the folds are
then plain column arithmetic on the position and the asset's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml.crossfold import part_of
from ..operators import scan
from . import alignment
from . import series as S
from .models import chronological_position, train_cut

KEYS = ("asset_id",)


def split_chronological(rows: DataFrame, fraction: float = 0.75) -> DataFrame:
    """'train' for each asset's first floor(fraction * n) rows by (ts, period_no), 'test' after."""
    p = chronological_position(rows.select("asset_id", "period_no", "ts"), order=("ts", "period_no"))
    part = F.when(F.col("pos") < train_cut("n", fraction), "train").otherwise("test")
    return p.select("asset_id", "period_no", "ts", part.alias("part"))


def split_chronological_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_chronological(alignment.training_set_from(spark, folder))


def kfold(positioned: DataFrame, k: int = 5) -> DataFrame:
    """Contiguous folds 1..k of positions 0..n-1: the first n mod k folds hold one row more."""
    return positioned.where(F.col("n") >= k).select("asset_id", "ts", "pos", part_of(F.col("pos"), F.col("n"), k).alias("fold"))


def kfold_job(spark: SparkSession, folder: str) -> DataFrame:
    return kfold(S.row_position_job(spark, folder))


def time_series_folds(split: DataFrame, folds: int = 2, test_size: int = 30) -> DataFrame:
    """Expanding-window folds over the 'train' rows: fold i tests the i-th of the last ``folds`` blocks."""
    train = split.where(F.col("part") == "train").select("asset_id", "period_no", "ts")
    p = chronological_position(train, order=("ts", "period_no"))
    p = p.where(F.col("n") > folds * test_size).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
    start = F.col("n") - (F.lit(folds) - F.col("fold") + 1) * test_size
    role = F.when(F.col("pos") < start, "train").when(F.col("pos") < start + test_size, "test")
    return p.select("asset_id", F.col("fold").cast("int").alias("fold"), "period_no", role.alias("role")).where(F.col("role").isNotNull())


def time_series_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_series_folds(split_chronological_job(spark, folder))


def shuffled_position(rows: DataFrame, seed: int, name: str = "_r") -> DataFrame:
    """Each row's place in its asset's rows after a seeded shuffle; ``asset_id`` and ``ts`` identify a row."""
    d = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("asset_id"), F.col("ts")))
    # buckets of the hash range keep each scan task bounded for any asset size
    o = scan.Ordering(KEYS, ("_h", "ts"), F.floor(F.col("_h") / F.lit(float(2**48))).cast("long"))
    return scan.add_position(d, o, name).drop("_h")


def split_random(positioned: DataFrame, test_size: float = 0.33, seed: int = 7) -> DataFrame:
    """Exactly ceil(test_size * n) 'test' rows per asset, chosen by a seeded hash of the row's key.

    The choice depends only on the seed and the rows' keys, not on partitioning.
    """
    d = shuffled_position(positioned.select("asset_id", "ts", "n"), seed)
    n_test = F.ceil(F.lit(test_size) * F.col("n").cast("double"))
    return d.select("asset_id", "ts", F.when(F.col("_r") < n_test, "test").otherwise("train").alias("part"))


def split_random_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_random(S.row_position_job(spark, folder))


KFOLD_SQL = f"""WITH {S.ROW_POSITION_CTE}
SELECT asset_id, ts, pos, CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
  ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END + 1 AS INTEGER) AS fold
FROM positioned WHERE n >= 5"""
