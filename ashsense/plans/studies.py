"""Studies on same-row readings: lab values predicted from the sensors at the sample's own time.

Each study tunes a PLS model per asset by five-fold search on its training rows
and scores it on rows that had no part in the choice.  Assets with too few
samples for a model stay in the results, with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import boxcox, mass_balance, percent_as_fraction
from ..ml import crossfold
from ..operators import ordered
from ..session import cut_lineage
from . import telemetry as T
from .models import chronological_position, train_cut
from .series import sigma_filter
from .splits import shuffled_position

SENSORS = T.CANDIDATE_SENSORS
BALANCE_TARGETS = ("product", "good_product", "bad_product", "bad_carbon")
CURRENTS = ("neg_ma", "pos_ma")
#: Box-Cox lambdas that the search tries for the high-voltage currents.
LAMBDAS = tuple(i / 10 for i in range(-10, 11))


def _complete(rows: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    return rows.select("asset_id", "ts", target, *features).na.drop(subset=[target, *features])


def earliest_train(rows: DataFrame, fraction: float) -> DataFrame:
    """``rows`` with ``part``: five runs of the earliest ``fraction`` of each asset's rows, 0 for the later ones."""
    placed = chronological_position(rows)
    return placed.withColumn("part", crossfold.part_of(F.col("pos"), train_cut("n", fraction))).drop("pos", "n")


def random_train(rows: DataFrame, held_out: float = 0.33, seed: int = 7) -> DataFrame:
    """``rows`` with ``part``: 0 for a random share ``held_out`` of each asset's rows, five random parts of the rest."""
    sizes = rows.groupBy("asset_id").agg(F.count("*").alias("n"))
    placed = shuffled_position(rows, seed, "pos").join(sizes, "asset_id")
    train = F.col("n") - F.ceil(F.lit(held_out) * F.col("n").cast("double"))
    return placed.withColumn("part", crossfold.part_of(F.col("pos"), train)).drop("pos", "n")


def yield_study(clean: DataFrame, features: Sequence[str] = SENSORS, target: str = "lab_yield") -> DataFrame:
    """The clean history with the yield predicted by each asset's model, tuned on the earliest 70% of its samples."""
    labelled = _complete(clean, target, features).withColumn(target, percent_as_fraction(target))
    models = cut_lineage(crossfold.tune(earliest_train(labelled, 0.7), features, target), "yield-study")
    history = clean.select("asset_id", "ts", target, *features).join(models, "asset_id", "left")
    return history.select("asset_id", "ts", crossfold.predicted(features).alias("prediction"), target, "scaled", "components", F.col("r2").alias("holdout_r2"))


def yield_same_row_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Same-row PLS for lab yield, tuned by five-fold search, then applied to the whole clean history."""
    return yield_study(T.clean_from(spark, folder))


def loi_study(clean: DataFrame, features: Sequence[str] = SENSORS, target: str = "lab_p_loi", currents: Sequence[str] = CURRENTS) -> DataFrame:
    """Per asset, the model of product LOI whose Box-Cox lambda for the currents did best in the five-fold search.

    Samples further than three standard deviations from the asset's mean are
    left out, as are those at which a current isn't positive.  The earliest 80%
    of the rest train.  Each lambda's currents are columns of their own, so one
    pass sums up the samples for all lambdas, and the later samples have no
    part in the choice.
    """
    rows = _complete(clean.where(F.col(target) != 0), target, features)
    rows = earliest_train(sigma_filter(rows, target).where(" and ".join(f"{c} > 0" for c in currents)), 0.8)
    bent = {(c, power): f"{c}_{i}" for i, power in enumerate(LAMBDAS) for c in currents}
    rows = cut_lineage(rows, "loi-study").withColumns({name: boxcox(c, power) for (c, power), name in bent.items()})
    choices = {power: [bent.get((f, power), f) for f in features] for power in LAMBDAS}
    columns = list(dict.fromkeys(c for choice in choices.values() for c in choice))
    models = crossfold.tune(rows, columns, target, choices=choices).withColumnRenamed("choice", "lambda")
    columns = ["lambda", "scaled", "components", "cv_r2", "n_train", "m", "r2", "rmse", "intercept", "slopes"]
    # Of equal scores, the lambda that changes the readings least wins.
    rank = F.struct(F.col("cv_r2").isNotNull(), "cv_r2", -F.abs(F.col("lambda") - 1))
    best = models.groupBy("asset_id").agg(F.max_by(F.struct(*columns), rank).alias("best")).select("asset_id", "best.*")
    assets = clean.select("asset_id").distinct()
    return assets.join(best, "asset_id", "left").withColumn("slopes", F.map_from_arrays(F.array(*map(F.lit, features)), "slopes"))


def loi_same_row_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Same-row PLS for product LOI with tuned Box-Cox transforms of the high-voltage currents."""
    return loi_study(T.clean_from(spark, folder))


def mass_balance_studies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Models of product, good product, bad product and bad carbon from the operating rows, with a random third held out."""
    t = T.telemetry_from(spark, folder).where(F.col("feeder") > 100.0)
    fill = [c for c in T.value_columns(t) if not c.startswith(T.LAB_PREFIX)]
    balance = mass_balance("feeder", "lab_yield", "lab_p_loi", "lab_c_loi")
    rows = ordered.forward_fill(t, ["asset_id"], fill).withColumns({c: balance[c] for c in BALANCE_TARGETS})
    rows = cut_lineage(rows.select("asset_id", "ts", *BALANCE_TARGETS, *SENSORS), "same-row-rows")
    found = [
        crossfold.tune(random_train(_complete(rows, target, SENSORS)), SENSORS, target).select("asset_id", F.lit(target).alias("target"), "n_train", "m", "r2", "rmse", "scaled", "components", "cv_r2")
        for target in BALANCE_TARGETS
    ]
    asked = rows.select("asset_id").distinct().withColumn("target", F.explode(F.array(*map(F.lit, BALANCE_TARGETS))))
    return asked.join(reduce(DataFrame.union, found), ["asset_id", "target"], "left")
