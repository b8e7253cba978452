"""Soft-sensor models of lab yield: fitting, scoring, saving and evaluating PLS per asset.

Training rows are clean rows with a lab yield and every candidate sensor
present.  Fits use grouped moments (see ``ashsense.ml.pls``); scores join
each row with its asset's fitted weights, so scoring the whole history is
one pass with no Python in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import percent_as_fraction
from ..ml import pls
from ..operators import scan
from ..session import new_output_dir
from . import telemetry as T

FEATURES = T.CANDIDATE_SENSORS
TARGET = "lab_yield"
KEYS = ("asset_id",)


def training_rows(clean: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Clean rows with the target and every feature present."""
    return clean.na.drop(subset=[target, *features])


def wide(model: DataFrame, features: Sequence[str], values: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per asset: ``_{value}_{feature}`` columns plus the asset-level intercept, mean target and q."""
    aggs = [F.first(F.when(F.col("feature") == f, F.col(v)), ignorenulls=True).alias(f"_{v}_{f}") for v in values for f in features]
    extra = [F.first(c).alias(c) for c in ("intercept", "y_mean", "q") if c in model.columns]
    return model.groupBy(*keys).agg(*aggs, *extra)


def fit_one_component(train: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET, keys: Sequence[str] = KEYS) -> DataFrame:
    """The one-component scaled PLS model per asset: per-feature mean, scale and weight, with q."""
    return pls.fit(pls.moments(train, keys, features, target), keys, features, 1)


def score_one_component(rows: DataFrame, model: DataFrame, features: Sequence[str] = FEATURES, keys: Sequence[str] = KEYS) -> DataFrame:
    """``y_mean + q * (z . w)`` per row; NULL where a feature is missing or the asset has no model."""
    m = wide(model, features, ("mean", "scale", "weight"), keys)
    d = rows.join(m, on=list(keys), how="left")
    pred = pls.linear_score(features, "weight", F.col("y_mean"), F.col("q"), standardise=True)
    return d.withColumn("prediction", pred).drop(*[c for c in m.columns if c not in keys], "y_mean", "q")


def save_model(model: DataFrame, path: str) -> None:
    model.write.mode("error").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_from(spark, folder)


def score_history_one_component_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit the one-component yield model per asset, save it and score the whole clean history."""
    clean = _clean(spark, folder)
    model_dir = model_dir or new_output_dir(spark, "pls1-model")
    save_model(fit_one_component(training_rows(clean)), model_dir)
    return score_saved(spark, folder, model_dir)


def score_saved(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Score the clean history with a saved one-component model, without refitting."""
    clean = _clean(spark, folder).select("asset_id", "ts", TARGET, *FEATURES)
    scored = score_one_component(clean, load_model(spark, model_dir))
    return scored.select("asset_id", "ts", "prediction", TARGET)


def reload_and_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save fitted models to a folder, then score in a separate step that only loads them."""
    model_dir = new_output_dir(spark, "pls1-model")
    save_model(fit_one_component(training_rows(_clean(spark, folder))), model_dir)
    return score_saved(spark, folder, model_dir)


def pls_fit(train: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET, components: int = 3, keys: Sequence[str] = KEYS) -> DataFrame:
    """Coefficients of a scaled PLS model per asset: on standardised and raw features, with the intercept."""
    model = pls.fit(pls.moments(train, keys, features, target), keys, features, components)
    return model.select(*keys, "feature", "coef_scaled", "coef_raw", "intercept")


def pls_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    return pls_fit(training_rows(_clean(spark, folder)))


def top_k_coefficients(coefs: DataFrame, k: int = 5, keys: Sequence[str] = KEYS) -> DataFrame:
    """The ``k`` largest signed scaled coefficients per asset, best first (ties by feature name)."""
    from pyspark.sql import Window

    # one row per asset and feature: the window holds a handful of rows per asset
    w = Window.partitionBy(*keys).orderBy(F.col("coef_scaled").desc(), F.col("feature"))
    d = coefs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return d.select(*keys, "rank", "feature", "coef_scaled")


def top_k_coefficients_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_k_coefficients(pls_fit_job(spark, folder))


def chronological_position(rows: DataFrame, order: Sequence[str] = ("ts",), keys: Sequence[str] = KEYS, name: str = "pos") -> DataFrame:
    """0-based position per asset in ``order`` (first column a timestamp), with the asset's row count ``n``."""
    o = scan.Ordering(tuple(keys), tuple(order), scan.by_time(tuple(keys), order[0]).bucket)
    p = scan.add_position(rows, o, name)
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return p.join(n, on=list(keys), how="inner")


def train_cut(n: str = "n", fraction: float = 0.75):
    """Number of training rows of ``n``: floor(fraction * n) in double precision."""
    return F.floor(F.lit(fraction) * F.col(n).cast("double")).cast("long")


def _scored_holdout(train_rows: DataFrame, fraction: float, features: Sequence[str], target: str, keys: Sequence[str]) -> DataFrame:
    """The later rows of each asset with the prediction of the model fitted on its earlier ones."""
    p = chronological_position(train_rows, keys=keys).withColumn("_cut", train_cut("n", fraction))
    fit_rows = p.where(F.col("pos") < F.col("_cut"))
    test = p.where(F.col("pos") >= F.col("_cut"))
    model = fit_one_component(fit_rows.drop("pos", "n", "_cut"), features, target, keys)
    return score_one_component(test, model, features, keys)


def evaluate_holdout(train_rows: DataFrame, fraction: float = 0.75, features: Sequence[str] = FEATURES, target: str = TARGET, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fit the one-component model on each asset's earlier rows and score its later rows."""
    scored = _scored_holdout(train_rows, fraction, features, target, keys)
    y, yhat = F.col(target), F.col("prediction")
    g = scored.groupBy(*keys).agg(
        F.first("_cut").alias("n_train"),
        F.count(F.lit(1)).alias("m"),
        F.sum((y - yhat) * (y - yhat)).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.least(F.min(y), F.min(yhat)).alias("lo"),
        F.greatest(F.max(y), F.max(yhat)).alias("hi"),
    )
    return g.where(F.col("m") > 0).select(
        *keys,
        F.col("n_train").cast("long").alias("n_train"),
        F.col("m").cast("long").alias("m"),
        F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("m")).alias("rmse"),
        "lo",
        "hi",
    )


def evaluate_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_holdout(training_rows(_clean(spark, folder)))


def evaluate_ratio(train_rows: DataFrame, divisor: str = "feeder", fraction: float = 0.75, features: Sequence[str] = FEATURES, target: str = TARGET, keys: Sequence[str] = KEYS) -> DataFrame:
    """The holdout's R-squared, and the root mean square of its errors divided by the row's feed.

    Rows whose feed is null or 0 count for R-squared only; ``n_ratio`` counts the others.
    """
    scored = _scored_holdout(train_rows, fraction, features, target, keys)
    error = F.col(target) - F.col("prediction")
    ratio = F.when(F.col(divisor) != 0, error / F.when(F.col(divisor) != 0, F.col(divisor)))
    sst = F.var_pop(target) * F.count(F.lit(1))
    return scored.groupBy(*keys).agg(
        F.when(sst != 0, F.lit(1.0) - F.try_divide(F.sum(error * error), sst)).alias("r2"),
        F.sqrt(F.avg(ratio * ratio)).alias("rmse_ratio"),
        F.count(F.when(F.col(divisor) != 0, F.lit(1))).alias("n_ratio"),
    )


def evaluate_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_ratio(training_rows(_clean(spark, folder)))


def join_actuals(scored: DataFrame, target: str = TARGET, keys: Sequence[str] = KEYS) -> DataFrame:
    """Beside each prediction, the latest valid (non-zero) lab value at or before the row."""
    valid = F.when(F.col(target) != 0, F.col(target))
    return scan.running_last(scored, scan.by_time(tuple(keys), "ts"), {"last_known": valid})


def join_actuals_job(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_history_one_component_job(spark, folder)
    return join_actuals(scored).select("asset_id", "ts", "prediction", TARGET, "last_known")


def rf_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest importance of each candidate sensor for lab yield, ranked per asset."""
    from pyspark.sql import Window

    from ..ml import forest

    rows = training_rows(_clean(spark, folder)).select("asset_id", "ts", percent_as_fraction(TARGET).alias(TARGET), *FEATURES)
    d = forest.importances(rows, FEATURES, TARGET, order=["ts"])
    # seventeen rows per asset: a small per-asset ranking
    w = Window.partitionBy("asset_id").orderBy(F.col("importance").desc(), F.col("feature"))
    return d.withColumn("rank", F.row_number().over(w).cast("int"))
