"""Live soft-sensor scores while export lines stream in.

Sensors are recorded on change, so a line means little without the values
before it.  After every micro-batch, one row per asset is written with the
latest value of each sensor, the last time in normal operation and the session
then open.  The next batch starts from these rows.  So fills and sessions run on
across batches and restarts, while each batch is an ordinary distributed job
that splits even a busy asset over many tasks.

Both the scores and the carried rows go to folders named by the batch, so a
batch that is replayed after a failure starts from the same rows and replaces
its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ordered
from ..session import cut_lineage, drop_stages
from .export import batch_path


def carried_schema(features: Sequence[str]) -> T.StructType:
    """One row per asset: its last line's time, filled sensors, and the last operating time with its session."""
    fixed = [("asset_id", T.LongType()), ("ts", T.TimestampType()), ("operating_ts", T.TimestampType()), ("session_id", T.LongType())]
    return T.StructType([T.StructField(n, t) for n, t in fixed] + [T.StructField(f, T.DoubleType()) for f in features])


def score_lines(
    lines: DataFrame, carried: DataFrame, features: Sequence[str], operating: F.Column, score: Callable[[DataFrame], DataFrame], gap_s: float = 10
) -> tuple[DataFrame, DataFrame]:
    """Scores of one batch of typed ``lines``, and the rows to carry into the next.

    Only lines in normal operation get a row: ``asset_id``, ``ts``,
    ``session_id`` and ``prediction``, null while a sensor has not reported yet.
    Lines at or before the asset's carried time have come too late and get
    none.  A session ends with a step of more than ``gap_s`` seconds between
    operating lines.
    """
    keys = ["asset_id"]
    before = carried.select("asset_id", F.col("ts").alias("_seen"), "operating_ts", F.col("session_id").alias("_session"))
    fresh = lines.select("asset_id", "ts", *features).join(before.select("asset_id", "_seen"), keys, "left")
    fresh = fresh.where(F.col("_seen").isNull() | (F.col("ts") > F.col("_seen"))).drop("_seen").withColumn("_new", F.lit(True))
    start = carried.select("asset_id", "ts", *features, F.lit(False).alias("_new"))
    filled = cut_lineage(ordered.forward_fill(fresh.unionByName(start), keys, list(features)), "filled")

    # the last operating line before this batch opens the count, so that its session can go on
    opening = before.where("operating_ts is not null").select("asset_id", F.col("operating_ts").alias("ts"), F.lit(False).alias("_new"))
    running = filled.where(F.col("_new") & operating).unionByName(opening, allowMissingColumns=True)
    running = ordered.sessionize_gap(running, keys, {"session_id": gap_s}).join(before.select("asset_id", "_session"), keys, "left")
    running = running.withColumn("session_id", F.col("session_id") + F.coalesce(F.col("_session") - 1, F.lit(0))).drop("_session")
    running = cut_lineage(running, "running")

    latest = filled.groupBy("asset_id").agg(F.max_by(F.struct("ts", *features), "ts").alias("_last"))
    open_now = running.groupBy("asset_id").agg(F.max("ts").alias("operating_ts"), F.max("session_id").alias("session_id"))
    state = latest.join(open_now, keys, "left").select("asset_id", "_last.ts", "operating_ts", "session_id", *[f"_last.{f}" for f in features])
    scores = score(running.where("_new").drop("_new")).select("asset_id", "ts", "session_id", "prediction")
    results = cut_lineage(scores, "scores"), cut_lineage(state, "carried")
    drop_stages(filled, running)
    return results


def scoring_batch(
    out: str, state: str, features: Sequence[str], type_lines: Callable[[DataFrame], DataFrame], operating: F.Column, score: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Batch handler that scores a batch from where the one before left off."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        schema = carried_schema(features)
        carried = spark.read.schema(schema).parquet(batch_path(state, batch_id - 1)) if batch_id else spark.createDataFrame([], schema)
        scores, after = score_lines(type_lines(batch), carried, features, operating, score)
        after.write.mode("overwrite").parquet(batch_path(state, batch_id))
        scores.write.mode("overwrite").parquet(batch_path(out, batch_id))
        drop_stages(scores, after)

    return handle
