"""Streaming the historian export with exactly-once results across restarts.

The export is read with the file stream source (its checkpoint records
which files each micro-batch took).  Every micro-batch writes what it
contributes to a folder named by its batch id, with overwrite: a batch
replayed after a failure rewrites the same folder, so a restart neither
loses nor doubles anything.  The final tables merge those folders.  Copies of
a line may arrive in different batches, so batches keep line numbers and the
merge counts each once.  No state has to sit in one task: the merge is an
ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..operators.ordered import dedup_keep_last
from ..sources.tables import SEPARATOR_LOG_SCHEMA

KEY_SENSORS = ("ash_feeder_pv", "belt_speed_pv", "belt_gap", "hv_neg_ma", "hv_pos_ma")

#: Most bytes that one micro-batch reads.  Each batch writes several tables, so one per file would spend its time on that.
BATCH_SIZE = 128 << 20


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source takes folders and globs, not single files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def export_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The export (a folder or glob of Parquet files) as a stream with its declared schema.

    A micro-batch takes ``files_per_trigger`` files; with None it takes files up
    to ``BATCH_SIZE``, however small they are.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(SEPARATOR_LOG_SCHEMA).option(*limit).parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], once: bool = True) -> None:
    """Run ``handle(batch, batch_id)`` on every micro-batch until the input available now is consumed."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Everything the micro-batches wrote under ``root`` (the batch column dropped)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    d = reader.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")
    return d.drop("batch") if "batch" in d.columns else d


def write_sink(df: DataFrame, path: str) -> DataFrame:
    """Write a final table to a new folder and read it back."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -- deduplicated raw table --------------------------------------------------------


def ingest_batch(raw: str, quarantine: str):
    """Batch handler: timed lines to the raw sink, lines without a time (once per row_no) to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("ts").isNotNull()).write.mode("overwrite").parquet(batch_path(raw, batch_id))
        batch.where(F.col("ts").isNull()).dropDuplicates(["row_no"]).write.mode("overwrite").parquet(batch_path(quarantine, batch_id))

    return handle


def deduplicated_raw(spark: SparkSession, raw: str) -> DataFrame:
    """One line per (asset_id, ts): the one with the largest row_no, columns as exported."""
    lines = read_batches(spark, raw, SEPARATOR_LOG_SCHEMA)
    return dedup_keep_last(lines, ["asset_id", "ts"], ["row_no"]).select([f.name for f in SEPARATOR_LOG_SCHEMA])


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, SEPARATOR_LOG_SCHEMA).dropDuplicates(["row_no"])


# -- latest state per asset ---------------------------------------------------------


def latest_partial(batch: DataFrame, sensors: Sequence[str] = KEY_SENSORS) -> DataFrame:
    """Per asset, this batch's contribution: last time, and each sensor's latest (ts, row_no, value)."""
    aggs = [F.max("ts").alias("last_ts")]
    for s in sensors:
        v = nan_to_null(s)
        aggs.append(F.max(F.when(F.col("ts").isNotNull() & v.isNotNull(), F.struct(F.col("ts").alias("ts"), F.col("row_no").alias("row_no"), v.alias("v")))).alias(s))
    return batch.groupBy("asset_id").agg(*aggs)


def line_keys(batch: DataFrame) -> DataFrame:
    """The distinct lines of a batch; copies may follow in later batches, so lines are counted at the merge."""
    return batch.select("asset_id", "row_no").distinct()


def merge_latest(partials: DataFrame, lines: DataFrame, sensors: Sequence[str] = KEY_SENSORS) -> DataFrame:
    """Combine per-batch partials: times and sensor values keep the latest, each line counts once."""
    state = partials.groupBy("asset_id").agg(F.max("last_ts").alias("last_ts"), *[F.max(s).alias(s) for s in sensors])
    counts = lines.groupBy("asset_id").agg(F.count_distinct("row_no").alias("lines"))
    return state.join(counts, state.asset_id.eqNullSafe(counts.asset_id)).select(state.asset_id, "last_ts", *[F.col(s).getField("v").alias(s) for s in sensors], "lines")


def latest_batch(state: str, lines: str):
    """Batch handler: the batch's latest values and its line numbers, each to its own folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest_partial(batch).write.mode("overwrite").parquet(batch_path(state, batch_id))
        line_keys(batch).write.mode("overwrite").parquet(batch_path(lines, batch_id))

    return handle


# -- hourly statistics --------------------------------------------------------------


def hourly_partial(batch: DataFrame) -> DataFrame:
    """The few facts that hourly statistics need of each timed line, once per line of the batch."""
    y = F.col("q_y")
    return batch.where(F.col("ts").isNotNull()).dropDuplicates(["row_no"]).select(
        "row_no",
        "asset_id",
        F.date_trunc("hour", "ts").alias("hour_start"),
        nan_to_null("belt_speed_pv").alias("speed"),
        F.coalesce((y > 0) & ~F.isnan(y), F.lit(False)).alias("yield_sample"),
    )


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Per asset and clock hour: lines, mean belt speed and valid yield samples, each line counted once over all batches."""
    return partials.dropDuplicates(["row_no"]).groupBy("asset_id", "hour_start").agg(
        F.count("*").alias("lines"), F.avg("speed").alias("mean_speed"), F.count_if("yield_sample").alias("yield_samples")
    )


def partial_batch(root: str, partial: Callable[[DataFrame], DataFrame]):
    """Batch handler that writes ``partial(batch)`` to the batch's own folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(batch_path(root, batch_id))

    return handle


# -- typed telemetry upserts --------------------------------------------------------


def upsert_batch(target: str, progress: str, quarantine: str, type_lines: Callable[[DataFrame], DataFrame]):
    """Batch handler: typed lines to the target, null-time lines to quarantine, the batch's last row_no to progress."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("ts").isNull()).dropDuplicates(["row_no"]).write.mode("overwrite").parquet(batch_path(quarantine, batch_id))
        type_lines(batch).write.mode("overwrite").parquet(batch_path(target, batch_id))
        batch.agg(F.max("row_no").alias("last_row_no")).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            batch_path(progress, batch_id)
        )

    return handle


def merged_target(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """The target table: per (asset_id, ts) the typed line with the largest row_no over all batches."""
    return dedup_keep_last(read_batches(spark, target), ["asset_id", "ts"], ["row_no"]).select(*columns)


def last_merged_row(spark: SparkSession, progress: str) -> int | None:
    """The last row_no merged so far (one small row per batch)."""
    row = read_batches(spark, progress).agg(F.max("last_row_no")).first()
    return row[0] if row else None
