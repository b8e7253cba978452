"""A pipeline that turns raw documents into a sharded training corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables.  :func:`run` writes every stage as Parquet and
reads it again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.llm.decontamination import decontaminate
from ashsense.llm.jaccard import jaccard_components
from ashsense.llm.mixing import sample_mix
from ashsense.llm.sharding import place
from ashsense.llm.toxicity import fit_toxicity, held_out
from ashsense.session import cut_lineage, drop_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return model.score(docs, into="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the first with the smallest id, or without an id if none has one."""
    keyed = cut_lineage(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed")
    rows = cut_lineage(jaccard_components(keyed, row="__row"), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    groups = rows.groupBy("component").agg(first, F.count("*").alias("n")).where("n > 1")
    groups = cut_lineage(groups.select("component", F.col("first.__row").alias("__first")), "groups")
    others = cut_lineage(rows.join(groups, "component").where("__row <> __first").select("__row"), "others")
    drop_stages(rows, groups)
    return keyed.join(others, "__row", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of the documents with balanced sources, languages and topics."""
    return sample_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return place(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        kept = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
        drop_stages(docs)
        docs = kept
    return docs
