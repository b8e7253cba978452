"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are counted per cell of source, language and topic.  The cell weights
are then raked: scaled so that the sources get their target shares, then the
languages, then the topics, round after round until all three hold.  Documents
are drawn at rates in proportion to the weight of their cell.  A rate above 1
means whole copies and a chance of one more, so small groups reach their
targets too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.session import cut_lineage

#: Target shares are the corpus shares to this power: below 1, small groups gain.
TEMPERATURE = 0.7
#: Expected tokens of the sample, extra copies included, as a share of the corpus's.
BUDGET = 0.7
#: Raking ends when no margin is off by more than this share of its target.
TOLERANCE = 1e-3
ROUNDS = 50
MARGINS = ("source", "lang", "topic")


def topic_of(text: str = "text") -> Column:
    """A coarse kind of text, for corpora without topic labels."""
    t = F.coalesce(F.col(text), F.lit(""))
    return (
        F.when(t.contains("Licensed under"), "licence")
        .when(t.contains(" | "), "table")
        .when(F.length(t) < 500, "note")
        .when(F.length(t) < 5000, "article")
        .otherwise("long read")
    )


def tempered_targets(cells: DataFrame, margin: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target shares (``value``, ``target``) of one margin: token shares to a power, summing to 1."""
    powers = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), temperature).alias("power"))
    return powers.crossJoin(F.broadcast(powers.agg(F.sum("power").alias("all")))).select("value", (F.col("power") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` with a ``weight`` per token such that each margin's shares meet its targets.

    ``cells`` has one row per combination of the margins, with its ``tokens``.
    Values without a target get weight 0.  If the targets can't all be met
    together, the last margin's hold and the others' are as near as raking gets.
    """
    named = {m: cut_lineage(t.select(F.col("value").alias(m), F.col("target").alias(f"{m}_target")), "targets") for m, t in targets.items()}
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    state = cells.withColumn("weight", F.lit(1.0))
    for m, t in named.items():
        state = state.join(t, m, "left").fillna(0.0, [f"{m}_target"])
    state = cut_lineage(state, "cells")
    for _ in range(rounds):
        off = []
        for m in named:
            sums = state.groupBy(m).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now"))
            ratio = F.when(F.col("now") > 0, F.col(f"{m}_target") * F.lit(float(total)) / F.col("now")).otherwise(0.0)
            state = state.join(sums, m).withColumn("weight", F.col("weight") * ratio).withColumn(f"{m}_off", F.when(F.col(f"{m}_target") > 0, F.abs(ratio - 1)).otherwise(0.0)).drop("now")
            off.append(f"{m}_off")
        state = cut_lineage(state, "cells")
        if (state.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0] or 0.0) <= tolerance:
            break
        state = state.drop(*off)
    return state.select(*named, "tokens", "weight")


def _cell(docs: DataFrame, topic: Column | None, text: str) -> DataFrame:
    """``docs`` with the cell of each row in ``__source``, ``__lang`` and ``__topic``."""
    topic = topic if topic is not None else topic_of(text)
    return docs.withColumns({"__source": F.coalesce("source", F.lit("")), "__lang": F.coalesce("lang", F.lit("")), "__topic": F.coalesce(topic, F.lit(""))})


def rates(docs: DataFrame, topic: Column | None = None, targets: dict[str, DataFrame] | None = None, text: str = "text", budget: float = BUDGET) -> DataFrame:
    """The ``weight`` and ``rate`` (expected copies of a document) of each cell of source, language and topic.

    ``topic`` is an expression over ``docs`` (default :func:`topic_of`) and
    ``targets`` maps margins to tables of ``value`` and ``target`` (default:
    tempered shares).  A null source or language is a group of its own, shown
    as an empty string.
    """
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"\S+")), F.lit(0)).cast("long")
    keyed = _cell(docs, topic, text).select(*[F.col(f"__{m}").alias(m) for m in MARGINS], words.alias("tokens"))
    cells = cut_lineage(keyed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = rake(cells, targets or {m: tempered_targets(cells, m) for m in MARGINS})
    total, weighted = weights.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("weight"))).first()
    scale = budget * total / weighted if weighted else 0.0
    return cut_lineage(weights.select(*MARGINS, "weight", (F.col("weight") * scale).alias("rate")), "rates")


def draw(docs: DataFrame, found: DataFrame, topic: Column | None = None, id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with their cell, ``__weight``, ``__rate`` and ``__copies``.

    A row's draw depends on its id and text alone, so it is the same each time.
    Rows without an id draw by their text, and rows that repeat both share a
    draw.
    """
    found = found.select(*[F.col(c).alias(f"__{c}") for c in found.columns])
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text}`")), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("__rate")
    copies = (whole + (share < F.col("__rate") - whole).cast("int")).cast("int")
    return _cell(docs, topic, text).join(found, [f"__{m}" for m in MARGINS]).withColumn("__copies", copies)


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The sampled rows of ``docs``, each as often as drawn, with their own columns; ``options`` are those of :func:`rates`."""
    chosen = draw(docs, rates(docs, **options), options.get("topic"), text=options.get("text", "text"))
    copies = chosen.where("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cell, sampling rate and drawn copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    added = [F.col(f"__{c}").alias(c) for c in (*MARGINS, "weight", "rate", "copies")]
    return draw(docs, rates(docs)).select("doc_id", *added)
