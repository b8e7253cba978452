"""Toxicity scores from weak supervision.

Many weak voters look at a text: single words (a lexicon) and word beginnings
(patterns, which catch inflected and compound forms).  Which ones vote is
learned from labelled documents.  A generative model with a hidden true label
estimates how accurate each voter is and how much voters repeat each other.
The given labels are one more voter, trusted but not infallible.
Its posterior labels then train a linear classifier, which scores any text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.session import cut_lineage

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 20_000
#: Terms that the classifier weighs, and those of them that vote, at most.
TERMS, VOTERS = 4_000, 60
#: A term must be this many times as frequent in toxic documents, and occur in this many of them.
LIFT, LEAST = 6.0, 4
PREFIXES = range(4, 10)
#: Words whose terms a worker keeps at hand; about 30 MB.
REMEMBERED = 50_000
#: Share of given labels taken to be right.
TRUST = 0.98

_WORD = re.compile(r"\w+")


def _of_word(word: str) -> tuple[str, ...]:
    return (word, *(word[:k] + "*" for k in PREFIXES if len(word) > k))


class _Reader:
    """Terms of a text: words, beginnings of longer words, and beginnings that several words have.

    With ``known``, only terms in it count.  A beginning is marked ``**`` if at
    least two words have it, and more in texts with many different words.
    """

    def __init__(self, known: dict[str, int] | None = None):
        self.known, self.seen = known, {}
        self.roots = known and {t.rstrip("*") + "*" if t.endswith("*") else t for t in known}
        self.starts = known and {t[: PREFIXES[0]].rstrip("*") for t in known}

    def _terms(self, word: str) -> tuple[str, ...]:
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            found = _of_word(word) if self.known is None else tuple(t for t in _of_word(word) if t in self.roots)
            if len(word) <= 40:
                self.seen[word] = found
        return found

    def read(self, text: str | None) -> set[str]:
        words = set(_WORD.findall((text or "").lower()))
        often = 2 + len(words) // 400
        if self.known is not None:
            starts, k = self.starts or (), PREFIXES[0]
            words = [w for w in words if w[:k] in starts]
        counts = Counter(t for w in words for t in self._terms(w))
        terms = set(counts) | {t + "*" for t, n in counts.items() if n >= often and t[-1] == "*"}
        return terms if self.known is None else terms & self.known.keys()


@dataclass
class ToxicityModel:
    """Weights of the terms in the log-odds of a text being toxic."""

    intercept: float
    weights: dict[str, float]

    def score(self, docs: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1 in column ``into``; null counts as the empty text."""
        shared = docs.sparkSession.sparkContext.broadcast((self.intercept, self.weights))

        def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            intercept, weights = shared.value
            reader = _Reader(weights)
            for batch in texts:
                odds = np.array([intercept + sum(weights[t] for t in reader.read(x)) for x in batch], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return docs.withColumn(into, F.pandas_udf(scores, "double")(F.col(f"`{text}`").cast("string")))


def _count_terms(sample: DataFrame, known: set[str] | None) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(dict.fromkeys(known, 0) if known is not None else None)
        for batch in batches:
            counts = Counter(t for text in batch["text"] for t in reader.read(text))
            yield pd.DataFrame({"term": list(counts), "n": list(counts.values())}, columns=["term", "n"]).astype({"term": str, "n": "int64"})

    return sample.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _telling_terms(sample: DataFrame, toxic: int, clean: int) -> pd.DataFrame:
    """The terms that set toxic documents apart, best first, with the share of each class that has them."""
    often = _count_terms(sample.where("toxic = 1"), None).where(F.col("n") >= max(LEAST, toxic // 300)).orderBy(F.desc("n"), "term").limit(10 * TERMS).toPandas()
    rest = _count_terms(sample.where("toxic = 0"), set(often["term"])).toPandas().set_index("term")["n"]
    often["hit"] = (often["n"] + 0.1) / (toxic + 1)
    often["false"] = (often["term"].map(rest).fillna(0) + 0.5) / (clean + 1)
    telling = often[often["hit"] >= LIFT * often["false"]].copy()
    telling["gain"] = telling["hit"] * np.log(telling["hit"] / telling["false"])
    return telling.sort_values(["gain", "term"], ascending=[False, True]).head(TERMS).reset_index(drop=True)


def fit_votes(votes: np.ndarray, given: np.ndarray, counts: np.ndarray, hit: np.ndarray, false: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior toxicity of each distinct row of votes and ``given`` label.

    Expectation maximisation with one rate of firing per voter and class.  A
    voter whose votes go with those of others within a class counts for less,
    so that many versions of one clue don't pass for many clues.
    """
    hit, false = hit.copy(), false.copy()
    share = np.ones(votes.shape[1])
    trusted = math.log(TRUST / (1 - TRUST)) * (2 * given - 1)
    for _ in range(rounds):
        odds = trusted + votes @ (share * np.log(hit / false)) + (1 - votes) @ (share * np.log((1 - hit) / (1 - false)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        related = np.zeros((votes.shape[1],) * 2)
        for weight, rate in ((counts * posterior, hit), (counts * (1 - posterior), false)):
            total = weight.sum() + 1
            rate[:] = np.clip((weight @ votes + 0.1) / total, 1e-4, 1 - 1e-4)
            apart = votes - rate
            spread = np.sqrt(rate * (1 - rate))
            related += (apart * weight[:, None]).T @ apart / total / np.outer(spread, spread) / 2
        np.fill_diagonal(related, 0)
        share = 1 / (1 + np.clip(related, 0, 1).sum(axis=0))
    return posterior


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on up to ``sample`` rows of ``labels`` (``id_col``, toxic) and their texts.

    Labels that are null, or contradict each other for one id, are left out.
    Without both kinds of documents the score is the share of toxic ones.
    """
    wanted = labels.where("toxic in (0, 1)").groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most and id is not null")
    wanted = wanted.select("id", "toxic").orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(wanted), "id").select("text", "toxic")
    rows = cut_lineage(rows, "labelled")
    counts = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    prior = (toxic + 0.5) / (toxic + clean + 1)
    terms = _telling_terms(rows, toxic, clean) if toxic and clean else pd.DataFrame()
    if terms.empty:
        return ToxicityModel(math.log(prior / (1 - prior)), {})

    place = {t: i for i, t in enumerate(terms["term"])}
    voters = min(VOTERS, len(place))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(place)
        for batch in batches:
            found = [sorted(place[t] for t in reader.read(x)) for x in batch["text"]]
            yield pd.DataFrame({"terms": found, "votes": [sum(1 << i for i in f if i < voters) for f in found], "toxic": batch["toxic"]})

    read_rows = cut_lineage(rows.mapInPandas(read, "terms array<int>, votes long, toxic int"), "votes")
    ballots = read_rows.groupBy("votes", "toxic").count().orderBy("votes", "toxic").toPandas()
    votes = (ballots["votes"].to_numpy()[:, None] >> np.arange(voters)) & 1
    posterior = fit_votes(votes.astype(float), ballots["toxic"].to_numpy(float), ballots["count"].to_numpy(float), terms["hit"].to_numpy()[:voters], terms["false"].to_numpy()[:voters])

    believed = docs.sparkSession.createDataFrame(pd.DataFrame({"votes": ballots["votes"], "toxic": ballots["toxic"], "p": posterior}))
    vector = F.udf(lambda found: SparseVector(len(place), found, [1.0] * len(found)), _vector_type())
    soft = read_rows.join(F.broadcast(believed), ["votes", "toxic"]).select(vector("terms").alias("features"), F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("side"))
    soft = soft.select("features", "side.*").where("weight > 1e-6").cache()
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, standardization=False).fit(soft)
    soft.unpersist()
    # Each read of the property copies the whole vector from the JVM.
    weights = fitted.coefficients.toArray()
    return ToxicityModel(float(fitted.intercept), {t: float(weights[i]) for t, i in place.items()})


def _vector_type():
    from pyspark.ml.linalg import VectorUDT

    return VectorUDT()


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``, fitted on labels that aren't held out."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    return model.score(docs).withColumn("held_out", held_out()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", "held_out", "score", "predicted")
