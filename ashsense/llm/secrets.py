"""Secret scanning with a random forest that weeds out false findings.

A pattern proposes long strings of key characters with a digit.  Most are
harmless: checksums, commit ids, numbers, paths.  A forest trained on labelled
findings tells them apart by length, changes between kinds of characters,
words of a dictionary inside the string, the path and the words before it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashsense.session import cut_lineage

#: Labelled findings that the forest is trained on, at most.
SAMPLE = 20_000
TREES, DEPTH = 40, 8
#: Characters before a candidate in which neighbouring words are sought.
NEARBY = 48

#: Words whose presence before a candidate is a feature each.
NEIGHBOURS = ("key", "token", "secret", "password", "auth", "api", "bearer", "credential", "commit", "sha", "hash", "checksum", "digest", "md5", "uuid", "id", "card", "phone", "version", "example")
#: Words that ordinary names, addresses and placeholders are made of.
DICTIONARY = ("account", "build", "config", "content", "data", "default", "dummy", "example", "file", "image", "index", "item", "main", "name", "null", "page", "path", "placeholder", "post", "release", "sample", "server", "static", "test", "user", "version", "your")
#: Parts of paths where strings are rarely live.
QUIET_PATHS = ("test", "example", "sample", "doc", "fixture", "lock", "vendor")

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
_INSIDE = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_WORD = re.compile(r"[a-z0-9]+")


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(found: str, before: str, path: str) -> list[float]:
    """What the forest sees of one candidate."""
    n, kinds, counts = len(found), [_kind(c) for c in found], Counter(found)
    changes = Counter((a, b) for a, b in zip(kinds, kinds[1:]))
    near = set(_WORD.findall(before.lower().replace("_", " ")))
    return [
        float(n),
        -sum(k / n * math.log2(k / n) for k in counts.values()),
        float(all(c in "0123456789abcdefABCDEF" for c in found)),
        *[kinds.count(k) / n for k in range(4)],
        *[changes[a, b] / (n - 1) for a in range(4) for b in range(4) if a != b],
        sum(len(m) for m in _INSIDE.findall(found.lower())) / n,
        float(before.rstrip().endswith(("=", ":", '"', "'", "= \"", ": \""))),
        *[float(w in near) for w in NEIGHBOURS],
        *[float(w in path.lower()) for w in QUIET_PATHS],
    ]


def candidates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Every candidate in whole texts: ``id``, ``start``, ``length`` and ``features``.  Null texts have none."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, body, where in zip(batch["id"].astype("Int64"), batch["text"], batch["path"]):
                for m in _CANDIDATE.finditer(body or ""):
                    if any(c.isdigit() for c in m[0]):
                        rows.append((i, m.start(), len(m[0]), features(m[0], body[max(0, m.start() - NEARBY) : m.start()], where or "")))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "features"]).astype({"id": "Int64"})

    where = F.col(f"`{path}`").cast("string") if path else F.lit(None).cast("string")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"), where.alias("path"))
    return rows.mapInPandas(scan, "id long, start long, length long, features array<double>")


def train_filter(findings: DataFrame, sample: int = SAMPLE, seed: int = 0) -> RandomForestClassificationModel:
    """A forest from labelled ``findings``: ``id``, ``text`` with one candidate, ``path`` and ``secret`` (0 or 1).

    At most ``sample`` rows are used.  Rows without a label or a candidate are
    skipped; both labels must occur.
    """
    rows = findings.where("secret in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = cut_lineage(rows.select("id", "text", "path", F.col("secret").cast("double").alias("label")), "findings")
    seen = candidates(rows, "id", "text", "path").join(F.broadcast(rows.select("id", "label")), "id")
    data = cut_lineage(seen.select("label", "features"), "features").select("label", array_to_vector("features").alias("features"))
    if data.select("label").distinct().count() < 2:
        raise ValueError("training needs labelled findings of both kinds")
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(data)


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, id_col: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Every candidate in ``docs``: ``id_col``, ``start``, ``length``, ``score`` and ``secret`` (score of at least 0.5).

    The strings themselves are not returned, so that a report leaks nothing.
    """
    found = candidates(docs, id_col, text, path).withColumn("features", array_to_vector("features"))
    score = vector_to_array("probability")[1]
    return forest.transform(found).select(F.col("id").alias(id_col), "start", "length", score.alias("score"), (score >= 0.5).alias("secret"))
