"""Finding benchmark passages in documents by Wu-Manber search over words.

The test strings are windows of consecutive benchmark words.  A shift table,
indexed by the hash of a block of two words, tells how far the search may jump
from a block; most text is skipped that way.  Where the shift is 0, the same
hash picks a bucket of test strings that end with the block, and a comparison
of the words themselves confirms the occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.llm.words import ALPHANUMERIC, Splitter, Words

#: Words in a window.
WINDOW = 13
#: A document is contaminated if benchmark windows cover at least one word in this many.
ONE_IN = 20
#: Benchmark characters searched for at once; a larger benchmark takes several passes.
PASS_CHARS = 50_000_000

_TABLE_BITS = 20
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _words(words: Words, start: int, size: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start : start + size], words.ends[start : start + size]))


class Patterns:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, size: int):
        self.size, self.block = size, min(2, size)
        self.shift = np.full(1 << _TABLE_BITS, size - self.block + 1, dtype=np.int32)
        self.buckets: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))

    def blocks(self, hashes: np.ndarray) -> np.ndarray:
        """Table index of the block that ends at each word."""
        value = hashes.copy()
        if self.block == 2:
            value[1:] = value[1:] * _FACTOR + hashes[:-1]
        return (value * _FACTOR) >> np.uint64(64 - _TABLE_BITS)

    def add(self, words: Words, start: int, blocks: np.ndarray, item: int) -> None:
        last = start + self.size - 1
        for end in range(start + self.block - 1, last + 1):
            self.shift[blocks[end]] = min(self.shift[blocks[end]], last - end)
        self.buckets[int(blocks[last])][_words(words, start, self.size)].add(item)

    def find(self, words: Words) -> Iterator[tuple[int, set[int]]]:
        """Start and items of every occurrence; occurrences may reach over the end of a document."""
        blocks = self.blocks(words.hashes)
        jumps = self.shift[blocks].tolist()
        at, n = self.size - 1, len(jumps)
        while at < n:
            if jump := jumps[at]:
                at += jump
                continue
            start = at - self.size + 1
            if items := self.buckets[int(blocks[at])].get(_words(words, start, self.size)):
                yield start, items
            at += 1


def compile_patterns(items: list[tuple[int, str]], window: int = WINDOW) -> list[Patterns]:
    """Patterns of all items, by length.  Items of fewer words than ``window`` are one string each."""
    by_size: dict[int, Patterns] = {}
    for item, text in items:
        for words in Splitter(ALPHANUMERIC).split(pa.array([text])):
            n = len(words.hashes)
            if n:
                size = min(n, window)
                patterns = by_size.setdefault(size, Patterns(size))
                blocks = patterns.blocks(words.hashes)
                for start in range(n - size + 1):
                    patterns.add(words, start, blocks, item)
    for patterns in by_size.values():
        patterns.buckets = {k: dict(v) for k, v in patterns.buckets.items()}
    return list(by_size.values())


def _search(patterns: list[Patterns], words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Which words are hit, and the items found in each document of the slice."""
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    found: dict[int, set[int]] = defaultdict(set)
    for p in patterns:
        for start, items in p.find(words):
            doc = int(np.searchsorted(words.bounds, start, side="right")) - 1
            if start + p.size <= words.bounds[doc + 1]:
                edges[start] += 1
                edges[start + p.size] -= 1
                found[doc] |= items
    return np.cumsum(edges[:-1]) > 0, found


def _passes(benchmark: DataFrame, pass_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's distinct rows with text, in parts that hold about ``pass_chars`` characters each."""
    rows = benchmark.select(F.col("item_id").alias("item"), "text").where("text is not null and item_id is not null").distinct()
    n = 1 + int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars)
    for part in range(n):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == part).collect()]


#: Columns that :func:`find_benchmark` adds.
ADDED = ("n_words", "hits", "items", "n_hit", "contaminated")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, one_in: int = ONE_IN, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``hits``, ``items``, ``n_hit`` and ``contaminated``, which replace columns of these names.

    ``hits`` lists the ranges [first, last) of words inside any occurrence of a
    benchmark window, ``items`` the ids whose windows occur.  Words are runs of
    digits, letters and non-ASCII characters, with A-Z lower-cased.  A text
    without words, or null, is clean.  Benchmark rows without text or id are
    ignored.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.drop(*ADDED)
    done = rows.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<first:long,last:long>>"), "items": F.array().cast("array<long>")})
    for part in _passes(benchmark, pass_chars):
        done = _one_pass(done, sc.broadcast(compile_patterns(part, window)), text)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])
    return done.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def _one_pass(docs: DataFrame, patterns, text: str) -> DataFrame:
    """Search for one part of the benchmark and merge its hits with those already there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(ALPHANUMERIC)
        for batch in batches:
            n_words, hits, items = [], batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for words in splitter.split(batch.column(text)):
                n_words.append(np.diff(words.bounds))
                hit, found = _search(patterns.value, words)
                for doc, ids in found.items():
                    first, last = words.bounds[doc], words.bounds[doc + 1]
                    here = np.zeros(last - first + 2, dtype=bool)
                    here[1:-1] = hit[first:last]
                    row = words.first + doc
                    for r in hits[row]:
                        here[r["first"] + 1 : r["last"] + 1] = True
                    turns = np.flatnonzero(here[1:] != here[:-1])
                    hits[row] = [{"first": int(a), "last": int(b)} for a, b in zip(turns[::2], turns[1::2])]
                    items[row] = sorted(ids | set(items[row]))
            new = {"n_words": np.concatenate([np.zeros(0, np.int64), *n_words]), "hits": hits, "items": items}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(search, docs.schema)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated ones.

    All columns keep their values, also those named like the ones that
    :func:`find_benchmark` adds.
    """
    aside = {c: f"__own_{c}" if c in ADDED else c for c in docs.columns}
    found = find_benchmark(docs.withColumnsRenamed(aside), benchmark, text=aside[text], **options)
    return found.where(~F.col("contaminated")).select(*[F.col(f"`{own}`").alias(c) for c, own in aside.items()])


def benchmark_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's benchmark hits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated")
