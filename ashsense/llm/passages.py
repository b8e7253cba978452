"""Repeated passages found with a sparse suffix array.

Of all suffixes of the word sequences, only those at minimisers are kept: the
position with the smallest hash among neighbouring starts.  The choice depends
on content alone, so two copies of a passage of ``LEAST`` words always keep a
suffix at the same place in it.  Suffixes are sorted by their first words.
Neighbours that agree there are compared further to the left and right, over
every stretch of ``LEAST`` words around the minimiser.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashsense.llm.words import SPACED, Splitter, Words, windows
from ashsense.session import cut_lineage

#: Words in the shortest passage that counts, and in the part that suffixes are sorted by.
LEAST, SEED = 50, 25
_FILTER_BITS = 26
_MASK = (1 << _FILTER_BITS) - 1


def _minimisers(words: Words, least: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every stretch of ``least`` words: its document, start, hash, and the place and hash of its minimiser."""
    seeds, seed_bounds = windows(words, seed)
    whole, bounds = windows(words, least)
    counts = np.where(np.diff(words.bounds) >= least, np.diff(bounds), 0)
    docs = np.repeat(np.arange(len(words)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(starts):
        return docs, starts, *[np.zeros(0, np.uint64)] * 3
    reach = least - seed + 1
    view = np.lib.stride_tricks.sliding_window_view(seeds, reach)
    at = seed_bounds[docs] + starts
    place = np.argmin(view, axis=1)[at]
    return docs, starts, whole[bounds[docs] + starts], starts + place, seeds[at + place]


def _seeds(least: int, seed: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(SPACED)
        for batch in batches:
            for words in splitter.split(batch.column(0)):
                docs, _, _, places, seeds = _minimisers(words, least, seed)
                new = np.ones(len(docs), dtype=bool)
                new[1:] = (docs[1:] != docs[:-1]) | (places[1:] != places[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(seeds[new].view(np.int64))], names=["seed"])

    return read


def _suffixes(least: int, seed: int, shared):
    """One row per minimiser whose seed may occur again, with the hashes of the stretches that it stands for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(SPACED)
        bits = shared.value
        for batch in batches:
            rows, ids = batch.column("row").to_numpy(), batch.column("id")
            for words in splitter.split(batch.column("text")):
                docs, starts, hashes, places, seeds = _minimisers(words, least, seed)
                cell = (seeds & np.uint64(_MASK)).astype(np.int64)
                keep = np.flatnonzero((bits[cell >> 6] >> (cell & 63)) & 1)
                docs, starts, hashes, places, seeds = (x[keep] for x in (docs, starts, hashes, places, seeds))
                new = np.ones(len(docs), dtype=bool)
                new[1:] = (docs[1:] != docs[:-1]) | (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
                first = np.flatnonzero(new)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(docs)).astype(np.int32)), pa.array(hashes.view(np.int64)))
                at = words.first + docs[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[first].view(np.int64)), pa.array(rows[at]), ids.take(pa.array(at)), pa.array(starts[first].astype(np.int64)), lists], names=["seed", "row", "id", "start", "stretches"]
                )

    return read


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From suffixes in order: runs of stretches that an earlier suffix has too, with the nearest document before that has them.

    A very common seed lies in several partitions.  So the stretches with
    which a partition's first seed begins (``side`` 0), and the last copies of
    its last seed's stretches (``side`` 1), come as well, for :func:`_across`.
    """
    part = TaskContext.get().partitionId()
    opening = last_seed = None
    seen, seen_rows, seen_ids = (np.zeros(0, np.int64) for _ in range(3))

    def found(rows, ids, first, last, source, stretch=None, side=None):
        n = len(rows)
        edge = [pa.nulls(n, pa.int64())] * 3 if side is None else [pa.array(stretch), pa.array(np.full(n, part)), pa.array(np.full(n, side))]
        return pa.RecordBatch.from_arrays([*(pa.array(x) for x in (rows, ids, first, last, source)), *edge], names=["row", "id", "first", "last", "source", "stretch", "part", "side"])

    for batch in batches:
        if not batch.num_rows:
            continue
        seeds, rows, ids, starts = (batch.column(c).fill_null(-1).to_numpy() for c in ("seed", "row", "id", "start"))
        lists = batch.column("stretches")
        counts = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(rows)), counts)
        place = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        opening = seeds[0] if opening is None else opening
        if seeds[0] != last_seed:
            seen, seen_rows, seen_ids = seen[:0], seen_rows[:0], seen_ids[:0]
        values = np.concatenate([seen, lists.flatten().to_numpy()])
        all_ids, all_rows = np.concatenate([seen_ids, ids[owner]]), np.concatenate([seen_rows, rows[owner]])
        order = np.argsort(values, kind="stable")
        same = values[order[1:]] == values[order[:-1]]
        before = np.full(len(values), -1)
        before[order[1:][same]] = order[:-1][same]
        before = before[len(seen) :]

        again = np.flatnonzero(before >= 0)
        o, p, s = owner[again], place[again], before[again]
        breaks = np.ones(len(o), dtype=bool)
        breaks[1:] = (o[1:] != o[:-1]) | (p[1:] != p[:-1] + 1) | (all_rows[s[1:]] != all_rows[s[:-1]])
        head = np.flatnonzero(breaks)
        tail = np.append(head[1:], len(o)) - 1 if len(o) else head
        yield found(rows[o[head]], ids[o[head]], p[head], p[tail], all_ids[s[head]])

        new = np.flatnonzero((before < 0) & (seeds[owner] == opening))
        if len(new):
            yield found(rows[owner[new]], ids[owner[new]], place[new], place[new], ids[owner[new]], values[len(seen) + new], 0)
        last_seed = seeds[-1]
        of_last = np.concatenate([np.full(len(seen), seeds[0] == last_seed), seeds[owner] == last_seed])
        newest = order[np.append(~same, True)] if len(order) else order
        keep = newest[of_last[newest]]
        seen, seen_rows, seen_ids = values[keep], all_rows[keep], all_ids[keep]
    if len(seen):
        yield found(seen_rows, seen_ids, seen_rows, seen_rows, seen_ids, seen, 1)


def _across(later: DataFrame) -> DataFrame:
    """All runs, with those whose nearest copy before lies in another partition."""
    columns = ["row", "id", "first", "last", "source"]
    past = Window.partitionBy("stretch").orderBy("part", "side").rowsBetween(Window.unboundedPreceding, -1)
    edges = later.where("side is not null").withColumn("source", F.last(F.when(F.col("side") == 1, F.col("source")), ignorenulls=True).over(past))
    return later.where("side is null").select(columns).union(edges.where("side = 0 and source is not null").select(columns))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = LEAST, seed: int = SEED) -> DataFrame:
    """Passages of at least ``least`` words that an earlier place in ``docs`` has too.

    One row per passage: ``id_col``, ``first_word`` and ``end_word`` (the range
    of words, end excluded) and ``sources``, the ids of documents with the
    nearest earlier copy of a part of it.  Smaller ids are earlier.  Passages
    that overlap or touch are one.  Words are split at spaces and ASCII control
    characters and A-Z is lower-cased.  Null and short texts have no passages.
    Ids are integers; -1 stands for a null id.
    """
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    often = source.select("text").mapInArrow(_seeds(least, seed), "seed long").groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    cell = F.col("seed").bitwiseAND(F.lit(_MASK))
    words = often.groupBy(F.shiftright(cell, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    suffixes = source.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(_suffixes(least, seed, shared), "seed long, row long, id long, start long, stretches array<long>")
    order = ["seed", "id", "row", "start"]
    later = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later, "row long, id long, first long, last long, source long, stretch long, part long, side long")
    later = _across(cut_lineage(later, "later"))

    order = Window.partitionBy("row").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= before + least, 0).otherwise(1)
    marked = later.withColumn("apart", apart).withColumn("island", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("row", "id", "island").agg(F.min("first").alias("first_word"), (F.max("last") + least).alias("end_word"), F.array_sort(F.collect_set("source")).alias("sources")).select(
        F.col("id").alias(id_col), "first_word", "end_word", "sources"
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every later copy of a passage in the documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
