"""Phrases whose words belong together, mined with sorted occurrence relations.

An occurrence relation holds a place and a phrase code for every occurrence of
a phrase of one length, in order of place.  The relation of single words is
stored once, without words that are too rare to be in any result.  A phrase of
k + 1 words is two phrases of k words at neighbouring places of one piece, so
merging a relation with itself, one place on, gives the next longer one.  After
each merge the phrases are counted, and only occurrences of frequent ones stay
for the next length: a frequent phrase has only frequent parts.

The merges run where the texts are, as neighbouring places are never in
different rows.  Only counts are shuffled, added up beforehand within tasks.

That filter is a bitmap with a bounded size.  What it lets through wrongly
fails at the next count, so the bound steers cost, not results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashsense.llm.words import Splitter, Words, mix, separators
from ashsense.session import cut_lineage, drop_stages

#: Occurrences of a phrase from which it counts as frequent.
LEAST = 10
#: Words in the longest phrases.
LONGEST = 3
#: Phrases returned for each language.
TOP = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
COVERED = 50

_PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_WORDS = separators((0x20, 0x20), (0x09, 0x0D), *[(b, b) for b in b".,;:!?"])
_ENDS = np.isin(np.arange(256), list(_PIECE_ENDS))
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Words in a row of the stored relation, about.
_ROW = 64
#: Occurrences that a task holds before it adds them up.
_HELD = 1 << 19
#: Largest size of the filter for frequent phrases, as a power of two in bits.
_FILTER_BITS = 28

Relation = tuple[np.ndarray, np.ndarray]


def _language_seed(lang: str) -> np.uint64:
    return np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]


def _occurrences(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of consecutive texts with their rows, places and codes.

    Places skip one number wherever a piece or a text ends.  Codes differ by language.
    """
    langs = batch.column("lang").dictionary_encode()
    kinds = langs.indices.to_numpy()
    seeds = np.array([_language_seed(lang) for lang in langs.dictionary.to_pylist()], dtype=np.uint64)
    for words in Splitter(_WORDS).split(batch.column("text")):
        rows = np.repeat(np.arange(words.first, words.first + len(words)), np.diff(words.bounds))
        if len(rows):
            ends = np.cumsum(_ENDS[words.data], dtype=np.int32)[words.starts]
            apart = (ends[1:] != ends[:-1]) | (rows[1:] != rows[:-1])
            yield words, rows, np.arange(len(rows)) + np.concatenate([[0], np.cumsum(apart)]), mix(words.hashes ^ seeds[kinds[rows]])


def _spelled(words: Words, which: np.ndarray) -> pa.Array:
    lengths = words.ends[which] - words.starts[which]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    letters = words.data[np.arange(bounds[-1]) + np.repeat(words.starts[which] - bounds[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))


def _added_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct code is first, and the sum of its counts."""
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], codes[order][1:] != codes[order][:-1]]))
    return order[starts], np.add.reduceat(counts[order], starts)


def _batches(**columns: pa.Array) -> Iterator[pa.RecordBatch]:
    """One table as many small batches."""
    yield from pa.table(columns).to_batches(max_chunksize=1 << 16)


def _merged(relation: Relation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where the relation has a phrase with another one place on, and both phrases."""
    places, codes = relation
    near = np.flatnonzero(places[1:] == places[:-1] + 1)
    return places[near], codes[near], codes[near + 1]


def _code(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return mix(head * _PAIR + tail)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, code, spelling and number of occurrences of each word, added up over many texts."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        langs, codes, counts, phrases = zip(*held)
        codes = np.concatenate(codes)
        first, n = _added_up(codes, np.concatenate(counts))
        yield from _batches(lang=pa.concat_arrays(langs).take(first), code=pa.array(codes[first].view(np.int64)), phrase=pa.concat_arrays(phrases).take(first).cast(pa.string()), n=pa.array(n))

    for batch in batches:
        for words, rows, _, codes in _occurrences(batch):
            found, first, counts = np.unique(codes, return_index=True, return_counts=True)
            held.append((batch.column("lang").take(rows[first]), found, counts, _spelled(words, first)))
            size += len(found)
            if size > _HELD // 2:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()


class _Frequent:
    """A bitmap over the codes of frequent phrases, sized by their number up to a bound."""

    def __init__(self, phrases: DataFrame):
        n = phrases.count()
        self.bits = min(_FILTER_BITS, max(20, (n * 16).bit_length()))
        cell = F.col("code").bitwiseAND(F.lit((1 << self.bits) - 1))
        # Each row of the result is 128 KB of the bitmap.
        block, byte = F.shiftright(cell, 20), F.col("cell").bitwiseAND(F.lit((1 << 20) - 1))
        cells = phrases.select(block.alias("block"), cell.alias("cell")).select("block", byte.cast("int").alias("cell"))

        def pack(key: tuple, table: pa.Table) -> pa.Table:
            marks = np.zeros(1 << 20, dtype=bool)
            marks[table["cell"].to_numpy()] = True
            return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

        table = np.zeros((1 << self.bits >> 20, 1 << 17), dtype=np.uint8)
        for row in cells.groupBy("block").applyInArrow(pack, "block long, marks binary").toLocalIterator():
            table[row.block] = np.frombuffer(row.marks, np.uint8)
        self.table = phrases.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def keep(self, relation: Relation) -> Relation:
        places, codes = relation
        cell = codes & np.uint64((1 << self.bits) - 1)
        inside = self.table.value[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1
        inside = inside.astype(bool)
        return places[inside], codes[inside]


def _joined(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary row for the values between each two neighbouring bounds."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _all_values(rows: pa.Array, kind: type) -> np.ndarray:
    """The values of all rows together."""
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32)[rows.offset : rows.offset + len(rows) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind)


def _word_relation(texts: DataFrame, frequent: _Frequent) -> DataFrame:
    """The stored relation of frequent words: steps to each place and codes, in order of place.

    A row holds a few whole pieces.  A step is 1 to the neighbouring place and
    2 to any further one, as nothing else matters for merging.
    """

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, places, codes in _occurrences(batch):
                places, codes = frequent.keep((places, codes))
                if len(codes):
                    steps = np.minimum(np.diff(places, prepend=-2), 2).astype(np.uint8)
                    gaps = np.append(np.flatnonzero(steps == 2), len(steps))
                    bounds = np.unique(gaps[np.searchsorted(gaps, np.arange(0, len(steps) + _ROW, _ROW).clip(max=len(steps)))])
                    yield pa.RecordBatch.from_arrays([_joined(steps, bounds), _joined(codes, bounds)], names=["steps", "codes"])

    return texts.mapInArrow(relate, "steps binary, codes binary")


def _phrase_counts(relation: DataFrame, filters: list[_Frequent]) -> DataFrame:
    """Phrases with their code, the codes without the last and without the first word, and their occurrences.

    They have two words more than there are ``filters``: one for the frequent
    phrases of each length from 2 up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            heads, tails = (np.concatenate(p) for p in zip(*held))
            codes = _code(heads, tails)
            first, n = _added_up(codes, np.ones(len(codes), dtype=np.int64))
            yield from _batches(**{name: pa.array(x[first].view(np.int64)) for name, x in (("code", codes), ("head", heads), ("tail", tails))}, n=pa.array(n))

        for batch in batches:
            if not len(batch):
                continue
            places = np.cumsum(_all_values(batch.column("steps"), np.uint8), dtype=np.int64)
            relation = places, _all_values(batch.column("codes"), np.uint64)
            for frequent in filters:
                places, heads, tails = _merged(relation)
                relation = frequent.keep((places, _code(heads, tails)))
            _, heads, tails = _merged(relation)
            held.append((heads, tails))
            size += len(heads)
            if size > _HELD:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    counts = relation.mapInArrow(count, "code long, head long, tail long, n long")
    # Tasks have added up what they hold already, so Spark doesn't try that again before the shuffle.
    return counts.repartition("code").groupBy("code", "head", "tail").agg(F.sum("n").alias("n"))


def _described(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """``counts`` with the phrase and the occurrences of its beginnings and endings, shortest beginning first."""
    part = lambda name: shorter.select(F.col("code").alias(name), F.struct("lang", "phrase", "n", "starts", "ends").alias(f"{name}_part"))
    both = counts.join(part("head"), "head").join(part("tail"), "tail")
    phrase = F.concat("head_part.phrase", F.lit(" "), F.substring_index("tail_part.phrase", " ", -1))
    starts = F.concat("head_part.starts", F.array("head_part.n"))
    ends = F.concat(F.array("tail_part.n"), "tail_part.ends")
    return both.select("head_part.lang", "code", "head", "tail", "n", phrase.alias("phrase"), starts.alias("starts"), ends.alias("ends"))


def best_cut(count: str, starts: str, ends: str) -> Column:
    """The cut with the lowest score, then the earliest: ``score``, ``k``, ``l`` and ``r``.

    Products are decimals, so counts may have 15 digits.
    """
    wide = lambda c: c.cast("decimal(15,0)")
    square = wide(F.col(count)) * wide(F.col(count)) * F.lit(1_000_000).cast("decimal(7,0)")
    cuts = F.arrays_zip(F.col(starts).alias("l"), F.col(ends).alias("r"))
    return F.array_min(F.transform(cuts, lambda cut, k: F.struct(F.call_function("div", square, wide(cut["l"]) * wide(cut["r"])).alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r"))))


def mine_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased in A-Z and split into pieces at punctuation and line
    ends; a phrase lies within one piece.  ``a`` counts its occurrences, at
    least ``least``; overlapping ones count.  Of all cuts in two, the one with
    the lowest score counts, then the earliest: ``l`` and ``r`` are the
    occurrences of both parts and ``score`` is 1,000,000 a^2 / (l r), rounded
    down.  ``n`` counts the language's words.  A phrase inside a longer one
    that has ``covered`` percent of its occurrences is left out.  Order: score
    and ``a`` descending, then phrase.  Rows without text have no words; rows
    without a language count as ``und``.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    words = texts.mapInArrow(_word_counts, "lang string, code long, phrase string, n long").groupBy("lang", "code", "phrase").agg(F.sum("n").alias("n"))
    words = cut_lineage(words, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.array().cast("array<long>")
    shorter = words.where(F.col("n") >= least).select("lang", "code", "phrase", "n", none.alias("starts"), none.alias("ends"))
    relation = cut_lineage(_word_relation(texts, _Frequent(shorter)), "word-relation")

    found, filters = [], []
    for length in range(2, longest + 1):
        counts = _phrase_counts(relation, filters).where(F.col("n") >= least)
        shorter = cut_lineage(_described(counts, shorter), f"phrases-{length}")
        found.append(shorter)
        if length < longest:
            filters.append(_Frequent(shorter))

    drop_stages(relation)

    # A phrase this frequent inside a much longer one is so inside each one between them, too.
    around = [p.select(F.explode(F.array_distinct(F.array("head", "tail"))).alias("code"), F.col("n").alias("around")) for p in found[1:]]
    candidates = []
    for phrases, longer in zip(found, [*around, None]):
        if longer is not None:
            most = longer.groupBy("code").agg(F.max("around").alias("around"))
            phrases = phrases.join(most, "code", "left").where("around is null or 100 * around < %d * n" % covered)
        candidates.append(phrases.select("lang", "phrase", "n", "starts", "ends"))

    scored = reduce(DataFrame.union, candidates).withColumn("cut", best_cut("n", "starts", "ends")).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")

    # The first pass ranks within parts of a language, so that no task gets all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    within = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    best = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64))).withColumn("rank", within("lang", "part")).where(F.col("rank") <= top)
    best = best.withColumn("rank", within("lang")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language in the documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
