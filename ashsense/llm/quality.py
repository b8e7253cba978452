"""Quality rules for documents, led by how often a line recurs across a host.

Menus, notices and licence lines recur in many documents of one host.  Such
lines tell nothing about a document's own text, so they are removed, and a
document that loses most of its words with them is rejected.  Rules on the
document alone (too short, too repetitive) come first.

Texts are read once.  What follows works on a small table of line keys: 64-bit
hashes of lines in lower case, with white space collapsed and digits masked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ashsense.llm.words import SPACED, Splitter, positions, windows
from ashsense.session import cut_lineage

#: A line is common once more than this share of its host's distinct texts have it, in percent ...
SHARE = 2
#: ... and at least this many of them do.
LEAST = 10
#: Share of a document's words in common lines above which it is rejected, in percent.
DEPLETED = 50

_SPACE = r"[\x20\x09-\x0D]+"
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0000000000"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_row(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each two neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _MEASURES]))
def word_measures(texts: pa.Array) -> pa.Array:
    """Counts over the words of each text; all are 0 for a null.

    ``word_chars`` counts code points in words, ``n_symbols`` those among
    ``#*$%&|<>``.  ``n_repeat_words`` counts words inside any run of three
    words that occurs twice or more in the text, the first time included.
    """
    found = [[np.zeros(0, np.int64)] for _ in range(4)]
    for words in Splitter(SPACED, lower=False).split(texts):
        inside = lambda marks: _per_row(words.bounds, np.diff(np.concatenate([[0], np.cumsum(marks)])[np.stack([words.starts, words.ends])], axis=0)[0])
        runs, bounds = windows(words, 3)
        row = np.repeat(np.arange(len(words)), np.diff(bounds))
        order = np.lexsort((runs, row))
        same = (runs[order][1:] == runs[order][:-1]) & (row[order][1:] == row[order][:-1])
        repeated = positions(words, 3)[order[np.append(same, False) | np.append(False, same)]] if len(order) else order
        covered = np.zeros(len(words.hashes) + 2, dtype=np.int64)
        for k in range(3):
            covered[repeated + k] = 1
        columns = np.diff(words.bounds), inside((words.data & 0xC0) != 0x80), inside(_SYMBOLS[words.data]), _per_row(words.bounds, covered[:-2])
        for held, column in zip(found, columns):
            held.append(column)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(f), pa.int64()) for f in found], names=_MEASURES)


def _tidy(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.translate(line, *_ASCII), _SPACE, " "))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    worded = F.filter(_lines(text), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    return (F.size(worded) - F.size(F.array_distinct(worded))).cast("long")


def line_keys(text: Column) -> Column:
    """Key and number of words of every line that has words."""
    tidy = F.filter(F.transform(_lines(text), _tidy), lambda line: line != "")
    return F.transform(tidy, lambda line: F.struct(F.xxhash64(line).alias("key"), (F.length(line) - F.length(F.translate(line, " ", "")) + 1).alias("words")))


def common_lines(rows: DataFrame, share: int = SHARE, least: int = LEAST) -> DataFrame:
    """Each host's common lines, as one array of keys.

    ``rows`` has ``host``, ``digest`` (equal for equal texts, which count once)
    and ``lines`` from :func:`line_keys`.  No more than 100 / ``share`` times
    the average number of lines in a text can be common, so arrays stay small.
    """
    texts = rows.select("host", "digest").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    counts = rows.select("host", "digest", F.explode(F.array_distinct("lines.key")).alias("key")).distinct().groupBy("host", "key").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") >= least).join(texts.where(F.col("texts") >= least), "host").where(F.col("n") * 100 > F.col("texts") * share)
    return often.groupBy("host").agg(F.collect_list("key").alias("common"))


def rate_documents(docs: DataFrame, id_col: str = "doc_id", host: str = "source", text: str = "text", share: int = SHARE, least: int = LEAST) -> DataFrame:
    """One row per row of ``docs``: its id, measures, and whether the rules keep it.

    ``base_failed`` marks texts with fewer than 50 words and those of whose
    words more than half repeat.  ``n_common_words`` counts words in the host's
    common lines; ``kept`` is false if those are more than half of the words,
    or if the base rules failed.  Null texts have no words, null hosts form one
    host.  Ids may repeat or be null: rows are never matched by them.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.concat(F.lit("/"), F.col(f"`{host}`").cast("string")), F.lit("")).alias("host"), F.col(f"`{text}`").alias("text"))
    measured = source.select("id", "host", F.xxhash64("text").alias("digest"), word_measures("text").alias("measures"), repeated_lines(F.col("text")).alias("n_dup_lines"), line_keys(F.col("text")).alias("lines"))
    rows = cut_lineage(measured, "line-keys")
    common = cut_lineage(common_lines(rows, share, least), "common-lines")
    hits = F.array_intersect("lines.key", F.coalesce("common", F.array().cast("array<long>")))
    # As the one element of an array, the hits are found once for a document, not for each of its lines.
    lost = F.transform(F.array(hits), lambda keys: F.aggregate(F.filter("lines", lambda line: F.array_contains(keys, line["key"])), F.lit(0).cast("long"), lambda total, line: total + line["words"]))
    rated = rows.join(common, "host", "left").select("id", "measures.*", "n_dup_lines", lost[0].alias("n_common_words"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    kept = ~F.col("base_failed") & (F.col("n_common_words") * 100 <= F.col("n_words") * DEPLETED)
    columns = [F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words", "base_failed"]
    return rated.withColumn("base_failed", failed).select(*columns, kept.alias("kept"))


def without_common_lines(docs: DataFrame, common: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with the common lines of their hosts taken out of ``text``.

    ``common`` is what :func:`common_lines` returns.  Other lines stay as they
    are, blank ones included; nulls stay null.
    """
    named = common.select(F.col("host").alias("__host"), F.col("common").alias("__common"))
    key = F.coalesce(F.concat(F.lit("/"), F.col(f"`{host}`").cast("string")), F.lit(""))
    own = F.filter(F.split(F.col(f"`{text}`"), "\n", -1), lambda line: ~F.array_contains("__common", F.xxhash64(_tidy(line))))
    rest = F.when(F.col("__common").isNull(), F.col(f"`{text}`")).otherwise(F.array_join(own, "\n"))
    return docs.join(named, key == F.col("__host"), "left").withColumn(text, rest).select(*[F.col(f"`{c}`") for c in docs.columns])


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return rate_documents(spark.read.parquet(f"{folder}/documents.parquet"))
