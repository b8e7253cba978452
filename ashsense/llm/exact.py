"""Exact de-duplication by naming: equal texts get one integer, different texts never do.

Texts are cut into blocks of a fixed number of characters.  Distinct blocks are
sorted and numbered, so a number stands for exactly one block.  Adjacent
numbers are then paired and each distinct pair gets a new number, until one
number is left per text (the naming scheme of Karp, Miller and Rosenberg).  The
number is the text's identity.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.session import cut_lineage

#: Characters in a block.
BLOCK_CHARS = 8192


def _named(values: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``keys`` with a ``name`` each: partition number and rank in sorted order."""
    return values.groupBy(*keys).agg(F.lit(1).alias("one")).drop("one").sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _blocks(text: Column, size: int, each) -> Column:
    last = F.greatest(F.ceil(F.length(text) / size).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: each(F.substring(text, i * size + 1, F.lit(size))))


def _block_names(texts: DataFrame, size: int) -> tuple[DataFrame, bool]:
    """A name for each distinct block, and whether its digest alone finds it."""
    blocks = texts.select(F.explode(_blocks(F.col("body"), size, lambda b: b)).alias("block"))
    names = cut_lineage(_named(blocks, "block").select(F.unhex(F.sha2("block", 256)).alias("digest"), "name", "block"), "block-names")
    shared = names.groupBy("digest").count().where("count > 1")
    return names, shared.isEmpty()


def name_texts(docs: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` without ``text``, with ``identity``, ``n_points`` and ``text_sha256``.

    ``identity`` is equal for two rows exactly if their texts are identical
    after every space and every control character from tab to carriage return
    is deleted.  Null counts as the empty text, which has an identity too.
    ``n_points`` counts the characters of the original text.

    Each distinct block crosses the network once.  Rows find the names of their
    blocks by digest; should two blocks ever share a digest, they do so by the
    blocks themselves.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    body = F.regexp_replace(original, r"[ \t-\r]+", "")
    bodies = docs.select(body.alias("body"))
    names, by_digest = _block_names(bodies, block_chars)
    find = (lambda b: F.struct(F.unhex(F.sha2(b, 256)).alias("digest"))) if by_digest else (lambda b: F.struct(F.unhex(F.sha2(b, 256)).alias("digest"), b.alias("block")))
    keys = ["digest"] if by_digest else ["digest", "block"]

    kept = [c for c in docs.columns if c != text]
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("fields"),
            F.length(original).cast("long").alias("n_points"),
            body.alias("body"),
        ).select("row", "fields", "n_points", F.sha2("body", 256).alias("text_sha256"), _blocks(F.col("body"), block_chars, find).alias("found")),
        "texts",
    )
    parts = rows.select("row", F.posexplode("found").alias("pos", "found")).select("row", "pos", "found.*")
    level = cut_lineage(parts.join(names.select(*keys, "name"), keys).select("row", "pos", "name"), "names")
    length = rows.agg(F.max(F.size("found"))).first()[0] or 1
    while length > 1:
        half = F.col("pos") % 2
        pairs = cut_lineage(
            level.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
                F.max(F.when(half == 0, F.col("name"))).alias("first"), F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("second")
            ),
            "pairs",
        )
        level = cut_lineage(pairs.join(cut_lineage(_named(pairs, "first", "second"), "pair-names"), ["first", "second"]).select("row", "pos", "name"), "names")
        length = (length + 1) // 2
    return rows.drop("found").join(level.select("row", F.col("name").alias("identity")), "row")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    The longest original text stays, then the smallest id.  Of rows that repeat
    even the id, one is kept.  A null id loses to any other.  Columns:
    ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    named = cut_lineage(name_texts(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text")), "text", block_chars), "identities")
    ids = F.col("fields.id")
    best = F.max(F.struct("n_points", (-ids).alias("smallest"), (-F.col("row")).alias("earliest"), ids.alias("id")))
    groups = cut_lineage(named.groupBy("identity").agg(best.alias("best"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, "identity").select(
        ids.alias(id_col), F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == -F.col("best.earliest")).alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


EXACT_DUPLICATES_SQL = r"""
WITH body AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_points, sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g')) AS text_sha256 FROM documents
), ranked AS (
  SELECT *, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size, row_number() OVER w = 1 AS kept
  FROM body WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_points DESC, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, keep_id, group_size, kept, text_sha256 FROM ranked
"""
