"""Placement of documents on shards through a lookup table that the shards fill in turn.

Every shard has its own order of preference over the slots of a table of prime
size.  Taking turns, each claims its next free slot until the table is full
(the scheme known from the Maglev load balancer).  Shards get equal shares, and
when one joins or leaves, few documents move besides its own.  A document's
hash picks a slot, so placing it takes one look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table; a prime well above the number of shards.
SLOTS = 65537
#: Shards that the whole-table job fills.
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number in each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must have distinct names, at least one, and no more than there are slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    at = [_number(f"offset:{s}") % slots for s in shards]
    step = [_number(f"skip:{s}") % (slots - 1) + 1 for s in shards]
    table, filled = [-1] * slots, 0
    while True:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            filled += 1
            if filled == slots:
                return table


def place(docs: DataFrame, shards: Sequence[str] = SHARDS, id_col: str = "doc_id", text: str = "text", slots: int = SLOTS, into: str = "shard") -> DataFrame:
    """``docs`` with the shard's name in column ``into`` (replaced if it is there).

    The slot comes from the id, or from the text where the id is null, so
    repeated rows share a shard and rows without id or text share one too.  The
    broadcast table has ``slots`` rows whatever the size of ``docs``.
    """
    spark = docs.sparkSession
    names = F.array(*[F.lit(s) for s in shards])
    table = spark.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, number int").select(F.col("slot").alias("__slot"), F.element_at(names, F.col("number") + 1).alias("__shard"))
    slot = F.pmod(F.when(F.col(f"`{id_col}`").isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col)), F.lit(slots)).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    return docs.withColumn("__slot", slot).join(F.broadcast(table), "__slot").select(*kept, F.col("__shard").alias(into))


def place_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard."""
    return place(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "source", "n_chars", "shard")
