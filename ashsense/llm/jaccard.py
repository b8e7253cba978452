"""Exact Jaccard join of documents on word n-grams through a token-group matrix.

A document is the set of its n-grams ("tokens", hashed to 64 bits).  Documents
with equal sets collapse into one class first.  Then:

1. Classes are sorted by their smallest token, which similar documents tend to
   share, and cut into groups of bounded size.
2. The matrix says which tokens occur in which group.  If two documents reach
   the threshold, they share a tenth of their tokens among the rarest ones of
   each ("prefix"), so the matrix holds only those.  How many of a document's
   tokens the group's union has there bounds the overlap with its members; a
   group with too few can't qualify.
3. Qualifying groups are opened.  Parity bitmaps bound the overlap with each
   member, and full token sets decide what is left.

Groups are opened in two turns.  First each document meets its own group and,
for each token, the first group that has it; that joins most near copies into
components.  Then only documents that a shared token finds outside the token's
main component meet the token's other groups.  So the work for a large group of
near copies grows with the group, not with its pairs.

All bounds are upper bounds, and pairs are left out only if both are already
connected, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.llm.components import components
from ashsense.llm.words import SPACED, Splitter, windows
from ashsense.session import cut_lineage, drop_stages

SHINGLE = 5
#: Least similarity of linked documents, in percent.
PERCENT = 80
#: Classes in a group.
GROUP = 512
#: Query documents that one task compares with a group at once.
QUERIES = 2048
#: The most frequent tokens, up to this many, count as the least rare; this steers cost, not results.
KNOWN_FREQUENT = 1 << 17
_FLUSH = 1_000_000
_FILTER_BITS = 23


def _token_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text."""
    splitter = Splitter(SPACED)
    for words in splitter.split(texts):
        hashes, bounds = windows(words, size)
        for first, last in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[first:last])


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made of them stays small, too."""
    for batch in batches:
        for first in range(0, len(batch), 256):
            yield batch.slice(first, 256)


def _set_key(tokens: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(blake2b(tokens.tobytes(), digest_size=16).digest(), dtype=np.int64).tolist())


def _least_overlap(total, percent: int):
    """The smallest overlap with which sets of ``total`` members together reach the threshold."""
    return -(-percent * total // (100 + percent))


def _least_shared(n):
    """How many tokens a document of ``n`` tokens and a larger or equal partner have in common in their prefixes, at least."""
    return n // 10 + 1


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    """Parity of the number of tokens per cell, about two cells for each token."""
    cells = 64 << max(0, int(2 * len(tokens) - 1).bit_length() - 6)
    parity = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint8) & 1
    return np.packbits(parity, bitorder="little").view(np.uint64)


def _frequent(docs: DataFrame, size: int, known: int) -> np.ndarray:
    """The most frequent tokens with their counts, in order of token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush():
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 3
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], names=["token", "n"])

        for batch in _few(batches):
            for tokens in _token_sets(batch.column(0), size):
                held.append(tokens)
                n += len(tokens)
                if n >= _FLUSH:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    top = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(known).toPandas()
    table = np.zeros(len(top), dtype=[("token", np.uint64), ("n", np.int64)])
    table["token"], table["n"] = top["token"].to_numpy(np.int64).view(np.uint64), top["n"]
    return np.sort(table, order="token")


def _profiles(docs: DataFrame, frequent, size: int, percent: int) -> DataFrame:
    """Per row: size and key of its set, smallest token, rarest tokens and bitmap."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = frequent.value["token"].copy(), frequent.value["n"].copy()
        for batch in _few(batches):
            sizes, keys, leads, rare, bitmaps = [], [], [], [], []
            for tokens in _token_sets(batch.column("text"), size):
                n = len(tokens)
                sizes.append(n)
                keys.append(_set_key(tokens))
                leads.append(tokens[:1].view(np.int64)[0] if n else 0)
                bitmaps.append(_bitmap(tokens).tobytes() if n else b"")
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    tokens = tokens[np.argsort(np.where(known[at] == tokens, often[at], 0), kind="stable")]
                # A partner shares percent/100 of the tokens, so the first shared ones come no later than this.
                rare.append(tokens[: n - -(-percent * n // 100) + _least_shared(n)] if n else tokens)
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.uint64), *rare]).view(np.int64)))
            high, low = zip(*keys) if keys else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(leads, pa.int64()), prefix, pa.array(bitmaps, pa.binary())],
                names=["row", "id", "n", "high", "low", "lead", "prefix", "bitmap"],
            )

    return docs.mapInArrow(profile, "row long, id long, n long, high long, low long, lead long, prefix array<long>, bitmap binary")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings in order of token and group: those of tokens with several rows, with the token's first group."""
    columns = ("token", "at", "row")
    held = [np.zeros(0, np.int64)] * 3
    token = first = None
    for batch in batches:
        tokens, at, rows = (np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, columns))
        if not len(tokens):
            continue
        new = np.concatenate([[tokens[0] != token], tokens[1:] != tokens[:-1]])
        starts = np.flatnonzero(new)
        lead = np.full(len(tokens), first if first is not None else 0)
        if len(starts):
            lead[starts[0] :] = np.repeat(at[starts], np.diff(np.append(starts, len(tokens))))
        alone = new & np.append(new[1:], False)
        # Whether the last row stays alone shows in the next batch.
        end = len(tokens) - int(new[-1])
        held = [tokens[end:], at[end:], rows[end:]]
        if end:
            token, first = tokens[end - 1], lead[end - 1]
        keep = np.flatnonzero(~alone[:end])
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (tokens, at, rows, lead)], names=[*columns, "lead"])


def _qualifying(hits: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Groups (at) whose token union has enough of a row's tokens; ``hits`` has one row for each such token.

    A partner may have percent/100 of the row's tokens.  Half of those that
    both must share is enough, as the partner may account for the other half.
    """
    smaller = F.ceil(F.col("n") * percent / 100)
    met = hits.groupBy("at", "row").agg(F.count("*").alias("hits")).join(classes.select("row", "n"), "row")
    return met.where(F.col("hits") * 2 >= F.floor(smaller / 10) + 1).select("at", "row")


def _strays(shared: DataFrame, joined: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Rows outside the main component of tokens they share, with the groups that qualify through these tokens.

    Two rows that aren't joined yet can't both be in the main component, so for
    each token that they share, one of them is here.
    """
    label = F.coalesce("component", "row").alias("component")
    shared = cut_lineage(shared.join(joined, F.col("row") == F.col("node"), "left").select("token", "at", "row", label), "labelled")
    main = shared.groupBy("token", "component").agg(F.count("*").alias("n")).groupBy("token").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("n"))
    main = cut_lineage(main.where("n > 1").select("token", "main.component"), "main")
    strays = shared.join(main.withColumnRenamed("component", "main"), "token").where("component <> main").select("token", "row")
    groups = cut_lineage(shared.join(main.select("token"), "token").select("token", "at").distinct(), "groups")
    met = cut_lineage(_qualifying(strays.join(groups, "token").select("at", "row"), classes, percent), "met")
    drop_stages(shared, main, groups)
    return met


def _fold(maps: np.ndarray) -> np.ndarray:
    half = maps.shape[1] // 2
    return maps[:, :half] ^ maps[:, half:]


def _bounded(percent: int):
    """Keeps the queries and members of a group that may still have a partner there."""

    def bound(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, member = rows["n"].to_numpy(), rows["member"].to_numpy()
        width = rows["bitmap"].str.len().to_numpy() // 8
        alive = np.zeros(len(rows), dtype=bool)
        maps = {w: np.stack([np.frombuffer(b, np.uint64) for b in rows["bitmap"][width == w]]) for w in np.unique(width)}
        places = {w: np.flatnonzero(width == w) for w in maps}
        for w in maps:
            for v in (w, 2 * w):
                if v not in maps:
                    continue
                other = maps[v] if v == w else _fold(maps[v])
                for mine, theirs, a, b in ((maps[w], other, places[w], places[v]), (other, maps[w], places[v], places[w]))[: 1 + (v != w)]:
                    q, m = np.flatnonzero(~member[a]), np.flatnonzero(member[b])
                    step = max(1, (1 << 20) // max(1, len(m) * w))
                    for first in range(0, len(q) if len(m) else 0, step):
                        some = q[first : first + step]
                        apart = np.bitwise_count(mine[some][:, None, :] ^ theirs[m][None, :, :]).sum(axis=2, dtype=np.int64)
                        total = sizes[a[some]][:, None] + sizes[b[m]][None, :]
                        near = ((total - apart) // 2 >= _least_overlap(total, percent)) & (rows["row"].to_numpy()[a[some]][:, None] != rows["row"].to_numpy()[b[m]][None, :])
                        alive[a[some[near.any(axis=1)]]] = True
                        alive[b[m[near.any(axis=0)]]] = True
        return rows.loc[alive, ["at", "part", "row", "member"]]

    return bound


def _linked(percent: int):
    """Compares the queries of a group with its members; returns links that connect what is similar."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
        ids, member = rows["row"].to_numpy(), rows["member"].to_numpy()
        inside = np.flatnonzero(member)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tokens = np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in inside]])
        owner = np.repeat(np.arange(len(inside)), sizes[inside])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        root = {int(i): int(i) for i in ids}

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links = []
        for q in np.flatnonzero(~member):
            first, last = np.searchsorted(tokens, sets[q], "left"), np.searchsorted(tokens, sets[q], "right")
            count = last - first
            hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[hits], minlength=len(inside))
            for m in np.flatnonzero(shared >= _least_overlap(sizes[q] + sizes[inside], percent)):
                a, b = top(int(ids[q])), top(int(ids[inside[m]]))
                if a != b:
                    root[max(a, b)] = min(a, b)
                    links.append((int(ids[q]), int(ids[inside[m]])))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return link


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Token sets of the classes in ``wanted`` (high, low); others are skipped by a bitmap of fixed size."""
    cell = F.col("high").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    bits = wanted.groupBy(F.shiftright(cell, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast((high & 63) as int))")).alias("bits")).collect()
    table = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    for word, value in bits:
        table[word] = value
    table = docs.sparkSession.sparkContext.broadcast(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in _few(batches):
            found, size_held = [], 0
            for tokens in _token_sets(batch.column(0), size):
                if not len(tokens):
                    continue
                key = _set_key(tokens)
                at = key[0] & ((1 << _FILTER_BITS) - 1)
                if int(table.value[at >> 6]) >> (at & 63) & 1 and key not in seen:
                    seen.add(key)
                    found.append((*key, tokens.tobytes()))
                    size_held += tokens.nbytes
                if size_held > 16 << 20:
                    yield _sets_batch(found)
                    found, size_held = [], 0
            if len(seen) > 100_000:
                seen.clear()
            yield _sets_batch(found)

    return docs.select("text").mapInArrow(read, "high long, low long, tokens binary")


def _sets_batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], names=["high", "low", "tokens"])


def _open_groups(met: DataFrame, classes: DataFrame, maps: DataFrame, source: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between rows and members of the groups that they meet (at, row).

    A group that very many rows meet is opened in several tasks, each for a
    part of the rows.
    """
    parts = cut_lineage(met.groupBy("at").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts")), "parts")
    part = F.pmod(F.hash("row"), F.col("parts")).alias("part")
    queries = met.join(parts, "at").select("at", part, "row", F.lit(False).alias("member")).join(maps, "row")
    members = classes.select("at", "row").join(parts, "at").select("at", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "row", F.lit(True).alias("member")).join(maps, "row")
    columns = ["at", "part", "row", "member", "n", "bitmap"]
    near = queries.select(columns).union(members.select(columns)).groupBy("at", "part").applyInPandas(_bounded(percent), "at long, part int, row long, member boolean")
    near = cut_lineage(near.join(classes.select("row", "high", "low"), "row"), "near")
    found = cut_lineage(_full_sets(source, near, size), "sets")
    sets = found.dropDuplicates(["high", "low"])
    opened = near.join(sets, ["high", "low"]).select("at", "part", "row", "member", "tokens")
    links = cut_lineage(opened.groupBy("at", "part").applyInPandas(_linked(percent), "a long, b long"), "links")
    drop_stages(parts, near, found)
    return links


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT, row: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``.

    Words are split at spaces and ASCII control characters, with A-Z
    lower-cased.  A text with fewer than ``size`` words has one token: all of
    them.  Two rows link when their token sets have a Jaccard similarity of at
    least ``percent`` / 100.  ``component_id`` is the smallest id that links
    reach, a row's own included.  Texts without words, and nulls, have no
    tokens and link with nothing.  Ids are integers and may repeat or be null;
    a null id never names a component that has another.

    ``row`` may name a column of distinct integers that tells rows with the
    same id apart.  It is then returned too, with ``component``: a number that
    no other component has, even where ids repeat.
    """
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"), (F.col(f"`{row}`") if row else F.monotonically_increasing_id()).alias("row"))
    sc = docs.sparkSession.sparkContext
    frequent = sc.broadcast(_frequent(source, size, KNOWN_FREQUENT))
    rows = cut_lineage(_profiles(source.select("row", "id", "text"), frequent, size, percent), "profiles")

    first = F.min(F.struct("row", "n", "lead")).alias("first")
    classes = rows.where("n > 0").groupBy("high", "low").agg(first).select("high", "low", "first.*")
    ranked = classes.repartitionByRange("lead", "row").sortWithinPartitions("lead", "row").withColumn("at", F.floor(F.monotonically_increasing_id() / GROUP).cast("long"))
    classes = cut_lineage(ranked, "classes")

    postings = rows.select("row", "prefix").join(classes.select("row", "at"), "row").select(F.explode("prefix").alias("token"), "at", "row")
    shared = postings.repartition("token").sortWithinPartitions("token", "at", "row").mapInArrow(_shared, "token long, at long, row long, lead long")
    shared = cut_lineage(shared, "shared")

    maps = rows.select("row", "n", "bitmap")
    near = _qualifying(shared.select(F.col("lead").alias("at"), "row"), classes, percent)
    near = cut_lineage(classes.select("at", "row").union(near).distinct(), "met")
    links = _open_groups(near, classes, maps, source, size, percent)
    far = _strays(shared, components(links), classes, percent)
    more = _open_groups(far, classes, maps, source, size, percent)
    joined = components(links.union(more))

    named = classes.select("high", "low", "row").join(joined, F.col("row") == F.col("node"), "left").select("high", "low", F.coalesce("component", "row").alias("component"))
    ids = rows.where("n > 0").groupBy("high", "low").agg(F.min("id").alias("id"))
    named = cut_lineage(named.join(ids, ["high", "low"]), "named")
    smallest = cut_lineage(named.groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    found = cut_lineage(named.join(smallest, "component").select("high", "low", "component_id", "component"), "components")
    light = cut_lineage(rows.select("row", "id", "n", F.when(F.col("n") > 0, F.col("high")).alias("high"), F.when(F.col("n") > 0, F.col("low")).alias("low")), "rows")
    drop_stages(rows, classes, shared, near, links, far, more, named, smallest)
    keys = [F.col("row").alias(row), F.coalesce("component", "row").alias("component")] if row else []
    return light.join(found, ["high", "low"], "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), *keys)


def jaccard_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
