"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  Within a branch (such as a source) they are ranked by a key,
and every ``fanout`` consecutive nodes become a parent until one node is left.
The branches' last nodes form the top of the tree in the same way.

Every node is labelled with the interval of leaf ranks that it covers.  An
ancestor contains its descendants' intervals, so nodes find their parent by a
join on the level's interval bucket and on containment.  The siblings of a node
are what its parent's interval holds beyond its own.  Each level attaches to
the next higher one, which already knows its own way to the root; so a parent
meets at most ``fanout`` nodes, however many rows lie below.

Only digests and labels are shuffled, never the rows' texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashsense.session import cut_lineage

FANOUT = 16

_PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value as text."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, given the digests left and right of each node on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``lo``, each row's rank within its ``branch`` from 0, without one task for a whole branch."""
    spread = rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    rows = cut_lineage(spread.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33).alias("part")
    # A branch has one row per partition here, so this window stays small.
    parts = rows.groupBy("branch", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("branch").orderBy("part")) - F.col("n")
    parts = cut_lineage(parts.select("branch", "part", (before - F.col("first")).alias("shift")), "leaf-counts")
    return rows.withColumn("part", part).join(parts, ["branch", "part"]).withColumn("lo", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _grown(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves, lowest first, and each branch's last node.

    A node covers the leaf ranks ``lo`` to ``hi`` of its branch and holds its
    ``children`` with theirs.  The last nodes come as ``branch``, ``height``
    (0 for a lone leaf) and ``subroot``.
    """
    levels, ends = [], []
    nodes = leaves.select("branch", "lo", F.col("lo").alias("hi"), "digest")
    while True:
        bucket = F.floor(F.col("lo") / fanout ** (len(levels) + 1)).alias("bucket")
        runs = nodes.groupBy("branch", bucket).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        runs = cut_lineage(runs.select("branch", "bucket", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), "children"), "nodes")
        # Only the last node of a branch is alone in its first run.
        alone = (F.size("children") == 1) & (F.col("lo") == 0)
        ends.append(runs.where(alone).select("branch", F.lit(len(levels)).alias("height"), F.col("children")[0]["digest"].alias("subroot")))
        level = runs.where(~alone)
        if level.isEmpty():
            return levels, reduce(DataFrame.union, ends)
        levels.append(level)
        nodes = level.select("branch", "lo", "hi", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"))


def _attached(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the path, subroot and root that they get through the parent whose interval contains theirs."""
    bucket = F.floor(F.col("lo") / width)
    inside = (F.col("branch") == F.col("of")) & (bucket == F.col("slot")) & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
    digests = lambda beside: F.array_join(F.transform(F.filter("family", beside), lambda node: node["digest"]), "")
    step = F.struct(digests(lambda node: node["hi"] < F.col("lo")).alias("left"), digests(lambda node: node["lo"] > F.col("hi")).alias("right"))
    path = F.when(F.col("family").isNull(), F.col("rest")).otherwise(F.concat(F.array(step), "rest"))
    return nodes.join(parents, inside).withColumn("path", path).drop("of", "slot", "from", "to", "family", "rest")


def _parents(levels: list[DataFrame], ends: DataFrame, fanout: int) -> DataFrame:
    """What the leaves attach to, found level by level from the top.

    ``ends`` tells how each branch goes on above its last node: ``path``,
    ``subroot`` and ``root``.  That counts as a parent without a family.
    """
    family = levels[0].schema["children"].dataType if levels else "array<struct<lo:long,hi:long,digest:string>>"
    span = [F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("from"), F.lit((1 << 63) - 1).alias("to"), F.lit(None).cast(family).alias("family")]
    last = lambda height: ends.where(F.col("height") == height).select(F.col("branch").alias("of"), *span, F.col("path").alias("rest"), "subroot", "root")
    parents = last(len(levels))
    for height in range(len(levels), 0, -1):
        nodes = _attached(levels[height - 1], parents, fanout ** (height + 1))
        nodes = nodes.select(F.col("branch").alias("of"), F.col("bucket").alias("slot"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("family"), F.col("path").alias("rest"), "subroot", "root")
        parents = cut_lineage(nodes.union(last(height - 1)), "paths")
    return parents


def merkle_manifest(rows: DataFrame, digest: str = "leaf", branch: str = "source", key: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """``rows`` with ``subroot`` of their branch, ``root`` and ``path``, the siblings on the way from the row to the root.

    ``digest`` names the column with each row's own digest, such as that of
    :func:`row_digest`.  Leaves ascend by ``key``, nulls first; rows with the
    same key by digest.  Branches ascend bytewise, the null branch first.  A
    lone node is its own root, so a single row has an empty path.  An empty
    table has no root and gives no rows.  Existing columns named ``subroot``,
    ``root`` or ``path`` are replaced.
    """
    named = F.coalesce(F.concat(F.lit("/"), F.col(f"`{branch}`").cast("string")), F.lit("")).alias("branch")
    leaves = _ranked(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), named, F.col(f"`{key}`").alias("key"), F.col(f"`{digest}`").alias("digest")), ["key", "digest"])
    levels, ends = _grown(leaves, fanout)
    ends = cut_lineage(ends, "subroots")

    top = _ranked(ends.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "height", F.col("subroot").alias("digest")), ["name"])
    upper, last = _grown(top, fanout)
    last = last.select("branch", "height", "subroot", F.col("subroot").alias("root"), F.array().cast(_PATH).alias("path"))
    top = _attached(top.withColumn("hi", F.col("lo")), _parents(upper, last, fanout), fanout)
    ends = cut_lineage(top.select(F.col("name").alias("branch"), "height", F.col("digest").alias("subroot"), "root", "path"), "subroots")

    found = _attached(leaves.withColumn("hi", F.col("lo")), _parents(levels, ends, fanout), fanout)
    own = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return found.select(*own, "subroot", "root", "path")


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy with some texts in lower case still matches it.

    The copy differs in the documents whose id has a CRC-32 that 5 divides, if
    they have a capital letter.  Their folded root then differs from the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", row_digest(*fields(F.col("text"))).alias("leaf"), F.when(changed, row_digest(*fields(lowered))).alias("copy"))
    found = merkle_manifest(leaves).withColumn("folded_root", fold(F.coalesce("copy", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
