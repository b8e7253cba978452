"""The Merkle manifest against a plain Python tree."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ashsense.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, lo int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes, paths):
    """The last node above ``nodes``; adds the siblings on the way to each node's path."""
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for first in range(0, len(nodes), 16):
            run = nodes[first : first + 16]
            for k in range(len(run)):
                for i in groups[first + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            merged.append(sum(groups[first : first + 16], []))
        nodes, groups = above, merged
    return nodes[0]


def plain(rows):
    """Per row, in order of source, id and digest: (id, leaf, subroot, root, path)."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    subroots, found = [], []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        paths = [[] for _ in own]
        subroots.append(climb([leaf(r) for r in own], paths))
        found.append((own, paths))
    tops = [[] for _ in subroots]
    root = climb(subroots, tops) if subroots else None
    return [(row[0], leaf(row), subroot, root, path + top) for (own, paths), subroot, top in zip(found, subroots, tops) for row, path in zip(own, paths)]


def sample(n, sources):
    pick = random.Random(n)
    rows = [(pick.choice([None, *range(n)]), pick.choice(sources), pick.choice(["en", None]), pick.choice([None, 5]), pick.choice([None, "", "Größe 7", "x" * pick.randint(1, 99)]), "p", 1) for _ in range(n)]
    return rows + rows[: n // 10]


@pytest.mark.parametrize("n, sources", [(1, ["a"]), (700, ["a"] * 9 + ["b", None, ""]), (60, [None, *[f"ü{i}" for i in range(40)]]), (16, ["a"])])
def test_against_plain_tree(spark, n, sources):
    rows = sample(n, sources)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    found = manifest.merkle_manifest(docs)
    assert found.columns == ["doc_id", "source", "lang", "n_chars", "text", "lo", "leaf", "subroot", "root", "path"]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain(rows), key=repr)
    assert found.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_no_rows(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA + ", leaf string")).count() == 0


def test_changed_copy_is_found(spark, tmp_path):
    rows = [r[:5] for r in sample(90, ["a", "b", None])] + [(i, "a", "en", 3, "Big") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = {leaf(r): r for r in rows}
    proofs = {}
    for _, own, _, _, path in plain(rows):
        proofs.setdefault(own, set()).add(digest(*[left + right for left, right in path]))
    got = manifest.manifest_job(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and {r.verified for r in got} == {True, False}
    for r in got:
        i, text = texts[r.leaf][0], texts[r.leaf][4] or ""
        changed = i is not None and zlib.crc32(str(i).encode()) % 5 == 0 and text != text.lower()
        assert r.verified == (not changed) == (r.folded_root == r.root) and r.proof_sha256 in proofs[r.leaf]
