"""Duplicate operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ashsense.llm import exact, jaccard, passages
from ashsense.llm.components import components

SCHEMA = "doc_id long, text string, component_id string, row string, identity int"


def _texts(seed: int = 3) -> list[str | None]:
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(pick.choices(words, k=n)) for n in (3, 5, 60, 80, 150, 400, 900)]
    out: list[str | None] = [None, "", " \n\t", "one", "ONE", "é É", *base]
    for text in base[2:]:
        for changes in (0, 1, 2, 4, 9):
            edited = text.split(" ")
            for _ in range(changes):
                edited[pick.randrange(len(edited))] = pick.choice(words)
            out.append(("\n" if changes % 2 else " ").join(edited))
    out += [" ".join(pick.choices(words, k=30)) + "\n" + base[3] + "\n" + " ".join(pick.choices(words, k=30)) for _ in range(4)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(_texts())] + [(None, "no id at all", None, None, None), (12, _texts()[12], "x", "y", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_duplicates(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i if i is not None else 1 << 60, i))
    want = sorted((str(i), str(min(g)[2]), len(g), hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, _, i in g)
    for size in (7, exact.BLOCK_CHARS):
        got = exact.exact_duplicates(docs, block_chars=size).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)


def test_jaccard_components(docs):
    rows = [(r.doc_id, _split(r.text)) for r in docs.collect()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and 100 * len(s & t) >= 80 * len(s | t):
                    root[a] = root[b] = min(root[a], root[b])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = sorted((str(i), len(s), str(least[r])) for (i, _), s, r in zip(rows, sets, root))
    got = jaccard.jaccard_components(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert len({w[2] for w in want}) < len(rows) - 10


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_repeated_passages(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    seen, want = set(), []
    for row in sorted(unique.collect(), key=lambda r: r.doc_id):
        words, spans = _split(row.text), []
        for i in range(len(words) - 49):
            stretch = tuple(words[i : i + 50])
            if stretch in seen:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + 50
                else:
                    spans.append([i, i + 50])
            seen.add(stretch)
        want += [(row.doc_id, *s) for s in spans]
    got = passages.repeated_passages(unique).collect()
    assert want and sorted((r.doc_id, r.first_word, r.end_word) for r in got) == sorted(want)
    assert all(r.sources for r in got)


def test_very_common_passage_lies_in_several_partitions(spark):
    passage = " ".join(f"w{i}" for i in range(70))
    docs = spark.createDataFrame([(i, f"start{i} {passage} end{i}") for i in range(600)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got) == list(range(1, 600))
    assert all((r.first_word, r.end_word, r.sources) == (1, 71, [i - 1]) for i, r in got.items())
