"""Phrase mining against a plain Python version, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ashsense.llm import phrases

SCHEMA = "doc_id long, lang string, text string, n int, phrase string"


def plain(rows, longest, least, covered, top):
    words, counts = Counter(), {}
    for _, lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for k in range(1, longest + 1):
                for i in range(len(piece) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(piece[i : i + k])] += 1
    for lang, f in counts.items():
        likely = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {}
        for p, a in likely.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    parts[p[i : i + k]] = max(a, parts.get(p[i : i + k], 0))
        scored = []
        for p, a in likely.items():
            if 100 * parts.get(p, 0) >= covered * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 25)])
def test_against_plain_version(spark, longest, top):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(25)] + ["Ü", "ﬀ", "𝄞", "-", "W1"]
    ends = [" ", " ", " ", " ", " ", "\t", ". ", ",", "\n", " ", " ; "]
    fixed = ["New  York City", "red\ttape", "so so so so", "Größe"]
    rows = [(i, pick.choice(["en", "en", "de", None, "und"]), "".join(pick.choice(fixed if pick.random() < 0.2 else words) + pick.choice(ends) for _ in range(pick.randint(0, 90)))) for i in range(900)]
    rows += [(None, "en", None), (1, None, ""), (1, "fr", "only a few words"), (2, "es", "..."), *rows[:30]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(6)
    got = [tuple(r) for r in phrases.mine_phrases(docs, longest=longest, top=top).collect()]
    want = list(plain(rows, longest, 10, 50, top))
    assert sorted(got) == sorted(want) and len(want) > 30


def test_long_text_and_large_counts(spark):
    text = "alpha beta " * 300_000 + ". gamma"
    got = [tuple(r) for r in phrases.mine_phrases(spark.createDataFrame([(1, "en", text, 1, "x")], SCHEMA)).collect()]
    assert got == list(plain([(1, "en", text)], 3, 10, 50, 2000))


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 4_000_000_009, 5_000_000_021
    row = spark.createDataFrame([(a, [left], [right])], "n long, starts array<long>, ends array<long>").select(phrases.best_cut("n", "starts", "ends").alias("cut")).first().cut
    assert (row.score, row.l, row.r) == (10**6 * a * a // (left * right), left, right)
