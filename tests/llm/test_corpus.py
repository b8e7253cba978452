"""Filters, archives and placement on small made-up inputs."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ashsense.llm import decontamination, mixing, secrets, sharding, toxicity, warc

PAGES = "page_id long, url string, html string, size string, key string"


def test_warc_round_trip(spark, tmp_path):
    big = "".join(random.Random(1).choices("abcdefé<>\r\n", k=200_000))
    rows = [(5, "http://a/", "x"), (2, "http://b/\r\nEvil: 1", "x"), (9, None, "x"), (3, "u", None), (4, "u", ""), (7, "u", big), (8, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "lonely")]
    pages = spark.createDataFrame([(*r, "s", "k") for r in rows], PAGES)
    manifest = warc.write_warc(pages, str(tmp_path / "out"), file_bytes=20_000).collect()
    assert len(manifest) > 1 and sum(m.records for m in manifest) == len(rows)
    for m in manifest:
        assert hashlib.sha256((tmp_path / "out" / m.name).read_bytes()).hexdigest() == m.sha256
    assert not list((tmp_path / "out").glob("_temporary-*"))
    read = warc.read_warc(spark, str(tmp_path / "out"))
    assert read.rdd.getNumPartitions() == len(manifest)
    got = {r.page_id: r for r in read.collect()}
    assert {i: r.refers_to for i, r in got.items()} == {5: 2, 2: None, 9: 2, 3: None, 4: 3, 7: None, 8: None, None: None}
    for i, _, html in rows:
        assert got[i].payload_bytes == len((html or "").encode())
        if got[i].record_type == "response":
            assert got[i].payload.decode() == (html or "")


def test_warc_of_no_pages(spark, tmp_path):
    assert warc.write_warc(spark.createDataFrame([], PAGES), str(tmp_path / "none")).count() == 0
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("pass_chars", [60, 10**6])
def test_benchmark_search(spark, pass_chars):
    pick = random.Random(5)
    words = [f"v{i}" for i in range(30)] + ["Ünï", "x"]
    items = [(i, " ".join(pick.choices(words, k=n))) for i, n in enumerate((40, 25, 13, 12, 2, 14))] + [(50, None), (51, "..."), (None, "v1"), (2, "v3 v4 v5")]
    texts = [None, "", "...", *[" ".join(pick.choices(words, k=60)) for _ in range(12)]]
    texts += [f"{texts[4]} {items[k][1].upper().replace(' ', ', ')} {texts[5]}" for k in range(6)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, hits string, items string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {r.doc_id: r for r in decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), pass_chars=pass_chars).collect()}
    for i, text in enumerate(texts):
        doc, hit, ids = split(text), set(), set()
        for item, t in items:
            test = split(t)
            n = min(13, len(test))
            for k in range(len(test) - n + 1 if n and item is not None else 0):
                for p in range(len(doc) - n + 1):
                    if doc[p : p + n] == test[k : k + n]:
                        hit |= set(range(p, p + n))
                        ids.add(item)
        r = found[i]
        assert (r.n_words, r.n_hit, sorted(r["items"])) == (len(doc), len(hit), sorted(ids))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(doc))
    clean = decontamination.decontaminate(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in found.values())


def test_decontamination_leaves_columns_of_the_same_names_alone(spark):
    rows = [(1, "clean text", "mine", 7, True), (2, "a b c d", "gone", 8, False), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, n_words int, contaminated boolean")
    benchmark = spark.createDataFrame([(1, "A, b, c!")], "item_id long, text string")
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {rows[0], rows[2]}
    assert decontamination.decontaminate(docs.limit(0), benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 3


def test_shards_get_equal_shares_and_move_little(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * 1009
    rows = [(None, "a", "q"), (None, "a", "q"), (None, None, "q"), *[(i, None, "q") for i in range(500)]]
    placed = sharding.place(spark.createDataFrame(rows, "doc_id long, text string, shard string"), names)
    assert placed.columns == ["doc_id", "text", "shard"] and placed.count() == len(rows)
    assert {r.shard for r in placed.collect()} == set(names)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_raking_meets_all_margins(spark):
    pick = random.Random(2)
    cells = [(s, v, t, pick.randrange(1, 900)) for s in "abc" for v in "de" for t in "fgh"]
    targets = {"source": {"a": 0.2, "b": 0.3, "c": 0.5}, "lang": {"d": 0.6, "e": 0.4}, "topic": {"f": 0.1, "g": 0.2, "h": 0.7}}
    frames = {m: spark.createDataFrame(list(t.items()), "value string, target double") for m, t in targets.items()}
    got = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), frames).collect()
    total = sum(r.tokens for r in got)
    for m, target in targets.items():
        for value, share in target.items():
            assert sum(r.tokens * r.weight for r in got if r[m] == value) / total == pytest.approx(share, rel=5e-3)


def test_mixed_sample_keeps_its_budget(spark):
    rows = [(i, "word " * (i % 40), "big" if i % 3 else None, "en" if i % 2 else "de", i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, weight int")
    kept = mixing.sample_mix(docs)
    assert kept.columns == docs.columns
    assert sum(i % 40 for i in (r.doc_id for r in kept.collect())) / sum(i % 40 for i in range(4000)) == pytest.approx(mixing.BUDGET, abs=0.05)
    assert mixing.sample_mix(docs.limit(0)).count() == 0


def test_rows_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i} " + "word " * 10, "s", "en") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert mixing.sample_mix(docs).count() / len(rows) == pytest.approx(mixing.BUDGET, abs=0.05)


def test_small_source_reaches_its_target(spark):
    rows = [(i, "word " * 10, "small" if i % 100 == 0 else "big", "en") for i in range(8000)]
    kept = mixing.sample_mix(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    counts = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    target = 1 / (1 + 99**mixing.TEMPERATURE)
    assert counts["small"] / sum(counts.values()) == pytest.approx(target, rel=0.1)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(30)) for k in "abcd")
    rows = [(1, a), (1, a), (2, a + " end"), (None, a), (None, b), (None, b), (0, c), (3, c), (3, d), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, a), (None, b), (0, c), (3, d), (4, None), (5, "")]))


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults stand in for real ones.
    pick = random.Random(4)
    words, bad = [f"word{i}" for i in range(300)], ["grumblefizz", "snorkwit", "blattermug"]
    rows = []
    for i in range(900):
        toxic = int(i % 5 == 0)
        text = pick.choices(words, k=60) + (pick.sample(bad, 2) if toxic else [])
        pick.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(None, None, "s"), (2000, "", "s")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, 1, t) for i, _, t in rows] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    tested = [(got[i].predicted, t) for i, _, t in rows if got[i].held_out]
    assert len(tested) > 100 and sum(a == b for a, b in tested) / len(tested) > 0.97
    assert got[None].predicted == got[2000].predicted == 0
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("score between 0 and 1").count() == docs.count()


def test_secret_filter_on_held_out_findings(spark):
    # All keys here are random strings made up for the test.
    pick = random.Random(6)
    draw = lambda letters, n: "".join(pick.choices(letters, k=n))
    hexes, mixed = "0123456789abcdef", "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    make = [(lambda: f'token = "{draw(hexes, 39)}1"', 1), (lambda: f"api_key: {draw(mixed, 31)}7", 1), (lambda: f"commit {draw(hexes, 39)}1", 0), (lambda: f"card {draw('0123456789', 16)}", 0)]
    rows = [(i, "some text " + make[i % 4][0](), None, make[i % 4][1]) for i in range(600)]
    findings = spark.createDataFrame(rows, "id long, text string, path string, secret int")
    forest = secrets.train_filter(findings.where("id < 400"))
    docs = findings.where("id >= 400").select(F.col("id").alias("doc_id"), "text", "path", "secret").union(spark.createDataFrame([(None, None, None, None), (9, "", "", 0)], "a long, b string, c string, d int"))
    got = secrets.scan_secrets(docs, forest, path="path").collect()
    assert len(got) == 200 and sum(r.secret == bool(make[r.doc_id % 4][1]) for r in got) >= 195
