"""Quality rules against a plain Python version, on small made-up documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ashsense.llm import quality

SPACE = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, source string, text string, lines string, common int"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    worded = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(worded) - len(set(worded)), len(inside)


def tidy(line):
    line = re.sub("[A-Z]", lambda m: m[0].lower(), line)
    return re.sub(SPACE, " ", re.sub("[0-9]", "0", line)).strip(" ")


def verdicts(rows, share, least):
    hosts = {}
    for _, host, text in rows:
        hosts.setdefault(host, set()).add(text)
    common = {}
    for host, texts in hosts.items():
        count = {}
        for text in texts:
            for line in {tidy(x) for x in (text or "").split("\n")} - {""}:
                count[line] = count.get(line, 0) + 1
        common[host] = {line for line, n in count.items() if n >= least and n * 100 > len(texts) * share}
    for i, host, text in rows:
        n, chars, symbols, dup, repeat = measures(text)
        lost = sum(len(tidy(x).split(" ")) for x in (text or "").split("\n") if tidy(x) in common[host])
        failed = n < 50 or repeat * 100 > n * 50
        yield i, n, chars, symbols, dup, repeat, lost, failed, not failed and lost * 100 <= n * 50


def sample():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "𝄞#", "a|b", "<p>", "X"]
    notice = " ".join(pick.choices(words, k=35))
    rows = [(None, None, None), (None, "a", ""), (1, "a", " \n\t\n\x0b"), (1, "a", "one two"), (2, "b", "x y z " * 30), (3, "b", "a b c " * 60)]
    for i in range(60):
        own = [" ".join(pick.choices(words, k=pick.randint(1, 30))) for _ in range(pick.randint(1, 6))]
        if i % 3 == 0:
            own.insert(pick.randint(0, len(own)), f"  {notice.upper() if i % 2 else notice}\tPage {i % 10}\r")
        if i % 7 == 0:
            own += own[:2]
        rows.append((i % 50, pick.choice(["a", "a", "b", None]), "\n".join(own)))
    return rows + rows[10:40] * 2


def test_against_plain_version(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in quality.rate_documents(docs, share=10, least=4).collect()]
    want = list(verdicts(rows, 10, 4))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[6] and not r[7] and not r[8] for r in want) and any(r[6] and r[8] for r in want)


def test_very_long_text_and_empty_table(spark):
    text = "\n".join(f"line {i} of a long text é" for i in range(60_000)) + "\nline 5 of a long text é"
    row = quality.rate_documents(spark.createDataFrame([(7, "a", text, "x", 1)], SCHEMA)).first()
    assert (row.n_words, row.n_dup_lines, row.kept) == (60_001 * 7, 1, False)
    assert quality.rate_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_lines_leave_the_text(spark):
    rows = [(i, "a", f"Menu {i}\nbody {'x' * i}\n\nend{'y' * i}") for i in range(20)] + [(99, None, None), (98, "b", "Menu 1")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    keyed = docs.select(F.coalesce(F.concat(F.lit("/"), "source"), F.lit("")).alias("host"), F.xxhash64("text").alias("digest"), quality.line_keys(F.col("text")).alias("lines"))
    cleaned = quality.without_common_lines(docs, quality.common_lines(keyed))
    got = {r.doc_id: (r.text, r.common) for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and len(got) == len(rows)
    assert got[3] == ("body xxx\n\nendyyy", 1) and got[99] == (None, 1) and got[98] == ("Menu 1", 1)
