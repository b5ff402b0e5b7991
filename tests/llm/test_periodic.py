"""Runs against a search over all stretches and periods."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barsmith.llm import periodic


def slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // periodic.MIN_POWER + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(periodic.MIN_WORDS, periodic.MIN_POWER * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def slow_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_text(rng: random.Random) -> list[str]:
    """Random words with nested, adjoining and broken repetitions."""
    words = rng.choices("abcdefg"[:rng.randint(1, 7)], k=rng.randint(0, 30))
    for _ in range(rng.randint(0, 4)):
        passage = rng.choices("abcxyz", k=rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 31, 40]))
        times = rng.randint(2, 7)
        if rng.random() < 0.3:
            passage = passage * 4 + ["q"]
        words += (passage * times)[:len(passage) * times - rng.randrange(len(passage))]
        words += rng.choices("abcdefg", k=rng.randint(0, 3))
    return words


def test_all_runs_and_collapsed_texts(spark, make_docs):
    rng = random.Random(12)
    texts = [made_text(rng) for _ in range(1500)]
    docs = make_docs(["\n ".join(t) for t in texts])
    for row in periodic.periodic_runs(docs.repartition(3)).collect():
        words = texts[row.doc_id]
        runs = slow_runs(words)
        assert [tuple(r) for r in row.runs] == runs, words
        assert row.collapsed == slow_collapse(words, runs)


def test_odd_rows(spark, make_docs):
    long = "a b c d e f g h i j " * 60_000
    docs = make_docs([None, "", " \n", "one", "one " * 6, "one " * 5, long, "é é " * 8]).withColumn("runs", F.lit(1))
    docs = docs.union(docs.where("doc_id = 4"))
    rows = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert [rows[i].collapsed for i in range(6)] == ["", "", "", "one", "one", "one one one one one"]
    assert [tuple(r) for r in rows[6].runs] == [(0, 600_000, 10)]
    assert rows[6].collapsed == long[:19]
    assert [tuple(r) for r in rows[7].runs] == [(0, 8, 1)]
    assert periodic.periodic_runs(docs).count() == 9
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_digest_columns(spark, make_docs):
    docs = make_docs(["x y " * 5 + "z " * 9 + "end", "no run here", None])
    top, none, empty = periodic.run_digests(docs).orderBy("doc_id").collect()
    assert (top.n_runs, top.start, top.length, top.period, top.exponent_milli) == (2, 0, 10, 2, 5000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert empty.runs_sha256 == none.runs_sha256 != top.runs_sha256
    assert empty.collapsed_sha256 == docs.select(F.sha2(F.lit(""), 256)).first()[0]
