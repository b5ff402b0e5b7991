from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import neardup


def slow_groups(texts, shingle, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + shingle]) for i in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def made_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "é ü ö", "É ü ö", "x y z a", "a " * 900]
    for size in (12, 40, 150, 600):
        base = [word() for _ in range(size)]
        for copy in range(40):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                edited[rng.randrange(size)] = word()
            texts.append(" ".join(edited))
    return texts + [" ".join(word() for _ in range(80)) for _ in range(60)]


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(make_docs, shingle, percent):
    texts = made_texts()
    sizes, groups = slow_groups(texts, shingle, percent)
    docs = make_docs(texts).selectExpr("*", "1 as node", "2 as first")
    rows = {r.doc_id: r for r in neardup.find_groups(docs, shingle, percent).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert [rows[i].component_id for i in range(len(texts))] == groups
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_chains_of_edits_hold_together(make_docs):
    """Each text differs by one more word from the one before, so most are far from any hub."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    texts = []
    for size in (50, 120):
        words = [word() for _ in range(size)]
        for _ in range(50):
            texts.append(" ".join(words))
            words[rng.randrange(size)] = word()
    rng.shuffle(texts)
    _, groups = slow_groups(texts, 3, 85)
    rows = neardup.find_groups(make_docs(texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups))


def test_one_of_each_group_stays(make_docs):
    docs = make_docs(["a b c d e f g h"] * 3 + [None, "", "other words here"]).selectExpr("*", "1 as gone")
    kept = neardup.keep_one(docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    nameless = docs.where("doc_id > 0").withColumn("doc_id", F.when(F.col("doc_id") == 2, 2))
    kept = neardup.keep_one(nameless.union(nameless)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, ""), (0, ""), (0, ""), (0, ""), (0, "other words here"), (2, "a b c d e f g h")]
    assert neardup.keep_one(docs.limit(0)).count() == 0


def test_agreement_of_bins_estimates_similarity():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        common = rng.integers(0, 2**64, 90, np.uint64)
        a, b = (np.unique(np.append(common, rng.integers(0, 2**64, 5, np.uint64))) for _ in range(2))
        agree.append((neardup.band_keys(a) == neardup.band_keys(b)).mean())
    assert np.mean(agree) == pytest.approx(0.9 ** neardup.ROWS, abs=0.05)
