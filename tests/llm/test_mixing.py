from __future__ import annotations

from collections import defaultdict

import pytest

from barsmith.llm import mixing


def slow_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), list(order)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] >= 3 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            free.remove(s)


def rows():
    made = [("w " * (1 + i * 37 % 200), f"s{i % 7}") for i in range(700)]
    made += [("x " * 9, "tiny")] * 3 + [(None, "s1"), ("", "s2"), ("long " * 30000, "s3"), ("a b c", None), ("", "void")]
    return made


def test_targets_and_taken_words(make_docs):
    made = rows()
    docs = make_docs(made)
    docs = docs.union(docs.where("doc_id in (5, 6)"))
    got = mixing.mix_sizes(docs).collect()
    assert len(got) == len(made) + 2
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        source = made[r.doc_id][1]
        assert r["size"] == len((made[r.doc_id][0] or "").split())
        assert r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        sizes[source] += r["size"]
        taken[source] += r.taken
        longest[source] = max(longest[source], r["size"])
    targets = slow_targets(sizes)
    for r in got:
        assert r.source_size == sizes[made[r.doc_id][1]]
        assert r.target == pytest.approx(targets[made[r.doc_id][1]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(longest[source], 1)
    again = mixing.mix_sizes(docs.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_residuals_meet_over_several_rounds(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 10)
    got = mixing.mix_sizes(make_docs([("w " * (1 + i % 50), f"s{i % 2}") for i in range(1500)])).collect()
    for source in (0, 1):
        mine = [r for r in got if r.doc_id % 2 == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 50


def test_documents_are_repeated_as_often_as_taken(make_docs):
    docs = make_docs(rows()).selectExpr("*", "1 as copies", "2 as size")
    docs = docs.union(docs.where("doc_id in (5, 6)"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    taken = defaultdict(int)
    for r in mixing.mix_sizes(docs).collect():
        taken[r.doc_id] += r.taken // max(r["size"], 1)
    assert counts == {k: v for k, v in taken.items() if v}


def test_empty_table(make_docs):
    empty = make_docs(rows()[:3]).limit(0)
    assert mixing.mix_sizes(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
