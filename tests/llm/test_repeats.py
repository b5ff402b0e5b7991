from __future__ import annotations

import random
from collections import Counter

import pytest

from barsmith.llm import repeats


def slow_cut(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 399):
            if counts[d[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("group", [500, 3])
def test_cuts_match_a_slow_version(make_docs, monkeypatch, group):
    """Also where anchors with more than three different passages have their strings counted."""
    monkeypatch.setattr(repeats, "PIECE", 700)
    monkeypatch.setattr(repeats, "GROUP", group)
    rng = random.Random(6)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    a, b, c = fresh(500), fresh(390), fresh(1500)
    texts = [None, "", "short", "short", a, fresh(300) + a + fresh(300), fresh(50) + a[:399], fresh(80) + a[60:] + a[:430],
             b + fresh(20), fresh(20) + b, "x" * 400, "y" * 401, "ab" * 900, c, c, c[:700] + "!" + c[700:], c[300:1000],
             fresh(3000), fresh(200) + c[100:520] + fresh(300) + a[20:450], "z" * 399, "z" * 399]
    texts += [fresh(100 + i) + c[700 - i:1130 + 9 * i] + fresh(50) for i in range(8)]
    docs = make_docs(texts).selectExpr("*", "1 as row", "2 as kept")
    rows = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for i, (size, gone, runs, kept) in enumerate(slow_cut(texts)):
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (size, gone, runs), i
        assert bytes(r.kept) == kept


def test_repeated_rows_and_empty_table(make_docs):
    docs = make_docs(["".join(random.Random(1).choices("abcdef", k=900)), "tiny"])
    rows = repeats.cut_repeats(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in rows) == [(0, 900, 1), (0, 900, 1), (1, 0, 0), (1, 0, 0)]
    assert repeats.cut_repeats(docs.limit(0)).count() == 0
