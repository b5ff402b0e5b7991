from __future__ import annotations

import math
import random

from barsmith.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score int"


def slow_top(vectors, queries, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q in queries:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_vectors():
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-512, 512) / 512 for _ in range(7)]) for i in range(400)]
    vectors += [(i, [0.5] * 7) for i in range(400, 700)]  # many ties
    vectors += [(700, None), (701, []), (702, [float("nan")] * 7), (703, [None] * 7), (704, [float("inf")] + [0.0] * 6)]
    return vectors + [(705, [1.0, 2.0]), (706, [3.0, -1000.5]), (707, [0.0] * 7)]


def test_best_rows_match_a_slow_version(spark):
    vectors = made_vectors()
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors], SCHEMA).repartition(3)
    queries = {i for i, _ in vectors if i % 50 == 0 or i > 698}
    got = topk.search_top(frame, frame.where(frame.vec_id.isin(*queries)), 5).collect()
    assert sorted(map(tuple, got)) == slow_top(vectors, queries, 5)


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0), (1, [2.0], 0)], SCHEMA)
    got = topk.search_top(frame, frame, 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 256 * 512), (0, 2, 1, 256 * 512), (1, 1, 0, 256 * 512), (1, 1, 0, 256 * 512)]
    assert topk.search_top(frame.limit(0), frame, 5).count() == 0
    assert topk.search_top(frame, frame.limit(0), 5).count() == 0


def test_rows_without_id_and_huge_components_take_no_part(spark):
    frame = spark.createDataFrame([(None, [3.0], 0), (1, [1.0], 0), (2, [2.0], 0), (3, [1e30], 0)], SCHEMA)
    got = topk.search_top(frame, frame, 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 256 * 512), (2, 1, 1, 256 * 512)]
