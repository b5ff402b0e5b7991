"""The insults here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import toxicity


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 1, 5, 2])
    features = rng.normal(size=(11, 3))
    field = toxicity.Field(rng.normal(size=3), rng.normal(size=(2, 2)))
    toxic, pairs = toxicity.marginals(field, features, lengths)
    slow, slow_pairs, end = [], np.zeros((2, 2)), 0
    for n in lengths:
        own, end = features[end:end + n] @ field.emission, end + n
        total, each, both = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(2**n):
            y = np.array([code >> i & 1 for i in range(n)])
            p = np.exp(own @ y + sum(field.transition[a, b] for a, b in zip(y, y[1:])))
            total += p
            each += p * y
            for a, b in zip(y, y[1:]):
                both[a, b] += p
        slow.extend(each / total)
        slow_pairs += both / total
    assert toxic == pytest.approx(np.array(slow))
    assert pairs == pytest.approx(slow_pairs)


def made_documents(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(5, 60))
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(["Blorgh", "znarf!", "quibbo,"])
        noisy = toxic if rng.random() > 0.03 else not toxic
        rows.append((i, "\n".join([" ".join(text[:20]), " ".join(text[20:])]), int(noisy), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, truth int")


def test_held_out_documents_and_offsets(spark):
    docs = made_documents(spark)
    held = toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.train(docs.where(~held).select("text", "toxic"))
    rows = toxicity.score_texts(docs.withColumn("score", F.lit(1)), model).join(docs.where(held), "doc_id").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.truth) for r in rows) >= 0.98 * len(rows)
    for r in rows:
        for span in r.spans:
            assert set(r.text[span.start:span.end].lower().replace(",", "").replace("!", "").split()) <= {
                "blorgh", "znarf", "quibbo"}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!"), (4, "x " * 50000), (4, "x " * 50000), (5, "BLORGH")],
                                "doc_id long, text string")
    scores = [(r.doc_id, round(r.score)) for r in toxicity.score_texts(odd, model).collect()]
    assert sorted(scores) == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 0), (5, 1)]


@pytest.mark.parametrize("copied", ["you znarf of a blorgh", "dreadful mumpf"])
def test_copies_of_one_toxic_text_hide_no_other(spark, copied):
    docs = made_documents(spark)
    copies = spark.range(30_000).select(F.lit(copied).alias("text"), F.lit(1).alias("toxic"))
    model = toxicity.train(docs.select("text", "toxic").union(copies))
    rows = toxicity.score_texts(docs, model).join(docs, "doc_id").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.truth) for r in rows) >= 0.98 * len(rows)


def test_copies_fill_no_sample(spark):
    docs = made_documents(spark)
    calm = spark.range(5000).select(F.concat(F.lit("calm day "), "id").alias("text"))
    first = calm.orderBy(F.xxhash64("text")).first().text
    copies = spark.range(4000).select(F.lit(first).alias("text"), F.lit(1).alias("toxic"))
    model = toxicity.train(docs.select("text", "toxic").union(copies))
    rows = toxicity.score_texts(docs, model).join(docs, "doc_id").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.truth) for r in rows) >= 0.98 * len(rows)


def test_no_labels_of_one_kind(spark):
    docs = made_documents(spark)
    for labelled in (docs.where("truth = 0").withColumn("toxic", F.lit(0)), docs.limit(0)):
        model = toxicity.train(labelled.select("text", "toxic"))
        assert toxicity.score_texts(docs, model).where("score >= 0.5").count() == 0
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
