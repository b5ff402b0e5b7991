"""The discriminant against its definition and on held-out documents made for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import classifier


def made_rows(n: int = 1500):
    """Clean prose, and shouted, garbled or looping texts, made up for the test."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        text, good = rng.choices(words, k=rng.randint(5, 200)), int(i % 6 > 0)
        if not good:
            kind = i // 6 % 3
            text = ([w.upper() + "!!" for w in text], [w + "%&#" for w in text], [text[0]] * len(text))[kind]
        rows.append((i, " ".join(text).capitalize() if good else " ".join(text), good))
    return rows


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quality"))
    rows = made_rows()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q) for i, _, q in rows] + [(9999, None)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_held_out_documents(spark, table):
    rows = classifier.quality_scores(spark, table).collect()
    truth = {i: q for i, _, q in made_rows()}
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and 200 < len(held) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.99 * len(held)


def test_score_is_the_ratio_of_densities(spark, table):
    docs = spark.createDataFrame(made_rows(), "doc_id long, text string, good int")
    measured = classifier.measure_documents(docs).join(docs.select("doc_id", "good"), "doc_id")
    model = classifier.fit_discriminant(measured)
    rows = measured.collect()
    x, good = np.array([r.x for r in rows]), np.array([r.good for r in rows])
    shared = sum(np.cov(x[good == k].T, bias=True) * (good == k).mean() for k in (0, 1))
    logs = []
    for k in (0, 1):
        spread = 0.9 * np.cov(x[good == k].T, bias=True) + 0.1 * shared
        spread = 0.95 * spread + 0.05 * np.diag(np.diag(shared)) + 1e-6 * np.eye(x.shape[1])
        away = x - x[good == k].mean(0)
        distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(spread), away)
        logs.append(np.log((good == k).mean()) - (np.linalg.slogdet(spread)[1] + distance) / 2)
    assert model.bad.log(x) - model.good.log(x) == pytest.approx(logs[0] - logs[1], rel=1e-6, abs=1e-6)


def test_copies_count_once(spark):
    docs = spark.createDataFrame(made_rows(300), "doc_id long, text string, good int")
    copies = spark.range(5000).select("id", F.lit("GET IT NOW!!").alias("text"), F.lit(0).alias("good"))
    first = spark.createDataFrame([(0, "GET IT NOW!!", 0)], docs.schema)
    models = []
    for extra in (copies, first):
        both = docs.union(extra)
        measured = classifier.measure_documents(both).join(both.select("text", "good").distinct().select(
            F.xxhash64("text").alias("key"), "good"), "key")
        models.append(classifier.fit_discriminant(measured))
    assert models[0].bad.mean == pytest.approx(models[1].bad.mean)


def test_odd_texts_and_labels(spark, make_docs):
    docs = make_docs([None, "", " \n ", "word", "long " * 200_000, "word"]).withColumn("x", F.lit(1))
    measured = classifier.measure_documents(docs)
    for good, expected in ((None, 0.5), (1, 6 / 7), (0, 1 / 7)):
        labelled = measured.withColumn("good", F.lit(good)).where(F.lit(good is not None))
        model = classifier.fit_discriminant(labelled)
        scores = [r.score for r in classifier.score_measured(measured, model).collect()]
        assert scores == pytest.approx([expected] * 6, abs=0.1)
    assert classifier.score_measured(measured.limit(0), model).count() == 0
