"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def made_table(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.whitened_vectors(spark, str(tmp_path)).toPandas()


def check(found, vectors, components):
    """``vectors`` by id; ids without a sound vector are absent."""
    x = {i: np.floor(256 * np.asarray(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == components * len(x)
    assert set(found.vec_id) == set(x) and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    for k, rows in found.groupby("component"):
        rows = rows.set_index("vec_id").loc[list(x)]
        wanted = (np.array(list(x.values())) - sums / n) @ directions[:, k - 1] / np.sqrt(values[k - 1])
        sign = np.sign(wanted @ rows.whitened)
        assert rows.whitened.to_numpy() * sign == pytest.approx(wanted, abs=1e-8)
        assert rows.explained.to_numpy() == pytest.approx(values[k - 1] / values.sum(), rel=1e-10)
        assert list(rows.deviation) == [int(((n * v - sums) ** 2).sum()) for v in x.values()]


def test_components_and_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 12)) @ np.diag(1 / np.arange(1, 13)) @ rng.normal(size=(12, 12))
    vectors = {i: v.tolist() for i, v in enumerate(data)}
    vectors |= {1000 + i: vectors[7] for i in range(500)}
    odd = [(2000, None), (2001, [None] * 12), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12),
           (2004, [1e30] * 12), (2005, [1.0]), (2006, [])]
    check(made_table(spark, tmp_path, [*vectors.items(), *odd]), vectors, 4)


def test_equal_deviations_are_all_found(spark, tmp_path):
    vectors = {i: v for i, v in enumerate(np.vstack([np.eye(9), -np.eye(9)]).tolist())}
    found = made_table(spark, tmp_path, list(vectors.items()))
    assert sorted(set(found.component)) == [1, 2, 3, 4]
    assert found.explained.to_numpy() == pytest.approx(1 / 9)
    assert found.identity_error.max() < 1e-9


def test_low_rank(spark, tmp_path):
    line = np.outer(np.arange(-5, 6), [0.5, 1, 0, 2])
    check(made_table(spark, tmp_path, list(enumerate(line.tolist()))), dict(enumerate(line.tolist())), 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert not len(made_table(spark, tmp_path, rows))


def test_extra_columns_stay(spark):
    rows = spark.createDataFrame([(i, [i * 1.0, i % 3 * 1.0]) for i in range(9)], SCHEMA)
    rows = rows.select("*", F.lit("kept").alias("whitened"), whitening.whole_numbers(F.col("embedding")).alias("x"))
    model = whitening.fit_whitening(rows, "x")
    assert {r.whitened for r in whitening.whiten(rows, "x", model).collect()} == {"kept"}


def test_deviation_beyond_a_long_is_null():
    x = np.array([[2**40], [3]])
    assert whitening._distances(x, 10, [20]) == [None, 100]
