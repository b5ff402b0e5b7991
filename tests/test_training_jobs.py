"""Whole training and scoring jobs with few trees, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from barsmith.operators import scaling
from barsmith.plans import jobs, training
from barsmith.schema import MODEL_FEATURES
from barsmith.sources.tables import load


@pytest.fixture(scope="module")
def fitted(spark, odd):
    scaled, scaler = jobs.fitted_features(load(spark, odd, "stored_bars"))
    return scaled.persist(), scaler


@pytest.fixture
def same_features(monkeypatch, fitted):
    """Jobs share the indicators of these tables, which the tests of indicators cover."""
    monkeypatch.setattr(training, "_features", lambda spark, base_dir: fitted)


def test_samples_for_a_network(spark, odd, fitted, tmp_path):
    scaled, scaler = fitted
    out = jobs.export_samples(scaled, scaler, str(tmp_path / "data"))
    counts = {}
    for r in scaled.groupBy("symbol").count().collect():
        cut = int((r["count"] - 1) * 0.9) + 1
        counts[r.symbol] = max(0, cut - 59) + max(0, r["count"] - cut - 59)
    assert {r.symbol: r["count"] for r in out.groupBy("symbol").count().collect()} == {s: n for s, n in counts.items() if n}
    one = out.orderBy("symbol", "origin").first()
    rows = scaled.where(F.col("symbol") == one.symbol).orderBy("timestamp").limit(60).collect()
    assert one.encoder_mean == pytest.approx(np.mean([[r[c] for c in MODEL_FEATURES] for r in rows[:48]], axis=0))
    assert one.target == [r.close for r in rows[48:]] and one.origin == rows[47].timestamp
    assert json.loads(spark.read.text(str(tmp_path / "data/inputs")).first()[0])["inputs"][:51] == MODEL_FEATURES


def test_drift_is_told_from_quartiles(spark):
    rows = [("A", float(k % 100) / 50 - 1, float(k % 100) / 50 - 1) for k in range(1000)]
    train = spark.createDataFrame(rows + [("B", 0.0, 0.0)], "symbol string, x double, y double")
    recent = train.where("symbol = 'A'").withColumn("y", F.col("y") + 1.5)
    drift = {r.feature: r for r in scaling.feature_drift(train, recent, columns=["x", "y"]).collect()}
    assert (drift["x"].drifted, drift["y"].drifted) == (False, True)
    assert drift["y"].shift == pytest.approx(1.5, abs=0.05) and drift["x"].n_train == drift["y"].n_recent == 1000
