"""Refresh planning, sessions, training-set construction and scaling on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.functions.timeutil import in_regular_session, to_local
from barsmith.operators import bars, datasets, refresh, scaling
from barsmith.operators.forecasts import prune_features
from barsmith.schema import BARS, SYMBOLS

T0 = dt.datetime(2024, 1, 2, 14, 30)


def _bars(spark, symbol, n, start=T0):
    return spark.createDataFrame([(symbol, start + dt.timedelta(minutes=5 * k), 1.0, 1.0, 1.0, float(k), 1.0,
                                   None, None) for k in range(n)], BARS)


def test_regular_session_edges(spark):
    rows = [(dt.datetime(2024, 1, 2, 14, 29, 59),), (dt.datetime(2024, 1, 2, 14, 30),),
            (dt.datetime(2024, 7, 1, 20, 0),), (dt.datetime(2024, 7, 1, 20, 0, 1),),
            (dt.datetime(2024, 1, 6, 15, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(in_regular_session(to_local("ts"))).collect()]
    assert got == [False, True, True, False, False]


def test_staleness_edges(spark):
    symbols = spark.createDataFrame([("A", "polygon", None, "America/New_York", 5, T0.date(), True),
                                     ("B", "schwab", None, "America/New_York", 5, T0.date(), True),
                                     ("C", "schwab", None, "America/New_York", 5, T0.date(), True)], SYMBOLS)
    bars = _bars(spark, "A", 1).unionByName(_bars(spark, "B", 1, T0 - dt.timedelta(seconds=1)))
    as_of = "2024-01-02 14:35:00"
    got = {r.symbol: r.stale for r in refresh.stale_series(symbols, bars, as_of).collect()}
    assert got == {"A": False, "B": True, "C": True}
    ranges = {r.symbol: (r.range_start, r.range_end) for r in refresh.refresh_range(symbols, bars, as_of).collect()}
    assert ranges["A"] == (T0 + dt.timedelta(minutes=5), dt.datetime(2024, 1, 2, 14, 35))
    assert ranges["C"] == (dt.datetime(2023, 12, 23, 14, 35), dt.datetime(2024, 1, 2, 14, 35))


def test_backfill_pieces_cover_the_range(spark):
    r = spark.createDataFrame([("A", "schwab", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 25, 6)),
                               ("B", "polygon", dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5))],
                              "symbol string, vendor string, range_start timestamp_ntz, range_end timestamp_ntz")
    pieces = refresh.backfill_ranges(r).orderBy("piece").collect()
    assert [(p.piece_start, p.piece_end) for p in pieces] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 11)), (dt.datetime(2024, 1, 11), dt.datetime(2024, 1, 21)),
        (dt.datetime(2024, 1, 21), dt.datetime(2024, 1, 25, 6))]


def test_targets_split_and_windows(spark):
    assert datasets.multi_step_targets(_bars(spark, "A", 20)).count() == 8
    assert datasets.multi_step_targets(_bars(spark, "A", 12)).count() == 0
    split = datasets.chrono_split(datasets.time_index(_bars(spark, "A", 100)))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 90, "validation": 10}
    assert datasets.chrono_split(datasets.time_index(_bars(spark, "A", 1))).first().split == "train"
    for n, want in [(59, 0), (60, 1), (100, 41)]:
        assert datasets.sequence_windows(_bars(spark, "A", n)).count() == want
    w = datasets.sequence_windows(_bars(spark, "A", 60)).first()
    assert w.encoder_close == [float(k) for k in range(48)] and w.target == [float(k) for k in range(48, 60)]


def test_targets_span_blocks(spark):
    bars = _bars(spark, "A", 5000)
    t = datasets.multi_step_targets(bars).withColumn("ok", F.col("target_12") == F.col("close") + 12)
    assert t.count() == 4988 and t.where(~F.col("ok")).count() == 0


def test_random_split_is_stable(spark):
    bars = _bars(spark, "A", 50000)
    a = datasets.random_split(bars).select("timestamp", "split")
    b = datasets.random_split(bars.repartition(7).orderBy(F.rand(3))).select("timestamp", "split")
    assert a.exceptAll(b).count() == 0
    shares = {r.split: r["count"] / 50000 for r in a.groupBy("split").count().collect()}
    assert shares["train"] == pytest.approx(0.8, abs=0.01) and shares["test"] == pytest.approx(0.1, abs=0.01)


def test_scaler_examples(spark):
    rows = spark.createDataFrame([("A", 1.0, 5.0), ("A", 2.0, 5.0), ("A", 3.0, 5.0)], "symbol string, x double, k double")
    s = {r.feature: r for r in scaling.scaler_fit(rows, columns=["x", "k"]).collect()}
    assert s["x"].mean == pytest.approx(2.0) and s["x"].scale == pytest.approx(0.816497, abs=1e-6)
    assert s["k"].scale == 1.0 and s["x"].n == 3
    scaled = scaling.scaler_transform(rows, scaling.scaler_fit(rows, columns=["x", "k"]), columns=["x", "k"])
    assert sorted(r.x for r in scaled.collect()) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_pruning_keeps_five(spark):
    imp = spark.createDataFrame([(1, f"f{k}", k, 0.001) for k in range(8)],
                                "run_id long, feature string, feature_pos int, mean_abs_phi double")
    imp = imp.withColumn("mean_phi", F.col("mean_abs_phi"))
    got = {r.feature_pos for r in prune_features(imp).where("dropped").collect()}
    assert got == {0, 1, 2}


def test_quantile_laws(spark):
    rows = spark.createDataFrame([("A", float(k % 97), float(k)) for k in range(5000)] + [("A", None, 1.0)],
                                 "symbol string, x double, y double")
    q = scaling.feature_quantiles(rows, columns=["x", "y"]).collect()
    for r in q:
        assert r.p01 <= r.p25 <= r.p50 <= r.p75 <= r.p99
    x = next(r for r in q if r.feature == "x")
    assert 0.0 <= x.p01 and x.p99 <= 96.0 and abs(x.p50 - 48.0) <= 1.0


def test_value_bins_clamp_and_fold(spark):
    from barsmith.operators.forecasts import value_bin

    df = spark.createDataFrame([(-5.0,), (-2.0,), (0.0,), (1.99,), (2.0,), (7.0,)], "v double")
    assert [r[0] for r in df.select(value_bin(F.col("v"))).collect()] == [1, 1, 48, 95, 95, 95]


def test_price_text(spark):
    from barsmith.operators.forecasts import price_text

    df = spark.createDataFrame([(1.6384,), (1234567.0625,), (-0.0004,), (2.5,)], "p double")
    assert [r[0] for r in df.select(price_text(F.col("p"))).collect()] == ["1.638", "1234567.062", "-0.000", "2.500"]


def test_prints_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(bars, "TASK_PRINTS", 10)
    rows = [("A", T0 + dt.timedelta(minutes=k), k, 1.0 + k, 2) for k in range(200)]
    prints = spark.createDataFrame(rows + rows[:50], "symbol string, ts timestamp_ntz, trade_id long, price double, size long")
    built = bars.trades_to_bars(prints)
    assert built.rdd.getNumPartitions() == 25
    assert built.agg(F.sum("transactions"), F.sum("volume"), F.count("*")).first()[:] == (200, 400.0, 40)
