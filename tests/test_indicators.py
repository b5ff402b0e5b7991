"""Indicators against plain pandas formulas and hand-made cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pandas_formulas as pf
import pytest
from pyspark.sql import functions as F

from barsmith.operators import indicators
from barsmith.operators.indicators import (ALL_GROUPS, exponential_averages, feature_table,
                                           indicator_columns, indicator_table)
from barsmith.operators.scaling import complete_rows
from barsmith.plans import jobs, reports
from barsmith.schema import BARS
from barsmith.session import materialize
from barsmith.sources.tables import load

COLS = indicator_columns(ALL_GROUPS) + ["vwap"]


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def _series(symbol, closes, start=dt.datetime(2024, 1, 2, 14, 30), step=dt.timedelta(minutes=5),
            spread=0.5, volume=100.0):
    out = []
    for k, c in enumerate(closes):
        out.append((symbol, start + k * step, c, c + spread, c - spread, c, volume, None, None))
    return out


def _compare(got: pd.DataFrame, ref: pd.DataFrame, cols, rel=1e-9, abs_=1e-7):
    m = got.merge(ref, on=["symbol", "timestamp"], suffixes=("", "_ref"))
    assert len(m) == len(ref) == len(got)
    for c in cols:
        a, b = m[c].to_numpy(float), m[c + "_ref"].to_numpy(float)
        assert (np.isnan(a) == np.isnan(b)).all(), f"{c}: NULL pattern differs"
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=rel, atol=abs_), f"{c}: values differ"


def test_hand_made_ema_and_rma(spark):
    df = _bars(spark, _series("A", [1.0, 2.0, 3.0, 4.0, 6.0]))
    out = exponential_averages(df, "close", ema_periods=[3], rma_periods=[3]).orderBy("timestamp").toPandas()
    assert out["ema_3"].isna().tolist()[:2] == [True, True]
    assert out["ema_3"].tolist()[2:] == pytest.approx([2.0, 3.0, 4.5])
    assert out["rma_3"].tolist()[2:] == pytest.approx([2.263158, 2.984615, 4.142180], abs=1e-6)


def test_ema_seed_from_first_value_when_window_empty(spark):
    rows = _series("A", [1.0] * 6)
    rows = [r[:2] + (r[2], r[3], r[4], None if k < 4 else float(k), r[6], None, None)
            for k, r in enumerate(rows)]
    df = spark.createDataFrame(rows, BARS)
    out = exponential_averages(df, "close", ema_periods=[3]).orderBy("timestamp").toPandas()
    # Rows 1..3 are all NULL: the first value (row 5) seeds the average.
    assert out["ema_3"].isna().tolist() == [True, True, True, True, False, False]
    assert out["ema_3"].tolist()[4:] == pytest.approx([4.0, 4.5])


def test_matches_pandas_on_stored_bars(spark, sf01):
    bars = load(spark, sf01, "stored_bars")
    got = indicator_table(bars, groups=ALL_GROUPS).toPandas()
    ref = pf.all_series(bars.toPandas())
    _compare(got, ref, COLS)


def test_block_size_does_not_change_results(spark, sf01):
    bars = load(spark, sf01, "stored_bars")
    groups = ["vwap", "bollinger", "macd", "atr", "adx", "tsi", "exp_smooth"]
    small = indicator_table(bars, groups=groups, block_rows=40).toPandas()
    ref = pf.all_series(bars.toPandas())
    _compare(small, ref, [c for c in indicator_columns(groups)] + ["vwap"])


def test_odd_rows_match_pandas(spark, odd):
    bars = load(spark, odd, "stored_bars").dropDuplicates(["symbol", "timestamp"])
    got = indicator_table(bars, groups=ALL_GROUPS).toPandas()
    ref = pf.all_series(bars.toPandas())
    _compare(got, ref, COLS)


def test_flat_series(spark):
    df = _bars(spark, _series("F", [10.0] * 50, spread=0.0))
    out = indicator_table(df, groups=ALL_GROUPS).orderBy("timestamp").toPandas()
    assert (out["stoch_k_5"].dropna() == 0).all() and out["stoch_k_5"].notna().sum() == 44
    assert (out["acceleration_band"].dropna() == 0).all()
    assert out["adx"].isna().all() and out["tsi"].isna().all() and out["tsi_signal"].isna().all()


def test_vwap_restarts_each_utc_day_and_is_null_without_volume(spark):
    rows = [("V", dt.datetime(2024, 1, 2, 23, 55), 10.0, 11.0, 9.0, 10.0, 5.0, None, None),
            ("V", dt.datetime(2024, 1, 3, 0, 0), 20.0, 21.0, 19.0, 20.0, 0.0, None, None),
            ("V", dt.datetime(2024, 1, 3, 0, 5), 30.0, 31.0, 29.0, 30.0, 2.0, None, None)]
    out = indicator_table(_bars(spark, rows), groups=["vwap"]).orderBy("timestamp").toPandas()
    assert out["vwap"].tolist()[0] == pytest.approx(10.0)
    assert np.isnan(out["vwap"].tolist()[1])
    assert out["vwap"].tolist()[2] == pytest.approx(30.0)


@pytest.mark.parametrize("n,kept", [(299, 0), (300, 1)])
def test_warmup_rows(spark, n, kept):
    closes = [float(100.0 + np.sin(k / 7.0) * 3 + k * 0.01) for k in range(n)]
    df = _bars(spark, _series("W", closes))
    assert complete_rows(feature_table(df)).count() == kept


def test_series_do_not_affect_each_other(spark):
    a = _series("A", [float(100.0 + np.cos(k / 5.0)) for k in range(120)])
    b = _series("B", [float(50.0 + np.sin(k / 3.0)) for k in range(80)])
    both = indicator_table(_bars(spark, a + b), groups=ALL_GROUPS).where(F.col("symbol") == "A").toPandas()
    alone = indicator_table(_bars(spark, a), groups=ALL_GROUPS).toPandas()
    _compare(both, alone.rename(columns={}), COLS, rel=0, abs_=0)


def test_slow_averages_reach_back_over_all_blocks(spark):
    bars = spark.range(4000).selectExpr("'S' as symbol", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id) as timestamp",
                                        "if(id < 1000, 1.0, 0.0) as close")
    last = exponential_averages(bars, "close", rma_periods=[3000], block_rows=8).orderBy("timestamp").tail(1)[0]
    r = 1 - 1 / 3000
    assert abs(last.rma_3000 - sum(r**k for k in range(3000, 4000)) / sum(r**k for k in range(4000))) < 1e-9


def test_smoothed_closes_with_null_closes(spark, tmp_path):
    closes = [None] * 13 + [100.0] * 20
    rows = [("S", i, c) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, i int, close double").selectExpr(
        "symbol", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, i) as timestamp", "close as open", "close as high",
        "close as low", "close", "1.0D as volume", "cast(null as double) as vwap", "cast(null as long) as transactions")
    bars.write.parquet(str(tmp_path / "stored_bars.parquet"))
    got = reports.exp_smooth(spark, str(tmp_path)).orderBy("timestamp").collect()
    assert [r.ema_12 for r in got] == [None] * 13 + [pytest.approx(100.0)] * 20
    assert got[25].rma_14 is None and got[26].rma_14 == pytest.approx(100.0)


def test_unfinished_output_is_not_taken_for_a_result(spark, tmp_path):
    left = tmp_path / "features"
    left.mkdir()
    target, done = jobs.output_folder(spark, str(left))
    assert not done and target != str(left)
    spark.range(3).write.parquet(target)
    again, done = jobs.output_folder(spark, str(left))
    assert done and spark.read.parquet(again).count() == 3


def test_only_needed_columns_are_written_between_levels(spark, monkeypatch):
    written = []
    monkeypatch.setattr(indicators, "materialize", lambda df: written.append(df.columns) or materialize(df))
    feature_table(_bars(spark, _series("A", [float(k % 7) for k in range(60)])))
    helpers = [{c for c in columns if c.startswith("_")} for columns in written]
    assert len(helpers) == 3 and not helpers[2]
    assert not any(c.startswith(("_lo_", "_hi_", "_csum", "_pc")) for level in helpers for c in level)
    assert not any(c.startswith(("_rawk_", "_tr", "_seed_")) for c in helpers[1])
