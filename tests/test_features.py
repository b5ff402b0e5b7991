"""The one-pass indicator table against plain pandas formulas and against the scan."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas_formulas as pf
from test_indicators import _bars, _compare, _series

from barsmith.operators import features, indicators
from barsmith.schema import FEATURE_TABLE_COLUMNS, INDICATOR_COLUMNS


def _walk(symbol, n, seed):
    """A made-up random walk of closes."""
    return _series(symbol, (100 + np.random.default_rng(seed).normal(size=n).cumsum() * 0.1).tolist())


def test_stretches_equal_the_whole_series_without_writing_between_levels(spark, monkeypatch):
    monkeypatch.setattr(indicators, "materialize", None)  # the scan writes its levels with it
    bars = _bars(spark, _walk("A", 5000, 1) + _walk("B", 30, 2) + _walk("C", 1, 3) + _series("F", [10.0] * 50, spread=0.0))
    got = features.feature_table(bars, chunk_rows=1000)
    assert got.columns == FEATURE_TABLE_COLUMNS
    _compare(got.toPandas(), pf.all_series(bars.toPandas()), [*INDICATOR_COLUMNS, "vwap"])


def test_still_and_incomplete_series_take_the_scan(spark):
    still = _walk("S", 600, 4)
    still += _series("S", [still[-1][5]] * 2500, start=still[-1][1] + dt.timedelta(minutes=5))
    gap = [row if k != 70 else (*row[:5], None, *row[6:]) for k, row in enumerate(_walk("N", 400, 5))]
    bars = _bars(spark, still + gap + _walk("A", 400, 6))
    got, scanned = features.feature_table(bars, chunk_rows=500).toPandas(), indicators.feature_table(bars).toPandas()
    _compare(got, scanned, [*INDICATOR_COLUMNS, "vwap", "close"])
    assert got[got.symbol == "S"].adx.notna().sum() > 3000
