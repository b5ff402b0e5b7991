"""The full indicator table in one pass over the bars.

Every average forgets: 1,500 rows later nothing of an earlier bar is left in a double. So the
indicators of a stretch of bars need only the stretch and the rows before it, and long series
spread over many tasks without handing anything on.

Two kinds of series remember longer and take the scan of :mod:`barsmith.operators.indicators`,
which defines all columns: those that stand still for long (ratios of fading averages keep their
value) and those with missing prices or volumes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators import indicators as ind
from barsmith.operators.series import CHUNK_ROWS, DEFAULT_BLOCK_ROWS, HISTORY_ROWS, day_table, map_chunks
from barsmith.schema import BAR_COLUMNS, INDICATOR_COLUMNS, MA_PERIODS, STOCH_PERIODS
from barsmith.session import materialize

STILL_ROWS = 250  # bars without movement in a row from which a series takes the scan
PRICES = ["open", "high", "low", "close", "volume"]


def feature_table(bars: DataFrame, key: str = "symbol", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Bar columns with the daily VWAP and all 47 indicators, as :func:`indicators.feature_table` defines them."""
    lacking = F.col("timestamp").isNull()
    for c in PRICES:
        lacking = lacking | F.col(c).isNull() | F.isnan(c)

    def constant(column):
        return F.min(column) == F.max(column)

    days = materialize(day_table(bars, key, _lacking=F.count_if(lacking),
                                 _still=constant("close") | (constant("high") & constant("low"))))
    still = F.when(F.col("_still"), F.col("_n")).otherwise(0)
    moved = F.sum(F.col("_n") - still).over(Window.partitionBy(key).orderBy("_day"))
    # Days without movement that follow each other have the same number of moving rows before them.
    slow = (days.select(key, "_lacking", still.alias("_rows"), moved.alias("_moved"))
            .groupBy(key, "_moved").agg(F.sum("_rows").alias("_rows"), F.sum("_lacking").alias("_lacking"))
            .where((F.col("_rows") >= STILL_ROWS) | (F.col("_lacking") > 0)).select(key).distinct())
    any_slow = not slow.isEmpty()
    if any_slow:
        days = days.join(slow, key, "left_anti")
    kept = [f for f in bars.schema if f.name in (key, "timestamp", *BAR_COLUMNS) and f.name != "vwap"]
    types = {f.name: f.dataType for f in kept}
    columns = [key, "timestamp", *BAR_COLUMNS, *INDICATOR_COLUMNS]
    schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in columns])

    def run(table: pa.Table, first: int, own: slice) -> pa.Table:
        made = _indicators(*(table[c].to_numpy() for c in ("high", "low", "close")), first)
        made["vwap"] = _daily_vwap(table)
        return pa.table([table[c][own] if c in types else pa.array(made[c][own], from_pandas=True) for c in columns],
                        names=columns)

    out = map_chunks(bars.select(*types), days, run, schema, HISTORY_ROWS, key=key, chunk_rows=chunk_rows)
    if any_slow:
        out = out.unionByName(ind.feature_table(bars.join(slow, key, "left_semi"), key))
    return out


def _daily_vwap(table: pa.Table) -> np.ndarray:
    high, low, close, volume = (table[c].to_numpy() for c in ("high", "low", "close", "volume"))
    days = np.flatnonzero(np.diff(table["_first"].to_numpy())) + 1
    return _ratio(*(np.concatenate([np.cumsum(day) for day in np.split(x, days)]) for x in ((high + low + close) / 3.0 * volume, volume)))


def _moving_averages(close: np.ndarray, first: int) -> dict[str, np.ndarray]:
    """Means as differences of running sums, which start anew in every block as in the scan."""
    out = {f"ma_{p}": np.full(len(close), np.nan) for p in MA_PERIODS}
    for start in range(-(first % DEFAULT_BLOCK_ROWS), len(close), DEFAULT_BLOCK_ROWS):
        begin, end = max(0, start - max(MA_PERIODS) + 1), min(start + DEFAULT_BLOCK_ROWS, len(close))
        total = np.concatenate([[0.0], np.cumsum(close[begin:end])])
        for p in MA_PERIODS:
            at = max(start, begin + p - 1)
            if at < end:
                out[f"ma_{p}"][at:end] = (total[at - begin + 1:] - total[at - begin + 1 - p:end - begin + 1 - p]) / p
    return out


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, NaN where ``b`` is 0."""
    return np.divide(a, b, out=np.full(a.shape, np.nan), where=b != 0)


def _before(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.nan], x[:-1]])


def _ema(x: np.ndarray, n: int, seed_at: int | None = None) -> np.ndarray:
    """EMA that begins with the first value, or at ``seed_at`` with the mean of the n rows up to there."""
    if seed_at is not None:
        seed = x[seed_at - n + 1:seed_at + 1]
        x = x.copy()
        x[:seed_at] = np.nan
        if seed_at < len(x):
            x[seed_at] = np.nanmean(seed)
    return pd.Series(x).ewm(alpha=2.0 / (n + 1), adjust=False).mean().to_numpy()


def _rma(x: np.ndarray, n: int) -> np.ndarray:
    return pd.DataFrame(x).ewm(alpha=1.0 / n, min_periods=n).mean().to_numpy().reshape(x.shape)


def _indicators(high: np.ndarray, low: np.ndarray, close: np.ndarray, first: int) -> dict[str, np.ndarray]:
    """All indicator columns of consecutive bars; ``first`` is the position of the first in its series."""
    out, whole = _moving_averages(close, first), first == 0
    mid, width = np.full((2, len(close)), np.nan)
    if len(close) >= ind.BOLLINGER_ROWS:
        frames = np.lib.stride_tricks.sliding_window_view(close, ind.BOLLINGER_ROWS)
        mid[ind.BOLLINGER_ROWS - 1:], width[ind.BOLLINGER_ROWS - 1:] = frames.mean(axis=1), ind.BOLLINGER_WIDTH * frames.std(axis=1)
    out["bollinger_upper"], out["bollinger_lower"] = mid + width, mid - width
    out["acceleration_band"] = out["bollinger_upper"] - out["bollinger_lower"]

    for n in STOCH_PERIODS:
        lowest, highest = pd.Series(low).rolling(n).min().to_numpy(), pd.Series(high).rolling(n).max().to_numpy()
        raw = np.where(highest == lowest, 0.0, 100.0 * _ratio(close - lowest, highest - lowest))
        k = (raw + _before(raw) + _before(_before(raw))) / ind.STOCH_SMOOTH
        out[f"stoch_k_{n}"], out[f"stoch_d_{n}"] = k, (k + _before(k) + _before(_before(k))) / ind.STOCH_SMOOTH
        out[f"kdj_k_{n}"] = _rma(raw, ind.KDJ_SIGNAL)
        out[f"kdj_d_{n}"] = _rma(out[f"kdj_k_{n}"], ind.KDJ_SIGNAL)
        out[f"kdj_j_{n}"] = 3.0 * out[f"kdj_k_{n}"] - 2.0 * out[f"kdj_d_{n}"]

    def seeded(x, n, at):
        return _ema(x, n, at if whole else None)

    out["macd"] = seeded(close, ind.MACD_FAST, ind.MACD_FAST - 1) - seeded(close, ind.MACD_SLOW, ind.MACD_SLOW - 1)
    out["macd_signal"] = seeded(out["macd"], ind.MACD_SIGNAL, ind.MACD_SLOW + ind.MACD_SIGNAL - 2)
    out["macd_hist"] = out["macd"] - out["macd_signal"]

    last = _before(close)
    out["atr"] = _rma(np.maximum(high - low, np.maximum(np.abs(high - last), np.abs(low - last))), ind.ATR_ROWS)
    up, down = high - _before(high), _before(low) - low
    moves = (np.where(np.isnan(up), np.nan, np.where((a > b) & (a > 0), a, 0.0)) for a, b in ((up, down), (down, up)))
    plus, minus = (100.0 * _ratio(_rma(m, ind.ADX_ROWS), out["atr"]) for m in moves)
    out["adx"] = _rma(100.0 * _ratio(np.abs(plus - minus), plus + minus), ind.ADX_ROWS)

    change = close - last
    slow = (seeded(x, ind.TSI_SLOW, ind.TSI_SLOW - 1) for x in (change, np.abs(change)))
    out["tsi"] = 100.0 * _ratio(*(_ema(x, ind.TSI_FAST) for x in slow))
    out["tsi_signal"] = _ema(out["tsi"], ind.TSI_SIGNAL)
    return out
