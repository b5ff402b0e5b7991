"""Straightforward single-series pandas/numpy versions of the indicators.

Each formula is written as the plain definition (explicit loops for the
recursions), independent of the blocked Spark scan, so the two can be
compared row by row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ema(x: np.ndarray, n: int, start: int = 0) -> np.ndarray:
    """EMA counted from position ``start``; seed rule as documented."""
    a = 2.0 / (n + 1)
    out = np.full(len(x), np.nan)
    seg = x[start:start + n]
    if len(x) < start + n:
        return out
    if np.any(~np.isnan(seg)):
        pos = start + n - 1
        y = np.nanmean(seg)
    else:
        valid = np.where(~np.isnan(x[start + n:]))[0]
        if len(valid) == 0:
            return out
        pos = start + n + valid[0]
        y = x[pos]
    out[pos] = y
    for t in range(pos + 1, len(x)):
        xv = 0.0 if np.isnan(x[t]) else x[t]
        y = (1 - a) * y + a * xv
        out[t] = y
    return out


def rma(x: np.ndarray, n: int) -> np.ndarray:
    r = 1.0 - 1.0 / n
    out = np.full(len(x), np.nan)
    num = den = 0.0
    cnt = 0
    for t in range(len(x)):
        num *= r
        den *= r
        if not np.isnan(x[t]):
            num += x[t]
            den += 1.0
            cnt += 1
        if cnt >= n and den != 0:
            out[t] = num / den
    return out


def _div(a, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        out = a / b
    out[~np.isfinite(out)] = np.nan
    return out


def indicators(g: pd.DataFrame, stoch=(5, 10, 15, 20, 25, 30), mas=(20, 50, 60, 120, 200, 300)) -> pd.DataFrame:
    """All indicator columns for one series sorted by timestamp."""
    g = g.sort_values("timestamp").reset_index(drop=True)
    c, h, lo, v = (g[k].to_numpy(float) for k in ("close", "high", "low", "volume"))
    n = len(g)
    out = pd.DataFrame({"symbol": g["symbol"], "timestamp": g["timestamp"]})
    tp = (h + lo + c) / 3.0
    day = g["timestamp"].dt.floor("D")
    pv = pd.Series(tp * v).groupby(day.values).cumsum().to_numpy()
    vv = pd.Series(v).groupby(day.values).cumsum().to_numpy()
    out["vwap"] = np.where(vv == 0, np.nan, pv / np.where(vv == 0, 1, vv))
    cs = pd.Series(c)
    for p in mas:
        out[f"ma_{p}"] = cs.rolling(p).mean().to_numpy()
    m20 = cs.rolling(20).mean()
    s20 = cs.rolling(20).std(ddof=0)
    out["bollinger_upper"] = (m20 + 2 * s20).to_numpy()
    out["bollinger_lower"] = (m20 - 2 * s20).to_numpy()
    out["acceleration_band"] = out["bollinger_upper"] - out["bollinger_lower"]
    for k in stoch:
        ll = pd.Series(lo).rolling(k).min()
        hh = pd.Series(h).rolling(k).max()
        rng = (hh - ll).to_numpy()
        raw = np.where(rng == 0, 0.0, 100 * (c - ll.to_numpy()) / np.where(rng == 0, 1, rng))
        raw[np.isnan(rng)] = np.nan
        sk = pd.Series(raw).rolling(3).mean()
        out[f"stoch_k_{k}"] = sk.to_numpy()
        out[f"stoch_d_{k}"] = sk.rolling(3).mean().to_numpy()
        kk = rma(raw, 3)
        dd = rma(kk, 3)
        out[f"kdj_k_{k}"] = kk
        out[f"kdj_d_{k}"] = dd
        out[f"kdj_j_{k}"] = 3 * kk - 2 * dd
    e12, e26 = ema(c, 12), ema(c, 26)
    macd = e12 - e26
    sig = ema(macd, 9, start=25) if n >= 26 else np.full(n, np.nan)
    out["ema_12"], out["ema_26"], out["rma_14"] = e12, e26, rma(c, 14)
    out["macd"], out["macd_signal"], out["macd_hist"] = macd, sig, macd - sig
    pc = np.concatenate([[np.nan], c[:-1]])
    ph = np.concatenate([[np.nan], h[:-1]])
    pl = np.concatenate([[np.nan], lo[:-1]])
    tr = np.fmax(h - lo, np.fmax(np.abs(h - pc), np.abs(lo - pc)))
    tr[0] = np.nan
    atr = rma(tr, 14)
    out["atr"] = atr
    up, dn = h - ph, pl - lo
    pdm = np.where((up > dn) & (up > 0), up, 0.0)
    mdm = np.where((dn > up) & (dn > 0), dn, 0.0)
    pdm[0] = mdm[0] = np.nan
    dip = 100 * _div(rma(pdm, 14), atr)
    dim = 100 * _div(rma(mdm, 14), atr)
    dx = 100 * _div(np.abs(dip - dim), dip + dim)
    out["adx"] = rma(dx, 14)
    d = c - pc
    num = ema(ema(d, 25), 13)
    den = ema(ema(np.abs(d), 25), 13)
    tsi = 100 * _div(num, den)
    out["tsi"] = tsi
    out["tsi_signal"] = ema(tsi, 13)
    return out


def all_series(bars: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([indicators(g) for _, g in bars.groupby("symbol")], ignore_index=True)
