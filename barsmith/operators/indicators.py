"""Technical indicators over many bar series at once.

Positions count rows, not time: after sorting a series by timestamp, row 1 is
its first bar, and gaps, nights and weekends are not filled. Each output is
NULL until its warm-up is complete, exactly as the definitions below say.

Definitions (``i`` is the 0-based position, rows are 1-based in prose):

* ``ma_p`` — mean of the last p closes, from row p.
* ``vwap`` — running sum(tp*volume)/sum(volume) within the UTC day,
  tp = (high+low+close)/3; NULL while the day's volume is 0.
* Bollinger — mean of 20 closes plus/minus 2 population deviations;
  ``acceleration_band`` = upper - lower.
* raw%K(n) = 100*(close - lowest low)/(highest high - lowest low) over n rows,
  0 when the range is 0. ``stoch_k_n`` = mean of 3 raw%K, ``stoch_d_n`` =
  mean of 3 ``stoch_k_n``.
* EMA(x, n): a = 2/(n+1); row n holds the mean of the non-NULL x among rows
  1..n, later ``y = (1-a)*y_prev + a*x``; if rows 1..n are all NULL the first
  non-NULL x is the seed.
* RMA(x, n): sum of r^k*x[t-k] over sum of r^k for non-NULL x at or before
  the row, k the row distance, r = 1-1/n; NULL until n non-NULL values.
* ``macd`` = EMA(close,12) - EMA(close,26); signal EMA(macd, 9) counted from
  macd's first row; hist = macd - signal.
* ``atr`` = RMA(true range, 14). ``adx`` = RMA(dx, 14) from Wilder's
  directional movement; zero divisors give NULL.
* ``kdj_k_n`` = RMA(raw%K(n), 3), ``kdj_d_n`` = RMA(kdj_k_n, 3),
  ``kdj_j_n`` = 3K - 2D.
* ``tsi`` = 100*EMA(EMA(d,25),13)/EMA(EMA(|d|,25),13), d = close - previous
  close; ``tsi_signal`` = EMA(tsi, 13) seeded by tsi's first value.

Published definitions: Wilder, *New Concepts in Technical Trading Systems*
(1978); Blau, "True Strength Index" (1991); Bollinger, *Bollinger on
Bollinger Bands* (2001).

Layout: finite frames run in one window pass over (symbol, block) with a halo
of earlier rows; the smoothed columns run as exact block scans, one scan per
dependency level, with the lineage cut between levels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.series import DEFAULT_BLOCK_ROWS, blocks_with_halo, drop_halo, number_rows
from barsmith.operators.smoothing import Cumulative, Decay, FirstValid, block_scan
from barsmith.schema import BAR_COLUMNS, INDICATOR_COLUMNS, MA_PERIODS, STOCH_PERIODS
from barsmith.session import materialize

ALL_GROUPS = ("vwap", "sma", "bollinger", "stochastic", "exp_smooth", "macd", "atr", "adx",
              "kdj", "tsi")

BOLLINGER_ROWS = 20
BOLLINGER_WIDTH = 2.0
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
ATR_ROWS = 14
ADX_ROWS = 14
KDJ_SIGNAL = 3
STOCH_SMOOTH = 3
TSI_SLOW, TSI_FAST, TSI_SIGNAL = 25, 13, 13




def _ema_alpha(n: int) -> float:
    return 2.0 / (n + 1)


def _safe_div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


class _Level:
    """Scan specs of one dependency level and the columns derived from them."""

    def __init__(self):
        self.specs: list = []
        self.finals: list[tuple[str, Column]] = []
        self.temps: list[str] = []

    def decay(self, name: str, r: float, u: Column) -> Column:
        self.specs.append(Decay(name, r, u))
        self.temps.append(name)
        return F.col(name)

    def cumulative(self, name: str, u: Column) -> Column:
        self.specs.append(Cumulative(name, u))
        self.temps.append(name)
        return F.col(name)

    def first_valid(self, name: str, x: Column) -> tuple[Column, Column]:
        self.specs.append(FirstValid(name, x))
        self.temps += [name, f"{name}_at"]
        return F.col(name), F.col(f"{name}_at")

    def ema_seeded(self, name: str, x: Column, n: int, seed_at: int, seed: Column) -> None:
        """EMA with its seed fixed at position ``seed_at`` (value ``seed``)."""
        i = F.col("i")
        a = _ema_alpha(n)
        u = F.when(i == seed_at, seed).when(i > seed_at, F.lit(a) * x).otherwise(F.lit(0.0))
        y = self.decay(f"_{name}_z", 1.0 - a, u)
        self.finals.append((name, F.when(i >= seed_at, y)))

    def ema_first_valid(self, name: str, x: Column, n: int) -> None:
        """EMA seeded by the first non-NULL x (its warm-up window is all NULL).

        With Z the plain recurrence of a*x and f, F the first valid position
        and value, y[t] = Z[t] + r^(t-f+1) * F for t >= f.
        """
        i = F.col("i")
        a = _ema_alpha(n)
        r = 1.0 - a
        z = self.decay(f"_{name}_z", r, F.lit(a) * x)
        fv, fat = self.first_valid(f"_{name}_f", x)
        self.finals.append((name, F.when(fat.isNotNull() & (i >= fat),
                                         z + F.pow(F.lit(r), i - fat + 1) * fv)))

    def rma_static(self, name: str, x: Column, n: int, valid_from: int) -> None:
        """RMA of x that is non-NULL exactly from position ``valid_from`` on."""
        i = F.col("i")
        r = 1.0 - 1.0 / n
        num = self.decay(f"_{name}_num", r, x)
        cnt = i - valid_from + 1
        den = (F.lit(1.0) - F.pow(F.lit(r), cnt)) / F.lit(1.0 - r)
        self.finals.append((name, F.when(i >= valid_from + n - 1, num / den)))

    def rma(self, name: str, x: Column, n: int) -> None:
        """RMA of x with NULLs anywhere."""
        r = 1.0 - 1.0 / n
        num = self.decay(f"_{name}_num", r, x)
        den = self.decay(f"_{name}_den", r, F.when(x.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
        cnt = self.cumulative(f"_{name}_cnt", F.when(x.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
        self.finals.append((name, F.when(cnt >= n, _safe_div(num, den))))

    def run(self, df: DataFrame, key: str, block_rows: int) -> DataFrame:
        if not self.specs:
            return df.select("*", *[c.alias(n) for n, c in self.finals]) if self.finals else df
        out = block_scan(df, self.specs, key=key, block_rows=block_rows)
        out = out.select("*", *[c.alias(n) for n, c in self.finals])
        return out.drop(*self.temps)


def _rolling_extremes(df: DataFrame, w, periods) -> DataFrame:
    """``_lo_n`` / ``_hi_n``: lowest low and highest high of the last n rows.

    Exact doubling: extremes over 2, 4, 8 ... rows are built from lags of the
    previous level, and an n-row extreme is the extreme of two overlapping
    power-of-two windows. Every step is an O(1) offset per row, where a
    sliding frame would re-aggregate n rows for every row.
    """
    top = 1
    while top * 2 <= max(periods):
        top *= 2
    df = df.select("*", F.col("low").alias("_lo_p1"), F.col("high").alias("_hi_p1"))
    k = 1
    while k < top:
        df = df.select("*", F.least(F.col(f"_lo_p{k}"), F.lag(f"_lo_p{k}", k).over(w)).alias(f"_lo_p{2 * k}"),
                       F.greatest(F.col(f"_hi_p{k}"), F.lag(f"_hi_p{k}", k).over(w)).alias(f"_hi_p{2 * k}"))
        k *= 2
    cols = []
    for n in periods:
        a = 1
        while a * 2 <= n:
            a *= 2
        if a == n:
            cols += [F.col(f"_lo_p{a}").alias(f"_lo_{n}"), F.col(f"_hi_p{a}").alias(f"_hi_{n}")]
        else:
            cols += [F.least(F.col(f"_lo_p{a}"), F.lag(f"_lo_p{a}", n - a).over(w)).alias(f"_lo_{n}"),
                     F.greatest(F.col(f"_hi_p{a}"), F.lag(f"_hi_p{a}", n - a).over(w)).alias(f"_hi_{n}")]
    return df.select("*", *cols)


def _without_helpers(df: DataFrame, *kept: str) -> DataFrame:
    """``df`` without its helper columns, but for those whose names begin as one of ``kept``."""
    return df.drop(*[c for c in df.columns if c.startswith("_") and not c.startswith(kept)])


def _halo_rows(groups: set[str], stoch_periods, ma_periods) -> int:
    need = 1
    if "sma" in groups:
        need = max(need, max(ma_periods) - 1)
    if "bollinger" in groups:
        need = max(need, BOLLINGER_ROWS - 1)
    if groups & {"stochastic", "kdj"}:
        need = max(need, max(stoch_periods) - 1 + 2 * (STOCH_SMOOTH - 1))
    return need


def indicator_table(bars: DataFrame, key: str = "symbol", groups=ALL_GROUPS,
                    stoch_periods=STOCH_PERIODS, ma_periods=MA_PERIODS,
                    block_rows: int = DEFAULT_BLOCK_ROWS, keep_position: bool = False) -> DataFrame:
    """Bars plus the requested indicator groups, one row per input bar.

    ``bars`` needs ``key``, ``timestamp``, ``open``, ``high``, ``low``,
    ``close`` and ``volume``; other columns are carried. With the ``vwap``
    group the ``vwap`` column is replaced by the daily running VWAP.
    """
    i = F.col("i")
    groups = set(groups)
    unknown = groups - set(ALL_GROUPS)
    if unknown:
        raise ValueError(f"unknown indicator groups {sorted(unknown)}")
    seed_limit = max(MACD_SLOW + MACD_SIGNAL, TSI_SLOW + TSI_FAST)
    if block_rows <= seed_limit:
        raise ValueError("block_rows too small for the indicator seeds")

    day_cols = {}
    if "vwap" in groups:
        tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
        run = (Window.unboundedPreceding, Window.currentRow)
        day_cols["_pv"] = lambda w: F.sum(tp * F.col("volume")).over(w.rowsBetween(*run))
        day_cols["_vv"] = lambda w: F.sum(F.col("volume")).over(w.rowsBetween(*run))
    numbered = number_rows(bars, key=key, day_columns=day_cols)
    if "vwap" in groups:
        numbered = (numbered.withColumn("vwap", _safe_div(F.col("_pv"), F.col("_vv")))
                    .drop("_pv", "_vv"))

    halo = _halo_rows(groups, stoch_periods, ma_periods)
    blocked = blocks_with_halo(numbered, halo, key=key, block_rows=block_rows)
    w = Window.partitionBy(key, "blk").orderBy("i")

    def frame(n: int):
        return w.rowsBetween(-(n - 1), 0)

    close, high, low = F.col("close"), F.col("high"), F.col("low")
    needs_scan = bool(groups & {"exp_smooth", "macd", "atr", "adx", "kdj", "tsi"})

    # Level 0: lags and finite frames.
    first = []
    if groups & {"atr", "adx", "tsi"}:
        first += [F.lag(close, 1).over(w).alias("_pc")]
    if "adx" in groups:
        first += [F.lag(high, 1).over(w).alias("_ph"), F.lag(low, 1).over(w).alias("_pl")]
    run_all = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if "sma" in groups:
        # Long means as differences of one running sum: O(1) per row instead
        # of re-aggregating a 300-row frame for every row.
        first.append(F.sum(close).over(run_all).alias("_csum"))
    if "bollinger" in groups:
        mid = F.avg(close).over(frame(BOLLINGER_ROWS))
        sd = F.stddev_pop(close).over(frame(BOLLINGER_ROWS))
        ok = i >= BOLLINGER_ROWS - 1
        first += [F.when(ok, mid + BOLLINGER_WIDTH * sd).alias("bollinger_upper"),
                  F.when(ok, mid - BOLLINGER_WIDTH * sd).alias("bollinger_lower")]
    if groups & {"exp_smooth", "macd"}:
        # Seeds sit in block 0, which has no halo: a running mean from the
        # partition start is the mean of the first n rows.
        first += [F.avg(close).over(run_all).alias("_seed_run")]
    df = blocked.select("*", *first)
    if groups & {"stochastic", "kdj"}:
        df = _rolling_extremes(df, w, stoch_periods)
        raws = []
        for n in stoch_periods:
            lo, hi = F.col(f"_lo_{n}"), F.col(f"_hi_{n}")
            raw = F.coalesce(F.lit(100.0) * _safe_div(close - lo, hi - lo), F.lit(0.0))
            raws.append(F.when(i >= n - 1, raw).alias(f"_rawk_{n}"))
        df = df.select("*", *raws)

    second = []
    if "sma" in groups:
        for p in ma_periods:
            window_sum = F.col("_csum") - F.coalesce(F.lag("_csum", p).over(w), F.lit(0.0))
            second.append(F.when(i >= p - 1, window_sum / p).alias(f"ma_{p}"))
    if "bollinger" in groups:
        second.append((F.col("bollinger_upper") - F.col("bollinger_lower")).alias("acceleration_band"))
    if groups & {"atr", "adx"}:
        pc = F.col("_pc")
        tr = F.greatest(high - low, F.abs(high - pc), F.abs(low - pc))
        second.append(F.when(pc.isNotNull(), tr).alias("_tr"))
    if "adx" in groups:
        up = high - F.col("_ph")
        dn = F.col("_pl") - low
        has_prev = F.col("_ph").isNotNull()
        second += [F.when(has_prev, F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0))).alias("_pdm"),
                   F.when(has_prev, F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0))).alias("_mdm")]
    if "tsi" in groups:
        d = close - F.col("_pc")
        second += [d.alias("_d"), F.abs(d).alias("_ad")]
    if "stochastic" in groups:
        for n in stoch_periods:
            second.append(F.when(i >= n + 1, F.avg(f"_rawk_{n}").over(frame(STOCH_SMOOTH)))
                          .alias(f"stoch_k_{n}"))
    df = df.select("*", *second)

    third = []
    if "stochastic" in groups:
        for n in stoch_periods:
            third.append(F.when(i >= n + 3, F.avg(f"stoch_k_{n}").over(frame(STOCH_SMOOTH)))
                         .alias(f"stoch_d_{n}"))
    if "tsi" in groups:
        third += [F.avg("_d").over(run_all).alias("_seed_d"),
                  F.avg("_ad").over(run_all).alias("_seed_ad")]
    df = drop_halo(df.select("*", *third))

    if needs_scan:
        # Between levels all columns are written: only those that later levels read go along.
        df = materialize(_without_helpers(df, "_seed_", "_tr", "_pdm", "_mdm", "_rawk_", "_d", "_ad"))

        # Level 1: smoothing of bar-derived columns.
        lv = _Level()
        if groups & {"exp_smooth", "macd"}:
            lv.ema_seeded("_ema_fast", close, MACD_FAST, MACD_FAST - 1, F.col("_seed_run"))
            lv.ema_seeded("_ema_slow", close, MACD_SLOW, MACD_SLOW - 1, F.col("_seed_run"))
        if "exp_smooth" in groups:
            lv.rma_static("rma_14", close, ATR_ROWS, 0)
        if groups & {"atr", "adx"}:
            lv.rma_static("atr", F.col("_tr"), ATR_ROWS, 1)
        if "adx" in groups:
            lv.rma_static("_rma_pdm", F.col("_pdm"), ADX_ROWS, 1)
            lv.rma_static("_rma_mdm", F.col("_mdm"), ADX_ROWS, 1)
        if "kdj" in groups:
            for n in stoch_periods:
                lv.rma_static(f"kdj_k_{n}", F.col(f"_rawk_{n}"), KDJ_SIGNAL, n - 1)
        if "tsi" in groups:
            lv.ema_seeded("_tsi_slow_d", F.col("_d"), TSI_SLOW, TSI_SLOW - 1, F.col("_seed_d"))
            lv.ema_seeded("_tsi_slow_ad", F.col("_ad"), TSI_SLOW, TSI_SLOW - 1, F.col("_seed_ad"))
        df = lv.run(df, key, block_rows)
        if "exp_smooth" in groups:
            df = df.select("*", F.col("_ema_fast").alias("ema_12"), F.col("_ema_slow").alias("ema_26"))

        # Level 2: smoothing of level-1 outputs.
        if groups & {"macd", "adx", "kdj", "tsi"}:
            df = materialize(_without_helpers(df, "_ema_", "_rma_", "_tsi_"))
            lv = _Level()
            derived = []
            if "macd" in groups:
                derived.append((F.col("_ema_fast") - F.col("_ema_slow")).alias("macd"))
            if "adx" in groups:
                atr = F.col("atr")
                dip = F.lit(100.0) * _safe_div(F.col("_rma_pdm"), atr)
                dim = F.lit(100.0) * _safe_div(F.col("_rma_mdm"), atr)
                derived.append((F.lit(100.0) * _safe_div(F.abs(dip - dim), dip + dim)).alias("_dx"))
            if derived:
                df = df.select("*", *derived)
            if "macd" in groups:
                seed_at = MACD_SLOW - 1 + MACD_SIGNAL - 1
                df = df.select("*", F.when(i == seed_at, F.avg("macd").over(frame(MACD_SIGNAL))).alias("_seed_sig"))
                lv.ema_seeded("macd_signal", F.col("macd"), MACD_SIGNAL, seed_at, F.col("_seed_sig"))
            if "adx" in groups:
                lv.rma("adx", F.col("_dx"), ADX_ROWS)
            if "kdj" in groups:
                for n in stoch_periods:
                    lv.rma_static(f"kdj_d_{n}", F.col(f"kdj_k_{n}"), KDJ_SIGNAL, n + 1)
            if "tsi" in groups:
                at = TSI_SLOW - 1
                lv.ema_seeded("_tsi_fast_d", F.col("_tsi_slow_d"), TSI_FAST, at, F.col("_tsi_slow_d"))
                lv.ema_seeded("_tsi_fast_ad", F.col("_tsi_slow_ad"), TSI_FAST, at, F.col("_tsi_slow_ad"))
            df = lv.run(df, key, block_rows)
            post = []
            if "macd" in groups:
                post.append((F.col("macd") - F.col("macd_signal")).alias("macd_hist"))
            if "kdj" in groups:
                post += [(3.0 * F.col(f"kdj_k_{n}") - 2.0 * F.col(f"kdj_d_{n}")).alias(f"kdj_j_{n}")
                         for n in stoch_periods]
            if post:
                df = df.select("*", *post)

        # Level 3: the TSI signal line.
        if "tsi" in groups:
            df = materialize(_without_helpers(df.select(
                "*", (F.lit(100.0) * _safe_div(F.col("_tsi_fast_d"), F.col("_tsi_fast_ad"))).alias("tsi"))))
            lv = _Level()
            lv.ema_first_valid("tsi_signal", F.col("tsi"), TSI_SIGNAL)
            df = lv.run(df, key, block_rows)

    helpers = [c for c in df.columns if c.startswith("_") or c in ("blk", "j")]
    if not keep_position:
        helpers.append("i")
    return df.drop(*helpers)


def indicator_columns(groups, stoch_periods=STOCH_PERIODS, ma_periods=MA_PERIODS) -> list[str]:
    """Output column names of ``groups`` in feature-table order."""
    groups = set(groups)
    cols = []
    if "macd" in groups:
        cols += ["macd", "macd_signal", "macd_hist"]
    if "adx" in groups:
        cols.append("adx")
    if "bollinger" in groups:
        cols += ["bollinger_upper", "bollinger_lower", "acceleration_band"]
    if "atr" in groups:
        cols.append("atr")
    if "tsi" in groups:
        cols.append("tsi")
    if "stochastic" in groups:
        cols += [f"stoch_k_{n}" for n in stoch_periods] + [f"stoch_d_{n}" for n in stoch_periods]
    if "kdj" in groups:
        cols += ([f"kdj_k_{n}" for n in stoch_periods] + [f"kdj_d_{n}" for n in stoch_periods]
                 + [f"kdj_j_{n}" for n in stoch_periods])
    if "sma" in groups:
        cols += [f"ma_{p}" for p in ma_periods]
    if "tsi" in groups:
        cols.append("tsi_signal")
    if "exp_smooth" in groups:
        cols += ["ema_12", "ema_26", "rma_14"]
    return cols


def feature_table(bars: DataFrame, key: str = "symbol", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The full indicator table: bar columns with the daily VWAP and all 47 indicators."""
    out = indicator_table(bars, key=key, groups=[g for g in ALL_GROUPS if g != "exp_smooth"],
                          block_rows=block_rows)
    return out.select(key, "timestamp", *BAR_COLUMNS, *INDICATOR_COLUMNS)


def daily_vwap(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Running VWAP of the typical price within each UTC day (NULL while volume is 0).

    Only the day's bars are needed, so this is one window over (key, day).
    """
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    w = (Window.partitionBy(key, F.to_date("timestamp")).orderBy("timestamp")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    vwap = _safe_div(F.sum(tp * F.col("volume")).over(w), F.sum("volume").over(w))
    return bars.select(key, "timestamp", vwap.alias("vwap"))


def exponential_averages(df: DataFrame, column: str, ema_periods=(), rma_periods=(), key: str = "symbol",
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``ema_<n>`` and ``rma_<n>`` of ``column`` per series (rows in timestamp order).

    EMA rows 1..n-1 are NULL, row n holds the mean of the non-NULL values of
    rows 1..n (or, when those are all NULL, the first non-NULL value seeds
    it); RMA is NULL until n non-NULL values exist.
    """
    decays = [1 - _ema_alpha(n) for n in ema_periods] + [1 - 1 / n for n in rma_periods]
    if decays:
        # Keep r^(-B/2) finite for the fastest decay.
        fit = 2 ** int(math.floor(math.log2(1400 / -math.log(min(decays)))))
        block_rows = min(block_rows, fit)
    for n in ema_periods:
        if n >= block_rows:
            raise ValueError("EMA period must be shorter than the block")
    numbered = number_rows(df, key=key)
    blocked = drop_halo(blocks_with_halo(numbered, 1, key=key, block_rows=block_rows))
    i = F.col("i")
    w = Window.partitionBy(key, "blk").orderBy("i")
    x = F.col(column).cast("double")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    prefix = blocked.select("*", F.count(x).over(run).alias("_seen"), F.avg(x).over(run).alias("_mean"))
    # Per series: whether rows 1..n hold a value (decides the seed rule).
    flags = prefix.groupBy(key).agg(*[F.max(F.when(i == n - 1, F.col("_seen") > 0)).alias(f"_win_{n}")
                                      for n in ema_periods]) if ema_periods else None
    lv = _Level()
    for n in ema_periods:
        lv.ema_first_valid(f"_emaf_{n}", x, n)
        lv.ema_seeded(f"_emas_{n}", x, n, n - 1, F.col("_mean"))
    for n in rma_periods:
        lv.rma(f"rma_{n}", x, n)
    out = lv.run(prefix, key, block_rows)
    if flags is not None:
        out = out.join(flags, key, "left")
        for n in ema_periods:
            out = out.withColumn(f"ema_{n}", F.when(F.coalesce(F.col(f"_win_{n}"), F.lit(False)),
                                                    F.col(f"_emas_{n}")).otherwise(F.col(f"_emaf_{n}")))
    helpers = [c for c in out.columns if c.startswith("_") or c in ("blk", "j", "i")]
    return out.drop(*helpers)
