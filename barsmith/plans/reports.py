"""Named reports over a folder of stored tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` with their declared schemas, and returns a DataFrame. Optional
keyword parameters carry the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.timeutil import EXCHANGE_ZONE, add_days, ntz_literal, to_local
from barsmith.operators import bars as bar_ops
from barsmith.operators import datasets, features, forecasts, indicators, refresh, scaling
from barsmith.operators.series import with_history
from barsmith.plans import jobs
from barsmith.schema import HORIZON_STEPS, MODEL_FEATURES, SCALED_TABLE_COLUMNS
from barsmith.session import materialize
from barsmith.sources import payloads as pl
from barsmith.sources import store
from barsmith.sources.tables import load

KEY = ["symbol", "timestamp"]


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "stored_bars")


def _indicator_report(spark, base_dir, groups) -> DataFrame:
    out = indicators.indicator_table(_bars(spark, base_dir), groups=groups)
    return out.select(*KEY, *indicators.indicator_columns(groups))


# Indicators -----------------------------------------------------------------

def sma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving averages of close over 20, 50, 60, 120, 200 and 300 bars."""
    return _indicator_report(spark, base_dir, ["sma"])


def daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running VWAP of the typical price, restarting each UTC day."""
    return indicators.daily_vwap(_bars(spark, base_dir))


def bollinger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bollinger bands (20 bars, 2 deviations) and their width."""
    return _indicator_report(spark, base_dir, ["bollinger"])


def stochastic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stochastic %K and %D for lookbacks 5 to 30."""
    return _indicator_report(spark, base_dir, ["stochastic"])


def exp_smooth(spark: SparkSession, base_dir: str) -> DataFrame:
    """EMA(close, 12), EMA(close, 26) and RMA(close, 14)."""
    averages = indicators.exponential_averages(_bars(spark, base_dir).select(*KEY, "close"), "close", [12, 26], [14])
    return averages.select(*KEY, "ema_12", "ema_26", "rma_14")


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD line, signal and histogram (12, 26, 9)."""
    return _indicator_report(spark, base_dir, ["macd"])


def atr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average true range over 14 bars."""
    return _indicator_report(spark, base_dir, ["atr"])


def adx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average directional index over 14 bars."""
    return _indicator_report(spark, base_dir, ["adx"])


def kdj(spark: SparkSession, base_dir: str) -> DataFrame:
    """KDJ lines for lookbacks 5 to 30."""
    return _indicator_report(spark, base_dir, ["kdj"])


def tsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """True strength index (25, 13) and its 13-bar signal."""
    return _indicator_report(spark, base_dir, ["tsi"])


def indicators_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars plus all 47 indicator columns, one row per stored bar."""
    return features.feature_table(_bars(spark, base_dir))


def hourly_indicators(spark: SparkSession, base_dir: str, minutes: int = 60) -> DataFrame:
    """Roll 5-minute bars up to hourly bars, then the full indicator table."""
    hourly = bar_ops.resample_bars(_bars(spark, base_dir), minutes)
    return features.feature_table(hourly)


def trade_bar_indicators(spark: SparkSession, base_dir: str, minutes: int = 5) -> DataFrame:
    """Bars built from trade prints, then the full indicator table."""
    built = bar_ops.trades_to_bars(load(spark, base_dir, "trades"), minutes)
    return features.feature_table(built)


# Payloads and the store -------------------------------------------------------

def _payloads(spark, base_dir):
    return load(spark, base_dir, "polygon_payloads"), load(spark, base_dir, "schwab_payloads")


def decode_polygon_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar row per element of the first vendor's result lists."""
    return pl.decode(load(spark, base_dir, "polygon_payloads"), "polygon")


def decode_schwab_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar row per candle of the second vendor's responses."""
    return pl.decode(load(spark, base_dir, "schwab_payloads"), "schwab")


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor epoch-millisecond bar times as UTC and New York wall-clock timestamps."""
    poly, schw = _payloads(spark, base_dir)
    parts = []
    for vendor, df in (("polygon", poly), ("schwab", schw)):
        d = pl.decode(df, vendor, keep_epoch=True)
        parts.append(d.select(F.lit(vendor).alias("vendor"), "arrival", "position", "epoch_ms",
                              "timestamp", to_local("timestamp", EXCHANGE_ZONE).alias("local_time")))
    return parts[0].unionByName(parts[1])


def quarantine_bad_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses that give no bars, with the reason."""
    return pl.quarantine_both(*_payloads(spark, base_dir))


def upsert_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store merged with newly landed bars; stored rows win, first landed copy wins."""
    return store.upsert(_bars(spark, base_dir), pl.decode_both(*_payloads(spark, base_dir)))


def bar_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bars that disagree with the stored bar of the same key."""
    return store.conflicts(_bars(spark, base_dir), pl.decode_both(*_payloads(spark, base_dir)))


def payload_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed response: bars, new bars, repeats and late bars."""
    poly, schw = _payloads(spark, base_dir)
    return store.coverage(_bars(spark, base_dir), poly, schw, pl.decode_both(poly, schw))


def scan_bars(spark: SparkSession, base_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored bars of a symbol set (default: the active listed symbols)."""
    bars = _bars(spark, base_dir)
    if symbols is not None:
        return bars.where(F.col("symbol").isin(list(symbols)))
    active = load(spark, base_dir, "symbols").where(F.col("active")).select("symbol")
    return bars.join(active, "symbol", "left_semi")


def store_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored symbol: bar count, first and last bar time, distinct UTC days."""
    return _bars(spark, base_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.countDistinct(F.to_date("timestamp")).alias("n_days"))


def latest_bars(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each series' k newest bars, rank 1 the newest.

    A top-k per group: Spark evaluates the rank limit inside each group while
    sorting (window group limit), keeping only k rows per symbol.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    ranked = _bars(spark, base_dir).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def recent_bars(spark: SparkSession, base_dir: str, as_of: str = "2024-06-29 00:00:00",
                max_days: int = 200) -> DataFrame:
    """Bars at or after ``as_of - max_days`` (later bars kept too)."""
    start = add_days(ntz_literal(as_of), -max_days)
    return _bars(spark, base_dir).where(F.col("timestamp") >= start)


# Trades and bars --------------------------------------------------------------

def dedupe_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per trade_id from the trade feed."""
    return bar_ops.dedupe_trades(load(spark, base_dir, "trades"))


def trades_to_bars(spark: SparkSession, base_dir: str, minutes: int = 5) -> DataFrame:
    """OHLCV bars of ``minutes`` built from trade prints."""
    return bar_ops.trades_to_bars(load(spark, base_dir, "trades"), minutes)


def resample_bars(spark: SparkSession, base_dir: str, minutes: int = 60) -> DataFrame:
    """Stored 5-minute bars rolled up to ``minutes``."""
    return bar_ops.resample_bars(_bars(spark, base_dir), minutes)


# Refresh planning -------------------------------------------------------------

def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed series' latest stored bar time and bar count."""
    return refresh.high_water_mark(load(spark, base_dir, "symbols"), _bars(spark, base_dir))


def stale_series(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28 20:00:00") -> DataFrame:
    """Series whose newest bar is more than one bar length older than ``as_of``."""
    return refresh.stale_series(load(spark, base_dir, "symbols"), _bars(spark, base_dir), as_of)


def refresh_range(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28 20:00:00") -> DataFrame:
    """The time range each series' refresh must request."""
    return refresh.refresh_range(load(spark, base_dir, "symbols"), _bars(spark, base_dir), as_of)


def backfill_ranges(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28 20:00:00") -> DataFrame:
    """Refresh ranges cut into vendor-sized request pieces."""
    return refresh.backfill_ranges(refresh_range(spark, base_dir, as_of))


def market_hours_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored bar flagged inside or outside the regular session."""
    return refresh.market_hours_flag(_bars(spark, base_dir), load(spark, base_dir, "symbols"))


# Training sets ------------------------------------------------------------------

def time_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars numbered from zero in time order per series."""
    return datasets.time_index(_bars(spark, base_dir).select(*KEY)).select(*KEY, "time_idx")


def multi_step_targets(spark: SparkSession, base_dir: str, steps: int = HORIZON_STEPS) -> DataFrame:
    """The closes of the next ``steps`` bars attached to every bar."""
    out = datasets.multi_step_targets(_bars(spark, base_dir).select(*KEY, "close"), steps)
    return out.select(*KEY, "close", *[f"target_{k}" for k in range(1, steps + 1)])


def chrono_split(spark: SparkSession, base_dir: str, val_split: float = 0.1) -> DataFrame:
    """Train and validation parts of each series at a fixed fraction of its time index."""
    idx = datasets.time_index(_bars(spark, base_dir).select(*KEY))
    return datasets.chrono_split(idx, val_split).select(*KEY, "time_idx", "split")


def random_split(spark: SparkSession, base_dir: str, seed: int = 42, shares=(0.8, 0.1, 0.1)) -> DataFrame:
    """Reproducible random split of the bars into train, validation and test."""
    return datasets.random_split(_bars(spark, base_dir).select(*KEY), seed, shares).select(*KEY, "split")


def sequence_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 48-bar encoder window with the next 12 closes."""
    return datasets.sequence_windows(_bars(spark, base_dir).select(*KEY, "close", "volume"))


# Features and scaling -----------------------------------------------------------

def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows whose 51 model features are all present."""
    return scaling.complete_rows(features.feature_table(_bars(spark, base_dir)))


def drop_warmup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the bars whose model features are complete."""
    return feature_rows(spark, base_dir).select(*KEY)


def select_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 51 model features in their fixed order."""
    return feature_rows(spark, base_dir).select(*KEY, *MODEL_FEATURES)


def _fitted(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The scaled feature rows of the stored bars and the scaler fitted to them."""
    return jobs.fitted_features(_bars(spark, base_dir))


def scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-series mean and population deviation of the 51 model features."""
    _, scaler = _fitted(spark, base_dir)
    return scaler.select("symbol", "feature", "mean", "scale", "n")


def scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows standardised with a scaler fitted on the same rows."""
    scaled, _ = _fitted(spark, base_dir)
    return scaled


def scaler_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised feature rows; tsi_signal and transactions stay unscaled."""
    return scaled_features(spark, base_dir)


def scaler_inverse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled closes returned to price units with each series' scaler."""
    scaled, scaler = _fitted(spark, base_dir)
    closes = scaled.select(*KEY, F.col("close").alias("scaled_close"))
    return scaling.scaler_inverse(closes, scaler).select(*KEY, "scaled_close", "close_restored")


def feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of each scaled feature per series."""
    return scaling.feature_quantiles(scaled_features(spark, base_dir))


def indicator_drift(spark: SparkSession, base_dir: str, max_shift: float = 1.0) -> DataFrame:
    """Features whose newly landed values have left the range that the frozen scaler was fitted on."""
    stored = _bars(spark, base_dir)
    scaled, scaler = _fitted(spark, base_dir)
    newest = stored.groupBy("symbol").agg(F.max("timestamp").alias("start"))
    rows = materialize(jobs.featurize(with_history(upsert_bars(spark, base_dir), newest)))
    recent = rows.join(newest, "symbol").where(F.col("timestamp") > F.col("start")).drop("start")
    return scaling.feature_drift(scaled, scaling.scaler_transform(recent, scaler), max_shift)


# Forecast logs and attributions -------------------------------------------------

def latest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently scored row of every forecast value."""
    return forecasts.latest_forecasts(load(spark, base_dir, "forecasts"))


def forecast_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts pivoted to step_1..step_12 per run, series and origin."""
    return forecasts.forecast_wide(load(spark, base_dir, "forecasts"))


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete forecast paths as comma-joined price text."""
    return forecasts.forecast_report(load(spark, base_dir, "forecasts"))


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of stored forecasts per run and horizon, and per run."""
    scored = forecasts.with_actuals(load(spark, base_dir, "forecasts"), _bars(spark, base_dir))
    return forecasts.forecast_metrics(scored)


def forecast_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and series: complete forecast origins, and values whose close is known or still to come."""
    return forecasts.forecast_coverage(load(spark, base_dir, "forecasts"), _bars(spark, base_dir))


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean actual and forecast per bin of each scaled feature at the origin (step 1)."""
    f = load(spark, base_dir, "forecasts").where(F.col("step") == 1)
    scored = forecasts.with_actuals(f, _bars(spark, base_dir))
    return forecasts.actual_vs_predicted(scored, scaled_features(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution per run."""
    return forecasts.feature_importance(load(spark, base_dir, "attributions"))


def prune_features(spark: SparkSession, base_dir: str, threshold: float = 0.01,
                   signed: bool = False) -> DataFrame:
    """Features to drop before refitting, keeping at least five."""
    imp = forecasts.feature_importance(load(spark, base_dir, "attributions"))
    return forecasts.prune_features(imp, threshold, signed)

