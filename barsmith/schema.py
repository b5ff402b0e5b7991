"""Declared schemas, column lists and default parameters of the bar engine.

Every table is read with a declared schema so that a type drift in landed
files fails before any job starts, instead of deep inside a stage.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Oscillator lookbacks (stochastic and KDJ) and moving-average periods used by
# the default feature set.
STOCH_PERIODS = (5, 10, 15, 20, 25, 30)
MA_PERIODS = (20, 50, 60, 120, 200, 300)

# Forecast shape: encoder rows in, horizon steps out.
ENCODER_ROWS = 48
HORIZON_STEPS = 12

BAR_COLUMNS = ["open", "high", "low", "close", "volume", "vwap", "transactions"]

# Indicator columns in the order the feature table lays them out.
INDICATOR_COLUMNS = (
    ["macd", "macd_signal", "macd_hist", "adx", "bollinger_upper", "bollinger_lower",
     "acceleration_band", "atr", "tsi"]
    + [f"stoch_k_{n}" for n in STOCH_PERIODS]
    + [f"stoch_d_{n}" for n in STOCH_PERIODS]
    + [f"kdj_k_{n}" for n in STOCH_PERIODS]
    + [f"kdj_d_{n}" for n in STOCH_PERIODS]
    + [f"kdj_j_{n}" for n in STOCH_PERIODS]
    + [f"ma_{p}" for p in MA_PERIODS]
    + ["tsi_signal"]
)

# The 51 model features, in their fixed order: OHLCV, the daily VWAP and every
# indicator except tsi_signal.
MODEL_FEATURES = ["open", "high", "low", "close", "volume", "vwap"] + INDICATOR_COLUMNS[:-1]

# Full indicator table: key, bar columns (vwap replaced), indicators.
FEATURE_TABLE_COLUMNS = ["symbol", "timestamp"] + BAR_COLUMNS + INDICATOR_COLUMNS

# Scaled feature table: key, the 51 scaled features, then the unscaled extras.
SCALED_TABLE_COLUMNS = ["symbol", "timestamp"] + MODEL_FEATURES + ["tsi_signal", "transactions"]

D = T.DoubleType()
L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()

BARS = T.StructType([
    T.StructField("symbol", S), T.StructField("timestamp", TS),
    T.StructField("open", D), T.StructField("high", D), T.StructField("low", D),
    T.StructField("close", D), T.StructField("volume", D), T.StructField("vwap", D),
    T.StructField("transactions", L),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", S), T.StructField("vendor", S), T.StructField("exchange", S),
    T.StructField("timezone", S), T.StructField("bar_minutes", T.IntegerType()),
    T.StructField("listed_on", T.DateType()), T.StructField("active", T.BooleanType()),
])

PAYLOADS = T.StructType([
    T.StructField("arrival", L), T.StructField("symbol", S), T.StructField("landed_at", TS),
    T.StructField("requested_from", T.DateType()), T.StructField("requested_to", T.DateType()),
    T.StructField("body", S),
])

TRADES = T.StructType([
    T.StructField("trade_id", L), T.StructField("symbol", S), T.StructField("ts", TS),
    T.StructField("price", D), T.StructField("size", L), T.StructField("exchange", S),
    T.StructField("conditions", T.ArrayType(S)), T.StructField("received_at", TS),
])

FORECASTS = T.StructType([
    T.StructField("forecast_id", L), T.StructField("run_id", L), T.StructField("model", S),
    T.StructField("symbol", S), T.StructField("origin", TS), T.StructField("step", T.IntegerType()),
    T.StructField("prediction", D), T.StructField("made_at", TS),
])

ATTRIBUTIONS = T.StructType([
    T.StructField("run_id", L), T.StructField("symbol", S), T.StructField("timestamp", TS),
    T.StructField("feature", S), T.StructField("feature_pos", T.IntegerType()),
    T.StructField("phi", D),
])

# Decoded vendor bar: one row per element of a payload's bar list.
DECODED_BARS = T.StructType([
    T.StructField("arrival", L), T.StructField("position", T.IntegerType()),
    T.StructField("symbol", S), T.StructField("timestamp", TS),
    T.StructField("open", D), T.StructField("high", D), T.StructField("low", D),
    T.StructField("close", D), T.StructField("volume", D), T.StructField("vwap", D),
    T.StructField("transactions", L),
])

TABLES = {
    "stored_bars": BARS,
    "symbols": SYMBOLS,
    "polygon_payloads": PAYLOADS,
    "schwab_payloads": PAYLOADS,
    "trades": TRADES,
    "forecasts": FORECASTS,
    "attributions": ATTRIBUTIONS,
}

# Scaled feature table as written by the feature store.
SCALED_FEATURES = T.StructType(
    [T.StructField("symbol", S), T.StructField("timestamp", TS)]
    + [T.StructField(c, D) for c in MODEL_FEATURES]
    + [T.StructField("tsi_signal", D), T.StructField("transactions", L)])
