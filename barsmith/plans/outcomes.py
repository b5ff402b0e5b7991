"""Jobs that hold stored forecasts and trade prints against the bars around them.

Outputs go to a new folder under ``out_dir``, or under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import outcomes
from barsmith.operators.features import feature_table
from barsmith.plans.jobs import fresh_folder
from barsmith.schema import MODEL_FEATURES
from barsmith.sources.tables import load


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forecast_intervals(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       level: int = outcomes.INTERVAL_LEVEL) -> DataFrame:
    """Error bands around all stored forecasts (``bands``), and how often they held per run and step (``held``)."""
    folder = fresh_folder(spark, "forecast-intervals", out_dir)
    bands = outcomes.forecast_intervals(load(spark, base_dir, "forecasts"), load(spark, base_dir, "stored_bars"), level)
    bands = _written(bands, f"{folder}/bands")
    bands.groupBy("run_id", "step").agg(
        F.count("inside").alias("n"), F.avg(F.col("inside").cast("int")).alias("share_inside")).write.parquet(f"{folder}/held")
    return bands


def simulate_forecast_trades(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             cost: float = outcomes.TRADING_COST) -> DataFrame:
    """All trades that the stored forecasts lead to (``trades``), and their result per run (``runs``)."""
    folder = fresh_folder(spark, "forecast-trades", out_dir)
    trades = outcomes.simulate_trades(load(spark, base_dir, "forecasts"), load(spark, base_dir, "stored_bars"), cost)
    trades = _written(trades, f"{folder}/trades")
    trades.groupBy("run_id").agg(
        F.count("*").alias("n_trades"), F.avg((F.col("net_return") > 0).cast("int")).alias("share_gained"),
        F.avg("net_return").alias("mean_net_return")).write.parquet(f"{folder}/runs")
    return trades


def features_at_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade print with the model features of the newest bar that was complete when it happened."""
    bars = load(spark, base_dir, "stored_bars")
    prints = load(spark, base_dir, "trades").select("trade_id", "symbol", "ts", "price", "size")
    features = feature_table(bars).select("symbol", F.col("timestamp").alias("bar_timestamp"), *MODEL_FEATURES)
    at = outcomes.newest_complete_bar(prints, bars, once="trade_id")
    return at.join(features.dropDuplicates(["symbol", "bar_timestamp"]), ["symbol", "bar_timestamp"], "left").select(
        *prints.columns, "bar_timestamp", *MODEL_FEATURES)
