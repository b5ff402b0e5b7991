"""Bar building: trade prints to OHLCV bars, and roll-ups of stored bars.

Buckets start at multiples of the bar length counted from 1970-01-01 00:00
UTC, so 1440 minutes gives UTC days. Aggregations group by (symbol, bucket):
a hot symbol spreads over its buckets, and open/close are picked with
``min_by``/``max_by`` on a total order, which Spark combines map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.timeutil import bucket_start

TASK_PRINTS = 200_000  # trade prints that one task removes copies from, about
BAR_OUT = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "vwap", "transactions"]


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``; copies of a print are identical, so any copy serves."""
    return trades.dropDuplicates(["trade_id"])


def trades_to_bars(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """OHLCV bars of ``minutes`` from trade prints.

    Prints sharing a ``trade_id`` count once; prints with NULL price or size
    are left out. Inside a bar prints are ordered by (ts, trade_id). Copies of
    a print share symbol and time, so they meet in the same (symbol, bucket)
    partition: one shuffle on (symbol, bucket) both removes them and builds
    the bars. The number of partitions follows that of the prints, so a task's
    memory does not grow with the feed.
    """
    t = (trades.where(F.col("price").isNotNull() & F.col("size").isNotNull())
         .select("symbol", "ts", "trade_id", "price", "size",
                 bucket_start("ts", minutes).alias("timestamp")))
    t = t.repartition(math.ceil(trades.count() / TASK_PRINTS) or 1, "symbol", "timestamp").dropDuplicates(["symbol", "timestamp", "trade_id"])
    order = F.struct("ts", "trade_id")
    size = F.col("size").cast("double")
    bars = t.groupBy("symbol", "timestamp").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(size).alias("volume"),
        F.try_divide(F.sum(F.col("price") * size), F.sum(size)).alias("vwap"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return bars.select(*BAR_OUT)


def resample_bars(bars: DataFrame, minutes: int = 60) -> DataFrame:
    """Roll bars up into ``minutes``-long bars (a multiple of the source length).

    open is the earliest bar's open, close the latest bar's close; vwap is the
    volume-weighted mean of the bars' vwap over bars that have one.
    """
    b = bars.withColumn("_bucket", bucket_start("timestamp", minutes))
    has_vwap = F.col("vwap").isNotNull()
    out = b.groupBy("symbol", "_bucket").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.when(has_vwap, F.col("vwap") * F.col("volume"))),
                     F.sum(F.when(has_vwap, F.col("volume")))).alias("vwap"),
        F.sum("transactions").alias("transactions"),
    )
    return out.withColumnRenamed("_bucket", "timestamp").select(*BAR_OUT)
