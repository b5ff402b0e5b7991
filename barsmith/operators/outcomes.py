"""What followed a forecast or preceded a trade: error bands, simulated trades, features at a print."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.datasets import with_future
from barsmith.operators.forecasts import FORECAST_KEY, latest_forecasts
from barsmith.schema import HORIZON_STEPS

INTERVAL_LEVEL = 90  # percent of errors that a band should cover
TRADING_COST = 0.0005


def _later_bars(bars: DataFrame) -> DataFrame:
    """``symbol``, ``origin``, its ``entry_price`` and the timestamp and close of the next bars, for every bar."""
    rows = bars.select("symbol", "timestamp", F.col("close").alias("entry_price"), F.struct("timestamp", "close").alias("bar"))
    return with_future(rows, "bar").select("symbol", F.col("timestamp").alias("origin"), "entry_price", "future")


def forecast_intervals(log: DataFrame, bars: DataFrame, level: int = INTERVAL_LEVEL) -> DataFrame:
    """Each forecast with a band as wide as ``level`` percent of the errors known at its origin.

    Errors are those of the same run, series and step. One is known once the bar that it is
    measured against is there. There is no band while too few are known. A task holds the
    errors of one run, series and step, at most one per bar of the series.
    """
    def widths(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("origin", ignore_index=True)
        known = rows.dropna(subset=["known_at", "error"]).sort_values("known_at")
        waiting = list(zip(known["known_at"], known["error"]))[::-1]
        seen, counts, half = [], [], []
        for origin in rows["origin"]:
            while waiting and waiting[-1][0] <= origin:
                insort(seen, waiting.pop()[1])
            place = int(-(-level * (len(seen) + 1) // 100))
            counts.append(len(seen))
            half.append(seen[max(place, 1) - 1] if place <= len(seen) else None)
        return rows.drop(columns=["known_at", "error"]).assign(n_past=counts, half_width=pd.Series(half, dtype="float64"))

    made = latest_forecasts(log).where(F.col("prediction").isNotNull()).select(*FORECAST_KEY, "prediction")
    scored = made.join(_later_bars(bars), ["symbol", "origin"], "left").withColumn("then", F.get("future", F.col("step") - 1))
    scored = scored.select(*made.columns, F.col("then.close").alias("actual"), F.col("then.timestamp").alias("known_at"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema if f.name != "known_at"]
    out = scored.withColumn("error", F.abs(F.col("actual") - F.col("prediction"))).groupBy("run_id", "symbol", "step").applyInPandas(
        widths, ", ".join([*fields, "n_past bigint", "half_width double"]))
    return out.select(*FORECAST_KEY, "prediction", "n_past", "half_width",
                      (F.col("prediction") - F.col("half_width")).alias("lower"),
                      (F.col("prediction") + F.col("half_width")).alias("upper"), "actual",
                      (F.abs(F.col("actual") - F.col("prediction")) <= F.col("half_width")).alias("inside"))


def simulate_trades(log: DataFrame, bars: DataFrame, cost: float = TRADING_COST) -> DataFrame:
    """The trades of a run that follows its forecasts, with the capital after each.

    A run holds one position at a time in a series. It buys, or sells short, at an origin's
    close when the last step's forecast moves by more than ``cost``, and closes the position
    at that step's bar. A task holds the possible trades of one run and series, at most one
    per bar of the series.
    """
    def trade(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("origin", ignore_index=True)
        taken, free_at = [], None
        for place, (origin, exit_at) in enumerate(zip(rows["origin"], rows["exit_at"])):
            if free_at is None or origin >= free_at:
                taken.append(place)
                free_at = exit_at
        rows = rows.loc[taken]
        return rows.assign(capital=(1 + rows["net_return"]).cumprod())

    made = latest_forecasts(log).where((F.col("step") == HORIZON_STEPS) & F.col("prediction").isNotNull())
    last = F.get("future", F.lit(HORIZON_STEPS - 1))
    possible = made.join(_later_bars(bars), ["symbol", "origin"]).where(
        (F.col("entry_price") > 0) & (F.size("future") == HORIZON_STEPS)).select(
            "run_id", "symbol", "origin", last["timestamp"].alias("exit_at"),
            (F.col("prediction") / F.col("entry_price") - 1).alias("expected"), "entry_price", last["close"].alias("exit_price"))
    direction = F.when(F.col("expected") > 0, 1).otherwise(-1)
    possible = possible.where(F.abs("expected") > cost).select(
        "run_id", "symbol", "origin", "exit_at", direction.alias("direction"), "expected", "entry_price", "exit_price",
        (direction * (F.col("exit_price") / F.col("entry_price") - 1) - cost).alias("net_return"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in possible.schema]
    return possible.groupBy("run_id", "symbol").applyInPandas(trade, ", ".join([*fields, "capital double"]))


def newest_complete_bar(prints: DataFrame, bars: DataFrame, minutes: int = 5, once: str | None = None) -> DataFrame:
    """``prints`` with ``bar_timestamp``: the start of the newest bar of the symbol that had ended at ``ts``.

    Prints and bars are lined up hour by hour, so that no task sorts a whole series. A
    print before the first bar of its hour takes the last bar of an earlier hour.

    ``once`` names a column of which each value is kept once. Such copies of a print share
    symbol and time, so they meet in its hour and need no shuffle of their own.
    """
    ended = F.col("timestamp") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    ends = bars.where("symbol is not null and timestamp is not null").select(
        "symbol", ended.alias("ts"), F.col("timestamp").alias("_bar"))
    hour = ["symbol", "_day", "_hour"]
    both = (prints.withColumn("_print", F.lit(True)).unionByName(ends, allowMissingColumns=True)
            .withColumns({"_day": F.to_date("ts"), "_hour": F.hour("ts")}))
    # Of a bar's end and a print at the same moment, the bar comes first.
    so_far = Window.partitionBy(*hour).orderBy("ts", F.col("_print").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy(*hour).agg(F.max("_bar").alias("_last")).select(
        *hour, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    lined = both.withColumn("_same", F.last("_bar", ignorenulls=True).over(so_far)).where("_print")
    if once:
        lined = lined.dropDuplicates([*hour, once])
    return lined.join(before, hour, "left").select(*prints.columns, F.coalesce("_same", "_before").alias("bar_timestamp"))
