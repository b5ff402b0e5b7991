"""Forecast logs: de-duplication, wide and text forms, and scoring against realised closes.

A forecast row says: at ``origin`` (the last bar the model saw), the close
``step`` bars later is ``prediction``. Re-scored copies share (run_id,
symbol, origin, step) and carry equal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.datasets import with_future
from barsmith.schema import HORIZON_STEPS, MODEL_FEATURES

FORECAST_KEY = ["run_id", "symbol", "origin", "step"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per forecast value: the latest ``made_at``, ties to the larger ``forecast_id``."""
    cols = ["made_at", "forecast_id", "model", "prediction"]
    best = forecasts.groupBy(*FORECAST_KEY).agg(F.max(F.struct(*cols)).alias("_b"))
    return best.select(F.col("_b.forecast_id"), "run_id", F.col("_b.model"), "symbol", "origin",
                       "step", F.col("_b.prediction"), F.col("_b.made_at"))


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (run_id, symbol, origin, step); copies are equal, any serves."""
    return forecasts.groupBy(*FORECAST_KEY).agg(
        F.first("model").alias("model"), F.first("prediction", ignorenulls=True).alias("prediction"))


def forecast_wide(forecasts: DataFrame, steps: int = HORIZON_STEPS) -> DataFrame:
    """One row per (run_id, symbol, origin) with ``step_1..step_N``."""
    cols = [F.first(F.when(F.col("step") == k, F.col("prediction")), ignorenulls=True)
            .alias(f"step_{k}") for k in range(1, steps + 1)]
    return forecasts.groupBy("run_id", "symbol", "origin").agg(
        F.first("model").alias("model"), *cols).select(
        "run_id", "model", "symbol", "origin", *[f"step_{k}" for k in range(1, steps + 1)])


def price_text(c) -> F.Column:
    """A price with exactly three decimals, rounded to nearest, no thousands separator."""
    return F.regexp_replace(F.format_number(c, 3), ",", "")


def forecast_report(forecasts: DataFrame, steps: int = HORIZON_STEPS) -> DataFrame:
    """Complete forecast paths as one ``', '``-joined line of prices."""
    wide = forecast_wide(forecasts, steps)
    cols = [F.col(f"step_{k}") for k in range(1, steps + 1)]
    complete = None
    for c in cols:
        complete = c.isNotNull() if complete is None else complete & c.isNotNull()
    return wide.where(complete).select(
        "run_id", "symbol", "origin", F.concat_ws(", ", *[price_text(c) for c in cols]).alias("prices"))


def with_actuals(forecasts: DataFrame, bars: DataFrame, steps: int = HORIZON_STEPS) -> DataFrame:
    """Distinct scorable forecasts with ``actual``: the close ``step`` bars after the origin bar.

    Forecasts whose origin is not a stored bar, that lack ``step`` later bars,
    or whose prediction is NULL are left out.
    """
    future = with_future(bars.select("symbol", "timestamp", "close"), steps=steps).select(
        "symbol", F.col("timestamp").alias("origin"), "future")
    f = distinct_forecasts(forecasts).where(F.col("prediction").isNotNull())
    j = f.join(future, ["symbol", "origin"])
    j = j.where((F.col("step") >= 1) & (F.size("future") >= F.col("step")))
    return j.withColumn("actual", F.element_at("future", F.col("step"))).drop("future")


def forecast_metrics(scored: DataFrame) -> DataFrame:
    """RMSE, MAE and R2 per (run_id, step) and per run over all steps (step 0)."""
    err = F.col("prediction") - F.col("actual")
    per = (scored.rollup("run_id", "model", "step")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg(err * err).alias("_mse"),
                F.avg(F.abs(err)).alias("mae"),
                F.var_pop("actual").alias("_var"),
                F.grouping_id().alias("_g")))
    per = per.where(F.col("_g") <= 1).where(F.col("model").isNotNull() | (F.col("_g") == 0))
    r2 = F.when(F.col("_var") != 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return per.select("run_id", "model",
                      F.when(F.col("_g") == 1, F.lit(0)).otherwise(F.col("step")).cast("int").alias("step"),
                      "n", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


BINS = 95
CLAMP = 2.0


def value_bin(v) -> F.Column:
    """Bin 1..95 of a standardised value, clamped to [-2, 2]."""
    c = F.greatest(F.lit(-CLAMP), F.least(F.lit(CLAMP), v))
    b = F.lit(1) + F.floor((c + CLAMP) * BINS / (2 * CLAMP))
    return F.least(b, F.lit(BINS)).cast("int")


def actual_vs_predicted(scored: DataFrame, scaled_rows: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """Mean actual and mean prediction per (run_id, feature, bin of the origin's scaled value)."""
    f = scaled_rows.select("symbol", F.col("timestamp").alias("origin"), *columns)
    j = scored.join(f, ["symbol", "origin"])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                for c in columns]))
    long = j.select("run_id", "actual", "prediction", pairs.alias("_p")).select(
        "run_id", "actual", "prediction", "_p.feature", "_p.value")
    long = long.where(F.col("value").isNotNull())
    return (long.groupBy("run_id", "feature", value_bin(F.col("value")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean_actual"),
                 F.avg("prediction").alias("mean_prediction")))


def forecast_coverage(log: DataFrame, bars: DataFrame, steps: int = 12) -> DataFrame:
    """How much of each run's forecasts is there, and how much of it has realised closes.

    Re-scored copies count once. Only the last ``steps`` bars of a series have fewer
    later bars than a forecast may need, so bars are ranked from the end no further.
    """
    series = ["run_id", "symbol"]
    from_end = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("timestamp")))
    newest = (bars.select("symbol", "timestamp").withColumn("rank", from_end).where(F.col("rank") <= steps)
              .select("symbol", F.col("timestamp").alias("origin"), (F.col("rank") - 1).alias("later")))
    stored = bars.select("symbol", F.col("timestamp").alias("origin"), F.lit(True).alias("stored"))
    has_value = F.col("prediction").isNotNull() & F.col("step").between(1, steps)
    origins = log.groupBy(*series, "origin").agg(F.collect_set(F.when(has_value, F.col("step"))).alias("steps"))
    known = (origins.join(stored, ["symbol", "origin"], "left").join(newest, ["symbol", "origin"], "left")
             .withColumn("n", F.size("steps"))
             .withColumn("realised", F.when(F.col("stored"), F.size(F.filter(
                 "steps", lambda s: s <= F.coalesce("later", F.lit(steps))))).otherwise(0)))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return known.groupBy(*series).agg(
        F.count("*").alias("n_origins"), F.count_if(F.col("n") == steps).alias("n_complete"),
        total("n").alias("n_values"), total("realised").alias("n_realised"),
        total(F.when(F.col("stored"), F.col("n") - F.col("realised"))).alias("n_pending"),
        total(F.when(F.col("stored").isNull(), F.col("n"))).alias("n_unmatched"))


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Per run and feature: count, signed mean and mean absolute attribution, ranked."""
    agg = attributions.groupBy("run_id", "feature").agg(
        F.min("feature_pos").alias("feature_pos"),
        F.count("phi").alias("n"),
        F.avg("phi").alias("mean_phi"),
        F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.partitionBy("run_id").orderBy(F.col("mean_abs_phi").desc_nulls_last(),
                                             F.col("feature_pos").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "run_id", "feature", "feature_pos", "n", "mean_phi", "mean_abs_phi", "rank")


def prune_features(importance: DataFrame, threshold: float = 0.01, signed: bool = False,
                   min_kept: int = 5) -> DataFrame:
    """Choose features to drop: importance below ``threshold`` (NULL counts as below).

    If dropping every candidate would leave fewer than ``min_kept`` features,
    only the first ``m - min_kept`` candidates in feature order go.
    """
    imp = F.col("mean_phi") if signed else F.col("mean_abs_phi")
    d = importance.select("run_id", "feature", "feature_pos", imp.alias("importance"))
    cand = F.col("importance").isNull() | (F.col("importance") < threshold)
    run = Window.partitionBy("run_id")
    d = (d.withColumn("_cand", cand)
         .withColumn("_m", F.count(F.lit(1)).over(run))
         .withColumn("_nc", F.sum(F.col("_cand").cast("int")).over(run))
         .withColumn("_ord", F.sum(F.col("_cand").cast("int")).over(
             run.orderBy("feature_pos", "feature").rowsBetween(Window.unboundedPreceding, 0))))
    all_go = (F.col("_m") - F.col("_nc")) >= min_kept
    some_go = F.col("_ord") <= (F.col("_m") - min_kept)
    dropped = F.col("_cand") & (all_go | some_go)
    return d.select("run_id", "feature", "feature_pos", "importance", dropped.alias("dropped"))
