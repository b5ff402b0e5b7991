"""Per-series standardisation of the model features.

The scaler is a plain table ``(symbol, feature, mean, scale, n)``: mean and
population deviation over a series' feature rows, scale 1 for a constant
feature. Fitting is one groupBy over vectors of all features; applying it
is one broadcast join on symbol.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.schema import MODEL_FEATURES


def complete_rows(features: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """Feature rows: rows whose model features are all non-NULL (warm-up dropped)."""
    return features.na.drop(how="any", subset=list(columns))


def scaler_fit(rows: DataFrame, key: str = "symbol", columns=MODEL_FEATURES) -> DataFrame:
    """Mean and population deviation (1 when 0) per series and feature, with the row count."""
    # A hundred single aggregates are too much for one compiled function; one over vectors is not.
    values = array_to_vector(F.array(*[F.col(c).cast("double") for c in columns]))
    made = rows.groupBy(key).agg(F.count("*").alias("n"), Summarizer.metrics("mean", "variance").summary(values).alias("_s"))
    names = F.array(*[F.lit(c) for c in columns]).alias("feature")
    long = made.select(key, "n", F.explode(F.arrays_zip(names, vector_to_array("_s.mean").alias("mean"),
                                                        vector_to_array("_s.variance").alias("variance"))).alias("_r"))
    deviation = F.sqrt(F.col("_r.variance") * (F.col("n") - 1) / F.col("n"))
    scale = F.when(deviation == 0, F.lit(1.0)).otherwise(deviation)
    return long.select(key, "_r.feature", "_r.mean", scale.alias("scale"), "n")


def _in_order(scaler: DataFrame, key: str, columns) -> DataFrame:
    """One row per series: ``_mean`` and ``_scale`` of ``columns`` as arrays in their order."""
    known = scaler.groupBy(key).agg(F.collect_list(F.struct("feature", F.struct("mean", "scale"))).alias("_e"))
    known = known.select(key, F.map_from_entries("_e").alias("_known"))
    return known.select(key, *(F.array(*[F.col("_known")[c][field] for c in columns]).alias(f"_{field}") for field in ("mean", "scale")))


def scaler_transform(rows: DataFrame, scaler: DataFrame, key: str = "symbol",
                     columns=MODEL_FEATURES) -> DataFrame:
    """``(x - mean) / scale`` per series for ``columns``; other columns are carried.

    Series without a scaler row are dropped (they have nothing to scale with). The scaler has
    about 1 KB per series and goes to all tasks, so that the rows stay where they are.
    """
    place = {c: k for k, c in enumerate(columns)}
    out = [F.col(c) if c not in place else
           ((F.col(c) - F.col("_mean")[place[c]]) / F.col("_scale")[place[c]]).alias(c)
           for c in rows.columns]
    return rows.join(F.broadcast(_in_order(scaler, key, columns)), key).select(*out)


def scaler_inverse(scaled: DataFrame, scaler: DataFrame, column: str = "close",
                   value: str = "scaled_close", out: str = "close_restored",
                   key: str = "symbol") -> DataFrame:
    """Return standardised values of ``column`` to its units: ``z * scale + mean``."""
    s = scaler.where(F.col("feature") == column).select(key, "mean", "scale")
    return (scaled.join(s, key)
            .withColumn(out, F.col(value) * F.col("scale") + F.col("mean"))
            .drop("mean", "scale"))


def feature_quantiles(rows: DataFrame, key: str = "symbol", columns=MODEL_FEATURES,
                      probs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per series and feature (rank error about n/accuracy).

    One mergeable quantile sketch per feature in a single groupBy, so rows
    are combined map-side and never exploded per feature.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    aggs = [F.percentile_approx(c, list(probs), accuracy).alias(f"q__{c}") for c in columns]
    wide = rows.groupBy(key).agg(*aggs)
    rows_ = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"q__{c}").alias("q"))
                                for c in columns]))
    long = wide.select(key, rows_.alias("_r")).select(key, "_r.feature", "_r.q")
    return long.where(F.col("q").isNotNull()).select(
        key, "feature", *[F.col("q")[k].alias(n) for k, n in enumerate(names)])


def feature_drift(train: DataFrame, recent: DataFrame, max_shift: float = 1.0, key: str = "symbol",
                  columns=MODEL_FEATURES) -> DataFrame:
    """Per series and scaled feature, how far recent quartiles lie from those the scaler was fitted on.

    ``shift`` is the largest of the three distances, in training deviations; above
    ``max_shift`` the scaler no longer fits the feature. Series without rows on either side
    are left out.
    """
    sides = []
    for name, rows in (("train", train), ("recent", recent)):
        quartiles = feature_quantiles(rows, key, columns, (0.25, 0.5, 0.75))
        counts = rows.groupBy(key).agg(F.count("*").alias(f"n_{name}"))
        sides.append(quartiles.join(counts, key).withColumnsRenamed({p: f"{name}_{p}" for p in ("p25", "p50", "p75")}))
    shift = F.greatest(*(F.abs(F.col(f"recent_{p}") - F.col(f"train_{p}")) for p in ("p25", "p50", "p75")))
    return sides[0].join(sides[1], [key, "feature"]).withColumn("shift", shift).select(
        key, "feature", "n_train", "n_recent", *(f"{side}_{p}" for side in ("train", "recent") for p in ("p25", "p50", "p75")),
        "shift", (F.col("shift") > max_shift).alias("drifted"))
