"""Training sets: positions, forward targets, splits and sequence windows.

Forward-looking frames (targets, decoder windows) use the same blocked layout
as the indicators, with a halo of later rows copied into the previous block,
so no series is processed whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.series import block_window, drop_halo, number_rows, positioned
from barsmith.schema import ENCODER_ROWS, HORIZON_STEPS


def time_index(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """``time_idx``: the number of earlier bars of the same series (0 for the first)."""
    return number_rows(bars, key=key).withColumnRenamed("i", "time_idx")


def with_future(bars: DataFrame, column: str = "close", steps: int = HORIZON_STEPS,
                key: str = "symbol", name: str = "future") -> DataFrame:
    """Add ``name``: the ``column`` values of the next ``steps`` rows (shorter near the end).

    Keeps the position column ``i``.
    """
    p = positioned(bars, ahead=steps, key=key)
    w = block_window(key).rowsBetween(1, steps)
    return drop_halo(p.withColumn(name, F.collect_list(column).over(w))).drop("blk", "j")


def multi_step_targets(bars: DataFrame, steps: int = HORIZON_STEPS, key: str = "symbol",
                       column: str = "close") -> DataFrame:
    """``target_k`` = ``column`` k rows later, k = 1..steps; rows without all targets go."""
    p = positioned(bars, ahead=steps, key=key)
    w = block_window(key)
    targets = [F.lead(column, k).over(w).alias(f"target_{k}") for k in range(1, steps + 1)]
    out = drop_halo(p.select("*", *targets)).where(F.col(f"target_{steps}").isNotNull())
    return out.drop("blk", "j")


def chrono_split(indexed: DataFrame, val_split: float = 0.1, key: str = "symbol",
                 index: str = "time_idx") -> DataFrame:
    """``split`` = train when ``index <= floor(max index * (1 - val_split))``, else validation."""
    cut = indexed.groupBy(key).agg(
        F.floor(F.max(index).cast("double") * F.lit(1.0 - val_split)).alias("_cutoff"))
    out = indexed.join(cut, key)
    return out.withColumn("split", F.when(F.col(index) <= F.col("_cutoff"), F.lit("train"))
                          .otherwise(F.lit("validation"))).drop("_cutoff")


def random_split(bars: DataFrame, seed: int = 42, shares=(0.8, 0.1, 0.1),
                 names=("train", "validation", "test"), key: str = "symbol") -> DataFrame:
    """Reproducible random split: each row's draw is a hash of (seed, key, timestamp).

    Independent of other rows, partitioning and order; shares are met in
    expectation.
    """
    if abs(sum(shares) - 1.0) > 1e-9:
        raise ValueError("shares must sum to 1")
    h = F.xxhash64(F.lit(seed), F.col(key), F.col("timestamp"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    expr = None
    edge = 0.0
    for share, name in list(zip(shares, names))[:-1]:
        edge += share
        expr = (F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name)))
    last = names[len(shares) - 1]
    expr = F.lit(last) if expr is None else expr.otherwise(F.lit(last))
    return bars.withColumn("split", expr)


def sequence_windows(rows: DataFrame, columns=("close", "volume"), target: str = "close",
                     encoder_rows: int = ENCODER_ROWS, decoder_rows: int = HORIZON_STEPS,
                     key: str = "symbol", prefix: str = "encoder_") -> DataFrame:
    """One sample per row with ``encoder_rows - 1`` rows before it and ``decoder_rows`` after.

    ``encoder_<c>`` arrays hold rows t-47..t oldest first; ``target`` holds
    the next ``decoder_rows`` values of ``target``. ``origin`` and ``time_idx``
    are row t's timestamp and position.
    """
    p = positioned(rows, halo=encoder_rows - 1, ahead=decoder_rows, key=key)
    w = block_window(key)
    enc = w.rowsBetween(-(encoder_rows - 1), 0)
    dec = w.rowsBetween(1, decoder_rows)
    cols = [F.collect_list(c).over(enc).alias(f"{prefix}{c}") for c in columns]
    cols.append(F.collect_list(target).over(dec).alias("target"))
    out = drop_halo(p.select(key, "timestamp", "i", "_halo", *cols))
    out = out.where((F.col("i") >= encoder_rows - 1) & (F.size("target") == decoder_rows))
    return out.select(key, F.col("timestamp").alias("origin"), F.col("i").alias("time_idx"),
                      *[f"{prefix}{c}" for c in columns], "target")
