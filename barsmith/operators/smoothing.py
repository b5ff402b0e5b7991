"""Exact exponential smoothing over long series as a blocked parallel scan.

Spark has no exponential moving average. Each smoothed column is a linear
recurrence ``y[i] = r * y[i-1] + u[i]`` along a series, evaluated here without
putting a series in one task:

1. Rows carry their series position ``i`` and block ``blk`` (see
   :mod:`barsmith.operators.series`); ``j`` is the position in the block.
2. Inside a block, ``local[j] = r^(j-c) * running_sum(u * r^(c-j))`` — one
   running window sum; ``c`` centres the exponents so they stay finite.
3. Each block's last ``local`` goes into a block table (a groupBy, ``1/B`` of
   the rows). The value entering block b is the fold of the previous blocks'
   totals, ``carry = carry * r^B + total``, over the last K blocks, where K is
   chosen so that ``r^(K*B)`` underflows: the fold is exact in double
   precision.
4. The carries are joined back on (key, blk): ``y = local + r^(j+1) * carry``.

All recurrences of one dependency level share one window pass, one
aggregate and one join.

Besides decaying sums, a scan level can carry running totals (``r = 1``) and
the first non-null value of a column with its position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.series import DEFAULT_BLOCK_ROWS


@dataclass(frozen=True)
class Decay:
    """``y[i] = r * y[i-1] + u[i]``, starting from 0 before the first row."""
    name: str
    r: float
    u: Column


@dataclass(frozen=True)
class Cumulative:
    """``y[i] = y[i-1] + u[i]``: running total along the series."""
    name: str
    u: Column


@dataclass(frozen=True)
class FirstValid:
    """First non-null ``x`` at or before each row (``name``) and its position (``name_at``)."""
    name: str
    x: Column


_UNDERFLOW_LOG = 745.0  # exp(-745) is below the smallest double


def _fold_blocks(r: float, block_rows: int) -> int:
    per_block = -math.log(r) * block_rows
    return math.ceil(_UNDERFLOW_LOG / per_block) + 1


def _fold(growth: float):
    def step(acc: Column, x: Column) -> Column:
        return acc * F.lit(growth) + x
    return step


def block_scan(df: DataFrame, specs: list, key: str = "symbol",
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Evaluate ``specs`` along each series of ``df``.

    ``df`` needs ``key``, ``i``, ``blk`` and ``j`` (see
    :func:`barsmith.operators.series.blocks_with_halo`) with halo rows removed.
    """
    B = block_rows
    c = B // 2
    for s in specs:
        if isinstance(s, Decay):
            if not 0.0 < s.r < 1.0:
                raise ValueError(f"{s.name}: decay {s.r} must lie in (0, 1)")
            if -math.log(s.r) * c > 700:
                raise ValueError(f"{s.name}: decay {s.r} too fast for blocks of {B} rows")

    j = F.col("j")
    inputs = []
    for k, s in enumerate(specs):
        if isinstance(s, Decay):
            inputs.append(F.coalesce(s.u.cast("double"), F.lit(0.0)).alias(f"_u{k}"))
        elif isinstance(s, Cumulative):
            inputs.append(F.coalesce(s.u.cast("double"), F.lit(0.0)).alias(f"_u{k}"))
        elif isinstance(s, FirstValid):
            inputs.append(F.when(s.x.isNotNull(), F.struct(F.col("i").alias("at"),
                                                           s.x.cast("double").alias("v")))
                          .alias(f"_u{k}"))
        else:
            raise TypeError(f"unknown scan spec {s!r}")
    base = df.select("*", *inputs)

    # Within-block running values.
    w_run = (Window.partitionBy(key, "blk").orderBy("i")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = []
    for k, s in enumerate(specs):
        u = F.col(f"_u{k}")
        if isinstance(s, Decay):
            local.append((F.sum(u * F.pow(F.lit(s.r), F.lit(c) - j)).over(w_run)
                          * F.pow(F.lit(s.r), j - F.lit(c))).alias(f"_l{k}"))
        elif isinstance(s, Cumulative):
            local.append(F.sum(u).over(w_run).alias(f"_l{k}"))
        else:
            local.append(F.first(u, ignorenulls=True).over(w_run).alias(f"_l{k}"))
    windowed = base.select("*", *local)

    # Block totals: one row per (key, blk).
    aggs = [F.max("j").alias("_jmax")]
    for k, s in enumerate(specs):
        u = F.col(f"_u{k}")
        if isinstance(s, Decay):
            aggs.append(F.sum(u * F.pow(F.lit(s.r), F.lit(c) - j)).alias(f"_t{k}"))
        elif isinstance(s, Cumulative):
            aggs.append(F.sum(u).alias(f"_t{k}"))
        else:
            aggs.append(F.min(u).alias(f"_t{k}"))
    totals = base.groupBy(key, "blk").agg(*aggs)

    # Carry entering each block, from the blocks before it.
    w_blk = Window.partitionBy(key).orderBy("blk")
    carries = []
    for k, s in enumerate(specs):
        t = F.col(f"_t{k}")
        if isinstance(s, Decay):
            last = t * F.pow(F.lit(s.r), F.col("_jmax") - F.lit(c))
            kk = _fold_blocks(s.r, B)
            growth = s.r ** B
            prev = F.collect_list(last).over(w_blk.rowsBetween(-kk, -1))
            carries.append(F.aggregate(prev, F.lit(0.0), _fold(growth)).alias(f"_c{k}"))
        elif isinstance(s, Cumulative):
            carries.append(F.coalesce(
                F.sum(t).over(w_blk.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0.0)).alias(f"_c{k}"))
        else:
            carries.append(F.first(t, ignorenulls=True)
                           .over(w_blk.rowsBetween(Window.unboundedPreceding, -1))
                           .alias(f"_c{k}"))
    carry_table = totals.select(key, "blk", *carries)

    joined = windowed.join(carry_table, [key, "blk"], "left")
    outs = []
    drop = []
    for k, s in enumerate(specs):
        lc, cc = F.col(f"_l{k}"), F.col(f"_c{k}")
        if isinstance(s, Decay):
            outs.append((lc + F.pow(F.lit(s.r), j + 1) * F.coalesce(cc, F.lit(0.0))).alias(s.name))
        elif isinstance(s, Cumulative):
            outs.append((lc + cc).alias(s.name))
        else:
            first = F.coalesce(cc, lc)
            outs.append(first["v"].alias(s.name))
            outs.append(first["at"].alias(f"{s.name}_at"))
        drop += [f"_u{k}", f"_l{k}", f"_c{k}"]
    return joined.select("*", *outs).drop(*drop)
