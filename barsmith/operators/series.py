"""Positional series layout: row numbers and fixed-size row blocks.

Indicators count rows, not time, so every bar needs its 0-based position
``i`` inside its series. A single ``row_number`` over the whole series would
put a series in one task; instead positions come from per-day counts: a small
day table gives each day's first position, and bars are numbered inside their
day. Bars are then cut into blocks of ``block_rows`` positions, and finite
frames look back into the previous block through a halo of replicated rows,
so a long (hot) series spreads over many tasks.

Work that numbers its rows itself takes chunks instead: whole days, dealt out by a
small table of days, so that the rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK_ROWS = 2048
# Rows after which no indicator remembers anything: 300 for the longest frame, then
# enough for the slowest average (a factor of 0.93 a row) to fade below a double's precision.
HISTORY_ROWS = 1500
# Rows of a series that one call of a function over chunks answers for.
CHUNK_ROWS = 8192


def number_rows(bars: DataFrame, key: str = "symbol", ts: str = "timestamp",
                day_columns: dict[str, Callable[[WindowSpec], Column]] | None = None,
                length: str | None = None) -> DataFrame:
    """Add ``i``, each bar's 0-based position in its series by ``ts``.

    ``length`` names a further column for the number of rows in the series.

    ``day_columns`` maps names to functions of a window spec over the bar's
    (key, UTC day) partition ordered by time; they are computed in the same
    window pass (the daily VWAP uses this).
    """
    day = F.to_date(F.col(ts))
    with_day = bars.withColumn("_day", day)
    day_counts = with_day.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = day_counts.select(
        key, "_day",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(key).orderBy("_day")
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_day_start"),
        *([F.sum("_n").over(Window.partitionBy(key)).alias(length)] if length else []))
    w_day = Window.partitionBy(key, "_day").orderBy(ts)
    cols = [F.row_number().over(w_day).alias("_rn_day")]
    for name, make in (day_columns or {}).items():
        cols.append(make(w_day).alias(name))
    numbered = with_day.select("*", *cols)
    return (numbered.join(offsets, [key, "_day"])
            .withColumn("i", (F.col("_day_start") + F.col("_rn_day") - 1).cast("long"))
            .drop("_day", "_rn_day", "_day_start"))


def blocks_with_halo(numbered: DataFrame, halo: int, key: str = "symbol",
                     block_rows: int = DEFAULT_BLOCK_ROWS, ahead: int = 0) -> DataFrame:
    """Assign blocks and replicate boundary rows into neighbouring blocks.

    The last ``halo`` rows of a block are copied into the next block (for
    frames that look back) and the first ``ahead`` rows into the previous one
    (for frames that look forward). Output columns ``blk`` (the block the row
    is processed in), ``j`` (position inside its own block) and ``_halo``
    (true for a copy). The data is hash-partitioned by (key, blk), which later
    window, aggregate and join steps on the same keys reuse without another
    shuffle.
    """
    if halo >= block_rows or ahead >= block_rows:
        raise ValueError(f"halo {halo}/{ahead} must be smaller than the block size {block_rows}")
    home = F.floor(F.col("i") / block_rows).cast("long")
    j = (F.col("i") - home * block_rows).cast("int")
    targets = F.array(home)
    if halo > 0:
        targets = F.when(j >= block_rows - halo, F.array_append(targets, home + 1)).otherwise(targets)
    if ahead > 0:
        targets = F.when((j < ahead) & (home > 0), F.array_append(targets, home - 1)).otherwise(targets)
    out = numbered.select("*", F.explode(targets).alias("blk"), home.alias("_home"), j.alias("j"))
    out = out.select(*[c for c in out.columns if c != "_home"], (F.col("blk") != F.col("_home")).alias("_halo"))
    return out.repartition(key, "blk")


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_halo")).drop("_halo")


def positioned(bars: DataFrame, halo: int = 0, ahead: int = 0, key: str = "symbol",
               block_rows: int = DEFAULT_BLOCK_ROWS, length: str | None = None) -> DataFrame:
    """Number rows and lay them out in blocks, ready for positional windows.

    Windows over ``Window.partitionBy(key, "blk").orderBy("i")`` then see
    ``halo`` earlier and ``ahead`` later rows of the series for every
    non-copy row; call :func:`drop_halo` afterwards.
    """
    return blocks_with_halo(number_rows(bars, key=key, length=length), halo, key=key,
                            block_rows=block_rows, ahead=ahead)


def block_window(key: str = "symbol") -> WindowSpec:
    return Window.partitionBy(key, "blk").orderBy("i")


def day_table(rows: DataFrame, key: str = "symbol", **measures: Column) -> DataFrame:
    """One row per series and UTC day: rows ``_n``, position ``_first`` of the first, rows ``_length`` of the series.

    ``measures`` are further aggregates of the day.
    """
    days = rows.groupBy(key, F.to_date("timestamp").alias("_day")).agg(
        F.count("*").alias("_n"), *(c.alias(name) for name, c in measures.items()))
    series = Window.partitionBy(key)
    earlier = series.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("*", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"),
                       F.sum("_n").over(series).alias("_length"))


def map_chunks(rows: DataFrame, days: DataFrame, function: Callable[[pa.Table, int, slice], pa.Table], schema: T.StructType,
               before: int, after: int = 0, key: str = "symbol", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Apply ``function`` to stretches of ``chunk_rows`` rows of each series in ``days``.

    It gets a stretch in time order with at least ``before`` earlier and ``after`` later rows, as
    far as there are any, the position of the table's first row in its series, and the slice of
    rows to answer for. The table always begins with the first row of a day.
    """
    end = F.col("_first") + F.col("_n")
    lowest = F.greatest(F.floor((F.col("_first") - after) / chunk_rows), F.lit(0))
    highest = F.least(F.floor((end + before - 1) / chunk_rows), F.floor((F.col("_length") - 1) / chunk_rows))
    placed = days.select(key, "_day", "_first", "_length", F.explode(F.sequence(lowest, highest)).alias("_chunk"))

    def run(group, table):
        table = table.sort_by("timestamp")
        first, chunk = table["_first"][0].as_py(), group[1].as_py()
        return function(table, first, slice(max(0, chunk * chunk_rows - first), (chunk + 1) * chunk_rows - first))

    dealt = rows.withColumn("_day", F.to_date("timestamp")).join(placed, [key, "_day"]).drop("_day")
    return dealt.groupBy(key, "_chunk").applyInArrow(run, schema)


def with_history(bars: DataFrame, starts: DataFrame, rows: int = HISTORY_ROWS, key: str = "symbol") -> DataFrame:
    """Bars of the series in ``starts`` from at least ``rows`` bars before their ``start`` on.

    Indicators of these bars equal those of the whole series from ``start`` on. Series begin
    with a UTC day, which the daily VWAP needs. ``starts`` has one row per series.
    """
    day = F.to_date("timestamp")
    days = (bars.select(key, "timestamp").join(starts, key).groupBy(key, day.alias("_day"))
            .agg(F.count_if(F.col("timestamp") < F.col("start")).alias("_n")))
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, 0)
    first = days.withColumn("_n", F.sum("_n").over(later)).groupBy(key).agg(
        F.coalesce(F.max(F.when(F.col("_n") >= rows, F.col("_day"))), F.min("_day")).alias("_from"))
    return bars.join(first, key).where(day >= F.col("_from")).drop("_from")
