"""Incremental-load planning: marks, staleness, refresh ranges and request pieces.

Everything takes an explicit ``as_of`` (a UTC wall-clock timestamp) instead of
reading the clock, so plans are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.timeutil import (EXCHANGE_ZONE, SESSION_OPEN_MICROS, add_days, add_minutes,
                                         in_regular_session, micros_of_day, ntz_literal, to_local,
                                         utc_to_epoch_micros)

# Look-back for a series with nothing stored, and the longest request piece,
# per vendor (days).
FIRST_LOAD_DAYS = {"polygon": 730, "schwab": 10}
PIECE_DAYS = {"polygon": 90, "schwab": 10}
# The second vendor's requests end no later than this UTC time of day.
SCHWAB_DAY_END = "21:00:00"
# Five-minute bars of a regular session.
BAR_MICROS, SESSION_BARS = 300_000_000, 78


def _as_of(as_of) -> Column:
    return ntz_literal(as_of) if isinstance(as_of, str) else as_of


def _by_vendor(table: dict) -> Column:
    expr = None
    for vendor, v in table.items():
        expr = (F.when(F.col("vendor") == vendor, F.lit(v)) if expr is None
                else expr.when(F.col("vendor") == vendor, F.lit(v)))
    return expr


def high_water_mark(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Per listed symbol: latest stored bar time (NULL if none) and bar count (0 if none)."""
    marks = bars.groupBy("symbol").agg(F.max("timestamp").alias("last_timestamp"),
                                       F.count(F.lit(1)).alias("n_bars"))
    out = symbols.select("symbol").join(marks, "symbol", "left")
    return out.select("symbol", "last_timestamp",
                      F.coalesce(F.col("n_bars"), F.lit(0).cast("long")).alias("n_bars"))


def stale_series(symbols: DataFrame, bars: DataFrame, as_of="2024-06-28 20:00:00") -> DataFrame:
    """Flag series whose newest bar is more than one bar length older than ``as_of``."""
    marks = high_water_mark(symbols, bars).join(symbols.select("symbol", "bar_minutes"), "symbol")
    last = F.col("last_timestamp")
    stale = last.isNull() | (add_minutes(last, F.col("bar_minutes")) < _as_of(as_of))
    return marks.select("symbol", "last_timestamp", stale.alias("stale"))


def refresh_range(symbols: DataFrame, bars: DataFrame, as_of="2024-06-28 20:00:00") -> DataFrame:
    """Per series, the [range_start, range_end) a refresh must request."""
    t = _as_of(as_of)
    marks = high_water_mark(symbols, bars).join(
        symbols.select("symbol", "vendor", "bar_minutes"), "symbol")
    first_load = add_days(t, -_by_vendor(FIRST_LOAD_DAYS))
    start = F.coalesce(add_minutes(F.col("last_timestamp"), F.col("bar_minutes")), first_load)
    day_end = F.concat(t.cast("date").cast("string"), F.lit(" " + SCHWAB_DAY_END)).cast("timestamp_ntz")
    end = F.when(F.col("vendor") == "schwab", F.least(t, day_end)).otherwise(t)
    return marks.select("symbol", "vendor", start.alias("range_start"), end.alias("range_end"))


def backfill_ranges(ranges: DataFrame) -> DataFrame:
    """Cut each [range_start, range_end) into half-open pieces of at most the vendor's length."""
    piece_micros = _by_vendor(PIECE_DAYS).cast("long") * F.lit(86_400_000_000)
    span = utc_to_epoch_micros("range_end") - utc_to_epoch_micros("range_start")
    n = F.ceil(span / piece_micros).cast("int")
    valid = ranges.where(F.col("range_start") < F.col("range_end")).withColumn("_len", piece_micros)
    pieces = valid.select("symbol", "vendor", "range_start", "range_end", "_len",
                          F.explode(F.sequence(F.lit(0), n - 1)).alias("piece"))
    start = F.timestamp_add("MICROSECOND", F.col("piece") * F.col("_len"), F.col("range_start"))
    end = F.least(F.timestamp_add("MICROSECOND", (F.col("piece") + 1) * F.col("_len"),
                                  F.col("range_start")), F.col("range_end"))
    return pieces.select("symbol", "vendor", F.col("piece").cast("int").alias("piece"),
                         start.alias("piece_start"), end.alias("piece_end"))


def gate_by_session(pieces: DataFrame, as_of="2024-06-28 20:00:00", zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Drop the second vendor's requests when ``as_of`` is outside the regular session.

    The first vendor's requests are never gated.
    """
    open_now = in_regular_session(to_local(_as_of(as_of), zone))
    return pieces.where((F.col("vendor") != "schwab") | open_now)


def missing_sessions(bars: DataFrame, symbols: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Unbroken runs of session bars that a series lacks between its first and last bar.

    A market day is a local weekday with a stored bar of any symbol from 09:30 to before
    16:00; on each one a bar is expected every five minutes. A series' bars of a day are at most
    ``SESSION_BARS`` places, so what is missing follows from one small set per series and day.
    """
    since_open = micros_of_day(F.col("local")) - SESSION_OPEN_MICROS
    local = bars.select("symbol", "timestamp", to_local("timestamp", zone).alias("local")).select(
        "symbol", "timestamp", F.to_date("local").alias("day"), since_open.alias("since_open"))
    session = local.where(F.dayofweek("day").between(2, 6) & (F.col("since_open") >= 0)
                          & (F.col("since_open") < SESSION_BARS * BAR_MICROS))
    held = session.where(F.col("since_open") % BAR_MICROS == 0).groupBy("symbol", "day").agg(
        F.collect_set((F.col("since_open") / BAR_MICROS).cast("int")).alias("held"))
    spans = local.groupBy("symbol").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                                        F.sequence(F.min("day"), F.max("day")).alias("days"))
    expected = spans.select("symbol", "first", "last", F.explode("days").alias("day")).join(
        session.select("day").distinct(), "day")
    places = F.array_except(F.sequence(F.lit(0), F.lit(SESSION_BARS - 1)), F.coalesce("held", F.array().cast("array<int>")))
    opening = F.timestamp_add("MICROSECOND", F.lit(SESSION_OPEN_MICROS), F.col("day").cast("timestamp_ntz"))
    missing = (expected.join(held, ["symbol", "day"], "left").select("*", F.explode(places).alias("place"))
               .withColumn("at", F.convert_timezone(F.lit(zone), F.lit("UTC"), F.timestamp_add(
                   "MICROSECOND", F.col("place").cast("long") * F.lit(BAR_MICROS), opening)))
               .where("at between first and last"))
    order = Window.partitionBy("symbol", "day").orderBy("place")
    runs = missing.withColumn("run", F.col("place") - F.row_number().over(order)).groupBy("symbol", "day", "run").agg(
        F.min("at").alias("gap_start"), add_minutes(F.max("at"), 5).alias("gap_end"), F.count("*").alias("n_missing"))
    return runs.join(symbols.select("symbol", "vendor"), "symbol", "left").select(
        "symbol", "vendor", "gap_start", "gap_end", "n_missing")


def market_hours_flag(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Mark each bar inside or outside its exchange's regular session (local time)."""
    zones = symbols.select("symbol", "timezone")
    b = bars.select("symbol", "timestamp").join(zones, "symbol", "left")
    local = to_local("timestamp", F.coalesce(F.col("timezone"), F.lit(EXCHANGE_ZONE)))
    return b.select("symbol", "timestamp", in_regular_session(local).alias("in_session"))
