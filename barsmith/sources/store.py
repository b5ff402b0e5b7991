"""The bar store: merging landed bars, auditing them, and writing Parquet.

Merge rule: a stored bar is never overwritten. For a (symbol, timestamp) the
store lacks, the first landed copy in (arrival, position) order wins. The
rule is idempotent: merging the same payloads into the result adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schema import BARS
from barsmith.sources.payloads import clean_symbol

BAR_FIELDS = ["open", "high", "low", "close", "volume", "vwap", "transactions"]


def first_landed(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The first landed copy of every (symbol, timestamp), keeping arrival, position and ``extra`` columns.

    Bars without timestamp or close are left out. ``min`` of a struct led by
    (arrival, position) picks the first copy; it aggregates map-side, so a key
    repeated in many payloads is combined before the shuffle.
    """
    usable = decoded.where(F.col("timestamp").isNotNull() & F.col("close").isNotNull())
    kept = ["arrival", "position", *BAR_FIELDS, *(extra or [])]
    first = usable.groupBy("symbol", "timestamp").agg(F.min(F.struct(*kept)).alias("_f"))
    return first.select("symbol", "timestamp", *[F.col("_f")[c].alias(c) for c in kept])


def stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select(clean_symbol(F.col("symbol")).alias("symbol"), "timestamp")


def new_bars(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Landed bars the merge adds: first copies of keys the store lacks."""
    return first_landed(decoded).join(stored_keys(stored), ["symbol", "timestamp"], "left_anti")


def upsert(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """The merged store: every stored row unchanged plus the new bars."""
    added = new_bars(stored, decoded).select("symbol", "timestamp", *BAR_FIELDS)
    return stored.select("symbol", "timestamp", *BAR_FIELDS).unionByName(added)


def conflicts(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Landed bars whose OHLCV differs from the stored bar of the same key.

    Equal values and NULL on either side do not count, nor do vwap or
    transactions.
    """
    s = stored.select(clean_symbol(F.col("symbol")).alias("symbol"), "timestamp",
                      *[F.col(c).alias(f"_s_{c}") for c in ["open", "high", "low", "close", "volume"]])
    j = decoded.join(s, ["symbol", "timestamp"])
    differs = None
    for c in ["open", "high", "low", "close", "volume"]:
        d = F.coalesce(F.col(c) != F.col(f"_s_{c}"), F.lit(False))
        differs = d if differs is None else differs | d
    return j.where(differs).select(
        "arrival", "position", "symbol", "timestamp",
        F.col("_s_close").alias("stored_close"), F.col("close").alias("landed_close"),
        F.col("_s_volume").alias("stored_volume"), F.col("volume").alias("landed_volume"))


PRICES = ["open", "high", "low", "close", "volume"]


def restatements(held: DataFrame, decoded: DataFrame) -> DataFrame:
    """Held bars for which a vendor last sent other values, with the values before (``held_``) and now (``new_``).

    Copies without timestamp or with a NULL among open, high, low, close and volume correct nothing.
    """
    copy = F.struct("arrival", "position", *BAR_FIELDS)
    last = (decoded.dropna(subset=["timestamp", *PRICES]).groupBy(F.col("symbol").alias("_clean"), "timestamp")
            .agg(F.max(copy).alias("_new")))
    same = F.lit(True)
    for c in PRICES:
        same = same & F.col(c).eqNullSafe(F.col("_new")[c])
    rows = held.withColumn("_clean", clean_symbol(F.col("symbol"))).join(last, ["_clean", "timestamp"]).where(~same)
    return rows.select("symbol", "timestamp", "_new.arrival", "_new.position", *[F.col(c).alias(f"held_{c}") for c in PRICES],
                       *[F.col("_new")[c].alias(f"new_{c}") for c in BAR_FIELDS])


def restate(held: DataFrame, changes: DataFrame) -> DataFrame:
    """The held bars with the values of :func:`restatements`; vwap and transactions stay where those are NULL."""
    new = changes.select("symbol", "timestamp", *[f"new_{c}" for c in BAR_FIELDS]).dropDuplicates(["symbol", "timestamp"])
    return held.join(new, ["symbol", "timestamp"], "left").select(
        "symbol", "timestamp", *[F.coalesce(f"new_{c}", c).alias(c) for c in BAR_FIELDS])


def coverage(stored: DataFrame, polygon: DataFrame, schwab: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per landed response: bars decoded, new to the store, repeated, and late.

    A late bar is an added bar older than its symbol's newest stored bar.
    """
    payloads = (polygon.select("arrival", F.lit("polygon").alias("vendor"), "symbol")
                .unionByName(schwab.select("arrival", F.lit("schwab").alias("vendor"), "symbol"))
                .withColumn("symbol", clean_symbol(F.col("symbol"))))
    n_bars = decoded.groupBy("arrival").agg(F.count(F.lit(1)).alias("n_bars"))
    marks = stored.groupBy(clean_symbol(F.col("symbol")).alias("symbol")).agg(
        F.max("timestamp").alias("_mark"))
    added = (new_bars(stored, decoded).join(marks, "symbol", "left")
             .groupBy("arrival").agg(
                 F.count(F.lit(1)).alias("n_new"),
                 F.count(F.when(F.col("timestamp") < F.col("_mark"), 1)).alias("n_late")))
    out = payloads.join(n_bars, "arrival", "left").join(added, "arrival", "left")
    zero = F.lit(0).cast("long")
    nb = F.coalesce(F.col("n_bars"), zero)
    nn = F.coalesce(F.col("n_new"), zero)
    return out.select("arrival", "vendor", "symbol", nb.alias("n_bars"), nn.alias("n_new"),
                      (nb - nn).alias("n_repeat"), F.coalesce(F.col("n_late"), zero).alias("n_late"))


def write_store(bars: DataFrame, path: str, mode: str = "ignore") -> None:
    """Write bars as Snappy Parquet, one folder per symbol.

    The default mode skips the write when ``path`` already holds a store.
    Rows are spread by (symbol, day) so a hot symbol is written by many tasks.
    """
    (bars.repartition("symbol", F.to_date("timestamp")).write.mode(mode).partitionBy("symbol")
     .option("compression", "snappy").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`write_store` with the declared bar schema."""
    df = spark.read.schema(BARS).parquet(path)
    return df.select(*[f.name for f in BARS.fields])
