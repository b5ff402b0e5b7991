"""Decoding of landed vendor responses into bar rows.

Two feeds land raw JSON bodies, one row per response:

* the first vendor's body carries a ``results`` list of bars with short
  field names (``t`` epoch ms, ``o``, ``h``, ``l``, ``c``, ``v``, ``vw``,
  ``n``) and a ``status``;
* the second vendor's body carries a ``candles`` list (``datetime`` epoch
  ms, ``open``, ``high``, ``low``, ``close``, ``volume``) without VWAP or trade
  count.

Bodies are parsed with ``from_json`` against a declared schema, inside the
JVM; a body that is not a JSON object yields no bars and is reported by
:func:`quarantine`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.timeutil import epoch_millis_to_utc

D, L = T.DoubleType(), T.LongType()

POLYGON_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("t", L), T.StructField("o", D), T.StructField("h", D),
        T.StructField("l", D), T.StructField("c", D), T.StructField("v", D),
        T.StructField("vw", D), T.StructField("n", L),
    ]))),
])

SCHWAB_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("candles", T.ArrayType(T.StructType([
        T.StructField("datetime", L), T.StructField("open", D), T.StructField("high", D),
        T.StructField("low", D), T.StructField("close", D), T.StructField("volume", D),
    ]))),
])

VENDORS = {
    "polygon": {"schema": POLYGON_BODY, "list": "results", "time": "t",
                "fields": {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v",
                           "vwap": "vw", "transactions": "n"}},
    "schwab": {"schema": SCHWAB_BODY, "list": "candles", "time": "datetime",
               "fields": {"open": "open", "high": "high", "low": "low", "close": "close",
                          "volume": "volume", "vwap": None, "transactions": None}},
}

DECODED_COLUMNS = ["arrival", "position", "symbol", "timestamp", "open", "high", "low", "close",
                   "volume", "vwap", "transactions"]


def clean_symbol(c: Column) -> Column:
    return F.upper(F.trim(c))


def _parsed(payloads: DataFrame, vendor: str) -> DataFrame:
    spec = VENDORS[vendor]
    opts = {"mode": "PERMISSIVE"}
    return payloads.select(
        "arrival", "landed_at", clean_symbol(F.col("symbol")).alias("symbol"),
        F.json_object_keys("body").isNotNull().alias("_is_object"),
        F.from_json("body", spec["schema"], opts).alias("_p"))


def decode(payloads: DataFrame, vendor: str, keep_epoch: bool = False) -> DataFrame:
    """One bar row per element of each body's bar list, repeats kept.

    ``position`` is the 0-based place in the list. Missing fields give NULL.
    """
    spec = VENDORS[vendor]
    p = _parsed(payloads, vendor).where(F.col("_is_object"))
    exploded = p.select("arrival", "symbol",
                        F.posexplode(F.col("_p")[spec["list"]]).alias("position", "_b"))
    cols = [F.col("arrival"), F.col("position").cast("int").alias("position"), F.col("symbol"),
            epoch_millis_to_utc(F.col("_b")[spec["time"]]).alias("timestamp")]
    for out, field in spec["fields"].items():
        dtype = "long" if out == "transactions" else "double"
        cols.append((F.col("_b")[field] if field else F.lit(None)).cast(dtype).alias(out))
    if keep_epoch:
        cols.append(F.col("_b")[spec["time"]].alias("epoch_ms"))
    return exploded.select(*cols)


def decode_both(polygon: DataFrame, schwab: DataFrame) -> DataFrame:
    """Bars of both feeds, with the vendor name; arrival orders the two together."""
    return (decode(polygon, "polygon").withColumn("vendor", F.lit("polygon"))
            .unionByName(decode(schwab, "schwab").withColumn("vendor", F.lit("schwab"))))


def quarantine(payloads: DataFrame, vendor: str) -> DataFrame:
    """Responses that yield no bar, with the reason.

    ``invalid_json`` when the body is not a JSON object; else ``error_status``
    when its status is ``ERROR``; else ``no_bars`` when the list is missing,
    null or empty.
    """
    spec = VENDORS[vendor]
    p = _parsed(payloads, vendor)
    n = F.size(F.col("_p")[spec["list"]])
    gives_bars = F.col("_is_object") & F.col("_p")[spec["list"]].isNotNull() & (n > 0)
    reason = (F.when(~F.col("_is_object"), F.lit("invalid_json"))
              .when(F.col("_p")["status"] == "ERROR", F.lit("error_status"))
              .otherwise(F.lit("no_bars")))
    return p.where(~gives_bars).select("arrival", F.lit(vendor).alias("vendor"), "symbol",
                                       "landed_at", reason.alias("reason"))


def quarantine_both(polygon: DataFrame, schwab: DataFrame) -> DataFrame:
    return quarantine(polygon, "polygon").unionByName(quarantine(schwab, "schwab"))
