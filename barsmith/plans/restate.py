"""Corrections: bars that a vendor sent again with other values replace those in the store.

A folder holds the store's and the features' tables. A commit record names those that
count, so readers see the held version until the restated one is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import scaling
from barsmith.operators.series import with_history
from barsmith.plans import jobs
from barsmith.schema import SCALED_TABLE_COLUMNS
from barsmith.session import work_folder
from barsmith.sources import payloads, store
from barsmith.sources.commits import CommitLog
from barsmith.sources.tables import load


def _record(spark: SparkSession, folder: str) -> dict:
    found = CommitLog(spark, f"{folder}/versions").latest()
    if found is None:
        raise FileNotFoundError(f"no bar store at {folder}")
    return found[1]


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bars of the newest complete version."""
    return store.read_store(spark, _record(spark, folder)["bars"])


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """The scaled features of the newest complete version; each series comes from the last table that has it."""
    tables = [jobs.read_feature_table(spark, path).withColumn("_table", F.lit(number))
              for number, path in enumerate(_record(spark, folder)["features"])]
    rows = reduce(DataFrame.unionByName, tables)
    return rows.join(rows.groupBy("symbol").agg(F.max("_table").alias("_table")), ["symbol", "_table"]).select(*SCALED_TABLE_COLUMNS)


def _scaled(rows: DataFrame, scaler: DataFrame) -> DataFrame:
    return scaling.scaler_transform(rows, scaler).select(*SCALED_TABLE_COLUMNS)


def restate_bars(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the last landed values into the store under ``out_dir``; returns what changed.

    The first run begins the store with the merged bars, their features and a scaler. Features
    are made anew from each series' earliest changed bar on, with that same scaler. A run
    that finds no corrections changes nothing.
    """
    out = out_dir or work_folder(spark, "restate-bars")
    log = CommitLog(spark, f"{out}/versions")
    landed = payloads.decode_both(load(spark, base_dir, "polygon_payloads"), load(spark, base_dir, "schwab_payloads"))
    if log.latest() is None:
        bars, features = jobs.fresh_folder(spark, "bars", out), jobs.fresh_folder(spark, "features", out)
        store.write_store(store.upsert(load(spark, base_dir, "stored_bars"), landed), bars)
        rows = jobs.materialize(jobs.featurize(store.read_store(spark, bars)))
        jobs.write_features(_scaled(rows, jobs.load_or_fit_scaler(spark, rows, f"{out}/scaler")), features)
        log.commit({"bars": bars, "features": [features]})
    record, held = _record(spark, out), read_bars(spark, out)
    found, path = store.restatements(held, landed), jobs.fresh_folder(spark, "changes", out)
    found.write.parquet(path)
    changes = spark.read.schema(found.schema).parquet(path)
    if not changes.isEmpty():
        bars, features = jobs.fresh_folder(spark, "bars", out), jobs.fresh_folder(spark, "features", out)
        store.write_store(store.restate(held, changes), bars)
        starts = changes.groupBy("symbol").agg(F.min("timestamp").alias("start"))
        redone = jobs.featurize(with_history(store.read_store(spark, bars), starts)).join(starts, "symbol").where("timestamp >= start")
        scaler = spark.read.schema(jobs.SCALER_SCHEMA).parquet(jobs.output_folder(spark, f"{out}/scaler")[0])
        earlier = read_features(spark, out).join(starts, "symbol").where("timestamp < start").drop("start")
        jobs.write_features(earlier.unionByName(_scaled(redone.drop("start"), scaler)), features)
        log.commit({"bars": bars, "features": [*record["features"], features]})
    return changes.drop("new_vwap", "new_transactions")
