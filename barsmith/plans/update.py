"""The daily update: one growing store that both vendors feed, and what follows from it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import refresh, scaling
from barsmith.plans import jobs
from barsmith.schema import SCALED_TABLE_COLUMNS
from barsmith.session import materialize, work_folder
from barsmith.sources import payloads as pl
from barsmith.sources.payloads import clean_symbol
from barsmith.sources.tables import load
from barsmith.sources.versions import BarStore

VENDORS = ("polygon", "schwab")


def take_in_payloads(spark: SparkSession, base_dir: str, store: BarStore) -> int:
    """Add the bars of responses that landed since the last update; returns how many there were.

    Responses without bars go to ``<store>/quarantine``. Only responses after the store's
    marks are read, so the work follows what is new, not what was ever landed.
    """
    marks = store.marks
    landed = {v: load(spark, base_dir, f"{v}_payloads").where(F.col("arrival") > marks.get(v, -1)) for v in VENDORS}
    ends = {v: df.agg(F.max("arrival")).first()[0] for v, df in landed.items()}
    ends = {v: end for v, end in ends.items() if end is not None}
    if not ends:
        return 0
    polygon, schwab = (landed[v] for v in VENDORS)
    pl.quarantine_both(polygon, schwab).write.parquet(f"{store.path}/quarantine/run-{uuid.uuid4().hex[:12]}")
    return store.add(pl.decode_both(polygon, schwab), ends)


def read_quarantine(spark: SparkSession, store: BarStore) -> DataFrame:
    """Responses without bars, once each, even if a stopped run had listed some before."""
    return spark.read.parquet(f"{store.path}/quarantine/run-*").dropDuplicates(["arrival", "vendor"])


def update_features(spark: SparkSession, store: BarStore, out: str) -> tuple[DataFrame, DataFrame]:
    """The scaled features of the store's present version, and the number of feature rows per symbol.

    Both are written once per version. The scaler saved under ``out`` is used; the first
    update fits it.
    """
    folder = f"{out}/features/{store.version:08d}"
    (table, done), (counts, counted) = (jobs.output_folder(spark, f"{folder}/{n}") for n in ("table", "counts"))
    if not (done and counted):
        # Computing the indicators again for the table takes less than keeping them after the fit.
        bars = store.bars()
        rows = jobs.featurize(bars)
        scaler = jobs.load_or_fit_scaler(spark, rows, f"{out}/scaler")
        if not done:
            jobs.write_features(scaling.scaler_transform(rows, scaler).select(*SCALED_TABLE_COLUMNS), table)
        if not counted:
            # Feature rows of series that a saved scaler does not know are not in the table, but count.
            unscaled = jobs.featurize(bars.join(scaler.select("symbol").distinct(), "symbol", "left_anti"))
            every = jobs.read_feature_table(spark, table).select("symbol").unionByName(unscaled.select("symbol"))
            every.groupBy("symbol").agg(F.count("*").alias("n_features")).write.parquet(counts)
    return jobs.read_feature_table(spark, table), spark.read.parquet(counts)


def plan_requests(spark: SparkSession, base_dir: str, store: BarStore, out: str, as_of: str) -> DataFrame:
    """The next vendor requests by the store's marks, written for the fetch step."""
    ranges = refresh.refresh_range(load(spark, base_dir, "symbols"), store.bars(), as_of)
    target = f"{out}/requests/run-{uuid.uuid4().hex[:12]}"
    refresh.gate_by_session(refresh.backfill_ranges(ranges), as_of).write.parquet(target)
    return spark.read.parquet(target)


def compact_store(store: BarStore, max_file_mb: int = 128) -> DataFrame:
    """Merge the small files that updates left in a store; returns bars and data files per symbol, before and after.

    Readers see a complete store throughout, and a stopped compaction leaves the last version
    as it was. Files of this run that no kept version needs are removed.
    """
    before = materialize(store.files().withColumnRenamed("n_files", "files_before"))
    store.compact_files(max_file_mb)
    store.remove_unused()
    bars = store.bars().groupBy(clean_symbol(F.col("symbol")).alias("symbol")).agg(F.count("*").alias("n_bars"))
    return (bars.join(before, "symbol").join(store.files().withColumnRenamed("n_files", "files_after"), "symbol")
            .select("symbol", "n_bars", "files_before", "files_after"))


def daily_update(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 as_of: str = "2024-06-28 20:00:00") -> DataFrame:
    """Grow the store under ``out_dir`` by what both vendors landed; then features and next requests.

    The first update begins the store with the stored bars. Returns one row per symbol: its
    bars by origin, its newest bar and its feature rows. A stopped update leaves the last
    committed version readable, and the next one completes it; an update without news
    changes neither the store nor the features.
    """
    out = out_dir or work_folder(spark, "daily-update")
    store = BarStore(spark, f"{out}/store", load(spark, base_dir, "stored_bars"))
    take_in_payloads(spark, base_dir, store)
    _, counts = update_features(spark, store, out)
    plan_requests(spark, base_dir, store, out, as_of)
    symbol = clean_symbol(F.col("symbol")).alias("symbol")
    bars = store.landed().groupBy(symbol).agg(
        F.count_if(F.col("vendor").isNull()).alias("n_stored"),
        *(F.count_if(F.col("vendor") == v).alias(f"n_{v}") for v in VENDORS),
        F.count("*").alias("n_bars"), F.max("timestamp").alias("last_timestamp"))
    counts = counts.groupBy(symbol).agg(F.sum("n_features").alias("n_features"))
    return bars.join(counts, "symbol", "left").na.fill(0, ["n_features"]).select(
        "symbol", "n_stored", "n_polygon", "n_schwab", "n_bars", "last_timestamp", "n_features")
