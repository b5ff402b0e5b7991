"""Whole jobs that read tables, write their outputs as Parquet and return what they wrote.

Every job reads its inputs with declared schemas first, so a schema mismatch
fails before any work starts. Outputs go to ``out_dir``; without one, a fresh
folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.models import sequence
from barsmith.operators import features, refresh, scaling
from barsmith.schema import (BARS, ENCODER_ROWS, HORIZON_STEPS, SCALED_FEATURES, SCALED_TABLE_COLUMNS)
from barsmith.session import materialize, work_folder
from barsmith.sources import payloads as pl
from barsmith.sources import store
from barsmith.sources.tables import load, read_table
from pyspark.sql import types as T

SCALER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def _fresh(parent: str, name: str) -> str:
    """A new folder name under ``parent``; jobs never write into existing folders."""
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new folder for a job's run, under ``out_dir`` or the session's shared folder."""
    return _fresh(out_dir, name) if out_dir else work_folder(spark, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def output_folder(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The finished output at ``path`` (and True), or a folder to write it into.

    Spark marks a finished write with ``_SUCCESS``. What an interrupted write left
    behind stays untouched; the next attempt goes into a folder beside it.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}-again-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if _exists(spark, f"{path}/_SUCCESS"):
        return path, True
    if found:
        return min(f.getPath().getParent().toString() for f in found), True
    return (f"{path}-again-{uuid.uuid4().hex[:12]}" if _exists(spark, path) else path), False


def ingest_payloads(spark: SparkSession, base_dir: str, vendor: str, out_dir: str | None = None,
                    store_path: str | None = None) -> DataFrame:
    """Decode landed responses, quarantine bad ones, merge new bars, write the store.

    ``store_path`` is the current store (default: ``stored_bars`` in
    ``base_dir``). Each run writes a new folder under ``out_dir`` holding the
    merged store (``store``, one folder per symbol) and the quarantine table.
    Merging is idempotent, so a rerun over the same payloads writes the same
    rows.
    """
    stored = (read_table(spark, store_path, BARS, "store") if store_path
              else load(spark, base_dir, "stored_bars"))
    payloads = load(spark, base_dir, f"{vendor}_payloads")
    out = _fresh(out_dir, f"ingest-{vendor}") if out_dir else work_folder(spark, f"ingest-{vendor}")
    pl.quarantine(payloads, vendor).write.parquet(f"{out}/quarantine")
    merged = store.upsert(stored, pl.decode(payloads, vendor))
    store.write_store(merged, f"{out}/store", mode="errorifexists")
    return store.read_store(spark, f"{out}/store")


def ingest_polygon_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job for the first vendor's landed responses."""
    return ingest_payloads(spark, base_dir, "polygon", out_dir)


def ingest_schwab_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job for the second vendor's landed responses."""
    return ingest_payloads(spark, base_dir, "schwab", out_dir)


def write_bar_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored bars as a Parquet store (one folder per symbol) and read it back.

    A finished store at the target is left untouched and returned as it is.
    """
    bars = load(spark, base_dir, "stored_bars")
    target, done = output_folder(spark, f"{out_dir or work_folder(spark, 'bar-store')}/store")
    if not done:
        store.write_store(bars, target, mode="errorifexists")
    return store.read_store(spark, target)


def plan_refresh(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28 20:00:00",
                 out_dir: str | None = None, store_path: str | None = None) -> DataFrame:
    """Decide the vendor requests to make next from the store's marks, and record them.

    The second vendor is only asked while its exchange is in session. The
    request table is written to ``<out>/requests`` for the fetch step.
    """
    symbols = load(spark, base_dir, "symbols")
    bars = (store.read_store(spark, store_path) if store_path
            else load(spark, base_dir, "stored_bars"))
    ranges = refresh.refresh_range(symbols, bars, as_of)
    pieces = refresh.gate_by_session(refresh.backfill_ranges(ranges), as_of)
    folder = _fresh(out_dir, "refresh-plan") if out_dir else work_folder(spark, "refresh-plan")
    target = f"{folder}/requests"
    pieces.write.parquet(target)
    return spark.read.parquet(target)


def plan_gap_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find session bars missing inside the stored history and write requests for them.

    Refreshes ask only for what follows the newest bar, so they never fill such gaps.
    """
    gaps = refresh.missing_sessions(load(spark, base_dir, "stored_bars"), load(spark, base_dir, "symbols"))
    target = f"{fresh_folder(spark, 'gap-repair', out_dir)}/requests"
    gaps.write.parquet(target)
    return spark.read.parquet(target)


def featurize(bars: DataFrame) -> DataFrame:
    """Feature rows from raw bars: indicators with incomplete rows dropped."""
    return scaling.complete_rows(features.feature_table(bars))


def load_or_fit_scaler(spark: SparkSession, rows: DataFrame, scaler_path: str) -> DataFrame:
    """The scaler saved at ``scaler_path``; fitted to ``rows`` and saved there if none is."""
    path, done = output_folder(spark, scaler_path)
    if not done:
        scaling.scaler_fit(rows).write.parquet(path)
    return spark.read.schema(SCALER_SCHEMA).parquet(path)


def write_features(scaled: DataFrame, path: str) -> None:
    """Write a scaled feature table, one folder per symbol.

    Features come in stretches of their series, so they need no shuffle to keep files few.
    """
    scaled.write.partitionBy("symbol").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCALED_FEATURES).parquet(path).select(*SCALED_TABLE_COLUMNS)


def fitted_features(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaled feature rows of ``bars`` and the scaler fitted to these same rows."""
    rows = materialize(featurize(bars))
    scaler = materialize(scaling.scaler_fit(rows))
    return scaling.scaler_transform(rows, scaler).select(*SCALED_TABLE_COLUMNS), scaler


def build_feature_store(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        refit: bool = False) -> DataFrame:
    """Bars to indicators, warm-up dropped, scaler fitted or loaded, features scaled and written.

    Always starts from raw bars. Writes ``<out>/scaler`` and ``<out>/features``; a
    finished scaler or feature table there is kept and used. With ``refit`` both are made
    anew in a folder of their own under ``<out>``.
    """
    bars = load(spark, base_dir, "stored_bars")
    out = out_dir or work_folder(spark, "feature-store")
    if refit:
        out = _fresh(out, "refit")
    target, done = output_folder(spark, f"{out}/features")
    if not done:
        rows = materialize(featurize(bars))
        scaler = load_or_fit_scaler(spark, rows, f"{out}/scaler")
        write_features(scaling.scaler_transform(rows, scaler).select(*SCALED_TABLE_COLUMNS), target)
    return read_feature_table(spark, target)


def export_samples(scaled: DataFrame, scaler: DataFrame, folder: str) -> DataFrame:
    """Write training and validation samples for a sequence network; returns them in short.

    ``<folder>/samples`` has, per sample, all inputs of its encoder rows, their relative time
    index (0 at the origin), the scaled later closes and the mean of every feature.
    ``<folder>/inputs`` names the inputs in order and the sizes of encoder and horizon.

    Neighbouring samples share 47 of 48 encoder rows. Samples lie in time order in the files,
    plainly encoded, so that Zstandard stores the shared rows about once.
    """
    spark = scaled.sparkSession
    spec = {"inputs": sequence.WINDOW_FEATURES, "encoder_rows": ENCODER_ROWS, "steps": HORIZON_STEPS}
    spark.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1).write.text(f"{folder}/inputs")
    close = scaler.where("feature = 'close'").select("symbol", F.col("mean").alias("target_center"),
                                                     F.col("scale").alias("target_scale"))
    samples = sequence.windows(scaled, means=True).join(F.broadcast(close), "symbol")
    in_short = ["symbol", "origin", F.col("part").alias("split"), "time_idx", F.lit(ENCODER_ROWS).alias("encoder_length"),
                "target_center", "target_scale", "target", "encoder_mean"]
    (samples.select(*in_short, "encoder", F.sequence(F.lit(1 - ENCODER_ROWS), F.lit(0)).alias("relative_idx"))
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(f"{folder}/samples"))
    return spark.read.parquet(f"{folder}/samples").drop("encoder", "relative_idx")


def export_sequence_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples of 48 scaled feature rows and the 12 next closes from the stored bars, written for a network."""
    scaled, scaler = fitted_features(load(spark, base_dir, "stored_bars"))
    return export_samples(scaled, scaler, fresh_folder(spark, "sequence-dataset", out_dir))
