"""The growing store and the daily update over it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsmith.operators import scaling
from barsmith.plans import jobs, update
from barsmith.sources import payloads as pl
from barsmith.sources import store
from barsmith.sources.tables import load

TABLES = ("stored_bars", "symbols", "polygon_payloads", "schwab_payloads")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, source, folder, upto):
    """A folder of tables as they were when arrival ``upto`` had landed."""
    for name in TABLES:
        df = load(spark, source, name)
        df = df.where(F.col("arrival") <= upto) if "arrival" in df.columns else df
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def merged(spark, odd):
    payloads = load(spark, odd, "polygon_payloads"), load(spark, odd, "schwab_payloads")
    return store.upsert(load(spark, odd, "stored_bars"), pl.decode_both(*payloads))


def test_features_are_scaled_and_written_where_they_are(spark, tmp_path):
    rows = spark.range(2000).select((F.col("id") % 2).cast("string").alias("symbol"), F.col("id").cast("double").alias("x"))
    scaled = scaling.scaler_transform(rows, scaling.scaler_fit(rows, columns=["x"]), columns=["x"])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a scaler above Spark's limit
    try:
        plan = scaled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    jobs.write_features(scaled, str(tmp_path / "table"))
    written = spark.read.parquet(str(tmp_path / "table"))
    assert written.count() == 2000 and written.agg(F.avg("x")).first()[0] == pytest.approx(0, abs=1e-9)


def test_leftover_folders_are_no_results(spark, odd, tmp_path):
    for name in ("store", "scaler", "features"):
        (tmp_path / name).mkdir()
    bars = load(spark, odd, "stored_bars")
    assert same(jobs.write_bar_store(spark, odd, str(tmp_path)), bars)
    first = jobs.build_feature_store(spark, odd, str(tmp_path))
    assert first.count() == jobs.featurize(bars).count() > 0
    assert jobs.build_feature_store(spark, odd, str(tmp_path), refit=True).count() == first.count()
