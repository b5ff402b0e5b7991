"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import shared_root, work_folder
from barsmith.sources.tables import table_path

# Bytes of text handed to a Python worker at once; one longer text still travels whole.
BATCH_BYTES = 16 << 20

# A word is a run of bytes other than these (space and the controls 9 to 13),
# which is also what ``bytes.split()`` and ``bytes.strip()`` go by.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes too, since a row may hold a very long text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a batch of texts into pieces of about ``size`` bytes, so that few are Python objects at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield texts[start:end]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step, and what reads
    the table knows its size. A session without a shared folder gets a temporary
    one in local mode and an error on a cluster.
    """
    spark = df.sparkSession
    if not shared_root(spark):
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-llm-"))
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet (names differ by more than case)."""
    used = {c.lower() for c in df.columns}
    name = base
    while name.lower() in used:
        name += "_"
    return name


def row_key() -> Column:
    """Tells rows of documents apart by id and text; equal rows share a key."""
    return F.concat_ws(" ", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for NULL. Stays in the JVM."""
    gaps = F.regexp_replace(F.col(text), WORD_PATTERN, "w")
    return F.coalesce(F.length(F.regexp_replace(gaps, r"[^w]+", "")), F.lit(0)).cast("long")
