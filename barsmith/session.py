"""Session helpers: building a session and cutting long lineages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC session zone (bar times are UTC wall
# clock), adaptive execution with skew handling, and Arrow for the few pandas
# steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "barsmith", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str | None:
    """The configured shared folder: ``spark.checkpoint.dir``, else the parent of the
    session's checkpoint folder (Spark adds a per-application subfolder)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/").rsplit("/", 1)[0] if d else None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``.

    Multi-level scans reuse each level twice (window branch and block-carry
    branch); without a cut the plan doubles per level. With a shared
    checkpoint folder the data is written there (survives executor loss);
    without one it is persisted, which Spark recomputes from lineage if an
    executor goes away.
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        # Cache first: an eager checkpoint otherwise computes its input twice
        # (once to count, once to write).
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the shared checkpoint folder."""
    import uuid

    d = shared_root(spark)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared "
                           "folder, or pass an explicit output folder")
    return f"{d.rstrip('/')}/barsmith-work/{name}-{uuid.uuid4().hex[:12]}"
