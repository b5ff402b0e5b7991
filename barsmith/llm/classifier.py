"""Document quality by a regularised quadratic discriminant.

Every text is reduced to a few statistics: its length, and shares of symbols, upper-case
letters, other marks, digits, repeated words, phrases and lines. Shares have a square root taken,
which evens out their spread, and a few imagined clean words join the count, so that one odd
word does not condemn a short text.

Both classes of labelled documents get a normal density over these statistics. Covariances
are shrunk towards the one that the classes share and then towards its diagonal, which keeps
them well-conditioned where a statistic hardly varies within a class. A document's score is
the probability of the good class: the classes' log densities differ by their squared
Mahalanobis distances, taken with Cholesky factors that are worked out once per model.

Equal texts count once in the fit, with the label that most of them carry, or a much-copied
text would shape its class. NULL, empty and wordless texts are scored like any other text of
no words. Rows without a label are scored but not learned from, and repeated rows score alike.
With labels of one class or none, every document gets the smoothed share of good labels. An
empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import bound_batches, read, store

STATISTICS = ("length", "symbols", "upper", "marks", "digits", "doubled", "phrases", "lines", "word_length")
SYMBOLS, MARKS, DIGITS = b"#*$%&|<>", b"!?;:=+/\\~^_@[]{}()\"'`", b"0123456789"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
IMAGINED = 10  # clean words added to each text
TO_SHARED, TO_DIAGONAL = 0.1, 0.05
THRESHOLD = 0.3


def statistics(data: bytes) -> list[float]:
    """The transformed statistics of a UTF-8 text, in the order of ``STATISTICS``."""
    def count(marks: bytes) -> int:
        return len(data) - len(data.translate(None, marks))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, upper = len(words), count(UPPER)
    phrases = max(n - 2, 0) - len(set(zip(words, words[1:], words[2:])))
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    shares = (count(SYMBOLS) / (n + IMAGINED), upper / (upper + count(LOWER) + 5 * IMAGINED),
              count(MARKS) / (n + IMAGINED), count(DIGITS) / (n + IMAGINED), doubled / (n + IMAGINED),
              phrases / (n + IMAGINED), (len(lines) - len(set(lines))) / (len(lines) + IMAGINED))
    size = (sum(map(len, words)) + 5 * IMAGINED) / (n + IMAGINED)
    return [float(np.log1p(n)), *(share**0.5 for share in shares), float(np.log(size))]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(data: pa.Array) -> pa.Array:
    return pa.array([statistics(x.as_py() or b"") for x in data], pa.list_(pa.float64()))


class Density(NamedTuple):
    """A normal density; ``whiten`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float  # log share of the class less half the log determinant

    def log(self, x: np.ndarray) -> np.ndarray:
        return self.log_scale - (((x - self.mean) @ self.whiten.T) ** 2).sum(1) / 2


class Discriminant(NamedTuple):
    """Densities of bad and good documents; without both, the share of good ones."""

    bad: Density | None
    good: Density | None
    share: float

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.bad is None or self.good is None:
            return np.full(len(x), self.share)
        return 1 / (1 + np.exp(np.clip(self.bad.log(x) - self.good.log(x), -500, 500)))


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, a ``key`` that equal texts share, and the statistics ``x`` of every row."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", F.xxhash64("text").alias("key"), _statistics(F.col("text").cast("binary")).alias("x"))


def fit_discriminant(measured: DataFrame) -> Discriminant:
    """Fit to rows with ``key``, ``x`` and ``good`` (0 or 1). Only sums reach the driver."""
    size = len(STATISTICS)
    texts = measured.groupBy("key").agg(F.first("x").alias("x"), (F.avg("good") >= 0.5).cast("int").alias("good"))
    x = [F.col("x")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    rows = texts.groupBy("good").agg(F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"),
                                     F.array(*(F.covar_pop(x[i], x[j]) for i, j in pairs)).alias("spread")).collect()
    counts = {r.good: r.n for r in rows}
    total = sum(counts.values())
    share = (counts.get(1, 0) + 1) / (total + 2)
    if len(counts) < 2:
        return Discriminant(None, None, share)
    spreads = {}
    for r in rows:
        spread = np.zeros((size, size))
        for (i, j), value in zip(pairs, r.spread):
            spread[i, j] = spread[j, i] = value
        spreads[r.good] = spread
    shared = sum(spreads[k] * n for k, n in counts.items()) / total
    densities = {}
    for r in rows:
        spread = (1 - TO_SHARED) * spreads[r.good] + TO_SHARED * shared
        spread = (1 - TO_DIAGONAL) * spread + TO_DIAGONAL * np.diag(np.diag(shared)) + 1e-6 * np.eye(size)
        factor = np.linalg.cholesky(spread)
        densities[r.good] = Density(np.array(r["mean"]), np.linalg.inv(factor),
                                    float(np.log(r.n / total) - np.log(np.diag(factor)).sum()))
    return Discriminant(densities[0], densities[1], share)


def score_measured(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``measured`` with the ``score`` of each row, from 0 (bad) to 1 (good)."""
    @F.arrow_udf(T.DoubleType())
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(x.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return measured.withColumn("score", score("x"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from the labelled documents that are not held out and score every document."""
    measured = store(measure_documents(read(spark, base_dir, "documents")), "statistics")
    labels = read(spark, base_dir, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("good"))
    model = fit_discriminant(measured.where(~is_held_out(F.col("doc_id"))).join(labels, "doc_id"))
    return score_measured(measured, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
