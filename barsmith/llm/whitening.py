"""Whitening of embedding vectors along their leading principal components.

Components become whole numbers first: ``x = floor(SCALE * c)``. The covariance is that of
the different vectors ``x``, each counted once, so that copies of a text do not shape it.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows ``A``:
products ``A v`` and ``A' u`` take turns and reduce ``A`` to a small bidiagonal matrix, whose
singular values and vectors give deviations and components. A left vector ``u`` has an entry
per row, but equals ``A c`` for a short vector ``c``; only ``c`` is kept, and each pass over
the rows works out the entries it needs. One pass per step returns ``A' u`` and the products
of ``u`` with all earlier left vectors, by which it is reorthogonalised in full, as the right
vectors are. Partitions send short sums only. Steps end when the wanted components have
converged and what is left of the variance is too small to hide another one.

Rows take no part if the vector is NULL or holds a NULL, NaN or infinite entry or one of
``LARGEST`` or more (after scaling), or if its length is not the most common one. Repeated
rows and NULL ids are whitened like others. Directions without variance cannot be whitened:
there are fewer components if the different vectors have a lower rank, and none, so an empty
result, for fewer than two different vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import fresh_name, read, store

SCALE = 256
LARGEST = 2.0**53  # from here on doubles skip whole numbers
COMPONENTS = 4
TOLERANCE = 1e-14  # of a component's residual, as a share of the largest deviation


class Whitening(NamedTuple):
    """What whitening needs; ``components`` holds one unit vector per row."""

    n: int  # different vectors
    sums: list[int]  # of the different vectors, per dimension
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray  # shares of the whole variance
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """The vector in whole numbers; NULL if it takes no part."""
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    sound = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    # NaN counts as larger than any number, so it fails the test above.
    return F.when(sound, F.transform(scaled, lambda x: F.floor(x)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _summed(vectors: DataFrame, sums_of, exact: bool = False) -> list:
    """Add up ``sums_of(rows)``, a short array per batch of rows, over all partitions."""
    kind = "decimal(38,0)" if exact else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = sums_of(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())],
                                             ["place", "value"])

    parts = vectors.mapInArrow(partial, f"place int, value {'long' if exact else 'double'}")
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    return [r.value for r in sorted(rows)]


def _halves(x: np.ndarray) -> np.ndarray:
    """Row count and sums of the upper and lower halves of the numbers, which cannot overflow."""
    return np.concatenate([[len(x)], (x >> 26).sum(0), (x & (1 << 26) - 1).sum(0)])


def _new_direction(rng: np.random.Generator, right: list[np.ndarray], size: int) -> np.ndarray:
    v = rng.normal(size=size)
    for _ in range(2):
        for w in right:
            v = v - (w @ v) * w
    return v / np.linalg.norm(v)


def bidiagonalise(vectors: DataFrame, n: int, mean: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` leading right singular vectors and values of the centred rows over root ``n``.

    Also returns the whole variance. ``vectors`` has one column of whole-number vectors.
    """
    size, rng = len(mean), np.random.default_rng(0)
    right, alphas, betas = [_new_direction(rng, [], len(mean))], [], []
    # Per left vector u = A c: the short vector c and A' u.
    short, back = np.empty((0, size)), np.empty((0, size))
    variance = beta = captured = 0.0
    while True:
        c = right[-1] - (beta * short[-1] if beta else 0.0)

        def products(x: np.ndarray, c=c, short=short) -> np.ndarray:
            rows = x - mean
            u = rows @ c
            return np.concatenate([[(rows * rows).sum(), u @ u], u @ (rows @ short.T), u @ rows])

        sums = np.array(_summed(vectors, products)) / n
        variance, square, overlap, image = sums[0], sums[1], sums[2:2 + len(short)], sums[2 + len(short):]
        captured += square + beta**2
        c, image = c - overlap @ short, image - overlap @ back
        alpha = float(np.sqrt(max(square - overlap @ overlap, 0.0)))
        if alpha > 1e-12 * np.sqrt(variance):
            c, image = c / alpha, image / alpha
        else:  # nothing new: this right vector adds no variance of its own
            alpha, c, image = 0.0, np.zeros(size), np.zeros(size)
        short, back = np.vstack([short, c]), np.vstack([back, image])
        alphas.append(alpha)
        rest = image - alpha * right[-1]
        for _ in range(2):
            for w in right:
                rest = rest - (w @ rest) * w
        beta = float(np.linalg.norm(rest))
        left, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        done = len(right) == size
        if len(right) >= k:
            converged = (beta * np.abs(left[-1, :k]) <= TOLERANCE * values[0]).all()
            done = done or converged and variance - captured < values[k - 1] ** 2
        if done or not variance:
            return turned[:k] @ np.array(right), values[:k], variance
        if beta <= 1e-12 * np.sqrt(variance):
            beta, rest = 0.0, _new_direction(rng, right, size)
        betas.append(beta)
        right.append(rest / np.linalg.norm(rest))


def fit_whitening(vectors: DataFrame, column: str, k: int = COMPONENTS) -> Whitening | None:
    """Fit to the different vectors of ``column``, as ``whole_numbers`` gives them."""
    known = vectors.where(F.col(column).isNotNull())
    different = store(known.select(F.col(column).alias("x")).distinct(), "different-vectors")
    size = different.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None or size["count"] < 2 or not size["size"]:
        return None
    different = different.where(F.size("x") == size["size"])
    n, *halves = map(int, _summed(different, _halves, exact=True))
    sums = [(high << 26) + low for high, low in zip(halves[:len(halves) // 2], halves[len(halves) // 2:])]
    mean = np.array([s / n for s in sums])
    components, deviations, variance = bidiagonalise(different, n, mean, min(k, len(mean)))
    kept = deviations > 1e-10 * np.sqrt(variance)
    components, deviations = components[kept], deviations[kept]
    # Of the two signs, take the one that makes the largest entry positive.
    largest = np.abs(components).argmax(1)
    components = components * np.sign(components[np.arange(len(largest)), largest])[:, None]

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ components.T / deviations
        return (white.T @ white).ravel()

    off = np.array(_summed(different, covariance)).reshape(len(deviations), -1) / n - np.eye(len(deviations))
    return Whitening(n, sums, components, deviations, deviations**2 / variance, float(np.abs(off).max()))


def _distances(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Squared lengths of ``n * x - sums``, exact; None if one does not fit a long."""
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], np.int64)
    rough = ((n * x.astype(float) - np.array(sums, float)) ** 2).sum(1)
    exact = ((np.int64(n) * x - wrapped) ** 2).sum(1).tolist()  # wraps around only where rough is large
    for i in np.flatnonzero(rough > 2.0**62):
        value = sum((n * int(a) - s) ** 2 for a, s in zip(x[i], sums))
        exact[i] = value if value < 2**63 else None
    return exact


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Rows that take part, with ``white`` (a value per component) and their exact ``deviation``.

    The deviation is the squared length of ``n * x - sums``, NULL where a long cannot hold it.
    """
    mean, name = model.mean, fresh_name(vectors, "whitened")

    @F.arrow_udf(T.StructType([T.StructField("white", T.ArrayType(T.DoubleType())),
                               T.StructField("deviation", T.LongType())]))
    def project(column: pa.Array) -> pa.Array:
        x = _matrix(column) if len(column) else np.empty((0, len(mean)), np.int64)
        white = (x - mean) @ model.components.T / model.deviations
        offsets = np.arange(len(x) + 1, dtype=np.int32) * len(model.deviations)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
             pa.array(_distances(x, model.n, model.sums), pa.int64())], ["white", "deviation"])

    known = vectors.where(F.col(column).isNotNull() & (F.size(column) == len(mean)))
    kept = [c for c in vectors.columns if c.lower() not in ("white", "deviation")]
    return known.withColumn(name, project(column)).select(*kept, f"{name}.white", f"{name}.deviation")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per embedding and leading component: the whitened value and how well the fit holds."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    model = fit_whitening(vectors, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = whiten(vectors, "x", model).select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, model.explained.tolist())), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
