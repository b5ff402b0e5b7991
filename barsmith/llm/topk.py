"""Exact top-k search by inner product over a bit-sliced index.

Vector components are quantised to integers. The index holds blocks of rows; in a
block, each bit of each component is one bitmap over the rows. A query multiplies
and adds whole bitmaps: every set bit of a query component shifts the component's
slices, and carry-save adders sum them into slices of the score. Going from the
highest slice down, rows are settled as certain or still equal, until ``k`` are
certain. Rows that are equal to the end have the same score, and the smaller ids win.

Query rows meet the index in blocks, never row by row, and each block returns ``k``
rows per query. Vectors that are NULL, empty or hold a component that is NULL, not
finite or ``LARGEST`` or more take no part, nor do rows without an id. Vectors of
different lengths are not compared. Rows with the
query's own id are no candidates for it; a repeated query row is answered again. With
fewer than ``k`` candidates all are returned. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import read, store

SCALE = 256
LARGEST = 1 << 19  # scores of up to 512 components below this fit a long
BLOCK_ROWS = 1 << 16
QUERY_ROWS = 64
BLOCK = "dims int, ids binary, low binary, slices binary"
QUERIES = "dims int, query_ids binary, query_rows binary, vectors binary"
HITS = "query_row long, query_id long, vec_id long, score long"


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, row numbers and quantised vectors, up to ``rows`` at a time and of one length each."""
    waiting = defaultdict(list)

    def flush(dims: int, least: int) -> Iterator[tuple[np.ndarray, ...]]:
        parts = [np.concatenate(x) for x in zip(*waiting.pop(dims))]
        for start in range(0, len(parts[0]), rows):
            piece = tuple(x[start:start + rows] for x in parts)
            if len(piece[0]) < least:
                waiting[dims].append(piece)
            else:
                yield piece

    for batch in batches:
        ids, numbers, vectors = (batch.column(i) for i in range(3))
        ids, numbers = ids.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        for dims in np.unique(lengths).tolist():
            mine = np.flatnonzero(lengths == dims)
            waiting[dims].append((ids[mine], numbers[mine], values[starts[mine][:, None] + np.arange(dims)]))
            if sum(len(x[0]) for x in waiting[dims]) >= rows:
                yield from flush(dims, rows)
    for dims in list(waiting):
        yield from flush(dims, 1)


def slice_rows(ids: np.ndarray, values: np.ndarray) -> dict:
    """Index block: rows in the order of ids, a bitmap per component and bit."""
    order = np.argsort(ids, kind="stable")
    low = values.min(0)
    offsets = (values[order] - low).T
    bits = max(int(offsets.max()).bit_length(), 1)
    padded = np.zeros((len(low), -(-len(ids) // 64) * 64), np.int64)
    padded[:, :len(ids)] = offsets
    slices = np.stack([np.packbits((padded >> b & 1).astype(bool), axis=1, bitorder="little") for b in range(bits)], 1)
    return {"dims": len(low), "ids": ids[order].tobytes(), "low": low.tobytes(), "slices": slices.tobytes()}


def add_slices(slices: np.ndarray, low: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Slices of a non-negative score for every row, lowest first, and the constant to add to it.

    A negative query component counts the complement of its component's slices.
    """
    bits = slices.shape[1]
    size = np.abs(query)
    weights = defaultdict(list)
    for shift in range(int(size.max()).bit_length()):
        for negative in (False, True):
            chosen = (size >> shift & 1 == 1) & ((query < 0) == negative)
            if chosen.any():
                part = ~slices[chosen] if negative else slices[chosen]
                for b in range(bits):
                    weights[shift + b].append(part[:, b])
    score, weight = [], 0
    while weight <= max(weights, default=-1):
        rows = np.concatenate(weights[weight]) if weights[weight] else np.zeros((1, slices.shape[2]), np.uint64)
        while len(rows) > 1:
            n = max(len(rows) // 3, 1)
            a, b = rows[:n], rows[n:2 * n]
            c = rows[2 * n:3 * n] if len(rows) > 2 else np.zeros_like(a)
            differ = a ^ b
            weights[weight + 1].append(a & b | c & differ)
            rows = np.concatenate([differ ^ c, rows[3 * n:]])
        score.append(rows[0])
        weight += 1
    base = low + np.where(query < 0, (1 << bits) - 1, 0)
    return score, int(query @ base)


def best_rows(score: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores among allowed rows; the first rows win ties."""
    certain, equal, found = np.zeros_like(allowed), allowed, 0
    for part in reversed(score):
        higher = equal & part
        n = found + int(np.bitwise_count(higher).sum())
        if n > k:
            equal = higher
        else:
            certain, equal, found = certain | higher, equal & ~part, n
            if n == k:
                break
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([positions(certain), positions(equal)[:k - found]])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, low = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["low"], np.int64)
                words = -(-len(ids) // 64)
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["dims"], -1, words)
                everyone = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
                numbers = np.frombuffer(row["query_rows"], np.int64)
                hits = []
                for i, (own, query) in enumerate(zip(np.frombuffer(row["query_ids"], np.int64),
                                                     np.frombuffer(row["vectors"], np.int64).reshape(-1, row["dims"]))):
                    score, constant = add_slices(slices, low, query)
                    first, last = np.searchsorted(ids, [own, own + 1])
                    others = everyone
                    if last > first:
                        place = np.arange(words * 64)
                        others = everyone & ~np.packbits((place >= first) & (place < last), bitorder="little").view(np.uint64)
                    best = best_rows(score, others, k)
                    totals = np.full(len(best), constant, np.int64)
                    for weight, part in enumerate(score):
                        totals += (part[best >> 6] >> (best & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
                    hits.append((np.full(len(best), numbers[i]), np.full(len(best), own), ids[best], totals))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*hits)],
                                                 names=["query_row", "query_id", "vec_id", "score"])
    return search


def _build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, values in _matrices(batches, BLOCK_ROWS):
        yield pa.RecordBatch.from_pylist([slice_rows(ids, values)], pa.schema(
            [("dims", pa.int32()), ("ids", pa.binary()), ("low", pa.binary()), ("slices", pa.binary())]))


def _group_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, numbers, values in _matrices(batches, QUERY_ROWS):
        yield pa.RecordBatch.from_pydict({
            "dims": pa.array([values.shape[1]], pa.int32()), "query_ids": [ids.tobytes()],
            "query_rows": [numbers.tobytes()], "vectors": [values.tobytes()]})


def search_top(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries`` (both ``vec_id`` and ``embedding``)."""
    usable = f"vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < {LARGEST})"
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.monotonically_increasing_id().alias("number"), "embedding"]
    index = store(vectors.where(usable).select(*columns).mapInArrow(_build_index, BLOCK), "index")
    asked = store(queries.where(usable).select(*columns).mapInArrow(_group_queries, QUERIES), "queries")
    # Blocks against groups of queries: every task gets some of either.
    pairs = (index.hint("shuffle_replicate_nl").join(asked.withColumnRenamed("dims", "query_dims"),
                                                     F.col("dims") == F.col("query_dims")).drop("query_dims"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(_search(k), HITS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth id among all ``embeddings``."""
    vectors = read(spark, base_dir, "embeddings")
    return search_top(vectors, vectors.where("vec_id % 50 = 0"), 5)
