"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a stretch of a document's words with smallest period ``q`` (words ``q`` apart
are identical), at least ``max(MIN_WORDS, MIN_POWER * q)`` long, which no neighbouring
word extends. Looped generations, spinning menus and copied table rows look like this.

Runs are proposed by string synchronising sets. At scale ``t`` a position belongs to the
set if, among the hashes of the ``t``-word windows that start up to ``t`` places after it,
the least is the first or the last. That depends on the next ``2t`` words only, so equal
contexts are chosen alike, and any ``t`` positions in a row hold one. A run of period
``t < q <= 2t`` that holds four periods therefore has two chosen positions ``q`` apart with
equal contexts, and the second is the next occurrence of the first one's context. Scales
double from ``SMALL`` on. Shorter periods make highly periodic regions, which are omitted
from the proposals and found apart, by comparing the words with themselves a few places on.
Each proposed period is confirmed and extended on the words themselves.

Documents of a batch are scanned together; a separator that equals nothing ends each one.
NULL, empty and wordless texts have no runs and collapse to an empty text. Repeated rows
are treated alike, all columns are kept, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import bound_batches, fresh_name

MIN_WORDS, MIN_POWER = 6, 4
SMALL = 4  # periods up to this are found by direct comparison
SLICE_BYTES = 2 << 20  # text scanned at once; one longer text is still scanned whole
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _join(left: np.ndarray, width: int) -> np.ndarray:
    """Hashes of windows twice as wide, from those of ``width`` words."""
    out = left * FACTORS[0]
    out[:-width] += left[width:]
    out ^= out >> np.uint64(29)
    out *= FACTORS[1]
    return out ^ (out >> np.uint64(32))


def _direct(words: np.ndarray, q: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the runs of a small period."""
    same = np.zeros(len(words) + 1, np.int8)
    np.equal(words[q:], words[:-q], out=same[1:len(words) - q + 1].view(bool))
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + q
    long = ends - starts >= max(MIN_WORDS, MIN_POWER * q)
    return zip(starts[long].tolist(), ends[long].tolist(), [q] * int(long.sum()))


def _proposals(hashes: np.ndarray, contexts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that synchronising positions with equal contexts propose."""
    least, covered = hashes, 1
    while covered < width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    n = len(hashes) - width
    last = hashes[width:]
    least = np.minimum(least[:n], last)
    chosen = np.flatnonzero((least == hashes[:n]) | (least == last))
    order = np.argsort(contexts[chosen], kind="stable")
    places = chosen[order]
    apart = np.diff(places)
    found = np.flatnonzero((apart > width) & (apart <= 2 * width)
                           & (contexts[places[1:]] == contexts[places[:-1]]))
    places, apart = places[found], apart[found]
    order = np.lexsort((places, apart))
    return places[order], apart[order]


def _equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays, compared in growing pieces."""
    n, done, size = min(len(a), len(b)), 0, 64
    while done < n:
        differ = a[done:done + size][:n - done] != b[done:done + size][:n - done]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, size = done + len(differ), size * 4
    return n


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows ``(start, end, period)`` of all runs, by start and period.

    ``words`` holds the numbered words of documents one after another, each document
    ended by a separator number of its own; ``lengths`` counts words and separator.
    """
    runs: dict[tuple[int, int], int] = {}
    if len(words) <= SMALL:
        return np.empty((0, 3), np.int64)
    for q in range(1, SMALL + 1):
        for start, end, _ in _direct(words, q):
            runs.setdefault((start, end), q)
    places = None  # of the words still looked at; those of shorter documents leave
    hashes, width = _join(_join(words.astype(np.uint64), 1), 2), SMALL
    while True:
        keep = lengths > MIN_POWER * (width + 1)
        if not keep.any():
            break
        if lengths[keep].sum() < 0.7 * len(words):
            left = np.repeat(keep, lengths)
            places = np.flatnonzero(left) if places is None else places[left]
            words, hashes, lengths = words[left], hashes[left], lengths[keep]
        contexts = _join(hashes, width)
        period = end = 0
        for place, q in zip(*map(np.ndarray.tolist, _proposals(hashes, contexts, width))):
            if q == period and place < end:
                continue  # inside the stretch looked at last
            period, end = q, place + _equal_until(words[place:], words[place + q:])
            start = place - _equal_until(words[:place][::-1], words[:place + q][::-1])
            if end + q - start >= MIN_POWER * q:
                first = start if places is None else int(places[start])
                runs.setdefault((first, first + end + q - start), q)
        hashes, width = contexts, 2 * width
    found = np.array([(start, end, q) for (start, end), q in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _scan(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs (start, length, period) and the collapsed text of each document."""
    numbers, split = _Numbers(), [t.split() for t in texts]
    lengths = np.array([len(words) + 1 for words in split], np.int64)
    ends = np.cumsum(lengths)
    flat = np.empty(ends[-1], np.int64)
    for i, words in enumerate(split):
        flat[ends[i] - lengths[i]:ends[i] - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        flat[ends[i] - 1] = -1 - i
    runs = find_runs(flat, lengths)
    repeated = np.zeros(len(flat) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    keep = np.cumsum(repeated) == 0
    runs[:, 1] -= runs[:, 0]
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - lengths)[owner]
    parts = np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))
    short = [b" ".join(compress(words, keep[end - n:end - 1].tolist()) if len(own) else words)
             for words, own, end, n in zip(split, parts, ends, lengths)]
    return parts, short


def _slices(data: pa.Array) -> Iterator[list[bytes]]:
    texts, size = [], 0
    for value in data:
        texts.append(value.as_py() or b"")
        size += len(texts[-1])
        if size >= SLICE_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@F.arrow_udf(T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]))
def _runs(data: pa.Array) -> pa.Array:
    parts, short = [np.empty((0, 3), np.int64)], []
    for texts in _slices(data):
        own, collapsed = _scan(texts)
        parts += own
        short += collapsed
    columns = [pa.array(c) for c in np.concatenate(parts).T]
    offsets = np.cumsum([len(p) for p in parts]).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([runs, pa.array(short, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with their ``runs`` (first word, length in words, period) and ``collapsed`` text.

    The collapsed text keeps the first period of every run and joins words by one space.
    Columns of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    found = fresh_name(docs, "found")
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.withColumn(found, _runs(F.col(text).cast("binary"))).select(*kept, f"{found}.runs", f"{found}.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text."""
    first = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), first.alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = F.col("top.length"), -F.col("top.start"), -F.col("top.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
