"""Removal of long byte strings that occur more than once in the corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts elsewhere, in
the same text or another. Texts are compared as UTF-8 and matches end at their borders.

No task can hold the suffix array of a whole corpus, so texts are first cut where their
content says so. The anchor of a string is the one with the least hash among its substrings
of ``ANCHOR`` bytes, and a passage is a stretch of strings with the same anchor. Equal
strings have equal anchors, so only passages that share one can share a string:

* Passages that are equal as a whole, by a 128-bit digest, repeat in every string. Their
  counts are sums that Spark combines before it shuffles, whatever the number of copies.
* Where passages with one anchor differ, as at the edges of a copied text, a suffix array
  of one passage of each kind brings equal strings together, and they are compared.
* An anchor with over ``GROUP`` different passages, or one that repeats inside a passage, is
  settled by counting SHA-256 digests of the single strings, which needs no common task.

NULL and empty texts have no bytes and lose none; texts shorter than ``LENGTH`` stay as
they are, even if repeated. Repeated rows are repeated texts. An empty table gives an
empty result.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import bound_batches, read, row_key, store
from barsmith.llm.suffixes import suffix_array

LENGTH = 400
ANCHOR = 280  # longer anchors are shared by fewer different strings, but there are more of them
WINDOW = LENGTH - ANCHOR + 1  # places that an anchor can have in a string
GROUP = 500  # different passages of an anchor that are sorted together
PIECE = 1 << 16  # bytes hashed and, roughly, symbols sorted at a time: small enough for a processor's cache

PASSAGE = (T.StructType().add("start", T.LongType()).add("strings", T.IntegerType()).add("core", T.IntegerType())
           .add("anchor", T.LongType()).add("digest", T.BinaryType()))
PLACES = T.StructType().add("digest", T.BinaryType()).add("places", T.ArrayType(T.IntegerType()))
CUT = T.StructType().add("kept", T.BinaryType()).add("n_spans", T.LongType())

_rng = np.random.default_rng(9)
_CODE = _rng.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 17) - 1)  # low bits that hold a place in a piece


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, PIECE + LENGTH)
_INVERSE = _powers(pow(_BASE, -1, 2**64), PIECE + LENGTH)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all substrings of ``length`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _POWERS[:len(data)], out=sums[1:])
    raw = (sums[length:] - sums[:-length]) * _INVERSE[:len(data) - length + 1]
    raw = (raw ^ (raw >> np.uint64(32))) * _STEP
    return raw ^ (raw >> np.uint64(29))


def _running_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values, from least values within blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _cut_piece(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, place of the anchor (-1: several) and its hash, for each passage."""
    short = _hashes(piece, ANCHOR)
    place = np.arange(len(short), dtype=np.uint64)
    place = (_running_least(short & ~_PLACE | place, WINDOW) & _PLACE).astype(np.int64)
    anchor = short[place]
    edges = np.append(np.flatnonzero(np.diff(anchor, prepend=~anchor[:1])), len(anchor))
    # An anchor that repeats at short distance makes a long stretch, which is cut evenly.
    parts = -(-np.diff(edges) // WINDOW)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(edges[:-1], parts) + WINDOW * nth
    strings = np.minimum(np.repeat(edges[1:], parts) - first, WINDOW)
    core = np.where(place[first] == place[first + strings - 1], place[first] - first, -1)
    return first, strings, core, anchor[first].view(np.int64)


@F.arrow_udf(T.ArrayType(PASSAGE))
def _passages(texts: pa.Array) -> pa.Array:
    ends, digests, columns = [0], [], [[np.zeros(0, np.int64)] for _ in range(4)]
    for text in texts:
        text = text.as_py()
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(data) - LENGTH + 1, PIECE):
            first, *others = _cut_piece(data[start:start + PIECE + LENGTH - 1])
            first = first + start
            for column, values in zip(columns, (first, *others)):
                column.append(values)
            digests += [blake2b(text[a:b], digest_size=16).digest()
                        for a, b in zip(first.tolist(), (first + others[0] + LENGTH - 1).tolist())]
        ends.append(len(digests))
    start, strings, core, anchor = map(np.concatenate, columns)
    fields = [pa.array(start), pa.array(strings.astype(np.int32)), pa.array(core.astype(np.int32)), pa.array(anchor),
              pa.array(digests, pa.binary())]
    found = pa.StructArray.from_arrays(fields, names=["start", "strings", "core", "anchor", "digest"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)


def _equal_strings(data: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether the ``WINDOW`` symbols from ``one`` on and from ``two`` on are equal."""
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    equal = data[one + WINDOW - 1] == data[two + WINDOW - 1]
    for some in np.array_split(np.flatnonzero(equal), len(one) // 4096 + 1):
        equal[some] = (windows[one[some]] == windows[two[some]]).all(1)
    return equal


def _repeated_strings(passages: list[dict]) -> list[list[int]]:
    """For each passage, those of its strings that occur again in the block.

    All strings of a passage hold its anchor whole, so that one symbol can stand for it.
    """
    anchors: dict[bytes, int] = {}
    parts = []
    for p in passages:
        body, end = np.frombuffer(p["body"], np.uint8).astype(np.int64) + 2, p["core"] + ANCHOR
        symbol = 258 + anchors.setdefault(p["body"][p["core"]:end], len(anchors))
        parts += [body[:p["core"]], [symbol], body[end:], [1]]  # 1 ends a passage and 0 the block
    data = np.concatenate([*parts, [0]]).astype(np.int64)
    lengths = np.array([p["strings"] for p in passages])
    sizes = np.array([len(p["body"]) - ANCHOR + 2 for p in passages])
    ends = np.cumsum(lengths)
    starts = np.arange(ends[-1]) + np.repeat(np.cumsum(sizes) - sizes - ends + lengths, lengths)
    number = np.full(len(data), -1)
    number[starts] = np.arange(len(starts))
    order = number[suffix_array(data.tolist())]
    order = order[order >= 0]
    same = _equal_strings(data, starts[order[:-1]], starts[order[1:]])
    again = np.zeros(len(starts), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    return [np.flatnonzero(part).tolist() for part in np.split(again, ends[:-1])]


@F.arrow_udf(T.ArrayType(PLACES))
def _sort_groups(groups: pa.Array) -> pa.Array:
    found, block, size = [], [], 0

    def sort_block() -> None:
        repeated = iter(_repeated_strings([p for group in block for p in group]) if block else [])
        found.extend([{"digest": p["digest"], "places": next(repeated)} for p in group] for group in block)
        block.clear()

    for group in groups:
        block.append(group.as_py())
        size += sum(len(p["body"]) - ANCHOR for p in block[-1])
        if size >= PIECE:
            sort_block()
            size = 0
    sort_block()
    return pa.array(found, pa.list_(pa.struct([("digest", pa.binary()), ("places", pa.list_(pa.int32()))])))


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """A text without the strings that repeat (NULL if it has none), and the number of runs cut from it."""
    kept, spans = [], []
    for text, found in zip(texts, repeats):
        if not found.is_valid:
            kept.append(None)
            spans.append(0)
            continue
        data, found = np.frombuffer(text.as_py(), np.uint8), found.values
        start, strings, places = (found.field(name) for name in ("start", "strings", "places"))
        start, whole = start.to_numpy(), places.is_null().to_numpy(zero_copy_only=False)
        single = start[pc.list_parent_indices(places).to_numpy()] + places.flatten().to_numpy()
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, np.concatenate([start[whole], single]), 1)
        np.subtract.at(change, np.concatenate([(start + strings.to_numpy() - 1)[whole], single]) + LENGTH, 1)
        covered = np.cumsum(change[:-1]) > 0
        kept.append(data[~covered].tobytes())
        spans.append(int((np.diff(covered, prepend=False) & covered).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], names=["kept", "n_spans"])


def _differing_passages(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """``digest`` and repeated ``places`` of passages that share their anchor with others, but not all strings.

    ``kinds`` has each different passage once, with its number of copies and where one of them is.
    """
    groups = kinds.groupBy("anchor").agg(
        ((F.min("core") < 0) | (F.count("*") > GROUP)).alias("singly"), F.count("*").alias("n"),
        F.min("copies").alias("copies")).where("copies = 1 and (n > 1 or singly)").select("anchor", "singly")
    body = F.expr(f"substring(data, int(start) + 1, strings + {LENGTH - 1})").alias("body")
    bodies = store(texts.join(kinds.join(groups, "anchor"), "row").select(
        "anchor", "singly", "digest", "strings", "core", body), "bodies")
    group = F.collect_set(F.struct("digest", "strings", "core", "body")).alias("group")
    sorted_ = (bodies.where("not singly").groupBy("anchor").agg(group)
               .select(F.explode(_sort_groups("group")).alias("found")).select("found.*").where("size(places) > 0"))
    strings = F.expr(f"transform(sequence(0, strings - 1), i -> unhex(sha2(substring(body, i + 1, {LENGTH}), 256)))")
    each = store(bodies.where("singly").dropDuplicates(["digest"]).select(
        "digest", F.posexplode(strings).alias("place", "string")), "strings")
    often = each.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = each.join(often, "string").groupBy("digest").agg(F.collect_list("place").alias("places"))
    return sorted_.unionByName(counted)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row."""
    bound_batches(docs.sparkSession)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", row_key().alias("row"), data.alias("data"))
    passages = store(texts.select("row", F.explode(_passages("data")).alias("p")).select("row", "p.*"), "passages")
    often = (passages.groupBy("anchor").agg(F.count("*").alias("n"), F.min("core").alias("core"))
             .where("n > 1 or core < 0").select("anchor"))
    shared = store(passages.join(store(often, "anchors"), "anchor"), "shared")
    one = F.min(F.struct("row", "start", "strings", "core", "anchor")).alias("one")
    kinds = store(shared.groupBy("digest").agg(F.count("*").alias("copies"), one).select("digest", "copies", "one.*"), "kinds")
    partly = _differing_passages(texts, kinds).join(kinds.where("copies > 1"), "digest", "left_anti")
    whole = kinds.where("copies > 1").select("digest", F.lit(None).cast("array<int>").alias("places"))
    repeats = (shared.join(store(whole.unionByName(partly), "repeated"), "digest")
               .groupBy("row").agg(F.collect_list(F.struct("start", "strings", "places")).alias("repeats")))
    size = F.octet_length("data").cast("long")
    return (texts.join(store(repeats, "repeats"), "row", "left").withColumn("cut", _cut("data", "repeats"))
            .withColumn("kept", F.coalesce("cut.kept", "data"))
            .select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "cut.n_spans", "kept"))


def repeat_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and runs removed from every row of ``documents``, with a digest of what remains."""
    return cut_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
