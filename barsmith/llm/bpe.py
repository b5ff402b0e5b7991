"""Byte-level BPE encoding and decoding with a given table of ranks.

A text is split by the tokenizer's pattern; each piece is merged on its own.
Merging keeps the pairs that can still merge in a queue with one bucket per
rank. A bitmap marks the buckets in use, and a bitmap over the bitmap's words
(and so on) finds the lowest one in a few steps whatever the vocabulary's size.
Each bucket holds positions in a linked list of the piece's tokens. Entries
whose pair has changed are skipped when they come up. The cost of a piece grows
with its length times a small logarithm, so pieces of megabytes are fine.

NULL and empty texts have no tokens. Repeated rows are encoded alike. An empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import bound_batches, read

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces in a generation that a Python worker remembers, and the longest one remembered.
REMEMBERED = 400_000
REMEMBERED_CHARS = 100


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Token ids by piece; merges a piece when it is first asked for.

    Pieces are remembered in two generations, so that common ones stay when memory is
    given back.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        # Bitmap of the ranks in use; a word covers about as many ranks as there are words.
        top = max(ranks.values())
        self.shift = (top.bit_length() + 1) // 2
        self.words = [0] * ((top >> self.shift) + 1)
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.ranks.get(data)
            ids = (whole,) if whole is not None else self.merge(data)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the bytes of a piece, lowest rank first and leftmost among equals.

        The queue's steps stand in the loop itself, which runs for every merge of every
        new piece.
        """
        rank_of, words, shift, n = self.ranks.get, self.words, self.shift, len(data)
        mask = (1 << shift) - 1
        buckets: dict[int, list[int]] = {}  # positions by rank, as heaps
        used = 0  # a bit for each of the words that has bits
        after = list(range(1, n + 2))  # start of the next token
        before = list(range(-1, n))
        pair = [-1] * (n + 1)  # rank of the token at a position joined with the next one
        changed = range(n - 1)
        while True:
            for start in changed:
                middle = after[start]
                rank = rank_of(data[start:after[middle]]) if 0 <= start and middle < n else None
                if rank is None:
                    pair[start] = -1
                    continue
                pair[start] = rank
                if rank in buckets:
                    heappush(buckets[rank], start)
                else:
                    buckets[rank] = [start]
                    word = rank >> shift
                    words[word] |= 1 << (rank & mask)
                    used |= 1 << word
            changed = ()
            if not used:
                break
            first = used & -used
            word = first.bit_length() - 1
            bits = words[word]
            low = bits & -bits
            rank = (word << shift) + low.bit_length() - 1
            bucket = buckets[rank]
            start = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word] = bits ^ low
                if bits == low:
                    used ^= first
            if pair[start] == rank:  # else the entry is stale
                gone = after[start]
                end = after[gone]
                pair[gone] = -1
                after[start] = end
                before[end] = start
                changed = (before[start], start)
        ids, start = [], 0
        while start < n:
            end = after[start]
            ids.append(self.ranks[data[start:end]])
            start = end
        return tuple(ids)

    def encode(self, text: str, split) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, split(text))))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def join_tokens(ids: pa.ListArray, vocabulary: pa.LargeBinaryArray) -> pa.Array:
    """The bytes that lists of ids stand for; nothing for NULL.

    Taking all tokens at once lays their bytes side by side, so new offsets make the texts.
    """
    flat, sizes = ids.flatten(), pc.fill_null(pc.list_value_length(ids), 0)
    tokens = pa.concat_arrays([vocabulary.take(flat)])
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy())])
    offsets = ends[np.concatenate([[0], np.cumsum(sizes.to_numpy())])]
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), tokens.buffers()[2]])
    return texts.cast(pa.binary())


def _vocabulary(key: tuple[str, str], ranks) -> pa.Array:
    """Tokens by rank; gaps between ranks are NULL. Kept by the worker."""
    if key not in _VOCABULARIES:
        tokens: list[bytes | None] = [None] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        _VOCABULARIES[key] = pa.array(tokens, pa.large_binary())
    return _VOCABULARIES[key]


# Encoders of a Python worker, which serves many tasks in turn.
_ENCODERS: dict[tuple[str, str], tuple[Encoder, object]] = {}
_VOCABULARIES: dict[tuple[str, str], pa.Array] = {}


class Tokenizer:
    """Column functions that encode and decode with one table of ranks.

    The table is broadcast: it is the vocabulary, whose size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN):
        ranks = spark.sparkContext.broadcast(load_ranks(rank_path))
        key = (rank_path, pattern)

        def encoded(texts: pa.Array) -> pa.ListArray:
            if key not in _ENCODERS:
                _ENCODERS[key] = Encoder(ranks.value), regex.compile(pattern).findall
            encoder, split = _ENCODERS[key]
            return _lists([np.array(encoder.encode(t.as_py() or "", split), np.int32) for t in texts])

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoded(texts)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return join_tokens(ids, _vocabulary(key, ranks))

        @F.arrow_udf("struct<ids: array<int>, data: binary>")
        def both(texts: pa.Array) -> pa.Array:
            ids = encoded(texts)
            return pa.StructArray.from_arrays([ids, join_tokens(ids, _vocabulary(key, ranks))], ["ids", "data"])

        self._encode, self._decode, self._both = encode, decode, both

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes that a column of token ids stands for."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Struct of a text's token ``ids`` and of the ``data`` that these decode to.

        Decoding the column of ids instead would have Spark encode the text twice.
        """
        return self._both(text)


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs``."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", Tokenizer(docs.sparkSession, rank_path, pattern).encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with the decoded bytes of its ``ids`` as column ``data``."""
    bound_batches(encoded.sparkSession)
    return encoded.withColumn("data", Tokenizer(encoded.sparkSession, rank_path).decode("ids"))


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, base_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    rank_path = rank_path or default_rank_path()
    bound_batches(spark)
    coded = read(spark, base_dir, "documents").select("doc_id", Tokenizer(spark, rank_path).round_trip("text").alias("c"))
    return coded.select(
        "doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("c.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("c.data", 256).alias("decoded_sha256"))
