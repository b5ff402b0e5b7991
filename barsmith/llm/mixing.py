"""Mixing sources to target weights with repeated and left-out documents.

Each source gets a target number of words: its share of all words by weight, but
never more than ``MAX_REPEATS`` times what it has; the excess goes to the other
sources by weight. Every document of a source is then wanted ``target / size of
the source`` times. The whole part of that is certain. The fraction is settled by
pivotal rounding: two documents with open fractions meet, and words of copies move
from one to the other at random until one fraction is 0 or 1. The sum of words never
changes and each document keeps its expected number of copies.

Rounds work on groups of at most a few thousand documents, and each leaves at most
one open document. Those meet in fewer groups in the next round, and so on as a
tree, until a source has one open document, which is rounded to the nearer side. A
source's words thus miss its target by half a document at most.

Groups and random draws follow from ids and texts, so reruns agree. NULL is a source
of its own, after all others. NULL and empty texts have size 0 and are never taken.
Equal rows are taken equally often; rows with the same id but other texts are separate
documents. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import fresh_name, read, row_key, store, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
GROUP = 2000
SEED = 17
CLOSE = 1e-9  # shares this near to 0 or 1 are settled


def source_targets(sized: DataFrame, weights=WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, its ``source_size``, number of documents ``n_docs`` and ``target`` words.

    ``sized`` has ``source`` and ``words`` of every row. Weights repeat over
    the sources in code point order, NULL last.
    """
    sources = store(sized.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("n_docs"))
                    .orderBy(F.col("source").asc_nulls_last())
                    .withColumn("part", F.spark_partition_id()), "sources")
    # Ranks within sorted partitions plus the sizes of earlier partitions: no step sees all sources.
    before, offsets = 0, []
    for part, n in sorted(map(tuple, sources.groupBy("part").count().collect())):
        offsets.append(f"when {part} then {before}")
        before += n
    offset = F.expr(f"case part {' '.join(offsets)} end") if offsets else F.lit(0)
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1 + offset
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int"))
    weighed = store(sources.select("source", "source_size", "n_docs", weight.alias("weight"),
                                   (F.col("source_size") * float(max_repeats)).alias("most")), "weights")

    # Words per unit of weight: raise it until no source below its limit passes it.
    level, capped = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * level if capped >= 0 else F.lit(False)
        total, kept, free, n = weighed.agg(
            F.sum("source_size"), F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight"))),
            F.count_if(over)).first()
        if n == capped or not free:
            break
        capped, level = n, (total - (kept or 0.0)) / free
    return weighed.select("source", "source_size", "n_docs",
                          F.least("most", F.col("weight") * level).alias("target"))


def settle(open_rows: pd.DataFrame) -> pd.DataFrame:
    """Settle the fractions of a group of rows of one source, but for one at most.

    Long rows take their words from short ones, or give them, so that what stays open
    is not a long row.
    """
    rows = open_rows.sort_values(["words", "row"], ignore_index=True)
    words, share = rows["words"].to_numpy(np.float64), rows["share"].to_numpy(np.float64).copy()
    draws = np.random.default_rng([SEED, crc32(rows["row"].iloc[0].encode()), len(rows)]).random(len(rows))
    low, high, draw = 0, len(rows) - 1, 0
    while low < high:
        if not CLOSE < share[low] < 1 - CLOSE:
            low += 1
        elif not CLOSE < share[high] < 1 - CLOSE:
            high -= 1
        else:
            up = min((1 - share[low]) * words[low], share[high] * words[high])  # what the short row can take
            down = min(share[low] * words[low], (1 - share[high]) * words[high])  # what it can give
            moved = up if draws[draw] * (up + down) < down else -down
            share[low] += moved / words[low]
            share[high] -= moved / words[high]
            draw += 1
    share[share < CLOSE] = 0.0
    share[share > 1 - CLOSE] = 1.0
    return rows.assign(share=share)


def choose_copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with its source's ``source_size`` and ``target``, and ``copies`` of every row."""
    rate = F.when(F.col("words") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = store(sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                   .drop("of").withColumn("sure", F.floor(rate + CLOSE))
                   .withColumn("share", rate - F.col("sure")), "wanted")
    rest = wanted.where(f"share > {CLOSE}").select(
        "row", "source", "words", "share", F.ceil(F.col("n_docs") / GROUP).alias("groups"))
    taken, level = [], 0
    while level == 0 or not rest.isEmpty():
        done = store(rest.withColumn("part", F.pmod(F.xxhash64("row", F.lit(level)), "groups"))
                     .groupBy("source", "part", "groups")
                     .applyInPandas(lambda rows: settle(rows.drop(columns="part")), rest.schema), "settled")
        # One group left: its last open row goes to the nearer side.
        taken.append(done.where("share = 1 or groups = 1 and share >= 0.5").select("row"))
        rest = (done.where("share > 0 and share < 1 and groups > 1")
                .withColumn("groups", F.ceil(F.col("groups") / GROUP)))
        level += 1
    extra = reduce(DataFrame.union, taken).withColumn("extra", F.lit(1))
    return wanted.join(extra, "row", "left").withColumn(
        "copies", F.col("sure") + F.coalesce("extra", F.lit(0)))


def size_documents(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``source``, ``size``, how often the row is there (``times``) and its ``words`` in all."""
    return store(docs.select(row_key().alias("row"), "doc_id", "source", word_count("text").alias("size"))
                 .groupBy("row", "doc_id", "source", "size").agg(F.count("*").alias("times"))
                 .withColumn("words", F.col("size") * F.col("times")), "sized")


def mix_sizes(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sized = size_documents(docs)
    return (choose_copies(sized, source_targets(sized))
            .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))).select(
                "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns."""
    sized = size_documents(docs)
    row, source, times = (fresh_name(docs, x) for x in ("row", "of", "copies"))
    chosen = choose_copies(sized, source_targets(sized)).where("copies > 0").select(
        F.col("row").alias(row), F.col("source").alias(source), F.col("copies").alias(times))
    return (docs.withColumn(row, row_key())
            .join(chosen, [row]).where(F.col("source").eqNullSafe(F.col(source)))
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(*docs.columns))


def mixed_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all rows of ``documents`` by the default weights."""
    return mix_sizes(read(spark, base_dir, "documents"))
