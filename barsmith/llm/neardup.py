"""Groups of near-duplicate documents by MinHash.

A document's set holds its distinct runs of ``shingle`` words. One hash per shingle
fills all bins of a signature (one permutation); each empty bin borrows from a
random filled one. Signatures are cut into bands, and sets that agree on a band
share a bucket. At the least similarity that links, two sets miss each other in all
buckets with a probability below 1 in 100,000.

Documents with equal sets are one node. In each bucket the node with the most
company becomes the hub, and every other node is paired with the hub only. Pairs are
confirmed on the full sets. A node that fails against its hub may still be linked to
others around the hub. It is paired with those that differ from the hub in the same rare
shingles, as any set that it is linked with must.

A document with fewer words than a shingle has its whole word sequence as its only
one. Documents without words (NULL, empty, blank) are linked with nothing. Repeated
rows fall into one group under the same id. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from barsmith.llm.common import WORD_PATTERN, bound_batches, fresh_name, read, row_key, store

SHINGLE, PERCENT = 5, 80
ROWS, BANDS = 6, 42
BINS = 256  # the last few are in no band

_rng = np.random.default_rng(5)
# For each bin, all bins in the random order in which it looks for a filled one.
_ORDER = np.array([_rng.permutation(BINS) for _ in range(BINS)])
_ODD = _rng.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(data: bytes | None, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; A-Z count as a-z."""
    words = (data or b"").lower().split()
    if len(words) < shingle:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - shingle + 1, np.uint64)
    for k in range(shingle):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + hashes[k:len(words) - shingle + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _STEP
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty set, one per band."""
    bins = (hashes >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    signature = np.zeros(BINS, np.uint64)
    filled = np.zeros(BINS, bool)
    signature[bins[first]] = hashes[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _ORDER[empty]
        signature[empty] = signature[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return ((signature[:BANDS * ROWS].reshape(BANDS, ROWS) >> np.uint64(3)) * _ODD).sum(1)


def _sketcher(shingle: int):
    kind = T.StructType([T.StructField("node", T.BinaryType()), T.StructField("n", T.LongType()),
                         T.StructField("keys", T.ArrayType(T.LongType()))])

    @F.arrow_udf(kind)
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle) for t in texts]
        return pa.StructArray.from_arrays([
            pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([band_keys(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
        ], names=["node", "n", "keys"])

    return sketch


def _set_reader(shingle: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return shingles


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of nodes ``a`` and ``b`` with the sets' sizes and ``linked``: whether they are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("hashes").alias("a_set"))
    two = sets.select(F.col("node").alias("b"), F.col("hashes").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size("a_set").alias("a_n"), F.size("b_set").alias("b_n"),
        ((100 + percent) * common >= percent * (F.size("a_set") + F.size("b_set"))).alias("linked"))


def _around_hubs(tested: DataFrame, able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` that may be linked although ``a`` is not linked with the hub of both.

    Each node is described by its differences from the hub: shingles that only one of the
    two has. Sets are linked if few differences are left once those in common are taken
    away. As ``a`` alone has more than a link allows, the two must have some in common. The
    least number follows from the sizes, so it is enough to look among the rarest
    differences of each node. A difference that no other node has counts for nothing.
    """
    near, far = 100 + percent, 100 - percent
    tried = tested.join(able.withColumnRenamed("node", "a"), "a")
    missed = tried.where("not linked").select("b").distinct()
    # Nodes that are linked with the same hub are connected already.
    homes = tested.where("linked").groupBy("a").agg(F.max("b").alias("home"))
    around = (tried.join(missed, "b").join(homes, "a", "left")
              .join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("a_set")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("b_set")), "b"))
    apart = F.concat(F.array_except("a_set", "b_set"), F.array_except("b_set", "a_set"))
    around = store(around.select(F.col("b").alias("hub"), F.col("a").alias("node"), F.coalesce("home", "a").alias("home"),
                                 F.col("a_n").alias("n"), F.col("b_n").alias("hub_n"), "linked", apart.alias("apart")), "around")
    each = around.select("hub", "node", F.explode("apart").alias("value"))
    often = store(each.groupBy("hub", "value").agg(F.count("*").alias("times")).where("times > 1"), "differences")
    # One bit per difference tells most nodes apart that have too few in common.
    bit = F.expr("shiftleft(1L, cast(pmod(value, 64) as int))")
    common = each.join(often, ["hub", "value"]).groupBy("hub", "node").agg(
        F.sort_array(F.collect_list(F.struct("times", "value"))).alias("common"), F.bit_or(bit).alias("bits"))
    size = F.size("apart")
    least = F.when(F.col("linked"), F.floor((near * size + far * (F.col("hub_n") - F.col("n"))) / (2 * near)) + 1).otherwise(
        F.ceil((near * size - far * (F.col("hub_n") + F.col("n"))) / (2 * near)))
    described = store(around.join(common, ["hub", "node"]).select(
        "hub", "node", "home", "n", "linked", "bits", size.alias("size"), F.size("common").alias("shared"),
        F.explode(F.slice("common.value", F.lit(1), F.greatest(F.size("common") - least + 1, F.lit(0)).cast("int"))).alias("value")),
        "described")
    one, two = described.where("not linked").alias("x"), described.alias("y")
    fits = F.least(F.expr("x.shared - bit_count(x.bits & ~y.bits)"), F.expr("y.shared - bit_count(y.bits & ~x.bits)"))
    return store(one.join(two, ["hub", "value"]).where(
        (F.col("x.home") != F.col("y.home"))
        & (2 * near * fits >= near * (F.col("x.size") + F.col("y.size")) - far * (F.col("x.n") + F.col("y.n")))
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "rest")


def _components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, which is the same for nodes that edges connect.

    Each node takes the least label around it, then the label of that label, so long
    chains shrink quickly.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("label").alias("near")))
        nearer = store(labels.join(around, "node").select("node", "label", F.least("label", "near").alias("new")), "near")
        jump = nearer.select(F.col("node").alias("new"), F.col("new").alias("next"))
        moved = store(nearer.join(jump, "new").select("node", "label", F.least("new", "next").alias("new")), "labels")
        if moved.where("label != new").isEmpty():
            return moved.select("node", "label")
        labels = moved.select("node", F.col("new").alias("label"))


def find_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the least id in the group), ``kept``, ``row`` and ``group`` for every row.

    ``row`` tells rows apart that repeat an id with another text; ``group`` also tells groups
    without any id apart.
    """
    bound_batches(docs.sparkSession)
    text = F.col("text").cast("binary")
    sketched = store(docs.select("doc_id", row_key().alias("row"), _sketcher(shingle)(text).alias("s"))
                     .select("doc_id", "row", "s.*"), "sketches")
    nodes = store(sketched.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min("row").alias("row"), F.min("n").alias("n"), F.min("keys").alias("keys")), "nodes")
    members = nodes.select("node", F.explode("keys").alias("key"))
    buckets = store(members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = store(members.join(buckets, "key"), "members")
    company = store(members.groupBy("node").agg(F.sum("size").alias("company")), "company")

    # Full sets of the candidates only, from the text of one document each.
    wanted = company.join(nodes, "node").select("node", "row")
    read_set = _set_reader(shingle)
    sets = store(docs.select(row_key().alias("row"), "text").join(wanted, "row")
                 .select("node", read_set(text).alias("hashes")).dropDuplicates(["node"]), "sets")

    hubs = store(members.join(company, "node").groupBy("key").agg(
        F.max(F.struct("company", "node")).alias("hub")).select("key", F.col("hub.node").alias("b")), "hubs")
    star = members.join(hubs, "key").where("node != b")
    tested = store(_confirm(store(star.select(F.col("node").alias("a"), "b").distinct(), "star"), sets, percent), "tested")

    # No pair can have more in common than what a candidate shares with any other.
    owned = (sets.select("node", F.explode("hashes").alias("hash")).groupBy("hash")
             .agg(F.count("*").alias("owners"), F.min("node").alias("node")).where("owners = 1")
             .groupBy("node").agg(F.count("*").alias("own")))
    able = store(company.join(owned, "node", "left").join(nodes.select("node", "n"), "node").where(
        100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= percent * F.col("n")).select("node"), "able")
    links = tested.where("linked").select("a", "b").union(
        _confirm(_around_hubs(tested, able, sets, percent), sets, percent).where("linked").select("a", "b"))

    labels = _components(links)
    groups = store(nodes.join(labels, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label")),
                   "groups")
    firsts = store(groups.groupBy("label").agg(F.min("first").alias("component")), "firsts")
    found = store(groups.join(firsts, "label").select("node", "component", "label"), "components")
    component = F.coalesce("component", "doc_id")
    return sketched.join(found, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"), "row", F.col("label").alias("group"))


def keep_one(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group: that of the least id, NULLs last, once if it is repeated.

    Rows without words are in no group and all stay.
    """
    key, place = fresh_name(docs, "key"), fresh_name(docs, "place")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    best = store(find_groups(docs, shingle, percent).where("group is not null").groupBy("group")
                 .agg(F.min(order).alias("best")).select(F.col("best.row").alias(key), F.lit(0).cast("long").alias(place)), "best")
    wordless = ~F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    joined = docs.withColumn(key, row_key()).join(best, key, "left")
    joined = joined.withColumn(place, F.when(wordless, F.monotonically_increasing_id()).otherwise(F.col(place)))
    return joined.where(F.col(place).isNotNull()).dropDuplicates([key, place]).select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``, on three-word shingles and a similarity of 0.85."""
    return find_groups(read(spark, base_dir, "documents"), shingle=3, percent=85)
