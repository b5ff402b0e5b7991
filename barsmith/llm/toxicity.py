"""Toxic spans and document scores by a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first. Over all labelled
documents, each token and its first letters are counted in toxic and in clean ones,
once for each token that they follow: a wrong label on a much-copied text would
otherwise make all of its words look toxic. First letters catch inflected and compound
forms. What is clearly more common in toxic documents counts as toxic there.

The field has two states. Its features are the token's evidence (the log ratio of its
rates in toxic and clean documents) and that of its neighbours; chains are lines. It is
fitted on a bounded sample of ``SAMPLE`` different lines. Scoring runs forward and
backward over all lines of a text at once. A document's score follows from the number of tokens that are
more likely toxic than not and from the strongest evidence among them, by a logistic
model of all labelled documents: one plain insult says more than two odd words. Equal
texts count once there, or the label of a much-copied text would decide for all others.

NULL, empty and wordless texts get the lowest score. Rows without a label are scored
but not learned from, and repeated rows score alike. Without labels of both kinds there
is no evidence and every document scores low. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import bound_batches, read, slices, store

TOKEN = re.compile(r"\w+")
# Marks of a token are the token itself (with an end sign) and its first letters.
END, STARTS = "$", (4, 8)
# Marks kept, lines the field is fitted on and their longest: bounds of the model, not of the counts.
MAX_MARKS, SAMPLE, LINE_CHARS = 100_000, 6000, 20_000
# A toxic mark's count is at least this number, however many documents there are, and its
# rate in toxic documents so many times that in clean ones.
MIN_COUNT, MIN_RATIO = 4, 20
LEARNED_ROWS = 20_000  # labelled documents that the model is fitted to
COUNTS = 5  # documents with more toxic tokens than this less one are treated alike
REMEMBERED = 250_000  # tokens a Python worker remembers
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
THRESHOLD = 0.7


class Field(NamedTuple):
    """Weights of the toxic state and of staying in or changing between states."""

    emission: np.ndarray  # bias, own evidence, neighbours' evidence
    transition: np.ndarray  # log potentials [from, to]


class Evidence(dict):
    """Evidence by token, taken from the surest mark of the token."""

    def __init__(self, marks: dict[str, tuple[float, float]]):
        super().__init__()
        self.marks = marks

    def __reduce__(self):
        return Evidence, (self.marks,)

    def __missing__(self, token: str) -> float:
        known = [self.marks[m] for m in [token + END, *(token[:n] for n in range(STARTS[0], STARTS[1] + 1))]
                 if m in self.marks]
        value = max(known)[1] if known else 0.0
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = value
        return value


class Model(NamedTuple):
    """The field, the evidence of tokens and the logistic model of documents."""

    field: Field
    evidence: Evidence
    by_count: tuple[float, ...]  # bias for 0, 1, 2 ... toxic tokens
    by_strength: float


def _features(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per token: one, its evidence and the sum of its neighbours' within the line."""
    ends = np.cumsum(lengths)
    right = np.append(evidence[1:], 0.0)
    right[ends - 1] = 0.0
    left = np.insert(evidence[:-1], 0, 0.0)
    left[ends - lengths] = 0.0
    return np.stack([np.ones_like(evidence), evidence, left + right], 1)


def _time_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens ordered by place in their line, long lines first, and the number at each place."""
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    by_length = np.empty(len(lengths), np.int64)
    by_length[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    return np.lexsort((np.repeat(by_length, lengths), place)), np.bincount(place)


def marginals(field: Field, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state per token, and the expected share of each transition.

    With two states, the forward and backward passes reduce to the ratio of the toxic
    to the clean state; each step handles one place of all lines.
    """
    order, active = _time_order(lengths)
    own = np.exp(np.clip(features @ field.emission, -30, 30))[order]
    (a00, a01), (a10, a11) = np.exp(field.transition)
    forward, backward = np.empty_like(own), np.ones_like(own)
    starts = np.cumsum(active) - active
    before = None
    for start, n in zip(starts, active):
        now = own[start:start + n]
        if before is not None:
            r = before[:n]
            now = now * (a01 + r * a11) / (a00 + r * a10)
        forward[start:start + n] = before = now
    for start, n, after in zip(starts[-2::-1], active[-2::-1], range(len(active) - 1, 0, -1)):
        m = active[after]
        nxt = own[starts[after]:starts[after] + m] * backward[starts[after]:starts[after] + m]
        backward[start:start + m] = (a10 + a11 * nxt) / (a00 + a01 * nxt)
    odds = forward * backward
    pairs = np.zeros((2, 2))
    if len(active) > 1:
        nxt = np.concatenate([np.arange(s, s + m) for s, m in zip(starts[1:], active[1:])])
        old = nxt - np.repeat(active[:-1], active[1:])
        b = own[nxt] * backward[nxt]
        joint = np.stack([np.full(len(nxt), a00), a01 * b, forward[old] * a10, forward[old] * a11 * b])
        pairs = (joint / joint.sum(0)).sum(1).reshape(2, 2)
    toxic = np.empty_like(odds)
    toxic[order] = odds / (1 + odds)
    return toxic, pairs


def fit_field(evidence: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int = 150) -> Field:
    """Fit by gradient ascent on the likelihood of the labelled lines."""
    features = _features(evidence, lengths)
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths) - 1] = False
    old = np.flatnonzero(inner)
    seen = np.bincount(2 * labels[old] + labels[old + 1], minlength=4).reshape(2, 2)
    weights, size = np.array([-2.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0]), np.zeros(7)
    for _ in range(steps):
        field = Field(weights[:3], weights[3:].reshape(2, 2))
        toxic, pairs = marginals(field, features, lengths)
        slope = np.concatenate([features.T @ (labels - toxic), (seen - pairs).ravel()]) / len(labels) - 1e-4 * weights
        size += slope**2
        weights = weights + 0.3 * slope / np.sqrt(size + 1e-12)
    return Field(weights[:3], weights[3:].reshape(2, 2))


def _lines(text: str | None) -> list[list[str]]:
    return [line for line in (list(map(str.lower, TOKEN.findall(x))) for x in (text or "").split("\n")) if line]


@F.arrow_udf(T.ArrayType(T.StringType()))
def _contexts(texts: pa.Array) -> pa.Array:
    """A text's distinct pairs of a token and the one before it."""
    kind = pa.list_(pa.string())
    return pa.concat_arrays([pa.array([], kind), *(
        pa.array([sorted({f"{a} {b}" for line in _lines(t.as_py()) for a, b in zip(["", *line], line)})
                  for t in part], kind) for part in slices(texts))])


def token_evidence(labelled: DataFrame) -> Evidence:
    """Evidence of whole tokens and of their starts; ``labelled`` has ``text`` and ``toxic``."""
    contexts = (labelled.select("toxic", F.explode(_contexts("text")).alias("context"))
                .groupBy("context").agg(F.avg("toxic").alias("toxic")))
    counts = store(contexts.groupBy(F.substring_index("context", " ", -1).alias("token"))
                   .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "tokens")
    toxic, clean = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not toxic or not clean:
        return Evidence({})
    marks = F.concat(F.array(F.concat("token", F.lit(END))), F.transform(
        F.sequence(F.lit(STARTS[0]), F.greatest(F.least(F.length("token"), F.lit(STARTS[1])), F.lit(STARTS[0]))),
        lambda n: F.substring("token", F.lit(1), n)))
    ratio = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    sure = F.abs("evidence") / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    top = (counts.select(F.explode(marks).alias("mark"), "bad", "good")
           .groupBy("mark").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
           .where(F.col("bad") + F.col("good") >= MIN_COUNT).withColumn("evidence", ratio)
           .withColumn("sure", sure).where("sure > 2")
           .where((F.col("evidence") < 0) | (F.col("bad") >= MIN_COUNT) & (F.col("evidence") > log(MIN_RATIO)))
           .orderBy(F.desc("sure"), "mark").limit(MAX_MARKS).collect())
    return Evidence({r.mark: (r.sure, max(-log(50), min(r.evidence, log(100_000)))) for r in top})


def sample_lines(labelled: DataFrame, kind: int) -> list[str]:
    """Different lines of toxic (1) or clean (0) documents, the same ones on each run.

    Only hashes are compared among all lines; the text of the chosen ones is read after.
    """
    lines = (labelled.where((F.col("toxic") == kind) & F.col("text").isNotNull())
             .select(F.explode(F.split("text", "\n")).alias("line"))
             .where(F.length("line").between(1, LINE_CHARS)).withColumn("hash", F.xxhash64("line")))
    last = lines.select("hash").distinct().orderBy("hash").limit(SAMPLE // 2).agg(F.max("hash")).first()[0]
    return [r.line for r in lines.where(F.col("hash") <= last).distinct().orderBy("hash", "line").collect()]


def train(labelled: DataFrame) -> Model:
    """Fit the model to documents with ``text`` and ``toxic`` (0 or 1).

    Each pass may shuffle all texts; its files go when it ends, so that they do not add up.
    """
    conf = labelled.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return _train(labelled)
    finally:
        conf.set(CLEANUP, before)


def _train(labelled: DataFrame) -> Model:
    bound_batches(labelled.sparkSession)
    evidence = token_evidence(labelled)
    sample = [(kind, words) for kind in (0, 1) for line in sample_lines(labelled, kind) for words in _lines(line)]
    flat = [(toxic, evidence[w]) for toxic, words in sample for w in words]
    labels = np.array([int(toxic and value > 0) for toxic, value in flat], np.int64)
    if not labels.any():
        return Model(Field(np.array([-5.0, 0.0, 0.0]), np.zeros((2, 2))), Evidence({}), (-5.0,) * COUNTS, 0.0)
    field = fit_field(np.array([value for _, value in flat]), labels, np.array([len(w) for _, w in sample]))
    tagged = labelled.select("toxic", F.xxhash64("text").alias("text"),
                             _tagger(labelled.sparkSession, field, evidence)("text").alias("t"))
    texts = tagged.groupBy("text", F.least("t.n", F.lit(COUNTS - 1)).alias("n"),
                           F.round("t.strongest", 1).alias("strongest")).agg(F.avg("toxic").alias("toxic"))
    table = (texts.groupBy("n", "strongest")
             .agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("all")).collect())
    return Model(field, evidence, *_fit_documents(*np.array(table, float).T))


def _fit_documents(n: np.ndarray, strongest: np.ndarray, toxic: np.ndarray, total: np.ndarray):
    """Logistic model of documents, counted by number of toxic tokens and strongest evidence (Newton's method)."""
    x = np.column_stack([n[:, None] == np.arange(COUNTS), strongest])
    weights, ridge = np.zeros(COUNTS + 1), 0.05
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - total * p) - ridge * weights
        bend = (x * (total * p * (1 - p))[:, None]).T @ x + ridge * np.eye(COUNTS + 1)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(map(float, weights[:COUNTS])), float(weights[COUNTS])


def _tag(texts: list[str | None], field: Field, evidence: Evidence) -> list[dict]:
    lines = [_lines(t) for t in texts]
    lengths = np.array([len(line) for x in lines for line in x], np.int64)
    known = np.fromiter((evidence[w] for x in lines for line in x for w in line), float, lengths.sum())
    toxic = marginals(field, _features(known, lengths), lengths)[0] if len(lengths) else known
    rows, end = [], 0
    for text, own in zip(texts, lines):
        start, end = end, end + sum(map(len, own))
        hits = np.flatnonzero(toxic[start:end] >= 0.5)
        rows.append({"n": len(hits), "strongest": float(known[start:end][hits].max(initial=0.0)),
                     "spans": _offsets(text, hits) if len(hits) else []})
    return rows


def _tagger(spark: SparkSession, field: Field, evidence: Evidence):
    """Column function: number of toxic tokens, the strongest evidence among them and their spans."""
    model = spark.sparkContext.broadcast((field, evidence))  # bounded by MAX_MARKS
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    kind = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("strongest", T.DoubleType()),
                         T.StructField("spans", T.ArrayType(span))])

    @F.arrow_udf(kind)
    def tag(texts: pa.Array) -> pa.Array:
        field, evidence = model.value
        offsets = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kind = pa.struct([("n", pa.int32()), ("strongest", pa.float64()), ("spans", pa.list_(offsets))])
        return pa.concat_arrays([pa.array([], kind), *(
            pa.array(_tag(part.to_pylist(), field, evidence), kind) for part in slices(texts))])

    return tag


def _offsets(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Spans of runs of toxic tokens, in characters."""
    found = [m.span() for m in TOKEN.finditer(text)]
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    return [{"start": found[run[0]][0], "end": found[run[-1]][1]} for run in runs]


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and toxic ``spans`` of every row of ``docs``."""
    bound_batches(docs.sparkSession)
    tag = _tagger(docs.sparkSession, model.field, model.evidence)
    bias = F.get(F.array(*map(F.lit, model.by_count)), F.least("t.n", F.lit(COUNTS - 1)))
    return docs.select("doc_id", tag("text").alias("t")).select(
        "doc_id", (1 / (1 + F.exp(-bias - model.by_strength * F.col("t.strongest")))).alias("score"), "t.spans")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, which is never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxic_scores(spark: SparkSession, base_dir: str, learned_rows: int = LEARNED_ROWS) -> DataFrame:
    """Learn from the labelled documents that are not held out and score every document.

    Beyond about ``learned_rows`` labelled documents, the model is fitted to that many of
    them, chosen by a hash of the id. Only their texts are joined with labels.
    """
    docs = read(spark, base_dir, "documents")
    labels = read(spark, base_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    labels = labels.where(~is_held_out(F.col("doc_id")))
    share = min(1.0, learned_rows / max(labels.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    learned = docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id")) & chosen).join(
        labels.where(chosen), "doc_id")
    scored = score_texts(docs, train(learned.select("text", "toxic")))
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
