"""Quality rules per document and per host.

Every document is measured against simple text rules. The failures of each rule
are added up per host; a host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, so a host with three
documents is not condemned by two bad ones. Documents of a host whose shrunk
rate passes the limit for some rule are rejected together with those that fail
the document rules themselves.

Empty and NULL texts have no words and fail. Documents without a host share the
NULL host. Repeated rows count as often as they occur. An empty table gives an
empty result, and other columns are kept by ``keep_good`` and ignored elsewhere.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import bound_batches, fresh_name, read, store

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A host is rejected when a rule fails on more than this share of its documents.
MAX_HOST_RATE = 0.8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))

# Rules whose failures count against the host.
HOST_RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeats": f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "dup_lines": "5 * n_dup_lines > n_words",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur more than once in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + WINDOW - max(start, end)
            end = start + WINDOW
    return total


def measure_text(data: bytes | None) -> tuple[int, ...]:
    data = data or b""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words),
            len(data.translate(None, SPACES + UTF8_CONTINUATION)),
            len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measure(data: pa.Array) -> pa.Array:
    columns = list(zip(*(measure_text(x.as_py()) for x in data))) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def measures(text: str = "text"):
    """Struct column of the five measures of a text column."""
    return _measure(F.col(text).cast("binary"))


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: its shrunk failure rate for each rule and ``host_kept``.

    ``measured`` holds the host and the measures. The prior of a rule has the mean
    of all hosts' rates and, by the method of moments, a weight that is larger the
    less the hosts differ beyond chance. Only these sums reach the driver.
    """
    hosts = store(measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"),
        *(F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items())), "hosts")
    sums = hosts.agg(
        F.count("*").alias("hosts"), F.sum(1 / F.col("n")).alias("inverse"),
        *(F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean") for r in HOST_RULES),
        *(F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in HOST_RULES)).first()
    rates = []
    for rule in HOST_RULES:
        mean, weight = _prior(sums[f"{rule}_mean"], sums[f"{rule}_var"], sums["inverse"], sums["hosts"])
        rates.append(((F.col(rule) + mean * weight) / (F.col("n") + weight)).alias(f"{rule}_rate"))
    return hosts.select("host", "n", *rates).withColumn(
        "host_kept", ~F.greatest(*(F.col(f"{r}_rate") for r in HOST_RULES), F.lit(0.0)).__gt__(max_rate))


def _prior(mean, variance, inverse, hosts) -> tuple[float, float]:
    """Mean and weight (number of pseudo documents) of a rule's beta prior."""
    if not hosts or mean in (0.0, 1.0):
        return mean or 0.0, 1.0
    chance = mean * (1 - mean) * inverse / hosts
    spread = max(variance - chance, 1e-6)
    return mean, min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0)


BASE_FAILED = f"{HOST_RULES['few_words']} or {HOST_RULES['repeats']}"


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every document of ``docs``."""
    bound_batches(docs.sparkSession)
    measured = store(docs.select("doc_id", "source", measures().alias("m")).select("doc_id", "source", "m.*"),
                     "quality")
    hosts = host_verdicts(measured).select("host", "host_kept")
    return (measured.join(hosts, F.col("source").eqNullSafe(F.col("host")))
            .withColumn("base_failed", F.expr(BASE_FAILED))
            .select("doc_id", *MEASURES, "base_failed",
                    (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "source"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the document rules and whose host passes, with their columns.

    Texts are measured twice, once for the hosts and once to filter, instead of
    being written or shuffled with their measures.
    """
    bound_batches(docs.sparkSession)
    host = fresh_name(docs, "host")
    hosts = host_verdicts(docs.select("source", measures().alias("m")).select("source", "m.*"))
    bad = hosts.where("not host_kept").select(F.col("host").alias(host))
    stats = fresh_name(docs, "stats")
    measured = docs.withColumn(stats, measures())
    failed = f"{stats}.n_words < {MIN_WORDS} or 100 * {stats}.n_repeat_words > {MAX_REPEAT_PERCENT} * {stats}.n_words"
    return (measured.where(~F.expr(failed)).drop(stats)
            .join(bad, F.col("source").eqNullSafe(F.col(host)), "left_anti"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return judge_documents(read(spark, base_dir, "documents"))
