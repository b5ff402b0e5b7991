"""Allow and block rules for URLs.

A rule is a host and the start of a path. It fits a URL when the URL's host is the
rule's host or lies below it, and the URL's path starts with the rule's path. The
longest fitting rule decides.

Each URL is expanded into lookups: every suffix of its host with every leading
folder of its path. They meet the rules in an equi-join on four bytes of a digest;
the full digest and the rule's own path then confirm the hit. Distinct URLs are
looked up once. Everything runs on built-in functions.

A URL that is NULL or has no ``://`` has an empty host and path and fits no rule.
Hosts and paths of any length are safe: lookups longer than every rule are not made.
Equal rules with different verdicts block. Repeated pages are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import read

# (verdict, host and path); the path begins at the first slash.
DEFAULT_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as a table of ``verdict``, ``rule``, ``rule_host`` and ``rule_path``."""
    table = spark.createDataFrame(rules, "verdict string, rule string")
    host = F.substring_index("rule", "/", 1)
    return table.select("verdict", "rule", host.alias("rule_host"),
                        F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("rule_path"))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or NULL) and ``verdict`` of every page."""
    rules = (rules.where("rule_host != ''").groupBy("rule", "rule_host", "rule_path")
             .agg(F.max("verdict").alias("verdict"))
             .withColumn("rule_digest", _digest(F.col("rule_host"), _folder(F.col("rule_path")))))
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, folders = (depth[0] or 0), (depth[1] or 0)

    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    lookups = (parsed.where("host != ''").select("host", "path").distinct()
               .withColumn("suffix", F.explode(F.expr(
                   f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), "
                   "n -> substring_index(host, '.', -n))")))
               .withColumn("folder", F.explode(F.expr(
                   f"transform(sequence(0, least({folders}, size(split(path, '/'))) - 1), "
                   "n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))")))
               .withColumn("digest", _digest(F.col("suffix"), F.col("folder"))))
    hits = lookups.join(rules, F.substring("digest", 1, 8) == F.substring("rule_digest", 1, 8)).where(
        (F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)"))
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("size"), F.length("rule_host").alias("host_size"), "verdict", "rule")).alias("hit"))
    # The extra key makes Spark deal out both sides anew, so that it can split a very common URL.
    key = F.xxhash64("host", "path")
    return (parsed.withColumn("key", key).join(best.withColumn("key", key), ["key", "host", "path"], "left")
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every row of ``pages`` by the default rules."""
    return judge_urls(read(spark, base_dir, "pages"), rule_table(spark, DEFAULT_RULES))
