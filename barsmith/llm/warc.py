"""Derived WARC records: metadata and plain text of crawled pages.

Each response yields two records that name it in ``WARC-Refers-To``: a metadata record
with the page's title, its links and the source's headers and digest, and a conversion
record with the page's text. The two name each other in ``WARC-Concurrent-To``. Ids
follow from the response's id and the record type, so reruns agree. ``write_records``
writes them as gzipped WARC files.

A response without a ``record_id`` gets one from its URL and body; without a ``date``,
records carry the start of 1970. A NULL or empty body gives an empty title and text. A
NULL URL leaves out the target line. Repeated rows give repeated records. An empty
table gives an empty result.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import bound_batches, read

EPOCH = "1970-01-01T00:00:00Z"
# A tag ends before the next "<" at the latest, so that many unclosed ones cost no more than others.
HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<!doctype[^<>]*>")
TITLE = re.compile(r"(?is)<title\b[^<>]*>(.*?)(?:</title\s*>|\Z)")
LINK = re.compile(r"""(?is)<a\s[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|footer|header|blockquote|pre)\b[^<>]*>")
TAG = re.compile(r"<[a-zA-Z/][^<>]*>")


def page_parts(html: str | None) -> dict:
    """Title, link targets and visible text of a page; text has a line per block."""
    html = html or ""
    shown = HIDDEN.sub(" ", html)
    title = TITLE.search(shown)
    body = TAG.sub("", BREAK.sub("\n", TITLE.sub("\n", shown).replace("\n", " ")))
    lines = (" ".join(unescape(line).split()) for line in body.split("\n"))
    return {"title": " ".join(unescape(TAG.sub("", title[1])).split()) if title else "",
            "links": [" ".join(unescape(a or b or c).split()) for a, b, c in LINK.findall(shown)],
            "text": "\n".join(filter(None, lines))}


@F.arrow_udf(T.StructType([T.StructField("title", T.StringType()), T.StructField("links", T.ArrayType(T.StringType())),
                           T.StructField("text", T.StringType())]))
def _parts(pages: pa.Array) -> pa.Array:
    return pa.array([page_parts(p.as_py()) for p in pages],
                    pa.struct([("title", pa.string()), ("links", pa.list_(pa.string())), ("text", pa.string())]))


def _urn(*parts: Column) -> Column:
    """A record id that follows from ``parts``."""
    return F.regexp_replace(F.md5(F.concat_ws("\n", *parts)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$",
                            "<urn:uuid:$1-$2-$3-$4-$5>")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields with NULL values are left out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses``.

    ``responses`` has ``page_id``, ``url`` and ``html`` and may have ``record_id``, ``date``
    and ``headers`` (the source's header lines).
    """
    bound_batches(responses.sparkSession)
    have = {c: F.col(c).cast("string") if c in responses.columns else F.lit(None).cast("string")
            for c in ("record_id", "date", "headers")}
    digest = F.concat(F.lit("sha256:"), F.sha2(F.coalesce("html", F.lit("")), 256))
    source = responses.select(
        "page_id", "url", F.coalesce(have["record_id"], _urn(F.coalesce("url", F.lit("")), digest)).alias("refers_to"),
        F.coalesce(have["date"], F.lit(EPOCH)).alias("date"), F.trim(have["headers"]).alias("headers"),
        digest.alias("source_digest"), _parts("html").alias("page"))
    fields = F.concat(
        _lines(("title", F.col("page.title")), ("source-digest", F.col("source_digest"))),
        F.array_join(F.transform("page.links", lambda x: F.concat(F.lit("outlink: "), x, F.lit("\r\n"))), ""),
        F.array_join(F.transform(F.filter(F.split(F.coalesce("headers", F.lit("")), r"\r?\n"), lambda x: x != ""),
                                 lambda x: F.concat(F.lit("source-header: "), x, F.lit("\r\n"))), ""))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("media"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("media"),
                 F.col("page.text").alias("block")))
    other = F.when(F.col("r.type") == "metadata", "conversion").otherwise("metadata")
    records = source.withColumn("r", F.explode(kinds)).select(
        "page_id", F.col("r.type").alias("record_type"), _urn(F.col("refers_to"), F.col("r.type")).alias("record_id"),
        "refers_to", "url", "date", _urn(F.col("refers_to"), other).alias("concurrent_to"), "source_digest",
        F.concat(F.lit("sha256:"), F.sha2("r.block", 256)).alias("block_digest"), "r.media", "r.block")
    head = _lines(
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")), ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Concurrent-To", F.col("concurrent_to")), ("WARC-Block-Digest", F.col("block_digest")),
        ("Content-Type", F.col("media")), ("Content-Length", F.octet_length("block").cast("string")))
    return records.select("page_id", "record_type", "record_id", "refers_to", "url", "source_digest", "block_digest",
                          F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), F.col("block")).alias("record"))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files into the new folder ``path``."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def derived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata and conversion records of every row of ``pages``."""
    return derive_records(read(spark, base_dir, "pages"))
