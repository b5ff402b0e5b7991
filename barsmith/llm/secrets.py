"""Credentials in texts, found by pattern and by linking their parts.

Three patterns stand on their own: assignments such as ``token = "..."``, access
keys and long hexadecimal strings. Other parts of a credential are too common to
report alone: account names, long mixed strings and service addresses. They are
reported only where complementary parts occur near each other: an account name
needs a secret, a mixed string needs an account or access key or an address, and
an address needs both of the other parts. "Near" means that the starts lie at most
``SCOPE`` characters apart in the same text.

Parts are summed up per cell of ``SCOPE`` characters (first and last start of each
role) before candidates are joined with their own and the neighbouring cells, so a
text full of parts makes no pairs. Everything runs on built-in functions.

Positions count code points; ends are exclusive. NULL and empty texts have no
spans. Repeated rows get the same spans. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import fresh_name, read, row_key, store

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
ACCOUNT = r"(?i:user(?:name)?|login|account|client_?id)\x20?[:=]\x20?[A-Za-z0-9@._-]{3,}"
BASE64 = "[A-Za-z0-9+/]"
MIXED = (rf"(?<!{BASE64})(?={BASE64}{{32}})(?={BASE64}*[A-Z])(?={BASE64}*[a-z])(?={BASE64}*[0-9])"
         rf"{BASE64}+")
ADDRESS = r"(?:https?|ftp|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"

MIN_ASSIGNED, MIN_ACCESS = 6, 20
SCOPE = 300
MASK = "[secret]"
PIECE = 1024  # characters of the pieces that long texts are cut into

STRONG = ["assign", "access", "hex"]
WEAK = ["account", "mixed", "address"]
KINDS = STRONG + WEAK
SPAN = "struct<start: int, kind: int, end: int>"
ROLE = {"assign": "secret", "hex": "secret", "mixed": "secret",
        "access": "identifier", "account": "identifier", "address": "endpoint"}


def _spans(text: Column, pattern: str, kind: str, least: int = 0, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of start, kind and end, in order.

    The lengths of the matches and of the gaps between them add up to the positions.
    Matches whose ``group`` has fewer than ``least`` characters are dropped, but
    still use up their text.
    """
    pat = F.lit(pattern)
    zipped = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pat, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, pat, F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state.at + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        wanted = match["size"].isNotNull() & (F.length(match["part"]) >= least)
        return F.struct(end.alias("at"),
                        F.when(wanted, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    found = F.aggregate(zipped, start, step, lambda s: s.spans)
    return F.when(F.regexp_like(text, pat), found).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def find_parts(text: Column) -> dict[str, Column]:
    """Span arrays of every kind of credential part in a text column."""
    text = F.coalesce(text, F.lit(""))
    return {
        "assign": _spans(text, ASSIGN, "assign", MIN_ASSIGNED, 2),
        "access": _spans(text, ACCESS, "access", MIN_ACCESS),
        "hex": _spans(text, HEX, "hex"),
        "account": _spans(text, ACCOUNT, "account"),
        "mixed": _spans(text, MIXED, "mixed"),
        "address": _spans(text, ADDRESS, "address"),
    }


def link_parts(found: DataFrame) -> DataFrame:
    """Weak parts with complements in scope: ``key`` and an array ``linked`` of spans.

    ``found`` has a ``key`` per text and an array column per kind.
    """
    parts = (found.where(F.size(F.concat(*WEAK)) > 0)
             .select("key", F.explode(F.concat(*KINDS)).alias("span")).distinct()
             .select("key", "span", F.floor(F.col("span.start") / SCOPE).alias("cell")))
    role = F.element_at(F.create_map(*(F.lit(x) for k in KINDS for x in (KINDS.index(k), ROLE[k]))), F.col("span.kind"))
    parts = parts.withColumn("role", role)
    roles = sorted(set(ROLE.values()))
    cells = parts.groupBy("key", "cell").agg(*(
        agg(F.when(F.col("role") == r, F.col("span.start"))).alias(f"{r}_{name}")
        for r in roles for name, agg in (("first", F.min), ("last", F.max))))
    weak = (parts.where(F.col("span.kind") >= len(STRONG))
            .withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1))))
    at = F.col("span.start")
    near = {r: F.max(F.coalesce(F.least(F.abs(F.col(f"{r}_first") - at), F.abs(F.col(f"{r}_last") - at)) <= SCOPE,
                                F.lit(False))).alias(f"near_{r}") for r in roles}
    judged = weak.join(cells, ["key", "cell"]).groupBy("key", "span", "role").agg(*near.values())
    return (judged.where("""case role when 'identifier' then near_secret
                                      when 'secret' then near_identifier or near_endpoint
                                      else near_identifier and near_secret end""")
            .groupBy("key").agg(F.collect_list("span").alias("linked")))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, the strong kinds' arrays, ``base`` and ``spans`` for every row of ``docs``.

    ``key`` tells texts apart, so that repeated ids cannot mix their spans.
    """
    parts = find_parts(F.col("text"))
    found = store(docs.select("doc_id", row_key().alias("key"), *(c.alias(k) for k, c in parts.items())), "secrets")
    return (found.join(link_parts(found), "key", "left")
            .withColumn("base", F.array_sort(F.concat(*STRONG)))
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce(
                "linked", F.expr(f"cast(array() as array<{SPAN}>)"))))))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts of the strong kinds, ``base`` and all ``spans`` as text, for every row of ``docs``."""
    return _with_spans(docs).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in STRONG),
        _listed("base").alias("base"), _listed("spans").alias("spans"))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, from ``pieces`` of ``PIECE`` characters.

    Counting characters from a text's beginning for each span would cost the square of its length.
    """
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    inner = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    head, tail = F.coalesce(F.get(pieces, first), F.lit("")), F.coalesce(F.get(pieces, last), F.lit(""))
    return F.when(first == last, head.substr(start % PIECE + 1, end - start)).otherwise(
        F.concat(head.substr(start % PIECE + 1, F.lit(PIECE)), inner, tail.substr(F.lit(1), end % PIECE)))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by a mask; texts without spans stay as they are."""
    key, hits = fresh_name(docs, "key"), fresh_name(docs, "spans")
    spans = (_with_spans(docs).where(F.size("spans") > 0).select(F.col("key").alias(key), F.col("spans").alias(hits))
             .dropDuplicates([key]))
    text, pieces_of = F.col("text"), fresh_name(docs, "pieces")
    start = F.struct(F.expr("cast(array() as array<string>)").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        clean = _between(F.col(pieces_of), state.at, F.greatest(span["start"], state.at))
        new = F.when(span["start"] >= state.at, F.array(clean, F.lit(MASK))).otherwise(
            F.expr("cast(array() as array<string>)"))
        return F.struct(F.concat(state.out, new).alias("out"), F.greatest(state.at, span["end"]).alias("at"))

    pieces = F.aggregate(hits, start, step, lambda s: F.concat(
        s.out, F.array(_between(F.col(pieces_of), s.at, F.length(text)))))
    cut = F.when(F.col(hits).isNotNull(), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    joined = (docs.withColumn(key, row_key()).join(spans, key, "left").withColumn(pieces_of, cut)
              .withColumn(hits, pieces))
    changed = F.col(hits).isNotNull()
    new = {"text": F.when(changed, F.array_join(hits, "")).otherwise(text)}
    if "n_chars" in docs.columns:
        size = F.aggregate(hits, F.lit(0).cast("long"), lambda n, piece: n + F.length(piece))
        new["n_chars"] = F.when(changed, size).otherwise(F.col("n_chars"))
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts, a digest of the pattern spans and all spans."""
    return (scan_documents(read(spark, base_dir, "documents"))
            .select("doc_id", *(f"n_{k}" for k in STRONG), F.sha2("base", 256).alias("base_sha256"), "spans"))
