"""Secrets: credentials found by form, and live-looking ones found by who has them.

Passwords and tokens in assignments, cloud access keys and long hexadecimal
strings are found by form.  Every other long token that mixes letters and
digits is a candidate.  The hash of each candidate is counted over the whole
corpus by the distinct repositories (documents of a source) and owners
(sources) that have it.  One that several owners have is a copied example; one
that a single owner has looks like a live credential and is reported as
``live``, in however many repositories it is.  Spans found by form say in the
same way whether their value is ``shared``.  Every span comes with the number of
repositories that have its value.

All work is Spark SQL functions.  Null and empty texts have no spans.  Places
are code points, ends exclusive.  Repeated rows have the same spans each and
count as one repository.  A null source is an owner of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import read, stored

SPAN = "struct<start:long,kind:int,end:long,value:long,size:int>"
KINDS = ("assign", "access", "hex", "live")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# A whole run of key characters, 20 or more, with a digit and both an upper- and a lower-case letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+"
ASSIGNED = 12  # characters that an assigned value must have
OWNERS = 1  # a live credential has no more owners than this


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks(items: Column) -> Column:
    """An array that isn't empty, cut into about as many pieces as each piece has items.

    Work that takes the square of a piece's length, or looks at every piece for
    every item, then stays small for a text with 100,000 matches.
    """
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    first = F.sequence(F.lit(1), F.size(items), width)
    return F.transform(first, lambda i: F.slice(items, i, width))


def sums_before(sizes: Column, start: Column) -> Column:
    """For each size, ``start`` and all sizes before it."""
    return F.aggregate(
        sizes, F.array(start), lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size), lambda sums: F.slice(sums, 1, F.size(sums) - 1)
    )


def places(sizes: Column) -> Column:
    """For each size, the sum of all before it."""
    nothing = F.lit(0).cast("long")

    def in_blocks(pieces: Column) -> Column:
        totals = F.transform(pieces, lambda piece: F.aggregate(piece, nothing, lambda a, b: a + b))
        return F.flatten(F.zip_with(pieces, sums_before(totals, nothing), sums_before))

    return let(blocks(sizes), in_blocks)


def matches(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """All matches of a pattern as an array of start, kind, end and hash of the value.

    The text between the matches gives their places: each starts where the
    lengths of all before it end.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    between = F.split(text, pattern, -1)
    parts = F.transform(
        F.arrays_zip(between.alias("gap"), whole.alias("whole"), values.alias("value")),
        lambda p: F.struct(
            F.char_length(p["gap"]).cast("long").alias("gap"), F.coalesce(F.char_length(p["whole"]), F.lit(0)).cast("long").alias("length"),
            F.xxhash64(p["value"]).alias("value"), F.char_length(p["value"]).alias("size"),
        ),
    )

    def span(part: Column, before: Column) -> Column:
        begin = before + part["gap"]
        return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + part["length"]).alias("end"), part["value"].alias("value"), part["size"].alias("size"))

    found = let(parts, lambda p: F.zip_with(p, places(F.transform(p, lambda x: x["gap"] + x["length"])), span))
    # What follows the last match is a gap without a match.
    found = F.filter(found, lambda s: s["size"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def apart(others: Column, base: Column) -> Column:
    """The spans of ``others`` that overlap none of ``base``."""

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    ranges = F.transform(
        blocks(base), lambda piece: F.struct(F.array_min(F.transform(piece, lambda s: s["start"])).alias("start"), F.array_max(F.transform(piece, lambda s: s["end"])).alias("end"), piece.alias("spans"))
    )
    kept = let(ranges, lambda r: F.filter(others, lambda o: ~F.exists(r, lambda piece: overlap(piece, o) & F.exists(piece["spans"], lambda s: overlap(s, o)))))
    return F.when((F.size(others) == 0) | (F.size(base) == 0), others).otherwise(kept)


def scan(documents: DataFrame) -> DataFrame:
    """doc_id, owner, repository, spans by form (``base``) and other candidates."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(F.col("_text"), ASSIGN, 0, 2), lambda s: s["size"] >= ASSIGNED)
    return (
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("owner"), text.alias("_text"))
        .select(
            "doc_id", "owner", F.xxhash64("owner", "_text").alias("repository"),
            F.array_sort(F.concat(assigned, matches(F.col("_text"), ACCESS, 1), matches(F.col("_text"), HEX, 2))).alias("base"),
            matches(F.col("_text"), CANDIDATE, 3).alias("others"),
        )
        .withColumn("others", apart(F.col("others"), F.col("base")))
    )


def ownership(scanned: DataFrame) -> DataFrame:
    """Per hash of a value: how many distinct owners and repositories have it.

    Rows are reduced to distinct (value, owner, repository) first, then to
    sums, so a value that a third of all documents have is never in one task.
    """
    values = scanned.select("owner", "repository", F.explode(F.concat("base", "others")).alias("s")).select(F.col("s.value").alias("value"), "owner", "repository")
    per_owner = values.distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, source): doc_id, ``base`` spans,
    all ``spans``, the ``repositories`` that have the value of each of these, and
    n_shared, how many of them are copied examples."""
    scanned = stored(scan(documents).withColumn("row", F.monotonically_increasing_id()), "secrets-scan")
    owned = stored(ownership(scanned), "secrets-owners")
    each = scanned.select("row", F.explode(F.concat("base", "others")).alias("s")).withColumn("value", F.col("s.value"))
    live = F.col("owners") <= OWNERS
    judged = (
        each.join(owned, "value")
        .groupBy("row")
        .agg(
            F.collect_list(F.when((F.col("s.kind") == 3) & live, F.col("s"))).alias("more"),
            F.array_sort(F.collect_list(F.when((F.col("s.kind") < 3) | live, F.struct("s.start", "s.kind", "s.end", "repositories")))).alias("counted"),
            F.count_if((F.col("s.kind") < 3) & (F.col("owners") > OWNERS)).alias("n_shared"),
        )
    )
    more = F.coalesce("more", F.array().cast(scanned.schema["base"].dataType))
    return scanned.join(judged, "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"),
        F.coalesce("counted.repositories", F.array().cast("array<long>")).alias("repositories"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
    )


def counted(spans: str, kind: int) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: str) -> Column:
    """Spans as text, kind:start:end with commas between."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document under ``root``: counts, a digest of the spans
    found by form, all spans, how many repositories have each, and how many are copied examples."""
    found = find(read(spark, root, "documents"))
    counts = [counted("base", k).alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"), "repositories", "n_shared")
