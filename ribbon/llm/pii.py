"""Personal data: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, payment card and telephone numbers are found
by their form.  They are also the seeds of a bootstrapped search: the words
before a seed form lexical patterns ("call", "reach me"), every other token
with a digit is a possible identifier, and a graph of patterns and instances
is scored in a few Spark rounds.  A pattern is trusted when nearly all that
follows it is known to be personal data; what else follows a trusted pattern
is reported as an ``id``.

Null and empty texts have no spans.  Places are code points, ends exclusive.
Spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import read, stored

KINDS = ("email", "ip", "card", "phone", "id")
ROUNDS = 3
TRUSTED = 0.8  # share of a pattern's instances that must be personal data
SUPPORT = 5  # distinct seeds that a trusted pattern must have

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
IDENTIFIER = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S{3,}")
WORD = re.compile(r"[^\W\d_]+")

SPAN = "struct<kind:int,start:long,end:long>"
CONTEXT = "struct<pattern:string,instance:long,seed:boolean,start:long,end:long>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest run of local-part characters before it and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data recognised by form, by kind and place."""
    found = [(0, *span) for span in emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def contexts(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, bool, int, int]]:
    """The word before, and the two words before, every seed and every other token with a digit."""
    taken = sorted((start, end) for _, start, end in base)
    others, k = [], 0
    for match in IDENTIFIER.finditer(text):
        start, end = match.span()
        end -= len(match[0]) - len(match[0].rstrip(".,;:!?)\"'"))
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            others.append((start, end, False))
    before, read = [], 0
    for start, end, seed in sorted([*((s, e, True) for s, e in taken), *others]):
        before, read = [*before, *WORD.findall(text, read, start)[-2:]][-2:], start
        for pattern in {" ".join(before).lower(), *(w.lower() for w in before[-1:])} - {""}:
            yield pattern, text[start:end], seed, start, end


def scan(documents: DataFrame) -> DataFrame:
    """One pass over the texts: spans by form, and contexts for the search."""
    import zlib

    def run(batches):
        for batch in batches:
            spans, found = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                own = base_spans(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
                found.append(
                    [
                        {"pattern": p, "instance": zlib.crc32(v.encode()) << 24 ^ zlib.adler32(v.encode()), "seed": seed, "start": s, "end": e}
                        for p, v, seed, s, e in contexts(text, own)
                    ]
                )
            span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
            context = pa.struct([("pattern", pa.string()), ("instance", pa.int64()), ("seed", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(spans, pa.list_(span)), pa.array(found, pa.list_(context))],
                ["doc_id", "text_key", "base", "contexts"],
            )

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(run, f"doc_id long, text_key long, base array<{SPAN}>, contexts array<{CONTEXT}>")


def trusted_patterns(edges: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED, support: int = SUPPORT) -> DataFrame:
    """Score patterns and instances in turn; ``edges`` has pattern, instance, seed.

    A pattern scores the mean of its instances, an instance that is no seed
    the best of its patterns.  One that scores ``trusted`` or more is a seed of
    the next round.  All sums are combined before each shuffle, so
    a pattern with very many instances costs one row per task.
    """
    links = stored(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "pii-links")
    scored = links.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count_if(F.col("score") >= trusted).alias("seeds"))
        patterns = patterns.where((F.col("confidence") >= trusted / 2) & (F.col("seeds") >= support))
        patterns = stored(patterns, "pii-patterns")
        instances = links.where(~F.col("seed")).join(patterns, "pattern").groupBy("instance").agg(F.max("confidence").alias("found"))
        scored = links.join(stored(instances, "pii-instances"), "instance", "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
        )
    return patterns.where(F.col("confidence") >= trusted).select("pattern")


def find(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``text_key`` and ``spans``, an array of kind, start and end."""
    scanned = stored(scan(documents), "pii-scan")
    context = scanned.select("doc_id", "text_key", F.explode("contexts").alias("c")).select("doc_id", "text_key", "c.*")
    patterns = trusted_patterns(context.select("pattern", "instance", "seed"))
    discovered = (
        context.where(~F.col("seed"))
        .join(patterns, "pattern")
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end"))).alias("more"))
    )
    return (
        scanned.select("doc_id", "text_key", "base")
        .join(stored(discovered, "pii-found"), ["doc_id", "text_key"], "left")
        .select("doc_id", "text_key", "base", F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))).alias("spans"))
    )


def masked(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind that starts
    first.  Other columns stay, but for ``n_chars``, the text's new length.
    """
    spans = stored(find(documents).where(F.size("spans") > 0).select("doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"]), "pii-spans")

    def replaced(texts: pa.Array, all_spans: pa.Array) -> list[str | None]:
        out = []
        for text, own in zip(texts.to_pylist(), all_spans.to_pylist()):
            if text is None or not own:
                out.append(text)
                continue
            parts, done = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in own):
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out.append("".join(parts) + text[done:])
        return out

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(replaced(batch.column("text"), batch.column("spans")), pa.string())], ["row", "clean"]
            )

    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    joined = (
        documents.select(row.alias("row"), "text", F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
        .join(spans.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "spans"), ["id", "key"], "left")
        .select("row", "text", "spans")
    )
    clean = joined.mapInArrow(run, joined.select("row", F.col("text").alias("clean")).schema)
    fields = {c: F.col(f"row.`{c}`") for c in documents.columns if c != "text"} | {"text": F.col("clean")}
    if "n_chars" in fields:
        fields["n_chars"] = F.coalesce(F.char_length("clean"), F.lit(0)).cast(documents.schema["n_chars"].dataType)
    return clean.select(*(fields[c].alias(c) for c in documents.columns))


def counted(spans: str, kind: int) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: str, names: tuple[str, ...] = KINDS) -> Column:
    """Spans as text, kind:start:end with commas between."""
    kinds = F.array(*(F.lit(n) for n in names))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document under ``root``: counts, a digest of the
    spans found by form, and all spans."""
    found = find(read(spark, root, "documents"))
    counts = [counted("base", k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
