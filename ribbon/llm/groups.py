"""Groups of similar documents, from keys that any two similar ones share.

A large group is never turned into pairs.  Every row is first compared with
a few hubs alone, central rows that it shares keys with; that joins nearly all
members of a group.  Then rows are compared with those of other groups under the same
key, as far as their sizes and signatures allow them to be similar.
So no link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ribbon.llm.common import stored
from ribbon.llm.text import NOT_SPACE, Texts, chunks, span_hash, spans, windows
from ribbon.operators.components import linked_components

BITS = 48  # of an n-gram's hash
SIGNATURE = [f"s{k}" for k in range(8)]  # columns of 64 bits; each bit is the parity of the n-grams that fall on it

HUBS = 3  # hubs that a row is compared with before it is compared with other rows
NAMED = 500_000  # rows of 24 bytes that are sent to every task; more are joined by a shuffle

Side = Callable[[str], Column]


def incidence(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every row, as row numbers and hashes in order."""
    words = spans(texts, NOT_SPACE)
    hashes = span_hash(texts.prefix_hash(fold_case=True), words.start, words.end)
    number = np.bincount(words.row, minlength=len(texts))
    rows, grams = [], []
    for size in range(1, width + 1):
        if size == width:
            own, row = hashes, words.row
        else:
            short = number[words.row] == size
            own, row = hashes[short], words.row[short]
        joined, at = windows(row, own, size)
        rows.append(row[at])
        grams.append(joined)
    row = np.concatenate(rows).astype(np.uint64)
    packed = np.sort(row << np.uint64(BITS) | np.concatenate(grams) >> np.uint64(64 - BITS))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])[: len(packed)]]
    return (packed >> np.uint64(BITS)).astype(np.int64), packed & np.uint64((1 << BITS) - 1)


def packed(grams: np.ndarray) -> bytes:
    """Six bytes per hash."""
    return np.ascontiguousarray(grams.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, : BITS // 8].tobytes()


def unpacked(content: bytes) -> np.ndarray:
    out = np.zeros((len(content) * 8 // BITS, 8), np.uint8)
    out[:, : BITS // 8] = np.frombuffer(content, np.uint8).reshape(-1, BITS // 8)
    return out.view("<u8").ravel()


def signatures(row: np.ndarray, grams: np.ndarray, rows: int) -> list[pa.Array]:
    """The columns of ``SIGNATURE`` for every row's set of n-grams."""
    bits = 64 * len(SIGNATURE)
    odd = np.bincount(row * bits + (grams % np.uint64(bits)).astype(np.int64), minlength=bits * rows) & 1
    return [pa.array(s) for s in np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, len(SIGNATURE)).T.copy()]


def may_be_similar(a: Side, b: Side, percent: int) -> Column:
    """Whether sizes and signatures allow the similarity.

    Signatures never differ in more bits than there are n-grams that only one
    of the rows has, so no similar pair is turned away.
    """
    differ = sum((F.bit_count(a(s).bitwiseXOR(b(s))) for s in SIGNATURE), F.lit(0)).cast("long")
    return comparable(a, b, percent) & ((100 + percent) * differ <= (100 - percent) * (a("n") + b("n")))


def comparable(a: Side, b: Side, percent: int) -> Column:
    """Whether two sets of sizes ``n`` can reach the similarity."""
    return 100 * F.least(a("n"), b("n")) >= percent * F.greatest(a("n"), b("n"))


def similar(pairs: DataFrame, documents: DataFrame, marks: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of rows whose whole sets of n-grams reach the similarity.

    Only rows that a pair names are read again, one document for each.
    """
    pairs = stored(pairs, "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    named = stored(named.join(marks, "id").select("id", F.col("one.doc_id").alias("_doc"), F.col("one.text_key").alias("_key")), "named")

    def sets(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                row, grams = incidence(texts, width)
                parts = np.split(grams, np.searchsorted(row, np.arange(1, len(texts))))
                ids = batch.column("id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array([packed(p) for p in parts], pa.binary())], ["id", "grams"])

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                x, y = unpacked(a.as_py()), unpacked(b.as_py())
                both = np.sort(np.concatenate([x, y]), kind="stable")
                overlap = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    if named.count() <= NAMED:
        named = F.broadcast(named)
    same = documents["doc_id"].eqNullSafe(named["_doc"]) & (documents["text_key"] == named["_key"])
    rows = documents.join(named, same).select("id", "text").mapInArrow(sets, "id long, grams binary").dropDuplicates(["id"])
    left = rows.select(F.col("id").alias("a"), F.col("grams").alias("left"))
    right = rows.select(F.col("id").alias("b"), F.col("grams").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def linked_groups(
    entries: DataFrame,
    marks: DataFrame,
    percent: int,
    confirm: Callable[[DataFrame], DataFrame],
    under_key: Callable[[Side, Side], Column] = lambda a, b: F.lit(True),
) -> DataFrame:
    """Components of similar rows: ``node`` and ``component``, for linked rows alone.

    ``entries`` has key, id, the key's hub, the hub's order (the least is the
    most central) and what ``under_key`` compares, which may not turn a similar
    pair away.  ``marks`` has id, n and the signature of every row.
    ``confirm`` decides about the pairs (a, b) that are left.
    """
    compared = ["n", *SIGNATURE]
    marks = marks.select("id", *compared)

    def side(prefix: str) -> Side:
        return lambda name: F.col(prefix + name)

    def marked(pairs: DataFrame, node: str) -> DataFrame:
        return pairs.join(marks.select(F.col("id").alias(node), *(F.col(c).alias(f"{node}_{c}") for c in compared)), node)

    def with_group(frame: DataFrame, node: str, group: str) -> DataFrame:
        names = joined.select(F.col("node").alias(node), F.col("component").alias(group))
        return frame.join(names, node, "left").withColumn(group, F.coalesce(group, node))

    # Each round compares every row with one hub more, as long as it shares a key with one of another group.
    grouped = entries.withColumns({"own": F.col("id"), "main": F.col("hub")})
    links = tried = None
    for _ in range(HUBS):
        left = grouped.where(F.col("own") != F.col("main")).select(F.col("id").alias("a"), F.col("hub").alias("b"), "order")
        if tried is not None:
            left = left.join(tried, ["a", "b"], "left_anti")
        to_hub = stored(left.groupBy("a").agg(F.min_by("b", "order").alias("b")), "to-hub")
        if tried is not None and to_hub.isEmpty():
            break
        tried = to_hub if tried is None else tried.unionByName(to_hub)
        found = stored(confirm(marked(marked(to_hub, "a"), "b").where(may_be_similar(side("a_"), side("b_"), percent)).select("a", "b")), "links")
        links = found if links is None else links.unionByName(found)
        joined = stored(linked_components(links), "joined")
        grouped = with_group(with_group(entries, "id", "own"), "hub", "main")

    # Rows that are not in their key's main group, against all rows of the key in other groups.
    grouped = stored(grouped.drop("hub", "order"), "grouped")
    apart = grouped.where(F.col("own") != F.col("main")).select("key").distinct()
    rows = stored(grouped.join(apart, "key", "left_semi").join(marks, "id"), "apart")
    others = rows.where(F.col("own") != F.col("main")).drop("main")
    others = others.select("key", *(F.col(c).alias(f"_{c}") for c in others.columns if c != "key"))
    a, b = side(""), side("_")
    rest = (
        others.join(rows, "key")
        .where((F.col("own") != F.col("_own")) & under_key(a, b) & may_be_similar(a, b, percent))
        .select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b"))
        .distinct()
    )
    more = stored(confirm(rest), "links")
    return linked_components(links.unionByName(more))


def with_components(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text_key, n, id): doc_id, text_key,
    n_shingles, ``group`` (null without n-grams) and component_id, the smallest
    doc_id of the group."""
    named = documents.join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = stored(named.select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("group")), "groups")
    least = named.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select("doc_id", "text_key", "n_shingles", "group", F.coalesce("least", "doc_id").alias("component_id"))
