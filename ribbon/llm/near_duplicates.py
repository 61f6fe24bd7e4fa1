"""Near duplicates: a join of documents by the Jaccard similarity of their word n-grams.

Documents and their distinct n-grams form a sparse incidence matrix, and the
overlap of two documents is an entry of its product with its own transpose.
Only entries that can reach the similarity are computed:

1. N-grams are ordered from rare to common.  Two similar documents must share
   one of the first few of them, by a bound that follows from their sizes, so
   these columns alone say which entries are worth computing.
2. Documents with the same set of n-grams are one row of the matrix.
3. Each row is first multiplied with one hub, the most central row that it
   shares a column with.  That joins nearly all members of a large group
   without forming its pairs.
4. Then all remaining entries between rows that are not yet joined are
   computed, but for those that the rows' signatures rule out: the number of
   bits in which two signatures differ is never above the number of n-grams
   that only one of the rows has.  No link between two groups can be missed.

Words are separated by ASCII white space and A-Z count as a-z.  A text with
fewer words than an n-gram is one n-gram; null texts and texts without words
have none and are linked with nothing.  Repeated rows are linked.  N-grams are
compared by 48-bit hashes, sets by 57-bit ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import prepare, read, stored
from ribbon.llm.groups import BITS, SIGNATURE, Side, incidence, linked_groups, packed, signatures, similar, unpacked, with_components
from ribbon.llm.text import Lookup, chunks, mix

WIDTH = 4
PERCENT = 85  # similarity from which two documents are linked
THIN = 4  # of the n-grams that a batch of texts has once, one in so many is counted, so many times
COMMON = 4  # n-grams in fewer than about 2 ** COMMON texts count as rare
TABLE = 1_000_000  # most entries of the table of common n-grams, 9 bytes each
BLOCK = 4_000_000  # counted n-grams per block of columns
KEY = (1 << 52) - 1  # bits of an n-gram's place in the order: its level and its hash


def common_ngrams(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that many texts have, and a level from 1 to 15 for how many.

    The table only decides the order of n-grams, never a result, so the number
    of texts is an estimate.  If there are more n-grams than fit, the least
    common ones count as rare.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    block_width = np.uint64((1 << BITS) // (1 + size // (6 * THIN) // BLOCK) + 1)

    def cut(batches):
        for batch in batches:
            ordered = np.sort(np.concatenate([np.zeros(0, np.uint64), *(incidence(t, width)[1] for t in chunks(batch.column("text")))]))
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
            grams, number = ordered[first], np.diff(np.append(first, len(ordered)))
            # Every batch picks others of the n-grams that it has once.
            keep = (number > 1) | (mix(grams + mix(ordered.sum(dtype=np.uint64))) % np.uint64(THIN) == 0)
            grams, number = grams[keep], np.where(number > 1, number, THIN)[keep]
            block = (grams // block_width).astype(np.int64)
            blocks, first = np.unique(block, return_index=True)
            ends = [*first[1:], len(grams)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(blocks),
                    pa.array([packed(grams[a:b]) for a, b in zip(first, ends)], pa.binary()),
                    pa.array([number[a:b].astype("<u4").tobytes() for a, b in zip(first, ends)], pa.binary()),
                ],
                ["block", "grams", "number"],
            )

    def add(table: pa.Table) -> pa.Table:
        grams = unpacked(b"".join(table.column("grams").to_pylist()))
        number = np.frombuffer(b"".join(table.column("number").to_pylist()), "<u4").astype(np.int64)
        order = np.argsort(grams)
        grams, number = grams[order], number[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        level = np.log2(np.add.reduceat(number, first)).astype(np.int32)
        keep = level >= COMMON
        return pa.table({"gram": grams[first][keep].astype(np.int64), "level": level[keep]})

    counted = stored(
        documents.select("text").mapInArrow(cut, "block long, grams binary, number binary").groupBy("block").applyInArrow(add, "gram long, level int"),
        "common-ngrams",
    )
    levels = sorted(((r["level"], r["count"]) for r in counted.groupBy("level").count().collect()), reverse=True)
    least, total = 64, 0
    for level, n in levels:
        total += n
        if total > TABLE:
            break
        least = level
    table = counted.where(F.col("level") >= least).toPandas().sort_values("gram")
    return table["gram"].to_numpy(np.uint64) << np.uint64(64 - BITS), np.minimum(table["level"].to_numpy(np.uint8) - (COMMON - 1), 15).astype(np.uint8)


def measured(documents: DataFrame, common: Broadcast, width: int, percent: int) -> DataFrame:
    """doc_id, text_key, n (number of n-grams), id of their set (null without any),
    signature, and ``first``: the n-grams, in order, that a similar document may
    have first in common.  Where a task meets a set again, ``first`` is empty.

    The id begins with the share of rare n-grams, so that the smallest id of a
    group of similar texts is a central one.
    """

    def run(batches):
        table, maybe, levels = common.value
        lookup = Lookup(table, maybe)
        seen: set[int] = set()
        for batch in batches:
            for texts in chunks(batch.column("text")):
                row, grams = incidence(texts, width)
                level = np.zeros(len(grams), np.uint64)
                at, place = lookup.find(grams << np.uint64(64 - BITS))
                level[at] = levels[place]
                size = np.bincount(row, minlength=len(texts))
                total = np.zeros(len(texts), np.uint64)
                np.add.at(total, row, mix(grams + np.uint64(1)))
                rare = np.bincount(row[level == 0], minlength=len(texts))
                share = np.minimum(rare * 64 // np.maximum(size, 1), 63).astype(np.uint64)
                ids = (share << np.uint64(57) | mix(total + size.astype(np.uint64)) >> np.uint64(7)).view(np.int64)

                new = np.zeros(len(texts), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= np.array([i not in seen for i in ids.tolist()], bool)
                seen.update(ids.tolist())
                order = np.sort(row.astype(np.uint64) << np.uint64(52) | level << np.uint64(BITS) | grams)
                taken = np.where(new & (size > 0), size - -(-percent * size // 100) + 1, 0)
                keep = np.arange(len(row)) - (np.cumsum(size) - size)[row] < taken[row]
                first = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)),
                    pa.array((order[keep] & np.uint64(KEY)).view(np.int64)),
                )
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(size), pa.array(ids, mask=size == 0), *signatures(row, grams, len(texts)), first],
                    ["doc_id", "text_key", "n", "id", *SIGNATURE, "first"],
                )

    return documents.mapInArrow(run, f"doc_id long, text_key long, n long, id long, {', '.join(f'{s} long' for s in SIGNATURE)}, first array<long>")


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, text_key, n_shingles,
    ``group`` (null for texts without words) and component_id, the smallest
    doc_id that links lead to."""
    prepare(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    grams, levels = common_ngrams(documents, width)
    common = documents.sparkSession.sparkContext.broadcast((grams, Lookup(grams).maybe, levels))
    rows = stored(measured(documents, common, width, percent), "sizes")
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    marks = stored(rows.where(F.col("id").isNotNull()).groupBy("id").agg(one, *(F.first(c).alias(c) for c in ("n", *SIGNATURE))), "marks")

    # Columns that at least two different rows have, with the most central of these rows.
    columns = rows.select("id", F.posexplode("first").alias("place", "key"))
    shared = columns.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where(F.col("hub") != F.col("last"))
    shared = stored(columns.join(shared.drop("last"), "key"), "columns")

    def in_reach(a: Side, b: Side):
        """No more n-grams can be shared than follow on the first shared one."""
        return (100 + percent) * F.least(a("n") - a("place"), b("n") - b("place")) >= percent * (a("n") + b("n"))

    groups = linked_groups(shared.withColumn("order", F.col("hub")), marks, percent, lambda pairs: similar(pairs, documents, marks, width, percent), in_reach)
    found = with_components(rows, groups)
    common.destroy()
    return found


def one_of_each(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents, unchanged, with one of each group of near duplicates: that
    with the smallest doc_id.  Texts without words all stay."""
    found = near_duplicates(documents, width, percent)
    kept = found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("k")).select("k.*")
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    keyed = documents.select(row, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]").alias("words"))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["text_key"] == kept["text_key"])
    chosen = keyed.where("words").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return chosen.unionByName(keyed.where("not words")).select("row.*")


def ngram_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document under ``root``."""
    return near_duplicates(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
