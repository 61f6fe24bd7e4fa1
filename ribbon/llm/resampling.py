"""Importance resampling: draw the documents that look most like a target corpus.

Texts are bags of hashed n-grams.  A bucket that is more frequent in the
target than in the documents has a gain above zero, a document's weight is the
mean gain of its features, and the draw adds Gumbel noise of the document's
own to the weight, which samples without replacement by importance.

Buckets are CRC-32 checksums.  Each task takes the distinct features of about
a megabyte of text, lays those of equal length out as the rows of one byte
matrix, and updates the checksums of all rows column by column; the buckets
are then scattered back to every occurrence.  A feature longer than ``BLOCK``
is several rows, whose checksums are joined afterwards.

Words are runs of ASCII letters, digits and non-ASCII characters in lower case
(A-Z alone are folded).  Null and empty texts have no features and weight 0,
and very long texts are read whole.  Every row is weighed, repeated ones too;
rows that are equal in doc_id and score get neighbouring ranks in any order.
A null doc_id has the noise of an empty id and comes first among ties.  An
empty target gives all its buckets a count of 0; an empty ``documents`` table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ribbon.llm.common import prepare, read, stored
from ribbon.llm.text import ALPHANUMERIC, Texts, chunks, span_hash, spans

BUCKETS = 10_000
SEED = 2024
BLOCK = 256  # longest row of a checksum matrix
MIN_WORDS = 20  # shorter documents are never drawn
PERCENT = 10  # drawn, of those that are long enough


def byte_steps() -> np.ndarray:
    """What each value of a checksum's low byte adds when it moves on by a byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


STEP = byte_steps()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def over_zeros(checksums: np.ndarray, number: int) -> np.ndarray:
    """Checksums moved on over ``number`` zero bytes."""
    for _ in range(number):
        checksums = STEP[checksums & 255] ^ checksums >> np.uint32(8)
    return checksums


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``data``."""
    length = end - start
    found = np.zeros(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes, np.split(order, first[1:])):
        if size > BLOCK:
            break
        matrix = data[start[rows] + np.arange(size)[:, None]]
        checksum = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            checksum = STEP[(checksum ^ column) & 255] ^ checksum >> np.uint32(8)
        found[rows] = ~checksum
    long = np.flatnonzero(length > BLOCK)
    if len(long):
        bits = over_zeros(np.uint32(1) << np.arange(32, dtype=np.uint32), BLOCK).tolist()
        for at in long:
            cuts = np.append(start[at], np.arange(end[at] - (length[at] - 1) // BLOCK * BLOCK, end[at] + 1, BLOCK))
            whole = 0
            for part in crc32(data, cuts[:-1], cuts[1:]).tolist():
                moved = 0
                for bit, value in enumerate(bits):
                    moved ^= value * (whole >> bit & 1)
                whole = moved ^ part
            found[at] = whole
    return found


def features(texts: Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest`` words, and the words per row."""
    words = spans(texts, ALPHANUMERIC)
    size = words.end - words.start
    # The words one after the other, each with one space after it: a run of words is one span there.
    end = np.cumsum(size + 1) - 1
    line = np.full(int(size.sum()) + len(size), 32, np.uint8)
    line[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = LOWER[texts.data[ALPHANUMERIC[texts.data]]]
    rows, starts, ends = [], [], []
    for n in range(longest):
        last = np.flatnonzero(words.row[n:] == words.row[: max(0, len(words.row) - n)]) + n
        rows.append(words.row[last])
        starts.append(end[last - n] - size[last - n])
        ends.append(end[last])
    row, start, stop = np.concatenate(rows), np.concatenate(starts), np.concatenate(ends)
    hashes = span_hash(Texts(line, np.array([0, len(line)]), 0).prefix_hash(), start, stop)
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    bucket = (crc32(line, start[one], stop[one]) % np.uint32(buckets)).astype(np.int64)
    return row, bucket[which], np.bincount(words.row, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in chunks(batch.column("text")):
                total += np.bincount(features(part, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counted[bucket] = n
    return counted


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target."""
    more, less = float(target.sum() + len(target)), float(documents.sum() + len(documents))
    return np.array([math.floor(1000 * math.log((t + 1.0) * less / ((s + 1.0) * more))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """A thousandfold Gumbel variate that depends on the id and the seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weighed(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``documents`` (doc_id, text and others) with n_words, n_features, weight
    and score in place of ``text``."""
    prepare(documents.sparkSession)
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    others = [c for c in documents.columns if c != "text"]
    names = ["n_words", "n_features", "weight", "score"]

    def run(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                row, bucket, words = features(texts, longest, buckets)
                number = np.bincount(row, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, row, gain[bucket])
                weight = total // np.maximum(number, 1)
                part = batch.slice(texts.first, len(texts))
                score = weight + np.array([noise(i, seed) for i in part.column("doc_id").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([*part.select(others).columns, *(pa.array(x) for x in (words, number, weight, score))], [*others, *names])

    schema = documents.select(*(F.col(f"`{c}`") for c in others), *(F.lit(None).cast("long").alias(n) for n in names)).schema
    return documents.mapInArrow(run, schema)


def importance(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, **how) -> DataFrame:
    """Per document: doc_id, n_features, weight, score, and its rank if it is drawn.

    Scores are whole numbers within 100,000 of 0, because counts are below 2 ** 63
    and the noise is that of 32 bits.  So counting the documents of each score
    gives a small table with the rank at which each begins.  Only the drawn
    documents are then put in order, each score by itself; the noise spreads
    even equal texts over thousands of scores.
    """
    scores = stored(weighed(documents.select("doc_id", "text"), target, **how), "importance")
    counted = scores.where(F.col("n_words") >= min_words).groupBy("score").count()
    total = counted.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    drawn = percent * total // 100
    before = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    begins = counted.select("score", before.alias("before")).where(F.col("before") < drawn)
    placed = scores.join(F.broadcast(begins), "score", "left")
    in_reach = (F.col("n_words") >= min_words) & F.col("before").isNotNull()
    place = (F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("before")).cast("long")
    result = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.where(in_reach).select(*result, place.alias("place")).select(*result, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    return ranked.unionByName(placed.where(~in_reach).select(*result, F.lit(None).cast("long").alias("rank")))


def importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """How much every document under ``root`` looks like the benchmark, and the tenth drawn by it."""
    return importance(read(spark, root, "documents"), read(spark, root, "benchmark"))
