"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams (one to three
characters, words padded with a space) in order.  A text gets the language
whose profile is nearest by out-of-place distance: the sum, over the text's
own most frequent n-grams, of how far each is from its place in the profile,
or the longest distance when it is not there.

A null text, or one without a letter, is ``und`` with score 0.  Equal
distances go to the first language by name.  With no labelled text every
document is ``und``.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ribbon.llm.common import labelled_sample, read
from ribbon.llm.text import Texts, chunks

PROFILE_LENGTH = 400
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"


_cache: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    if "letters" not in _cache:
        _cache["letters"] = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _cache["letters"]


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row << 32 | n-gram hash) of every n-gram occurrence, sorted runs as
    (key, count), and which rows have a letter."""
    joined = bytearray()
    ends = texts.offsets.tolist()
    data = texts.data.tobytes()
    for a, b in zip(ends, ends[1:]):
        joined += data[a:b]
        joined += b"\n\x00"
    points = np.frombuffer(joined.decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
    # A NUL inside a text must not count as its end.
    stops = points == 0
    if stops.sum() != len(texts):
        points = np.frombuffer(
            "\n\x00".join([data[a:b].decode("utf-8", "replace").replace("\x00", " ").lower() for a, b in zip(ends, ends[1:])] + [""]).encode("utf-32-le"), np.uint32
        )
        stops = points == 0
    row = np.cumsum(stops) - stops
    letter = _letters()[points]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # one space after each word
    code = np.where(letter, points, 32)[kept].astype(np.uint64)
    row, letter = row[kept].astype(np.uint64), letter[kept]
    spread = np.uint64(0x9E3779B97F4A7C15)
    before = np.empty_like(code)  # the character before, a space at a text's start
    if len(code):
        before[0], before[1:] = 32, np.where(row[1:] == row[:-1], code[:-1], 32)
    after = np.roll(code, -1)
    two, three = before << np.uint64(21) | code, before << np.uint64(42) | code << np.uint64(21) | after
    parts = []
    for number, grams, real in ((1, code, letter), (2, two, letter | (before != 32)), (3, three, letter)):
        parts.append(row[real] << np.uint64(32) | (grams[real] * np.uint64(4) + np.uint64(number)) * spread >> np.uint64(32))
    keys = np.sort(np.concatenate(parts))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    has_letter = np.bincount(row[letter].astype(np.int64), minlength=len(texts)) > 0
    return keys[first], count, has_letter


def top_ranks(keys: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and place of each row's most frequent n-grams."""
    most = np.uint64((1 << 20) - 1)
    rare = most - np.minimum(count.astype(np.uint64), most)
    ordered = np.sort(keys >> np.uint64(32) << np.uint64(52) | rare << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
    row = (ordered >> np.uint64(52)).astype(np.int64)
    start = np.searchsorted(row, np.arange(row[-1] + 1 if len(row) else 0))
    place = np.arange(len(row)) - start[row] if len(row) else row
    kept = place < length
    return row[kept], (ordered & np.uint64(0xFFFFFFFF))[kept], place[kept]


def _gram_counts(batches):
    """Counts of n-grams per language, combined over each batch."""
    for batch in batches:
        languages = np.asarray(batch.column("lang").to_pylist(), object)
        for texts in chunks(batch.column("text")):
            keys, count, _ = ngrams(texts)
            own = languages[texts.first : texts.first + len(texts)][(keys >> np.uint64(32)).astype(np.int64)]
            grams = keys & np.uint64(0xFFFFFFFF)
            for language in set(own):
                of = own == language
                distinct, at = np.unique(grams[of], return_inverse=True)
                total = np.bincount(at, count[of]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(distinct)), pa.array(distinct.astype(np.int64)), pa.array(total)], ["lang", "gram", "n"]
                )


def profiles(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams in order, from at most
    ``per_language`` labelled documents of each."""
    sample = labelled_sample(documents, "doc_id", "lang", per_language).select("doc_id")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        documents.select("doc_id", "text", "lang")
        .join(F.broadcast(sample), "doc_id")
        .where(F.col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(by_count))
        .where(F.col("place") <= length)
        .toPandas()
        .sort_values(["lang", "place"])
    )
    return {language: own["gram"].to_numpy(np.uint64) for language, own in rows.groupby("lang")}


def identify(documents: DataFrame, known: dict[str, np.ndarray], length: int = PROFILE_LENGTH) -> DataFrame:
    """The nearest language of every whole text, with a score from 0 to 1."""
    names = sorted(known)
    tables = []
    for name in names:
        order = np.argsort(known[name])
        tables.append((known[name][order], order))

    def run(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                keys, count, has_letter = ngrams(texts)
                row, gram, place = top_ranks(keys, count, length)
                used = np.maximum(np.bincount(row, minlength=len(texts)), 1)
                distance = np.full((max(len(names), 1), len(texts)), np.inf)
                for k, (ordered, rank) in enumerate(tables):
                    at = np.minimum(np.searchsorted(ordered, gram), len(ordered) - 1)
                    apart = np.where(ordered[at] == gram, np.abs(rank[at] - place), length)
                    distance[k] = np.bincount(row, apart, len(texts)) / (used * length)
                best = distance.argmin(axis=0)
                known_row = has_letter & (len(names) > 0)
                language = [names[b] if ok else UNDETERMINED for b, ok in zip(best, known_row)]
                score = np.where(known_row, 1 - np.minimum(distance.min(axis=0), 1), 0.0)
                ids = batch.column("doc_id")[texts.first : texts.first + len(texts)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(language), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document under ``root``.

    A quarter of the documents, chosen by a checksum of their id, is held out
    of the profiles so that accuracy can be measured on it.
    """
    documents = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(documents, profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
