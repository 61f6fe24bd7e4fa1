"""Near duplicates by SetSketch registers.

Every distinct n-gram draws one exponential variate per register, and a
register keeps the smallest of its variates, truncated to exponentially spaced
levels that fit in a byte.  So a sketch is as small for a long text as for a
short one, the sketch of a union is the maximum of its parts' registers, and
two sets agree in a register about as often as an n-gram of theirs is in both.

Registers are taken in bands of four.  Two documents that agree in a band are
candidates.  Their similarity is then estimated from all registers at once,
by the likelihood of how many are larger, smaller and equal given both sizes,
and pairs that may reach the threshold are compared on their whole sets.  A
link at the threshold itself is missed with a probability below 10 ** -8.

Words are separated by ASCII white space and A-Z count as a-z.  A text with
fewer words than an n-gram is one n-gram; null texts and texts without words
have none and are linked with nothing.  Very long texts are read whole, and
repeated rows are linked.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import prepare, read, stored
from ribbon.llm.groups import SIGNATURE, incidence, linked_groups, signatures, similar, with_components
from ribbon.llm.text import chunks, mix

WIDTH = 3
PERCENT = 85  # similarity from which two documents are linked
REGISTERS = 127  # a prime, so that any step visits every register
BASE = 1.1  # ratio of neighbouring levels
RATE = 20.0  # of the exponential variates; keeps the registers of a single n-gram above level 0
WORDS = [f"r{k}" for k in range((REGISTERS + 7) // 8)]  # columns of eight registers each
BANDS = REGISTERS // 4
DOUBT = 20.0  # a pair goes when its estimate is e ** DOUBT times likelier than the threshold


def registers(row: np.ndarray, grams: np.ndarray, rows: int) -> np.ndarray:
    """The registers of every row's set of n-grams, as a matrix of bytes.

    An n-gram's variates are drawn in ascending order, each for a register
    that it has not visited.  It stops as soon as they pass the largest value
    of its row's registers, so that a long text costs little more than one
    draw per n-gram.
    """
    seed = mix(grams + np.uint64(0x632BE59BD9B4E019))
    place = (seed % np.uint64(REGISTERS)).astype(np.int64)
    step = (mix(seed) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    value = np.zeros(len(grams))
    least = np.full((rows, REGISTERS), np.inf)
    for drawn in range(REGISTERS):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((seed >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        value = value - np.log(uniform) / (RATE * (REGISTERS - drawn))
        np.minimum.at(least.reshape(-1), row * REGISTERS + place, value)
        on = value < least.max(axis=1)[row]
        if not on.any():
            break
        row, seed, step, value = row[on], seed[on], step[on], value[on]
        place = (place[on] + step) % REGISTERS
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least) / math.log(BASE)), 0, 255).astype(np.uint8)


def differing(share: np.ndarray | float) -> np.ndarray | float:
    """How likely one set's register is above the other's, if that share of their n-grams is its own."""
    return -np.log(1 - share * (BASE - 1) / BASE) / math.log(BASE)


def joint_estimate(n: np.ndarray, m: np.ndarray, above: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, object]:
    """The likeliest similarity of sets of n and m elements, given how many
    registers of the first are above and below those of the second; and the
    logarithm of a similarity's likelihood, as a function."""
    u, v = n / (n + m), m / (n + m)

    def likelihood(similarity):
        more, less = differing(np.maximum(u - v * similarity, 0)), differing(np.maximum(v - u * similarity, 0))
        tiny = 1e-300
        return above * np.log(more + tiny) + below * np.log(less + tiny) + (REGISTERS - above - below) * np.log(np.maximum(1 - more - less, tiny))

    low, high = np.zeros(len(n)), np.minimum(u / v, v / u)
    for _ in range(40):
        third = (high - low) / 3
        left = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2, likelihood


def sketched(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, text_key, n (number of n-grams), id (of their set, null without any), registers and signature."""

    def run(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                row, grams = incidence(texts, width)
                n = np.bincount(row, minlength=len(texts))
                total = np.zeros(len(texts), np.uint64)
                np.add.at(total, row, mix(grams + np.uint64(1)))
                padded = np.zeros((len(texts), 8 * len(WORDS)), np.uint8)
                padded[:, :REGISTERS] = registers(row, grams, len(texts))
                part = batch.slice(texts.first, len(texts))
                ids = pa.array(mix(total + n.astype(np.uint64)).view(np.int64), mask=n == 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(n), ids, *(pa.array(w) for w in padded.view(np.int64).T.copy()), *signatures(row, grams, len(texts))],
                    ["doc_id", "text_key", "n", "id", *WORDS, *SIGNATURE],
                )

    return documents.mapInArrow(run, f"doc_id long, text_key long, n long, id long, {', '.join(f'{w} long' for w in WORDS + SIGNATURE)}")


def banded(marks: DataFrame) -> DataFrame:
    """key, id and hub of every band that rows with different sets agree in.

    The hub is the row that shares its bands with most others, a central one of its group.
    """
    halves = [F.shiftrightunsigned(F.col(w), s).bitwiseAND(F.lit(0xFFFFFFFF)) for w in WORDS for s in (0, 32)]
    keys = F.array(*(F.xxhash64(F.lit(k), half) for k, half in enumerate(halves[:BANDS])))
    bands = marks.select("id", F.explode(keys).alias("key"))
    shared = bands.join(bands.groupBy("key").count().where(F.col("count") > 1), "key")
    shared = stored(shared.select("key", "id", "count"), "bands")
    reach = shared.groupBy("id").agg((-F.sum("count")).alias("reach"))
    hubs = shared.join(reach, "id").groupBy("key").agg(F.min(F.struct("reach", "id")).alias("hub"))
    return stored(shared.join(hubs, "key").select("key", "id", F.col("hub.id").alias("hub"), F.col("hub.reach").alias("order")), "bands")


def near_duplicate_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, text_key, n_shingles,
    ``group`` (null for texts without words) and component_id, the smallest
    doc_id that links lead to."""
    prepare(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(sketched(documents, width), "sketches")
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    marks = stored(sketches.where(F.col("id").isNotNull()).groupBy("id").agg(one, *(F.first(c).alias(c) for c in ("n", *WORDS, *SIGNATURE))), "marks")

    def likely(batches):
        for batch in batches:
            a, b = (np.stack([batch.column(f"{s}_{w}").to_numpy() for w in WORDS], axis=1).view(np.uint8).astype(np.int16) for s in "ab")
            n, m = (batch.column(f"{s}_n").to_numpy().astype(float) for s in "ab")
            estimate, likelihood = joint_estimate(n, m, (a > b).sum(axis=1), (a < b).sum(axis=1))
            bound = np.minimum(percent / 100, np.minimum(n / m, m / n))
            keep = (estimate >= bound) | (likelihood(estimate) - likelihood(bound) < DOUBT)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def confirm(pairs: DataFrame) -> DataFrame:
        for node in "ab":
            pairs = pairs.join(marks.select(F.col("id").alias(node), *(F.col(c).alias(f"{node}_{c}") for c in ("n", *WORDS))), node)
        return similar(pairs.mapInArrow(likely, "a long, b long"), documents, marks, width, percent)

    return with_components(sketches, linked_groups(banded(marks), marks, percent, confirm))


def near_duplicate_sets(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document under ``root``, and whether it stays."""
    found = near_duplicate_groups(read(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
