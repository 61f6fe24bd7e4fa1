"""Text quality: plain counts with fixed limits, and a learned verdict.

The classifier is a logistic regression over hashed word, word-pair and
character-trigram frequencies.  It is fitted on a bounded sample of rows
labelled good (1) or bad (0), its scores are turned into probabilities on
rows kept out of the fit, and every text is then scored in Arrow batches.

Null and empty texts have no words and fail the word limit.  Repeated rows
are scored alike.  If no text of
one class is labelled, a warning says so and only the plain limits decide.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import labelled_sample, read
from ribbon.llm.text import (
    NOT_NEWLINE,
    NOT_SPACE,
    Spans,
    Texts,
    byte_class,
    chunks,
    repeated,
    mix,
    span_hash,
    spans,
    windows,
)

BUCKETS = 2048  # per family of features
FAMILIES = 3
SYMBOLS = byte_class(b"#*$%&|<>")
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_PROBABILITY = 0.5
SAMPLE_PER_LABEL = 2000

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, probability double, kept boolean"
)


def _in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def counts(texts: Texts, words: Spans, hashes: np.ndarray, prefix: np.ndarray) -> dict[str, np.ndarray]:
    n = len(texts)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    lines = spans(texts, NOT_NEWLINE)
    word_at = np.concatenate([[0], np.cumsum(NOT_SPACE[texts.data])])
    filled = word_at[lines.end] > word_at[lines.start]
    line_row = lines.row[filled]
    line_keys = np.unique(_in_row(line_row, span_hash(prefix, lines.start[filled], lines.end[filled])), return_index=True)[1]
    triples, at = windows(words.row, hashes, 3)
    twice = at[repeated(_in_row(words.row[at], triples))]
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[twice + i] = True
    return {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": np.bincount(words.row, characters[words.end] - characters[words.start], n).astype(np.int64),
        "n_symbols": texts.total(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_row, minlength=n) - np.bincount(line_row[line_keys], minlength=n),
        "n_repeat_words": np.bincount(words.row[covered], minlength=n),
    }


def features(texts: Texts, words: Spans, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and buckets of each feature family."""
    shift = np.uint64(64 - 11)
    pairs, at = windows(words.row, hashes, 2)
    byte = texts.data.astype(np.uint32)
    trigrams = (byte[:-2] | byte[1:-1] << 8 | byte[2:] << 16) * np.uint32(2654435761) >> np.uint32(32 - 11)
    rows = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    within = rows[:-2] == rows[2:]
    return [
        (words.row, (hashes >> shift).astype(np.int64)),
        (words.row[at], (pairs >> shift).astype(np.int64)),
        (rows[:-2][within], trigrams[within].astype(np.int64)),
    ]


@dataclass
class Classifier:
    """Weights per family and bucket, and the line that calibrates the score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, families: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        total = np.full(n, self.bias)
        for weights, (row, bucket) in zip(self.weights, families):
            total += np.bincount(row, weights[bucket], n) / np.maximum(np.bincount(row, minlength=n), 1)
        return total

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _descend(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with per-weight step sizes."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed, power = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y) * weight
        slope = x.T @ error + decay * w
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        w -= rate * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        b -= 0.5 * float(error.sum())
    return w, b


def fit(x: np.ndarray, y: np.ndarray) -> Classifier | None:
    """Fit on four fifths of the rows and calibrate on the rest.

    With fewer than five rows of a class all rows serve for both.
    """
    fewest = min((y == 1).sum(), (y == 0).sum())
    if not fewest:
        warnings.warn("Quality can't be learned: there are no labelled texts with words of one class. Only the plain limits decide.", stacklevel=2)
        return None
    x = x.astype(np.float32)
    y = y.astype(np.float32)
    aside = np.zeros(len(y), bool)
    for value in (0, 1):
        aside[np.flatnonzero(y == value)[::5]] = fewest >= 5
    balance = np.where(y == 1, 0.5 / (y[~aside] == 1).sum(), 0.5 / (y[~aside] == 0).sum()).astype(np.float32)
    w, b = _descend(x[~aside], y[~aside], balance[~aside], 200, 0.3, 1e-5)
    if fewest < 5:
        aside[:] = True
    score = (x[aside] @ w + b)[:, None].astype(np.float32)
    scale = float(np.abs(score).mean()) or 1.0
    even = np.where(y[aside] == 1, 0.5 / (y[aside] == 1).sum(), 0.5 / (y[aside] == 0).sum()).astype(np.float32)
    slope, shift = _descend(score / scale, y[aside], even, 200, 0.05, 1e-3)
    return Classifier(w.reshape(FAMILIES, BUCKETS).astype(np.float64), b, max(float(slope[0]), 1e-3) / scale, shift)


def _frequencies(batches):
    for batch in batches:
        for texts in chunks(batch.column("text")):
            words = spans(texts, NOT_SPACE)
            hashes = span_hash(texts.prefix_hash(), words.start, words.end)
            table = np.zeros((len(texts), FAMILIES, BUCKETS), np.float32)
            for k, (row, bucket) in enumerate(features(texts, words, hashes)):
                np.add.at(table[:, k], (row, bucket), 1)
            table /= np.maximum(table.sum(axis=2, keepdims=True), 1)
            rows = slice(texts.first, texts.first + len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label")[rows], pa.array([t.tobytes() for t in table.astype(np.float16)], pa.binary())],
                ["label", "x"],
            )


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Classifier | None:
    """Fit on at most ``per_label`` labelled documents of each class."""
    sample = labelled_sample(labels.where(F.col("quality").isin(0, 1)), "doc_id", "quality", per_label)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", F.col("quality").cast("int").alias("label"))
        .mapInArrow(_frequencies, "label int, x binary")
        .toArrow()
    )
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(len(rows), -1)
    y = rows["label"].to_numpy()
    order = np.lexsort((x[:, :64].sum(axis=1), y))  # the same fit in whatever order tasks end
    return fit(x[order], y[order])


def assess(
    documents: DataFrame,
    classifier: Classifier | None,
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Counts, limits and verdict of every document, in one pass without a shuffle."""

    def run(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                words = spans(texts, NOT_SPACE)
                prefix = texts.prefix_hash()
                hashes = span_hash(prefix, words.start, words.end)
                found = counts(texts, words, hashes, prefix)
                failed = (found["n_words"] < min_words) | (found["n_repeat_words"] > max_repeated * found["n_words"])
                if classifier is None:
                    probability = np.ones(len(texts))
                else:
                    probability = classifier.probability(classifier.score(features(texts, words, hashes), len(texts)))
                ids = batch.column("doc_id")[texts.first : texts.first + len(texts)]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(v, pa.int64()) for v in found.values()), pa.array(failed), pa.array(probability), pa.array(~failed & (probability >= min_probability))],
                    ["doc_id", *found, "base_failed", "probability", "kept"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document under ``root``."""
    documents = read(spark, root, "documents")
    return assess(documents, train(documents, read(spark, root, "labels")))
