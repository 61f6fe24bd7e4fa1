"""Importance resampling against a plain version written with dictionaries."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ribbon.llm.resampling import crc32, importance
from tests.llm.corpus import ODD

SCHEMA = "doc_id long, text string, score string"


def plain(documents, target, longest=1, buckets=10_000, percent=10):
    def buckets_of(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r) % buckets for r in runs]

    read = {i: buckets_of(text) for i, text, *_ in documents}
    source = Counter(b for _, found in read.values() for b in found)
    wanted = Counter(b for _, text in target for b in buckets_of(text)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = {}
    for i, (words, found) in read.items():
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long_enough = sorted((-score, i) for i, (words, _, _, score) in rows.items() if words >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(long_enough[: percent * len(long_enough) // 100])}
    return {i: (n, weight, score, rank.get(i)) for i, (_, n, weight, score) in rows.items()}


def corpus():
    """Made-up texts, a third of them copies, with odd rows."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "Ünder", "wörter", "日本", *(f"w{i}" for i in range(400))]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [texts[0] + " " + " ".join(words[:30])] * 200 + ODD + ["ab1" * 3000 + " tail"]
    return [(i, t, "kept") for i, t in enumerate(texts)], [(i, " ".join(rng.choices(words[:50], k=30))) for i in range(20)] + [(99, None)]


def test_equals_the_plain_version(spark):
    documents, target = corpus()
    for longest in (1, 3):
        found = importance(spark.createDataFrame(documents, SCHEMA).repartition(4), spark.createDataFrame(target, "item_id long, text string"), longest=longest)
        assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()} == plain(documents, target, longest)


def test_empty_tables(spark):
    documents, target = corpus()
    empty = spark.createDataFrame([], SCHEMA)
    assert importance(empty, spark.createDataFrame(target, "item_id long, text string")).count() == 0
    found = importance(spark.createDataFrame(documents, SCHEMA), empty).collect()
    assert {r.doc_id: r.weight for r in found} == {i: row[1] for i, row in plain(documents, []).items()}


def test_repeated_rows_and_null_ids_all_stay(spark):
    rows = [(None, "one two " * 20, "x"), (None, None, "x"), (7, "three four " * 20, "x"), (7, "three four " * 20, "x")]
    found = importance(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows, SCHEMA), percent=100).collect()
    assert len(found) == 4 and sorted(r.rank for r in found if r.rank) == [1, 2, 3]


def test_checksums_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 1 << 20, dtype=np.uint8)
    start = np.array([0, 5, 5, 900, 1000, 7, 0])
    end = start + np.array([1, 255, 256, 257, 70_001, 512, 1 << 20])
    assert crc32(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
