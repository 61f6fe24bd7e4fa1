"""Clusters against a plain version in Python's whole numbers."""

import hashlib
import math

import numpy as np

from ribbon.llm.clustering import clustered, nearest, transformed

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(vectors, clusters=16, rounds=3):
    kept = {i: [math.floor(64 * x) for x in v] for i, v, _ in vectors if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        of = assign()
        for k in range(len(centroids)):
            own = [kept[i] for i, (_, cluster) in of.items() if cluster == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


def vectors():
    """Made-up vectors around a few centres, many of them equal, and rows that don't count."""
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.4, 64)).astype(np.float32).tolist(), "x") for i in range(600)]
    rows += [(600 + i, rows[0][1], "x") for i in range(200)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63, [0.0] * 64, [-1000.0] * 64]
    return rows + [(900 + i, v, "x") for i, v in enumerate(odd)]


def test_equals_the_plain_version(spark):
    rows = vectors()
    found, centroids = clustered(spark.createDataFrame(rows, SCHEMA).repartition(4))
    expected, moved = plain(rows)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == moved


def test_few_or_no_vectors(spark):
    rows = vectors()[:3]
    found, centroids = clustered(spark.createDataFrame(rows, SCHEMA))
    assert {(r.vec_id, r.distance) for r in found.collect()} == {(0, 0), (1, 0), (2, 0)} and len(centroids) == 3
    assert clustered(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_search_is_exact_and_first_of_equals_wins():
    rng = np.random.default_rng(9)
    for size in (2, 100, 1 << 22):
        v, c = rng.integers(-size, size, (500, 64)), rng.integers(-size, size, (16, 64))
        c[9], c[12] = c[3], v[0]
        distance = ((v[:, None] - c[None]) ** 2).sum(axis=2)
        number, found = nearest(v, c)
        assert np.array_equal(number, distance.argmin(axis=1)) and np.array_equal(found, distance.min(axis=1))


def test_transform_keeps_squared_distances():
    v = np.random.default_rng(1).integers(-50, 50, (20, 64))
    assert np.array_equal((transformed(v) ** 2).sum(axis=1), 64 * (v**2).sum(axis=1))
