"""k-means of vectors in whole numbers, with a progressive Walsh-Hadamard search.

A vector and the centroids are transformed exactly, in integers.  The sum of
squared differences of all coefficients is 64 times the squared distance, and
the first, coarse coefficients hold most of it where neighbouring components
go together.  So the differences are summed from coarse to fine; after each
band the energy that is left bounds what can still follow, and centroids that
are certainly farther than another one drop out.  The rest finish all 64
coefficients, which gives exact distances, ties included.

A vector counts if it has exactly 64 components, none null, infinite or not a
number, and none of ``LARGEST`` or more in size, whose squares would not fit
in 64 bits; other rows are left out.  Each component x becomes floor(64 x).
Repeated rows are vectors of their own.  With fewer vectors than clusters each
vector starts one; without vectors the result is empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import prepare, read, stored

WIDTH = 64
BANDS = ((0, 4), (4, 16), (16, 64))  # coefficients, coarse to fine
LARGEST = 1 << 17
CLUSTERS = 16
ROUNDS = 3
SEED = 1


def butterflies(vectors: np.ndarray) -> np.ndarray:
    """Sums and differences of pairs, of pairs of pairs, and so on."""
    step = 1
    while step < WIDTH:
        pairs = vectors.reshape(-1, WIDTH // (2 * step), 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return vectors.reshape(-1, WIDTH)


# Coefficients by the number of sign changes of their pattern.
COARSE_FIRST = np.argsort((np.diff(butterflies(np.eye(WIDTH, dtype=np.int64)), axis=0) != 0).sum(axis=0), kind="stable")


def transformed(vectors: np.ndarray) -> np.ndarray:
    return butterflies(vectors)[:, COARSE_FIRST]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones the first."""
    v, c = transformed(vectors), transformed(centroids)
    row = np.repeat(np.arange(len(v)), len(c))
    number = np.tile(np.arange(len(c)), len(v))
    total = np.zeros(len(row), np.int64)
    for start, end in BANDS:
        total += ((v[row, start:end] - c[number, start:end]) ** 2).sum(axis=1)
        if end < WIDTH:
            # What follows is a + b - 2 x, where x, the product of both rests, is within the root of a b.
            a, b = (v[:, end:] ** 2).sum(axis=1)[row], (c[:, end:] ** 2).sum(axis=1)[number]
            product = np.ceil(np.sqrt(a.astype(float) * b) * (1 + 1e-12)).astype(np.int64) + 1
            least, most = total + a + b - 2 * product, total + a + b + 2 * product
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            keep = least <= np.minimum.reduceat(most, first)[row]
            row, number, total = row[keep], number[keep], total[keep]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    best = np.flatnonzero(total == np.minimum.reduceat(total, first)[row])
    best = best[np.append(True, row[best][1:] != row[best][:-1])]
    return number[best], total[best] // WIDTH


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in whole numbers, of those rows that count."""
    usable = (F.size("embedding") == WIDTH) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * WIDTH).cast("long")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(key, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(-1, WIDTH)


def means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floored mean of its vectors, if it has any.

    A task sums up its vectors per centroid, so that Spark adds up one row per
    task and centroid, and only the sums of the centroids reach the driver.
    """

    def run(batches):
        total = np.zeros((len(centroids), WIDTH), np.int64)
        count = np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                found = matrix(batch.column("vector"))
                number, _ = nearest(found, centroids)
                np.add.at(total, number, found)
                count += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), *(pa.array(s) for s in total[used].T.copy())], names)

    parts = [f"s{i}" for i in range(WIDTH)]
    names = ["cluster", "n", *parts]
    sums = vectors.select("vector").mapInArrow(run, ", ".join(f"{c} long" for c in names))
    moved = centroids.copy()
    for cluster, n, *total in sums.groupBy("cluster").agg(F.sum("n"), *(F.sum(c) for c in parts)).collect():
        moved[cluster] = [s // n for s in total]
    return moved


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of every vector that counts, and the centroids."""
    prepare(vectors.sparkSession)
    whole = whole_vectors(vectors.select("vec_id", "embedding"))
    centroids = first_centroids(whole, clusters, seed)
    for _ in range(rounds):
        centroids = means(whole, centroids)

    def run(batches):
        for batch in batches:
            if len(batch):
                number, distance = nearest(matrix(batch.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = whole.select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance")).schema
    return whole.mapInArrow(run, schema), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding under ``root``, with the spread of its cluster and of all."""
    assigned, centroids = clustered(read(spark, root, "embeddings"))
    assigned = stored(assigned, "clusters")
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (number, spread[number], sum(spread.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
        if number in spread
    ]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
