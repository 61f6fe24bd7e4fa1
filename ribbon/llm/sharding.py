"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters whole rows over buckets that fit in a task's memory,
by seeded hashes of their ids and texts.  The second puts each bucket in a random
order (Fisher-Yates) and writes it.  A shard is a run of buckets, so its size
is not limited by any task's memory.

The hash that picks the shard moves as few rows as it can when shards are
added: one more shard takes rows from all the others, only into itself.

Null texts are kept as null and count as empty.  Rows with equal ids go to
one shard; equal rows keep separate slots.  Extra columns are written too.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ribbon.llm.common import read
from ribbon.session import scratch_path

SHARDS = 40
BUCKET_BYTES = 32 << 20
ROW_BYTES = 16


def shard_of(key: str, shards: int, seed: int) -> F.Column:
    """Shard of a key.  A key belongs to the last shard that claimed it; shard
    j claims one key in j + 1, so it takes an equal share from all before it."""
    claims = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.pmod(F.xxhash64(F.col(key), F.lit(seed), j), j + 1) == 0)
    return (F.lit(shards) - F.array_position(F.reverse(claims), True)).cast("int")


def size_of(text: str) -> F.Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffled(rows: DataFrame, path: str, key: str = "doc_id", shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``rows`` under ``path`` in shuffled shards and return what was written.

    The files lie in folders ``_shard`` and ``_bucket``; ``_place`` is the
    row's place in its bucket.
    """
    spark = rows.sparkSession
    total = rows.agg(F.coalesce(F.sum(size_of("text")), F.lit(0))).first()[0]
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    # The bucket's hash has a seed of its own: it must not follow the shard's.
    # It takes in the text, so that an id which many rows share fills no bucket.
    placed = rows.withColumns(
        {
            "_shard": shard_of(key, shards, seed),
            "_bucket": F.pmod(F.xxhash64(F.col(key), F.col("text"), F.lit(seed), F.lit("bucket")), F.lit(buckets)).cast("int"),
            "_tie": F.xxhash64("text"),
        }
    )

    def fisher_yates(batches):
        """Give each bucket's rows, which arrive together and sorted, random places."""
        held, current = [], None

        def emit():
            table = pa.Table.from_batches(held).combine_chunks()
            places = np.random.default_rng([seed, *current]).permutation(len(table))
            order = np.argsort(places)
            yield from table.append_column("_place", pa.array(places)).take(pa.array(order)).to_batches()

        for batch in batches:
            shard, bucket = (batch.column(c).to_numpy() for c in ("_shard", "_bucket"))
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if held and current != (int(shard[a]), int(bucket[a])):
                    yield from emit()
                    held = []
                current = int(shard[a]), int(bucket[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield from emit()

    schema = placed.withColumn("_place", F.lit(0).cast("long")).schema
    folders = ["_shard", "_bucket"]
    stored_schema = StructType([f for f in schema if f.name not in ["_tie", *folders]] + [schema[f] for f in folders])
    (
        placed.repartition(shards * buckets, "_shard", "_bucket")
        .sortWithinPartitions("_shard", "_bucket", key, "_tie")
        .mapInArrow(fisher_yates, schema)
        .drop("_tie")
        .write.partitionBy(*folders)
        .parquet(path)
    )
    return spark.read.schema(stored_schema).parquet(path)


def slots(written: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, bucket after bucket."""
    sizes = written.groupBy("_shard", "_bucket").count()
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return written.join(starts, ["_shard", "_bucket"]).withColumn("_slot", F.col("_start") + F.col("_place"))


def sharding(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot and checksum of every document under ``root`` as written."""
    documents = read(spark, root, "documents")
    written = slots(shuffled(documents, scratch_path(spark, f"shards-{uuid.uuid4().hex}")))
    return written.select(
        "doc_id",
        size_of("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        shard_of("doc_id", SHARDS + 1, 1).alias("grown_shard"),
    )
