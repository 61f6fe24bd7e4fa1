"""Shards hold every row once, in an order unlike the input's, and grow without moving rows among themselves."""

from collections import defaultdict

from pyspark.sql import functions as F

from ribbon.llm.sharding import shard_of, shuffled, slots
from tests.llm.corpus import ODD, rows


def test_round_trip(spark, tmp_path):
    table = rows(ODD + [f"text {i}" for i in range(2000)])
    documents = spark.createDataFrame(table, "doc_id long, text string")
    written = slots(shuffled(documents, str(tmp_path / "shards"), shards=4, bucket_bytes=4000)).collect()
    assert sorted((r.doc_id, r.text or "") for r in written) == sorted((i, t or "") for i, t in table)
    shards = defaultdict(list)
    for r in written:
        shards[r._shard].append((r._slot, r.doc_id))
    for placed in shards.values():
        order = [i for _, i in sorted(placed)]
        assert [s for s, _ in sorted(placed)] == list(range(len(placed)))
        rising = sum(a < b for a, b in zip(order, order[1:]))
        assert 0.4 < rising / len(order) < 0.6


def test_one_more_shard_takes_rows_only_into_itself(spark):
    found = spark.range(20000).select(shard_of("id", 40, 1).alias("a"), shard_of("id", 41, 1).alias("b"))
    sizes = [r["count"] for r in found.groupBy("a").count().collect()]
    assert len(sizes) == 40 and min(sizes) > 350 and max(sizes) < 660
    assert found.where((F.col("a") != F.col("b")) & (F.col("b") != 40)).count() == 0


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert slots(shuffled(empty, str(tmp_path / "shards"), shards=4)).count() == 0
