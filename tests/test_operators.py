"""Operators on small made-up rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ribbon.operators import latest_per_key, stratified_sample


def test_sample_inclusion_is_uniform(spark):
    # 400 strata of 100 items each; position i of every stratum is drawn
    # with probability 1/4, so its count over strata is about 100
    rows = spark.range(400 * 100).select(
        (F.col("id") / 100).cast("long").alias("stratum"), F.col("id").alias("key"), (F.col("id") % 100).alias("pos")
    )
    drawn = stratified_sample(rows, ["stratum"], "key", 25, seed=7)
    per_stratum = Counter(r.stratum for r in drawn.select("stratum").collect())
    assert set(per_stratum.values()) == {25}
    per_position = Counter(r.pos for r in drawn.select("pos").collect())
    assert len(per_position) == 100
    assert all(55 <= n <= 145 for n in per_position.values())


def test_sample_keeps_small_and_null_strata_whole(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "stratum long, key long")
    drawn = sorted(r.key for r in stratified_sample(rows, ["stratum"], "key", 25, seed=1).collect())
    assert drawn == [1, 2, 3]


def test_latest_per_key_with_repeats(spark):
    t = dt.datetime
    rows = spark.createDataFrame(
        [(1, t(2025, 1, 1), "a"), (1, t(2025, 2, 1), "b"), (1, t(2025, 2, 1), "b"), (2, t(2025, 1, 1), "c")],
        "k long, at timestamp_ntz, v string",
    )
    got = sorted(tuple(r) for r in latest_per_key(rows, "k", "at").collect())
    assert got == [(1, t(2025, 2, 1), "b"), (2, t(2025, 1, 1), "c")]
