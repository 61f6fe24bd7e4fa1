"""Repeatable stratified sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, strata: Sequence[str], key: str, per_stratum: int, seed: int) -> DataFrame:
    """Up to ``per_stratum`` rows per stratum, chosen uniformly at random.

    Each row gets a pseudo-random rank from a seeded hash of its key, so the
    draw depends only on the data and the seed: re-running a lost task
    picks the same rows.  The ``row_number() <= n`` filter is planned as a
    group limit, so every map task forwards at most ``n`` rows per stratum
    and a stratum holding a third of all rows costs no more shuffle than a
    small one.  Keys must be unique.
    """
    strata = list(strata)
    order = Window.partitionBy(*strata).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return df.withColumn("_draw", F.row_number().over(order)).where(F.col("_draw") <= per_stratum).drop("_draw")
