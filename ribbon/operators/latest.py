"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str) -> DataFrame:
    """Keep, for each key, one row with the greatest ``order_col``.

    Written as ``row_number() = 1`` so Spark plans a group limit: each map
    task keeps only its newest row per key before the shuffle, so a key with
    many versions costs no more shuffle than one with a single version.
    Rows tied on the greatest value must be identical for the result to be
    deterministic (extracts guarantee this for gifts).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
