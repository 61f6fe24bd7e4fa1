"""What the corpus jobs share: session settings, samples of labelled rows, result tables."""

from __future__ import annotations

import os
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import ribbon.llm
from ribbon.session import scratch_path, tune


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for text work: Arrow batches bounded by bytes, not only by rows.

    This subpackage's functions travel to the executors with each task, so
    the executors need numpy and pyarrow but not the library itself.
    """
    cloudpickle.register_pickle_by_value(ribbon.llm)
    tune(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    return spark


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(os.path.join(root, f"{table}.parquet"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes them repeat the work before this point.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` keys of each label value, the same ones on every run.

    Labels are counted first (a classifier has few of them), so that a row
    can be passed over by its hash alone.  Only about ``per_label`` rows of a
    label then reach the task that ranks them, however common it is.
    """
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label)
    counted = usable.groupBy(label).count().collect()
    if not counted:
        return usable
    share = F.create_map(*(F.lit(x) for value, n in counted for x in (value, min(1.0, (per_label + 5 * per_label**0.5) / n))))
    spread = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    ranked = Window.partitionBy(label).orderBy("_spread", F.col(key))
    return (
        usable.withColumn("_spread", spread)
        .where(F.col("_spread") <= F.element_at(share, F.col(label)))
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") <= per_label)
        .drop("_rank", "_spread")
        .dropDuplicates([key])
    )
