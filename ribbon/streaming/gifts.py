"""Streams over the gift extract rows.

current gifts      newest row per gift_id, each micro-batch merged as a load
GMV by accepted day  running GMV, revised when a gift's newer row moves it
load quality       per load hour: rows, rows failing validation, exact
                   repeats and rows landing long after their last event
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.functions.parsing import text_long, text_time
from ribbon.plans.quality import first_failed_check
from ribbon.plans.upsert import read_current_gifts as read_merged_gifts
from ribbon.plans.upsert import upsert_current_gifts
from ribbon.session import tune
from ribbon.sources.raw import RAW_COLUMNS, raw_schema
from ribbon.sources.store import TableStore
from ribbon.streaming.sink import BatchFolders

GIFT_COLUMNS = [name for name, _ in RAW_COLUMNS["gifts"]]


def read_gift_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Gift extract files landing in ``landing`` as a stream of raw rows."""
    reader = spark.readStream.schema(raw_schema("gifts"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ current gifts


def current_gifts_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the current-gifts table under ``out_root`` up to date from the stream.

    Each micro-batch is merged exactly like an incremental load
    (``ribbon.plans.upsert``): its newest row per gift becomes a delta named
    after the batch id, written once even if the batch is replayed.  The
    current table is the newest row per gift over base and deltas
    (``read_current_gifts``); ``compact_current_gifts`` folds the deltas.
    Rows are never dropped for being late: a late row with an older
    ``loaded_at`` simply loses to the newer one.
    """
    tune(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current_gifts(spark, out_root, batch, f"batch{batch_id:012d}")

    stream = read_gift_stream(spark, landing, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_current_gifts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_merged_gifts(spark, out_root).select(*GIFT_COLUMNS)


# ---------------------------------------------------- GMV by accepted day

GIFT_VERSIONS = "gift_id long, loaded_at timestamp_ntz, counted boolean, accepted_date date, amount long"
GMV_DELTA = "accepted_date date, d_gifts long, d_cents long, d_amounts long"
GMV_DAILY = "gmv_by_accepted_day"


def version_changes(earlier: DataFrame, landed: DataFrame) -> DataFrame:
    """What the gifts of ``landed`` change in the GMV by date: each one's newest
    version is added, and the newest earlier one taken out."""
    version = F.struct("loaded_at", "counted", "accepted_date", "amount")
    both = earlier.select("gift_id", version.alias("v"), F.lit(False).alias("new")).unionByName(landed.select("gift_id", version.alias("v"), F.lit(True).alias("new")))
    gifts = both.groupBy("gift_id").agg(
        F.max(F.when(~F.col("new"), F.col("v"))).alias("before"), F.max("v").alias("now"), F.max("new").alias("named")
    ).where(F.col("named") & ~F.col("before").eqNullSafe(F.col("now")))
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("v"))))
    changes = gifts.select(signed.alias("c")).select("c.sign", "c.v.*").where("counted")
    return changes.groupBy("accepted_date").agg(
        F.sum("sign").alias("d_gifts"),
        F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0)).alias("d_cents"),
        F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))), F.lit(0)).alias("d_amounts"),
    )


def gmv_by_accepted_day_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Running GMV by acceptance date from the gift stream.

    Each micro-batch writes its newest version of every gift it names: date,
    amount and whether it counts.  Compared with the newest version of earlier
    batches, the gift's old contribution is taken out and the new one added;
    these changes are summed per date and written once per micro-batch, and
    the daily table is republished as the previous version plus the changes.
    A batch replayed after a stop takes up its finished writes, and one whose
    daily version is complete is skipped.  All steps are built-in expressions.
    """
    tune(spark)
    sink = BatchFolders(spark, out_root, "gmv_day_changes")
    versions = BatchFolders(spark, out_root, "gmv_gift_versions")
    store = TableStore(spark, out_root)
    accepted_at = text_time("accepted_at")
    opened_at = text_time("opened_at")
    counted = accepted_at.isNotNull() & ~(opened_at.isNull() | (accepted_at < opened_at))
    parsed = read_gift_stream(spark, landing, files_per_trigger).select(
        "gift_id",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        counted.alias("counted"),
        F.to_date(accepted_at).alias("accepted_date"),
        text_long("final_amount_cents").alias("amount"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"b{batch_id:012d}"
        if store.completed_in_run(GMV_DAILY, version):
            return
        newest = batch.groupBy("gift_id").agg(F.max(F.struct("loaded_at", "counted", "accepted_date", "amount")).alias("v"))
        versions.write(newest.select("gift_id", "v.*"), batch_id)
        landed = spark.read.schema(GIFT_VERSIONS).parquet(store.completed_in_run(versions.name, version))
        sink.write(version_changes(versions.read(GIFT_VERSIONS, before=batch_id), landed), batch_id)
        # the daily table after this batch: the previous daily table plus
        # this batch's changes (a few hundred rows, one per date)
        previous = store.current_path(GMV_DAILY)
        changes = spark.read.parquet(store.completed_in_run(sink.name, version))
        if previous:
            changes = spark.read.schema(GMV_DELTA).parquet(previous).unionByName(changes)
        daily = changes.groupBy("accepted_date").agg(
            F.sum("d_gifts").alias("d_gifts"), F.sum("d_cents").alias("d_cents"), F.sum("d_amounts").alias("d_amounts")
        )
        store.write(daily.coalesce(1), GMV_DAILY, version)

    return _run(parsed.writeStream.foreachBatch(publish), checkpoint, available_now)


def read_gmv_by_accepted_day(spark: SparkSession, out_root: str) -> DataFrame:
    """The daily GMV table as of the last completed micro-batch."""
    path = TableStore(spark, out_root).current_path(GMV_DAILY)
    if path is None:
        totals = spark.createDataFrame([], GMV_DELTA)
    else:
        totals = spark.read.schema(GMV_DELTA).parquet(path)
    totals = totals.select(
        "accepted_date",
        F.col("d_gifts").alias("gifts_accepted"),
        F.col("d_cents").alias("cents"),
        F.col("d_amounts").alias("amounts"),
    )
    return totals.where(F.col("gifts_accepted") > 0).select(
        "accepted_date",
        F.col("gifts_accepted").cast("long").alias("gifts_accepted"),
        F.when(F.col("amounts") > 0, F.col("cents")).cast("long").alias("gmv_cents"),
    )


# ------------------------------------------------------------ load quality

LOAD_COUNTS = "load_hour timestamp_ntz, rows long, bad_rows long, late_rows long, new_distinct long"
LOAD_QUALITY = "load_quality_by_hour"
SEEN_ROWS = "load_hour timestamp_ntz, digest binary, copies long, bad boolean, late boolean"
LATE_AFTER_SECONDS = 3 * 24 * 3600


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row; each value is preceded by its length, so only identical rows are alike."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def load_quality_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Per load hour: rows, rows failing validation, late rows, and new
    distinct rows (for exact repeats).

    Identical rows share ``loaded_at`` and therefore the hour, so a row is a
    repeat exactly when an identical row was seen before in the same hour.
    Each micro-batch is reduced once to its distinct rows, known by a digest
    of all columns, with their copies and checks; all counts come from these.
    They are kept in ``seen_rows``, laid out by load day, and each micro-batch
    reads back only the days it touches (a short list, since rows land in load
    order), so its cost follows its own size rather than the history's.
    """
    tune(spark)
    counts_sink = BatchFolders(spark, out_root, "load_hour_counts")
    store = TableStore(spark, out_root)
    stages = ["sent_at", "opened_at", "accepted_at", "shipped_at", "delivered_at"]
    latest_event = F.greatest(*[text_time(s) for s in stages])
    late = F.timestamp_diff("MICROSECOND", latest_event, F.col("loaded_at").cast("timestamp_ntz")) > F.lit(
        LATE_AFTER_SECONDS * 1_000_000
    )
    seen = BatchFolders(spark, out_root, "seen_rows")

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"b{batch_id:012d}"
        if store.completed_in_run(LOAD_QUALITY, version):
            return
        rows = batch.select(
            F.date_trunc("hour", F.col("loaded_at")).cast("timestamp_ntz").alias("load_hour"),
            row_digest(GIFT_COLUMNS).alias("digest"),
            first_failed_check().isNotNull().alias("bad"),
            F.coalesce(late, F.lit(False)).alias("late"),
        )
        distinct = rows.groupBy("load_hour", "digest").agg(F.count(F.lit(1)).alias("copies"), F.max("bad").alias("bad"), F.max("late").alias("late"))
        # a day's rows go to few files, a large day's to several
        by_day = distinct.withColumn("load_day", F.to_date("load_hour")).hint("rebalance", "load_day")
        seen.write(by_day, batch_id, partition_by=["load_day"])
        distinct = spark.read.schema(SEEN_ROWS).parquet(store.completed_in_run(seen.name, version))
        days = sorted(r[0].isoformat() for r in distinct.select(F.to_date("load_hour")).distinct().collect() if r[0])
        # the rows of this batch itself are not earlier ones
        earlier = seen.read_partitions(SEEN_ROWS, "load_day", days, before=batch_id).select("load_hour", "digest")
        new_rows = distinct.join(earlier, ["load_hour", "digest"], "left_anti")
        fresh = new_rows.groupBy("load_hour").agg(F.count(F.lit(1)).alias("new_distinct"))
        per_hour = distinct.groupBy("load_hour").agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(F.col("bad"), F.col("copies")).otherwise(0)).alias("bad_rows"),
            F.sum(F.when(F.col("late"), F.col("copies")).otherwise(0)).alias("late_rows"),
        )
        counts_sink.write(per_hour.join(fresh, "load_hour", "left").fillna(0, ["new_distinct"]), batch_id)
        # the per-hour table after this batch: previous version plus this batch
        counts = spark.read.schema(LOAD_COUNTS).parquet(store.completed_in_run(counts_sink.name, version))
        previous = store.current_path(LOAD_QUALITY)
        if previous:
            counts = spark.read.schema(LOAD_COUNTS).parquet(previous).unionByName(counts)
        totals = counts.groupBy("load_hour").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("rows", "bad_rows", "late_rows", "new_distinct")]
        )
        store.write(totals.coalesce(1), LOAD_QUALITY, version)

    stream = read_gift_stream(spark, landing, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(publish), checkpoint, available_now)


def read_load_quality(spark: SparkSession, out_root: str) -> DataFrame:
    """The per-hour load quality table as of the last completed micro-batch."""
    path = TableStore(spark, out_root).current_path(LOAD_QUALITY)
    totals = spark.read.schema(LOAD_COUNTS).parquet(path) if path else spark.createDataFrame([], LOAD_COUNTS)
    return totals.select(
        "load_hour",
        F.col("rows").cast("long"),
        F.col("bad_rows").cast("long"),
        (F.col("rows") - F.col("new_distinct")).cast("long").alias("repeat_rows"),
        F.col("late_rows").cast("long"),
    )


def load_quality_alerts(load_quality: DataFrame, share: float = 0.01) -> DataFrame:
    """Hours whose failing rows exceed ``share`` of the hour's rows, with a message."""
    return load_quality.where(F.col("bad_rows") > F.col("rows") * F.lit(share)).select(
        "load_hour",
        "rows",
        "bad_rows",
        F.format_string(
            "%d of %d rows loaded at %s failed validation", F.col("bad_rows"), F.col("rows"), F.col("load_hour").cast("string")
        ).alias("alert"),
    )
