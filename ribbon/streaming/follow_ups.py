"""Follow-ups for recipients who began the address form and left it.

Two things are kept from one micro-batch to the next: when each gift's form was
closed (submitted or declined), and the starts that are not decided yet.  A
start is decided once the stream has passed its due time, so events must arrive
in the order of their time.  Closings are kept for good, since they also rule
out later starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ribbon.session import tune
from ribbon.streaming.sink import BatchFolders

EVENTS = "gift_id long, event_type string, channel string, event_at timestamp"
FOLLOW_UPS = "gift_id long, started_at timestamp_ntz, due_at timestamp_ntz"
CLOSINGS = "gift_id long, closed_at timestamp"
OPEN_STARTS = "gift_id long, event_at timestamp, due boolean"
TABLE = "abandoned_forms"
STARTED, CLOSED = "address_started", ("address_submitted", "declined")
DAY = "interval 24 hours"


def undecided(starts: DataFrame, closings: DataFrame) -> DataFrame:
    """The starts (gift_id, event_at) that neither a closed form nor a new start within a day rules out."""
    following = F.lead("event_at").over(Window.partitionBy("gift_id").orderBy("event_at"))
    last = starts.distinct().withColumn("following", following).where(F.col("following").isNull() | (F.col("following") > F.col("event_at") + F.expr(DAY)))
    s, c = last.select("gift_id", "event_at").alias("s"), closings.alias("c")
    return s.join(c, F.col("s.gift_id").eqNullSafe(F.col("c.gift_id")) & (F.col("c.closed_at") <= F.col("s.event_at") + F.expr(DAY)), "left_anti")


def abandoned_forms_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
):
    """Write a follow-up for every form begun but neither finished nor declined within a day.

    Files of ``landing`` are read in the order in which they were written.
    Each follow-up is written once, in the micro-batch in which it falls due;
    a batch that is repeated after a stop doesn't write again.
    """
    tune(spark)
    sink, closed, opened = (BatchFolders(spark, out_root, name) for name in (TABLE, "closed_forms", "open_forms"))
    events = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if sink.path(batch_id):
            return
        closings = batch.where(F.col("event_type").isin(*CLOSED)).groupBy("gift_id").agg(F.min("event_at").alias("closed_at"))
        closed.write(closings.where("closed_at is not null"), batch_id)
        # events of every type move time on
        passed = F.lit(batch.agg(F.max("event_at")).first()[0]).cast("timestamp")
        starts = batch.where((F.col("event_type") == STARTED) & F.col("event_at").isNotNull()).select("gift_id", "event_at")
        waiting = opened.versions(before=batch_id)[-1:]
        if waiting:
            earlier = spark.read.schema(OPEN_STARTS).parquet(f"{opened.store.table_path(opened.name)}/{waiting[0]}")
            starts = starts.unionByName(earlier.where(~F.col("due")).select("gift_id", "event_at"))
        due = F.coalesce(F.col("event_at") + F.expr(DAY) < passed, F.lit(False))
        opened.write(undecided(starts, closed.read(CLOSINGS)).withColumn("due", due), batch_id)
        fallen = spark.read.schema(OPEN_STARTS).parquet(opened.path(batch_id)).where("due")
        times = {"started_at": F.col("event_at"), "due_at": F.col("event_at") + F.expr(DAY)}
        sink.write(fallen.select("gift_id", *(t.cast("timestamp_ntz").alias(name) for name, t in times.items())), batch_id)

    writer = events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def read_abandoned_forms(spark: SparkSession, out_root: str) -> DataFrame:
    """All follow-ups written so far."""
    return BatchFolders(spark, out_root, TABLE).read(FOLLOW_UPS)
