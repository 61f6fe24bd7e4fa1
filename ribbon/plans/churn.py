"""How likely a sender is to stop sending for the next 90 days.

For each cutoff a model learns from the state of all senders 90 days earlier and
from who of them has sent since.  So nothing dated at or after a cutoff has a
part in its scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ribbon.plans.build import GiftModels
from ribbon.plans.models import save_model
from ribbon.sources.store import stored

PAUSE = dt.timedelta(days=90)
CUTOFFS = (dt.datetime(2025, 10, 2), dt.datetime(2025, 12, 31))
FACTS = ["idle_days", "known_days", "batches", "batches_30d", "batches_90d", "usual_gap"]


def sending_habits(m: GiftModels, times: list[dt.datetime]) -> DataFrame:
    """``FACTS`` per sender and time, from the batches created before it, and whether the sender paused from then on."""
    created, at = F.col("batch_created_at"), F.col("at")
    batches = m.stg_gift_batches.where(F.col("sender_user_id").isNotNull() & created.isNotNull())
    batches = batches.select("batch_id", "sender_user_id", "batch_created_at").distinct()
    each = batches.select("sender_user_id", "batch_created_at", F.explode(F.array(*(F.lit(t).cast("timestamp_ntz") for t in times))).alias("at"))
    before = created < at

    def since(days: int):
        return F.count_if(before & (created >= F.timestamp_add("DAY", F.lit(-days), at)))

    habits = each.groupBy("sender_user_id", "at").agg(
        F.max(F.when(before, created)).alias("last_batch_at"),
        F.min(created).alias("first_batch_at"),
        F.count_if(before).alias("batches"),
        since(30).alias("batches_30d"),
        since(90).alias("batches_90d"),
        (F.count_if((created >= at) & (created < F.timestamp_add("DAY", F.lit(PAUSE.days), at))) == 0).cast("double").alias("paused"),
    )
    days = {"idle_days": F.timestamp_diff("HOUR", F.col("last_batch_at"), at) / 24, "known_days": F.timestamp_diff("HOUR", F.col("first_batch_at"), at) / 24}
    return habits.where(F.col("batches") > 0).withColumns(days).withColumn("usual_gap", F.col("known_days") / F.col("batches"))


def sender_churn_risk(m: GiftModels, model_dir: str, cutoffs: tuple[dt.datetime, ...] = CUTOFFS) -> DataFrame:
    """cutoff, sender_user_id, last_batch_at and churn_risk of every sender with a batch before the cutoff.

    Each model is saved with its cutoff under ``model_dir``, and so are the
    scores.  If all senders of the training time paused, or none did, the
    risk grows with the days since the last batch.
    """
    times = sorted({t for c in cutoffs for t in (c - PAUSE, c)})
    logs = [F.log1p(c).alias(f"log_{c}") for c in FACTS]
    habits = stored(sending_habits(m, times).select("sender_user_id", "at", "last_batch_at", "idle_days", "paused", *logs), "sending-habits")
    scores = None
    for cutoff in cutoffs:
        train = habits.where(F.col("at") == F.lit(cutoff - PAUSE).cast("timestamp_ntz"))
        scored = habits.where(F.col("at") == F.lit(cutoff).cast("timestamp_ntz"))
        risk = F.least(F.col("idle_days") / PAUSE.days, F.lit(1.0))
        if train.select("paused").distinct().count() == 2:
            assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FACTS], outputCol="facts")
            scaler = StandardScaler(inputCol="facts", outputCol="features", withMean=True)
            model = Pipeline(stages=[assembler, scaler, LogisticRegression(labelCol="paused", regParam=0.02)]).fit(train)
            save_model(model, f"{model_dir}/{cutoff.date()}", cutoff.date(), m.config.as_of, FACTS)
            scored, risk = model.transform(scored), vector_to_array("probability")[1]
        part = scored.select(F.lit(cutoff.date()).alias("cutoff"), "sender_user_id", "last_batch_at", risk.alias("churn_risk"))
        scores = part if scores is None else scores.unionByName(part)
    path = f"{model_dir}/scores"
    scores.write.parquet(path)
    return habits.sparkSession.read.schema(scores.schema).parquet(path)
