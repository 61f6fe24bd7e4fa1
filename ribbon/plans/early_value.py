"""What a young sender will be worth, from the first 30 days.

A regression learns from senders whose first 180 days are over how their value
followed from what was known 30 days after their first batch, and predicts it
for those who started later.  Every fact is cut off at the sender's own time:
a batch counts if it was created by then, a gift if it was sent by then, an
open, an acceptance or an amount if it happened by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ribbon.plans.build import GiftModels
from ribbon.plans.models import save_model
from ribbon.sources.store import stored

KNOWN_DAYS = 30
FACTS = ["batches", "active_days", "gifts_sent", "gifts_opened", "gifts_accepted", "cents"]


def early_facts(m: GiftModels, days: int = KNOWN_DAYS) -> DataFrame:
    """``FACTS`` per sender, of the first ``days`` times 24 hours after the first batch."""
    first = m.sender_first_activity.where(F.col("sender_user_id").isNotNull() & F.col("first_active_at").isNotNull())
    horizon = F.timestamp_add("DAY", F.lit(days), F.col("first_active_at"))
    batches = m.stg_gift_batches.select("batch_id", "sender_user_id", "batch_created_at").distinct()
    early = batches.join(first.withColumn("horizon", horizon), "sender_user_id").where(F.col("batch_created_at") < F.col("horizon"))
    sending = early.groupBy("sender_user_id").agg(F.count(F.lit(1)).alias("batches"), F.count_distinct(F.to_date("batch_created_at")).alias("active_days"))

    def by_then(stage: str):
        return F.col(f"{stage}_at") < F.col("horizon")

    accepted = by_then("accepted")
    gifts = m.stg_gifts.join(early.select("batch_id", "sender_user_id", "horizon"), "batch_id").where(by_then("sent"))
    outcomes = gifts.groupBy("sender_user_id").agg(
        F.count(F.lit(1)).alias("gifts_sent"),
        F.count_if(by_then("opened")).alias("gifts_opened"),
        F.count_if(accepted).alias("gifts_accepted"),
        F.sum(F.when(accepted, F.greatest("final_amount_cents", F.lit(0)))).alias("cents"),
    )
    return sending.join(outcomes, "sender_user_id", "left").select("sender_user_id", *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in FACTS))


def early_sender_value(
    m: GiftModels,
    model_dir: str,
    train_before: dt.date = dt.date(2025, 5, 1),
    predict_until: dt.date = dt.date(2025, 12, 6),
) -> DataFrame:
    """sender_user_id and predicted_180d_usd of senders who started from ``train_before`` to ``predict_until``.

    The fitted model, its training cutoff and the predictions are saved under
    ``model_dir``.  Without any sender to learn from, the value of the first
    30 days is the prediction.
    """
    ltv = m.fct_sender_ltv.where(F.col("sender_user_id").isNotNull())
    started = F.to_date("first_active_at")
    senders = ltv.select("sender_user_id", started.alias("started"), F.greatest("gmv_first_180d_usd", F.lit(0.0)).alias("value"), F.col("gmv_first_180d_usd").isNotNull().alias("known"))
    rows = stored(senders.join(early_facts(m), "sender_user_id"), "early-facts")
    rows = rows.select("*", *(F.log1p(c).alias(f"log_{c}") for c in FACTS), F.log1p("value").alias("label"))
    train = rows.where((F.col("started") < F.lit(train_before)) & F.col("known"))
    later = rows.where(F.col("started").between(F.lit(train_before), F.lit(predict_until)))
    usd = F.col("cents") / 100
    if not train.isEmpty():
        assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FACTS], outputCol="facts")
        scaler = StandardScaler(inputCol="facts", outputCol="features", withMean=True)
        model = Pipeline(stages=[assembler, scaler, LinearRegression(regParam=0.1)]).fit(train)
        save_model(model, model_dir, train_before, m.config.as_of, FACTS)
        later = model.transform(later)
        usd = F.greatest(F.expm1("prediction"), F.lit(0.0))
    path = f"{model_dir}/predictions"
    later.select("sender_user_id", usd.alias("predicted_180d_usd")).write.parquet(path)
    return m.stg_gifts.sparkSession.read.schema("sender_user_id long, predicted_180d_usd double").parquet(path)
