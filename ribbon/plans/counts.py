"""Sums over gifts that are combined before any lookup is joined.

A report that needs little more than a gift's company does not have to widen
every gift first.  Gifts are counted under their own columns, so that even the
bulk batch leaves each map task as a few rows, and only these rows are joined
to the batch, its sender's company and the product.  A key that a lookup
repeats multiplies the counts as it would repeat the gifts, so the sums equal
those over the enriched table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.plans import marts
from ribbon.plans.segments import matured_clean, segments_from_batch_counts

GIFT_COLUMNS = ["batch_id", "sent_at", "accepted_date", "was_accepted", "has_lifecycle_anomaly", "was_swapped"]
BATCH_COLUMNS = ["sender_user_id", "company_id", "gift_type", "is_international", "plan_type", "industry"]
MEASURES = ["gifts", "amounts", "cents"]


def summed(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).cast("long").alias(c) for c in measures))


def company_counts(gifts: DataFrame, batches: DataFrame, products: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Sums of ``measures`` per company_id and ``keys``, columns of ``gifts``.

    ``batches`` has batch_id and company_id, ``products`` product_id.
    """
    names = list(measures)
    own = list(dict.fromkeys(["batch_id", "product_id", *keys]))
    counted = gifts.groupBy(*own).agg(*(F.sum(m).alias(n) for n, m in measures.items()))
    owners = batches.groupBy("batch_id", "company_id").agg(F.count(F.lit(1)).alias("_owners"))
    copies = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_copies"))
    times = F.coalesce("_owners", F.lit(1)) * F.coalesce("_copies", F.lit(1))
    joined = counted.join(owners, "batch_id", "left").join(copies, "product_id", "left")
    return summed(joined.withColumns({n: F.col(n) * times for n in names}), ["company_id", *keys], names)


def counted_gifts(gifts: DataFrame, profile: DataFrame, products: DataFrame) -> DataFrame:
    """The gifts counted by all that the marts distinguish.

    A row of ``gifts`` counts ``sign`` times.  Counting with -1 what a gift
    was and with 1 what it is gives the change that an update makes.
    """
    amount, sign = F.col("final_amount_cents"), F.col("sign")
    own = gifts.withColumn("accepted_date", F.to_date("accepted_at")).groupBy(*GIFT_COLUMNS, "product_id")
    own = own.agg(F.sum(sign).alias("gifts"), F.sum(F.when(amount.isNotNull(), sign)).alias("amounts"), F.sum(sign * amount).alias("cents"))
    wide = own.fillna(0, MEASURES).join(profile.select("batch_id", *BATCH_COLUMNS), "batch_id", "left")
    return summed(wide.join(products.select("product_id", "is_swag"), "product_id", "left"), [*GIFT_COLUMNS, *BATCH_COLUMNS, "is_swag"], MEASURES)


def segments_of_counted(counted: DataFrame, config: RunConfig) -> DataFrame:
    """int_sender_segment from counted gifts."""
    clean = matured_clean(config)
    batches = counted.groupBy("company_id", "batch_id").agg(
        F.sum("gifts").alias("gifts"),
        F.sum(F.when(clean, F.col("gifts")).otherwise(0)).alias("matured"),
        F.sum(F.when(clean & F.col("was_accepted"), F.col("gifts")).otherwise(0)).alias("matured_accepted"),
    )
    return segments_from_batch_counts(batches, config)


def gmv_of_counted(counted: DataFrame, segments: DataFrame) -> DataFrame:
    """fct_gmv_daily from counted gifts."""
    accepted = counted.where(F.col("was_accepted") & ~F.col("has_lifecycle_anomaly"))
    partials = accepted.groupBy("accepted_date", *marts.GMV_DIMENSIONS, "company_id").agg(
        F.sum("gifts").alias("gifts_accepted"),
        F.sum(F.when(F.col("was_swapped"), F.col("gifts")).otherwise(0)).alias("gifts_swapped"),
        F.sum(F.when(F.col("amounts") > 0, F.col("cents"))).alias("gmv_cents"),
        F.sum("amounts").alias("amounts"),
    )
    return marts.gmv_of_partials(partials, segments)


def acceptance_of_counted(counted: DataFrame, segments: DataFrame, config: RunConfig) -> DataFrame:
    """fct_acceptance_rate from counted gifts."""
    matured = counted.where(matured_clean(config)).withColumn("sent_date", F.to_date("sent_at"))
    partials = matured.groupBy("sent_date", *marts.ACCEPTANCE_DIMENSIONS, "company_id").agg(
        F.sum("gifts").alias("gifts_sent"), F.sum(F.when(F.col("was_accepted"), F.col("gifts")).otherwise(0)).alias("gifts_accepted")
    )
    return marts.acceptance_of_partials(partials, segments)


def sends_of_counted(counted: DataFrame) -> DataFrame:
    """What ``marts.sender_ltv`` needs, from counted gifts."""
    paid = F.when(~F.col("was_accepted"), F.lit(0)).when(F.col("amounts") > 0, F.col("cents"))
    return counted.groupBy("sender_user_id", "sent_at").agg(
        F.sum("gifts").alias("gifts_sent"),
        F.sum(F.when(F.col("was_accepted"), F.col("gifts")).otherwise(0)).alias("gifts_accepted"),
        F.sum(paid).alias("cents"),
    )
