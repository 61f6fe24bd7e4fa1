"""Control totals: what went into a refresh against what its tables hold."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.plans.segments import matured_clean


def reconcile(table: Callable[[str], DataFrame], config: RunConfig) -> DataFrame:
    """measure, source_value (over the current gifts, each once), model_value, difference.

    ``table`` gives a published table by name.  A difference that is not 0
    means gifts lost or counted twice; a lookup that repeats a key does that.
    """
    accepted = F.when(F.col("was_accepted"), F.col("final_amount_cents"))
    counts_gmv = ~F.col("has_lifecycle_anomaly")
    source = {
        "enriched_gifts": F.count(F.lit(1)),
        "gmv_cents": F.sum(F.when(counts_gmv, accepted)),
        "matured_gifts": F.count_if(matured_clean(config)),
        "sender_gifts": F.count(F.lit(1)),
        "lifetime_cents": F.sum(accepted),
    }
    models = {
        "int_gifts_enriched": {"enriched_gifts": F.count(F.lit(1))},
        "fct_gmv_daily": {"gmv_cents": F.sum("gmv_cents")},
        "fct_acceptance_rate": {"matured_gifts": F.sum("gifts_sent")},
        "fct_sender_ltv": {"sender_gifts": F.sum("gifts_sent"), "lifetime_cents": F.sum(F.round(F.col("gmv_lifetime_usd") * 100).cast("long"))},
    }

    def totals(frame: DataFrame, sums: dict, side: str) -> DataFrame:
        return frame.agg(F.array(*(F.coalesce(s, F.lit(0)).cast("long") for s in sums.values())).alias("v")).select(
            F.explode(F.map_from_arrays(F.array(*map(F.lit, sums)), "v")).alias("measure", side)
        )

    parts = [totals(table("stg_gifts"), source, "source_value")] + [totals(table(name), sums, "model_value") for name, sums in models.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = both.groupBy("measure").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("source_value", "model_value")))
    return total.withColumn("difference", F.col("model_value") - F.col("source_value"))


def reconcile_alerts(reconciled: DataFrame) -> DataFrame:
    """One row with a message for every measure that does not add up."""
    message = F.format_string("%s: the models hold %d, the current gifts %d", "measure", "model_value", "source_value")
    return reconciled.where(F.col("difference") != 0).select("measure", "difference", message.alias("alert"))
