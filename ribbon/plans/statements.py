"""Monthly statements of what each company is charged for accepted gifts.

A month's statement rests on the extract rows that had landed by its end.
When a later row changes a charge, the month in which that row landed gets a
correction; the statement that first carried the charge stays as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ribbon.functions.calendar import month_start
from ribbon.plans.build import GiftModels
from ribbon.plans.counts import summed
from ribbon.plans.staging import type_gifts
from ribbon.sources.store import TableStore

TABLE = "company_statements"
KEYS = ["company_id", "statement_month"]
AMOUNTS = ["charged_cents", "corrected_cents"]


def month_end_charges(m: GiftModels) -> DataFrame:
    """Each gift's charge and batch at the end of every month in which a row of it landed, with those before."""
    typed = type_gifts(m.raw.gifts, m.config, keep=("loaded_at",))
    charge = F.when(F.col("was_accepted"), F.coalesce("final_amount_cents", F.lit(0))).otherwise(F.lit(0)).cast("long")
    rows = typed.select("gift_id", "loaded_at", "batch_id", charge.alias("charge"), month_start(F.to_date("loaded_at")).alias("statement_month"))
    landing = Window.partitionBy("gift_id").orderBy("loaded_at")
    following = rows.withColumn("next_month", F.lead("statement_month").over(landing))
    newest = following.where(F.col("next_month").isNull() | (F.col("next_month") > F.col("statement_month")))
    return newest.withColumns({"old_batch": F.lag("batch_id").over(landing), "old_charge": F.lag("charge", 1, 0).over(landing)})


def batch_companies(m: GiftModels) -> DataFrame:
    """batch_id and the company of its sender."""
    senders = m.stg_users.groupBy(F.col("user_id").alias("sender_user_id")).agg(F.min("company_id").alias("company_id"))
    batches = m.stg_gift_batches.groupBy("batch_id").agg(F.min("sender_user_id").alias("sender_user_id"))
    return batches.join(senders, "sender_user_id", "left").select("batch_id", "company_id")


def monthly_charges(m: GiftModels) -> DataFrame:
    """New charges and corrections per company and month in which any charge changed.

    Gifts are added up by the batch they are in and the one they were in
    before companies are looked up, so a bulk batch is a few rows by then.  A
    gift that moves to another company is charged there and taken off here.
    """
    new, old = F.col("charge"), F.col("old_charge")
    moves = month_end_charges(m).where((new != 0) | (old != 0)).groupBy("statement_month", "batch_id", "old_batch").agg(
        F.sum(F.when(old == 0, new).otherwise(0)).alias("first_charged"),
        F.sum(F.when(old != 0, new - old).otherwise(0)).alias("revised"),
        F.count_if(new != old).alias("changes"),
        F.sum(new).alias("arriving"),
        F.count_if(new != 0).alias("arrivals"),
        F.sum(old).alias("leaving"),
        F.count_if(old != 0).alias("departures"),
    )
    owners = batch_companies(m)
    before = owners.select(F.col("batch_id").alias("old_batch"), F.col("company_id").alias("old_company"))
    owned = moves.join(owners, "batch_id", "left").join(before, "old_batch", "left")

    def entry(company: str, charged, corrected, changes: str):
        return F.struct(F.col(company).alias("company_id"), charged.alias("charged_cents"), corrected.alias("corrected_cents"), F.col(changes).alias("changes"))

    none = F.lit(0).cast("long")
    stayed = F.array(entry("company_id", F.col("first_charged"), F.col("revised"), "changes"))
    moved = F.array(entry("company_id", F.col("arriving"), none, "arrivals"), entry("old_company", none, -F.col("leaving"), "departures"))
    entries = owned.select("statement_month", F.inline(F.when(F.col("company_id").eqNullSafe(F.col("old_company")), stayed).otherwise(moved)))
    total = summed(entries.where(F.col("changes") > 0), KEYS, AMOUNTS)
    return total.withColumn("total_cents", F.col("charged_cents") + F.col("corrected_cents"))


def close_months(store: TableStore, charges: DataFrame, through: dt.date) -> DataFrame:
    """Publish the statements of all months up to ``through`` that are not closed yet.

    Statements of closed months are carried over as they were published, even
    if their gifts would be charged differently now.  Balances go on from them.
    """
    columns = [*KEYS, *AMOUNTS, "total_cents"]
    month = F.col("statement_month")
    due = charges.where(month <= F.lit(through)).select(*columns, F.lit(None).cast("long").alias("balance_cents"))
    versions = store.versions(TABLE)
    if versions:
        closed = dt.date.fromisoformat(versions[-1].split("_")[1])
        if through <= closed:
            return store.read(TABLE)
        due = store.read(TABLE).unionByName(due.where(month > F.lit(closed)))
    so_far = F.sum("total_cents").over(Window.partitionBy("company_id").orderBy("statement_month"))
    store.write(due.select(*columns, F.coalesce("balance_cents", so_far).alias("balance_cents")), TABLE, through.isoformat())
    return store.read(TABLE)


def last_landing_month(m: GiftModels) -> dt.date:
    """The month in which the newest extract row landed."""
    return m.raw.gifts.agg(month_start(F.to_date(F.max("loaded_at")))).first()[0] or dt.date(1970, 1, 1)
