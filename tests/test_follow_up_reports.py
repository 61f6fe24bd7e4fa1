"""The follow-up reports against plain loops over the rows, on the sf0.01 and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ribbon.config import pinned
from ribbon.plans import reports, restatements
from ribbon.plans.build import GiftModels
from ribbon.plans.reconcile import reconcile, reconcile_alerts
from ribbon.plans.segments import matured_clean
from ribbon.sources.raw import read_gift_events
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(spark, request):
    root = request.getfixturevalue(request.param)
    models = GiftModels.from_path(spark, root, pinned())
    segment = {r.company_id: r.sender_segment for r in models.int_sender_segment.collect() if r.company_id is not None}
    rows = models.int_gifts_enriched.withColumn("matured", matured_clean(pinned())).collect()
    return root, models, read_gift_events(spark, root), segment, rows


def rounded(part, whole):
    return (20000 * part + whole) // (2 * whole) / 10000 if whole else None


def test_restatements(spark, tables):
    root, models, *_ = tables
    assert_same(restatements.gmv_restatements(models.raw.gifts, pinned()), restatements.GMV_RESTATEMENTS_SQL, root)
    twice = models.raw.gifts.unionByName(models.raw.gifts)
    assert_same(restatements.gmv_restatements(twice, pinned()), restatements.GMV_RESTATEMENTS_SQL, root)


def test_a_gift_that_moves_leaves_its_earlier_day(spark, tables):
    """Made-up rows: accepted on the 1st, corrected on the 5th to the 2nd with another amount."""
    day = "2025-03-0{} 10:00:00".format
    rows = [(1, day(1), day(1), "500", dt.datetime(2025, 3, 1, 12)), (1, day(1), day(2), "700", dt.datetime(2025, 3, 5, 12))]
    gifts = spark.createDataFrame(rows, "gift_id long, opened_at string, accepted_at string, final_amount_cents string, loaded_at timestamp_ntz")
    for name in ("batch_id", "product_id", "recipient_email", "sent_at", "shipped_at", "delivered_at", "was_swapped"):
        gifts = gifts.withColumn(name, F.lit(None).cast("string"))
    found = {r.accepted_date.day: tuple(r)[1:] for r in restatements.gmv_restatements(gifts, pinned()).collect()}
    assert found == {1: (500, 0, 0, 0, None), 2: (0, 700, 700, 700, 1.0)}


def test_reconciled_totals(tables):
    _, models, _, _, rows = tables
    found = {r.measure: r for r in reconcile(models.table, pinned()).collect()}
    assert len(found) == 5 and found["enriched_gifts"].model_value == len(rows)
    gifts = models.stg_gifts.collect()
    assert found["enriched_gifts"].source_value == found["sender_gifts"].source_value == len(gifts)
    assert found["lifetime_cents"].source_value == sum(g.final_amount_cents or 0 for g in gifts if g.was_accepted)
    assert found["lifetime_cents"].model_value == sum(g.final_amount_cents or 0 for g in rows if g.was_accepted)
    alerts = reconcile_alerts(reconcile(models.table, pinned())).collect()
    assert {a.measure for a in alerts} == {m for m, r in found.items() if r.model_value != r.source_value}


def test_totals_agree_when_no_lookup_repeats_a_key(spark, tables):
    _, models, *_ = tables
    raw = models.raw
    once = GiftModels(type(raw)(
        companies=raw.companies.dropDuplicates(["company_id"]), users=raw.users.dropDuplicates(["user_id"]),
        gift_batches=raw.gift_batches.dropDuplicates(["batch_id"]), gifts=raw.gifts, products=raw.products.dropDuplicates(["product_id"]),
    ), pinned())
    assert {r.difference for r in reconcile(once.table, pinned()).collect()} == {0}
