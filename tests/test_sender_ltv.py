"""Sender lifetime value against sums made gift by gift."""

import datetime
from collections import defaultdict

import pytest

from ribbon.config import pinned
from ribbon.plans import reports
from ribbon.plans.build import GiftModels


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sender_values_gift_by_gift(spark, request, which):
    models = GiftModels.from_path(spark, request.getfixturevalue(which), pinned())
    start, window = {}, datetime.timedelta(days=180)
    for r in models.stg_gift_batches.select("sender_user_id", "batch_created_at").collect():
        if r.batch_created_at is not None:
            start[r.sender_user_id] = min(start.get(r.sender_user_id, r.batch_created_at), r.batch_created_at)
    gifts = defaultdict(list)
    for r in models.int_gifts_enriched.select("sender_user_id", "sent_at", "was_accepted", "final_amount_cents").collect():
        gifts[r.sender_user_id].append(r)
    found = {r.sender_user_id: r for r in models.fct_sender_ltv.collect()}
    assert found.keys() == gifts.keys()
    for sender, own in gifts.items():
        row = found[sender]
        paid = [g for g in own if g.was_accepted]
        assert (row.gifts_sent, row.gifts_accepted) == (len(own), len(paid))
        assert round(row.gmv_lifetime_usd * 100) == sum(g.final_amount_cents or 0 for g in paid)
        first = start.get(sender) if sender is not None else None
        if first is not None and first.date() + window <= datetime.date(2026, 1, 5) and row.gmv_first_180d_usd is not None:
            early = [g for g in paid if g.sent_at is not None and g.sent_at < first + window]
            assert round(row.gmv_first_180d_usd * 100) == sum(g.final_amount_cents or 0 for g in early)
        elif first is not None and first.date() + window > datetime.date(2026, 1, 5):
            assert row.gmv_first_180d_usd is None
    never = {r.sender_user_id for r in reports.never_converted_senders(models).collect()}
    assert never == {s for s, own in gifts.items() if not any(g.was_accepted for g in own)}
    assert sum(r.senders for r in reports.ltv_cohort_summary(models).collect()) == len(gifts)
