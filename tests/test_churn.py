"""Churn scores: who is scored, how well, and that later batches have no part in them."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ribbon.config import pinned
from ribbon.plans.build import GiftModels
from ribbon.plans.churn import CUTOFFS, PAUSE, sender_churn_risk
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_scores(spark, tmp_path, folder):
    models = GiftModels.from_path(spark, os.path.join(data_dir(), folder), pinned())
    created = defaultdict(set)
    for b in models.stg_gift_batches.collect():
        if b.sender_user_id is not None and b.batch_created_at is not None:
            created[b.sender_user_id].add(b.batch_created_at)
    found = sender_churn_risk(models, str(tmp_path / "all")).collect()
    last = {(c.date(), s, max(t for t in times if t < c)) for c in CUTOFFS for s, times in created.items() if min(times) < c}
    assert len(found) == len(last) and {tuple(r)[:3] for r in found} == last
    assert all(0 <= r.churn_risk <= 1 for r in found)

    start = CUTOFFS[0]
    scores = {r.sender_user_id: r.churn_risk for r in found if r.cutoff == start.date()}
    paused = [v for s, v in scores.items() if not any(start <= t < start + PAUSE for t in created[s])]
    others = [v for s, v in scores.items() if any(start <= t < start + PAUSE for t in created[s])]
    if min(len(paused), len(others)) >= 50:
        area = sum((p > o) + (p == o) / 2 for p in paused for o in others) / (len(paused) * len(others))
        assert area >= 0.65, area

    # Without any batch from the first cutoff on, its scores are the same.
    raw = models.raw
    cut = GiftModels(type(raw)(companies=raw.companies, users=raw.users, gift_batches=raw.gift_batches, gifts=raw.gifts, products=raw.products), pinned())
    cut.__dict__["stg_gift_batches"] = models.stg_gift_batches.where(F.col("batch_created_at") < F.lit(start))
    again = sender_churn_risk(cut, str(tmp_path / "cut")).where(F.col("cutoff") == F.lit(start.date())).collect()
    assert {r.sender_user_id: r.churn_risk for r in again} == pytest.approx(scores)
