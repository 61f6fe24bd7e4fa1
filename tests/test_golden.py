"""Expected values worked out by hand from the segment, GMV, acceptance and
lifetime-value rules on the nine-gift data set."""

import datetime as dt

import pytest

from ribbon.config import pinned
from ribbon.plans.build import GiftModels
from tests.golden import golden_raw

D = dt.date


@pytest.fixture(scope="module")
def models(spark):
    return GiftModels(golden_raw(spark), pinned())


def test_days_to_accept_and_flags(models):
    rows = {r.gift_id: r for r in models.stg_gifts.collect()}
    assert [rows[g].days_to_accept for g in range(1, 10)] == [0, 0, 0, 2, None, 1, 9, None, None]
    assert [g for g in range(1, 10) if rows[g].has_lifecycle_anomaly] == [3, 4]
    assert [g for g in range(1, 10) if rows[g].is_lifecycle_censored] == [7]


def test_segments(models):
    rows = sorted((tuple(r) for r in models.int_sender_segment.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert rows == [
        (None, 1, None, 0.0, "targeted"),
        (1, 8, 2, 0.8, "targeted"),
    ]


def test_gmv_daily(models):
    rows = sorted(
        (r.accepted_date, r.gifts_accepted, r.gifts_swapped, r.gmv_cents, r.gmv_usd, r.avg_amount_usd, r.sender_segment)
        for r in models.fct_gmv_daily.collect()
    )
    assert rows == [
        (D(2025, 1, 2), 2, 1, 2001, 20.01, 10.01, "targeted"),
        (D(2025, 7, 1), 1, 0, 2000, 20.0, 20.0, "targeted"),
        (D(2025, 12, 31), 1, 0, 3000, 30.0, 30.0, "targeted"),
    ]


def test_acceptance_rate(models):
    rows = sorted(
        (r.sent_date, r.sender_segment or "", r.gifts_sent, r.gifts_accepted, r.acceptance_rate)
        for r in models.fct_acceptance_rate.collect()
    )
    assert rows == [
        (D(2025, 1, 1), "targeted", 3, 2, 0.6667),
        (D(2025, 3, 1), "", 1, 0, 0.0),
        (D(2025, 6, 30), "targeted", 1, 1, 1.0),
        (D(2025, 12, 22), "targeted", 1, 1, 1.0),
    ]


def test_sender_ltv(models):
    rows = {r.sender_user_id: r for r in models.fct_sender_ltv.collect()}
    assert set(rows) == {1, 2, 3}
    got = [
        (
            rows[u].company_id,
            rows[u].sender_segment,
            rows[u].sender_tenure_days,
            rows[u].gifts_sent,
            rows[u].gifts_accepted,
            rows[u].acceptance_rate,
            rows[u].gmv_lifetime_usd,
            rows[u].gmv_first_180d_usd,
        )
        for u in (1, 2, 3)
    ]
    assert got == [
        (1, "targeted", 179, 6, 5, 0.8333, 52.01, 32.01),
        (1, "targeted", 0, 2, 1, 0.5, 30.0, None),
        (None, None, 0, 1, 0, 0.0, 0.0, 0.0),
    ]
