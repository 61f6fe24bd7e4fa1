"""Company statements, retention cohorts and the effect of reminders against plain loops over the rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ribbon.config import pinned
from ribbon.plans import statements
from ribbon.plans.build import GiftModels
from ribbon.plans.segments import matured_clean
from ribbon.plans.staging import type_gifts
from ribbon.sources.raw import read_gift_events
from ribbon.sources.store import TableStore


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(spark, request):
    root = request.getfixturevalue(request.param)
    return GiftModels.from_path(spark, root, pinned()), read_gift_events(spark, root)


def month_of(time):
    return None if time is None else dt.date(time.year, time.month, 1)


def after(month, months=1):
    whole = month.year * 12 + month.month - 1 + months
    return dt.date(whole // 12, whole % 12 + 1, 1)


def expected_statements(rows, company_of):
    """Charges of all gifts at each month end, compared with those a month earlier."""
    landed = defaultdict(list)
    for r in rows:
        landed[month_of(r.loaded_at)].append(r)
    known, before, balance, out = {}, {}, defaultdict(int), set()
    for month in sorted(landed):
        for r in landed[month]:
            if r.gift_id not in known or known[r.gift_id].loaded_at < r.loaded_at:
                known[r.gift_id] = r
        now = {(g, company_of.get(r.batch_id)): r.final_amount_cents or 0 for g, r in known.items() if r.was_accepted}
        totals = defaultdict(lambda: [0, 0])
        for key in now.keys() | before.keys():
            old, new = before.get(key, 0), now.get(key, 0)
            if old != new:
                totals[key[1]][old != 0] += new - old
        for company, (charged, corrected) in totals.items():
            balance[company] += charged + corrected
            assert balance[company] == sum(v for (_, c), v in now.items() if c == company)
            out.add((company, month, charged, corrected, charged + corrected, balance[company]))
        before = now
    return out


def test_statements(spark, tables, tmp_path):
    models, _ = tables
    rows = type_gifts(models.raw.gifts, pinned(), keep=("loaded_at",)).collect()
    company = {u.user_id: u.company_id for u in models.stg_users.collect()}
    company_of = {b.batch_id: company.get(b.sender_user_id) for b in models.stg_gift_batches.collect()}
    expected = expected_statements(rows, company_of)

    store = TableStore(spark, str(tmp_path / "statements"))
    half = statements.close_months(store, statements.monthly_charges(models), dt.date(2025, 6, 1)).collect()
    assert {tuple(r) for r in half} == {r for r in expected if r[1] <= dt.date(2025, 6, 1)}
    full = statements.close_months(store, statements.monthly_charges(models), statements.last_landing_month(models)).collect()
    assert len(full) == len(expected) and {tuple(r) for r in full} == expected


def made_up_gifts(spark, rows):
    """Made-up extract rows: gift, batch, amount and day of landing; all accepted."""
    gifts = spark.createDataFrame(
        [(g, b, "2025-01-02 10:00:00", str(cents), dt.datetime(2025, month, 3)) for g, b, cents, month in rows],
        "gift_id long, batch_id long, accepted_at string, final_amount_cents string, loaded_at timestamp",
    )
    for name in ("product_id", "recipient_email", "sent_at", "opened_at", "shipped_at", "delivered_at", "was_swapped"):
        gifts = gifts.withColumn(name, F.lit(None).cast("string"))
    return gifts


def test_closed_statements_stay_and_moved_gifts_are_corrected(spark, tables, tmp_path):
    models, _ = tables
    company = {u.user_id: u.company_id for u in models.stg_users.collect()}
    batches = {}
    for b in models.stg_gift_batches.orderBy("batch_id").collect():
        if company.get(b.sender_user_id) is not None:
            batches.setdefault(company[b.sender_user_id], b.batch_id)
    (one, first), (two, second) = list(batches.items())[:2]

    def with_gifts(rows):
        raw = models.raw
        return GiftModels(type(raw)(companies=raw.companies, users=raw.users, gift_batches=raw.gift_batches, gifts=made_up_gifts(spark, rows), products=raw.products), pinned())

    store = TableStore(spark, str(tmp_path / "moved"))
    rows = [(1, first, 500, 1), (2, first, 300, 1), (1, second, 500, 2), (2, first, 250, 2), (2, first, 250, 3)]
    found = statements.close_months(store, statements.monthly_charges(with_gifts(rows)), dt.date(2025, 3, 1)).collect()
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    expected = {(one, january, 800, 0, 800, 800), (one, february, 0, -550, -550, 250), (two, february, 500, 0, 500, 500)}
    assert {tuple(r) for r in found} == expected

    # A row that claims to have landed in a closed month changes nothing there.
    late = with_gifts([*rows, (3, first, 999, 1), (4, second, 100, 4)])
    found = statements.close_months(store, statements.monthly_charges(late), dt.date(2025, 4, 1)).collect()
    assert {tuple(r) for r in found} == expected | {(two, dt.date(2025, 4, 1), 100, 0, 100, 600)}
