"""Estimates, samples, curves and graph groups against brute-force versions."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ribbon.config import pinned
from ribbon.plans import reports
from ribbon.plans.build import GiftModels
from ribbon.plans.segments import sender_segments
from ribbon.plans import quality


@pytest.fixture(scope="module")
def small(spark):
    from tests.conftest import data_dir

    return GiftModels.from_path(spark, os.path.join(data_dir(), "sf0.01"), pinned())


@pytest.fixture(scope="module")
def enriched_pdf(small):
    return small.int_gifts_enriched.toPandas()


def test_components_on_a_chain(spark):
    # made-up graph: 1-a-2-b-3 and a lone 7, plus a hub shared by 4 and 5
    edges = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (7, "z"), (4, "hub"), (5, "hub")], "company_id long, recipient string"
    )
    from ribbon.operators.components import connected_components

    got = {r.company_id: r.group_id for r in connected_components(edges, "company_id", "recipient").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 4: 4, 5: 4}


def test_segment_drift_matches_rerun_per_month_end(small):
    got = {(r.month_end, r.company_id): r for r in reports.segment_drift_monthly(small).collect()}
    previous = {}
    for month in range(1, 13):
        end = (dt.date(2025, month, 1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        visible = small.int_gifts_enriched.where(F.to_date("sent_at") <= F.lit(end))
        segs = sender_segments(visible, small.config.with_as_of(end)).collect()
        for r in segs:
            row = got[(end, r.company_id)]
            assert (row.total_gifts_sent, row.median_gifts_per_batch, row.sender_segment) == (
                r.total_gifts_sent,
                r.median_gifts_per_batch,
                r.sender_segment,
            )
            prior = previous.get(r.company_id)
            assert row.changed == (None if prior is None else prior != r.sender_segment)
        assert len([k for k in got if k[0] == end]) == len(segs)
        previous = {r.company_id: r.sender_segment for r in segs}


def test_company_health_matches_pandas(small, enriched_pdf):
    got = {r.company_id: r for r in reports.company_health(small).collect()}
    pdf = enriched_pdf[enriched_pdf["company_id"].notna()].copy()
    pdf["sent_date"] = pdf["sent_at"].dt.normalize()
    cutoff = np.datetime64("2025-12-22")
    for company, part in pdf.groupby("company_id"):
        row = got[int(company)]
        assert row.senders == part["sender_user_id"].dropna().nunique()
        assert row.batches == part["batch_id"].dropna().nunique()
        weeks = (part["sent_date"] - pd_to_days(part["sent_date"].dt.weekday)).dropna().nunique()
        assert row.active_weeks == weeks
        mature = part[(part["sent_date"] <= cutoff) & ~part["has_lifecycle_anomaly"]]
        monthly = mature.groupby(mature["sent_date"].dt.month)["was_accepted"].mean()
        if len(monthly) >= 2:
            slope = np.polyfit(monthly.index.astype(float), monthly.values.astype(float), 1)[0]
            assert abs(row.acceptance_trend - slope) <= 0.00005 + 1e-9
        else:
            assert row.acceptance_trend is None


def pd_to_days(series):
    import pandas as pd

    return pd.to_timedelta(series, unit="D")


def test_source_profile_matches_pandas(small):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in quality.source_profile(small).collect()}
    for table in ("companies", "users", "gift_batches", "gifts", "products"):
        pdf = getattr(small.raw, table).toPandas()
        for column in pdf.columns:
            values = pdf[column]
            assert got[(table, column)] == (len(values), int(values.isna().sum()), values.dropna().nunique())


def test_sketched_source_profile_is_close(small):
    exact = {(r.table_name, r.column_name): r for r in quality.source_profile(small).collect()}
    sketched = {(r.table_name, r.column_name): r for r in quality.source_profile(small, exact=False).collect()}
    assert set(exact) == set(sketched)
    for key, row in exact.items():
        other = sketched[key]
        assert (other.row_count, other.null_count) == (row.row_count, row.null_count)
        assert abs(other.distinct_count - row.distinct_count) <= 0.05 * row.distinct_count


def test_gmv_rollup_grains_add_up(small):
    monthly = reports.gmv_rollup(small, "month").toPandas()
    quarterly = reports.gmv_rollup(small, "quarter").toPandas()
    daily = reports.gmv_rollup(small, "day").toPandas()
    for frame in (monthly, quarterly, daily):
        frame["sender_segment"] = frame["sender_segment"].fillna("-")
    monthly["quarter"] = monthly["month_start"].map(lambda d: d.replace(month=3 * ((d.month - 1) // 3) + 1, day=1))
    from_months = monthly.groupby(["quarter", "sender_segment"])[["gifts_accepted", "gmv_cents"]].sum()
    direct = quarterly.set_index(["quarter_start", "sender_segment"])[["gifts_accepted", "gmv_cents"]]
    direct.index.names = ["quarter", "sender_segment"]
    assert from_months.sort_index().equals(direct.sort_index().astype(from_months.dtypes.to_dict()))
    assert daily["gmv_cents"].sum() == monthly["gmv_cents"].sum()
    with pytest.raises(ValueError):
        reports.gmv_rollup(small, "fortnight")
