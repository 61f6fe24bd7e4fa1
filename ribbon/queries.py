"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
five raw tables (``<root>/<table>.parquet``) and returns a DataFrame.

Reports are measured from ``REPORTING_AS_OF``, the date the 2025 extracts
are reported at, so that their figures are reproducible; pass ``as_of`` to
measure from another date (for instance ``datetime.date.today()``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ribbon.config import PINNED_AS_OF, RunConfig
from ribbon.plans import  quality, reports, restatements, statements
from ribbon.plans.build import GiftModels
from ribbon.plans.churn import sender_churn_risk as _churn_risk
from ribbon.plans.early_value import early_sender_value as _early_value
from ribbon.plans.refresh import refresh_all_models as _refresh
from ribbon.plans.reconcile import reconcile, reconcile_alerts
from ribbon.session import scratch_path
from ribbon.sources.raw import read_gift_events
from ribbon.sources.store import TableStore, new_run_id

REPORTING_AS_OF = PINNED_AS_OF


def models(spark: SparkSession, root: str, as_of: dt.date = REPORTING_AS_OF) -> GiftModels:
    return GiftModels.from_path(spark, root, RunConfig(as_of=as_of))


# staging and model tables
def stage_companies(spark: SparkSession, root: str) -> DataFrame:
    """Typed companies: numeric headcount, lowercased industry and plan."""
    return models(spark, root).stg_companies


def stage_users(spark: SparkSession, root: str) -> DataFrame:
    """Typed users with a parsed signup time."""
    return models(spark, root).stg_users


def stage_gift_batches(spark: SparkSession, root: str) -> DataFrame:
    """Typed batches: parsed times, lowercased gift type, boolean flag."""
    return models(spark, root).stg_gift_batches


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed products: lowercased category, integer price, swag flag."""
    return models(spark, root).stg_products


def stage_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Current gifts, typed, with lifecycle, anomaly and censoring flags."""
    return models(spark, root).stg_gifts


def build_gifts_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each current gift with its batch, sender, company and product."""
    return models(spark, root).int_gifts_enriched


def build_sender_segments(spark: SparkSession, root: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Each company labelled mass_outreach or targeted."""
    return models(spark, root, as_of).int_sender_segment


def build_gmv_daily(spark: SparkSession, root: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Daily GMV by acceptance date and six dimensions."""
    return models(spark, root, as_of).fct_gmv_daily


def build_acceptance_rate(spark: SparkSession, root: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Matured acceptance rate by send date and five dimensions."""
    return models(spark, root, as_of).fct_acceptance_rate


def build_sender_ltv(spark: SparkSession, root: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Per-sender lifetime value and first-window value."""
    return models(spark, root, as_of).fct_sender_ltv


def _report(fn):
    def run(spark: SparkSession, root: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
        return fn(models(spark, root, as_of))

    run.__name__ = fn.__name__
    run.__qualname__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


gmv_daily_by_segment = _report(reports.gmv_daily_by_segment)
gmv_weekly_by_segment = _report(reports.gmv_weekly_by_segment)
gmv_monthly_by_segment = _report(reports.gmv_monthly_by_segment)
gmv_category_mix = _report(reports.gmv_category_mix)
gmv_category_monthly = _report(reports.gmv_category_monthly)
brand_gmv_ranking = _report(reports.brand_gmv_ranking)
swap_rate_by_category = _report(reports.swap_rate_by_category)
censored_gmv_impact = _report(reports.censored_gmv_impact)
acceptance_daily_by_segment = _report(reports.acceptance_daily_by_segment)
international_acceptance_gap = _report(reports.international_acceptance_gap)
scheduled_vs_immediate_acceptance = _report(reports.scheduled_vs_immediate_acceptance)
acceptance_drift = _report(reports.acceptance_drift)
acceptance_latency_curve = _report(reports.acceptance_latency_curve)
segment_concentration = _report(reports.segment_concentration)
segment_threshold_profile = _report(reports.segment_threshold_profile)
batch_size_dispersion = _report(reports.batch_size_dispersion)
lifecycle_funnel = _report(reports.lifecycle_funnel)
in_flight_gifts = _report(reports.in_flight_gifts)
open_to_accept_timing = _report(reports.open_to_accept_timing)
ltv_cohort_summary = _report(reports.ltv_cohort_summary)
never_converted_senders = _report(reports.never_converted_senders)
signup_after_first_batch = _report(reports.signup_after_first_batch)
users_never_sent = _report(reports.users_never_sent)
q4_readiness_pacing = _report(reports.q4_readiness_pacing)
company_health = _report(reports.company_health)
metrics_daily_rolling = _report(reports.metrics_daily_rolling)
segment_drift_monthly = _report(reports.segment_drift_monthly)
stage_gap_percentiles = _report(reports.stage_gap_percentiles)

anomaly_breakdown = _report(quality.anomaly_breakdown)
censoring_breakdown = _report(quality.censoring_breakdown)
amount_consistency = _report(quality.amount_consistency)
dq_weekly_monitors = _report(quality.dq_weekly_monitors)
dq_weekly_alerts = _report(quality.dq_weekly_alerts)
source_profile = _report(quality.source_profile)
duplicate_key_report = _report(quality.duplicate_key_report)
orphaned_references = _report(quality.orphaned_references)


def quarantine_bad_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Raw gift rows failing validation, with the first failed check."""
    return quality.quarantine_bad_gifts(models(spark, root).raw.gifts)


def refresh_all_models(spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Rebuild all ten tables from the raw tables; report rows written per table.

    Tables go to ``out_root`` (default: a folder under the shared checkpoint
    folder named by ``spark.checkpoint.dir``).
    """
    m = models(spark, root, as_of)
    return _refresh(spark, m.raw, out_root or scratch_path(spark, "ribbon-models"), m.config)


def gmv_restatements(spark: SparkSession, root: str) -> DataFrame:
    """GMV per accepted date as known 1, 7 and 30 days later, and as known now."""
    m = models(spark, root)
    return restatements.gmv_restatements(m.raw.gifts, m.config)


def reconcile_models(spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Refresh all models, then compare their totals with the current gifts.

    Differences are published as alerts in the table ``reconcile_alerts``.
    """
    m, run_id = models(spark, root, as_of), new_run_id()
    store = TableStore(spark, out_root or scratch_path(spark, f"ribbon-models-{run_id}"))
    _refresh(spark, m.raw, store.root, m.config, run_id)
    found = reconcile(lambda name: spark.read.parquet(store.completed_in_run(name, run_id)), m.config)
    store.write(reconcile_alerts(found), "reconcile_alerts", run_id)
    return found


def early_sender_value(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Predicted value of the first 180 days for senders who started lately."""
    return _early_value(models(spark, root), model_dir or scratch_path(spark, f"early-value-{new_run_id()}"))


def monthly_company_statements(spark: SparkSession, root: str, out_root: str | None = None, through: dt.date | None = None) -> DataFrame:
    """Charges and corrections per company and month.

    Months up to ``through`` (its first day; default: the last month in which rows landed) are
    closed in the table under ``out_root``; those closed before stay unchanged.
    """
    m = models(spark, root)
    store = TableStore(spark, out_root or scratch_path(spark, f"statements-{new_run_id()}"))
    return statements.close_months(store, statements.monthly_charges(m), through or statements.last_landing_month(m))


def sender_churn_risk(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Risk in [0, 1] that a sender creates no batch in the 90 days after each cutoff."""
    return _churn_risk(models(spark, root), model_dir or scratch_path(spark, f"churn-risk-{new_run_id()}"))
