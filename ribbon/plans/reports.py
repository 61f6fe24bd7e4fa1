"""Reporting analyses over the models.

Each function takes the models of one run (``GiftModels``) and returns a
DataFrame.  Anything keyed by segment aggregates by company first and
attaches segments to the partial result (see ``ribbon.plans.marts``), so
the few bulk companies never funnel their gifts through one task.  Small
results that need a total over all rows (shares) use a window over the
already aggregated rows, whose count is bounded by the number of segments,
categories or calendar days.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ribbon.functions.calendar import month_start, week_start
from ribbon.functions.numeric import round_ratio, usd
from ribbon.operators.quantiles import rank_quantile, rank_select
from ribbon.plans import marts
from ribbon.plans.build import GiftModels
from ribbon.session import checkpoint_root
from ribbon.plans.segments import is_mature, matured_clean, segments_from_batch_counts

SEGMENT_NAMES = ("mass_outreach", "targeted")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as a value, keeping one copy of each key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    elif how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"_r_{k}"))
    return joined.drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------- GMV views


def gmv_by_segment(m: GiftModels, bucket: Column, bucket_name: str, with_mean: bool) -> DataFrame:
    rows = m.int_gifts_enriched
    partials = marts.gmv_partials(rows.withColumn(bucket_name, bucket), [bucket_name])
    rolled = marts.rollup_gmv(marts.with_segment(partials, m.int_sender_segment), [bucket_name, "sender_segment"])
    cols = [bucket_name, "sender_segment", "gifts_accepted", "gmv_cents", "gmv_usd"]
    return rolled.select(*cols, *(["avg_amount_usd"] if with_mean else []))


def gmv_daily_by_segment(m: GiftModels) -> DataFrame:
    """Daily GMV by acceptance date and sender segment."""
    return gmv_by_segment(m, F.to_date("accepted_at"), "accepted_date", with_mean=False)


GMV_GRAINS = {"day": "accepted_date", "week": "week_start", "month": "month_start", "quarter": "quarter_start"}


def gmv_rollup(m: GiftModels, grain: str) -> DataFrame:
    """GMV by acceptance ``grain`` (day, week, month or quarter) and segment.

    Weeks start on Monday.  The mean amount is rebuilt from summed cents and
    counts of non-NULL amounts, never by averaging finer averages.
    """
    if grain not in GMV_GRAINS:
        raise ValueError(f"grain must be one of {sorted(GMV_GRAINS)}")
    day = F.to_date("accepted_at")
    bucket = day if grain == "day" else F.date_trunc(grain, day).cast("date")
    return gmv_by_segment(m, bucket, GMV_GRAINS[grain], with_mean=True)


def gmv_weekly_by_segment(m: GiftModels) -> DataFrame:
    """GMV by Monday-start acceptance week and sender segment."""
    return gmv_rollup(m, "week")


def gmv_monthly_by_segment(m: GiftModels) -> DataFrame:
    """GMV by acceptance month and sender segment."""
    return gmv_rollup(m, "month")


def gmv_category_mix(m: GiftModels) -> DataFrame:
    """GMV by product category, with each category's share of all GMV."""
    amount = F.col("final_amount_cents")
    per_category = (
        marts.gmv_rows(m.int_gifts_enriched)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("gifts_accepted"), F.sum(amount).alias("gmv_cents"))
    )
    everything = Window.partitionBy()
    return per_category.select(
        "category",
        "gifts_accepted",
        "gmv_cents",
        usd("gmv_cents").alias("gmv_usd"),
        round_ratio(F.col("gmv_cents"), F.sum("gmv_cents").over(everything), 4).alias("gmv_share"),
    )


def gmv_category_monthly(m: GiftModels) -> DataFrame:
    """GMV by acceptance month and product category, with each category's
    share of that month's GMV, to follow the category mix through the year."""
    per = (
        marts.gmv_rows(m.int_gifts_enriched)
        .groupBy(month_start("accepted_date").alias("month_start"), "category")
        .agg(F.count(F.lit(1)).alias("gifts_accepted"), F.sum("final_amount_cents").alias("gmv_cents"))
    )
    month = Window.partitionBy("month_start")
    return per.select(
        "month_start",
        "category",
        "gifts_accepted",
        "gmv_cents",
        usd("gmv_cents").alias("gmv_usd"),
        round_ratio(F.col("gmv_cents"), F.sum("gmv_cents").over(month), 4).alias("month_share"),
    )


def brand_gmv_ranking(m: GiftModels, top: int = 20) -> DataFrame:
    """The ``top`` brands by GMV (ties by brand name in code-point order)."""
    per_brand = (
        marts.gmv_rows(m.int_gifts_enriched)
        .where(F.col("brand_name").isNotNull())
        .groupBy("brand_name")
        .agg(F.sum("final_amount_cents").alias("gmv_cents"), F.count(F.lit(1)).alias("gifts_accepted"))
    )
    order = [F.col("gmv_cents").desc_nulls_last(), F.col("brand_name").asc()]
    leaders = per_brand.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "brand_name",
        "gmv_cents",
        "gifts_accepted",
    )


def swap_rate_by_category(m: GiftModels) -> DataFrame:
    """How often recipients swap the chosen product, by category."""
    return (
        marts.gmv_rows(m.int_gifts_enriched)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("gifts_accepted"), F.count_if(F.col("was_swapped")).alias("gifts_swapped"))
        .withColumn("swap_rate", round_ratio("gifts_swapped", "gifts_accepted", 4))
    )


def censored_gmv_impact(m: GiftModels) -> DataFrame:
    """Per acceptance day: GMV, GMV without snapshot-censored gifts, share of all GMV."""
    amount = F.col("final_amount_cents")
    daily = (
        marts.gmv_rows(m.int_gifts_enriched)
        .groupBy("accepted_date")
        .agg(
            F.sum(amount).alias("gmv_cents"),
            F.coalesce(F.sum(F.when(~F.col("is_lifecycle_censored"), amount)), F.lit(0)).alias(
                "gmv_cents_uncensored"
            ),
        )
    )
    return daily.select(
        "accepted_date",
        "gmv_cents",
        F.col("gmv_cents_uncensored").cast("long").alias("gmv_cents_uncensored"),
        round_ratio(F.col("gmv_cents"), F.sum("gmv_cents").over(Window.partitionBy()), 4).alias("share_of_total"),
    )


# --------------------------------------------------------- acceptance views


def acceptance_by(m: GiftModels, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Matured, non-anomalous acceptance per ``keys`` (segment allowed)."""
    own = [k for k in keys if k != "sender_segment"]
    rows = m.int_gifts_enriched.where(matured_clean(m.config)).withColumn("sent_date", F.to_date("sent_at"))
    partial = rows.groupBy(*own, "company_id").agg(
        F.count(F.lit(1)).alias("gifts_sent"),
        F.count_if(F.col("was_accepted")).alias("gifts_accepted"),
        F.sum("days_to_accept").alias("_days"),
        F.count("days_to_accept").alias("_days_n"),
    )
    rolled = marts.with_segment(partial, m.int_sender_segment).groupBy(*keys).agg(
        F.sum("gifts_sent").cast("long").alias("gifts_sent"),
        F.sum("gifts_accepted").cast("long").alias("gifts_accepted"),
        F.sum("_days").alias("_days"),
        F.sum("_days_n").alias("_days_n"),
    )
    return rolled.withColumn("acceptance_rate", round_ratio("gifts_accepted", "gifts_sent", 4))


def acceptance_daily_by_segment(m: GiftModels) -> DataFrame:
    """Matured acceptance by send date and sender segment."""
    return acceptance_by(m, ["sent_date", "sender_segment"]).select(
        "sent_date", "sender_segment", "gifts_sent", "gifts_accepted", "acceptance_rate"
    )


def international_acceptance_gap(m: GiftModels) -> DataFrame:
    """Matured acceptance of international against domestic batches per segment."""
    return acceptance_by(m, ["sender_segment", "is_international"]).select(
        "sender_segment", "is_international", "gifts_sent", "gifts_accepted", "acceptance_rate"
    )


def scheduled_vs_immediate_acceptance(m: GiftModels) -> DataFrame:
    """Matured acceptance and days to accept of scheduled against immediate batches."""
    return acceptance_by(m, ["sender_segment", "was_scheduled"]).select(
        "sender_segment",
        "was_scheduled",
        "gifts_sent",
        "gifts_accepted",
        "acceptance_rate",
        round_ratio("_days", "_days_n", 2).alias("mean_days_to_accept"),
    )


def acceptance_drift(m: GiftModels, days: int = 28, threshold: Fraction = Fraction(1, 20)) -> DataFrame:
    """Days when a segment's rate is more than ``threshold`` from its pooled
    rate over the previous ``days`` days (days without gifts add nothing)."""
    daily = acceptance_daily_by_segment(m)
    prior = (
        Window.partitionBy("sender_segment")
        .orderBy(F.unix_date("sent_date"))
        .rangeBetween(-days, -1)
    )
    base = daily.select(
        "sent_date",
        "sender_segment",
        F.col("gifts_sent").alias("n"),
        F.col("gifts_accepted").alias("a"),
        F.sum("gifts_sent").over(prior).alias("bn"),
        F.sum("gifts_accepted").over(prior).alias("ba"),
    ).where(F.col("bn") > 0)
    threshold = Fraction(threshold)
    # day_rate - baseline_rate = (a * bn - ba * n) / (n * bn), compared exactly
    diff = F.col("a") * F.col("bn") - F.col("ba") * F.col("n")
    flagged = base.where(F.abs(diff) * F.lit(threshold.denominator) > F.col("n") * F.col("bn") * F.lit(threshold.numerator))
    return flagged.select(
        "sent_date",
        "sender_segment",
        round_ratio("a", "n", 4).alias("day_rate"),
        round_ratio("ba", "bn", 4).alias("baseline_rate"),
        round_ratio(diff, F.col("n") * F.col("bn"), 4).alias("gap"),
    )


def acceptance_latency_curve(m: GiftModels, thresholds=(1, 3, 7, 14)) -> DataFrame:
    """Cumulative share of accepted gifts accepted within n days of sending."""
    days = F.col("days_to_accept")
    population = m.stg_gifts.where(days.isNotNull())
    counts = population.agg(
        F.count(F.lit(1)).alias("population"),
        *[F.count_if(days <= F.lit(t)).alias(f"within_{t}") for t in thresholds],
    )
    stacked = counts.select(
        "population",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).cast("long").alias("max_days"), F.col(f"within_{t}").alias("accepted_gifts"))
                    for t in thresholds
                ]
            )
        ).alias("t"),
    )
    return stacked.select(
        "t.max_days",
        F.col("t.accepted_gifts").cast("long").alias("accepted_gifts"),
        round_ratio("t.accepted_gifts", "population", 4).alias("share"),
    )


# ------------------------------------------------------------ segment audit


def _segment_gift_measures(m: GiftModels) -> DataFrame:
    """Per segment (via company): gifts, GMV cents and matured acceptance counts."""
    c = m.config
    e = m.int_gifts_enriched
    rate_pop = matured_clean(c)
    gmv = F.col("was_accepted") & ~F.col("has_lifecycle_anomaly")
    partial = e.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum(F.when(gmv, F.col("final_amount_cents"))).alias("gmv_cents"),
        F.count_if(rate_pop).alias("matured"),
        F.count_if(rate_pop & F.col("was_accepted")).alias("matured_accepted"),
    )
    return (
        marts.with_segment(partial, m.int_sender_segment)
        .groupBy("sender_segment")
        .agg(
            F.sum("gifts").cast("long").alias("gifts"),
            F.coalesce(F.sum("gmv_cents"), F.lit(0)).cast("long").alias("gmv_cents"),
            F.sum("matured").alias("matured"),
            F.sum("matured_accepted").alias("matured_accepted"),
        )
    )


def segment_concentration(m: GiftModels) -> DataFrame:
    """Each segment's share of companies, gifts and GMV, and its matured rate."""
    companies = m.int_sender_segment.groupBy("sender_segment").agg(F.count(F.lit(1)).alias("companies"))
    measures = _segment_gift_measures(m)
    joined = _null_safe_join(companies, measures, ["sender_segment"], "full")
    everything = Window.partitionBy()
    filled = joined.select(
        "sender_segment",
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        F.coalesce("gifts", F.lit(0)).cast("long").alias("gifts"),
        F.coalesce("gmv_cents", F.lit(0)).cast("long").alias("gmv_cents"),
        "matured",
        "matured_accepted",
    )
    return filled.select(
        "sender_segment",
        "companies",
        "gifts",
        "gmv_cents",
        round_ratio("matured_accepted", "matured", 4).alias("acceptance_rate"),
        round_ratio(F.col("companies"), F.sum("companies").over(everything), 4).alias("company_share"),
        round_ratio(F.col("gifts"), F.sum("gifts").over(everything), 4).alias("gift_share"),
        round_ratio(F.col("gmv_cents"), F.sum("gmv_cents").over(everything), 4).alias("gmv_share"),
    )


def segment_threshold_profile(m: GiftModels) -> DataFrame:
    """Per segment: p90 batch size, mean and lowest company rate, lowest volume.

    Gifts without a company are no segment's; all their figures are in the NULL row.
    """
    seg = m.int_sender_segment
    sizes = marts.with_segment(m.batch_counts, seg)
    p90 = rank_quantile(sizes, ["sender_segment"], "gifts", Fraction(9, 10), "p90_batch_size")
    rate_bp = F.round(F.col("acceptance_rate") * 10000).cast("long")
    label = F.when(F.col("company_id").isNotNull(), F.col("sender_segment"))
    company_stats = seg.groupBy(label.alias("sender_segment")).agg(
        F.sum(rate_bp).alias("_rate_bp"),
        F.count(rate_bp).alias("_rates"),
        F.min("acceptance_rate").alias("min_company_rate"),
        F.min("total_gifts_sent").alias("min_total_gifts"),
    )
    joined = _null_safe_join(p90, company_stats, ["sender_segment"], "full")
    return joined.select(
        "sender_segment",
        F.col("p90_batch_size").cast("long").alias("p90_batch_size"),
        round_ratio("_rate_bp", "_rates", 4, scale=10000).alias("mean_company_rate"),
        "min_company_rate",
        F.col("min_total_gifts").cast("long").alias("min_total_gifts"),
    )


def batch_size_dispersion(m: GiftModels) -> DataFrame:
    """Per company: number of batches, mean, sample variance and largest size."""
    sizes = m.batch_counts
    return sizes.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("gifts").alias("mean_size"),
        F.var_samp("gifts").alias("var_size"),
        F.max("gifts").cast("long").alias("max_size"),
    )


def lifecycle_funnel(m: GiftModels) -> DataFrame:
    """Share of gifts reaching each stage, and opened-but-not-accepted share."""
    e = m.int_gifts_enriched
    stages = ("opened", "accepted", "shipped", "delivered")
    partial = e.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        *[F.count_if(F.col(f"was_{s}")).alias(s) for s in stages],
        F.count_if(F.col("was_opened") & ~F.col("was_accepted")).alias("opened_not_accepted"),
    )
    rolled = marts.with_segment(partial, m.int_sender_segment).groupBy("sender_segment").agg(
        *[F.sum(c).alias(c) for c in ("gifts", *stages, "opened_not_accepted")]
    )
    return rolled.select(
        "sender_segment",
        F.col("gifts").cast("long").alias("gifts"),
        *[round_ratio(s, "gifts", 4).alias(f"{s}_share") for s in stages],
        round_ratio("opened_not_accepted", "opened", 4).alias("opened_not_accepted_share"),
    )


def in_flight_gifts(m: GiftModels) -> DataFrame:
    """Gifts still inside the maturation window by segment and furthest stage."""
    e = m.int_gifts_enriched
    fresh = ~is_mature(m.config) & F.col("sent_at").isNotNull() & ~F.col("has_lifecycle_anomaly")
    stage = (
        F.when(F.col("was_delivered"), "delivered")
        .when(F.col("was_shipped"), "shipped")
        .when(F.col("was_accepted"), "accepted")
        .when(F.col("was_opened"), "opened")
        .otherwise("sent")
    )
    partial = (
        e.where(fresh)
        .withColumn("stage", stage)
        .groupBy("company_id", "stage")
        .agg(
            F.count(F.lit(1)).alias("gifts"),
            F.sum(F.when(F.col("was_accepted"), F.col("final_amount_cents"))).alias("gmv_cents"),
        )
    )
    return (
        marts.with_segment(partial, m.int_sender_segment)
        .groupBy("sender_segment", "stage")
        .agg(
            F.sum("gifts").cast("long").alias("gifts"),
            F.coalesce(F.sum("gmv_cents"), F.lit(0)).cast("long").alias("gmv_cents"),
        )
    )


def open_to_accept_timing(m: GiftModels) -> DataFrame:
    """Hours from first open to acceptance per segment: median, p90, mean."""
    e = m.int_gifts_enriched
    pop = (
        F.col("was_accepted")
        & F.col("was_opened")
        & ~F.col("has_lifecycle_anomaly")
        & ~F.col("is_lifecycle_censored")
    )
    gaps = e.where(pop).select(
        "company_id", F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("accepted_at")).alias("gap_us")
    )
    with_seg = marts.with_segment(gaps, m.int_sender_segment)
    joined = rank_select(
        with_seg, ["sender_segment"], "gap_us", {"_p50": Fraction(1, 2), "_p90": Fraction(9, 10)}, "gifts", "_sum_us"
    )
    hour = 3_600_000_000
    return joined.select(
        "sender_segment",
        "gifts",
        round_ratio("_p50", F.lit(1), 2, scale=hour).alias("p50_gap_hours"),
        round_ratio("_p90", F.lit(1), 2, scale=hour).alias("p90_gap_hours"),
        round_ratio("_sum_us", "gifts", 2, scale=hour).alias("mean_gap_hours"),
    )


# ------------------------------------------------------------------ senders


def ltv_cohort_summary(m: GiftModels) -> DataFrame:
    """Median and mean sender LTV by segment and first-activity month."""
    # one row per sender, checkpointed so the totals and the median both
    # read it instead of each recomputing sender lifetime value
    checkpoint_root(m.raw.gifts.sparkSession)
    ltv = m.fct_sender_ltv.select(
        "sender_segment",
        month_start(F.to_date("first_active_at")).alias("cohort_month"),
        F.round(F.col("gmv_lifetime_usd") * 100).cast("long").alias("ltv_cents"),
        F.round(F.col("gmv_first_180d_usd") * 100).cast("long").alias("first_cents"),
    ).checkpoint()
    keys = ["sender_segment", "cohort_month"]
    stats = ltv.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("senders"),
        F.sum("ltv_cents").alias("_ltv_sum"),
        F.count("first_cents").alias("mature_senders"),
        F.sum("first_cents").alias("_first_sum"),
    )
    median = rank_select(ltv, keys, "ltv_cents", {"_median_cents": Fraction(1, 2)})
    joined = _null_safe_join(stats, median, keys, "left")
    return joined.select(
        *keys,
        "senders",
        usd("_median_cents").alias("median_ltv_usd"),
        round_ratio("_ltv_sum", "senders", 2, scale=100).alias("mean_ltv_usd"),
        "mature_senders",
        round_ratio("_first_sum", "mature_senders", 2, scale=100).alias("mean_first_180d_usd"),
    )


def never_converted_senders(m: GiftModels) -> DataFrame:
    """Senders none of whose gifts were accepted."""
    return m.fct_sender_ltv.where(F.col("gifts_accepted") == 0).select(
        "sender_user_id", "gifts_sent", "first_active_at", "sender_segment"
    )


def signup_after_first_batch(m: GiftModels) -> DataFrame:
    """Users whose recorded signup lies after their first batch."""
    first_batch = m.stg_gift_batches.groupBy("sender_user_id").agg(F.min("batch_created_at").alias("first_batch_at"))
    signup = m.stg_users.groupBy("user_id").agg(F.min("user_created_at").alias("signup_at"))
    joined = signup.join(first_batch, F.col("user_id") == F.col("sender_user_id"), "inner")
    return joined.where(F.col("signup_at") > F.col("first_batch_at")).select(
        "user_id",
        "signup_at",
        "first_batch_at",
        F.timestamp_diff("DAY", F.col("first_batch_at"), F.col("signup_at")).alias("days_after"),
    )


def users_never_sent(m: GiftModels) -> DataFrame:
    """Users with no batch (one row per distinct user_id)."""
    senders = m.raw.gift_batches.select(F.col("sender_user_id").alias("user_id")).where(F.col("user_id").isNotNull())
    return m.raw.users.select("user_id").distinct().join(senders, "user_id", "left_anti")


# ------------------------------------------------------------------ company


def q4_readiness_pacing(m: GiftModels) -> DataFrame:
    """August-to-October against fourth-quarter sending per company."""
    e = m.int_gifts_enriched.where(F.col("company_id").isNotNull())
    day = F.to_date("sent_at")
    aug_oct = day.between(dt.date(2025, 8, 1), dt.date(2025, 10, 31))
    q4 = day.between(dt.date(2025, 10, 1), dt.date(2025, 12, 31))
    counted = F.col("was_accepted") & ~F.col("has_lifecycle_anomaly")
    amount = F.col("final_amount_cents")
    per_company = (
        e.where(aug_oct | q4)
        .groupBy("company_id")
        .agg(
            F.count_if(aug_oct).alias("aug_oct_gifts"),
            F.count_if(q4).alias("q4_gifts"),
            F.coalesce(F.sum(F.when(aug_oct & counted, amount)), F.lit(0)).alias("aug_oct_gmv_cents"),
            F.coalesce(F.sum(F.when(q4 & counted, amount)), F.lit(0)).alias("q4_gmv_cents"),
        )
    )
    return per_company.select(
        "company_id",
        "aug_oct_gifts",
        "q4_gifts",
        F.col("aug_oct_gmv_cents").cast("long").alias("aug_oct_gmv_cents"),
        F.col("q4_gmv_cents").cast("long").alias("q4_gmv_cents"),
        round_ratio("q4_gifts", "aug_oct_gifts", 4).alias("q4_to_aug_oct_ratio"),
    )


def company_health(m: GiftModels) -> DataFrame:
    """Inputs to a company health score.

    Lifetime GMV (anomalous gifts included), senders, batches, active sending
    weeks, swap rate among accepted gifts, and the least-squares slope of the
    monthly matured acceptance rate against month number.
    """
    e = m.int_gifts_enriched.where(F.col("company_id").isNotNull())
    accepted = F.col("was_accepted")
    # Gifts are added up first, so the three distinct counts multiply a few rows per batch and not every gift.
    sends = e.groupBy("company_id", "sender_user_id", "batch_id", week_start(F.to_date("sent_at")).alias("week")).agg(
        F.sum(F.when(accepted, F.col("final_amount_cents"))).alias("cents"),
        F.count_if(accepted & F.col("was_swapped")).alias("swapped"),
        F.count_if(accepted).alias("accepted"),
    )
    base = sends.groupBy("company_id").agg(
        F.count_distinct("sender_user_id").alias("senders"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("week").alias("active_weeks"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("long").alias("gmv_lifetime_cents"),
        F.sum("swapped").alias("_swapped"),
        F.sum("accepted").alias("_accepted"),
    )
    monthly = (
        e.where(matured_clean(m.config))
        .groupBy("company_id", F.month(F.to_date("sent_at")).alias("month"))
        .agg((F.count_if(accepted) / F.count(F.lit(1))).alias("rate"))
    )
    trend = monthly.groupBy("company_id").agg(
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope("rate", F.col("month").cast("double"))).alias("_slope")
    )
    return base.join(trend, "company_id", "left").select(
        "company_id",
        F.col("senders").cast("long").alias("senders"),
        F.col("batches").cast("long").alias("batches"),
        F.col("active_weeks").cast("long").alias("active_weeks"),
        "gmv_lifetime_cents",
        round_ratio("_swapped", "_accepted", 4).alias("swap_rate"),
        F.round("_slope", 4).alias("acceptance_trend"),
    )


def metrics_daily_rolling(
    m: GiftModels, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """One row per day and segment with GMV, gifts sent, active senders and
    7- and 28-day trailing mean GMV over the spine days."""
    e = m.int_gifts_enriched
    seg = m.int_sender_segment
    # each gift becomes two dated events, its send and (when it counts
    # toward GMV) its acceptance, so one aggregation serves both measures
    counts_gmv = F.col("was_accepted") & ~F.col("has_lifecycle_anomaly")
    events = F.explode(
        F.array(
            F.struct(
                F.to_date("sent_at").alias("day"), F.lit(1).alias("sent"), F.lit(None).cast("long").alias("cents")
            ),
            F.struct(
                F.when(counts_gmv, F.to_date("accepted_at")).alias("day"),
                F.lit(0).alias("sent"),
                F.col("final_amount_cents").alias("cents"),
            ),
        )
    )
    dated = (
        e.select("company_id", "sender_user_id", events.alias("ev"))
        .select("company_id", "sender_user_id", "ev.*")
        .where(F.col("day").between(F.lit(start), F.lit(end)))
    )
    per_sender = dated.groupBy("day", "company_id", "sender_user_id").agg(
        F.sum("cents").alias("cents"), F.sum("sent").alias("sent")
    )
    measures = (
        marts.with_segment(per_sender, seg)
        .groupBy("day", "sender_segment")
        .agg(
            F.sum("cents").alias("gmv_cents"),
            F.sum("sent").alias("gifts_sent"),
            F.count_distinct(F.when(F.col("sent") > 0, F.col("sender_user_id"))).alias("active_senders"),
        )
    )
    segments = F.array(*[F.lit(s) for s in SEGMENT_NAMES], F.lit(None).cast("string"))
    spine = (
        e.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
        .select("day", F.explode(segments).alias("sender_segment"))
    )
    daily = _null_safe_join(spine, measures, ["day", "sender_segment"], "left")
    daily = daily.select(
        "day",
        "sender_segment",
        F.coalesce("gmv_cents", F.lit(0)).cast("long").alias("gmv_cents"),
        F.coalesce("gifts_sent", F.lit(0)).cast("long").alias("gifts_sent"),
        F.coalesce("active_senders", F.lit(0)).cast("long").alias("active_senders"),
    )

    def trailing(n: int) -> Window:
        return Window.partitionBy("sender_segment").orderBy("day").rowsBetween(-(n - 1), 0)

    return daily.select(
        "*",
        round_ratio(F.sum("gmv_cents").over(trailing(7)), F.count(F.lit(1)).over(trailing(7)), 2, scale=100).alias(
            "gmv_7d_avg_usd"
        ),
        round_ratio(F.sum("gmv_cents").over(trailing(28)), F.count(F.lit(1)).over(trailing(28)), 2, scale=100).alias(
            "gmv_28d_avg_usd"
        ),
    )


def segment_drift_monthly(m: GiftModels, year: int = 2025) -> DataFrame:
    """The segmentation re-run at every month end of ``year``.

    At month end E the rules see the gifts sent on or before E, with maturity
    measured from E.  Gifts are counted once per (company, batch, send date)
    and each such row is then repeated for the month ends it is visible at
    (at most twelve), so the twelve re-runs cost one pass over the gifts.
    ``changed`` compares with the company's previous month end (NULL when it
    had no gifts yet).
    """
    c = m.config
    e = m.int_gifts_enriched.where(F.col("sent_at").isNotNull())
    clean = ~F.col("has_lifecycle_anomaly")
    daily = e.groupBy("company_id", "batch_id", F.to_date("sent_at").alias("sent_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(clean).alias("n_clean"),
        F.count_if(clean & F.col("was_accepted")).alias("n_accepted"),
    )
    first_end = F.last_day(F.greatest(F.col("sent_date"), F.lit(dt.date(year, 1, 1))))
    month_ends = F.transform(
        F.sequence(F.trunc(first_end, "month"), F.lit(dt.date(year, 12, 1)), F.expr("INTERVAL 1 MONTH")),
        lambda d: F.last_day(d),
    )
    visible = daily.where(F.col("sent_date") <= F.lit(dt.date(year, 12, 31))).select(
        "*", F.explode(month_ends).alias("month_end")
    )
    matured_then = F.col("sent_date") <= F.date_sub("month_end", c.maturity_days)
    counts = visible.groupBy("month_end", "company_id", "batch_id").agg(
        F.sum("n").alias("gifts"),
        F.sum(F.when(matured_then, F.col("n_clean")).otherwise(F.lit(0))).alias("matured"),
        F.sum(F.when(matured_then, F.col("n_accepted")).otherwise(F.lit(0))).alias("matured_accepted"),
    )
    seg = segments_from_batch_counts(counts, c, keys=("month_end",))
    previous = Window.partitionBy("company_id").orderBy("month_end")
    prior = F.lag("sender_segment").over(previous)
    prior_end = F.lag("month_end").over(previous)
    expected_prior_end = F.last_day(F.add_months(F.col("month_end"), -1))
    return seg.select(
        "month_end",
        "company_id",
        "total_gifts_sent",
        "median_gifts_per_batch",
        "sender_segment",
        F.when(prior_end == expected_prior_end, F.col("sender_segment") != prior).alias("changed"),
    )


# Reference SQL (DuckDB) for the reports with as_of 2026-01-05, written
# independently of the DataFrame code above; the tests compare the two.
def _sql(body: str) -> str:
    from ribbon.plans.marts import MART_CTES, _with

    return _with(MART_CTES + ",\n" + body)


def _r(num: str, den: str, places: int, scale: int = 1) -> str:
    from ribbon.plans.marts import _round_sql

    return _round_sql(num, den, places, scale)


def _gmv_bucket_sql(bucket: str, name: str, with_mean: bool) -> str:
    mean = f", {_r('sum(final_amount_cents)', 'count(final_amount_cents)', 2, 100)} AS avg_amount_usd" if with_mean else ""
    return _sql(
        f"""x AS (SELECT *, {bucket} AS {name} FROM gmv_rows)
SELECT {name}, sender_segment, count(*) AS gifts_accepted, CAST(sum(final_amount_cents) AS BIGINT) AS gmv_cents,
       CAST(sum(final_amount_cents) AS DOUBLE) / 100 AS gmv_usd{mean}
FROM x GROUP BY ALL"""
    )


GMV_DAILY_BY_SEGMENT_SQL = _gmv_bucket_sql("accepted_date", "accepted_date", False)
GMV_WEEKLY_BY_SEGMENT_SQL = _gmv_bucket_sql("CAST(date_trunc('week', accepted_date) AS DATE)", "week_start", True)
GMV_MONTHLY_BY_SEGMENT_SQL = _gmv_bucket_sql("CAST(date_trunc('month', accepted_date) AS DATE)", "month_start", True)

GMV_CATEGORY_MIX_SQL = _sql(
    f"""c AS (SELECT category, count(*) AS gifts_accepted, sum(final_amount_cents) AS gmv_cents FROM gmv_rows GROUP BY 1)
SELECT category, gifts_accepted, CAST(gmv_cents AS BIGINT) AS gmv_cents, CAST(gmv_cents AS DOUBLE) / 100 AS gmv_usd,
       {_r('gmv_cents', '(SELECT sum(gmv_cents) FROM c)', 4)} AS gmv_share
FROM c"""
)

BRAND_GMV_RANKING_SQL = _sql(
    """b AS (SELECT brand_name, CAST(sum(final_amount_cents) AS BIGINT) AS gmv_cents, count(*) AS gifts_accepted
      FROM gmv_rows WHERE brand_name IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gmv_cents DESC NULLS LAST, brand_name) AS BIGINT) AS rank,
         brand_name, gmv_cents, gifts_accepted FROM b) WHERE rank <= 20"""
)

SWAP_RATE_BY_CATEGORY_SQL = _sql(
    f"""s AS (SELECT category, count(*) AS a, count(*) FILTER (WHERE was_swapped) AS w FROM gmv_rows GROUP BY 1)
SELECT category, a AS gifts_accepted, w AS gifts_swapped, {_r('w', 'a', 4)} AS swap_rate FROM s"""
)

CENSORED_GMV_IMPACT_SQL = _sql(
    f"""d AS (SELECT accepted_date, sum(final_amount_cents) AS g,
             coalesce(sum(final_amount_cents) FILTER (WHERE NOT is_lifecycle_censored), 0) AS u
      FROM gmv_rows GROUP BY 1)
SELECT accepted_date, CAST(g AS BIGINT) AS gmv_cents, CAST(u AS BIGINT) AS gmv_cents_uncensored,
       {_r('g', '(SELECT sum(g) FROM d)', 4)} AS share_of_total FROM d"""
)

ACCEPTANCE_DAILY_BY_SEGMENT_SQL = _sql(
    f"""a AS (SELECT sent_date, sender_segment, count(*) AS n, count(*) FILTER (WHERE was_accepted) AS k
      FROM matured_rows GROUP BY ALL)
SELECT sent_date, sender_segment, n AS gifts_sent, k AS gifts_accepted, {_r('k', 'n', 4)} AS acceptance_rate FROM a"""
)

INTERNATIONAL_ACCEPTANCE_GAP_SQL = _sql(
    f"""a AS (SELECT sender_segment, is_international, count(*) AS n, count(*) FILTER (WHERE was_accepted) AS k
      FROM matured_rows GROUP BY ALL)
SELECT sender_segment, is_international, n AS gifts_sent, k AS gifts_accepted, {_r('k', 'n', 4)} AS acceptance_rate FROM a"""
)

SCHEDULED_VS_IMMEDIATE_ACCEPTANCE_SQL = _sql(
    f"""a AS (SELECT sender_segment, was_scheduled, count(*) AS n, count(*) FILTER (WHERE was_accepted) AS k,
             sum(days_to_accept) AS ds, count(days_to_accept) AS dn
      FROM matured_rows GROUP BY ALL)
SELECT sender_segment, was_scheduled, n AS gifts_sent, k AS gifts_accepted, {_r('k', 'n', 4)} AS acceptance_rate,
       {_r('ds', 'dn', 2)} AS mean_days_to_accept FROM a"""
)

ACCEPTANCE_DRIFT_SQL = _sql(
    f"""d AS (SELECT sent_date, sender_segment, count(*) AS n, count(*) FILTER (WHERE was_accepted) AS a
      FROM matured_rows GROUP BY ALL),
b AS (SELECT x.sent_date, x.sender_segment, x.n, x.a, sum(y.n) AS bn, sum(y.a) AS ba
      FROM d x JOIN d y ON x.sender_segment IS NOT DISTINCT FROM y.sender_segment
       AND y.sent_date BETWEEN x.sent_date - 28 AND x.sent_date - 1
      GROUP BY ALL)
SELECT sent_date, sender_segment, {_r('a', 'n', 4)} AS day_rate, {_r('ba', 'bn', 4)} AS baseline_rate,
       {_r('a * bn - ba * n', 'n * bn', 4)} AS gap
FROM b WHERE bn > 0 AND 20 * abs(a * bn - ba * n) > n * bn"""
)

ACCEPTANCE_LATENCY_CURVE_SQL = _sql(
    f"""p AS (SELECT days_to_accept FROM stg_gifts WHERE days_to_accept IS NOT NULL),
t AS (SELECT unnest([1, 3, 7, 14]) AS max_days)
SELECT CAST(t.max_days AS BIGINT) AS max_days, count(p.days_to_accept) AS accepted_gifts,
       {_r('count(p.days_to_accept)', '(SELECT count(*) FROM p)', 4)} AS share
FROM t LEFT JOIN p ON p.days_to_accept <= t.max_days GROUP BY t.max_days"""
)

SEGMENT_CONCENTRATION_SQL = _sql(
    f"""c AS (SELECT sender_segment, count(*) AS companies FROM int_sender_segment GROUP BY 1),
g AS (SELECT s.sender_segment, count(*) AS gifts,
             coalesce(sum(e.final_amount_cents) FILTER (WHERE e.was_accepted AND NOT e.has_lifecycle_anomaly), 0) AS gmv,
             count(*) FILTER (WHERE CAST(e.sent_at AS DATE) <= DATE '2025-12-22' AND NOT e.has_lifecycle_anomaly) AS m,
             count(*) FILTER (WHERE CAST(e.sent_at AS DATE) <= DATE '2025-12-22' AND NOT e.has_lifecycle_anomaly
                              AND e.was_accepted) AS k
      FROM int_gifts_enriched e LEFT JOIN seg s ON e.company_id = s.company_id GROUP BY 1),
j AS (SELECT coalesce(c.sender_segment, g.sender_segment) AS sender_segment, coalesce(c.companies, 0) AS companies,
             coalesce(g.gifts, 0) AS gifts, coalesce(g.gmv, 0) AS gmv_cents, g.m, g.k
      FROM c FULL JOIN g ON c.sender_segment IS NOT DISTINCT FROM g.sender_segment)
SELECT sender_segment, companies, gifts, CAST(gmv_cents AS BIGINT) AS gmv_cents, {_r('k', 'm', 4)} AS acceptance_rate,
       {_r('companies', '(SELECT sum(companies) FROM j)', 4)} AS company_share,
       {_r('gifts', '(SELECT sum(gifts) FROM j)', 4)} AS gift_share,
       {_r('gmv_cents', '(SELECT sum(gmv_cents) FROM j)', 4)} AS gmv_share
FROM j"""
)

SEGMENT_THRESHOLD_PROFILE_SQL = _sql(
    f"""b AS (SELECT s.sender_segment, x.n FROM seg_batches x LEFT JOIN seg s ON x.company_id = s.company_id),
r AS (SELECT sender_segment, n, row_number() OVER (PARTITION BY sender_segment ORDER BY n) AS rn,
             count(*) OVER (PARTITION BY sender_segment) AS k FROM b),
p AS (SELECT sender_segment, n AS p90 FROM r WHERE rn = (9 * k + 9) // 10),
c AS (SELECT CASE WHEN company_id IS NOT NULL THEN sender_segment END AS sender_segment, CAST(sum(round(acceptance_rate * 10000)) AS BIGINT) AS bp, count(acceptance_rate) AS rc,
             min(acceptance_rate) AS min_rate, min(total_gifts_sent) AS min_total
      FROM int_sender_segment GROUP BY 1)
SELECT coalesce(p.sender_segment, c.sender_segment) AS sender_segment, CAST(p.p90 AS BIGINT) AS p90_batch_size,
       {_r('c.bp', 'c.rc', 4, 10000)} AS mean_company_rate, c.min_rate AS min_company_rate,
       CAST(c.min_total AS BIGINT) AS min_total_gifts
FROM p FULL JOIN c ON p.sender_segment IS NOT DISTINCT FROM c.sender_segment"""
)

BATCH_SIZE_DISPERSION_SQL = _sql(
    """x AS (SELECT 1)
SELECT company_id, count(*) AS batches, avg(n) AS mean_size, var_samp(n) AS var_size, CAST(max(n) AS BIGINT) AS max_size
FROM seg_batches GROUP BY 1"""
)

LIFECYCLE_FUNNEL_SQL = _sql(
    f"""f AS (SELECT s.sender_segment, count(*) AS n, count(*) FILTER (WHERE was_opened) AS o,
             count(*) FILTER (WHERE was_accepted) AS a, count(*) FILTER (WHERE was_shipped) AS sh,
             count(*) FILTER (WHERE was_delivered) AS d, count(*) FILTER (WHERE was_opened AND NOT was_accepted) AS ona
      FROM int_gifts_enriched e LEFT JOIN seg s ON e.company_id = s.company_id GROUP BY 1)
SELECT sender_segment, n AS gifts, {_r('o', 'n', 4)} AS opened_share, {_r('a', 'n', 4)} AS accepted_share,
       {_r('sh', 'n', 4)} AS shipped_share, {_r('d', 'n', 4)} AS delivered_share,
       {_r('ona', 'o', 4)} AS opened_not_accepted_share FROM f"""
)

IN_FLIGHT_GIFTS_SQL = _sql(
    """f AS (SELECT s.sender_segment, CASE WHEN was_delivered THEN 'delivered' WHEN was_shipped THEN 'shipped'
             WHEN was_accepted THEN 'accepted' WHEN was_opened THEN 'opened' ELSE 'sent' END AS stage, e.*
      FROM int_gifts_enriched e LEFT JOIN seg s ON e.company_id = s.company_id
      WHERE CAST(e.sent_at AS DATE) > DATE '2025-12-22' AND NOT e.has_lifecycle_anomaly)
SELECT sender_segment, stage, count(*) AS gifts,
       CAST(coalesce(sum(final_amount_cents) FILTER (WHERE was_accepted), 0) AS BIGINT) AS gmv_cents
FROM f GROUP BY ALL"""
)

OPEN_TO_ACCEPT_TIMING_SQL = _sql(
    f"""g AS (SELECT s.sender_segment, epoch_us(e.accepted_at) - epoch_us(e.opened_at) AS us
      FROM int_gifts_enriched e LEFT JOIN seg s ON e.company_id = s.company_id
      WHERE e.was_accepted AND e.was_opened AND NOT e.has_lifecycle_anomaly AND NOT e.is_lifecycle_censored),
r AS (SELECT sender_segment, us, row_number() OVER (PARTITION BY sender_segment ORDER BY us) AS rn,
             count(*) OVER (PARTITION BY sender_segment) AS k FROM g),
q AS (SELECT sender_segment, max(us) FILTER (WHERE rn = (k + 1) // 2) AS p50,
             max(us) FILTER (WHERE rn = (9 * k + 9) // 10) AS p90, count(*) AS n, sum(us) AS total FROM r GROUP BY 1)
SELECT sender_segment, n AS gifts, {_r('p50', '1', 2, 3600000000)} AS p50_gap_hours,
       {_r('p90', '1', 2, 3600000000)} AS p90_gap_hours, {_r('total', 'n', 2, 3600000000)} AS mean_gap_hours FROM q"""
)

SIGNUP_AFTER_FIRST_BATCH_SQL = _sql(
    """fb AS (SELECT sender_user_id, min(batch_created_at) AS first_batch_at FROM stg_gift_batches GROUP BY 1),
su AS (SELECT user_id, min(user_created_at) AS signup_at FROM stg_users GROUP BY 1)
SELECT su.user_id, su.signup_at, fb.first_batch_at,
       CAST(trunc((epoch_us(su.signup_at) - epoch_us(fb.first_batch_at)) / 86400000000.0) AS BIGINT) AS days_after
FROM su JOIN fb ON su.user_id = fb.sender_user_id WHERE su.signup_at > fb.first_batch_at"""
)

USERS_NEVER_SENT_SQL = """SELECT DISTINCT user_id FROM users u
WHERE NOT EXISTS (SELECT 1 FROM gift_batches b WHERE b.sender_user_id = u.user_id)"""

Q4_READINESS_PACING_SQL = _sql(
    f"""x AS (SELECT company_id, CAST(sent_at AS DATE) AS d, was_accepted AND NOT has_lifecycle_anomaly AS ok,
             final_amount_cents AS amt FROM int_gifts_enriched WHERE company_id IS NOT NULL),
y AS (SELECT company_id,
             count(*) FILTER (WHERE d BETWEEN DATE '2025-08-01' AND DATE '2025-10-31') AS ao,
             count(*) FILTER (WHERE d BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS q4,
             coalesce(sum(amt) FILTER (WHERE ok AND d BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'), 0) AS aog,
             coalesce(sum(amt) FILTER (WHERE ok AND d BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'), 0) AS q4g
      FROM x GROUP BY 1)
SELECT company_id, ao AS aug_oct_gifts, q4 AS q4_gifts, CAST(aog AS BIGINT) AS aug_oct_gmv_cents,
       CAST(q4g AS BIGINT) AS q4_gmv_cents, {_r('q4', 'ao', 4)} AS q4_to_aug_oct_ratio
FROM y WHERE ao + q4 > 0"""
)

METRICS_DAILY_ROLLING_SQL = _sql(
    f"""spine AS (SELECT CAST(d AS DATE) AS day, s AS sender_segment
      FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d),
           (SELECT unnest(['mass_outreach', 'targeted', NULL]) AS s)),
g AS (SELECT accepted_date AS day, sender_segment, sum(final_amount_cents) AS cents FROM gmv_rows GROUP BY ALL),
sent AS (SELECT CAST(e.sent_at AS DATE) AS day, s.sender_segment, count(*) AS n, count(DISTINCT e.sender_user_id) AS senders
         FROM int_gifts_enriched e LEFT JOIN seg s ON e.company_id = s.company_id GROUP BY ALL),
j AS (SELECT spine.day, spine.sender_segment, CAST(coalesce(g.cents, 0) AS BIGINT) AS gmv_cents,
             coalesce(sent.n, 0) AS gifts_sent, coalesce(sent.senders, 0) AS active_senders
      FROM spine
      LEFT JOIN g ON g.day = spine.day AND g.sender_segment IS NOT DISTINCT FROM spine.sender_segment
      LEFT JOIN sent ON sent.day = spine.day AND sent.sender_segment IS NOT DISTINCT FROM spine.sender_segment),
w AS (SELECT *, sum(gmv_cents) OVER w7 AS s7, count(*) OVER w7 AS n7, sum(gmv_cents) OVER w28 AS s28, count(*) OVER w28 AS n28
      FROM j WINDOW w7 AS (PARTITION BY sender_segment ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
                    w28 AS (PARTITION BY sender_segment ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))
SELECT day, sender_segment, gmv_cents, gifts_sent, active_senders, {_r('s7', 'n7', 2, 100)} AS gmv_7d_avg_usd,
       {_r('s28', 'n28', 2, 100)} AS gmv_28d_avg_usd FROM w"""
)

COMPANY_HEALTH_SQL = _sql(
    f"""e AS (SELECT * FROM int_gifts_enriched WHERE company_id IS NOT NULL),
base AS (SELECT company_id, count(DISTINCT sender_user_id) AS senders, count(DISTINCT batch_id) AS batches,
                count(DISTINCT CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE)) AS active_weeks,
                CAST(coalesce(sum(final_amount_cents) FILTER (WHERE was_accepted), 0) AS BIGINT) AS gmv_lifetime_cents,
                count(*) FILTER (WHERE was_accepted AND was_swapped) AS sw, count(*) FILTER (WHERE was_accepted) AS acc
         FROM e GROUP BY 1),
monthly AS (SELECT company_id, month(CAST(sent_at AS DATE)) AS m,
                   count(*) FILTER (WHERE was_accepted) / count(*) AS rate
            FROM e WHERE CAST(sent_at AS DATE) <= DATE '2025-12-22' AND NOT has_lifecycle_anomaly GROUP BY ALL),
trend AS (SELECT company_id, CASE WHEN count(*) >= 2 THEN regr_slope(rate, m) END AS slope FROM monthly GROUP BY 1)
SELECT base.company_id, senders, batches, active_weeks, gmv_lifetime_cents, {_r('sw', 'acc', 4)} AS swap_rate,
       round(trend.slope, 4) AS acceptance_trend
FROM base LEFT JOIN trend ON base.company_id = trend.company_id"""
)

SEGMENT_DRIFT_MONTHLY_SQL = _sql(
    """ends AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
         FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
v AS (SELECT ends.month_end, e.company_id, e.batch_id, e.was_accepted, e.has_lifecycle_anomaly,
             CAST(e.sent_at AS DATE) AS sent_date
      FROM ends JOIN int_gifts_enriched e ON CAST(e.sent_at AS DATE) <= ends.month_end),
bc AS (SELECT month_end, company_id, batch_id, count(*) AS n,
              count(*) FILTER (WHERE sent_date <= month_end - 14 AND NOT has_lifecycle_anomaly) AS m,
              count(*) FILTER (WHERE sent_date <= month_end - 14 AND NOT has_lifecycle_anomaly AND was_accepted) AS a
       FROM v GROUP BY ALL),
rk AS (SELECT month_end, company_id, n, row_number() OVER (PARTITION BY month_end, company_id ORDER BY n) AS r,
              count(*) OVER (PARTITION BY month_end, company_id) AS k FROM bc WHERE company_id IS NOT NULL),
md AS (SELECT month_end, company_id, n AS median FROM rk WHERE r = (k + 1) // 2),
tot AS (SELECT month_end, company_id, sum(n) AS total, sum(m) AS m, sum(a) AS a FROM bc GROUP BY ALL),
s AS (SELECT tot.month_end, tot.company_id, CAST(tot.total AS BIGINT) AS total_gifts_sent,
             CAST(md.median AS BIGINT) AS median_gifts_per_batch,
             CASE WHEN tot.total < 100 THEN 'targeted' WHEN md.median >= 50 THEN 'mass_outreach'
                  WHEN tot.m > 0 AND 5 * tot.a <= tot.m THEN 'mass_outreach' ELSE 'targeted' END AS sender_segment
      FROM tot LEFT JOIN md ON tot.month_end = md.month_end AND tot.company_id = md.company_id)
SELECT cur.*, CASE WHEN prev.sender_segment IS NOT NULL THEN cur.sender_segment <> prev.sender_segment END AS changed
FROM s cur LEFT JOIN s prev ON prev.company_id IS NOT DISTINCT FROM cur.company_id
 AND prev.month_end = CAST(last_day(cur.month_end - INTERVAL 1 MONTH) AS DATE)"""
)


def _refresh_sql() -> str:
    from ribbon.plans import enrich, marts, segments, staging

    tables = [
        ("stg_companies", staging.STG_COMPANIES_SQL),
        ("stg_users", staging.STG_USERS_SQL),
        ("stg_gift_batches", staging.STG_GIFT_BATCHES_SQL),
        ("stg_products", staging.STG_PRODUCTS_SQL),
        ("stg_gifts", staging.STG_GIFTS_SQL),
        ("int_gifts_enriched", enrich.INT_GIFTS_ENRICHED_SQL),
        ("int_sender_segment", segments.INT_SENDER_SEGMENT_SQL),
        ("fct_gmv_daily", marts.FCT_GMV_DAILY_SQL),
        ("fct_acceptance_rate", marts.FCT_ACCEPTANCE_RATE_SQL),
        ("fct_sender_ltv", f"SELECT DISTINCT sender_user_id FROM ({enrich.INT_GIFTS_ENRICHED_SQL})"),
    ]
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in tables
    )


REFRESH_ALL_MODELS_SQL = _refresh_sql()


STAGE_TRANSITIONS = (
    ("sent_to_opened", "sent_at", "opened_at"),
    ("opened_to_accepted", "opened_at", "accepted_at"),
    ("accepted_to_shipped", "accepted_at", "shipped_at"),
    ("shipped_to_delivered", "shipped_at", "delivered_at"),
)


def stage_gap_percentiles(m: GiftModels) -> DataFrame:
    """Hours between consecutive lifecycle stages, per segment and transition.

    Non-anomalous enriched gifts; a transition counts when both of its
    times are present and neither is the snapshot instant (a censored time
    is not when the stage happened).  p50 and p90 are observed gaps (the
    smallest with at least that share at or below it), found by distributed
    rank selection; the mean is exact.  Hours are rounded half away from
    zero to 2 places.
    """
    snapshot = F.lit(m.config.snapshot_ts).cast("timestamp_ntz")
    e = m.int_gifts_enriched.where(~F.col("has_lifecycle_anomaly"))
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("transition"),
                    F.when(
                        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) != snapshot) & (F.col(end) != snapshot),
                        F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)),
                    ).alias("gap_us"),
                )
                for name, start, end in STAGE_TRANSITIONS
            ]
        )
    )
    gaps = e.select("company_id", pairs.alias("p")).select("company_id", "p.transition", "p.gap_us").where(
        F.col("gap_us").isNotNull()
    )
    with_seg = marts.with_segment(gaps, m.int_sender_segment)
    keys = ["sender_segment", "transition"]
    joined = rank_select(with_seg, keys, "gap_us", {"_p50": Fraction(1, 2), "_p90": Fraction(9, 10)}, "gifts", "_sum_us")
    hour = 3_600_000_000
    return joined.select(
        *keys,
        "gifts",
        round_ratio("_p50", F.lit(1), 2, scale=hour).alias("p50_hours"),
        round_ratio("_p90", F.lit(1), 2, scale=hour).alias("p90_hours"),
        round_ratio("_sum_us", "gifts", 2, scale=hour).alias("mean_hours"),
    )


STAGE_GAP_PERCENTILES_SQL = _sql(
    f"""g AS (
  SELECT s.sender_segment, t.transition, t.us FROM int_gifts_enriched e LEFT JOIN seg s ON e.company_id = s.company_id,
  LATERAL (SELECT * FROM (VALUES
     ('sent_to_opened', e.sent_at, e.opened_at), ('opened_to_accepted', e.opened_at, e.accepted_at),
     ('accepted_to_shipped', e.accepted_at, e.shipped_at), ('shipped_to_delivered', e.shipped_at, e.delivered_at)) v(transition, a, b)
   WHERE a IS NOT NULL AND b IS NOT NULL AND a <> TIMESTAMP '2025-12-31 23:59:59' AND b <> TIMESTAMP '2025-12-31 23:59:59') x,
  LATERAL (SELECT x.transition, epoch_us(x.b) - epoch_us(x.a) AS us) t
  WHERE NOT e.has_lifecycle_anomaly),
r AS (SELECT *, row_number() OVER (PARTITION BY sender_segment, transition ORDER BY us) AS rn,
             count(*) OVER (PARTITION BY sender_segment, transition) AS k FROM g),
q AS (SELECT sender_segment, transition, count(*) AS n, sum(us) AS total,
             max(us) FILTER (WHERE rn = (k + 1) // 2) AS p50, max(us) FILTER (WHERE rn = (9 * k + 9) // 10) AS p90
      FROM r GROUP BY ALL)
SELECT sender_segment, transition, n AS gifts, {_r('p50', '1', 2, 3600000000)} AS p50_hours,
       {_r('p90', '1', 2, 3600000000)} AS p90_hours, {_r('total', 'n', 2, 3600000000)} AS mean_hours FROM q"""
)

GMV_CATEGORY_MONTHLY_SQL = _sql(
    f"""c AS (SELECT CAST(date_trunc('month', accepted_date) AS DATE) AS month_start, category, count(*) AS gifts_accepted,
             sum(final_amount_cents) AS gmv_cents FROM gmv_rows GROUP BY ALL),
t AS (SELECT month_start, sum(gmv_cents) AS total FROM c GROUP BY 1)
SELECT c.month_start, c.category, c.gifts_accepted, CAST(c.gmv_cents AS BIGINT) AS gmv_cents,
       CAST(c.gmv_cents AS DOUBLE) / 100 AS gmv_usd, {_r('c.gmv_cents', 't.total', 4)} AS month_share
FROM c JOIN t ON c.month_start = t.month_start"""
)
