"""Company segmentation: ``mass_outreach`` or ``targeted``.

A company is labelled from three measures over its enriched gifts:

* total gifts (every row counted),
* the lower median of its batch sizes (gifts per batch, a NULL batch being
  one group; NULL for the NULL company),
* the matured acceptance rate: accepted / all gifts that are mature (sent on
  or before ``as_of - maturity_days``) and not anomalous.

First match wins: fewer than ``min_gifts`` gifts is ``targeted``; a median of
at least ``bulk_median`` is ``mass_outreach``; a rate at or below
``low_rate`` is ``mass_outreach``; anything else is ``targeted``.  A NULL
measure falls through to the next rule.

All measures are first counted per (company, batch).  That aggregation is
combined map-side, so the single bulk batch and the few bulk companies that
carry most gifts collapse before the shuffle; everything after it works on
one row per batch or per distinct batch size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.functions.numeric import round_ratio


def is_mature(config: RunConfig, sent_at: str = "sent_at") -> Column:
    """Send date on or before the maturity cut-off (NULL send is not mature)."""
    return F.coalesce(F.to_date(F.col(sent_at)) <= F.lit(config.maturity_cutoff), F.lit(False))


def matured_clean(config: RunConfig) -> Column:
    """Mature and not anomalous: the population of every acceptance rate."""
    return is_mature(config) & ~F.col("has_lifecycle_anomaly")


def batch_counts(enriched: DataFrame, config: RunConfig) -> DataFrame:
    """Per (company_id, batch_id): gifts, matured gifts, matured accepted."""
    rate_pop = matured_clean(config)
    return enriched.groupBy("company_id", "batch_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_if(rate_pop).alias("matured"),
        F.count_if(rate_pop & F.col("was_accepted")).alias("matured_accepted"),
    )


def classify(total: Column, median: Column, accepted: Column, matured: Column, config: RunConfig) -> Column:
    """The first-match segment rules on unrounded values."""
    low = Fraction(config.low_rate).limit_denominator(10**6)
    rate_is_low = F.when(
        matured > 0, accepted * F.lit(low.denominator) <= matured * F.lit(low.numerator)
    )
    return (
        F.when(total < F.lit(config.min_gifts), F.lit("targeted"))
        .when(median >= F.lit(config.bulk_median), F.lit("mass_outreach"))
        .when(rate_is_low, F.lit("mass_outreach"))
        .otherwise(F.lit("targeted"))
    )


def segments_from_batch_counts(counts: DataFrame, config: RunConfig, keys: tuple[str, ...] = ()) -> DataFrame:
    """Segments from per-(company, batch) counts; ``keys`` adds outer grouping
    columns (for instance a month end) that are never NULL.

    Batches are first counted per (company, batch size), and one window per
    company over those rows gives both the totals and the running count that
    locates the lower median, so the batch counts are read once and a
    company's work is bounded by its number of distinct batch sizes.
    """
    keys = list(keys)
    company = [*keys, "company_id"]
    sizes = counts.groupBy(*company, F.col("gifts").alias("size")).agg(
        F.count(F.lit(1)).alias("_batches"),
        F.sum("gifts").alias("_gifts"),
        F.sum("matured").alias("_matured"),
        F.sum("matured_accepted").alias("_accepted"),
    )
    whole = Window.partitionBy(*company)
    running = whole.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sizes.select(
        *company,
        "size",
        "_batches",
        F.sum("_batches").over(running).alias("_cum"),
        F.sum("_batches").over(whole).alias("_n"),
        F.sum("_gifts").over(whole).alias("total_gifts_sent"),
        F.sum("_matured").over(whole).alias("_matured_all"),
        F.sum("_accepted").over(whole).alias("_accepted_all"),
    )
    middle = F.call_function("div", F.col("_n") + F.lit(1), F.lit(2))
    picked = ranked.where((F.col("_cum") >= middle) & (F.col("_cum") - F.col("_batches") < middle))
    median = F.when(F.col("company_id").isNotNull(), F.col("size"))
    return picked.select(
        *keys,
        "company_id",
        F.col("total_gifts_sent").cast("long").alias("total_gifts_sent"),
        median.cast("long").alias("median_gifts_per_batch"),
        round_ratio("_accepted_all", "_matured_all", 4).alias("acceptance_rate"),
        classify(
            F.col("total_gifts_sent"),
            median,
            F.col("_accepted_all"),
            F.col("_matured_all"),
            config,
        ).alias("sender_segment"),
    )


def sender_segments(enriched: DataFrame, config: RunConfig) -> DataFrame:
    """int_sender_segment: one row per company_id with gifts (NULL included)."""
    return segments_from_batch_counts(batch_counts(enriched, config), config)


def segment_lookup(segments: DataFrame) -> DataFrame:
    """company_id -> sender_segment, for attaching segments to facts."""
    return segments.where(F.col("company_id").isNotNull()).select("company_id", "sender_segment")


# Reference SQL (DuckDB) for the segments with as_of 2026-01-05, over the
# enriched subquery; used by the tests.  The median is picked by rank.
SEGMENTS_CTE = """
seg_batches AS (
  SELECT company_id, batch_id, count(*) AS n,
         count(*) FILTER (WHERE CAST(sent_at AS DATE) <= DATE '2025-12-22' AND NOT has_lifecycle_anomaly) AS m,
         count(*) FILTER (WHERE CAST(sent_at AS DATE) <= DATE '2025-12-22' AND NOT has_lifecycle_anomaly
                          AND was_accepted) AS a
  FROM int_gifts_enriched GROUP BY ALL
),
seg_ranked AS (
  SELECT company_id, n, row_number() OVER (PARTITION BY company_id ORDER BY n) AS r,
         count(*) OVER (PARTITION BY company_id) AS k
  FROM seg_batches WHERE company_id IS NOT NULL
),
seg_median AS (
  SELECT company_id, n AS median FROM seg_ranked WHERE r = (k + 1) // 2
),
int_sender_segment AS (
  SELECT t.company_id, CAST(t.total AS BIGINT) AS total_gifts_sent, CAST(md.median AS BIGINT) AS median_gifts_per_batch,
         CASE WHEN t.m > 0 THEN CAST((20000 * t.a + t.m) // (2 * t.m) AS DOUBLE) / 10000 END AS acceptance_rate,
         CASE WHEN t.total < 100 THEN 'targeted'
              WHEN md.median >= 50 THEN 'mass_outreach'
              WHEN t.m > 0 AND 5 * t.a <= t.m THEN 'mass_outreach'
              ELSE 'targeted' END AS sender_segment
  FROM (SELECT company_id, sum(n) AS total, sum(m) AS m, sum(a) AS a FROM seg_batches GROUP BY company_id) t
  LEFT JOIN seg_median md ON t.company_id = md.company_id
)"""


def _segments_sql():
    from ribbon.plans.enrich import ENRICHED_CTE
    from ribbon.plans.staging import STAGING_CTES

    return f"WITH {STAGING_CTES}, {ENRICHED_CTE}, {SEGMENTS_CTE} SELECT * FROM int_sender_segment"


INT_SENDER_SEGMENT_SQL = _segments_sql()
