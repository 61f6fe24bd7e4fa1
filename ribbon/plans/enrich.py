"""The wide enriched gift table.

Each current gift is left-joined to its batch, the batch's sender, the
sender's company and the gift's product; gifts whose lookups are missing are
kept with NULL lookup columns, and a key repeated in a lookup repeats the
gift once per matching row.

The three batch-side lookups are joined to the batches first, giving a
batch profile keyed by ``batch_id``.  Left joins associate this way because
every later join condition reads only batch-side columns, and it means the
gift table, by far the largest input, is shuffled once for all three
lookups instead of three times.  Products do not grow with gift volume, so
their join is left to Spark's size-based choice (normally a broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = [
    "gift_id",
    "batch_id",
    "product_id",
    "recipient_email",
    "sent_at",
    "opened_at",
    "accepted_at",
    "shipped_at",
    "delivered_at",
    "final_amount_cents",
    "was_swapped",
    "was_opened",
    "was_accepted",
    "was_shipped",
    "was_delivered",
    "days_to_accept",
    "has_lifecycle_anomaly",
    "is_lifecycle_censored",
    "sender_user_id",
    "batch_created_at",
    "scheduled_send_at",
    "was_scheduled",
    "gift_type",
    "is_international",
    "user_created_at",
    "company_id",
    "company_name",
    "industry",
    "plan_type",
    "employee_count",
    "company_created_at",
    "brand_name",
    "category",
    "list_price_cents",
    "is_swag",
]


def sender_first_activity(stg_batches: DataFrame) -> DataFrame:
    """Earliest batch creation per sender, batches without gifts included.

    Signup times are unreliable (many users sign up after their first send),
    so a sender's first batch marks the start of their activity.
    """
    return stg_batches.groupBy("sender_user_id").agg(F.min("batch_created_at").alias("first_active_at"))


def batch_profile(stg_batches: DataFrame, stg_users: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """Batches with their sender and the sender's company (left joins)."""
    users = stg_users.select("user_id", "user_created_at", F.col("company_id").alias("_user_company_id"))
    companies = stg_companies.select(
        "company_id",
        "company_name",
        "industry",
        "plan_type",
        "employee_count",
        "company_created_at",
    )
    return (
        stg_batches.join(users, F.col("sender_user_id") == F.col("user_id"), "left")
        .join(companies, F.col("_user_company_id") == F.col("company_id"), "left")
        .drop("user_id", "_user_company_id")
    )


def enrich_gifts(
    stg_gifts: DataFrame,
    stg_batches: DataFrame,
    stg_users: DataFrame,
    stg_companies: DataFrame,
    stg_products: DataFrame,
) -> DataFrame:
    """The 35-column enriched table."""
    profile = batch_profile(stg_batches, stg_users, stg_companies)
    products = stg_products.select("product_id", "brand_name", "category", "list_price_cents", "is_swag")
    joined = (
        stg_gifts.drop("was_sent")
        .join(profile, "batch_id", "left")
        .join(products, "product_id", "left")
        .withColumn("was_scheduled", F.col("scheduled_send_at").isNotNull())
    )
    return joined.select(*ENRICHED_COLUMNS)


def one_row_per_gift(
    stg_gifts: DataFrame,
    stg_batches: DataFrame,
    stg_users: DataFrame,
    stg_companies: DataFrame,
    stg_products: DataFrame,
) -> DataFrame:
    """Enriched columns with exactly one row per gift.

    Where a lookup key repeats (a re-exported company, a repriced product),
    each lookup is first reduced to one row per key by taking the smallest
    value of every column.  The reduction runs on the lookup tables, which
    are far smaller than the gifts, so no aggregation over gifts is needed.
    """
    profile = batch_profile(stg_batches, stg_users, stg_companies)
    batch_cols = [c for c in profile.columns if c != "batch_id"]
    per_batch = profile.groupBy("batch_id").agg(*[F.min(c).alias(c) for c in batch_cols])
    product_cols = ["brand_name", "category", "list_price_cents", "is_swag"]
    per_product = stg_products.groupBy("product_id").agg(*[F.min(c).alias(c) for c in product_cols])
    joined = (
        stg_gifts.drop("was_sent")
        .join(per_batch, "batch_id", "left")
        .join(per_product, "product_id", "left")
        .withColumn("was_scheduled", F.col("scheduled_send_at").isNotNull())
    )
    return joined.select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB) for the enriched table, over the staged subqueries
# of ``ribbon.plans.staging.STAGING_CTES``; used by the tests.  Like the plan
# above it completes the batches first.
ENRICHED_CTE = f"""
completed_batches AS (
  FROM stg_gift_batches
  LEFT JOIN (SELECT user_id AS sender_user_id, user_created_at, company_id AS employer FROM stg_users) USING (sender_user_id)
  LEFT JOIN (SELECT company_id AS employer, * FROM stg_companies) USING (employer)
),
int_gifts_enriched AS (
  SELECT {', '.join(ENRICHED_COLUMNS)}
  FROM (SELECT *, scheduled_send_at IS NOT NULL AS was_scheduled
        FROM stg_gifts LEFT JOIN completed_batches USING (batch_id) LEFT JOIN stg_products USING (product_id))
)"""


def _enriched_sql():
    from ribbon.plans.staging import STAGING_CTES

    return f"WITH {STAGING_CTES}, {ENRICHED_CTE} SELECT * FROM int_gifts_enriched"


INT_GIFTS_ENRICHED_SQL = _enriched_sql()
