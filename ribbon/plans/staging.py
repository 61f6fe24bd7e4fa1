"""Staging: typed, renamed copies of the raw extracts.

Each staging table keeps every raw row (repeats included) except gifts,
which are first reduced to the current version of each gift.  Parsing rules
live in ``ribbon.functions.parsing``; flags are computed from parsed values,
so a junk timestamp is NULL and its flag is false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.functions.parsing import text_bool, text_long, text_time
from ribbon.operators.latest import latest_per_key

LIFECYCLE_STAGES = ("sent", "opened", "accepted", "shipped", "delivered")
# Stages whose timestamp is set to the snapshot instant when still pending.
CENSORABLE_STAGES = ("opened", "accepted", "shipped", "delivered")


def stage_companies(companies: DataFrame) -> DataFrame:
    return companies.select(
        F.col("company_id").cast("long").alias("company_id"),
        F.col("name").alias("company_name"),
        text_long("employee_count").alias("employee_count"),
        F.lower("industry").alias("industry"),
        text_time("created_at").alias("company_created_at"),
        F.lower("plan_type").alias("plan_type"),
    )


def stage_users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").cast("long").alias("user_id"),
        text_time("created_at").alias("user_created_at"),
        F.col("company_id").cast("long").alias("company_id"),
    )


def stage_gift_batches(gift_batches: DataFrame) -> DataFrame:
    return gift_batches.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("sender_user_id").cast("long").alias("sender_user_id"),
        text_time("created_at").alias("batch_created_at"),
        text_time("scheduled_send_at").alias("scheduled_send_at"),
        F.lower("gift_type").alias("gift_type"),
        text_bool("is_international").alias("is_international"),
    )


def stage_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").cast("long").alias("product_id"),
        F.col("brand_name"),
        F.lower("category").alias("category"),
        text_long("price_cents").alias("list_price_cents"),
        text_bool("is_swag").alias("is_swag"),
    )


def current_gift_rows(gifts: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """The newest extract row of each gift, raw columns unchanged.

    With ``config.quarantine`` those that fail validation are left out; an
    older row never takes their place.
    """
    newest = latest_per_key(gifts, "gift_id", "loaded_at")
    if config and config.quarantine:
        from ribbon.plans.quality import passing_gift_rows

        return passing_gift_rows(newest)
    return newest


def type_gifts(gifts: DataFrame, config: RunConfig | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw gift rows and add lifecycle flags (no de-duplication).

    The columns named by ``keep`` come first, as they are.
    """
    config = config or RunConfig()
    snapshot = F.lit(config.snapshot_ts).cast("timestamp_ntz")
    typed = gifts.select(
        *keep,
        F.col("gift_id").cast("long").alias("gift_id"),
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("product_id").cast("long").alias("product_id"),
        "recipient_email",
        *[text_time(f"{stage}_at").alias(f"{stage}_at") for stage in LIFECYCLE_STAGES],
        text_long("final_amount_cents").alias("final_amount_cents"),
        text_bool("was_swapped").alias("was_swapped"),
    )
    accepted, opened = F.col("accepted_at"), F.col("opened_at")
    return typed.select(
        "*",
        *[F.col(f"{stage}_at").isNotNull().alias(f"was_{stage}") for stage in LIFECYCLE_STAGES],
        F.timestamp_diff("DAY", F.col("sent_at"), accepted).alias("days_to_accept"),
        (accepted.isNotNull() & (opened.isNull() | (accepted < opened))).alias("has_lifecycle_anomaly"),
        _any(F.coalesce(F.col(f"{stage}_at") == snapshot, F.lit(False)) for stage in CENSORABLE_STAGES).alias(
            "is_lifecycle_censored"
        ),
    )


def _any(conditions):
    conditions = list(conditions)
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def stage_gifts(gifts: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Current gifts, typed and flagged: one row per gift_id."""
    return type_gifts(current_gift_rows(gifts, config), config)


# Reference SQL (DuckDB) computing the staged tables from the raw tables,
# written independently of the DataFrame code above and used by the tests
# to check it.  Each fragment defines one named subquery.
def _sql_text_time(col: str) -> str:
    s = f"trim({col})"
    p = r"'^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$'"

    def g(i: int) -> str:
        return f"regexp_extract({s}, {p}, {i})"

    local = (
        f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || "
        f"coalesce(nullif({g(4)}, ''), '00') || ':' || coalesce(nullif({g(5)}, ''), '00') || ':' || "
        f"coalesce(nullif({g(6)}, ''), '00'), '%Y-%m-%d %H:%M:%S')"
    )
    micros = f"coalesce(TRY_CAST(rpad(substr(nullif({g(7)}, ''), 2), 6, '0') AS BIGINT), 0)"
    offset = (
        f"CASE WHEN {g(8)} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({g(8)}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({g(8)}, 2, 2) AS INTEGER) * 3600 + CAST(substr({g(8)}, 5, 2) AS INTEGER) * 60) END"
    )
    return (
        f"(CASE WHEN regexp_matches({s}, {p}) AND coalesce(TRY_CAST(nullif({g(6)}, '') AS INTEGER), 0) < 60 "
        f"THEN {local} + to_microseconds({micros}) - to_seconds({offset}) END)"
    )


def _sql_text_long(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS BIGINT) END)"


def _sql_text_bool(col: str) -> str:
    s = f"lower(trim({col}))"
    return (
        f"(CASE WHEN {s} IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN {s} IN ('false', 'f', 'no', 'n', '0') THEN false END)"
    )


STAGING_CTES = f"""
stg_companies AS (
  SELECT company_id, name AS company_name, {_sql_text_long('employee_count')} AS employee_count,
         lower(industry) AS industry, {_sql_text_time('created_at')} AS company_created_at,
         lower(plan_type) AS plan_type
  FROM companies
),
stg_users AS (
  SELECT user_id, {_sql_text_time('created_at')} AS user_created_at, company_id FROM users
),
stg_gift_batches AS (
  SELECT batch_id, sender_user_id, {_sql_text_time('created_at')} AS batch_created_at,
         {_sql_text_time('scheduled_send_at')} AS scheduled_send_at, lower(gift_type) AS gift_type,
         {_sql_text_bool('is_international')} AS is_international
  FROM gift_batches
),
stg_products AS (
  SELECT product_id, brand_name, lower(category) AS category,
         {_sql_text_long('price_cents')} AS list_price_cents, {_sql_text_bool('is_swag')} AS is_swag
  FROM products
),
current_gifts AS (
  SELECT * FROM gifts QUALIFY row_number() OVER (PARTITION BY gift_id ORDER BY loaded_at DESC) = 1
),
typed_gifts AS (
  SELECT gift_id, batch_id, product_id, recipient_email,
         {_sql_text_time('sent_at')} AS sent_at, {_sql_text_time('opened_at')} AS opened_at,
         {_sql_text_time('accepted_at')} AS accepted_at, {_sql_text_time('shipped_at')} AS shipped_at,
         {_sql_text_time('delivered_at')} AS delivered_at,
         {_sql_text_long('final_amount_cents')} AS final_amount_cents, {_sql_text_bool('was_swapped')} AS was_swapped
  FROM current_gifts
),
stg_gifts AS (
  SELECT *,
    sent_at IS NOT NULL AS was_sent, opened_at IS NOT NULL AS was_opened,
    accepted_at IS NOT NULL AS was_accepted, shipped_at IS NOT NULL AS was_shipped,
    delivered_at IS NOT NULL AS was_delivered,
    CAST(trunc((epoch_us(accepted_at) - epoch_us(sent_at)) / 86400000000.0) AS BIGINT) AS days_to_accept,
    coalesce(accepted_at IS NOT NULL AND (opened_at IS NULL OR accepted_at < opened_at), false) AS has_lifecycle_anomaly,
    coalesce(opened_at = TIMESTAMP '2025-12-31 23:59:59', false)
      OR coalesce(accepted_at = TIMESTAMP '2025-12-31 23:59:59', false)
      OR coalesce(shipped_at = TIMESTAMP '2025-12-31 23:59:59', false)
      OR coalesce(delivered_at = TIMESTAMP '2025-12-31 23:59:59', false) AS is_lifecycle_censored
  FROM typed_gifts
)"""

STG_COMPANIES_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_companies"
STG_USERS_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_users"
STG_GIFT_BATCHES_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_gift_batches"
STG_PRODUCTS_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_products"
STG_GIFTS_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_gifts"
