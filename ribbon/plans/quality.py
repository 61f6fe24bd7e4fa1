"""Data-quality checks over the raw extracts and the current gifts.

Counts that must always report every kind (even when zero) are taken in one
aggregation and then unpivoted, so each check reads the gifts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ribbon.functions.calendar import week_start
from ribbon.functions.parsing import text_bool, text_long, text_time
from ribbon.plans.build import GiftModels
from ribbon.plans.staging import CENSORABLE_STAGES
from ribbon.sources.raw import RAW_COLUMNS, RAW_TABLE_NAMES


def _counts_as_rows(df: DataFrame, conditions: dict[str, Column], label: str, value: str) -> DataFrame:
    """One row per named condition with the number of rows meeting it."""
    counted = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(conditions.values())])
    pairs = [F.struct(F.lit(name).alias(label), F.col(f"c{i}").cast("long").alias(value)) for i, name in enumerate(conditions)]
    return counted.select(F.explode(F.array(*pairs)).alias("r")).select(f"r.{label}", f"r.{value}")


def anomaly_kinds() -> dict[str, Column]:
    accepted, opened = F.col("accepted_at"), F.col("opened_at")
    return {
        "accepted_before_opened": accepted.isNotNull() & opened.isNotNull() & (accepted < opened),
        "accepted_without_open": accepted.isNotNull() & opened.isNull(),
    }


def amount_violations() -> dict[str, Column]:
    accepted = F.col("was_accepted")
    amount = F.col("final_amount_cents")
    return {
        "accepted_not_positive": accepted & (amount <= 0),
        "accepted_null_amount": accepted & amount.isNull(),
        "unaccepted_nonzero": ~accepted & amount.isNotNull() & (amount != 0),
        "unaccepted_null_amount": ~accepted & amount.isNull(),
    }


def anomaly_breakdown(m: GiftModels) -> DataFrame:
    """Current gifts accepted before opening, and accepted without an open."""
    return _counts_as_rows(m.stg_gifts, anomaly_kinds(), "anomaly_kind", "gift_count")


def censoring_breakdown(m: GiftModels) -> DataFrame:
    """Current gifts whose stage time equals the snapshot instant, per stage."""
    snapshot = F.lit(m.config.snapshot_ts).cast("timestamp_ntz")
    conditions = {stage: F.coalesce(F.col(f"{stage}_at") == snapshot, F.lit(False)) for stage in CENSORABLE_STAGES}
    return _counts_as_rows(m.stg_gifts, conditions, "stage", "censored_gifts")


def amount_consistency(m: GiftModels) -> DataFrame:
    """Violations of "the amount is positive exactly when accepted"."""
    return _counts_as_rows(m.stg_gifts, amount_violations(), "violation", "gift_count")


def dq_weekly_monitors(m: GiftModels) -> DataFrame:
    """Weekly quality counts by send week with the change in anomalies
    against the previous calendar week (NULL when that week has no gifts)."""
    violation = None
    for cond in amount_violations().values():
        violation = cond if violation is None else violation | cond
    weekly = (
        m.stg_gifts.where(F.col("sent_at").isNotNull())
        .groupBy(week_start(F.to_date("sent_at")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("gifts"),
            F.count_if("has_lifecycle_anomaly").alias("anomalous"),
            F.count_if("is_lifecycle_censored").alias("censored"),
            F.count_if(violation).alias("amount_violations"),
        )
    )
    previous = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), F.col("anomalous").alias("_previous_anomalous")
    )
    return weekly.join(previous, "week_start", "left").select(
        "week_start",
        "gifts",
        "anomalous",
        "censored",
        "amount_violations",
        (F.col("anomalous") - F.col("_previous_anomalous")).alias("anomalous_change"),
    )


def weekly_alerts(monitors: DataFrame) -> DataFrame:
    """Alert rows: weeks whose anomaly count grew over the previous week."""
    return monitors.where(F.col("anomalous_change") > 0).select(
        "week_start",
        "anomalous",
        "anomalous_change",
        F.format_string(
            "anomalous gifts up by %d in week of %s", F.col("anomalous_change"), F.col("week_start").cast("string")
        ).alias("alert"),
    )


def dq_weekly_alerts(m: GiftModels) -> DataFrame:
    """Weeks whose count of anomalous gifts grew over the previous week."""
    return weekly_alerts(dq_weekly_monitors(m))


def source_profile(m: GiftModels, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every raw column.

    Each table is unpivoted to (column, value-as-text) and counted per
    distinct value first, so frequent values collapse map-side before the
    distinct counts are taken.  Text renderings of longs and timestamps are
    one-to-one, so distinct counts are unchanged by the cast.  An exact
    profile shuffles every distinct value once; ``exact=False`` estimates
    the distinct counts with mergeable sketches (relative error ``rsd``)
    and shuffles one small row per task and column instead.
    """
    if not exact:
        return _sketched_profile(m, rsd)
    parts = []
    for table in RAW_TABLE_NAMES:
        df = getattr(m.raw, table)
        names = [name for name, _ in RAW_COLUMNS[table]]
        cells = F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("v")) for n in names])
        )
        long_form = df.select(cells.alias("c")).select("c.column_name", "c.v")
        per_value = long_form.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        profile = per_value.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("v").cast("long").alias("distinct_count"),
        )
        parts.append(profile.select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sketched_profile(m: GiftModels, rsd: float) -> DataFrame:
    parts = []
    for table in RAW_TABLE_NAMES:
        df = getattr(m.raw, table)
        names = [name for name, _ in RAW_COLUMNS[table]]
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(n).alias(f"_n{i}") for i, n in enumerate(names)],
            *[F.approx_count_distinct(n, rsd).alias(f"_d{i}") for i, n in enumerate(names)],
        )
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col("_rows").alias("row_count"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                        F.col(f"_d{i}").cast("long").alias("distinct_count"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        )
        parts.append(stats.select(F.lit(table).alias("table_name"), cells.alias("c")).select("table_name", "c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(m: GiftModels) -> DataFrame:
    """Keys occurring in two or more rows of a raw table, with the number of
    rows and of different full-row versions (NULLs equal to each other)."""
    parts = []
    for table in RAW_TABLE_NAMES:
        df = getattr(m.raw, table)
        names = [name for name, _ in RAW_COLUMNS[table]]
        key = names[0]
        versions = df.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
        per_key = (
            versions.groupBy(key)
            .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_versions"))
            .where(F.col("row_count") >= 2)
        )
        parts.append(per_key.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count", "distinct_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphaned_references(m: GiftModels) -> DataFrame:
    """Non-NULL references that point to no row of the referenced table."""
    current = m.raw_current_gifts
    relations = [
        ("gifts.batch_id", current, "batch_id", m.raw.gift_batches, "batch_id"),
        ("gifts.product_id", current, "product_id", m.raw.products, "product_id"),
        ("gift_batches.sender_user_id", m.raw.gift_batches, "sender_user_id", m.raw.users, "user_id"),
        ("users.company_id", m.raw.users, "company_id", m.raw.companies, "company_id"),
    ]
    parts = []
    for name, child, ref, parent, key in relations:
        refs = child.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("key_value")).agg(
            F.count(F.lit(1)).cast("long").alias("referencing_rows")
        )
        keys = parent.select(F.col(key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
        orphans = refs.join(keys, "key_value", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("relation"), "key_value", "referencing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _readable_time(c: str) -> Column:
    return text_time(c).isNotNull()


def quarantine_checks() -> list[tuple[str, Column]]:
    """Validation checks of raw gift rows, in the order they are applied."""
    stage_bad = None
    for stage in CENSORABLE_STAGES:
        c = F.col(f"{stage}_at")
        bad = c.isNotNull() & ~_readable_time(f"{stage}_at")
        stage_bad = bad if stage_bad is None else stage_bad | bad
    amount = F.col("final_amount_cents")
    swapped = F.col("was_swapped")
    return [
        ("bad_sent_at", F.col("sent_at").isNull() | ~_readable_time("sent_at")),
        ("bad_stage_time", stage_bad),
        ("bad_amount", amount.isNotNull() & text_long(amount).isNull()),
        ("bad_swapped", swapped.isNotNull() & text_bool(swapped).isNull()),
        ("missing_batch", F.col("batch_id").isNull()),
        ("missing_product", F.col("product_id").isNull()),
    ]


def first_failed_check(checks: list[tuple[str, Column]] | None = None) -> Column:
    checks = checks or quarantine_checks()
    reason = None
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def quarantine_bad_gifts(raw_gifts: DataFrame) -> DataFrame:
    """Every raw gift row failing a check, with the first failed check."""
    return (
        raw_gifts.withColumn("reason", first_failed_check())
        .where(F.col("reason").isNotNull())
        .select("gift_id", "loaded_at", "reason")
    )


def passing_gift_rows(raw_gifts: DataFrame) -> DataFrame:
    """Raw gift rows that fail no check, for staging."""
    return raw_gifts.where(first_failed_check().isNull())


# Reference SQL (DuckDB), written independently of the DataFrame code above;
# the tests compare the two.
def _sql(body: str) -> str:
    from ribbon.plans.enrich import ENRICHED_CTE
    from ribbon.plans.staging import STAGING_CTES

    return f"WITH {STAGING_CTES}, {ENRICHED_CTE}, {body}"


ANOMALY_BREAKDOWN_SQL = _sql(
    """k AS (SELECT 'accepted_before_opened' AS anomaly_kind UNION ALL SELECT 'accepted_without_open')
SELECT k.anomaly_kind, (SELECT count(*) FROM stg_gifts g WHERE CASE k.anomaly_kind
   WHEN 'accepted_before_opened' THEN g.accepted_at IS NOT NULL AND g.opened_at IS NOT NULL AND g.accepted_at < g.opened_at
   ELSE g.accepted_at IS NOT NULL AND g.opened_at IS NULL END) AS gift_count FROM k"""
)

CENSORING_BREAKDOWN_SQL = _sql(
    """c AS (SELECT
  count(*) FILTER (WHERE opened_at = TIMESTAMP '2025-12-31 23:59:59') AS o,
  count(*) FILTER (WHERE accepted_at = TIMESTAMP '2025-12-31 23:59:59') AS a,
  count(*) FILTER (WHERE shipped_at = TIMESTAMP '2025-12-31 23:59:59') AS s,
  count(*) FILTER (WHERE delivered_at = TIMESTAMP '2025-12-31 23:59:59') AS d FROM stg_gifts)
SELECT 'opened' AS stage, o AS censored_gifts FROM c UNION ALL SELECT 'accepted', a FROM c
UNION ALL SELECT 'shipped', s FROM c UNION ALL SELECT 'delivered', d FROM c"""
)

AMOUNT_CONSISTENCY_SQL = _sql(
    """c AS (SELECT
  count(*) FILTER (WHERE was_accepted AND final_amount_cents <= 0) AS a,
  count(*) FILTER (WHERE was_accepted AND final_amount_cents IS NULL) AS b,
  count(*) FILTER (WHERE NOT was_accepted AND final_amount_cents IS NOT NULL AND final_amount_cents <> 0) AS c,
  count(*) FILTER (WHERE NOT was_accepted AND final_amount_cents IS NULL) AS d FROM stg_gifts)
SELECT 'accepted_not_positive' AS violation, a AS gift_count FROM c UNION ALL SELECT 'accepted_null_amount', b FROM c
UNION ALL SELECT 'unaccepted_nonzero', c FROM c UNION ALL SELECT 'unaccepted_null_amount', d FROM c"""
)

DQ_WEEKLY_MONITORS_SQL = _sql(
    """w AS (SELECT CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) AS week_start, count(*) AS gifts,
             count(*) FILTER (WHERE has_lifecycle_anomaly) AS anomalous,
             count(*) FILTER (WHERE is_lifecycle_censored) AS censored,
             count(*) FILTER (WHERE (was_accepted AND (final_amount_cents <= 0 OR final_amount_cents IS NULL))
                                 OR (NOT was_accepted AND (final_amount_cents IS NULL OR final_amount_cents <> 0)))
               AS amount_violations
      FROM stg_gifts WHERE sent_at IS NOT NULL GROUP BY 1)
SELECT w.*, w.anomalous - p.anomalous AS anomalous_change
FROM w LEFT JOIN w p ON p.week_start = w.week_start - 7"""
)

ORPHANED_REFERENCES_SQL = _sql(
    """o AS (
  SELECT 'gifts.batch_id' AS relation, batch_id AS key_value FROM current_gifts
   WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM gift_batches WHERE batch_id IS NOT NULL)
  UNION ALL SELECT 'gifts.product_id', product_id FROM current_gifts
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'gift_batches.sender_user_id', sender_user_id FROM gift_batches
   WHERE sender_user_id IS NOT NULL AND sender_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'users.company_id', company_id FROM users
   WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL))
SELECT relation, key_value, count(*) AS referencing_rows FROM o GROUP BY ALL"""
)

DUPLICATE_KEY_REPORT_SQL = """
SELECT * FROM (
  SELECT 'companies' AS table_name, company_id AS key_value, count(*) AS row_count,
         count(DISTINCT (name, employee_count, industry, created_at, plan_type)) AS distinct_versions
  FROM companies GROUP BY 2
  UNION ALL SELECT 'users', user_id, count(*), count(DISTINCT (created_at, company_id)) FROM users GROUP BY 2
  UNION ALL SELECT 'gift_batches', batch_id, count(*),
         count(DISTINCT (sender_user_id, created_at, scheduled_send_at, gift_type, is_international)) FROM gift_batches GROUP BY 2
  UNION ALL SELECT 'gifts', gift_id, count(*),
         count(DISTINCT (batch_id, product_id, recipient_email, sent_at, opened_at, accepted_at, shipped_at, delivered_at,
                         final_amount_cents, was_swapped, loaded_at)) FROM gifts GROUP BY 2
  UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT (brand_name, category, price_cents, is_swag))
  FROM products GROUP BY 2
) WHERE row_count >= 2"""

def _quarantine_sql() -> str:
    from ribbon.plans.staging import _sql_text_bool, _sql_text_long, _sql_text_time

    bad_stage = " OR ".join(f"({c} IS NOT NULL AND {_sql_text_time(c)} IS NULL)" for c in ("opened_at", "accepted_at", "shipped_at", "delivered_at"))
    return f"""SELECT gift_id, loaded_at, reason FROM (
  SELECT gift_id, loaded_at, CASE
    WHEN sent_at IS NULL OR {_sql_text_time('sent_at')} IS NULL THEN 'bad_sent_at'
    WHEN {bad_stage} THEN 'bad_stage_time'
    WHEN final_amount_cents IS NOT NULL AND {_sql_text_long('final_amount_cents')} IS NULL THEN 'bad_amount'
    WHEN was_swapped IS NOT NULL AND {_sql_text_bool('was_swapped')} IS NULL THEN 'bad_swapped'
    WHEN batch_id IS NULL THEN 'missing_batch'
    WHEN product_id IS NULL THEN 'missing_product' END AS reason
  FROM gifts) WHERE reason IS NOT NULL"""


QUARANTINE_BAD_GIFTS_SQL = _quarantine_sql()


def _source_profile_sql() -> str:
    parts = []
    for table in RAW_TABLE_NAMES:
        for name, _ in RAW_COLUMNS[table]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


SOURCE_PROFILE_SQL = _source_profile_sql()

DQ_WEEKLY_ALERTS_SQL = f"""SELECT week_start, anomalous, anomalous_change,
       format('anomalous gifts up by {{}} in week of {{}}', anomalous_change, CAST(week_start AS VARCHAR)) AS alert
FROM ({DQ_WEEKLY_MONITORS_SQL}) WHERE anomalous_change > 0"""
