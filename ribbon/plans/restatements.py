"""Daily GMV as it was known some time later.

Every extract row of a gift holds from the day on which it landed until the
next row of the gift lands.  So one pass over the rows tells which of them a
reader of any later day would have seen; no cut-off needs a pass of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.functions.numeric import round_ratio
from ribbon.plans.staging import type_gifts

DAYS_LATER = (1, 7, 30)


def gmv_restatements(gifts: DataFrame, config: RunConfig) -> DataFrame:
    """GMV per accepted date as known 1, 7 and 30 days later, and as known now.

    Rows of a gift that land at the same instant are copies.  All but one of
    them are replaced as soon as they land, so repeats change nothing.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("gift_id").orderBy("loaded_at"))
    held = gifts.withColumns({"landed": F.to_date("loaded_at"), "replaced": F.to_date(following)})
    typed = type_gifts(held, config, keep=("landed", "replaced"))
    day = F.to_date("accepted_at")
    counted = typed.where(F.col("was_accepted") & ~F.col("has_lifecycle_anomaly"))

    def known(days: int):
        cut = F.date_add(day, days)
        return (F.col("landed") <= cut) & (F.col("replaced").isNull() | (F.col("replaced") > cut))

    seen = {f"gmv_{d}d_cents": known(d) for d in DAYS_LATER} | {"gmv_final_cents": F.col("replaced").isNull()}
    any_time = F.greatest(*seen.values())
    amount = F.coalesce("final_amount_cents", F.lit(0))
    daily = counted.where(any_time).groupBy(day.alias("accepted_date")).agg(
        *(F.sum(F.when(at, amount).otherwise(0)).cast("long").alias(name) for name, at in seen.items())
    )
    return daily.withColumn("known_7d_share", round_ratio("gmv_7d_cents", "gmv_final_cents", 4))


# Reference SQL (DuckDB): each cut-off picks the newest rows landed by then anew.
def _restatements_sql() -> str:
    from ribbon.plans.staging import _sql_text_long, _sql_text_time

    cuts = {"gmv_1d_cents": 1, "gmv_7d_cents": 7, "gmv_30d_cents": 30, "gmv_final_cents": 100_000}
    parts = " UNION ALL ".join(
        f"""SELECT d.day, '{name}' AS cut, a.cents, row_number() OVER (PARTITION BY d.day, a.gift_id ORDER BY a.loaded_at DESC) AS newest,
                   a.accepted_at, a.opened_at
            FROM days d JOIN typed a ON CAST(a.loaded_at AS DATE) <= d.day + {days} AND a.gift_id IN (SELECT gift_id FROM typed t WHERE CAST(t.accepted_at AS DATE) = d.day)"""
        for name, days in cuts.items()
    )
    sums = ", ".join(f"CAST(coalesce(sum(cents) FILTER (WHERE cut = '{name}'), 0) AS BIGINT) AS {name}" for name in cuts)
    return f"""WITH typed AS (SELECT DISTINCT gift_id, loaded_at, {_sql_text_time('accepted_at')} AS accepted_at, {_sql_text_time('opened_at')} AS opened_at,
                          {_sql_text_long('final_amount_cents')} AS cents FROM gifts),
days AS (SELECT DISTINCT CAST(accepted_at AS DATE) AS day FROM typed WHERE accepted_at IS NOT NULL),
known AS ({parts}),
total AS (SELECT day AS accepted_date, {sums} FROM known WHERE newest = 1 AND CAST(accepted_at AS DATE) = day AND opened_at <= accepted_at GROUP BY day)
SELECT *, CASE WHEN gmv_final_cents <> 0 THEN sign(gmv_7d_cents) * sign(gmv_final_cents)
              * CAST((20000 * abs(gmv_7d_cents) + abs(gmv_final_cents)) // (2 * abs(gmv_final_cents)) AS DOUBLE) / 10000 END AS known_7d_share FROM total"""


GMV_RESTATEMENTS_SQL = _restatements_sql()
