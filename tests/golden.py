"""A nine-gift data set covering the lifecycle and segment edge cases.

All rows are made up for the tests.  Keys: companies 1 and 2 (9 is missing),
users 1-4, batches 1-4, product 1 (9 is missing).
"""

from __future__ import annotations

from ribbon.sources.raw import RawTables, conform

COMPANIES = [(1, "Acme", "50", "Retail", None, "PRO"), (2, "Idle", "n/a", "Media", None, "Team")]
USERS = [(1, "2025-02-01 00:00:00", 1), (2, None, 1), (3, None, 9), (4, None, 2)]
PRODUCTS = [(1, "Brand", "Food", "1000", "false")]
BATCHES = [
    (1, 1, "2025-01-01 00:00:00", None, "Collection", "false"),
    (2, 1, "2025-06-29 00:00:00", "2025-06-30 00:00:00", "Collection", "false"),
    (3, 2, "2025-12-20 00:00:00", None, "Collection", "false"),
    (4, 3, "2025-03-01 00:00:00", None, "Collection", "false"),
]
# gift, batch, product, sent, opened, accepted, cents, swapped
GIFTS = [
    (1, 1, 1, "2025-01-01 23:00:00", "2025-01-02 00:00:00", "2025-01-02 01:00:00", "1000", "false"),
    (2, 1, 1, "2025-01-01 23:00:00", "2025-01-02 00:00:00", "2025-01-02 09:00:00", "1001", "true"),
    (3, 1, 1, "2025-01-01 23:00:00", "2025-01-03 00:00:00", "2025-01-02 12:00:00", "500", "false"),
    (4, 1, 1, "2025-01-01 23:00:00", None, "2025-01-04 00:00:00", "700", "false"),
    (5, 1, 1, "2025-01-01 23:00:00", None, None, "0", "false"),
    (6, 2, 1, "2025-06-30 00:00:00", "2025-06-30 01:00:00", "2025-07-01 00:00:00", "2000", "false"),
    (7, 3, 1, "2025-12-22 23:59:59", "2025-12-23 08:00:00", "2025-12-31 23:59:59", "3000", "false"),
    (8, 3, 1, "2025-12-23 00:00:00", None, None, "0", "false"),
    (9, 4, 9, "2025-03-01 00:00:00", "2025-03-01 01:00:00", None, "0", "false"),
]


def golden_raw(spark) -> RawTables:
    gifts = [
        (g, b, p, f"r{g}@example.test", s, o, a, None, None, c, w, "2026-01-01 00:00:00")
        for g, b, p, s, o, a, c, w in GIFTS
    ]
    frames = {
        "companies": spark.createDataFrame(
            COMPANIES, "company_id long, name string, employee_count string, industry string, created_at string, plan_type string"
        ),
        "users": spark.createDataFrame(USERS, "user_id long, created_at string, company_id long"),
        "gift_batches": spark.createDataFrame(
            BATCHES,
            "batch_id long, sender_user_id long, created_at string, scheduled_send_at string, gift_type string, is_international string",
        ),
        "gifts": spark.createDataFrame(
            gifts,
            "gift_id long, batch_id long, product_id long, recipient_email string, sent_at string, opened_at string, "
            "accepted_at string, shipped_at string, delivered_at string, final_amount_cents string, was_swapped string, "
            "loaded_at string",
        ),
        "products": spark.createDataFrame(
            PRODUCTS, "product_id long, brand_name string, category string, price_cents string, is_swag string"
        ),
    }
    return RawTables(**{name: conform(df, name) for name, df in frames.items()})
