"""The five raw extracts as DataFrames.

Raw tables keep every non-key field as exported text; keys and references
are 64-bit integers and ``gifts.loaded_at`` is the landing time of the row.
Tables are read by column name, so the physical column order of a source
does not matter, and only the declared columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each raw table, key first.  Long columns are keys or
# references; ``loaded_at`` is a timestamp; everything else is text.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "companies": [
        ("company_id", "long"),
        ("name", "string"),
        ("employee_count", "string"),
        ("industry", "string"),
        ("created_at", "string"),
        ("plan_type", "string"),
    ],
    "users": [
        ("user_id", "long"),
        ("created_at", "string"),
        ("company_id", "long"),
    ],
    "gift_batches": [
        ("batch_id", "long"),
        ("sender_user_id", "long"),
        ("created_at", "string"),
        ("scheduled_send_at", "string"),
        ("gift_type", "string"),
        ("is_international", "string"),
    ],
    "gifts": [
        ("gift_id", "long"),
        ("batch_id", "long"),
        ("product_id", "long"),
        ("recipient_email", "string"),
        ("sent_at", "string"),
        ("opened_at", "string"),
        ("accepted_at", "string"),
        ("shipped_at", "string"),
        ("delivered_at", "string"),
        ("final_amount_cents", "string"),
        ("was_swapped", "string"),
        ("loaded_at", "timestamp_ntz"),
    ],
    "products": [
        ("product_id", "long"),
        ("brand_name", "string"),
        ("category", "string"),
        ("price_cents", "string"),
        ("is_swag", "string"),
    ],
}

RAW_TABLE_NAMES = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField(name, T._parse_datatype_string(kind), True) for name, kind in RAW_COLUMNS[table]]
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name; a missing column becomes NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, kind in RAW_COLUMNS[table]:
        source = present.get(name.lower())
        col = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(col.cast(kind).alias(name))
    return df.select(*cols)


@dataclass(frozen=True)
class RawTables:
    """The five raw extracts of one load."""

    companies: DataFrame
    users: DataFrame
    gift_batches: DataFrame
    gifts: DataFrame
    products: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLE_NAMES}


def read_raw(spark: SparkSession, root: str, fmt: str = "parquet") -> RawTables:
    """Read ``<root>/<table>.<fmt>`` for the five raw tables.

    ``fmt="csv"`` reads extracts with a header row by column name, with the
    rules of ``ribbon.sources.extracts`` (keys parsed to longs, other fields
    kept as text, empty fields NULL).
    """
    base = root.rstrip("/")
    if fmt == "csv":
        from ribbon.sources.extracts import read_extract

        frames = {name: read_extract(spark, f"{base}/{name}.csv", name).drop("_key_ok") for name in RAW_TABLE_NAMES}
    else:
        frames = {name: conform(spark.read.format(fmt).load(f"{base}/{name}.{fmt}"), name) for name in RAW_TABLE_NAMES}
    return RawTables(**frames)


def read_gift_events(spark: SparkSession, root: str) -> DataFrame:
    """The log of notices and recipient steps: gift_id, event_type, channel, event_at."""
    events = spark.read.parquet(f"{root.rstrip('/')}/gift_events.parquet")
    return events.select("gift_id", "event_type", "channel", "event_at")
