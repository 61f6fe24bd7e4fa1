"""Wiring of the models for one run.

``GiftModels`` derives every model from the five raw tables and one
``RunConfig``.  Models are lazy DataFrames built on first use and shared by
later ones, so a report that needs segments and enriched gifts plans one
scan of each raw table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.plans import counts, enrich, marts, segments, staging
from ribbon.session import tune
from ribbon.sources.raw import RawTables, read_raw


class GiftModels:
    """All models of one run over one set of raw tables."""

    def __init__(self, raw: RawTables, config: RunConfig | None = None):
        self.raw = raw
        self.config = config or RunConfig()

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, config: RunConfig | None = None) -> "GiftModels":
        tune(spark)
        return cls(read_raw(spark, root), config)

    @classmethod
    def from_published(
        cls, spark: SparkSession, raw_root: str, models_root: str, config: RunConfig | None = None
    ) -> "GiftModels":
        """Models whose tables are read from a refresh published under
        ``models_root`` (see ``refresh_all_models``) instead of recomputed.

        Reports built on these models scan the written tables; only jobs that
        need the raw extracts themselves read ``raw_root``.  ``config`` must
        match the one the refresh used.
        """
        from ribbon.sources.store import TableStore

        models = cls.from_path(spark, raw_root, config)
        store = TableStore(spark, models_root)
        for name in MODEL_TABLES:
            if store.current_path(name):
                models.__dict__[name] = store.read(name)
        return models

    # staging
    @cached_property
    def stg_companies(self) -> DataFrame:
        return staging.stage_companies(self.raw.companies)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stage_users(self.raw.users)

    @cached_property
    def stg_gift_batches(self) -> DataFrame:
        return staging.stage_gift_batches(self.raw.gift_batches)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw.products)

    @cached_property
    def raw_current_gifts(self) -> DataFrame:
        """Newest extract row per gift, raw columns unchanged.

        With ``config.quarantine`` a gift whose newest row fails validation is
        set aside (see ``quality.quarantine_bad_gifts``).
        """
        return staging.current_gift_rows(self.raw.gifts, self.config)

    @cached_property
    def stg_gifts(self) -> DataFrame:
        return staging.type_gifts(self.raw_current_gifts, self.config)

    # intermediate
    @cached_property
    def sender_first_activity(self) -> DataFrame:
        return enrich.sender_first_activity(self.stg_gift_batches)

    @cached_property
    def int_gifts_enriched(self) -> DataFrame:
        return enrich.enrich_gifts(
            self.stg_gifts, self.stg_gift_batches, self.stg_users, self.stg_companies, self.stg_products
        )

    @cached_property
    def gifts_one_row_each(self) -> DataFrame:
        """Enriched columns, one row per gift (lookups reduced per key)."""
        return enrich.one_row_per_gift(
            self.stg_gifts, self.stg_gift_batches, self.stg_users, self.stg_companies, self.stg_products
        )

    @cached_property
    def int_sender_segment(self) -> DataFrame:
        return segments.segments_from_batch_counts(self.batch_counts, self.config)

    @cached_property
    def batch_counts(self) -> DataFrame:
        """Per (company_id, batch_id): gifts, matured gifts, matured accepted."""
        clean = segments.matured_clean(self.config)
        return self.company_counts(
            self.stg_gifts,
            ["batch_id"],
            {
                "gifts": F.lit(1),
                "matured": F.when(clean, 1).otherwise(0),
                "matured_accepted": F.when(clean & F.col("was_accepted"), 1).otherwise(0),
            },
        )

    def company_counts(self, gifts: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
        """Sums over ``gifts`` per company_id and ``keys``, as over the enriched gifts."""
        return counts.company_counts(gifts, self.batch_owners, self.stg_products, keys, measures)

    @cached_property
    def batch_owners(self) -> DataFrame:
        return enrich.batch_profile(self.stg_gift_batches, self.stg_users, self.stg_companies).select("batch_id", "company_id")

    # marts
    @cached_property
    def fct_gmv_daily(self) -> DataFrame:
        return marts.gmv_daily(self.int_gifts_enriched, self.int_sender_segment)

    @cached_property
    def fct_acceptance_rate(self) -> DataFrame:
        return marts.acceptance_rate(self.int_gifts_enriched, self.int_sender_segment, self.config)

    @cached_property
    def fct_sender_ltv(self) -> DataFrame:
        return marts.sender_ltv(
            marts.sender_sends(self.int_gifts_enriched),
            self.sender_first_activity,
            self.int_sender_segment,
            marts.sender_attributes(self.stg_users, self.stg_companies),
            self.config,
        )

    def table(self, name: str) -> DataFrame:
        """A model by its table name."""
        if name not in MODEL_TABLES:
            raise KeyError(name)
        return getattr(self, name)


# The ten tables of a full refresh, in dependency order.
MODEL_TABLES = (
    "stg_companies",
    "stg_users",
    "stg_gift_batches",
    "stg_products",
    "stg_gifts",
    "int_gifts_enriched",
    "int_sender_segment",
    "fct_gmv_daily",
    "fct_acceptance_rate",
    "fct_sender_ltv",
)
