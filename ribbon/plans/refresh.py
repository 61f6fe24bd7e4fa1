"""Rebuild and publish all ten tables for one run.

Tables are built in dependency order.  Each table is written as a new
version in a ``TableStore`` and every later table reads the written copy of
its inputs, which cuts the lineage at each layer: a lost executor costs at
most the current table, never a recomputation from the raw extracts.  One
``RunConfig`` (one as_of) is used for every table.  Re-running with the same
``run_id`` resumes: tables already completed by that run are kept, and the
rest are built with the config that the run began with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.config import RunConfig
from ribbon.plans import enrich, marts, segments, staging
from ribbon.plans.build import MODEL_TABLES
from ribbon.session import tune
from ribbon.sources.raw import RawTables
from ribbon.sources.store import TableStore, new_run_id


RUN_CONFIG = "refresh_config"


def config_of_run(store: TableStore, run_id: str, config: RunConfig) -> RunConfig:
    """The config that ``run_id`` began with; ``config`` itself for a new run."""
    names = [f.name for f in fields(RunConfig)]
    values = [getattr(config, n) for n in names]
    kinds = {bool: "boolean", int: "int", float: "double", dt.date: "date", dt.datetime: "timestamp_ntz"}
    schema = ", ".join(f"{n} {kinds[type(v)]}" for n, v in zip(names, values))
    path = store.write(store.spark.createDataFrame([tuple(values)], schema), RUN_CONFIG, run_id)
    return RunConfig(**store.spark.read.schema(schema).parquet(path).first().asDict())


def refresh_all_models(
    spark: SparkSession,
    raw: RawTables,
    out_root: str,
    config: RunConfig | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the ten tables under ``out_root``; returns (table_name, row_count)."""
    tune(spark)
    config = config or RunConfig()
    run_id = run_id or new_run_id()
    store = TableStore(spark, out_root)
    config = config_of_run(store, run_id, config)
    written: dict[str, str] = {}

    schemas = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        written[name] = store.write(df, name, run_id)
        schemas[name] = df.schema
        return spark.read.schema(df.schema).parquet(written[name])

    companies = publish("stg_companies", staging.stage_companies(raw.companies))
    users = publish("stg_users", staging.stage_users(raw.users))
    batches = publish("stg_gift_batches", staging.stage_gift_batches(raw.gift_batches))
    products = publish("stg_products", staging.stage_products(raw.products))
    gifts = publish("stg_gifts", staging.stage_gifts(raw.gifts, config))
    enriched = publish("int_gifts_enriched", enrich.enrich_gifts(gifts, batches, users, companies, products))
    seg = publish("int_sender_segment", segments.sender_segments(enriched, config))
    publish("fct_gmv_daily", marts.gmv_daily(enriched, seg))
    publish("fct_acceptance_rate", marts.acceptance_rate(enriched, seg, config))
    senders = marts.sender_attributes(users, companies)
    publish("fct_sender_ltv", marts.sender_ltv(marts.sender_sends(enriched), enrich.sender_first_activity(batches), seg, senders, config))
    # one job counts every written table (Parquet footers hold the counts)
    counts = [
        spark.read.schema(schemas[name])
        .parquet(written[name])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in MODEL_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
