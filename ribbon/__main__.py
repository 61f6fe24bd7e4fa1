"""Command line: run one job over a folder of raw tables and publish its result.

    python -m ribbon <job> --root <raw tables> --out <table root> [--as-of YYYY-MM-DD]
    python -m ribbon --list

The result is written as a new version of table ``<job>`` under ``--out``
(see ``ribbon.sources.store.TableStore``): readers see the previous version
until the new one is complete, so the table is replaced whole.
``refresh_all_models`` writes its ten tables itself and publishes the row
counts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ribbon import queries
from ribbon.sources.store import TableStore, new_run_id


# Jobs that build a model publish it under the model's name, where readers look for it.
MODELS = {
    "stage_companies": "stg_companies",
    "stage_users": "stg_users",
    "stage_gift_batches": "stg_gift_batches",
    "stage_products": "stg_products",
    "stage_gifts": "stg_gifts",
    "build_gifts_enriched": "int_gifts_enriched",
    "build_sender_segments": "int_sender_segment",
    "build_gmv_daily": "fct_gmv_daily",
    "build_acceptance_rate": "fct_acceptance_rate",
    "build_sender_ltv": "fct_sender_ltv",
}


def jobs() -> dict[str, object]:
    found = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != queries.__name__:
            continue
        signature = inspect.signature(fn)
        returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
        if list(signature.parameters)[:2] == ["spark", "root"] and returns_frame:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ribbon")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding <table>.parquet for the five raw tables")
    parser.add_argument("--out", help="table root the result is published under")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--run-id", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root or not args.out:
        parser.error("need a known job, --root and --out")
    spark = SparkSession.builder.appName(f"ribbon-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.job == "refresh_all_models":
        kwargs["out_root"] = args.out
    result = fn(spark, args.root, **kwargs)
    path = TableStore(spark, args.out).write(result, MODELS.get(args.job, args.job), args.run_id or new_run_id())
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
