"""Refresh, CSV ingest and learned models."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ribbon.config import pinned
from ribbon.plans.build import MODEL_TABLES, GiftModels
from ribbon.plans.early_value import early_sender_value
from ribbon.plans.refresh import refresh_all_models
from ribbon.sources.extracts import ingest_raw_extracts, read_extract
from ribbon.sources.store import TableStore
from tests.compare import normalise
from tests.golden import golden_raw


def test_refresh_writes_ten_tables_and_is_repeatable(spark, tmp_path):
    raw = golden_raw(spark)
    out = str(tmp_path / "models")
    first = dict(refresh_all_models(spark, raw, out, pinned(), run_id="one").collect())
    models = GiftModels(raw, pinned())
    assert list(first) == list(MODEL_TABLES)
    store = TableStore(spark, out)
    snapshot = {t: normalise(tuple(r) for r in store.read(t).collect()) for t in MODEL_TABLES}
    for table in MODEL_TABLES:
        assert first[table] == models.table(table).count()
    second = dict(refresh_all_models(spark, raw, out, pinned(), run_id="two").collect())
    assert second == first
    for t in MODEL_TABLES:
        assert normalise(tuple(r) for r in store.read(t).collect()) == snapshot[t]
    # a restart of run "two" keeps its finished tables instead of rewriting them
    before = {t: store.completed_in_run(t, "two") for t in MODEL_TABLES}
    refresh_all_models(spark, raw, out, pinned(), run_id="two")
    assert {t: store.completed_in_run(t, "two") for t in MODEL_TABLES} == before


def test_ingest_reads_by_header_and_sets_aside_bad_keys(spark, tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    # made-up extracts: columns out of order, an extra column, a missing one,
    # an unreadable key, a padded key and an exact repeat
    (folder / "users.csv").write_text(
        "company_id,extra,user_id,created_at\n"
        "10,x, 1 ,2025-01-01 00:00:00\n"
        "10,x,1,2025-01-01 00:00:00\n"
        "11,y,abc,2025-01-02 00:00:00\n"
        ",z,3,\n"
    )
    (folder / "companies.csv").write_text("\ufeffCompany_ID,name\n10,Acme\n11,\n")
    report = {
        r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
        for r in ingest_raw_extracts(
            spark, {"users": str(folder / "users.csv"), "companies": str(folder / "companies.csv")}, str(tmp_path / "raw")
        ).collect()
    }
    assert report == {"users": (4, 3, 1), "companies": (2, 2, 0)}
    store = TableStore(spark, str(tmp_path / "raw"))
    users = sorted(tuple(r) for r in store.read("users").collect())
    assert users == [(1, "2025-01-01 00:00:00", 10), (1, "2025-01-01 00:00:00", 10), (3, None, None)]
    companies = sorted(tuple(r) for r in store.read("companies").collect())
    assert companies == [(10, "Acme", None, None, None, None), (11, None, None, None, None, None)]
    rejected = store.read("rejected_rows").collect()
    assert [(r.table_name, r.reason) for r in rejected] == [("users", "unreadable_key")]


@pytest.fixture(scope="module")
def small(spark):
    from tests.conftest import data_dir

    return GiftModels.from_path(spark, os.path.join(data_dir(), "sf0.01"), pinned())


def test_reports_from_published_tables_match_recomputed(spark, tmp_path):
    from ribbon.plans import reports

    raw = golden_raw(spark)
    root = tmp_path / "raw"
    for name, df in raw.as_dict().items():
        df.write.parquet(str(root / f"{name}.parquet"))
    out = str(tmp_path / "models")
    refresh_all_models(spark, raw, out, pinned())
    published = GiftModels.from_published(spark, str(root), out, pinned())
    fresh = GiftModels.from_path(spark, str(root), pinned())
    for report in (reports.segment_concentration, reports.gmv_daily_by_segment, reports.ltv_cohort_summary):
        assert normalise(tuple(r) for r in report(published).collect()) == normalise(
            tuple(r) for r in report(fresh).collect()
        )


def test_command_line_publishes_a_job(spark, tmp_path):
    from ribbon.__main__ import main

    raw = golden_raw(spark)
    root = tmp_path / "raw"
    for name, df in raw.as_dict().items():
        df.write.parquet(str(root / f"{name}.parquet"))
    out = str(tmp_path / "tables")
    assert main(["build_gmv_daily", "--root", str(root), "--out", out, "--as-of", "2026-01-05"]) == 0
    written = TableStore(spark, out).read("fct_gmv_daily")
    assert written.count() == 3


def test_models_from_csv_extracts_match_parquet(spark, tmp_path):
    from ribbon.sources.raw import read_raw

    raw = golden_raw(spark)
    for name, df in raw.as_dict().items():
        df.write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    from_csv = GiftModels(read_raw(spark, str(tmp_path), fmt="csv"), pinned())
    direct = GiftModels(raw, pinned())
    for table in ("fct_gmv_daily", "fct_sender_ltv", "int_sender_segment"):
        assert normalise(tuple(r) for r in from_csv.table(table).collect()) == normalise(
            tuple(r) for r in direct.table(table).collect()
        )


def test_quotes_and_backslashes_in_extracts(spark, tmp_path):
    from ribbon.sources.extracts import read_extract

    file = tmp_path / "companies.csv"
    file.write_text('company_id,name,industry\n1,"Say ""hi"", Ltd",media\n2,"ends in \\",retail\n3,plain,"a\nb"\n')
    rows = read_extract(spark, str(file), "companies").orderBy("company_id").collect()
    assert [(r.company_id, r.name, r.industry) for r in rows] == [(1, 'Say "hi", Ltd', "media"), (2, "ends in \\", "retail"), (3, "plain", "a\nb")]


def test_resumed_refresh_keeps_its_config(spark, tmp_path):
    import datetime as dt

    from ribbon.config import RunConfig
    from ribbon.plans.refresh import config_of_run
    from ribbon.sources.store import TableStore

    store = TableStore(spark, str(tmp_path))
    first = RunConfig(as_of=dt.date(2026, 1, 5), quarantine=True)
    assert config_of_run(store, "night", first) == first
    assert config_of_run(store, "night", RunConfig(as_of=dt.date(2026, 1, 6))) == first
    assert config_of_run(store, "day", RunConfig(as_of=dt.date(2026, 1, 6))).as_of == dt.date(2026, 1, 6)


def test_every_extract_file_is_read_by_its_own_header(spark, tmp_path):
    import gzip

    folder = tmp_path / "users"
    folder.mkdir()
    (folder / "a.csv").write_text("user_id,created_at,company_id\n501,2025-01-01 00:00:00,10\n")
    (folder / "b.csv").write_text("company_id,extra,user_id\n11,x,502\n")
    (folder / "c.csv.gz").write_bytes(gzip.compress(b"Created_At, user_id\n2025-02-02 00:00:00,503\n"))
    (folder / "d.csv").write_text("")
    for multiline in (True, False):
        rows = read_extract(spark, str(folder), "users", multiline).drop("_key_ok").collect()
        assert sorted(map(tuple, rows), key=lambda r: r[0]) == [(501, "2025-01-01 00:00:00", 10), (502, None, 11), (503, "2025-02-02 00:00:00", None)]


def changed(models, gift_id=None, **columns):
    """The models with raw columns of one gift, or of all, replaced."""
    from dataclasses import replace

    own = F.lit(True) if gift_id is None else F.col("gift_id") == gift_id
    gifts = models.raw.gifts.withColumns({name: F.when(own, value).otherwise(F.col(name)) for name, value in columns.items()})
    return GiftModels(replace(models.raw, gifts=gifts), models.config)


def test_a_gift_whose_newest_row_is_bad_is_set_aside_whole(spark, small):
    from dataclasses import replace

    bad = changed(small, accepted_at=F.lit("not a time"))
    config = replace(small.config, quarantine=True)
    assert GiftModels(bad.raw, config).stg_gifts.count() == 0
    later = small.raw.gifts.orderBy("gift_id").limit(1).withColumns({"sent_at": F.lit("not a time"), "loaded_at": F.col("loaded_at") + F.expr("interval 400 days")})
    raw = replace(small.raw, gifts=small.raw.gifts.unionByName(later))
    gift = later.first().gift_id
    assert GiftModels(raw, config).stg_gifts.where(F.col("gift_id") == gift).count() == 0
