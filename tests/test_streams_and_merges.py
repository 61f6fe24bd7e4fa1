"""Streams and incremental merges against the batch computation of the same result."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ribbon.config import pinned
from ribbon.plans.build import GiftModels
from ribbon.plans.quality import first_failed_check
from ribbon.streaming import gifts as streams
from tests.compare import normalise


@pytest.fixture(scope="module")
def tiny(spark):
    from tests.conftest import data_dir

    root = os.path.join(data_dir(), "sf0.001")
    return GiftModels.from_path(spark, root, pinned())


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _land(gifts, folder, files):
    gifts.repartitionByRange(files, "loaded_at").write.mode("append").parquet(folder)


def test_current_gifts_stream_survives_restart(spark, tiny, tmp_path):
    gifts = tiny.raw.gifts
    cut = F.lit("2025-09-01").cast("timestamp_ntz")
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(gifts.where(F.col("loaded_at") < cut), landing + "/a", 4)
    streams.current_gifts_stream(spark, landing + "/a", out, ck, files_per_trigger=1)
    # more files land; the same checkpoint resumes where the first run stopped
    _land(gifts.where(F.col("loaded_at") >= cut), landing + "/a", 3)
    streams.current_gifts_stream(spark, landing + "/a", out, ck, files_per_trigger=2)
    assert _rows(streams.read_current_gifts(spark, out)) == _rows(tiny.raw_current_gifts)


def test_gmv_stream_matches_batch(spark, tiny, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(tiny.raw.gifts, landing, 8)
    streams.gmv_by_accepted_day_stream(spark, landing, out, ck, files_per_trigger=2)
    g = tiny.stg_gifts.where(F.col("was_accepted") & ~F.col("has_lifecycle_anomaly"))
    batch = g.groupBy(F.to_date("accepted_at").alias("accepted_date")).agg(
        F.count(F.lit(1)).alias("gifts_accepted"), F.sum("final_amount_cents").alias("gmv_cents")
    )
    assert _rows(streams.read_gmv_by_accepted_day(spark, out)) == _rows(batch)


def test_load_quality_stream_matches_batch(spark, tiny, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    raw = tiny.raw.gifts
    _land(raw, landing, 6)
    streams.load_quality_stream(spark, landing, out, ck, files_per_trigger=2)
    got = _rows(streams.read_load_quality(spark, out))
    pdf = raw.toPandas()
    pdf["hour"] = pdf["loaded_at"].dt.floor("h")
    bad = set(
        (r.gift_id, r.loaded_at)
        for r in raw.where(first_failed_check().isNotNull()).select("gift_id", "loaded_at").collect()
    )
    expected = []
    from ribbon.functions.parsing import text_time

    times = raw.select(
        "gift_id", "loaded_at", F.greatest(*[text_time(c) for c in ("sent_at", "opened_at", "accepted_at", "shipped_at", "delivered_at")]).alias("t")
    ).toPandas()
    late = {
        (r.gift_id, r.loaded_at)
        for r in times.itertuples()
        if r.t is not None and r.t == r.t and (r.loaded_at - r.t).total_seconds() > 3 * 86400
    }
    for hour, part in pdf.groupby("hour"):
        rows = len(part)
        repeats = rows - len(part.astype(str).drop_duplicates())
        keys = list(zip(part["gift_id"], part["loaded_at"]))
        expected.append(
            (hour.to_pydatetime(), rows, sum(k in bad for k in keys), repeats, sum(k in late for k in keys))
        )
    assert got == normalise(expected)


def test_gmv_stream_resumes_with_its_state(spark, tiny, tmp_path):
    gifts = tiny.raw.gifts
    cut = F.lit("2025-10-01").cast("timestamp_ntz")
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(gifts.where(F.col("loaded_at") < cut), landing, 3)
    streams.gmv_by_accepted_day_stream(spark, landing, out, ck, files_per_trigger=1)
    # later rows, including newer versions of gifts already counted, land after a stop
    _land(gifts.where(F.col("loaded_at") >= cut), landing, 2)
    streams.gmv_by_accepted_day_stream(spark, landing, out, ck, files_per_trigger=1)
    g = tiny.stg_gifts.where(F.col("was_accepted") & ~F.col("has_lifecycle_anomaly"))
    batch = g.groupBy(F.to_date("accepted_at").alias("accepted_date")).agg(
        F.count(F.lit(1)).alias("gifts_accepted"), F.sum("final_amount_cents").alias("gmv_cents")
    )
    assert _rows(streams.read_gmv_by_accepted_day(spark, out)) == _rows(batch)


def test_load_quality_stream_stopped_between_its_writes(spark, tiny, tmp_path, monkeypatch):
    """A batch whose rows were written, but not its counts, is counted as if it came first."""
    landing = str(tmp_path / "landing")
    _land(tiny.raw.gifts, landing, 2)
    for name in ("whole", "stopped"):
        out, ck = str(tmp_path / name), str(tmp_path / f"ck-{name}")
        if name == "stopped":
            write = streams.BatchFolders.write

            def stop(self, frame, *rest, **how):
                if self.name == "load_hour_counts":
                    raise RuntimeError("stopped")
                return write(self, frame, *rest, **how)

            with monkeypatch.context() as patch:
                patch.setattr(streams.BatchFolders, "write", stop)
                with pytest.raises(Exception):
                    streams.load_quality_stream(spark, landing, out, ck)
        streams.load_quality_stream(spark, landing, out, ck)
    assert _rows(streams.read_load_quality(spark, str(tmp_path / "stopped"))) == _rows(streams.read_load_quality(spark, str(tmp_path / "whole")))


def test_gmv_changes_of_new_gift_versions(spark):
    """Made-up versions: moved, no longer counted, older than known, repeated, new without an amount, and one that isn't named."""
    day = lambda d: dt.datetime(2025, 5, d)
    earlier = [(1, day(1), True, day(1), 10), (2, day(1), True, day(1), 20), (3, day(4), True, day(1), 30), (4, day(1), True, day(1), None), (6, day(1), True, day(1), 60)]
    landed = [(1, day(2), True, day(2), 11), (2, day(2), False, None, None), (3, day(2), True, day(2), 33), (4, day(1), True, day(1), None), (5, day(2), True, day(2), None)]
    frames = [spark.createDataFrame([(g, t, c, d and d.date(), a) for g, t, c, d, a in rows], streams.GIFT_VERSIONS) for rows in (earlier, landed)]
    got = {r.accepted_date.day: tuple(r)[1:] for r in streams.version_changes(*frames).collect()}
    assert got == {1: (-2, -30, -2), 2: (2, 11, 1)}


def test_rows_seen_are_kept_as_digests(spark, tiny, tmp_path):
    """What a batch keeps for later ones doesn't grow with the width of the rows."""
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(tiny.raw.gifts, landing, 1)
    streams.load_quality_stream(spark, landing, out, ck)
    seen = spark.read.option("recursiveFileLookup", "true").parquet(streams.TableStore(spark, out).current_path("seen_rows"))
    assert set(seen.columns) == {"load_hour", "digest", "copies", "bad", "late"}
    assert seen.count() == tiny.raw.gifts.distinct().count() and seen.agg(F.sum("copies")).first()[0] == tiny.raw.gifts.count()
    alike = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("", "a"), ("a", "-"), ("ab", "c")], "x string, y string")
    assert alike.select(streams.row_digest(["x", "y"])).distinct().count() == 6
