"""Follow-ups for abandoned address forms against a plain loop over the events, with a stop in between."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ribbon.sources.raw import read_gift_events
from ribbon.streaming.follow_ups import abandoned_forms_stream, read_abandoned_forms, undecided

DAY = dt.timedelta(days=1)


def expected_follow_ups(events):
    starts, closed = defaultdict(set), defaultdict(set)
    for e in events:
        if e.event_type == "address_started":
            starts[e.gift_id].add(e.event_at)
        elif e.event_type in ("address_submitted", "declined"):
            closed[e.gift_id].add(e.event_at)
    latest = max(e.event_at for e in events)
    return {
        (gift, s, s + DAY)
        for gift, times in starts.items()
        for s in times
        if s + DAY < latest and not any(c <= s + DAY for c in closed[gift]) and not any(s < t <= s + DAY for t in times)
    }


def land(events, landing, bounds):
    """One file for the events of each period, written one after the other."""
    for start, end in zip(bounds, bounds[1:]):
        part = events.where((F.col("event_at") >= F.lit(start)) & (F.col("event_at") < F.lit(end)))
        part.withColumn("event_at", F.col("event_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_follow_ups_of_the_event_log(spark, request, tmp_path, folder):
    events = read_gift_events(spark, request.getfixturevalue(folder))
    places = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    bounds = [dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 15, 12), dt.datetime(2025, 11, 20), dt.datetime(2027, 1, 1)]
    rows = events.collect()
    for first, last in ((0, 2), (2, 4)):
        land(events, places[0], bounds[first : last + 1])
        abandoned_forms_stream(spark, *places)
        found = read_abandoned_forms(spark, places[1]).collect()
        expected = expected_follow_ups([e for e in rows if e.event_at < bounds[last]])
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_restarted_closed_and_undue_forms(spark, tmp_path):
    """Made-up events of one day each, around the limits of a day."""
    at = lambda day, hour=0, second=0: dt.datetime(2025, 3, day, hour, 0, second)
    rows = [
        (1, "address_started", at(1)), (1, "address_started", at(2)), (1, "address_submitted", at(3, 0, 1)),  # restarted, then late by a second
        (2, "address_started", at(1)), (2, "declined", at(2)),  # declined at the last moment
        (3, "address_submitted", at(1)), (3, "address_started", at(2)),  # finished before
        (4, "address_started", at(1)), (4, "address_started", at(3)),  # abandoned twice
        (5, "address_started", at(4)), (6, "notice_sent", at(5)),  # due at the latest event, so not over
    ]
    events = spark.createDataFrame([(g, t, None, when) for g, t, when in rows], "gift_id long, event_type string, channel string, event_at timestamp_ntz")
    places = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    land(events.unionByName(events), places[0], [at(day) for day in range(1, 7)])
    abandoned_forms_stream(spark, *places)
    found = {tuple(r)[:2] for r in read_abandoned_forms(spark, places[1]).collect()}
    assert found == {(1, at(2)), (4, at(1)), (4, at(3))}


def test_starts_are_decided_as_a_table(spark):
    """Made-up starts and closings of many gifts at once, with repeats."""
    at = lambda day, second=0: dt.datetime(2025, 3, day, 0, 0, second)
    starts = [(g, at(1)) for g in range(5000)] * 2 + [(1, at(2)), (2, at(2, 1)), (None, at(1))]
    closings = [(g, at(2)) for g in range(10, 5000)] + [(3, at(2, 1)), (None, at(9))]
    frames = spark.createDataFrame(starts, "gift_id long, event_at timestamp"), spark.createDataFrame(closings, "gift_id long, closed_at timestamp")
    found = sorted(((r.gift_id, r.event_at.day) for r in undecided(*frames).collect()), key=str)
    assert found == sorted([(g, 1) for g in range(10) if g != 1] + [(1, 2), (2, 2), (None, 1)], key=str)
