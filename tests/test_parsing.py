"""Column rules on small hand-made values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from ribbon.functions import normalize_recipient, round_ratio, text_bool, text_long, text_time


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_text_time(spark):
    values = [
        "2025-03-04 05:06:07",
        " 2025-03-04T05:06:07.5Z ",
        "2025-10-21T22:21:47+02:00",
        "2025-10-21T22:21:47-05:30",
        "2025-03-04",
        "2025-02-30 00:00:00",
        "2025-01-01 24:00:00",
        "0000-00-00 00:00:00",
        "31/12/2025 10:00",
        "2025",
        "N/A",
        "",
        None,
        "2025-01-01T10:00:00.1234567",
        "2025-01-01 10:00",
    ]
    got = _one(spark, values, text_time)
    assert got == [
        dt.datetime(2025, 3, 4, 5, 6, 7),
        dt.datetime(2025, 3, 4, 5, 6, 7, 500000),
        dt.datetime(2025, 10, 21, 20, 21, 47),
        dt.datetime(2025, 10, 22, 3, 51, 47),
        dt.datetime(2025, 3, 4),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_text_long(spark):
    values = [" 250 ", "1,200", "12.00", "n/a", "", None, "-7", "+8", "99999999999999999999", "51-200"]
    assert _one(spark, values, text_long) == [250, None, None, None, None, None, -7, 8, None, None]


def test_text_bool(spark):
    values = ["true", " TRUE ", "t", "Yes", "y", "1", "false", "F", "no", "N", "0", "", None, "maybe", "2"]
    assert _one(spark, values, text_bool) == [True] * 6 + [False] * 5 + [None] * 4


def test_normalize_recipient(spark):
    values = ["  Ana@Example.COM ", "", "   ", None, "Émile@Exemple.fr"]
    assert _one(spark, values, normalize_recipient) == ["ana@example.com", None, None, None, "émile@exemple.fr"]


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(2001, 2), (1001, 2), (-1001, 2), (1, 3), (2, 3), (5, 0), (None, 1)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2, scale=100)).collect()]
    assert got == [10.01, 5.01, -5.01, 0.0, 0.01, None, None]
    got4 = [r[0] for r in df.select(round_ratio("n", "d", 4)).collect()]
    assert got4 == [1000.5, 500.5, -500.5, 0.3333, 0.6667, None, None]
