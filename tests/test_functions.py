"""Column functions checked against plain Python on many values."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from strata.functions import (
    accurate_mean,
    missing_reason,
    one_decimal_label,
    ratio_half_up,
    utc_date,
    utc_hour_start,
    whole_seconds_between,
)


def test_ratio_half_up_matches_exact_rounding(spark):
    pairs = [(n, m) for n in range(0, 120) for m in range(0, 45)]
    df = spark.createDataFrame(pairs, "n long, m long")
    got = {(r.n, r.m): r.r for r in df.select("n", "m", ratio_half_up("n", "m").alias("r")).collect()}
    for n, m in pairs:
        if m == 0:
            assert got[(n, m)] is None
            continue
        exact = Fraction(n, m)
        expected = int(exact * 100 + Fraction(1, 2)) / 100
        assert got[(n, m)] == expected, (n, m)
    assert got[(23, 40)] == 0.58


def test_one_decimal_label_matches_python_format(spark):
    values = [i / 100 for i in range(-50, 2000)] + [0.25, 0.35, 2.0, 1e6 + 0.05, 0.05, 0.15]
    df = spark.createDataFrame([(v,) for v in values], "h double")
    rows = df.select("h", one_decimal_label("h").alias("label")).collect()
    for r in rows:
        assert r.label == (f"{r.h:.1f}" if r.h > 0 else None), r.h
    labels = {r.h: r.label for r in rows}
    assert labels[0.25] == "0.2" and labels[0.35] == "0.3" and labels[2.0] == "2.0"
    assert labels[0.0] is None


def test_missing_reason_lists_null_columns_in_order(spark):
    df = spark.createDataFrame(
        [(1, "x", 3), (None, "x", None), (None, None, None), (1, None, 3)], "a int, b string, c int"
    )
    got = [r.reason for r in df.select(missing_reason(["a", "b", "c"]).alias("reason")).collect()]
    assert got == ["", "a,c", "a,b,c", "b"]


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    instants = [
        dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 3, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
        dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 6, 30, 12, 34, 56, 7, tzinfo=dt.timezone.utc),
    ]
    micros = [int((i - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1)) for i in instants]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("ts"))
        rows = df.select(
            utc_date("ts").alias("d"),
            F.unix_micros(utc_hour_start("ts")).alias("h"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for inst, m, r in zip(instants, micros, rows):
        assert r.d == inst.date()
        assert r.h == m - m % 3_600_000_000


def test_whole_seconds_between_rounds_down(spark):
    df = spark.createDataFrame([(0, 1_999_999), (0, 2_000_000), (5, 4), (0, 3_600_000_001)], "a long, b long")
    got = df.select(
        whole_seconds_between(F.timestamp_micros("a"), F.timestamp_micros("b")).alias("s")
    ).collect()
    assert [r.s for r in got] == [1, 2, -1, 3600]


def test_accurate_mean_is_order_independent_and_near_exact(spark):
    groups = {1: [33.4, 0.4, 0.2, 0.2], 2: [8.6, 8.5], 3: [0.1] * 10, 4: [1e16, 1.0, -1e16, 3.0], 5: [2.5]}
    rows = []
    for g, values in groups.items():
        # Each group three times, in three orders; the mean is the same.
        for order in (values, values[::-1], sorted(values)):
            rows += [(g, v) for v in order]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {r.g: r.m for r in df.groupBy("g").agg(accurate_mean("v").alias("m")).collect()}
    for g, values in groups.items():
        exact = float(sum(Fraction(x) for x in values) / len(values))
        assert abs(got[g] - exact) <= 1e-15 * max(1.0, abs(exact)), (g, got[g], exact)
    assert f"{got[1]:.1f}" == "8.5"
    assert got[4] == 1.0
