"""Column functions on hand-built rows: time, rounding, keys and tiers."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.keys import double_text, surrogate_key
from meterline.functions.numeric import exact_mean_rounded, exact_ratio_rounded, round_half_away, tip_percentage
from meterline.functions.temporal import day_name, is_weekend, minute_boundaries, month_start, month_text
from meterline.operators.tiers import assign_tiers

NTZ = T.TimestampNTZType()


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_minute_boundaries_count_crossed_minutes(spark):
    rows = [
        (_ts("2024-01-01 10:00:50"), _ts("2024-01-01 10:01:10"), 1),
        (_ts("2024-01-01 10:00:00"), _ts("2024-01-01 10:00:59"), 0),
        (_ts("2024-01-31 23:59:59"), _ts("2024-02-01 00:00:00"), 1),
        (_ts("2024-03-10 02:50:00"), _ts("2024-03-10 03:10:00"), 20),
    ]
    schema = T.StructType([T.StructField("a", NTZ), T.StructField("b", NTZ), T.StructField("want", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    got = df.select(minute_boundaries(F.col("a"), F.col("b")).alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_time_functions_ignore_session_zone(spark):
    rows = [(_ts("2024-03-10 02:50:00"), _ts("2024-03-10 03:10:00"))]
    schema = T.StructType([T.StructField("a", NTZ), T.StructField("b", NTZ)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = (
            spark.createDataFrame(rows, schema)
            .select(
                minute_boundaries(F.col("a"), F.col("b")).alias("m"),
                month_text(F.col("a")).alias("mt"),
                month_start(F.col("a")).alias("ms"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.m == 20
    assert r.mt == "2024-03"
    assert r.ms == dt.datetime(2024, 3, 1)


def test_round_half_away_on_double_values(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (2.675,), (-2.5,), (2.5,)], ["x"])
    got = [r.r for r in df.select(round_half_away(F.col("x"), 2).alias("r")).collect()]
    assert got[:3] == [1.0, 0.28, 2.68]
    got0 = [r.r for r in df.select(round_half_away(F.col("x"), 0).alias("r")).collect()]
    assert got0[3:] == [-3.0, 3.0]


def test_exact_mean_rounds_ties_away_from_zero(spark):
    # 12.345 is an exact tie in decimal; -0.125 too; 1/3 is not.
    df = spark.createDataFrame(
        [("a", 12.34), ("a", 12.35), ("b", -0.12), ("b", -0.13), ("c", 1.0), ("c", 0.0), ("c", 0.0)],
        ["g", "x"],
    )
    out = {
        r.g: r.m
        for r in df.groupBy("g")
        .agg(exact_mean_rounded(F.sum(F.col("x").cast("decimal(38,6)")), F.count("x"), 2).alias("m"))
        .collect()
    }
    assert out == {"a": 12.35, "b": -0.13, "c": 0.33}


def test_exact_ratio_handles_zero_and_sign(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (1, 0), (5, None)], "a long, b long")
    got = [r.q for r in df.select(exact_ratio_rounded(F.col("a"), F.col("b"), 0).alias("q")).collect()]
    assert got == [4.0, -4.0, None, None]


def test_tip_percentage_needs_positive_fare(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 0.0), (1.0, None), (0.5, 3.0)], ["tip", "fare"])
    got = [r.p for r in df.select(tip_percentage(F.col("tip"), F.col("fare")).alias("p")).collect()]
    assert got == [33.3, None, None, 16.7]


def test_double_text_is_shortest_with_point(spark):
    df = spark.createDataFrame([(4.0,), (-17.5,), (0.0001,), (12345678.9,), (0.0,), (None,)], ["x"])
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got == ["4.0", "-17.5", "0.0001", "12345678.9", "0.0", None]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    schema = T.StructType(
        [T.StructField("v", T.IntegerType()), T.StructField("t", NTZ), T.StructField("f", T.DoubleType())]
    )
    df = spark.createDataFrame([(1, _ts("2024-01-05 08:09:10"), 4.0), (None, _ts("2024-01-05 08:09:10"), -17.5)], schema)
    key = surrogate_key([(F.col("v"), T.IntegerType()), (F.col("t"), NTZ), (F.col("f"), T.DoubleType())])
    got = [r.k for r in df.select(key.alias("k")).collect()]
    want = [
        hashlib.md5(b"1-2024-01-05 08:09:10-4.0").hexdigest(),
        hashlib.md5(b"_dbt_utils_surrogate_key_null_-2024-01-05 08:09:10--17.5").hexdigest(),
    ]
    assert got == want


def test_calendar_names_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),), (dt.date(2023, 1, 7),)], ["d"])
    got = df.select(day_name(F.col("d")).alias("n"), is_weekend(F.col("d")).alias("w")).collect()
    assert [(r.n, r.w) for r in got] == [("Sunday", True), ("Monday", False), ("Saturday", True)]


def test_tiers_for_small_months(spark):
    rows = [("m1", 1, 10)]
    rows += [("m2", 1, 10), ("m2", 2, 5)]
    rows += [("m8", i, c) for i, c in enumerate([5, 1, 8, 3, 7, 2, 6, 4], start=1)]
    df = spark.createDataFrame(rows, "month string, location_id int, trip_count long")
    got = {(r.month, r.location_id): r.demand_tier for r in assign_tiers(df).collect()}
    assert got[("m1", 1)] == "Low"
    assert got[("m2", 2)] == "Low" and got[("m2", 1)] == "Medium"
    m8 = sorted((c, got[("m8", i)]) for i, c in enumerate([5, 1, 8, 3, 7, 2, 6, 4], start=1))
    assert [t for _, t in m8] == ["Low"] * 3 + ["Medium"] * 3 + ["High"] * 2


def test_tier_ties_break_by_location_id(spark):
    df = spark.createDataFrame([("m", i, 5) for i in (3, 1, 2)], "month string, location_id int, trip_count long")
    got = {r.location_id: r.demand_tier for r in assign_tiers(df).collect()}
    assert got == {1: "Low", 2: "Medium", 3: "High"}
