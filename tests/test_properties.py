"""Property tests: column functions against plain-Python definitions on many
generated values, checked in one Spark job per property."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.keys import double_text
from meterline.functions.numeric import exact_ratio_rounded
from meterline.functions.temporal import minute_boundaries

SETTINGS = settings(max_examples=5, deadline=None)


def _round_half_away(q: Fraction, places: int) -> float:
    scaled = abs(q) * 10**places
    whole = math.floor(scaled + Fraction(1, 2))
    return math.copysign(whole / 10**places, q) if whole else 0.0


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=50, max_size=200))
def test_exact_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.q for r in df.select(exact_ratio_rounded(F.col("a"), F.col("b"), 2).alias("q")).collect()]
    want = [_round_half_away(Fraction(a, b), 2) for a, b in pairs]
    assert got == want


_STAMPS = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(_STAMPS, _STAMPS), min_size=50, max_size=200))
def test_minute_boundaries_match_truncated_difference(spark, pairs):
    pairs = [(a.replace(microsecond=0), b.replace(microsecond=0)) for a, b in pairs]
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.TimestampNTZType())])
    df = spark.createDataFrame(pairs, schema)
    got = [r.m for r in df.select(minute_boundaries(F.col("a"), F.col("b")).alias("m")).collect()]
    want = [int((b.replace(second=0) - a.replace(second=0)).total_seconds() // 60) for a, b in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(-10**9, 10**9), min_size=50, max_size=200))
def test_money_text_is_shortest_repr(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got == [repr(v) if "e" not in repr(v) else format(v, "f").rstrip("0") for v in values]
