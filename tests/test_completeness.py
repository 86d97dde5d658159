"""Lost trips, their recovery and low days, against step-by-step recomputations."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter

from pyspark.sql import functions as F

from meterline.plans import completeness as C
from meterline.plans.loads import full_refresh, load_landed
from meterline.plans.staging import stage_trips
from meterline.sources import sinks, tables
from meterline.sources.schemas import DELIVERY_SCHEMA
from tests.rows import frame, trip


def _ids(df):
    return sorted(r.trip_id for r in df.select("trip_id").collect())


def test_recovery_adds_what_is_missing_once(spark, small, scratch):
    raw = tables.raw_trips(spark, small)
    path = os.path.join(scratch, "trips")
    month = F.substring("pickup_datetime", 1, 7)
    kept = stage_trips(raw).where(~((month == "2024-03") & F.col("trip_id").startswith("a")) & (month != "2024-06"))
    sinks.write_trips(kept, path)
    complete = os.path.join(path, "month=2024-05")
    before = sinks.input_stamp(spark, [complete])
    added = C.add_missing(spark, raw, path)
    assert {r.m for r in added.select(month.alias("m")).distinct().collect()} == {"2024-03", "2024-06"}
    assert _ids(sinks.read_trips(spark, path)) == _ids(stage_trips(raw))
    assert sinks.input_stamp(spark, [complete]) == before
    assert C.add_missing(spark, raw, path).count() == 0


def test_low_days_against_medians_by_hand(spark):
    per_day = {0: 4, 7: 1, 14: 6, 15: 2, 21: 8, 30: 1}
    first = dt.datetime(2024, 1, 1, 8)
    rows = [trip(str(first + dt.timedelta(days=d, minutes=i))) for d, n in per_day.items() for i in range(n)]
    got = {r.date_day: tuple(r)[1:] for r in C.flag_low_days(stage_trips(frame(spark, rows))).collect()}
    assert len(got) == 31
    for day in range(31):
        near = [per_day.get(day + 7 * w, 0) for w in range(-4, 5) if w and 0 <= day + 7 * w <= 30]
        expected = statistics.median(near) if near else None
        low = expected is not None and per_day.get(day, 0) < expected / 2
        assert got[first.date() + dt.timedelta(days=day)] == (per_day.get(day, 0), expected, low)
    assert C.flag_low_days(stage_trips(frame(spark, []))).count() == 0
    lone = C.flag_low_days(stage_trips(frame(spark, [trip("2024-01-01 08:00:00")]))).first()
    assert (lone.trips, lone.expected_trips, lone.is_low) == (1, None, False)


def test_mark_losses_against_a_load_by_load_simulation(spark):
    jan, feb, mar = (f"data/raw/yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3))
    rows = [
        trip("2024-01-10 08:00:00", path=jan),
        trip("2024-02-20 08:00:00", path=jan),  # stray within the date bounds
        trip("2024-02-10 08:00:00", path=feb),
        trip("2024-02-21 08:00:00", path=feb),
        trip("2024-02-21 08:00:00", path=feb),
        trip("2026-06-26 08:00:00", path=feb),  # stray beyond them
        trip("2024-03-10 08:00:00", path=mar),
        trip("2024-03-11 08:00:00", path=mar, fare=-1.0),
    ]
    log = [(1, jan, dt.datetime(2024, 2, 1)), (2, feb, dt.datetime(2024, 3, 1)), (3, jan, dt.datetime(2024, 3, 2)), (4, mar, dt.datetime(2024, 4, 1))]
    raw = frame(spark, rows)
    want = {}
    bound = dt.datetime(2025, 1, 1)
    due = {r for r in rows if r[10] >= 0 and f"{r[1]:%Y-%m}" in r[-1] and r[1] <= bound}
    for name, passes in {
        "no_bound": lambda r: r[10] >= 0,
        "date_bound": lambda r: r[10] >= 0 and r[1] <= bound,
        "file_month": lambda r: r in due,
    }.items():
        store: set = set()
        for _, path, _ in log:
            mark = max((r[1] for r in store), default=dt.datetime.min)
            store |= {r for r in rows if r[-1] == path and passes(r) and r[1] > mark}
        for month in {f"{r[1]:%Y-%m}" for r in due | store}:
            here = [{r for r in s if f"{r[1]:%Y-%m}" == month} for s in (due, due - store, store - due)]
            if here[0] or here[2]:
                want[name, month] = tuple(map(len, here))
    got = {(r.rule_set, r.month): tuple(r)[2:] for r in C.mark_losses(raw, spark.createDataFrame(log, DELIVERY_SCHEMA)).collect()}
    assert got == want


def test_unseen_layouts_load_without_changes(spark, scratch):
    raw = frame(spark, [trip(f"2024-01-0{d} 08:00:00", vendor=d % 2 + 1) for d in range(1, 9)])
    landing = os.path.join(scratch, "landing")
    day = F.dayofmonth("tpep_pickup_datetime")
    raw.where(day < 3).write.parquet(os.path.join(landing, "a"))
    raw.where((day >= 3) & (day < 5)).withColumn("VendorID", F.col("VendorID").cast("double")).write.parquet(os.path.join(landing, "deeper", "b"))
    upper = raw.where((day >= 5) & (day < 7)).drop("Airport_fee").toDF(*[c.upper() for c in raw.columns if c != "Airport_fee"])
    upper.withColumn("surprise", F.lit("x")).write.parquet(os.path.join(landing, "c"))
    unnamed = raw.where(day >= 7).drop("source_file")
    unnamed.write.parquet(os.path.join(landing, "yellow_tripdata_2024-01.parquet"))
    got = load_landed(spark, landing, os.path.join(scratch, "trips"))
    want = os.path.join(scratch, "want")
    full_refresh(raw, want)
    assert Counter(got.collect()) == Counter(sinks.read_trips(spark, want).collect())
