"""Incremental loads, upserts, layout sync, back-fills and exports: each must
equal a full refresh where the job promises it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterline.functions.temporal import month_text
from meterline.plans import loads, warehouse
from meterline.plans.staging import stage_trips, staged_trips
from meterline.sources import sinks, tables
from meterline.sources.schemas import LEGACY_TRIP_SCHEMA, STAGED_COLUMNS, ZONE_SCHEMA
from tests.rows import frame, trip


def _ids(df):
    return {r.trip_id for r in df.select("trip_id").collect()}


def test_in_order_monthly_loads_equal_full_refresh(spark, small, scratch):
    raw = tables.raw_trips(spark, small)
    months = sorted({r.m for r in raw.select(month_text(F.col("tpep_pickup_datetime")).alias("m")).distinct().collect() if r.m})
    path = os.path.join(scratch, "inc")
    fm = F.regexp_extract("source_file", r"yellow_tripdata_(\d{4}-\d{2})\.parquet", 1)
    for m in months:
        loads.incremental_load(spark, raw.where(fm == m), path)
    assert _ids(sinks.read_trips(spark, path)) == _ids(staged_trips(spark, small))


def test_rerun_and_late_rows_add_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    feb = frame(spark, [trip("2024-02-10 08:00:00"), trip("2024-02-20 08:00:00")])
    loads.incremental_load(spark, feb, path)
    loads.incremental_load(spark, feb, path)
    late_jan = frame(spark, [trip("2024-01-15 08:00:00")])
    equal_to_mark = frame(spark, [trip("2024-02-20 08:00:00", fare=11.0)])
    loads.incremental_load(spark, late_jan, path)
    loads.incremental_load(spark, equal_to_mark, path)
    assert sinks.read_trips(spark, path).count() == 2


def test_stray_future_row_cannot_poison_the_mark(spark, scratch):
    path = os.path.join(scratch, "t")
    june = frame(spark, [trip("2024-06-10 08:00:00"), trip("2026-06-26 12:31:02", path="data/raw/yellow_tripdata_2024-06.parquet")])
    loads.incremental_load(spark, june, path)
    july = frame(spark, [trip("2024-07-01 08:00:00"), trip("2024-07-31 08:00:00")])
    loads.incremental_load(spark, july, path)
    assert sinks.read_trips(spark, path).count() == 3


def test_jobs_keep_full_refresh_laws(spark, small):
    full = _ids(staged_trips(spark, small))
    assert _ids(loads.stg_trips_full_refresh(spark, small)) == full
    assert _ids(loads.trips_upsert_by_key(spark, small)) == full
    assert _ids(loads.backfill_month_replace(spark, small)) == full
    synced = loads.trips_schema_sync(spark, small)
    assert synced.columns == STAGED_COLUMNS
    assert _ids(synced) == full
    inc = _ids(loads.stg_trips_incremental_load(spark, small))
    assert inc <= full


def test_backfill_touches_only_its_month(spark, small, scratch):
    path = os.path.join(scratch, "t")
    raw = tables.raw_trips(spark, small)
    loads.full_refresh(raw, path)
    before = {
        n: sorted(os.listdir(os.path.join(path, n)))
        for n in os.listdir(path)
        if n.startswith("month=") and n != "month=2024-03"
    }
    fm = F.regexp_extract("source_file", r"yellow_tripdata_(\d{4}-\d{2})\.parquet", 1)
    loads.replace_month(raw.where(fm == "2024-03"), path, "2024-03")
    after = {n: sorted(os.listdir(os.path.join(path, n))) for n in before}
    assert before == after


def test_checked_trips_are_stored_whole(spark, scratch):
    raw = frame(spark, [trip(f"2024-0{m}-0{d} 08:00:00") for m in (3, 1, 2) for d in (5, 4)])
    raw.write.parquet(os.path.join(scratch, "trip_records.parquet"))
    spark.createDataFrame([], LEGACY_TRIP_SCHEMA).write.parquet(os.path.join(scratch, "trip_records_legacy.parquet"))
    spark.createDataFrame([(1, "A", "One", "Y")], ZONE_SCHEMA).write.parquet(os.path.join(scratch, "taxi_zones.parquet"))
    run = os.path.join(scratch, "run")
    trips = warehouse._built_relations(spark, scratch, run)["stg_trips"]
    assert sinks.stored_months(spark, os.path.join(run, "stg_trips")) == []
    assert sorted(map(tuple, trips.collect())) == sorted(map(tuple, stage_trips(raw).collect()))


def test_exports_round_trip(spark, small):
    per_month = {r.month: r.rows for r in loads.export_monthly_trip_files(spark, small).collect()}
    staged = staged_trips(spark, small)
    want = {r.m: r.c for r in staged.groupBy(month_text(F.col("pickup_datetime")).alias("m")).agg(F.count(F.lit(1)).alias("c")).collect()}
    assert per_month == want
    back = loads.export_zone_csv(spark, small)
    zones = tables.raw_zones(spark, small)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, zones.collect()), key=repr)


def test_zone_csv_keeps_blanks_commas_accents_and_nulls(spark, scratch):
    from meterline.sources.schemas import ZONE_SCHEMA

    # Made-up zone names exercising the CSV edge cases.
    rows = [(1, "A", "  Padded ", "x"), (2, "B", "Comma, Inner", None), (3, "C", "Café", ""), (4, None, "Quote \"q\"", "y")]
    df = spark.createDataFrame(rows, ZONE_SCHEMA)
    path = os.path.join(scratch, "z")
    sinks.write_single_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = sinks.read_csv(spark, path, ZONE_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_writers_refuse_to_replace_foreign_folders(spark, scratch):
    import pytest

    foreign = os.path.join(scratch, "notes")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("made up for the test")
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(1), foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_backfill_clears_a_month_without_valid_rows(spark, small, scratch):
    raw = tables.raw_trips(spark, small)
    path = f"{scratch}/stg_trips"
    loads.full_refresh(raw, path)
    before = {r.month: r.n for r in _rows_by_month(sinks.read_trips(spark, path))}
    loads.replace_month(raw.where("trip_distance < 0"), path, "2024-03")
    after = {r.month: r.n for r in _rows_by_month(sinks.read_trips(spark, path))}
    assert before.pop("2024-03") > 0 and after == before


def _rows_by_month(trips):
    return trips.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("month")).agg(F.count("*").alias("n")).collect()
