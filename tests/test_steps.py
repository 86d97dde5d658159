"""Single building blocks against plain computations over the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meterline.plans import demand, history, steps
from meterline.plans.audits import trip_key_conflicts
from meterline.plans.enrich import enrich_trips
from meterline.plans.staging import stage_trips
from meterline.sources import sinks, tables
from tests.rows import frame, trip

ZONES = [(1, "North", "One"), (2, "South", "Two"), (2, "South", "Two again"), (3, None, "Three")]


def _zones(spark):
    return spark.createDataFrame(ZONES, "location_id int, borough string, zone string")


def test_trips_get_the_names_of_both_their_zones(spark):
    """Made-up trips: an unknown zone, a null one, and one listed twice on either side."""
    pairs = [(1, 3), (3, 1), (2, 1), (1, 2), (2, 2), (9, 1), (None, 9)]
    trips = stage_trips(frame(spark, [trip(f"2024-01-0{i + 1} 08:00:00", minutes=7, pu=p, do=d) for i, (p, d) in enumerate(pairs)]))
    got = enrich_trips(trips, _zones(spark)).select(
        "pickup_location_id", "pickup_borough", "pickup_zone", "dropoff_location_id", "dropoff_borough", "dropoff_zone", "trip_duration_minutes"
    )

    def names(zone):
        return [(b, z) for i, b, z in ZONES if i == zone] or [(None, None)]

    expected = [(p, *a, d, *b, 7) for p, d in pairs for a in names(p) for b in names(d)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_summary_comes_by_month_busiest_zone_first(spark):
    rows = [(z, m, n, 1.0, 1.0, "High") for m in (2, 1) for z, n in ((1, 5), (3, 9), (9, 7))]
    made = spark.createDataFrame(rows, "location_id int, m int, trip_count long, avg_fare double, avg_trip_duration_minutes double, demand_tier string")
    months = made.withColumn("month", F.make_timestamp_ntz(F.lit(2024), "m", F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    got = [(r.month.month, r.zone, r.trip_count) for r in demand.demand_summary(months, _zones(spark)).collect()]
    assert got == [(m, z, n) for m in (1, 2) for z, n in (("Three", 9), (None, 7), ("One", 5))]


def test_zone_lookup_keeps_its_rows_through_csv_view_and_table(spark, small, scratch):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    raw = tables.raw_zones(spark, small)
    assert rows(steps.scan_csv_header(spark, small)) == rows(raw)
    assert rows(steps.dim_zones(spark, small)) == rows(raw) and "location_id" in steps.dim_zones(spark, small).columns
    path = os.path.join(scratch, "zones")
    for zones in (_zones(spark), _zones(spark).where("location_id = 1")):
        sinks.write_table(zones, path)
        assert rows(spark.read.parquet(path)) == rows(zones)


def test_rows_after_the_latest_stored_pickup(spark, small):
    got = steps.filter_scalar_subquery(spark, small)
    stored, new = steps.split_by_landing(tables.raw_trips(spark, small), tables.deliveries(spark, small), steps.STORED_CUTOFF)
    mark = max(r.pickup_datetime for r in stage_trips(stored).collect())
    assert {r.trip_id for r in got.collect()} == {r.trip_id for r in stage_trips(new).collect() if r.pickup_datetime > mark}


def test_parts_of_dates(spark, small):
    got = steps.fn_date_parts(spark, small).collect()
    assert got and all((r.year, r.month, r.day_of_month) == (r.date_day.year, r.date_day.month, r.date_day.day) for r in got)


def test_paths_through_the_tiers(spark):
    versions = [(1, "2024-03-01", "Low"), (1, "2024-01-01", "High"), (1, "2024-02-01", "Low"), (9, "2024-01-01", "Medium")]
    made = spark.createDataFrame(versions, "location_id int, valid_from string, demand_tier string")
    got = [tuple(r) for r in history.paths_of(made, _zones(spark)).collect()]
    assert got == [(1, "One", "North", "High → Low → Low", 2), (9, None, None, "Medium", 0)]


def test_keys_whose_rows_differ(spark, scratch):
    """Made-up rows: exact copies, rows that differ in one value, and rows in which only
    the place of a null differs."""
    copies = [trip("2024-01-02 08:00:00")] * 3
    tips = [trip("2024-01-03 08:00:00", tip=t, total=20.0) for t in (1.0, 2.0, 2.0)]
    late = trip("2024-01-04 08:00:00")
    swapped = [(*late[:11], None, 0.5, *late[13:]), (*late[:11], 0.5, None, *late[13:])]
    frame(spark, copies + tips + swapped).write.parquet(os.path.join(scratch, "trip_records.parquet"))
    frame(spark, []).write.parquet(os.path.join(scratch, "trip_records_legacy.parquet"))
    assert sorted((r.variants, r.rows) for r in trip_key_conflicts(spark, scratch).collect()) == [(2, 2), (2, 3)]
