"""Validity, keys and deduplication of raw trips, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.operators.validity import failed_rules
from meterline.plans.staging import stage_trips
from meterline.sources.schemas import LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA, STAGED_COLUMNS
from meterline.sources.trips import align_by_name, union_layouts
from tests.rows import frame, trip


def _staged(spark, rows):
    return stage_trips(frame(spark, rows)).collect()


def test_validity_rules_and_bounds(spark):
    rows = [
        trip("2024-06-10 08:00:00"),  # valid
        trip("2026-06-26 09:00:00", path="data/raw/yellow_tripdata_2024-06.parquet"),  # future, misfiled
        trip("2002-12-31 23:10:00", path="data/raw/yellow_tripdata_2024-01.parquet"),  # ancient
        trip("2025-01-01 00:00:00", path="data/raw/yellow_tripdata_2025-01.parquet"),  # on the bound: kept
        trip("2025-01-01 00:00:01", path="data/raw/yellow_tripdata_2025-01.parquet"),  # past it
        trip("2024-11-14 09:17:00", path="data/raw/yellow_tripdata_2024-10.parquet"),  # misfiled
        trip("2024-07-02 10:00:00", path="data/raw/yellow_tripdata_2024_07.parquet"),  # renamed file
        trip("2024-06-11 08:00:00", fare=-10.0),
        trip("2024-06-12 08:00:00", distance=0.0),
        trip("2024-06-13 08:00:00", minutes=0),
        trip("2024-06-14 08:00:00", fare=None),
        trip("2024-06-15 08:00:00", vendor=None),  # NULL vendor is still valid
    ]
    got = sorted(r.pickup_datetime.isoformat() for r in _staged(spark, rows))
    assert got == ["2024-06-10T08:00:00", "2024-06-15T08:00:00", "2025-01-01T00:00:00"]


def test_failed_rules_listed_in_order(spark):
    rows = [
        trip("2026-06-26 09:00:00", fare=-1.0, path="data/raw/yellow_tripdata_2024-06.parquet"),
        trip("2024-06-10 08:00:00"),
    ]
    got = frame(spark, rows).select(failed_rules().alias("f")).collect()
    assert got[0].f == ["fare", "date_bounds", "file_month"]
    assert got[1].f == []


def test_copies_collapse_and_reversals_stay(spark):
    base = trip("2024-03-05 12:00:00", fare=0.0, tip=0.0, total=4.0)
    reversal = trip("2024-03-05 12:00:00", fare=0.0, tip=0.0, total=-4.0)
    got = _staged(spark, [base, base, base, reversal])
    assert len(got) == 2
    assert len({r.trip_id for r in got}) == 2


def test_same_key_invalid_copy_never_wins(spark):
    good = trip("2024-03-05 12:00:00", distance=2.5)
    bad = trip("2024-03-05 12:00:00", distance=0.0)
    got = _staged(spark, [bad, good, bad])
    assert [r.trip_distance for r in got] == [2.5]


def test_conflicting_rows_keep_one_whole_row(spark):
    a = trip("2024-03-05 12:00:00", distance=2.5)
    b = list(trip("2024-03-05 12:00:00", distance=3.5))
    b[3] = 4  # passenger count differs; the key columns do not
    got = _staged(spark, [a, tuple(b)])
    assert len(got) == 1
    assert (got[0].trip_distance, got[0].passenger_count) in {(2.5, 1), (3.5, 4)}


def test_staged_layout(spark):
    df = stage_trips(frame(spark, [trip("2024-03-05 12:00:00")]))
    assert df.columns == STAGED_COLUMNS
    assert df.schema["vendor_id"].dataType.simpleString() == "int"
    assert df.schema["rate_code_id"].dataType.simpleString() == "bigint"


def test_layouts_align_by_name_ignoring_case(spark):
    legacy_row = (2, None, None, 3.0, 1.5, 1.0, "N", 4, 5, 1, 10.0, 1.0, 0.5, 1.0, 0.0, 1.0, 15.5, 1.25, "f")
    legacy = spark.createDataFrame([legacy_row], LEGACY_TRIP_SCHEMA)
    current = frame(spark, [trip("2024-03-05 12:00:00")])
    both = union_layouts([current, legacy])
    assert both.columns == RAW_TRIP_SCHEMA.fieldNames()
    r = both.where(F.col("source_file") == "f").first()
    assert r.passenger_count == 3 and r.RatecodeID == 1 and r.Airport_fee == 1.25
    assert r.congestion_surcharge is None
    assert align_by_name(legacy, RAW_TRIP_SCHEMA).schema == RAW_TRIP_SCHEMA
