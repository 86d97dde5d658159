"""Explicit schemas of every source and of the staged trip table."""

from __future__ import annotations

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


# The current (2024) layout of a raw monthly drop, plus the path it came from.
RAW_TRIP_SCHEMA = _fields(
    [
        ("VendorID", T.IntegerType()),
        ("tpep_pickup_datetime", _NTZ),
        ("tpep_dropoff_datetime", _NTZ),
        ("passenger_count", T.LongType()),
        ("trip_distance", T.DoubleType()),
        ("RatecodeID", T.LongType()),
        ("store_and_fwd_flag", T.StringType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("payment_type", T.LongType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("congestion_surcharge", T.DoubleType()),
        ("Airport_fee", T.DoubleType()),
        ("source_file", T.StringType()),
    ]
)

# The older (2023) layout: wider vendor id, doubles for counts, a lower-case fee
# and no congestion surcharge.
LEGACY_TRIP_SCHEMA = _fields(
    [
        ("VendorID", T.LongType()),
        ("tpep_pickup_datetime", _NTZ),
        ("tpep_dropoff_datetime", _NTZ),
        ("passenger_count", T.DoubleType()),
        ("trip_distance", T.DoubleType()),
        ("RatecodeID", T.DoubleType()),
        ("store_and_fwd_flag", T.StringType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("payment_type", T.LongType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("airport_fee", T.DoubleType()),
        ("source_file", T.StringType()),
    ]
)

# Raw column -> staged column, in staged order (trip_id comes first and is derived).
STAGED_RENAMES: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "rate_code_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("total_amount", "total_amount"),
]

_RAW_TYPES = {f.name: f.dataType for f in RAW_TRIP_SCHEMA.fields}

STAGED_TRIP_SCHEMA = _fields(
    [("trip_id", T.StringType())] + [(staged, _RAW_TYPES[raw]) for raw, staged in STAGED_RENAMES]
)
STAGED_COLUMNS = [f.name for f in STAGED_TRIP_SCHEMA.fields]

# The staged table as written by the 2023 jobs, before the layout changed.
LEGACY_STAGED_SCHEMA = _fields(
    [
        ("trip_id", T.StringType()),
        ("vendor_id", T.LongType()),
        ("pickup_datetime", _NTZ),
        ("dropoff_datetime", _NTZ),
        ("pickup_location_id", T.IntegerType()),
        ("dropoff_location_id", T.IntegerType()),
        ("passenger_count", T.DoubleType()),
        ("trip_distance", T.DoubleType()),
        ("rate_code_id", T.DoubleType()),
        ("payment_type", T.LongType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
    ]
)

# Zone lookup as delivered, and its staged (renamed) form.
RAW_ZONE_SCHEMA = _fields(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)
ZONE_SCHEMA = _fields(
    [
        ("location_id", T.IntegerType()),
        ("borough", T.StringType()),
        ("zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)

# Monthly demand of one pickup zone, and one version of its tier history.
DEMAND_SCHEMA = _fields(
    [
        ("location_id", T.IntegerType()),
        ("month", _NTZ),
        ("trip_count", T.LongType()),
        ("avg_fare", T.DoubleType()),
        ("avg_trip_duration_minutes", T.DoubleType()),
        ("demand_tier", T.StringType()),
    ]
)
DEMAND_COLUMNS = [f.name for f in DEMAND_SCHEMA.fields]

HISTORY_SCHEMA = _fields(
    [("scd_id", T.StringType())]
    + [(f.name, f.dataType) for f in DEMAND_SCHEMA.fields]
    + [("updated_at", _NTZ), ("valid_from", _NTZ), ("valid_to", _NTZ)]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

DELIVERY_SCHEMA = _fields(
    [
        ("delivery_id", T.LongType()),
        ("source_file", T.StringType()),
        ("delivered_at", _NTZ),
    ]
)
