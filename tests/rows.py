"""Builders of small raw-trip frames for tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from meterline.sources.schemas import RAW_TRIP_SCHEMA


def trip(
    pickup: str,
    minutes: int = 10,
    *,
    vendor=1,
    pu=1,
    do=2,
    fare=10.0,
    distance=2.5,
    total=None,
    tip=1.0,
    path=None,
    dropoff: str | None = None,
    payment=1,
):
    """One raw row in the canonical layout; the file defaults to the pickup's month."""
    p = dt.datetime.fromisoformat(pickup) if pickup else None
    d = dt.datetime.fromisoformat(dropoff) if dropoff else (p + dt.timedelta(minutes=minutes) if p else None)
    if path is None:
        path = f"data/raw/yellow_tripdata_{p:%Y-%m}.parquet"
    if total is None and fare is not None:
        total = round(fare + tip + 4.0, 2)
    return (
        vendor, p, d, 1, distance, 1, "N", pu, do, payment,
        fare, 1.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0, path,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
