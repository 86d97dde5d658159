"""Trips enriched with zone names and derived measures, and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.numeric import tip_percentage
from meterline.functions.temporal import minute_boundaries, month_start
from meterline.operators.joins import prefixed
from meterline.sources.schemas import STAGED_COLUMNS


def trip_measures(trips: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged columns plus duration (minute boundaries crossed), pickup month and
    tip percentage; ``extra`` columns are carried along after them."""
    return trips.select(
        *STAGED_COLUMNS,
        *extra,
        minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias(
            "trip_duration_minutes"
        ),
        month_start(F.col("pickup_datetime")).alias("pickup_month"),
        tip_percentage(F.col("tip_amount"), F.col("fare_amount")).alias("tip_pct"),
    )


def enrich_trips(
    trips: DataFrame, zones: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Join the zone lookup twice, as pickup and as dropoff zone.

    Left joins: an unknown id keeps the trip with NULL names; an id listed twice
    in the lookup yields one row per listing. Spark broadcasts
    the lookup while it is small, and then never shuffles the trips for it."""
    z = zones.select("location_id", "borough", "zone")
    pu = prefixed(z, "pu_", ["location_id", "borough", "zone"])
    do = prefixed(z, "do_", ["location_id", "borough", "zone"])
    m = trip_measures(trips, extra)
    joined = m.join(pu, m["pickup_location_id"] == pu["pu_location_id"], "left").join(
        do, m["dropoff_location_id"] == do["do_location_id"], "left"
    )
    return joined.select(
        *STAGED_COLUMNS,
        F.col("pu_borough").alias("pickup_borough"),
        F.col("pu_zone").alias("pickup_zone"),
        F.col("do_borough").alias("dropoff_borough"),
        F.col("do_zone").alias("dropoff_zone"),
        "trip_duration_minutes",
        "pickup_month",
        "tip_pct",
        *extra,
    )


def fact_trips(enriched: DataFrame) -> DataFrame:
    """Trip fact: staged measures and keys, duration and tip percentage; no names."""
    return enriched.select(*STAGED_COLUMNS, "trip_duration_minutes", "tip_pct")
