"""Staged trips and zones: the cleaned, keyed inputs every model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import MAX_PICKUP
from meterline.functions.keys import trip_key
from meterline.operators.dedup import one_row_per_key
from meterline.operators.validity import keep_valid
from meterline.sources import tables
from meterline.sources.schemas import RAW_TRIP_SCHEMA, STAGED_RENAMES, STAGED_TRIP_SCHEMA
from meterline.sources.trips import align_by_name


def stage_trips(raw: DataFrame, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """Valid, keyed, deduplicated trips in the staged layout.

    ``raw`` is in the canonical raw layout. The validity rules run first, then
    each row gets its trip key, then one row per key is kept. A charge and its
    reversal differ in ``total_amount`` and so keep two keys. Keys are shuffled as the 16
    bytes that their digits stand for."""
    valid = keep_valid(align_by_name(raw, RAW_TRIP_SCHEMA), max_pickup)
    keyed = valid.select(
        F.unhex(trip_key(RAW_TRIP_SCHEMA)).alias("trip_id"),
        *[F.col(r).alias(s) for r, s in STAGED_RENAMES],
    )
    unique = one_row_per_key(keyed, "trip_id").withColumn("trip_id", F.lower(F.hex("trip_id")))
    return unique.select(*STAGED_TRIP_SCHEMA.fieldNames())


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """The zone lookup renamed to snake case, rows and text exactly as delivered."""
    return raw_zones.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def staged_trips(spark: SparkSession, folder: str, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """Staged trips of every raw row below ``folder`` (not stored)."""
    return stage_trips(tables.raw_trips(spark, folder), max_pickup)


def staged_zones(spark: SparkSession, folder: str) -> DataFrame:
    return stage_zones(tables.raw_zones(spark, folder))
