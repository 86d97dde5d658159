"""Readers for the small lookup tables: zones, stored tier history, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.schemas import (
    DELIVERY_SCHEMA,
    HISTORY_SCHEMA,
    RAW_ZONE_SCHEMA,
)
from meterline.sources.trips import align_by_name


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup (LocationID, Borough, Zone, service_zone) with an explicit
    schema. A ``.csv`` path is read as CSV with a header; anything else as Parquet.
    Text is kept exactly as delivered."""
    if path.lower().endswith(".csv"):
        df = (
            spark.read.schema(RAW_ZONE_SCHEMA)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = spark.read.schema(RAW_ZONE_SCHEMA).parquet(path)
    return df


def read_tier_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored tier history (one row per version)."""
    return align_by_name(spark.read.schema(HISTORY_SCHEMA).parquet(path), HISTORY_SCHEMA)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """File landing log: which drop landed when."""
    return align_by_name(spark.read.schema(DELIVERY_SCHEMA).parquet(path), DELIVERY_SCHEMA)
