"""The warehouse's raw inputs as they sit in one folder of Parquet tables.

A folder holds ``trip_records`` (current layout), ``trip_records_legacy`` (older
layout), ``taxi_zones`` (zone lookup), ``tier_history`` (stored tier versions) and
``file_deliveries`` (landing log), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.lookups import read_deliveries, read_tier_history, read_zone_lookup
from meterline.sources.trips import read_raw_trips


@dataclass(frozen=True)
class InputFolder:
    """Paths of the raw inputs below one folder."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    @property
    def current_trips(self) -> str:
        return self.path("trip_records")

    @property
    def legacy_trips(self) -> str:
        return self.path("trip_records_legacy")

    @property
    def zones(self) -> str:
        return self.path("taxi_zones")

    @property
    def history(self) -> str:
        return self.path("tier_history")

    @property
    def deliveries(self) -> str:
        return self.path("file_deliveries")

    def all_paths(self) -> list[str]:
        return [self.current_trips, self.legacy_trips, self.zones, self.history, self.deliveries]


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip row of both layouts, aligned by name."""
    f = InputFolder(folder)
    return read_raw_trips(spark, f.current_trips, f.legacy_trips)


def raw_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_zone_lookup(spark, InputFolder(folder).zones)


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_tier_history(spark, InputFolder(folder).history)


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_deliveries(spark, InputFolder(folder).deliveries)
