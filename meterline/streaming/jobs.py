"""Streaming jobs over a folder of raw drop tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.staging import staged_zones
from meterline.session import new_run_folder
from meterline.streaming.file_stream import RejectCounter, RunningDemand, TripStreamLoader, folder_sources, run_available, trip_stream


def stream_monthly_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the drops as a file stream into staged trips, each file once; returns
    the stored staged trips after all available input is processed. Running
    again with the same ``root`` resumes from its checkpoint and adds nothing."""
    root = root or new_run_folder(spark, "stream-trips")
    loader = TripStreamLoader(spark, root)
    run_available(trip_stream(spark, folder_sources(folder)), loader, os.path.join(root, "_checkpoint"))
    return loader.stored_trips()


def stream_zone_monthly_demand(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep monthly zone demand and tiers current while drops stream in; returns
    the demand after all available input. Running again with the same ``root``
    takes in only what has landed since."""
    root = root or new_run_folder(spark, "stream-demand")
    zones = staged_zones(spark, folder).select("location_id", "borough", "zone")
    loader, running = TripStreamLoader(spark, root), RunningDemand(spark, root, zones)
    run_available(trip_stream(spark, folder_sources(folder)), loader, os.path.join(root, "_checkpoint"))
    running.update(loader)
    return running.demand()


def stream_reject_profile(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running counts of rows failing each validity rule while drops stream in,
    quarantining invalid rows as they arrive; returns the totals."""
    root = root or new_run_folder(spark, "stream-rejects")
    counter = RejectCounter(spark, root)
    run_available(trip_stream(spark, folder_sources(folder)), counter, os.path.join(root, "_checkpoint"))
    return counter.profile()
