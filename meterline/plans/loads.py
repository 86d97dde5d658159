"""Loads of staged trips: full refresh, incremental by high-water mark, upsert,
layout sync, month back-fill and exports. Each job stores its tables in a fresh
folder below the storage root and returns what it stored, read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import MAX_PICKUP
from meterline.functions.temporal import month_text
from meterline.operators.incremental import after_mark, read_mark, split_by_landing, sync_layout, upsert_by_key
from meterline.operators.validity import file_month
from meterline.plans.staging import stage_trips, stage_zones
from meterline.session import new_run_folder
from meterline.sources import sinks, tables
from meterline.sources.landing import read_landed
from meterline.sources.schemas import (
    LEGACY_STAGED_SCHEMA,
    STAGED_COLUMNS,
    STAGED_TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from meterline.sources.trips import read_raw_trips

# Files first landing before this instant form the stored part of the
# incremental-load scenario; later files are the new batch.
STORED_CUTOFF = "2024-07-01 00:00:00"


def full_refresh(raw: DataFrame, path: str, max_pickup: str = MAX_PICKUP, split_by_month: bool = True) -> None:
    """Stage every raw row and store the result, replacing any earlier table.

    The split by month serves later loads and costs a shuffle of all trips; a table that
    is only read as a whole can do without. Sorted by pickup, such files are smaller."""
    trips = stage_trips(raw, max_pickup)
    if split_by_month:
        sinks.write_trips(trips, path, mode="overwrite")
    else:
        sinks.write_table(trips.sortWithinPartitions("pickup_datetime"), path)


def load_landed(spark: SparkSession, landing: str, path: str) -> DataFrame:
    """Stage all drops below ``landing``, whatever their layouts, and store them at
    ``path``, replacing any earlier table. Returns the stored trips."""
    full_refresh(read_landed(spark, landing), path)
    return sinks.read_trips(spark, path)


def _replace_stored(spark: SparkSession, copy: str, path: str) -> None:
    """Put the trips of a finished copy in place of the stored ones, and note it there."""
    mode = "overwrite" if sinks.path_exists(spark, path) and sinks.stored_months(spark, path) else "append"
    sinks.write_trips(spark.read.schema(STAGED_TRIP_SCHEMA).parquet(copy), path, mode=mode)
    sinks.write_marker(spark, os.path.join(copy, "_in_place"))


def sync_stored_columns(spark: SparkSession, path: str) -> None:
    """Rewrite stored trips of an older layout in the current one; a table that
    already has the current columns and types is left alone.

    A table can't be read while it is replaced, so the new layout is first stored as a
    version beside it. If the replacement stops half-way, the next call finds the table
    unfinished and puts the same version in place, so no stored trip is lost."""
    copies = f"{path.rstrip('/')}-column-sync"
    copy = sinks.latest_version(spark, copies)
    unfinished = not sinks.path_exists(spark, os.path.join(path, "_SUCCESS"))
    if copy and unfinished and not sinks.path_exists(spark, os.path.join(copy, "_in_place")):
        _replace_stored(spark, copy, path)
        return
    if not sinks.path_exists(spark, path) or not sinks.stored_months(spark, path):
        return
    stored = spark.read.parquet(path)
    layout = {f.name: f.dataType for f in stored.schema if f.name != sinks.MONTH_PARTITION}
    if layout == {f.name: f.dataType for f in STAGED_TRIP_SCHEMA}:
        return
    synced = sync_layout(stored.drop(sinks.MONTH_PARTITION), STAGED_TRIP_SCHEMA)
    _replace_stored(spark, sinks.write_version(synced, spark, copies), path)


def incremental_load(
    spark: SparkSession, raw_batch: DataFrame, path: str, max_pickup: str = MAX_PICKUP
) -> int | None:
    """Append the batch's valid, keyed, deduplicated rows later than the stored
    mark. The trip key contains the pickup time, so no new row can share a key
    with a stored row (all stored pickups are at or before the mark): the upsert
    by key is an append and stored months are never rewritten. Rerunning the same
    batch adds nothing. Returns nothing useful; the table is at ``path``."""
    sync_stored_columns(spark, path)
    mark = sinks.read_stored_mark(spark, path)
    fresh = after_mark(raw_batch, mark, "tpep_pickup_datetime")
    sinks.write_trips(stage_trips(fresh, max_pickup), path, mode="append")
    return None


def stg_trips_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """First load or forced rebuild of staged trips, stored split by month."""
    out = os.path.join(new_run_folder(spark, "full-refresh"), "stg_trips")
    full_refresh(tables.raw_trips(spark, folder), out)
    return sinks.read_trips(spark, out)


def _scenario_split(spark: SparkSession, folder: str):
    return split_by_landing(tables.raw_trips(spark, folder), tables.deliveries(spark, folder), STORED_CUTOFF)


def stg_trips_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips of the files landed before July 2024, then a monthly load of
    every later file on top of them."""
    stored_raw, new_raw = _scenario_split(spark, folder)
    out = os.path.join(new_run_folder(spark, "incremental"), "stg_trips")
    full_refresh(stored_raw, out)
    incremental_load(spark, new_raw, out)
    return sinks.read_trips(spark, out)


def trips_upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all staged trips into the stored part by trip_id; the merged table
    is written as a new version and replaces the stored one once committed."""
    stored_raw, _ = _scenario_split(spark, folder)
    root = os.path.join(new_run_folder(spark, "upsert"), "stg_trips")
    sinks.write_version(stage_trips(stored_raw), spark, root)
    stored = spark.read.parquet(sinks.latest_version(spark, root))
    incoming = stage_trips(tables.raw_trips(spark, folder))
    merged = upsert_by_key(stored.select(*STAGED_COLUMNS), incoming, "trip_id")
    sinks.write_version(merged, spark, root)
    return spark.read.schema(STAGED_TRIP_SCHEMA).parquet(sinks.latest_version(spark, root))


def trips_schema_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load current-layout drops onto trips stored in the older layout: the
    stored rows are rewritten to the current layout (missing column NULL, types
    cast), then the new rows after the stored mark are appended."""
    f = tables.InputFolder(folder)
    run = new_run_folder(spark, "schema-sync")
    old_path = os.path.join(run, "stg_trips_2023_layout")
    legacy_staged = stage_trips(read_raw_trips(spark, None, f.legacy_trips))
    sinks.write_trips(sync_layout(legacy_staged, LEGACY_STAGED_SCHEMA), old_path)
    old = sinks.read_trips(spark, old_path, LEGACY_STAGED_SCHEMA)
    mark = read_mark(old)
    new_path = os.path.join(run, "stg_trips")
    sinks.write_trips(sync_layout(old, STAGED_TRIP_SCHEMA), new_path, mode="overwrite")
    fresh = after_mark(read_raw_trips(spark, f.current_trips, None), mark, "tpep_pickup_datetime")
    sinks.write_trips(stage_trips(fresh), new_path, mode="append")
    return sinks.read_trips(spark, new_path)


def replace_month(raw_of_month: DataFrame, path: str, month: str, max_pickup: str = MAX_PICKUP) -> None:
    """Replace the stored ``month`` (yyyy-MM) by the staged rows of ``raw_of_month``
    that were picked up in it. With no such row the month ends up empty; other
    months' files stay untouched."""
    staged = stage_trips(raw_of_month, max_pickup)
    in_month = staged.where(month_text(F.col("pickup_datetime")) == month)
    in_month.write.mode("overwrite").parquet(os.path.join(path, f"{sinks.MONTH_PARTITION}={month}"))


def backfill_month_replace(spark: SparkSession, folder: str, month: str = "2024-03") -> DataFrame:
    """Re-stage one pickup month from all of its files (original and re-delivered)
    and replace only that month of the stored trips."""
    raw = tables.raw_trips(spark, folder)
    claimed = file_month(F.col("source_file")) == month
    redelivered = F.col("source_file").contains("/redelivered/") & claimed
    out = os.path.join(new_run_folder(spark, "backfill"), "stg_trips")
    full_refresh(raw.where(~redelivered), out)
    replace_month(raw.where(claimed), out, month)
    return sinks.read_trips(spark, out)


def export_monthly_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export staged trips as one Parquet folder per pickup month; report rows per
    month as read back from the export. A rerun replaces, never duplicates."""
    out = os.path.join(new_run_folder(spark, "export"), "trips_by_month")
    sinks.write_trips(stage_trips(tables.raw_trips(spark, folder)), out, mode="overwrite")
    back = sinks.read_trips(spark, out)
    return back.groupBy(month_text(F.col("pickup_datetime")).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def export_zone_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the zone dimension as one CSV file with a header and read it back."""
    out = os.path.join(new_run_folder(spark, "zones-csv"), "dim_zones")
    sinks.write_single_csv(stage_zones(tables.raw_zones(spark, folder)), out)
    return sinks.read_csv(spark, out, ZONE_SCHEMA)
