"""Drops as real monthly files: one folder per delivered file, both layouts,
read back by glob with paths taken from the scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.plans import steps
from meterline.plans.staging import stage_trips, staged_trips
from meterline.sources import tables
from meterline.sources.schemas import LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA
from meterline.sources.trips import read_raw_trips


def _without_path(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "source_file"])


def _write_drops(spark, table_path, schema, root):
    """Write each source file's rows to a Parquet folder at that file's path."""
    df = spark.read.schema(schema).parquet(table_path)
    files = [r.source_file for r in df.select("source_file").distinct().collect()]
    for f in files:
        out = os.path.join(root, f)
        df.where(F.col("source_file") == f).drop("source_file").coalesce(1).write.mode("overwrite").parquet(out)
    return files


def test_monthly_files_stage_like_the_tables(spark, small, scratch):
    cur = os.path.join(scratch, "current")
    leg = os.path.join(scratch, "legacy")
    _write_drops(spark, os.path.join(small, "trip_records.parquet"), RAW_TRIP_SCHEMA, cur)
    _write_drops(spark, os.path.join(small, "trip_records_legacy.parquet"), LEGACY_TRIP_SCHEMA, leg)
    globs_cur = [os.path.join(cur, "data/raw/*.parquet"), os.path.join(cur, "data/raw/redelivered/*.parquet")]
    raw = read_raw_trips(
        spark,
        globs_cur,
        os.path.join(leg, "data/raw/*.*"),
        current_schema=_without_path(RAW_TRIP_SCHEMA),
        legacy_schema=_without_path(LEGACY_TRIP_SCHEMA),
    )
    assert raw.count() == tables.raw_trips(spark, small).count()
    got = {r.trip_id for r in stage_trips(raw).select("trip_id").collect()}
    want = {r.trip_id for r in staged_trips(spark, small).select("trip_id").collect()}
    assert got == want
    paths = {r.source_file for r in raw.select("source_file").distinct().collect()}
    assert any("yellow_tripdata_2024_07.parquet" in p for p in paths)


def test_scans_read_the_drops_of_both_layouts(spark, small):
    names = ("trip_records", "trip_records_legacy")
    stored = {n: spark.read.parquet(os.path.join(small, f"{n}.parquet")).count() for n in names}
    assert steps.scan_parquet_glob(spark, small).count() == sum(stored.values())
    found = steps.scan_source_file(spark, small).groupBy("scanned_file").count().collect()
    for name, rows in stored.items():
        assert sum(r["count"] for r in found if f"/{name}.parquet" in r.scanned_file) == rows
