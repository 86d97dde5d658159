"""The lasting warehouse: each delivery is built once, whatever stops in between."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from meterline.plans.staging import stage_trips
from meterline.plans.warehouse import replay
from meterline.sources import sinks
from meterline.sources.schemas import HISTORY_SCHEMA, ZONE_SCHEMA
from tests.rows import frame, trip

JAN, FEB = "data/raw/yellow_tripdata_2024-01.parquet", "data/raw/yellow_tripdata_2024-02.parquet"
LOG = [(7, JAN, dt.datetime(2024, 3, 1)), (3, FEB, dt.datetime(2024, 4, 1)), (5, JAN, dt.datetime(2024, 5, 1))]


@pytest.fixture
def inputs(spark):
    raw = frame(
        spark,
        [
            trip("2024-01-05 08:00:00", pu=1),
            trip("2024-01-06 08:00:00", pu=1),
            trip("2024-02-05 08:00:00", pu=2),
            trip("2024-02-06 08:00:00", pu=9, vendor=9),
            trip("2024-02-07 08:00:00", pu=2, fare=-3.0),
        ],
    )
    zones = spark.createDataFrame([(1, "A", "One", "Y"), (2, "A", "Two", "Y")], ZONE_SCHEMA)
    return raw, zones, spark.createDataFrame([], HISTORY_SCHEMA)


def _rows(journal):
    return [tuple(r)[3:] for r in journal.orderBy("delivered_at").collect()]


def test_a_month_gets_few_files(spark, scratch):
    rows = [trip(f"2024-0{m}-1{d} 08:00:0{s}") for m in (1, 2, 3) for d in range(10) for s in range(10)]
    path = os.path.join(scratch, "trips")
    sinks.write_trips(stage_trips(frame(spark, rows).repartition(8)), path)
    files = sinks.read_trips(spark, path).select(F.input_file_name()).distinct().count()
    assert files == 3
