"""File-stream loads equal their batch counterparts and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from meterline.operators.validity import RULES
from meterline.plans import audits, models
from meterline.plans.demand import zone_monthly_demand
from meterline.plans.enrich import enrich_trips
from meterline.plans.staging import stage_trips, staged_trips
from meterline.sources.schemas import RAW_TRIP_SCHEMA
from meterline.streaming import jobs
from meterline.streaming.file_stream import (
    STATE_PARTITIONS,
    RejectCounter,
    RunningDemand,
    TripStreamLoader,
    run_available,
    trip_stream,
)
from tests.rows import frame, trip


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_load_equals_batch_and_restart_adds_nothing(spark, small, scratch):
    root = os.path.join(scratch, "s")
    first = jobs.stream_monthly_files(spark, small, root)
    ids = [r.trip_id for r in first.select("trip_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.trip_id for r in staged_trips(spark, small).select("trip_id").collect()}
    again = jobs.stream_monthly_files(spark, small, root)
    assert again.count() == len(ids)


def test_stream_demand_equals_batch(spark, small, scratch):
    got = jobs.stream_zone_monthly_demand(spark, small, os.path.join(scratch, "d"))
    assert _rows(got) == _rows(models.int_zone_monthly_demand(spark, small))


def test_stream_reject_profile_equals_batch(spark, small, scratch):
    root = os.path.join(scratch, "r")
    got = jobs.stream_reject_profile(spark, small, root)
    assert _rows(got) == _rows(audits.reject_profile(spark, small))
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == [
        r.rows_failed for r in got.collect() if r.rule == "any"
    ][0]


def test_stream_resumes_when_more_files_land(spark, small, scratch):
    """Drops land as separate files between two runs sharing one checkpoint;
    the stored trips end equal to a batch load of all of them."""
    from pyspark.sql import functions as F

    from meterline.sources.trips import read_raw_trips

    raw = read_raw_trips(spark, os.path.join(small, "trip_records.parquet"), os.path.join(small, "trip_records_legacy.parquet"))
    landing = os.path.join(scratch, "landing")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]

    def land(names, tag):
        for i, name in enumerate(names):
            raw.where(F.col("source_file") == name).coalesce(1).write.parquet(os.path.join(landing, f"{tag}-{i:03d}"))

    root = os.path.join(scratch, "state")
    loader = TripStreamLoader(spark, root)
    source = [(os.path.join(landing, "*"), RAW_TRIP_SCHEMA)]
    land(first, "a")
    run_available(trip_stream(spark, source, max_files_per_trigger=2), loader, os.path.join(root, "_checkpoint"))
    after_first = loader.stored_trips().count()
    land(second, "b")
    run_available(trip_stream(spark, source, max_files_per_trigger=2), loader, os.path.join(root, "_checkpoint"))
    got = loader.stored_trips()
    ids = [r.trip_id for r in got.select("trip_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.trip_id for r in staged_trips(spark, small).select("trip_id").collect()}
    assert after_first < len(ids)


def test_many_small_files_are_taken_in_one_batch(spark, scratch):
    """A backlog of small drops, made up, costs one micro-batch and not one for each file."""
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    rows = [trip(f"2024-01-{d:02d} 08:00:00", fare=5.0 + d) for d in range(1, 7)]
    for i, row in enumerate(rows):
        frame(spark, [row, rows[0]]).coalesce(1).write.parquet(os.path.join(landing, str(i)))
    loader, batches = TripStreamLoader(spark, root), []

    def load(batch, batch_id):
        batches.append(batch_id)
        loader(batch, batch_id)

    run_available(trip_stream(spark, [(os.path.join(landing, "*"), RAW_TRIP_SCHEMA)]), load, os.path.join(root, "_checkpoint"))
    assert batches == [0]
    assert loader.stored_trips().count() == len(rows)


@pytest.mark.parametrize("job", [jobs.stream_zone_monthly_demand, jobs.stream_reject_profile])
def test_jobs_take_a_table_of_many_files_in_one_batch(spark, small, scratch, job):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    rows = [trip(f"2024-01-{d:02d} 08:00:00", fare=5.0 + d) for d in range(1, 7)]
    frame(spark, rows).repartition(3).write.parquet(os.path.join(folder, "trip_records.parquet"))
    for name in ("trip_records_legacy.parquet", "taxi_zones.parquet"):
        os.symlink(os.path.join(small, name), os.path.join(folder, name))
    job(spark, folder, root)
    assert [n for n in os.listdir(os.path.join(root, "_checkpoint", "commits")) if not n.startswith(".")] == ["0"]


def test_running_demand_goes_on_after_stops(spark, scratch):
    """Made-up trips land in two goes. The load stops once after storing a batch, the
    statistics once after taking trips into their state; both go on without counting a
    trip twice. Zone 2 is listed twice, so each of its trips counts twice, as in batch."""
    zones = spark.createDataFrame([(1, "B", "One"), (2, "B", "Two"), (2, "B", "Two again")], "location_id int, borough string, zone string")
    january = [trip(f"2024-01-{d:02d} 08:00:00", pu=1 + d % 3, fare=5.0 + d) for d in range(1, 20)]
    february = [trip(f"2024-02-{d:02d} 09:00:00", minutes=d, pu=1 + d % 2) for d in range(1, 9)]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")

    class StopsOnce:
        def __init__(self, step):
            self.step, self.stopped = step, False

        def __call__(self, rows, batch_id):
            self.step(rows, batch_id)
            if not self.stopped:
                self.stopped = True
                raise RuntimeError("stopped before the batch was committed")

    loader, running = TripStreamLoader(spark, root), RunningDemand(spark, root, zones)
    load, write = StopsOnce(loader), StopsOnce(running._write)
    running._write = write
    assert running.demand().count() == 0
    landed = []
    for name, rows in (("a", january), ("b", february + january[:5])):
        landed += rows
        frame(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))
        for step in (
            lambda: run_available(trip_stream(spark, [(os.path.join(landing, "*"), RAW_TRIP_SCHEMA)]), load, os.path.join(root, "_checkpoint")),
            lambda: running.update(loader),
        ):
            if name == "a":
                with pytest.raises(StreamingQueryException):
                    step()
            step()
        expected = zone_monthly_demand(enrich_trips(stage_trips(frame(spark, landed)), zones))
        assert _rows(running.demand()) == _rows(expected)


def test_running_demand_keeps_its_state_in_few_partitions(spark, scratch):
    """However many partitions the session shuffles into, which stays as it was."""
    zones = spark.createDataFrame([(1, "B", "One")], "location_id int, borough string, zone string")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    frame(spark, [trip("2024-01-05 08:00:00", pu=1)]).write.parquet(os.path.join(landing, "a"))
    loader, running = TripStreamLoader(spark, root), RunningDemand(spark, root, zones)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        run_available(trip_stream(spark, [(os.path.join(landing, "*"), RAW_TRIP_SCHEMA)]), loader, os.path.join(root, "_checkpoint"))
        running.update(loader)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = os.path.join(root, "_demand_checkpoint", "state", "0")
    assert len([n for n in os.listdir(state) if n.isdigit()]) == STATE_PARTITIONS
    assert running.demand().count() == 1


def test_rejects_are_counted_and_set_aside_in_one_pass(spark, scratch):
    """Made-up trips; each row of the batch is read once, also where none is invalid."""
    rows = [trip("2024-01-05 08:00:00"), trip("2024-01-06 08:00:00", fare=-1.0), trip("2024-01-07 08:00:00", fare=-2.0)]
    read, counter = spark.sparkContext.accumulator(0), RejectCounter(spark, scratch)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for number, part in enumerate((rows, rows[:1])):
        counter(frame(spark, part).mapInArrow(counted, RAW_TRIP_SCHEMA), number)
    assert read.value == 4
    assert {r.rule: r.rows_failed for r in counter.profile().collect()} == dict.fromkeys(RULES, 0) | {"fare": 2, "any": 2}
    assert spark.read.parquet(counter.quarantine).count() == 2
