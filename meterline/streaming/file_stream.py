"""Trip loads driven by Structured Streaming file sources.

Each layout of drops is a file stream with a fixed schema; the streams are aligned
by name and unioned. Work happens in ``foreachBatch`` and every write of batch
``b`` goes to partitions or folders named after ``b``, replaced on a rerun, so a
batch that is processed again after a failure rewrites its own output instead of
adding to it. Progress (which files were taken into which batch) lives in the
query's checkpoint, so a restarted query continues after the last committed
batch. The load keeps no event-time state: after the file-month rule, a trip's key
pins it to one pickup month, and duplicates are found against stored trips of the
same months. Running demand is a second stream over the stored trips; its statistics,
one row per zone and month, are the stream's own state.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import MAX_PICKUP
from meterline.functions.temporal import month_text
from meterline.operators.validity import RULES, failed_rules, keep_valid
from meterline.plans import demand as D
from meterline.plans.audits import shares_from_counts
from meterline.plans.enrich import enrich_trips
from meterline.plans.staging import stage_trips
from meterline.sources import sinks
from meterline.sources.schemas import DEMAND_SCHEMA, LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA, STAGED_TRIP_SCHEMA
from meterline.sources.trips import align_by_name

# Bytes of files that one micro-batch takes from a source.
BATCH_BYTES = 16 * 2**30

# Tasks that share a stream's state of one row per zone and month. Each stores files of its
# own in every micro-batch, which takes longer than the few rows that it holds.
STATE_PARTITIONS = 8

_BATCHED_TRIPS = T.StructType(
    list(STAGED_TRIP_SCHEMA.fields)
    + [T.StructField("month", T.StringType()), T.StructField("batch", T.LongType())]
)


def exact_file_glob(path: str) -> str:
    """A glob that matches exactly one file (file streams watch folders or
    globs, not single files): the last character becomes a one-letter class."""
    if path.endswith("/") or not path:
        return path
    return path[:-1] + "[" + re.escape(path[-1]) + "]"


def trip_stream(
    spark: SparkSession, sources: list[tuple[str, T.StructType]], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Union of file streams over raw drops, aligned to the canonical layout.

    A micro-batch takes files up to ``BATCH_BYTES`` per source, or up to
    ``max_files_per_trigger`` files where that is given. Each batch has fixed costs and
    looks for its keys among the trips stored before it, so a backlog of many files
    belongs into few batches."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    frames = []
    for path, schema in sources:
        s = spark.readStream.schema(schema).option(*limit).parquet(path)
        if "source_file" not in schema.fieldNames():
            s = s.withColumn("source_file", F.col("_metadata.file_path"))
        frames.append(align_by_name(s, RAW_TRIP_SCHEMA))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def folder_sources(folder: str) -> list[tuple[str, T.StructType]]:
    """The two drop tables of an input folder as stream sources."""
    return [
        (exact_file_glob(os.path.join(folder, "trip_records.parquet")), RAW_TRIP_SCHEMA),
        (exact_file_glob(os.path.join(folder, "trip_records_legacy.parquet")), LEGACY_TRIP_SCHEMA),
    ]


def run_available(
    stream: DataFrame, handler, checkpoint: str, output_mode: str = "append", state_partitions: int | None = None
) -> None:
    """Process everything available now in micro-batches, then stop.

    A query takes the session's settings when it starts and keeps the number of its state's
    partitions in the checkpoint, so ``state_partitions`` is set for the start only."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    try:
        conf.set(name, str(state_partitions or usual))
        q = writer.start()
    finally:
        conf.set(name, usual)
    q.awaitTermination()


def read_batched_trips(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BATCHED_TRIPS).option("basePath", path).parquet(path)


@dataclass
class TripStreamLoader:
    """Loads each micro-batch of raw rows into stored staged trips exactly once.

    A batch is validated, keyed and deduplicated, rows whose key is already
    stored by an earlier batch are dropped, and the rest are written to the
    batch's own ``batch=<id>`` partitions (dynamic overwrite)."""

    spark: SparkSession
    root: str
    max_pickup: str = MAX_PICKUP

    @property
    def trips(self) -> str:
        return os.path.join(self.root, "stg_trips")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's trips whose key no earlier batch has stored."""
        staged = stage_trips(batch_df, self.max_pickup).withColumn("month", month_text(F.col("pickup_datetime")))
        if sinks.path_exists(self.spark, self.trips):
            # A trip key pins its pickup month, so only stored months that this
            # batch touches can hold its keys; the others are pruned unread.
            touched = keep_valid(batch_df, self.max_pickup).select(month_text(F.col("tpep_pickup_datetime")).alias("month"))
            months = [r["month"] for r in touched.distinct().collect()]
            earlier = read_batched_trips(self.spark, self.trips).where(
                (F.col("batch") < batch_id) & F.col("month").isin(months)
            )
            staged = staged.join(earlier.select("month", "trip_id"), ["month", "trip_id"], "left_anti")
        (
            sinks.by_month(staged.withColumn("batch", F.lit(batch_id).cast("long")))
            .write.partitionBy("month", "batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.trips)
        )

    def stored_trips(self) -> DataFrame:
        if not sinks.path_exists(self.spark, self.trips):
            return self.spark.createDataFrame([], STAGED_TRIP_SCHEMA)
        return read_batched_trips(self.spark, self.trips).select(*STAGED_TRIP_SCHEMA.fieldNames())


@dataclass
class RunningDemand:
    """Monthly zone demand kept current over the trips that a loader stores.

    The additive statistics per zone and month live in the state of a stream that reads
    each stored trip file once, so an update costs the new trips only. The state holds
    one row per zone and month, however many trips there are. Every micro-batch writes all
    of it as the version named after the batch; a repeated batch replaces its version.

    A loader that stopped in the middle of a batch replaces that batch's files when it goes
    on. So ``update`` belongs after a loader's run that ended well, not beside one."""

    spark: SparkSession
    root: str
    zones: DataFrame

    @property
    def versions(self) -> str:
        return os.path.join(self.root, "zone_month_stats")

    def _version(self, batch: int) -> str:
        return os.path.join(self.versions, f"v={batch:09d}")

    def _write(self, stats: DataFrame, batch_id: int) -> None:
        stats.write.mode("overwrite").parquet(self._version(batch_id))

    def update(self, loader: TripStreamLoader) -> None:
        """Take in the trips stored since the last update."""
        trips = self.spark.readStream.schema(_BATCHED_TRIPS).parquet(loader.trips)
        stats = D.zone_month_stats(enrich_trips(trips, self.zones))
        run_available(stats, self._write, os.path.join(self.root, "_demand_checkpoint"), "complete", STATE_PARTITIONS)

    def demand(self) -> DataFrame:
        """Demand as of the last update; no rows before any trip is stored."""
        names = [n for n in sinks.list_children(self.spark, self.versions) if re.fullmatch(r"v=\d+", n)]
        done = [n for n in names if sinks.path_exists(self.spark, os.path.join(self.versions, n, "_SUCCESS"))]
        if not done:
            return self.spark.createDataFrame([], DEMAND_SCHEMA)
        return D.demand_from_stats(self.spark.read.parquet(os.path.join(self.versions, max(done))))


@dataclass
class RejectCounter:
    """Counts raw rows failing each validity rule per micro-batch and sets the
    invalid rows aside. Per-batch counts and quarantined rows go to the batch's
    own partitions, so the running totals are sums over committed batches."""

    spark: SparkSession
    root: str
    max_pickup: str = MAX_PICKUP

    @property
    def counts(self) -> str:
        return os.path.join(self.root, "rule_counts")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Set the invalid rows aside and count the failures in the same pass."""
        flagged = batch_df.select(*RAW_TRIP_SCHEMA.fieldNames(), failed_rules(self.max_pickup).alias("failed_rules"))
        invalid, seen = F.size("failed_rules") > 0, Observation()
        counts = [F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in RULES]
        counts += [F.count_if(invalid).alias("any"), F.count(F.lit(1)).alias("_rows")]
        self._write(flagged.observe(seen, *counts).where(invalid), batch_id, self.quarantine)
        totals = [F.lit(n).cast("long").alias(name) for name, n in seen.get.items()]
        self._write(batch_df.sparkSession.range(1, numPartitions=1).select(*totals), batch_id, self.counts)

    def _write(self, rows: DataFrame, batch_id: int, path: str) -> None:
        (
            rows.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.partitionBy("batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(path)
        )

    def profile(self) -> DataFrame:
        c = self.spark.read.parquet(self.counts)
        totals = c.agg(*[F.sum(F.col(f"`{n}`")).alias(n) for n in list(RULES) + ["any", "_rows"]])
        return shares_from_counts(totals)
