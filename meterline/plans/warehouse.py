"""Whole-warehouse jobs: the tier snapshot, the month-by-month replay, the first
and the monthly build, the check suite and the quarantine of invalid rows."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import MAX_PICKUP
from meterline.functions.temporal import month_text, second_text
from meterline.operators.checks import offending_values
from meterline.operators.incremental import after_mark
from meterline.operators.scd2 import latest_valid_from, snapshot
from meterline.plans import demand as D
from meterline.plans.analytics import dim_dates
from meterline.plans.audits import flag_invalid
from meterline.plans.enrich import enrich_trips, fact_trips
from meterline.plans.loads import STORED_CUTOFF, full_refresh, incremental_load
from meterline.plans.quality import run_suite, warehouse_checks
from meterline.plans.replay_plan import history_by_replay, loaded_rows
from meterline.plans.staging import stage_trips, stage_zones
from meterline.operators.incremental import split_by_landing
from meterline.session import lasting_folder, new_run_folder
from meterline.sources import sinks, tables
from meterline.sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, RAW_TRIP_SCHEMA, STAGED_TRIP_SCHEMA

# Run time of the scheduled snapshot and monthly build.
SNAPSHOT_AS_OF = "2025-03-01 00:00:00"


def snapshot_and_store(
    spark: SparkSession, history: DataFrame, current: DataFrame, as_of: str, root: str
) -> DataFrame:
    """Run the tier snapshot and store the whole history as a new version; the
    prior version stays current until the new one is committed. A run time
    before the history's latest version is refused."""
    latest = latest_valid_from(history)
    if latest is not None and str(latest) > as_of:
        raise ValueError(f"run time {as_of} is before the latest version ({latest})")
    sinks.write_version(snapshot(history, current, as_of).select(*HISTORY_COLUMNS), spark, root)
    return spark.read.schema(HISTORY_SCHEMA).parquet(sinks.latest_version(spark, root))


def zone_demand_tier_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Tier history after one snapshot run at the scheduled run time, starting
    from the stored history, over the current (busiest) month's demand."""
    zones = stage_zones(tables.raw_zones(spark, folder))
    trips = stage_trips(tables.raw_trips(spark, folder))
    current = D.current_demand_busiest(D.zone_monthly_demand(enrich_trips(trips, zones)))
    root = os.path.join(new_run_folder(spark, "snapshot"), "tier_history")
    return snapshot_and_store(spark, tables.tier_history(spark, folder), current, SNAPSHOT_AS_OF, root)


# ---------------------------------------------------------------------------
# Month-by-month replay


@dataclass(frozen=True)
class ReplayLayout:
    """Folders of one replay: stored trips split by pickup month and delivery,
    zone-month statistics and tier history versioned per delivery, and one
    marker per finished delivery."""

    root: str

    @property
    def trips(self) -> str:
        return os.path.join(self.root, "stg_trips")

    @property
    def landing(self) -> str:
        return os.path.join(self.root, "landing")

    def stats(self, seq: int) -> str:
        return os.path.join(self.root, "zone_month_stats", f"v={seq:06d}")

    def history(self, seq: int) -> str:
        return os.path.join(self.root, "tier_history", f"v={seq:06d}")

    def done(self, seq: int) -> str:
        return os.path.join(self.root, "_done", f"seq={seq:06d}")


def land_by_file(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Raw rows split into one folder per source file, so each delivery reads
    only its own file (partition pruning), as it would from a landing area of
    separate drops. Written once per replay; a resumed replay reuses it."""
    if not sinks.path_exists(spark, os.path.join(path, "_SUCCESS")):
        raw.hint("rebalance", "source_file").write.mode("overwrite").partitionBy("source_file").parquet(path)
    schema = T.StructType(
        [f for f in RAW_TRIP_SCHEMA.fields if f.name != "source_file"] + [T.StructField("source_file", T.StringType())]
    )
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*RAW_TRIP_SCHEMA.fieldNames())


def delivery_order(deliveries: DataFrame) -> list[tuple[int, str, str]]:
    """The landing log in landing order (ties by delivery id) as (seq, path,
    landed-at text). The log has one row per landed file, so it is read to the
    driver as the control plan of the replay."""
    rows = deliveries.select(
        "delivery_id", "source_file", second_text(F.col("delivered_at")).alias("at"), "delivered_at"
    ).orderBy("delivered_at", "delivery_id").collect()
    return [(i + 1, r["source_file"], r["at"]) for i, r in enumerate(rows)]


def replay(
    spark: SparkSession,
    raw: DataFrame,
    zones: DataFrame,
    deliveries: DataFrame,
    start_history: DataFrame,
    root: str,
    max_pickup: str = MAX_PICKUP,
) -> ReplayLayout:
    """Load each delivered file in landing order and snapshot the current tiers
    after each load, storing trips, statistics and history every time.

    Each delivery's trips are written to their own ``seq`` partitions with a
    dynamic overwrite, statistics and history to their own version folders, and
    a marker is written last. A stopped replay resumes at the first delivery
    without a marker and rewrites only that delivery's output, so nothing is
    loaded twice. Per delivery only the new rows are aggregated; the running
    statistics are exact sums, so the tiers equal those over all stored trips."""
    layout = ReplayLayout(root)
    plan = delivery_order(deliveries)
    zones = zones.select("location_id", "borough", "zone")
    landed = land_by_file(spark, raw, layout.landing)
    for seq, path, at in plan:
        if not is_loaded(spark, layout, seq, path):
            load_delivery(spark, landed, zones, layout, seq, path, at, start_history, max_pickup)
    return layout


def is_loaded(spark: SparkSession, layout: ReplayLayout, seq: int, path: str) -> bool:
    """Whether an earlier run finished this delivery. One that was another file then
    means that the landing order changed, and the replay can't be resumed."""
    if not sinks.path_exists(spark, layout.done(seq)):
        return False
    finished = sinks.read_marker(spark, layout.done(seq))
    if finished != path:
        raise ValueError(
            f"delivery {seq} was {finished!r} when first replayed but is now {path!r}; "
            "the landing order changed, so this replay cannot be resumed"
        )
    return True


def load_delivery(
    spark: SparkSession,
    landed: DataFrame,
    zones: DataFrame,
    layout: ReplayLayout,
    seq: int,
    path: str,
    at: str,
    start_history: DataFrame,
    max_pickup: str = MAX_PICKUP,
) -> None:
    """Add one delivered file to the stored trips and statistics, snapshot the tiers
    and mark the delivery as finished."""
    prev_stats = spark.read.parquet(layout.stats(seq - 1)) if seq > 1 else None
    prev_hist = spark.read.schema(HISTORY_SCHEMA).parquet(layout.history(seq - 1)) if seq > 1 else start_history
    mark = prev_stats.agg(F.max("max_pickup")).first()[0] if prev_stats is not None else None
    batch = after_mark(landed.where(F.col("source_file") == F.lit(path)), mark, "tpep_pickup_datetime")
    staged = stage_trips(batch, max_pickup).withColumn("seq", F.lit(seq))
    sinks.by_month(staged.withColumn("month", month_text(F.col("pickup_datetime")))).write.partitionBy(
        "month", "seq"
    ).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(layout.trips)
    written = stored_trips_of(spark, layout).where(F.col("seq") == seq).select(*STAGED_TRIP_SCHEMA.fieldNames())
    batch_stats = D.zone_month_stats(enrich_trips(written, zones))
    stats = batch_stats if prev_stats is None else D.add_stats(prev_stats, batch_stats)
    stats.write.mode("overwrite").parquet(layout.stats(seq))
    current = D.current_demand_busiest(D.demand_from_stats(spark.read.parquet(layout.stats(seq))))
    snapshot(prev_hist, current, at).select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(layout.history(seq))
    sinks.write_marker(spark, layout.done(seq), path)


def replay_result(spark: SparkSession, layout: ReplayLayout, n: int) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(layout.history(n))


def lasting_root(spark: SparkSession, folder: str, label: str) -> str:
    """Where a resumable job over these very input files keeps its tables."""
    return lasting_folder(spark, label, sinks.input_stamp(spark, tables.InputFolder(folder).all_paths()))


def _replay_folder(spark: SparkSession, folder: str, root: str | None) -> tuple[ReplayLayout, int]:
    raw = tables.raw_trips(spark, folder)
    zones = stage_zones(tables.raw_zones(spark, folder))
    deliveries = tables.deliveries(spark, folder)
    root = root or lasting_root(spark, folder, "replay")
    layout = replay(spark, raw, zones, deliveries, tables.tier_history(spark, folder), root)
    return layout, len(delivery_order(deliveries))


def replay_monthly_loads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Tier history after replaying every delivery in landing order.

    The replay is kept at ``root`` and goes on there after a stop. By default that
    folder belongs to the input files as they are: a further run over them loads
    nothing again, changed files start a new replay. Give a ``root`` to keep one
    warehouse while files are added."""
    layout, n = _replay_folder(spark, folder, root)
    return replay_result(spark, layout, n)


def stored_trips_of(spark: SparkSession, layout: ReplayLayout) -> DataFrame:
    """Trips stored by a replay, with their ``month`` and ``seq`` partitions."""
    full = T.StructType(
        list(STAGED_TRIP_SCHEMA.fields)
        + [T.StructField("month", T.StringType()), T.StructField("seq", T.IntegerType())]
    )
    return spark.read.schema(full).option("basePath", layout.trips).parquet(layout.trips)


def completeness(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per pickup month: valid source trips, loaded trips and the difference."""
    s = source.groupBy(month_text(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("source_trips")
    )
    l_ = loaded.groupBy(month_text(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("loaded_trips")
    )
    j = s.join(l_, "month", "full")
    src = F.coalesce("source_trips", F.lit(0)).cast("long")
    ld = F.coalesce("loaded_trips", F.lit(0)).cast("long")
    return j.select("month", src.alias("source_trips"), ld.alias("loaded_trips"), (src - ld).alias("missing"))


def load_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Valid source trips against trips the month-by-month replay stores, per
    month. The replay's stored trips are derived in one plan (each delivery's
    mark is the running maximum of earlier files' pickups), which yields exactly
    the rows the stored replay ends with, without running its delivery loop."""
    raw = tables.raw_trips(spark, folder)
    source = stage_trips(raw)
    return completeness(source, loaded_rows(raw, tables.deliveries(spark, folder)))


def replay_history_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Tier history after replaying every delivery in landing order, computed as
    one declarative plan instead of a delivery loop (nothing is stored)."""
    return history_by_replay(
        tables.raw_trips(spark, folder),
        stage_zones(tables.raw_zones(spark, folder)),
        tables.deliveries(spark, folder),
        tables.tier_history(spark, folder),
    )


# ---------------------------------------------------------------------------
# Builds


def _build_marts(spark: SparkSession, trips: DataFrame, zones: DataFrame, run: str) -> dict[str, DataFrame]:
    """Store dim_zones, dim_dates, fct_trips and the demand summary from stored
    trips; return every relation the checks read (stored ones read back)."""
    paths = {n: os.path.join(run, n) for n in ("dim_zones", "dim_dates", "fct_trips", "mart_zone_demand_summary", "int_zone_monthly_demand")}
    sinks.write_table(zones, paths["dim_zones"])
    sinks.write_table(dim_dates(spark), paths["dim_dates"])
    dim_zones = spark.read.parquet(paths["dim_zones"])
    enriched = enrich_trips(trips, zones)
    sinks.write_table(fact_trips(enriched), paths["fct_trips"])
    sinks.write_table(D.zone_monthly_demand(enriched), paths["int_zone_monthly_demand"])
    demand = spark.read.parquet(paths["int_zone_monthly_demand"])
    sinks.write_table(D.demand_summary(demand, dim_zones), paths["mart_zone_demand_summary"])
    return {
        "stg_trips": trips,
        "stg_zones": zones,
        "int_trips_enriched": enriched,
        "int_zone_monthly_demand": demand,
        "int_zone_current_demand": D.current_demand_busiest(demand),
        "dim_zones": dim_zones,
        "dim_dates": spark.read.parquet(paths["dim_dates"]),
        "fct_trips": spark.read.parquet(paths["fct_trips"]),
        "mart_zone_demand_summary": spark.read.parquet(paths["mart_zone_demand_summary"]),
    }


def build(spark: SparkSession, trips_path: str, zones: DataFrame, history: DataFrame, run: str, as_of: str):
    """Rebuild every mart from stored trips, snapshot the tiers and run the
    checks. Returns (relations, history, check results); the check results are
    stored with the build."""
    trips = sinks.read_trips(spark, trips_path)
    rel = _build_marts(spark, trips, zones, run)
    hist = snapshot_and_store(spark, history, rel["int_zone_current_demand"], as_of, os.path.join(run, "tier_history"))
    checks_path = os.path.join(run, "check_results")
    sinks.write_table(run_suite(rel), checks_path)
    return rel, hist, spark.read.parquet(checks_path)


def warehouse_build_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """First build: stage all trips, store the dimensions, fact and summary, the
    first tier versions, and run the checks. Returns the demand summary."""
    run = new_run_folder(spark, "first-build")
    trips_path = os.path.join(run, "stg_trips")
    full_refresh(tables.raw_trips(spark, folder), trips_path)
    zones = stage_zones(tables.raw_zones(spark, folder))
    rel, _, _ = build(spark, trips_path, zones, tables.tier_history(spark, folder), run, SNAPSHOT_AS_OF)
    return rel["mart_zone_demand_summary"].orderBy(F.asc_nulls_last("month"), F.desc("trip_count"))


def warehouse_build_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly build: incremental load of the new drops onto the stored part,
    full rebuild of every mart, snapshot and checks. Returns the tier history."""
    run = new_run_folder(spark, "monthly-build")
    trips_path = os.path.join(run, "stg_trips")
    stored_raw, new_raw = split_by_landing(tables.raw_trips(spark, folder), tables.deliveries(spark, folder), STORED_CUTOFF)
    full_refresh(stored_raw, trips_path)
    incremental_load(spark, new_raw, trips_path)
    zones = stage_zones(tables.raw_zones(spark, folder))
    _, hist, _ = build(spark, trips_path, zones, tables.tier_history(spark, folder), run, SNAPSHOT_AS_OF)
    return hist


def _built_relations(spark: SparkSession, folder: str, run: str) -> dict[str, DataFrame]:
    """Every relation that the checks read, built below ``run`` from the raw inputs. No
    later load adds to these trips, so they aren't split by month."""
    trips_path = os.path.join(run, "stg_trips")
    full_refresh(tables.raw_trips(spark, folder), trips_path, split_by_month=False)
    zones = stage_zones(tables.raw_zones(spark, folder))
    return _build_marts(spark, spark.read.schema(STAGED_TRIP_SCHEMA).parquet(trips_path), zones, run)


def data_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 34 checks over a fresh build of the warehouse from the raw inputs."""
    run = new_run_folder(spark, "checks")
    out = os.path.join(run, "check_results")
    sinks.write_table(run_suite(_built_relations(spark, folder, run)), out)
    return spark.read.parquet(out)


def data_quality_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """The values behind every failed check of a fresh build, and the rows that hold them."""
    run = new_run_folder(spark, "offenders")
    return offending_values(_built_relations(spark, folder, run), warehouse_checks())


def quarantine_invalid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid raw rows with the rules they fail, stored apart (split by source
    file) instead of discarded; returns the stored rows."""
    out = os.path.join(new_run_folder(spark, "quarantine"), "invalid_trips")
    flagged = flag_invalid(tables.raw_trips(spark, folder))
    flagged.hint("rebalance", "source_file").write.mode("overwrite").partitionBy("source_file").parquet(out)
    schema = T.StructType(
        [f for f in RAW_TRIP_SCHEMA.fields if f.name != "source_file"]
        + [T.StructField("failed_rules", T.ArrayType(T.StringType())), T.StructField("source_file", T.StringType())]
    )
    back = spark.read.schema(schema).option("basePath", out).parquet(out)
    return back.select(*RAW_TRIP_SCHEMA.fieldNames(), "failed_rules")
