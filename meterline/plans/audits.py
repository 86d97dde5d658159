"""Audits of raw drops and staged trips: what was rejected, misfiled, repeated,
reversed or keyed ambiguously, and what each delivered file held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import MAX_PICKUP
from meterline.functions.keys import trip_key
from meterline.functions.temporal import month_text
from meterline.operators.validity import RULES, failed_rules, file_month, is_valid, rule_failures
from meterline.sources import tables
from meterline.sources.schemas import RAW_TRIP_SCHEMA
from meterline.plans.staging import staged_trips, staged_zones

RAW_COLUMNS = RAW_TRIP_SCHEMA.fieldNames()


def scan_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows of every layout as one relation aligned by column name."""
    return tables.raw_trips(spark, folder)


def rule_counts(raw: DataFrame, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """One row per rule (and ``any``) with raw rows failing it and their share of
    all raw rows. One pass over the rows: a single global aggregate of counts."""
    fails = rule_failures(max_pickup=max_pickup)
    any_fail = F.lit(False)
    for r in RULES:
        any_fail = any_fail | fails[r]
    aggs = [F.count_if(fails[r]).alias(r) for r in RULES]
    aggs += [F.count_if(any_fail).alias("any"), F.count(F.lit(1)).alias("_rows")]
    return shares_from_counts(raw.agg(*aggs))


def shares_from_counts(counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of per-rule counts plus ``_rows`` into rule rows."""
    names = list(RULES) + ["any"]
    stacked = counts.select(
        F.col("_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("long").alias("rows_failed")) for n in names])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.rule").alias("rule"),
        F.col("s.rows_failed").alias("rows_failed"),
        F.when(F.col("_rows") > 0, F.col("s.rows_failed") / F.col("_rows")).alias("share"),
    )


def reject_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of raw rows failing each validity rule."""
    return rule_counts(tables.raw_trips(spark, folder))


def misfiled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose pickup month differs from the month their file names."""
    raw = tables.raw_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    fm = file_month(F.col("source_file"))
    pm = month_text(F.col("tpep_pickup_datetime"))
    return (
        raw.select("source_file", fm.alias("file_month"), pm.alias("pickup_month"))
        .where(F.col("pickup_month") != F.col("file_month"))
        .groupBy("source_file", "file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def reversal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Charge and reversal trips: same vendor, times, zones and fare, totals of
    equal size and opposite sign."""
    t = staged_trips(spark, folder)
    keys = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
    grouped = t.groupBy(*keys, F.abs("total_amount").alias("abs_total")).agg(
        F.max(F.when(F.col("total_amount") > 0, F.col("trip_id"))).alias("charge_trip_id"),
        F.max(F.when(F.col("total_amount") < 0, F.col("trip_id"))).alias("reversal_trip_id"),
    )
    return grouped.where(F.col("charge_trip_id").isNotNull() & F.col("reversal_trip_id").isNotNull())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows identical in every column (NULLs equal), with their copies."""
    raw = tables.raw_trips(spark, folder)
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unknown_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips whose pickup or dropoff id has no zone row, per side and id."""
    t = staged_trips(spark, folder)
    known = staged_zones(spark, folder).select("location_id").distinct()
    sides = []
    for side, col in (("pickup", "pickup_location_id"), ("dropoff", "dropoff_location_id")):
        counts = (
            t.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("location_id"))
            .agg(F.count(F.lit(1)).alias("trips"))
        )
        sides.append(
            counts.join(known, "location_id", "left_anti").select(
                F.lit(side).alias("side"), "location_id", "trips"
            )
        )
    return sides[0].unionByName(sides[1])


def trip_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys shared by valid raw rows that differ outside the key.

    Nearly all keys have one row or exact copies. Hashes of whole rows rule those out, so
    that only rows of the other keys are shuffled and compared with all their columns."""
    raw = tables.raw_trips(spark, folder)
    valid = raw.where(is_valid()).withColumn("trip_id", trip_key(RAW_TRIP_SCHEMA))
    # a null leaves the hash as it was, so where the nulls are is hashed too
    row_hash = F.xxhash64(*RAW_COLUMNS, *[F.isnull(c) for c in RAW_COLUMNS])
    hashes = valid.groupBy("trip_id").agg(F.min(row_hash).alias("least"), F.max(row_hash).alias("greatest"))
    unlike = hashes.where(F.col("least") != F.col("greatest")).select("trip_id")
    variants = valid.join(unlike, "trip_id", "left_semi").groupBy("trip_id", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") > 1)
    )


def flag_invalid(raw: DataFrame, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """Invalid raw rows with the array of rules each fails (in rule order)."""
    return raw.select(*RAW_COLUMNS, failed_rules(max_pickup).alias("failed_rules")).where(
        F.size("failed_rules") > 0
    )


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file seen in the drops or the landing log: rows, valid rows,
    claimed month, pickup range, first landing time and number of landings."""
    raw = tables.raw_trips(spark, folder)
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    )
    landed = (
        tables.deliveries(spark, folder)
        .groupBy("source_file")
        .agg(F.min("delivered_at").alias("first_delivered_at"), F.count(F.lit(1)).alias("deliveries"))
    )
    joined = per_file.join(landed, "source_file", "full")
    return joined.select(
        "source_file",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        file_month(F.col("source_file")).alias("file_month"),
        "min_pickup",
        "max_pickup",
        "first_delivered_at",
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
    )


def high_water_mark_of(trips: DataFrame) -> DataFrame:
    """One row: the latest stored pickup (NULL for an empty table) and row count."""
    return trips.agg(F.max("pickup_datetime").alias("mark"), F.count(F.lit(1)).alias("trips"))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The mark the next incremental load must exceed, over staged trips."""
    return high_water_mark_of(staged_trips(spark, folder))
