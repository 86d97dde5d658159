"""Trips that should be in the warehouse and aren't: how many the loads lose, how to
get them back, and days whose count gives a gap away."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import MAX_PICKUP
from meterline.functions.keys import trip_key
from meterline.functions.temporal import month_text
from meterline.operators.validity import RULES, keep_valid, rule_failures
from meterline.plans.replay_plan import loaded_rows, numbered_deliveries
from meterline.plans.staging import stage_trips
from meterline.session import new_run_folder
from meterline.sources import sinks, tables
from meterline.sources.schemas import RAW_TRIP_SCHEMA, STAGED_TRIP_SCHEMA


def _digests(keys: DataFrame) -> DataFrame:
    """Per month the number of trip keys and a checksum that ignores their order."""
    return keys.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("trip_id")).alias("checksum"))


def _stored_keys(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("trip_id", T.StringType()), T.StructField(sinks.MONTH_PARTITION, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def months_to_repair(raw: DataFrame, stored_keys: DataFrame, max_pickup: str = MAX_PICKUP) -> list[str]:
    """Months whose stored trip keys differ from those of the valid raw rows. Only keys
    are read and shuffled. The validity bounds leave at most 193 months."""
    pickup = month_text(F.col("tpep_pickup_datetime"))
    due = keep_valid(raw, max_pickup).select(pickup.alias("month"), trip_key(RAW_TRIP_SCHEMA).alias("trip_id")).distinct()
    both = _digests(due).join(_digests(stored_keys).toDF("month", "stored_n", "stored_checksum"), "month", "left")
    same = F.col("n").eqNullSafe(F.col("stored_n")) & F.col("checksum").eqNullSafe(F.col("stored_checksum"))
    return sorted(r["month"] for r in both.where(~same).select("month").collect())


def add_missing(spark: SparkSession, raw: DataFrame, path: str, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """Add to the stored trips at ``path`` those that the raw rows have and it lacks, and
    return them. Stored trips stay as they are, months that miss nothing keep their
    files, and a further run adds nothing."""
    stored = _stored_keys(spark, path)
    months = months_to_repair(raw, stored, max_pickup)
    if not months:
        return spark.createDataFrame([], STAGED_TRIP_SCHEMA)
    due = stage_trips(raw.where(month_text(F.col("tpep_pickup_datetime")).isin(months)), max_pickup)
    missing = due.join(stored.where(F.col("month").isin(months)).select("trip_id"), "trip_id", "left_anti")
    found = os.path.join(new_run_folder(spark, "recovered"), "stg_trips")
    sinks.write_trips(missing, found)
    recovered = sinks.read_trips(spark, found)
    sinks.write_trips(recovered, path, mode="append")
    return recovered


def _store_replayed(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, str]:
    """The trips that the monthly loads leave, stored in a folder of their own."""
    raw = tables.raw_trips(spark, folder)
    path = os.path.join(new_run_folder(spark, label), "stg_trips")
    sinks.write_trips(loaded_rows(raw, tables.deliveries(spark, folder)).drop("seq"), path)
    return raw, path


def recover_missed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the trips left by the monthly loads; returns the trips it added."""
    raw, path = _store_replayed(spark, folder, "recovery")
    return add_missing(spark, raw, path)


# A day is compared with the same weekday up to this many weeks before and after it.
WEEKS_AROUND = 4


def flag_low_days(trips: DataFrame) -> DataFrame:
    """Every day from the first to the last pickup with its trips, the median of the same
    weekdays around it, and whether it has less than half of that.

    Trips are counted per day first; the validity bounds leave at most 5,845 days, so one
    window over all of them is small."""
    counts = trips.groupBy(F.to_date("pickup_datetime").alias("date_day")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("date_day").alias("first"), F.max("date_day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date_day"))
    series = days.join(counts, "date_day", "left").select("date_day", F.coalesce("n", F.lit(0)).cast("long").alias("trips"))
    by_day = Window.orderBy("date_day")
    around = [f("trips", 7 * week).over(by_day) for week in range(1, WEEKS_AROUND + 1) for f in (F.lag, F.lead)]
    near = series.withColumn("_near", F.array_sort(F.array_compact(F.array(*around))))
    size = F.size("_near")
    upper = F.get("_near", F.floor(size / 2).cast("int"))
    lower = F.get("_near", F.floor((size - 1) / 2).cast("int"))
    expected = F.when(size > 0, (upper + lower) / F.lit(2.0))
    return near.select(
        "date_day",
        "trips",
        expected.alias("expected_trips"),
        F.coalesce(F.col("trips") < expected / 2, F.lit(False)).alias("is_low"),
    )


def low_volume_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the trips stored by the monthly loads are suspiciously few."""
    return flag_low_days(loaded_rows(tables.raw_trips(spark, folder), tables.deliveries(spark, folder)))


# Rule sets compared by ``mark_losses``: the rules each applies, and whether pickups have
# an upper bound.
RULE_SETS = {
    "no_bound": (("fare", "distance", "time_order", "date_bounds"), False),
    "date_bound": (("fare", "distance", "time_order", "date_bounds"), True),
    "file_month": (RULES, True),
}
_END_OF_TIME = "9999-12-31 23:59:59"


def _passes(rules: tuple[str, ...], bounded: bool, max_pickup: str) -> F.Column:
    fails = rule_failures(max_pickup=max_pickup if bounded else _END_OF_TIME)
    failed = F.lit(False)
    for rule in rules:
        failed = failed | fails[rule]
    return ~failed


def mark_losses(raw: DataFrame, deliveries: DataFrame, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """Per rule set and pickup month: due trips, those that loads behind a high-water mark
    lose, and stray ones that they store.

    A file's mark is the latest pickup that passed in the files before it, so the marks
    of all rule sets follow from one small table of per-file maxima. One grouping by trip
    key then tells for every rule set whether a trip is due and whether it is stored."""
    names = list(RULE_SETS)
    pickup = F.col("tpep_pickup_datetime")
    flagged = raw.select(
        "*", *[_passes(rules, bounded, max_pickup).alias(f"_{name}") for name, (rules, bounded) in RULE_SETS.items()]
    )
    latest = flagged.groupBy("source_file").agg(*[F.max(F.when(F.col(f"_{n}"), pickup)).alias(f"max_{n}") for n in names])
    earlier = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marked = numbered_deliveries(deliveries).join(latest, "source_file", "left")
    marked = marked.select("source_file", "seq", *[F.max(f"max_{n}").over(earlier).alias(f"mark_{n}") for n in names])
    # a file that lands again finds a mark at or above all its pickups
    first = marked.groupBy(F.col("source_file").alias("_file")).agg(
        *[F.min_by(f"mark_{n}", "seq").alias(f"mark_{n}") for n in names]
    )
    # one row per landed file: sent to the trips, as a file's trips in one task would be many
    rows = flagged.join(F.broadcast(first), flagged["source_file"] == first["_file"], "left")
    trips = rows.groupBy(trip_key(RAW_TRIP_SCHEMA).alias("trip_id"), month_text(pickup).alias("month")).agg(
        F.max("_file_month").alias("due"),
        *[
            F.max(
                F.col(f"_{n}") & F.col("_file").isNotNull() & (F.col(f"mark_{n}").isNull() | (pickup > F.col(f"mark_{n}")))
            ).alias(n)
            for n in names
        ],
    )
    counts = trips.groupBy("month").agg(
        F.count_if("due").alias("due_trips"),
        *[F.count_if(F.col("due") & ~F.col(n)).alias(f"lost_{n}") for n in names],
        *[F.count_if(~F.col("due") & F.col(n)).alias(f"stray_{n}") for n in names],
    )
    sets = [
        F.struct(F.lit(n).alias("rule_set"), F.col(f"lost_{n}").alias("lost_trips"), F.col(f"stray_{n}").alias("stray_trips"))
        for n in names
    ]
    return (
        counts.select("month", "due_trips", F.explode(F.array(*sets)).alias("s"))
        .select("s.rule_set", "month", "due_trips", "s.lost_trips", "s.stray_trips")
        .where("due_trips > 0 or stray_trips > 0")
    )


def high_water_mark_loss(spark: SparkSession, folder: str) -> DataFrame:
    """What the monthly loads lose to stray timestamps under each rule set."""
    return mark_losses(tables.raw_trips(spark, folder), tables.deliveries(spark, folder))
