"""Analyses of a stored tier history (one row per version of a zone's tier).

A history holds zones times versions (a few hundred rows per year of monthly
runs), so each analysis is one window or aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.numeric import exact_ratio_rounded
from meterline.operators.tiers import tier_rank
from meterline.plans.models import fct_trips
from meterline.plans.staging import staged_zones
from meterline.sources import tables


def _versions(history: DataFrame) -> Window:
    return Window.partitionBy("location_id").orderBy("valid_from")


def warehouse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: fact trips, first and last pickup dates, zones tracked, versions.

    The two single-row aggregates are stacked and folded with ``max`` instead of
    being joined."""
    fact = fct_trips(spark, folder).agg(
        F.count(F.lit(1)).alias("trips"),
        F.to_date(F.min("pickup_datetime")).alias("first_pickup_date"),
        F.to_date(F.max("pickup_datetime")).alias("last_pickup_date"),
        F.lit(None).cast("long").alias("zones_tracked"),
        F.lit(None).cast("long").alias("versions"),
    )
    hist = tables.tier_history(spark, folder).agg(
        F.lit(None).cast("long").alias("trips"),
        F.lit(None).cast("date").alias("first_pickup_date"),
        F.lit(None).cast("date").alias("last_pickup_date"),
        F.count_distinct("location_id").alias("zones_tracked"),
        F.count(F.lit(1)).alias("versions"),
    )
    both = fact.unionByName(hist)
    return both.agg(
        F.coalesce(F.max("trips"), F.lit(0)).cast("long").alias("trips"),
        F.max("first_pickup_date").alias("first_pickup_date"),
        F.max("last_pickup_date").alias("last_pickup_date"),
        F.coalesce(F.max("zones_tracked"), F.lit(0)).cast("long").alias("zones_tracked"),
        F.coalesce(F.max("versions"), F.lit(0)).cast("long").alias("versions"),
    )


def stability_of(history: DataFrame) -> DataFrame:
    per_zone = history.groupBy("location_id").agg(F.count(F.lit(1)).alias("versions"))
    agg = per_zone.agg(
        F.count(F.lit(1)).alias("zones_tracked"),
        F.count_if(F.col("versions") == 1).alias("zones_stable"),
    )
    return agg.select(
        "zones_tracked",
        "zones_stable",
        (F.col("zones_tracked") - F.col("zones_stable")).alias("zones_changed"),
        exact_ratio_rounded(F.col("zones_stable") * F.lit(100), F.col("zones_tracked"), 1).alias("pct_stable"),
    )


def tier_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Zones that never changed tier against zones that changed at least once."""
    return stability_of(tables.tier_history(spark, folder))


def net_drift_of(history: DataFrame) -> DataFrame:
    per_zone = history.groupBy("location_id").agg(
        F.min_by("demand_tier", "valid_from").alias("first_tier"),
        F.max_by("demand_tier", "valid_from").alias("last_tier"),
    )
    return per_zone.groupBy("first_tier", "last_tier").agg(F.count(F.lit(1)).alias("zones"))


def tier_net_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Zones counted by first and last recorded tier."""
    return net_drift_of(tables.tier_history(spark, folder))


def paths_of(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's tiers in version order joined by an arrow, with zone names.

    A zone's versions are bounded by the runs that wrote them, so gathering them
    into one array per zone stays small."""
    per_zone = history.groupBy("location_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("valid_from", "demand_tier"))), lambda s: s["demand_tier"]
            ),
            " → ",
        ).alias("path"),
        (F.count(F.lit(1)) - 1).alias("changes"),
    )
    z = zones.select("location_id", "zone", "borough")
    return (
        per_zone.join(z, "location_id", "left")
        .select("location_id", "zone", "borough", "path", F.col("changes").cast("long").alias("changes"))
        .orderBy(F.desc("changes"))
    )


def tier_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's sequence of tiers with its name, most changes first."""
    return paths_of(tables.tier_history(spark, folder), staged_zones(spark, folder))


def trend_of(history: DataFrame) -> DataFrame:
    rank = tier_rank(F.col("demand_tier"))
    step = rank - F.lag(rank).over(_versions(history))
    moves = history.select("location_id", step.alias("step"))
    agg = moves.groupBy("location_id").agg(
        F.count_if(F.col("step") > 0).alias("ups"), F.count_if(F.col("step") < 0).alias("downs")
    )
    label = (
        F.when((F.col("ups") == 0) & (F.col("downs") == 0), "stable")
        .when(F.col("downs") == 0, "rising")
        .when(F.col("ups") == 0, "falling")
        .otherwise("oscillating")
    )
    return agg.select("location_id", label.alias("label"), "ups", "downs")


def tier_trend_vs_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Label each zone stable, rising, falling or oscillating."""
    return trend_of(tables.tier_history(spark, folder))


def as_of_months(history: DataFrame, first: str, last: str) -> DataFrame:
    """For each month start ``t`` from ``first`` to ``last`` (inclusive), the
    version of every zone in force at ``t``.

    Each version is expanded to the month starts it covers (``valid_from <= t <
    valid_to``), clipped to the requested range, so no instants-by-versions
    product is formed."""
    lo = F.lit(first).cast("timestamp_ntz")
    hi = F.lit(last).cast("timestamp_ntz")
    vf = F.col("valid_from")
    first_start = F.when(F.trunc(F.to_date(vf), "month").cast("timestamp_ntz") == vf, vf).otherwise(
        F.add_months(F.trunc(F.to_date(vf), "month"), 1).cast("timestamp_ntz")
    )
    start = F.greatest(first_start, lo)
    vt = F.col("valid_to")
    # last month start strictly before valid_to
    last_before = F.when(
        F.trunc(F.to_date(vt), "month").cast("timestamp_ntz") == vt,
        F.add_months(F.trunc(F.to_date(vt), "month"), -1).cast("timestamp_ntz"),
    ).otherwise(F.trunc(F.to_date(vt), "month").cast("timestamp_ntz"))
    end = F.least(F.coalesce(last_before, hi), hi)
    spans = history.select("location_id", "demand_tier", "scd_id", start.alias("_s"), end.alias("_e")).where(
        F.col("_s") <= F.col("_e")
    )
    return spans.select(
        F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 MONTH"))).alias("as_of"),
        "location_id",
        "demand_tier",
        "scd_id",
    )


def tier_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Tier version in force for every zone at each month start of 2023 and at
    2024-01-01."""
    return as_of_months(tables.tier_history(spark, folder), "2023-01-01 00:00:00", "2024-01-01 00:00:00")


def integrity_of(history: DataFrame) -> DataFrame:
    """One row per (zone, problem) for: more than one open version, overlapping
    or empty intervals, gaps between versions, and repeated tiers."""
    w = _versions(history)
    h = history.select(
        "location_id",
        "valid_from",
        "valid_to",
        "demand_tier",
        F.lag("valid_to").over(w).alias("prev_to"),
        F.lag("valid_from").over(w).alias("prev_from"),
        F.lag("demand_tier").over(w).alias("prev_tier"),
        F.lead("valid_from").over(w).alias("next_from"),
        F.count(F.lit(1)).over(Window.partitionBy("location_id")).alias("versions"),
    )
    has_prev = F.col("prev_from").isNotNull()
    flags = h.select(
        "location_id",
        "versions",
        F.col("valid_to").isNull().alias("is_open"),
        (has_prev & (F.col("prev_to").isNull() | (F.col("valid_from") < F.col("prev_to")))).alias("overlap"),
        (F.col("valid_to") <= F.col("valid_from")).alias("empty"),
        (F.col("valid_to").isNotNull() & F.col("next_from").isNotNull() & (F.col("valid_to") != F.col("next_from"))).alias("gap"),
        (has_prev & F.col("prev_tier").eqNullSafe(F.col("demand_tier"))).alias("repeat"),
    )
    per_zone = flags.groupBy("location_id").agg(
        F.first("versions").alias("versions"),
        (F.count_if("is_open") > 1).alias("open"),
        F.max(F.coalesce("overlap", F.lit(False))).alias("overlap"),
        F.max(F.coalesce("empty", F.lit(False))).alias("empty"),
        F.max(F.coalesce("gap", F.lit(False))).alias("gap"),
        F.max(F.coalesce("repeat", F.lit(False))).alias("repeat"),
    )
    problems = ["open", "overlap", "empty", "gap", "repeat"]
    stacked = per_zone.select(
        "location_id",
        "versions",
        F.explode(F.array(*[F.when(F.col(p), F.lit(p)) for p in problems])).alias("problem"),
    )
    return stacked.where(F.col("problem").isNotNull()).select(
        "location_id", "problem", F.col("versions").cast("long").alias("versions")
    )


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Structural problems of the stored tier history; a clean history gives no rows."""
    return integrity_of(tables.tier_history(spark, folder))


def current_tiers_of(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's open version (the tier in force now) with zone and borough
    names; a zone id listed twice in the lookup gives two rows."""
    z = zones.select("location_id", "zone", "borough")
    open_versions = history.where(F.col("valid_to").isNull())
    return open_versions.join(z, "location_id", "left").select(
        "location_id", "zone", "borough", "demand_tier", "month", "trip_count", "valid_from"
    )


def zone_tier_history_current(spark: SparkSession, folder: str) -> DataFrame:
    """The tier each zone holds now according to the stored history, named."""
    return current_tiers_of(tables.tier_history(spark, folder), staged_zones(spark, folder))
