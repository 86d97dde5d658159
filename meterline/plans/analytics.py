"""Demand analytics over staged trips and monthly zone demand.

Every report is one or two aggregations. Aggregates over trips use map-side
partial aggregation, so a zone that takes a large share of all pickups adds one
partial row per task rather than a hot shuffle partition. Reports over monthly
demand work on an aggregate of a few hundred rows per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.config import CALENDAR_END_EXCLUSIVE, CALENDAR_START
from meterline.functions.numeric import as_money, exact_mean_rounded, exact_ratio_rounded
from meterline.functions.temporal import date_spine, day_name, is_weekend, month_start
from meterline.plans.models import fct_trips, int_trips_enriched, int_zone_monthly_demand
from meterline.plans.staging import staged_trips, staged_zones


def dim_dates(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """Calendar dimension: one row per day in ``[start, end)`` with its parts."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def borough_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and mean duration per pickup borough and month."""
    e = int_trips_enriched(spark, folder)
    return e.groupBy("pickup_borough", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean_rounded(F.sum(as_money(F.col("fare_amount"))), F.count("fare_amount"), 2).alias("avg_fare"),
        exact_mean_rounded(F.sum("trip_duration_minutes"), F.count("trip_duration_minutes"), 1).alias(
            "avg_trip_duration_minutes"
        ),
    )


def od_flow_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination flow: trips and mean fare per zone pair and month."""
    t = staged_trips(spark, folder)
    return t.groupBy(
        "pickup_location_id",
        "dropoff_location_id",
        month_start(F.col("pickup_datetime")).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean_rounded(F.sum(as_money(F.col("fare_amount"))), F.count("fare_amount"), 2).alias("avg_fare"),
    )


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone by weekday and hour of day over the whole period."""
    t = staged_trips(spark, folder)
    return t.groupBy(
        "pickup_location_id",
        day_name(F.col("pickup_datetime")).alias("day_name"),
        F.hour("pickup_datetime").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def daily_trip_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per calendar day over the date dimension, 0 on days without trips."""
    per_day = (
        staged_trips(spark, folder)
        .groupBy(F.to_date("pickup_datetime").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    days = dim_dates(spark).select("date_day", "day_name", "is_weekend")
    return days.join(per_day, "date_day", "left").select(
        "date_day", "day_name", "is_weekend", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )


def zone_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Zone and month pairs with no pickups, which the monthly demand omits.

    Only pickups within the validity bounds are staged, so the demand table has at
    most 193 distinct months; they are expanded onto each zone id as an array
    literal, and the pairs are produced without a join."""
    demand = int_zone_monthly_demand(spark, folder).select("location_id", "month")
    months = [r["month"] for r in demand.select("month").distinct().collect()]
    zones = staged_zones(spark, folder).select("location_id").distinct()
    if not months:
        return zones.select("location_id", F.lit(None).cast("timestamp_ntz").alias("month")).limit(0)
    pairs = zones.select(
        "location_id",
        F.explode(F.array(*[F.lit(m).cast("timestamp_ntz") for m in sorted(months)])).alias("month"),
    )
    return pairs.join(demand, ["location_id", "month"], "left_anti")


def _with_previous_month(demand: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column from the same zone's row of the previous
    calendar month (NULL when that month has no row for the zone)."""
    w = Window.partitionBy("location_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    out = demand.withColumn("_prev_month", prev_month)
    consecutive = F.col("_prev_month") == F.add_months(F.col("month"), -1).cast("timestamp_ntz")
    out = out.withColumn("has_previous", F.coalesce(consecutive, F.lit(False)))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("has_previous"), F.lag(c).over(w)))
    return out


def zone_demand_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each zone's trip count."""
    d = _with_previous_month(int_zone_monthly_demand(spark, folder), ["trip_count"])
    prev = F.col("prev_trip_count")
    return d.select(
        "location_id",
        "month",
        "trip_count",
        prev.alias("previous_trip_count"),
        exact_ratio_rounded((F.col("trip_count") - prev) * F.lit(100), prev, 1).alias("growth_pct"),
    )


def tier_boundary_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each zone's monthly count from the neighbouring tiers."""
    d = int_zone_monthly_demand(spark, folder)
    w = Window.partitionBy("month")
    tc, tier = F.col("trip_count"), F.col("demand_tier")

    def edge(fn, name):
        return fn(F.when(tier == name, tc)).over(w)

    d = d.select(
        "location_id",
        "month",
        "demand_tier",
        "trip_count",
        edge(F.min, "High").alias("_min_high"),
        edge(F.min, "Medium").alias("_min_medium"),
        edge(F.max, "Medium").alias("_max_medium"),
        edge(F.max, "Low").alias("_max_low"),
    )
    gap_up = F.when(tier == "Low", F.col("_min_medium") - tc).when(tier == "Medium", F.col("_min_high") - tc)
    gap_down = F.when(tier == "High", tc - F.col("_max_medium")).when(tier == "Medium", tc - F.col("_max_low"))
    return d.select(
        "location_id",
        "month",
        "demand_tier",
        "trip_count",
        gap_up.cast("long").alias("gap_up"),
        gap_down.cast("long").alias("gap_down"),
    )


def tip_pct_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip percentage and tipped trips per payment type and month."""
    f = fct_trips(spark, folder)
    return f.groupBy("payment_type", month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        exact_mean_rounded(F.sum(as_money(F.col("tip_pct"))), F.count("tip_pct"), 1).alias("avg_tip_pct"),
    )


def fare_per_mile_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Fare per mile (summed fare over summed distance) per pickup zone and month."""
    t = staged_trips(spark, folder)
    return t.groupBy("pickup_location_id", month_start(F.col("pickup_datetime")).alias("month")).agg(
        exact_ratio_rounded(
            F.sum(as_money(F.col("fare_amount"))), F.sum(as_money(F.col("trip_distance"))), 2
        ).alias("fare_per_mile")
    )


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Gross charges, reversals and net revenue per pickup month."""
    t = staged_trips(spark, folder)
    total = as_money(F.col("total_amount"))
    agg = t.groupBy(month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.when(F.col("total_amount") > 0, total)), F.lit(0).cast("decimal(38,6)")).alias("_gross"),
        F.coalesce(F.sum(F.when(F.col("total_amount") < 0, total)), F.lit(0).cast("decimal(38,6)")).alias(
            "_reversals"
        ),
    )
    return agg.select(
        "month",
        "trips",
        F.round("_gross", 2).cast("double").alias("gross"),
        F.round("_reversals", 2).cast("double").alias("reversals"),
        F.round(F.col("_gross") + F.col("_reversals"), 2).cast("double").alias("net"),
    )


def vendor_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and share of the month's trips per meter vendor."""
    t = staged_trips(spark, folder)
    per = t.groupBy(month_start(F.col("pickup_datetime")).alias("month"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return per.select("month", "vendor_id", "trips", (F.col("trips") / month_total).alias("share"))


def monthly_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose tier differs from their tier in the previous calendar month."""
    d = _with_previous_month(int_zone_monthly_demand(spark, folder), ["demand_tier"])
    return d.where(F.col("has_previous") & ~F.col("prev_demand_tier").eqNullSafe(F.col("demand_tier"))).select(
        "location_id", "month", F.col("prev_demand_tier").alias("previous_tier"), "demand_tier"
    )


def tier_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of month-to-month tier transitions, staying in place included."""
    d = _with_previous_month(int_zone_monthly_demand(spark, folder), ["demand_tier"])
    return (
        d.where("has_previous")
        .groupBy(F.col("prev_demand_tier").alias("from_tier"), F.col("demand_tier").alias("to_tier"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


CHECKED_COLUMNS = ("demand_tier", "trip_count", "avg_fare")


def changes_by_column_set(
    demand: DataFrame,
    column_sets: Sequence[Sequence[str]] | None = None,
    columns: Sequence[str] = CHECKED_COLUMNS,
) -> DataFrame:
    """Per month whose previous calendar month is present: the zones present in both, and
    how many of them count as changed under each choice of checked columns (every
    non-empty choice of ``columns`` if none is given).

    Each zone gets one bitmask of the columns that differ from the month before. Zones are
    counted per month and mask, and a choice adds up the masks that share a bit with it, so
    any number of choices costs one pass over the demand."""
    if column_sets is None:
        column_sets = [c for size in range(1, len(columns) + 1) for c in combinations(columns, size)]
    bit = {c: 1 << i for i, c in enumerate(columns)}
    differs = [F.when(F.col(f"prev_{c}").eqNullSafe(F.col(c)), 0).otherwise(bit[c]) for c in columns]
    mask = F.when(F.col("has_previous"), reduce(add, differs))
    zones = _with_previous_month(demand, list(columns)).groupBy("month", mask.alias("mask")).agg(F.count(F.lit(1)).alias("zones"))

    def matching(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("zones"))), F.lit(0)).cast("long")

    def changed(chosen: Sequence[str]) -> Column:
        return matching(F.col("mask").bitwiseAND(F.lit(sum(bit[c] for c in chosen))) != 0)

    choices = F.array(*[F.struct(F.lit(",".join(c)).alias("column_set"), changed(c).alias("zones_changed")) for c in column_sets])
    months = zones.groupBy("month").agg(matching(F.col("mask").isNotNull()).alias("zones_compared"), choices.alias("choices"))
    before = F.lag("month").over(Window.orderBy("month"))  # one row a month
    return (
        months.withColumn("before", before)
        .where(F.add_months("before", 1) == F.to_date("month"))
        .select("month", "zones_compared", F.inline("choices"))
        .select("month", "column_set", "zones_compared", "zones_changed")
    )


def change_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Zones counted as changed between consecutive months under a tier-only
    check versus a check of tier, count and fare."""
    return changes_by_column_set(int_zone_monthly_demand(spark, folder), [("demand_tier",), CHECKED_COLUMNS])


def airport_pickup_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup month: staged trips, those picked up in an airport service
    zone, and their share. Airport pickups drive the busiest zones' tiers, so
    the share shows how much of a month's demand they carry. A zone id listed
    in the lookup more than once counts as an airport pickup if any listing is."""
    airports = (
        staged_zones(spark, folder)
        .where(F.col("service_zone") == "Airports")
        .select(F.col("location_id").alias("_airport_id"))
        .distinct()
    )
    trips = staged_trips(spark, folder)
    flagged = trips.join(airports, trips["pickup_location_id"] == airports["_airport_id"], "left").withColumn(
        "_airport", F.col("_airport_id")
    )
    per = flagged.groupBy(month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_airport").isNotNull()).alias("airport_trips"),
    )
    return per.select("month", "trips", "airport_trips", (F.col("airport_trips") / F.col("trips")).alias("airport_share"))


# Two-sided limit of the standard normal distribution: about 5% of zones without a trend
# get one.
TREND_LIMIT = 1.96


def mann_kendall(demand: DataFrame) -> DataFrame:
    """Per zone the Mann-Kendall trend test over its monthly trip counts: pairs of months
    that rise minus pairs that fall, set against what chance gives with the same ties.

    All calendar months between the first and the last of the table count, with 0 trips
    where a zone has no row. A zone's series is bounded by the calendar (193 months)."""
    everything = Window.partitionBy()
    number = (F.year("month") * 12 + F.month("month")).cast("int")
    numbered = demand.select("location_id", "trip_count", number.alias("m"))
    numbered = numbered.withColumns({"first": F.min("m").over(everything), "last": F.max("m").over(everything)})
    series = (
        numbered.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "first", "last")
        .agg(F.map_from_entries(F.collect_list(F.struct("m", "trip_count"))).alias("by_month"))
    )
    counts = F.transform(F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0).cast("long")))
    series = series.select("location_id", counts.alias("counts"), (F.col("last") - F.col("first") + 1).cast("long").alias("n"))

    def moves(now, i):
        later = F.slice("counts", i + 2, F.size("counts"))
        return F.aggregate(later, F.lit(0).cast("long"), lambda total, x: total + F.signum(x - now).cast("long"))

    def tie(x):
        t = F.size(F.filter("counts", lambda y: y == x)).cast("long")
        return t * (t - 1) * (2 * t + 5)

    def total(values):
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    n = F.col("n")
    scored = series.select(
        "location_id",
        n.alias("months"),
        total(F.transform("counts", moves)).alias("score"),
        ((n * (n - 1) * (2 * n + 5) - total(F.transform(F.array_distinct("counts"), tie))) / F.lit(18.0)).alias("variance"),
    )
    score = F.col("score")
    z = F.when(score == 0, 0.0).otherwise((score - F.signum(score)) / F.sqrt("variance"))
    trend = F.when(F.col("z") > TREND_LIMIT, "rising").when(F.col("z") < -TREND_LIMIT, "falling").otherwise("none")
    return scored.withColumn("z", z).select("location_id", "months", "score", "z", trend.alias("trend"))


def zone_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Which zones' monthly demand rises or falls beyond mere noise."""
    return mann_kendall(int_zone_monthly_demand(spark, folder))


def busiest_moments(trips: DataFrame) -> DataFrame:
    """Per day with pickups: its trips, the most trips under way at once, and when first.

    A trip is under way from its pickup up to its dropoff. Starts and ends are netted per
    instant, then added up within each day on top of the trips carried over from the days
    before; only daily totals meet in one window, so days are worked out in parallel."""
    day = F.to_date("at").alias("day")
    started = trips.select(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change"))
    ended = trips.select(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    changes = started.unionByName(ended).groupBy("at").agg(F.sum("change").alias("change")).select(day, "at", "change")
    daily = changes.groupBy("day").agg(F.sum("change").alias("change"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = daily.select(
        "day", F.col("day").cast("timestamp_ntz").alias("at"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change")
    )
    instants = changes.unionByName(midnight).groupBy("day", "at").agg(F.sum("change").alias("change"))
    running = instants.withColumn("under_way", F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    peaks = running.groupBy("day").agg(
        F.max("under_way").cast("long").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at")
    )
    picked_up = trips.groupBy(F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    return picked_up.join(peaks, "day").select(F.col("day").alias("date_day"), "trips", "peak_trips", "peak_at")


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """How many cabs the city's demand takes at its busiest moment of each day."""
    return busiest_moments(staged_trips(spark, folder))
