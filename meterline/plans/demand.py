"""Monthly demand per pickup zone, its tiers, and the current demand month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numeric import as_money, exact_mean_rounded
from meterline.operators.tiers import assign_tiers
from meterline.sources.schemas import DEMAND_COLUMNS

# Additive per-zone, per-month statistics. Sums are exact (decimal money, long
# minutes), so statistics of disjoint trip sets can be added and still give the
# same rounded means as one pass over all trips.
STAT_COLUMNS = [
    "location_id",
    "month",
    "trip_count",
    "fare_sum",
    "fare_n",
    "minutes_sum",
    "minutes_n",
    "max_pickup",
]


def zone_month_stats(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (pickup zone, pickup month): rows, exact fare and duration sums and their
    non-NULL counts. Partial aggregation happens map-side, so a busy zone costs
    one partial row per task, not a shuffled group."""
    return enriched.groupBy(
        *by, F.col("pickup_location_id").alias("location_id"), F.col("pickup_month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(as_money(F.col("fare_amount"))).alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
        F.sum("trip_duration_minutes").alias("minutes_sum"),
        F.count("trip_duration_minutes").alias("minutes_n"),
        F.max("pickup_datetime").alias("max_pickup"),
    )


def add_stats(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum two statistics tables key by key (NULL keys group together)."""
    return (
        a.select(*STAT_COLUMNS)
        .unionByName(b.select(*STAT_COLUMNS))
        .groupBy("location_id", "month")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("fare_sum").cast(a.schema["fare_sum"].dataType).alias("fare_sum"),
            F.sum("fare_n").alias("fare_n"),
            F.sum("minutes_sum").alias("minutes_sum"),
            F.sum("minutes_n").alias("minutes_n"),
            F.max("max_pickup").alias("max_pickup"),
        )
    )


def demand_from_stats(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly demand rows with rounded exact means and tiers (tiers are cut per
    month, and per value of the ``by`` columns, which are kept in front)."""
    means = stats.select(
        *by,
        "location_id",
        "month",
        F.col("trip_count").cast("long").alias("trip_count"),
        exact_mean_rounded(F.col("fare_sum"), F.col("fare_n"), 2).alias("avg_fare"),
        exact_mean_rounded(F.col("minutes_sum"), F.col("minutes_n"), 1).alias(
            "avg_trip_duration_minutes"
        ),
    )
    return assign_tiers(means, period=[*by, "month"]).select(*by, *DEMAND_COLUMNS)


def zone_monthly_demand(enriched: DataFrame) -> DataFrame:
    """One row per pickup zone and month that has trips: count, mean fare (2
    places), mean duration (1 place) and the month's demand tercile."""
    return demand_from_stats(zone_month_stats(enriched))


def month_totals(demand: DataFrame) -> DataFrame:
    """Trips per month summed over zones."""
    return demand.groupBy("month").agg(F.sum("trip_count").cast("long").alias("total_trips"))


def busiest_month(demand: DataFrame) -> DataFrame:
    """One row: the month with the most trips; ties go to the later month."""
    return (
        month_totals(demand)
        .orderBy(F.desc("total_trips"), F.desc_nulls_last("month"))
        .limit(1)
        .select("month", "total_trips")
    )


def _rows_of_selected_month(demand: DataFrame, pick: F.Column) -> DataFrame:
    """Demand rows of the month chosen by ``pick`` (a struct maximised over months).

    The choice is made with windows over the small demand table itself, so the
    demand plan is evaluated once and no second scan or join is needed."""
    per_month = Window.partitionBy("month")
    everything = Window.partitionBy()
    with_total = demand.withColumn("_total", F.sum("trip_count").over(per_month))
    chosen = with_total.withColumn("_best", F.max(pick).over(everything))
    return chosen.where(F.col("month") == F.col("_best.month")).select(*DEMAND_COLUMNS)


def current_demand_busiest(demand: DataFrame) -> DataFrame:
    """Each zone's row for the busiest month so far (later month on ties)."""
    return _rows_of_selected_month(demand, F.struct(F.col("_total"), F.col("month")))


def current_demand_latest(demand: DataFrame) -> DataFrame:
    """Each zone's row for the latest month present."""
    return _rows_of_selected_month(demand, F.struct(F.col("month")))


def demand_summary(demand: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly demand with zone and borough names (left join: unknown ids get
    NULL names; an id listed twice gives two rows), busiest zone first within each
    month. The zone id is not output."""
    z = zones.select("location_id", "zone", "borough")
    return (
        demand.join(z, "location_id", "left")
        .select(
            "month",
            "zone",
            "borough",
            "trip_count",
            "avg_fare",
            "avg_trip_duration_minutes",
            "demand_tier",
        )
        .orderBy(F.asc_nulls_last("month"), F.desc("trip_count"))
    )
