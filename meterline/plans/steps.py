"""Each building block of the warehouse as a job over an input folder.

The models compose these steps; running one alone shows what it does to the real
inputs (for inspection, debugging and tuning). Every step reads the raw tables or
data derived from them, so its work grows with the inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import ACCEPTED_PAYMENT_TYPES, ACCEPTED_VENDOR_IDS, MAX_PICKUP, TIERS
from meterline.functions.keys import trip_key
from meterline.functions.numeric import as_money, exact_mean_rounded, tip_percentage
from meterline.functions.temporal import day_name, is_weekend, minute_boundaries, month_start, month_text, ntz
from meterline.operators.checks import Check, run_checks
from meterline.operators.incremental import after_mark, read_mark, split_by_landing
from meterline.operators.tiers import assign_tiers, tier_label
from meterline.operators.validity import file_month, keep_valid, rule_failures
from meterline.plans import demand as D
from meterline.plans.enrich import trip_measures
from meterline.plans.loads import STORED_CUTOFF
from meterline.plans.models import int_trips_enriched, int_zone_monthly_demand
from meterline.plans.staging import stage_trips, staged_trips, staged_zones
from meterline.session import new_run_folder
from meterline.sources import sinks, tables
from meterline.sources.lookups import read_zone_lookup
from meterline.sources.schemas import LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA, STAGED_RENAMES
from meterline.sources.trips import read_drop, union_layouts

# --- sources and sinks -------------------------------------------------------


def scan_parquet_glob(spark: SparkSession, folder: str) -> DataFrame:
    """All drops of both layouts, read as one relation with explicit schemas."""
    return scan_source_file(spark, folder).drop("scanned_file")


def scan_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of both layouts with the path of the file the scan read them from."""
    inputs = tables.InputFolder(folder)
    drops = ((inputs.current_trips, RAW_TRIP_SCHEMA), (inputs.legacy_trips, LEGACY_TRIP_SCHEMA))
    frames = [read_drop(spark, path, schema).withColumn("scanned_file", F.col("_metadata.file_path")) for path, schema in drops]
    return union_layouts(frames, T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("scanned_file", T.StringType())]))


def scan_csv_header(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup delivered as CSV with a header, read with an explicit
    schema (here the lookup is first written out as such a CSV)."""
    out = os.path.join(new_run_folder(spark, "zone-lookup-csv"), "taxi_zone_lookup.csv")
    raw = tables.raw_zones(spark, folder)
    sinks.write_single_csv(raw, out)
    return read_zone_lookup(spark, out)


def sink_view(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips published under a name without storing them, read back by name."""
    staged_trips(spark, folder).createOrReplaceTempView("stg_trips")
    return spark.table("stg_trips")


def sink_table(spark: SparkSession, folder: str) -> DataFrame:
    """The renamed zone lookup stored as a table (replaced in full), read back."""
    out = os.path.join(new_run_folder(spark, "table"), "dim_zones")
    sinks.write_table(staged_zones(spark, folder), out)
    return spark.read.parquet(out)


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone dimension: the renamed lookup, stored as a table replaced in full."""
    return sink_table(spark, folder)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day from the first to the last staged pickup date."""
    bounds = staged_trips(spark, folder).agg(
        F.to_date(F.min("pickup_datetime")).alias("lo"), F.to_date(F.max("pickup_datetime")).alias("hi")
    )
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))


# --- projections and filters -------------------------------------------------


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with columns selected and renamed to snake case."""
    raw = tables.raw_trips(spark, folder)
    return raw.select(*[F.col(r).alias(s) for r, s in STAGED_RENAMES])


def project_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips with derived duration, month and tip percentage appended."""
    return trip_measures(staged_trips(spark, folder))


def _passing(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    return tables.raw_trips(spark, folder).where(~rule_failures()[rule])


def filter_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a non-negative fare (zero fares and negative totals stay)."""
    return _passing(spark, folder, "fare")


def filter_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a positive distance."""
    return _passing(spark, folder, "distance")


def filter_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose dropoff is after their pickup."""
    return _passing(spark, folder, "time_order")


def filter_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows picked up within the inclusive date bounds."""
    return _passing(spark, folder, "date_bounds")


def filter_file_month(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows picked up in the month their own file names."""
    return _passing(spark, folder, "file_month")


def filter_scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows of the files landed from July 2024 on that are later than
    the latest pickup of the earlier files (compared with one scalar)."""
    stored_raw, new_raw = split_by_landing(tables.raw_trips(spark, folder), tables.deliveries(spark, folder), STORED_CUTOFF)
    mark = read_mark(keep_valid(stored_raw), "tpep_pickup_datetime")
    return stage_trips(after_mark(new_raw, mark, "tpep_pickup_datetime"))


def fn_cast_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips compared with bounds given as text and cast to timestamps."""
    t = staged_trips(spark, folder)
    return t.where(F.col("pickup_datetime") <= ntz(MAX_PICKUP)).select(
        "trip_id", "pickup_datetime", F.to_date("pickup_datetime").alias("pickup_date")
    )


# --- joins, aggregates, windows, sorts --------------------------------------


def join_role_playing(spark: SparkSession, folder: str) -> DataFrame:
    """Trips joined to the zone lookup twice, as pickup and as dropoff zone."""
    return int_trips_enriched(spark, folder)


def join_left_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand with zone and borough names (left join, unordered)."""
    z = staged_zones(spark, folder).select("location_id", "zone", "borough")
    return int_zone_monthly_demand(spark, folder).join(z, "location_id", "left")


def join_selected_period(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand restricted to the busiest month."""
    return D.current_demand_busiest(int_zone_monthly_demand(spark, folder))


def agg_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips per pickup zone and month."""
    e = int_trips_enriched(spark, folder)
    return e.groupBy(F.col("pickup_location_id").alias("location_id"), F.col("pickup_month").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def agg_rounded_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare (2 places) and mean duration (1 place) per zone and month."""
    e = int_trips_enriched(spark, folder)
    return e.groupBy(F.col("pickup_location_id").alias("location_id"), F.col("pickup_month").alias("month")).agg(
        exact_mean_rounded(F.sum(as_money(F.col("fare_amount"))), F.count("fare_amount"), 2).alias("avg_fare"),
        exact_mean_rounded(F.sum("trip_duration_minutes"), F.count("trip_duration_minutes"), 1).alias(
            "avg_trip_duration_minutes"
        ),
    )


def agg_resum(spark: SparkSession, folder: str) -> DataFrame:
    """Zone counts summed into month totals."""
    return D.month_totals(int_zone_monthly_demand(spark, folder))


def window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Valid keyed rows reduced to one row per trip key."""
    return staged_trips(spark, folder)


def window_ntile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly zone counts cut into three tiles per month."""
    counts = agg_group_count(spark, folder)
    return assign_tiers(counts)


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand ordered by month, busiest zone first."""
    return int_zone_monthly_demand(spark, folder).orderBy(F.asc_nulls_last("month"), F.desc("trip_count"))


# --- scalar functions --------------------------------------------------------


def fn_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its trip key."""
    raw = tables.raw_trips(spark, folder)
    return raw.select(trip_key(RAW_TRIP_SCHEMA).alias("trip_id"), *RAW_TRIP_SCHEMA.fieldNames())


def fn_format_month(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup month text of every raw row."""
    raw = tables.raw_trips(spark, folder)
    return raw.select("tpep_pickup_datetime", month_text(F.col("tpep_pickup_datetime")).alias("pickup_month"))


def fn_regexp_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The month each seen or delivered file name claims ('' if none)."""
    names = tables.raw_trips(spark, folder).select("source_file").unionByName(
        tables.deliveries(spark, folder).select("source_file")
    ).distinct()
    return names.select("source_file", file_month(F.col("source_file")).alias("file_month"))


def fn_minute_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Minute boundaries crossed by every staged trip."""
    t = staged_trips(spark, folder)
    return t.select("trip_id", "pickup_datetime", "dropoff_datetime",
                    minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_duration_minutes"))


def fn_month_trunc(spark: SparkSession, folder: str) -> DataFrame:
    """First instant of every staged trip's pickup month."""
    t = staged_trips(spark, folder)
    return t.select("trip_id", "pickup_datetime", month_start(F.col("pickup_datetime")).alias("pickup_month"))


def fn_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of every day the trips span."""
    d = F.col("date_day")
    return date_spine(spark, folder).select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
    )


def fn_day_name(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday name of every day the trips span."""
    return date_spine(spark, folder).select("date_day", day_name(F.col("date_day")).alias("day_name"))


def fn_is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend flag of every day the trips span."""
    return date_spine(spark, folder).select("date_day", is_weekend(F.col("date_day")).alias("is_weekend"))


def fn_round(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean fare and duration per zone and month."""
    return agg_rounded_avg(spark, folder)


def fn_tip_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Tip percentage of every staged trip (NULL unless the fare is positive)."""
    t = staged_trips(spark, folder)
    return t.select("trip_id", "fare_amount", "tip_amount", tip_percentage(F.col("tip_amount"), F.col("fare_amount")).alias("tip_pct"))


def fn_tier_label(spark: SparkSession, folder: str) -> DataFrame:
    """Tile numbers of monthly zone counts and their tier labels."""
    counts = agg_group_count(spark, folder)
    w = Window.partitionBy("month").orderBy(F.col("trip_count").asc(), F.col("location_id").asc_nulls_first())
    tiles = counts.withColumn("tile", F.ntile(3).over(w))
    return tiles.withColumn("demand_tier", tier_label(F.col("tile")))


# --- data checks -------------------------------------------------------------


def _staged_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"stg_trips": staged_trips(spark, folder), "stg_zones": staged_zones(spark, folder)}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL in each required column of staged trips."""
    cols = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    return run_checks("stg_trips", staged_trips(spark, folder), [Check("not_null", (c,)) for c in cols])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated trip keys in staged and enriched trips; repeated zone ids."""
    rel = _staged_relations(spark, folder)
    parts = [
        run_checks("stg_trips", rel["stg_trips"], [Check("unique", ("trip_id",))]),
        run_checks("stg_zones", rel["stg_zones"], [Check("unique", ("location_id",))]),
        run_checks("int_trips_enriched", int_trips_enriched(spark, folder), [Check("unique", ("trip_id",))]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendor and payment codes outside their accepted lists, and tiers."""
    a = run_checks(
        "stg_trips",
        staged_trips(spark, folder),
        [
            Check("accepted_values", ("vendor_id",), values=ACCEPTED_VENDOR_IDS, severity="warn"),
            Check("accepted_values", ("payment_type",), values=ACCEPTED_PAYMENT_TYPES, severity="warn"),
        ],
    )
    b = run_checks("int_zone_monthly_demand", int_zone_monthly_demand(spark, folder), [Check("accepted_values", ("demand_tier",), values=TIERS)])
    return a.unionByName(b)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips whose pickup or dropoff id has no zone row."""
    rel = _staged_relations(spark, folder)
    checks = [
        Check("relationships", (c,), parent="stg_zones", parent_column="location_id")
        for c in ("pickup_location_id", "dropoff_location_id")
    ]
    return run_checks("stg_trips", rel["stg_trips"], checks, rel)


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips breaking the pickup bound, fare or distance predicates."""
    checks = [
        Check("expression", ("pickup_datetime",), predicate=f"pickup_datetime <= cast('{MAX_PICKUP}' as timestamp_ntz)"),
        Check("expression", ("fare_amount",), predicate="fare_amount >= 0"),
        Check("expression", ("trip_distance",), predicate="trip_distance > 0"),
    ]
    return run_checks("stg_trips", staged_trips(spark, folder), checks)


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (zone, month) pairs in monthly demand."""
    return run_checks(
        "int_zone_monthly_demand",
        int_zone_monthly_demand(spark, folder),
        [Check("unique_combination", ("location_id", "month"))],
    )
