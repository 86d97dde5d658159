"""Approximate aggregates: cardinality, quantiles and heavy zone pairs.

All three are single aggregations with mergeable map-side partial states (HLL++
sketches, quantile summaries, partial counts), so a zone holding a large share
of the trips costs one partial state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.keys import trip_key
from meterline.functions.temporal import month_start
from meterline.operators.validity import is_valid
from meterline.plans.staging import staged_trips
from meterline.sources import tables
from meterline.sources.schemas import RAW_TRIP_SCHEMA

# Size (log2 of buckets) of the distinct-count sketches. Small groups are counted
# exactly (the sketch keeps individual hashes until it has many); large ones
# with a relative standard error of about 1.04 / 2^(14/2), i.e. 0.8%, so a 5%
# bound is six standard errors.
DISTINCT_LG_K = 14

# Accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_trips_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trip keys per pickup zone and month from the valid
    raw rows, with a mergeable HyperLogLog sketch per group instead of a full
    deduplication shuffle of every key."""
    raw = tables.raw_trips(spark, folder).where(is_valid())
    sketch = F.hll_sketch_agg(trip_key(RAW_TRIP_SCHEMA), DISTINCT_LG_K)
    return raw.groupBy(
        F.col("PULocationID").alias("pickup_location_id"),
        month_start(F.col("tpep_pickup_datetime")).alias("month"),
    ).agg(F.hll_sketch_estimate(sketch).cast("long").alias("approx_trips"))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup zone and month."""
    t = staged_trips(spark, folder)
    q = F.percentile_approx("fare_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = t.groupBy("pickup_location_id", month_start(F.col("pickup_datetime")).alias("month")).agg(q.alias("q"))
    return agg.select(
        "pickup_location_id", "month", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90")
    )


def approx_top_od_pairs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest origin-destination pairs over the whole period.

    The pair domain is bounded by zones squared, so the counts are exact: a
    partial count per task and pair, one small shuffle, then a top-k that keeps
    only ``k`` rows per task. Exact counts are within any error bound."""
    t = staged_trips(spark, folder)
    counts = t.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    return counts.orderBy(
        F.desc("approx_trips"), F.asc_nulls_first("pickup_location_id"), F.asc_nulls_first("dropoff_location_id")
    ).limit(k)
