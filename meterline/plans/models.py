"""The warehouse models as jobs over a folder of raw inputs.

Each job takes a session and the folder holding the raw tables and returns a lazy
DataFrame; nothing is collected. Jobs that must store a table say so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans import demand as D
from meterline.plans.enrich import enrich_trips, fact_trips
from meterline.plans.staging import staged_trips, staged_zones
from meterline.session import new_run_folder
from meterline.sources import sinks


def _stored(model: DataFrame, name: str) -> DataFrame:
    """Store a model in a folder of its own and read it back."""
    path = os.path.join(new_run_folder(model.sparkSession, name), name)
    sinks.write_table(model, path)
    return model.sparkSession.read.schema(model.schema).parquet(path)


def stg_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup, renamed, with no filtering or cleaning."""
    return staged_zones(spark, folder)


def int_trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips with pickup and dropoff zone names, duration, month, tip %."""
    return enrich_trips(staged_trips(spark, folder), staged_zones(spark, folder))


def int_zone_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trip count, mean fare, mean duration and demand tier per zone."""
    return D.zone_monthly_demand(int_trips_enriched(spark, folder))


def int_zone_current_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's demand in the busiest month so far (not the latest)."""
    return D.current_demand_busiest(int_zone_monthly_demand(spark, folder))


def zone_current_demand_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's demand in the latest month present."""
    return D.current_demand_latest(int_zone_monthly_demand(spark, folder))


def busiest_month(spark: SparkSession, folder: str) -> DataFrame:
    """The month with the most trips over all zones (later month on ties)."""
    return D.busiest_month(int_zone_monthly_demand(spark, folder))


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip fact rows (one per enriched row), without zone names, stored as a table."""
    return _stored(fact_trips(int_trips_enriched(spark, folder)), "fct_trips")


def mart_zone_demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone's monthly demand with zone and borough names, busiest first; stored as
    a table and read back in that order."""
    summary = D.demand_summary(int_zone_monthly_demand(spark, folder), staged_zones(spark, folder))
    return _stored(summary, "mart_zone_demand_summary").orderBy(F.asc_nulls_last("month"), F.desc("trip_count"))
