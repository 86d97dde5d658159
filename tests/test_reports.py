"""Reports checked against brute-force computations of what they promise."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from meterline.plans import analytics, approx, models, warehouse
from meterline.plans.staging import staged_trips


def test_approx_distinct_within_five_percent(spark, medium):
    from meterline.functions.keys import trip_key
    from meterline.functions.temporal import month_start
    from meterline.operators.validity import is_valid
    from meterline.sources import tables
    from meterline.sources.schemas import RAW_TRIP_SCHEMA

    raw = tables.raw_trips(spark, medium).where(is_valid())
    exact = raw.groupBy(
        F.col("PULocationID").alias("pickup_location_id"), month_start(F.col("tpep_pickup_datetime")).alias("month")
    ).agg(F.count_distinct(trip_key(RAW_TRIP_SCHEMA)).alias("exact"))
    got = approx.approx_distinct_trips_zone_month(spark, medium)
    j = got.join(exact, ["pickup_location_id", "month"], "full").toPandas()
    assert j.exact.notna().all() and j.approx_trips.notna().all()
    assert ((j.approx_trips - j.exact).abs() <= 0.05 * j.exact).all()


def test_fare_quantiles_within_rank_tolerance(spark, small):
    got = approx.approx_fare_quantiles(spark, small).toPandas()
    t = staged_trips(spark, small).select("pickup_location_id", "pickup_datetime", "fare_amount").toPandas()
    t["month"] = t.pickup_datetime.dt.to_period("M").dt.to_timestamp()
    for (loc, month), g in t.groupby(["pickup_location_id", "month"], dropna=False):
        fares = sorted(g.fare_amount)
        n = len(fares)
        row = got[(got.pickup_location_id == loc) & (got.month == month)].iloc[0]
        for p, col in ((0.5, "fare_p50"), (0.9, "fare_p90")):
            target = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, f in enumerate(fares) if f == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_top_pairs_are_the_heaviest(spark, small):
    got = approx.approx_top_od_pairs(spark, small).toPandas()
    t = staged_trips(spark, small).toPandas()
    exact = t.groupby(["pickup_location_id", "dropoff_location_id"]).size().sort_values(ascending=False)
    assert len(got) == min(20, len(exact))
    twentieth = exact.iloc[min(20, len(exact)) - 1]
    heavy = set(exact[exact > twentieth].index)
    assert heavy <= set(zip(got.pickup_location_id, got.dropoff_location_id))
    for r in got.itertuples():
        assert r.approx_trips == exact[(r.pickup_location_id, r.dropoff_location_id)]


def test_monthly_reports_agree_with_pandas(spark, small):
    demand = models.int_zone_monthly_demand(spark, small).toPandas()
    growth = analytics.zone_demand_growth(spark, small).toPandas().set_index(["location_id", "month"])
    d = demand.set_index(["location_id", "month"])
    for (loc, month), row in growth.iterrows():
        prev_key = (loc, month - pd.DateOffset(months=1))
        prev = d.trip_count.get(prev_key)
        if prev is None:
            assert pd.isna(row.previous_trip_count)
        else:
            assert row.previous_trip_count == prev
    changes = analytics.monthly_tier_changes(spark, small).count()
    matrix = analytics.tier_transition_matrix(spark, small).toPandas()
    assert matrix[matrix.from_tier != matrix.to_tier].transitions.sum() == changes
    gaps = analytics.zone_month_gaps(spark, small).count()
    zones = spark.read.parquet(f"{small}/taxi_zones.parquet").select("LocationID").distinct().count()
    months = demand.month.nunique()
    in_lookup = demand[demand.location_id.isin(
        [r.LocationID for r in spark.read.parquet(f"{small}/taxi_zones.parquet").select("LocationID").collect()]
    )]
    assert gaps == zones * months - len(in_lookup)


def test_margins_are_non_negative(spark, small):
    m = analytics.tier_boundary_margin(spark, small).toPandas()
    assert (m.gap_up.dropna() >= 0).all() and (m.gap_down.dropna() >= 0).all()
    assert m[m.demand_tier == "High"].gap_up.isna().all()
    assert m[m.demand_tier == "Low"].gap_down.isna().all()


def test_calendar_covers_every_staged_trip_in_range(spark, small):
    cal = analytics.daily_trip_calendar(spark, small)
    assert cal.count() == 1095
    assert cal.agg(F.sum("trips")).first()[0] == staged_trips(spark, small).count()


def test_quality_suite_reports_all_checks_and_planted_defects(spark, small):
    got = warehouse.data_quality_suite(spark, small).toPandas()
    assert len(got) == 34
    assert set(got.status) <= {"pass", "warn", "error"}
    by = got.set_index(["relation", "check"])
    assert by.loc[("stg_zones", "unique:location_id"), "failures"] >= 1
    assert by.loc[("stg_trips", "accepted_values:vendor_id"), "status"] in {"warn", "pass"}
    assert by.loc[("dim_dates", "unique:date_day"), "status"] == "pass"


def test_airport_share_matches_pandas(spark, small):
    got = analytics.airport_pickup_share(spark, small).toPandas().set_index("month")
    t = staged_trips(spark, small).select("pickup_location_id", "pickup_datetime").toPandas()
    z = spark.read.parquet(f"{small}/taxi_zones.parquet").toPandas()
    airport_ids = set(z[z.service_zone == "Airports"].LocationID)
    t["month"] = t.pickup_datetime.dt.to_period("M").dt.to_timestamp()
    t["airport"] = t.pickup_location_id.isin(airport_ids)
    want = t.groupby("month").agg(trips=("airport", "size"), airport_trips=("airport", "sum"))
    got = got.sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    assert list(got.trips) == list(want.trips) and list(got.airport_trips) == list(want.airport_trips)
    assert got.airport_share.between(0, 1).all()


def test_changes_under_every_choice_of_columns(spark):
    """Made-up demand: a month without zones in common, a missing month, a null zone."""
    import datetime as dt
    import random
    from itertools import combinations

    from meterline.sources.schemas import DEMAND_SCHEMA

    rng = random.Random(5)
    months = [dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)]
    made = {
        (zone, month): (rng.choice("HM"), rng.randint(1, 2), rng.choice([None, 9.5]))
        for month in months
        for zone in ([None, *range(12)] if month.month != 4 else [50, 51])
        if rng.random() < 0.8
    }
    rows = [(zone, month, count, fare, 1.0, tier) for (zone, month), (tier, count, fare) in made.items()]
    got = analytics.changes_by_column_set(spark.createDataFrame(rows, DEMAND_SCHEMA))
    expected = set()
    for before, month in ((months[0], months[1]), (months[1], months[2]), (months[3], months[4])):
        both = [(made[z, before], made[z, m]) for z, m in made if m == month and (z, before) in made]
        for size in (1, 2, 3):
            for chosen in combinations(range(3), size):
                names = ",".join(analytics.CHECKED_COLUMNS[i] for i in chosen)
                changed = sum(any(a[i] != b[i] for i in chosen) for a, b in both)
                expected.add((month, names, len(both), changed))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == 21
