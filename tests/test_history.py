"""Type 2 snapshots, the month-by-month replay and analyses of a history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from meterline.plans import history as H
from meterline.plans import warehouse as W
from meterline.plans.staging import stage_zones
from meterline.sources import tables
from meterline.sources.schemas import DEMAND_SCHEMA, HISTORY_SCHEMA

T0 = dt.datetime(2024, 1, 1)
M = dt.datetime(2023, 12, 1)


def _hist(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _cur(spark, rows):
    return spark.createDataFrame(rows, DEMAND_SCHEMA)


def test_history_analyses_on_made_up_versions(spark):
    def v(loc, tier, start, end):
        return (f"{loc}-{start}", loc, M, 1, 1.0, 1.0, tier, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end) if end else None)

    hist = _hist(
        spark,
        [
            v(1, "Low", "2023-01-15", "2023-03-01"),
            v(1, "Medium", "2023-03-01", "2023-05-01"),
            v(1, "Low", "2023-05-01", None),
            v(2, "High", "2023-02-01", None),
            v(3, "Low", "2023-02-01", "2023-04-01"),
            v(3, "High", "2023-04-01", None),
        ],
    )
    trend = {r.location_id: (r.label, r.ups, r.downs) for r in H.trend_of(hist).collect()}
    assert trend == {1: ("oscillating", 1, 1), 2: ("stable", 0, 0), 3: ("rising", 1, 0)}
    st = H.stability_of(hist).first()
    assert (st.zones_tracked, st.zones_stable, st.zones_changed, st.pct_stable) == (3, 1, 2, 33.3)
    drift = {(r.first_tier, r.last_tier): r.zones for r in H.net_drift_of(hist).collect()}
    assert drift == {("Low", "Low"): 1, ("High", "High"): 1, ("Low", "High"): 1}
    asof = {(r.as_of, r.location_id): r.demand_tier for r in H.as_of_months(hist, "2023-01-01 00:00:00", "2023-06-01 00:00:00").collect()}
    assert (dt.datetime(2023, 1, 1), 1) not in asof
    assert asof[(dt.datetime(2023, 2, 1), 1)] == "Low"
    assert asof[(dt.datetime(2023, 3, 1), 1)] == "Medium"
    assert asof[(dt.datetime(2023, 4, 1), 3)] == "High"
    assert len(asof) == 15
    assert H.integrity_of(hist).count() == 0


def test_integrity_finds_each_problem(spark):
    def v(loc, tier, start, end):
        return (f"{loc}-{start}", loc, M, 1, 1.0, 1.0, tier, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end) if end else None)

    hist = _hist(
        spark,
        [
            v(1, "Low", "2023-01-01", None),
            v(1, "High", "2023-02-01", None),  # two open, overlap
            v(2, "Low", "2023-01-01", "2023-01-01"),  # empty
            v(2, "High", "2023-02-01", None),  # gap after the empty one
            v(3, "Low", "2023-01-01", "2023-02-01"),
            v(3, "Low", "2023-02-01", None),  # repeat
        ],
    )
    got = {(r.location_id, r.problem) for r in H.integrity_of(hist).collect()}
    assert got == {(1, "open"), (1, "overlap"), (2, "empty"), (2, "gap"), (3, "repeat")}


@pytest.fixture(scope="module")
def fresh_replay(spark, small, tmp_path_factory):
    """One uninterrupted replay of every delivery of the small folder."""
    raw = tables.raw_trips(spark, small)
    zones = stage_zones(tables.raw_zones(spark, small))
    deliveries = tables.deliveries(spark, small)
    root = str(tmp_path_factory.mktemp("fresh-replay"))
    layout = W.replay(spark, raw, zones, deliveries, tables.tier_history(spark, small), root)
    return layout, W.replay_result(spark, layout, len(W.delivery_order(deliveries)))


def test_replay_resumes_without_repeating(spark, small, scratch, fresh_replay):
    raw = tables.raw_trips(spark, small)
    zones = stage_zones(tables.raw_zones(spark, small))
    deliveries = tables.deliveries(spark, small)
    start = tables.tier_history(spark, small)
    plan = W.delivery_order(deliveries)
    # Stop after five deliveries by replaying only their landing rows, then resume.
    first_five = deliveries.where(F.col("delivery_id").isin(_ids_in_order(deliveries)[:5]))
    root = os.path.join(scratch, "replay")
    W.replay(spark, raw, zones, first_five, start, root)
    rows_after_five = W.stored_trips_of(spark, W.ReplayLayout(root)).count()
    layout = W.replay(spark, raw, zones, deliveries, start, root)
    resumed = W.replay_result(spark, layout, len(plan))
    fresh_layout, fresh = fresh_replay
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)
    assert W.stored_trips_of(spark, layout).count() == W.stored_trips_of(spark, fresh_layout).count()
    assert rows_after_five <= W.stored_trips_of(spark, layout).count()
    new_versions = fresh.where(F.col("valid_from") > F.lit("2023-12-01").cast("timestamp_ntz"))
    assert H.integrity_of(new_versions).where(F.col("problem").isin("open", "overlap", "empty")).count() == 0


def _ids_in_order(deliveries):
    return [r.delivery_id for r in deliveries.orderBy("delivered_at", "delivery_id").collect()]
