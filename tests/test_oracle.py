"""Staged trips and monthly demand against independent DuckDB SQL on the sample
input folders (including the one with NULLs, repeats and repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from meterline.plans import models
from meterline.plans.oracle import register_views, staged_trips_sql, zone_monthly_demand_sql
from meterline.plans.staging import staged_trips


def _folders(data_dir):
    return [os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")]


@pytest.mark.parametrize("which", [0, 1])
def test_staged_keys_match_sql(spark, data_dir, which):
    folder = _folders(data_dir)[which]
    con = duckdb.connect()
    register_views(con, folder)
    want = con.execute(staged_trips_sql()).df()
    got = staged_trips(spark, folder).toPandas()
    assert len(got) == len(want)
    assert set(got.trip_id) == set(want.trip_id)
    key_cols = ["trip_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "fare_amount", "total_amount"]
    g = got[key_cols].sort_values("trip_id").reset_index(drop=True)
    w = want[key_cols].sort_values("trip_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


@pytest.mark.parametrize("which", [0, 1])
def test_monthly_demand_matches_sql(spark, data_dir, which):
    folder = _folders(data_dir)[which]
    con = duckdb.connect()
    register_views(con, folder)
    want = con.execute(zone_monthly_demand_sql()).df()
    got = models.int_zone_monthly_demand(spark, folder).toPandas()
    key = ["location_id", "month"]
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    w = want[got.columns].sort_values(key, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)
