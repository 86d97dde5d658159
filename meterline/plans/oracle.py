"""DuckDB SQL that states what some jobs return, for testing them.

The SQL reads the raw tables as views named after them (``trip_records``,
``trip_records_legacy``, ``taxi_zones`` ...)."""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _body(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.startswith("--"))


def staged_trips_sql() -> str:
    return _read("staged_trips")


def zone_monthly_demand_sql() -> str:
    return _read("zone_monthly_demand").replace("{staged_trips}", _body(staged_trips_sql()))


def _over_demand(name: str) -> str:
    return _read(name).replace("{zone_monthly_demand}", _body(zone_monthly_demand_sql()))


def demand_summary_sql() -> str:
    return _over_demand("demand_summary")


def busiest_month_sql() -> str:
    return _over_demand("busiest_month")


def current_demand_sql() -> str:
    return _over_demand("current_demand")


def _over_staged(name: str) -> str:
    return _read(name).replace("{staged_trips}", _body(staged_trips_sql()))


def od_flow_monthly_sql() -> str:
    return _over_staged("od_flow_monthly")


def hourly_demand_profile_sql() -> str:
    return _over_staged("hourly_demand_profile")


def revenue_by_month_sql() -> str:
    return _over_staged("revenue_by_month")


def vendor_monthly_share_sql() -> str:
    return _over_staged("vendor_monthly_share")


def borough_monthly_demand_sql() -> str:
    return _over_staged("borough_monthly_demand")


def exact_duplicates_sql() -> str:
    return _over_raw("exact_duplicates")


def unknown_zone_trips_sql() -> str:
    return _over_staged("unknown_zone_trips")


def reversal_pairs_sql() -> str:
    return _over_staged("reversal_pairs")


def monthly_tier_changes_sql() -> str:
    return _over_demand("monthly_tier_changes")


def tier_transition_matrix_sql() -> str:
    return _over_demand("tier_transition_matrix")


def zone_demand_growth_sql() -> str:
    return _over_demand("zone_demand_growth")


def high_water_mark_sql() -> str:
    return _over_staged("high_water_mark")


def warehouse_totals_sql() -> str:
    return _over_staged("warehouse_totals")


def tier_net_drift_sql() -> str:
    return _read("tier_net_drift")


def daily_trip_calendar_sql() -> str:
    return _over_staged("daily_trip_calendar")


def tier_boundary_margin_sql() -> str:
    return _over_demand("tier_boundary_margin")


def change_sensitivity_sql() -> str:
    return _over_demand("change_sensitivity")


def zone_month_gaps_sql() -> str:
    return _over_demand("zone_month_gaps")


def tier_trend_vs_noise_sql() -> str:
    return _read("tier_trend_vs_noise")


def tier_as_of_sql() -> str:
    return _read("tier_as_of")


def file_audit_sql() -> str:
    return _over_raw("file_audit")


def latest_demand_sql() -> str:
    return _over_demand("latest_demand")


def zone_lookup_sql() -> str:
    return _read("zone_lookup")


def trip_key_conflicts_sql() -> str:
    return _over_raw("trip_key_conflicts")


def current_tiers_sql() -> str:
    return _read("current_tiers")


def _over_raw(name: str) -> str:
    return _read(name).replace("{raw_trips}", _body(_read("raw_trips")))


def reject_profile_sql() -> str:
    return _over_raw("reject_profile")


def misfiled_rows_sql() -> str:
    return _over_raw("misfiled_rows")


def tier_stability_sql() -> str:
    return _read("tier_stability")


def peak_trips_sql() -> str:
    return _over_staged("peak_trips_under_way")


def zone_demand_trend_sql() -> str:
    return _over_demand("zone_demand_trend")


def register_views(con, folder: str, names=("trip_records", "trip_records_legacy", "taxi_zones", "tier_history", "file_deliveries")) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(folder, n)}.parquet')")
