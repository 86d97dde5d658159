"""Demand terciles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tier_label(tile: Column) -> Column:
    """Tile 3 is High, 2 is Medium, anything else Low."""
    return F.when(tile == 3, "High").when(tile == 2, "Medium").otherwise("Low")


def tier_rank(tier: Column) -> Column:
    """Low 1, Medium 2, High 3 (NULL for anything else)."""
    return F.when(tier == "Low", 1).when(tier == "Medium", 2).when(tier == "High", 3)


def assign_tiers(
    df: DataFrame,
    period: str | list[str] = "month",
    measure: str = "trip_count",
    key: str = "location_id",
    out: str = "demand_tier",
) -> DataFrame:
    """Cut each period's rows, ordered by ``measure`` ascending and ``key``
    ascending (NULL first), into three consecutive tiles whose sizes differ by at
    most one, larger tiles first, and label them Low / Medium / High.

    Runs on an aggregate (one row per key and period), so each window partition
    holds one period's few hundred rows."""
    parts = [period] if isinstance(period, str) else list(period)
    w = Window.partitionBy(*parts).orderBy(F.col(measure).asc(), F.col(key).asc_nulls_first())
    return df.withColumn(out, tier_label(F.ntile(3).over(w)))
