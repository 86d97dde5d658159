"""Validity rules for raw trip rows.

Each rule is a boolean column that is true when a row fails it. The rules are
tested independently, so a row can fail several; a NULL in a tested column fails
the rule that reads it. A row is valid when it fails none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import FILE_MONTH_PATTERN, MAX_PICKUP, MIN_PICKUP
from meterline.functions.temporal import month_text, ntz

# Rule names in reporting order.
RULES = ("fare", "distance", "time_order", "date_bounds", "file_month")


def file_month(path: Column) -> Column:
    """The ``yyyy-MM`` a drop's file name claims; ``''`` when the name does not fit
    the monthly pattern (the match is case-sensitive)."""
    return F.regexp_extract(path, FILE_MONTH_PATTERN, 1)


def rule_failures(
    fare: str = "fare_amount",
    distance: str = "trip_distance",
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
    path: str = "source_file",
    max_pickup: str = MAX_PICKUP,
) -> dict[str, Column]:
    """Rule name -> column that is true when the row fails that rule (never NULL)."""
    p, d = F.col(pickup), F.col(dropoff)
    claimed = file_month(F.col(path))
    return {
        "fare": F.col(fare).isNull() | (F.col(fare) < 0),
        "distance": F.col(distance).isNull() | (F.col(distance) <= 0),
        "time_order": p.isNull() | d.isNull() | (d <= p),
        "date_bounds": F.coalesce((p < ntz(MIN_PICKUP)) | (p > ntz(max_pickup)), F.lit(False)),
        "file_month": F.coalesce(
            (claimed == F.lit("")) | (month_text(p) != claimed), F.lit(True)
        ),
    }


def is_valid(max_pickup: str = MAX_PICKUP, **names: str) -> Column:
    """True for a row that passes every rule (a NULL in a tested column fails)."""
    fails = rule_failures(max_pickup=max_pickup, **names)
    failed_any = F.lit(False)
    for rule in RULES:
        failed_any = failed_any | fails[rule]
    return ~failed_any


def keep_valid(raw: DataFrame, max_pickup: str = MAX_PICKUP) -> DataFrame:
    """Raw rows that pass every rule. Applied before deduplication so an invalid
    copy can never stand in for a valid row with the same key."""
    return raw.where(is_valid(max_pickup))


def failed_rules(max_pickup: str = MAX_PICKUP) -> Column:
    """Array of the rule names a row fails, in reporting order."""
    fails = rule_failures(max_pickup=max_pickup)
    return F.filter(
        F.array(*[F.when(fails[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
