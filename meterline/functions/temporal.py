"""Time expressions on zone-less (``timestamp_ntz``) columns.

None of these depend on the session time zone: they work on the wall-clock fields
of the value, never through an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def second_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less timestamp (its cast to text is free of
    any time zone, unlike ``date_format``, which goes through the session zone)."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of a zone-less timestamp."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 7)


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's month, still zone-less."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to the
    minute, then subtracted): 10:00:50 to 10:01:10 is 1, 10:00:00 to 10:00:59 is 0."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return (
        days * F.lit(1440)
        + (F.hour(end) - F.hour(start)).cast("long") * F.lit(60)
        + (F.minute(end) - F.minute(start)).cast("long")
    )


# Full English weekday names, Sunday first (Spark's day-of-week numbering).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_name(d: Column) -> Column:
    """Full English weekday name (``Sunday`` ...) of a date or zone-less timestamp."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(d))


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def ntz(text: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def date_spine(spark, start: str, end_exclusive: str):
    """One row (``date_day``) per day in ``[start, end_exclusive)``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end_exclusive).cast("date"), 1))
        ).alias("date_day")
    )
