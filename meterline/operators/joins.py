"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    """Select ``keep`` columns renamed with ``prefix`` (for role-playing joins)."""
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in keep])
