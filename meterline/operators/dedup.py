"""Key-level deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per value of ``keys``; where rows sharing a key differ, the
    kept row is one of them, whole.

    Written as ``row_number() = 1`` over the key, which Spark plans with a
    partial group limit before the shuffle: each task first keeps one row per
    key, so exact copies collapse map-side and even a key held by a large share
    of the rows reaches the shuffle as one row per task. Unlike a hash aggregate
    of ``first`` values, which ships a value and a flag per column, the shuffle
    carries plain rows, which are fewer bytes."""
    w = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("_key_rank", F.row_number().over(w)).where(F.col("_key_rank") == 1).drop("_key_rank")
