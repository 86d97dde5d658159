"""Readers for raw trip drops.

Drops arrive as Parquet files whose layout drifted over time: column names change
case, types widen or narrow, and columns appear or disappear. Each layout is read
with its own explicit schema and then aligned by column name (ignoring case) to
one canonical layout, so a single relation covers every drop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.sources.schemas import LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA


def align_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``: match columns by name ignoring case, cast each
    to the target type, fill columns the input lacks with typed NULLs and drop the
    rest. The output has exactly the target's columns, in its order."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_drop(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read one layout of drops (files, folders or globs) with an explicit schema.

    When the files carry no ``source_file`` column, each row's file path is taken
    from the scan's ``_metadata`` so the file-month rule can still be applied (the
    month is matched anywhere in the path, so a drop written by Spark as a folder
    of part files keeps its month)."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schema).parquet(*paths)
    if "source_file" in schema.fieldNames():
        return df
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def union_layouts(frames: Iterable[DataFrame], target: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Align every frame to ``target`` and union them by name."""
    aligned = [align_by_name(df, target) for df in frames]
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def spread_if_undersplit(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when a scan yields fewer input splits than
    the cluster has cores (a large file written as one row group cannot be split
    by the reader). Validation and keying are per-row CPU work; without this they
    would run in one task. Inputs of many files already have enough splits and
    are left alone, so no shuffle is added at scale."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_raw_trips(
    spark: SparkSession,
    current_path: str | list[str] | None,
    legacy_path: str | list[str] | None = None,
    current_schema: T.StructType = RAW_TRIP_SCHEMA,
    legacy_schema: T.StructType = LEGACY_TRIP_SCHEMA,
) -> DataFrame:
    """All raw trip rows of the current and the older layout as one relation in the
    canonical raw layout (20 columns, ``source_file`` last)."""
    frames = []
    if current_path is not None:
        frames.append(read_drop(spark, current_path, current_schema))
    if legacy_path is not None:
        frames.append(read_drop(spark, legacy_path, legacy_schema))
    if not frames:
        raise ValueError("no trip source given")
    return spread_if_undersplit(union_layouts(frames))
