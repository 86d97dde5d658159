"""Folders of drops in any mix of layouts. A drop's layout is learned from its files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.sources.sinks import list_children
from meterline.sources.trips import union_layouts


def find_drops(spark: SparkSession, folder: str) -> list[str]:
    """Every drop below ``folder``: a single file, or a folder of part files."""
    children = [c for c in list_children(spark, folder) if not c.startswith((".", "_"))]
    if any(c.startswith("part-") for c in children):
        return [folder]
    drops = []
    for child in sorted(children):
        path = os.path.join(folder, child)
        inner = list_children(spark, path)
        drops += [path] if inner == [child] else find_drops(spark, path)
    return drops


def drops_by_layout(spark: SparkSession, folder: str) -> list[tuple[T.StructType, list[str]]]:
    """The drops below ``folder`` grouped by their stored schema, which is read from one
    file of each. There are few layouts, however many drops there are."""
    layouts: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in find_drops(spark, folder):
        schema = spark.read.parquet(path).schema
        layouts.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(layouts.values())


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of all drops below ``folder`` in the canonical raw layout: columns match by
    name, ignoring case and order; numbers keep their value; a missing column is NULL and
    an unknown one is left out. Each layout is one scan. Without a ``source_file`` column,
    a row's file is the one that it was read from."""
    frames = []
    for schema, paths in drops_by_layout(spark, folder):
        df = spark.read.schema(schema).parquet(*paths)
        if "source_file" not in {name.lower() for name in schema.fieldNames()}:
            df = df.withColumn("source_file", F.col("_metadata.file_path"))
        frames.append(df)
    if not frames:
        raise ValueError(f"no drops below {folder}")
    return union_layouts(frames)
