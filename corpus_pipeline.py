"""From raw documents to packed training sequences.

Rejects bad documents, removes repeated runs of lines, keeps one document of each group
of near-duplicates, removes repeated passages, and packs the rest into sequences. Each
stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm import line_dedup, near_dedup, packing, quality_rules, substring_dedup
from meterline.llm.tables import read_table, stored


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.drop_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return substring_dedup.drop_passages(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_bad_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("passage dedup", remove_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
