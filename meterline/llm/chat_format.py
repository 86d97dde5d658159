"""Chat transcripts as training text, without snapshots of the same conversation.

A chat service often logs a conversation anew after every turn, so that a log holds
each beginning of it too. A running hash over the turns names every beginning; a
conversation whose whole text is the beginning of a longer one is dropped by an
anti-join, and so are later copies of equal ones. What is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns numbered from 1 within each conversation, with two independent hashes of
    the beginning that ends there. A turn's hash covers its number, so xor keeps order."""
    rows = conversations.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("n", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = ("n", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return rows.withColumn(
        "beginning", F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), *said)).over(so_far).alias(f"h{seed}") for seed in (1, 2)])
    )


def maximal(conversations: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations to keep: none is the beginning of a
    longer one, and of equal ones the smallest conv_id stays. Turns without a conv_id
    belong to no conversation and are left out."""
    turns = _turns(conversations.where(F.col("conv_id").isNotNull()))
    turns = turns.select("conv_id", "n", "beginning", F.lead("n").over(Window.partitionBy("conv_id").orderBy("n")).isNull().alias("whole"))
    whole = turns.where("whole").groupBy("n", "beginning").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = turns.where("not whole").select("n", "beginning").distinct()
    return whole.join(inner, ["n", "beginning"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "copies")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit(TURN_END))


def render(conversations: DataFrame) -> DataFrame:
    """One training text for each maximal conversation: conv_id, n_turns, copies (equal
    conversations, itself included) and text.

    Repeated rows count once; turns with the same number are ordered by role and text.
    A null role is rendered as ``unknown``, a null text as an empty turn."""
    kept = maximal(conversations)
    rows = conversations.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    turn = F.struct("turn", "role", "text")
    joined = rows.groupBy("conv_id", "n_turns", "copies").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: _rendered(t["role"], t["text"]))
    return joined.select("conv_id", "n_turns", "copies", F.array_join(pieces, "").alias("text"))


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    return render(read_table(spark, folder, "conversations"))
