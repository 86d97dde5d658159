"""Cheapest repairs that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or has at most one system turn followed by pairs of
a user and an assistant turn. What a repair costs depends only on the sequence of roles
and faults, so each conversation becomes a short signature, and all signatures form one
automaton that is built from their ends: conversations that end alike share its nodes.
For every node and every state of the grammar, the cheapest way to the end is worked out
once. Sorting the reversed signatures brings those that share nodes together, so a task
keeps just the nodes of one signature, and a signature that very many conversations have
can be spread over tasks without being worked out anew for each of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

# States of the grammar: nothing yet, or the role of the turn before.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER_KEEP = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# One symbol for each turn: the role's initial (x: another role), upper case if the text
# is truncated; a turn that has to go is "d".
_MUST_GO = "d"

Node = tuple[tuple[int, str], ...]
_EDITS = (
    T.StructType()
    .add("cost", T.LongType())
    .add("audit", T.StringType())
    .add("source", T.ArrayType(T.IntegerType()))
    .add("role", T.ArrayType(T.StringType()))
)


def _with_inserts(costs: list[dict[str, int]]) -> Node:
    """The cheapest edit for each state, first in the alphabet if several are, once
    inserted turns may come first. Two inserts reach every state worth reaching."""
    least = [min(options.values(), default=1 << 60) for options in costs]
    for _ in range(2):
        least = [min(cost, INSERT_COST + least[_NEXT[state]]) for state, cost in enumerate(least)]
    for state, options in enumerate(costs):
        options[INSERT] = INSERT_COST + least[_NEXT[state]]
    return tuple((least[s], min(e for e, cost in options.items() if cost == least[s])) for s, options in enumerate(costs))


# Behind the last turn a conversation may end if it is empty or an assistant spoke last.
_END = _with_inserts([{"": 0}, {}, {}, {"": 0}])


def _before(symbol: str, rest: Node) -> Node:
    """The node of a signature that has one more turn in front of ``rest``."""
    costs = []
    for state in range(4):
        options = {DELETE: DELETE_COST + rest[state][0]}
        if symbol != _MUST_GO:
            flaw = TRUNCATED_COST if symbol.isupper() else 0
            kept = _AFTER_KEEP[state].get(symbol.lower())
            if kept is not None:
                options[KEEP] = flaw + rest[kept][0]
            options[REROLE] = REROLE_COST + flaw + rest[_NEXT[state]][0]
        costs.append(options)
    return _with_inserts(costs)


def _edits(nodes: list[Node], signature: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and audit of the cheapest repair, and for each turn that it leaves the number
    of the turn it came from (-1: inserted) and its new role (None: its own)."""
    left, state = len(nodes) - 1, NOTHING
    audit, source, role = [], [], []
    while edit := nodes[left][state][1]:
        audit.append(edit)
        if edit != DELETE:
            kept = edit == KEEP
            state = _AFTER_KEEP[state][signature[left - 1].lower()] if kept else _NEXT[state]
            source.append(-1 if edit == INSERT else len(nodes) - 1 - left)
            role.append(None if kept else _ROLES[state])
        left -= edit != INSERT
    return nodes[-1][NOTHING][0], "".join(audit), source, role


@F.pandas_udf(_EDITS)
def cheapest_edits(signatures: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Repairs for reversed signatures. ``nodes[k]`` belongs to the last k turns; the nodes
    that a signature shares with the one before it are kept."""
    nodes, before, found = [_END], "", _edits([_END], "")
    for batch in signatures:
        out = []
        for signature in batch:
            if signature != before:
                shared = len(os.path.commonprefix([before, signature]))
                del nodes[shared + 1 :]
                for symbol in signature[shared:]:
                    nodes.append(_before(symbol, nodes[-1]))
                before, found = signature, _edits(nodes, signature)
            out.append(found)
        yield pd.DataFrame(out, columns=["cost", "audit", "source", "role"])


def _initial(role: Column) -> Column:
    return F.substring(F.coalesce(role, F.lit("")), 1, 1)


def _diagnosed(turns: DataFrame) -> DataFrame:
    """Turns with their first fault: blank, duplicate, truncated or none."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    seen = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    return seen.withColumn(
        "fault",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("none"),
    )


def _symbol(turn: Column) -> Column:
    initial = _initial(turn["role"])
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    must_go = turn["fault"].isin("blank", "duplicate")
    return F.when(must_go, _MUST_GO).when(turn["fault"] == "truncated", F.upper(role)).otherwise(role)


def _count(fault: str) -> Column:
    return F.size(F.filter("rows", lambda t: t["fault"] == fault)).cast("long")


def repair(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and its cheapest repair: conv_id; gaps (turn numbers
    missing between the first and the last); blank, duplicate, truncated (turns by their
    first fault); illegal (neighbours whose roles may not follow each other); cost; audit
    (one letter for each edit); turns (the repaired role and text pairs).

    Turns are taken in the order of ``turn`` (null first), then role and text. Null roles and
    texts are empty ones, repeated rows are duplicates, turns without a conv_id form one
    conversation, and further columns are ignored."""
    turn = F.struct("turn", "role", "text", "copy", "fault")
    whole = _diagnosed(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    numbers = F.array_compact(F.transform("rows", lambda t: t["turn"]))
    pairs = F.transform("rows", lambda t, i: F.when(i > 0, F.concat(_initial(F.get("rows", i - 1)["role"]), _initial(t["role"]))))
    signed = whole.select(
        "conv_id",
        "rows",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"),
        *[_count(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join(F.reverse(F.transform("rows", _symbol)), "").alias("signature"),
    )
    placed = signed.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature")
    edited = placed.withColumn("edits", cheapest_edits("signature"))
    repaired = F.transform(
        F.arrays_zip("edits.source", "edits.role"),
        lambda e: F.struct(
            F.coalesce(e["role"], F.get("rows", e["source"])["role"]).alias("role"),
            F.coalesce(F.get("rows", e["source"])["text"], F.lit("")).alias("text"),
        ),
    )
    return edited.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit", repaired.alias("turns")
    )
