"""Declarative data checks. A check returns how many violations it finds and
passes at zero.

Row-level checks on one relation (not NULL, a predicate, accepted values) are
evaluated together in one aggregate pass; set-level checks (uniqueness,
relationships) are one aggregation or anti-join each.

``offending_values`` answers the same checks for many relations together and keeps the
values behind each failure: rows that may offend are turned into (check, value) pairs,
which are counted before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.keys import key_text, packed_text, unpacked_text

@dataclass(frozen=True)
class Check:
    """One check on one relation.

    kind: ``not_null``, ``unique``, ``accepted_values``, ``expression``,
    ``relationships`` or ``unique_combination``. ``severity`` is ``error`` or
    ``warn``."""

    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    predicate: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    severity: str = "error"
    name_override: str | None = field(default=None)

    @property
    def name(self) -> str:
        return self.name_override or f"{self.kind}:{','.join(self.columns)}"


def _row_level_failures(check: Check) -> Column:
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "expression":
        return F.count_if(~F.coalesce(F.expr(check.predicate), F.lit(True)))
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*check.values), c))
    raise ValueError(check.kind)


def _set_level_failures(df: DataFrame, check: Check, parents: dict[str, DataFrame]) -> DataFrame:
    cols = list(check.columns)
    if check.kind == "unique":
        c = F.col(cols[0])
        value = packed_text(c) if isinstance(df.schema[cols[0]].dataType, T.StringType) else c
        dup = df.where(c.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return dup.agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "unique_combination":
        dup = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return dup.agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "relationships":
        parent = parents[check.parent].select(F.col(check.parent_column).alias("_parent_key")).distinct()
        child = df.select(F.col(cols[0]).alias("_child_key")).where(F.col("_child_key").isNotNull())
        orphans = child.join(parent, child["_child_key"] == parent["_parent_key"], "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(check.kind)


ROW_LEVEL = {"not_null", "expression", "accepted_values"}


def run_checks(
    relation: str, df: DataFrame, checks: list[Check], parents: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Results (relation, check, failures, status) of every check on one relation."""
    parents = parents or {}
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.kind in ROW_LEVEL]
    if row_checks:
        agg = df.agg(*[_row_level_failures(c).alias(f"c{i}") for i, c in enumerate(row_checks)])
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c.name).alias("check"),
                            F.col(f"c{i}").cast("long").alias("failures"),
                            F.lit(c.severity).alias("severity"),
                        )
                        for i, c in enumerate(row_checks)
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    for c in checks:
        if c.kind in ROW_LEVEL:
            continue
        parts.append(
            _set_level_failures(df, c, parents).select(
                F.lit(c.name).alias("check"),
                F.col("failures").cast("long").alias("failures"),
                F.lit(c.severity).alias("severity"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return out.select(F.lit(relation).alias("relation"), "check", "failures", status.alias("status"))


Suite = dict[str, list[Check]]


def _numbered(suite: Suite) -> list[tuple[str, Check]]:
    return [(relation, check) for relation, checks in suite.items() for check in checks]


def _suspect(check: Check, types: dict[str, T.DataType]) -> tuple[Column, Column]:
    """When a row may offend the check, and the value it then shows. Rows of the two
    uniqueness kinds and of relationships can only be judged once they are counted."""
    cols = [F.col(c) for c in check.columns]
    text = [key_text(F.col(c), types[c]) for c in check.columns]
    if check.kind == "not_null":
        return cols[0].isNull(), F.lit(None).cast("string")
    if check.kind == "expression":
        return cols[0].isNotNull() & ~F.coalesce(F.expr(check.predicate), F.lit(True)), text[0]
    present = F.lit(True)
    for c in cols:
        present = present & c.isNotNull()
    if check.kind == "accepted_values":
        present = present & ~cols[0].isin(*check.values)
    return present, text[0] if len(text) == 1 else F.concat_ws("|", *text)


def offending_values(relations: dict[str, DataFrame], suite: Suite) -> DataFrame:
    """Each failing check's offending values with the rows that hold them: relation,
    check, value (text), rows and status. A passing check has no row.

    The conditions on single rows are tested together, and only rows that break one become
    pairs of a check's number and a value. Uniqueness needs such a pair from every row, read
    from its own columns alone. All pairs are counted at once, map-side first, so a value held
    by most rows is one partial row per task. Ids are counted as they are stored and compared
    with their parents afterwards, as distinct values."""
    numbered = _numbered(suite)
    pairs, children, parents = [], [], []
    for relation in suite:
        df = relations[relation]
        types = {f.name: f.dataType for f in df.schema.fields}
        found = []
        for number, (owner, check) in enumerate(numbered):
            if owner != relation:
                continue
            offends, value = _suspect(check, types)
            pair = [F.lit(number).alias("number"), packed_text(value).alias("value")]
            if check.kind in ROW_LEVEL:
                found.append((offends, F.struct(*pair)))
            elif check.kind == "relationships":
                ids = df.where(offends).groupBy(check.columns[0]).agg(F.count(F.lit(1)).alias("rows"))
                children.append(ids.select(*pair, "rows"))
                parent = relations[check.parent]
                key = key_text(F.col(check.parent_column), parent.schema[check.parent_column].dataType)
                parents.append(parent.select(F.lit(number).alias("number"), packed_text(key).alias("value")))
            else:
                pairs.append(df.where(offends).select(*pair))
        if found:
            broken = df.where(reduce(or_, [offends for offends, _ in found]))
            each = F.array_compact(F.array(*[F.when(offends, pair) for offends, pair in found]))
            pairs.append(broken.select(F.explode(each).alias("p")).select("p.*"))
    needs_two = [n for n, (_, check) in enumerate(numbered) if check.kind in ("unique", "unique_combination")]
    failing = []
    if pairs:
        counted = _union(pairs).groupBy("number", "value").agg(F.count(F.lit(1)).alias("rows"))
        failing.append(counted.where((F.col("rows") > 1) | ~F.col("number").isin(needs_two)))
    if children:
        failing.append(_union(children).join(_union(parents).distinct(), ["number", "value"], "left_anti"))

    def described(texts: list[str]) -> Column:
        return F.element_at(F.array(*map(F.lit, texts)), F.col("number") + 1)

    return _union(failing).select(
        described([relation for relation, _ in numbered]).alias("relation"),
        described([check.name for _, check in numbered]).alias("check"),
        unpacked_text(F.col("value")).alias("value"),
        "rows",
        described([check.severity for _, check in numbered]).alias("status"),
    )


def results_of(offenders: DataFrame, suite: Suite) -> DataFrame:
    """Every check's result (relation, check, failures, status) from the offending
    values: their number for uniqueness and accepted values, else the rows holding them."""
    by_value = ("unique", "unique_combination", "accepted_values")
    listed = F.array(
        *[
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit(check.name).alias("check"),
                F.lit(check.severity).alias("severity"),
                F.lit(check.kind in by_value).alias("by_value"),
            )
            for relation, check in _numbered(suite)
        ]
    )
    every = offenders.sparkSession.range(1).select(F.explode(listed).alias("c")).select("c.*")
    found = offenders.groupBy("relation", "check").agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"))
    failures = F.coalesce(F.when(F.col("by_value"), F.col("values")).otherwise(F.col("rows")), F.lit(0)).cast("long")
    return every.join(found, ["relation", "check"], "left").select(
        "relation",
        "check",
        failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
