"""Every kind of data check on tables with known defects, by both ways of running them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meterline.functions.keys import packed_text, unpacked_text
from meterline.operators.checks import Check, offending_values, results_of, run_checks

SUITE = {
    "trips": [
        Check("not_null", ("id",)),
        Check("unique", ("id",)),
        Check("accepted_values", ("code",), values=(1, 2), severity="warn"),
        Check("expression", ("fare",), predicate="fare >= 0"),
        Check("relationships", ("zone",), parent="zones", parent_column="id"),
        Check("unique_combination", ("zone", "code")),
    ],
    "zones": [Check("unique", ("id",)), Check("not_null", ("id",))],
}
FAILURES = {
    ("trips", "not_null:id"): (1, "error"),
    ("trips", "unique:id"): (2, "error"),
    ("trips", "accepted_values:code"): (2, "warn"),
    ("trips", "expression:fare"): (3, "error"),
    ("trips", "relationships:zone"): (2, "error"),
    ("trips", "unique_combination:zone,code"): (1, "error"),
    ("zones", "unique:id"): (0, "pass"),
    ("zones", "not_null:id"): (0, "pass"),
}


def _relations(spark):
    trips = [
        ("a", 1, 4.0, 1),
        ("a", 1, -1.5, 1),
        ("b", 7, -1.5, 9),
        ("b", 8, -2.0, 9),
        ("A", None, None, None),
        (None, 7, 0.0, None),
    ]
    return {
        "trips": spark.createDataFrame(trips, "id string, code int, fare double, zone int"),
        "zones": spark.createDataFrame([(1,), (2,)], "id int"),
    }


def test_single_checks_give_exact_counts(spark):
    relations = _relations(spark)
    got = {}
    for name, checks in SUITE.items():
        for r in run_checks(name, relations[name], checks, relations).collect():
            got[r.relation, r.check] = (r.failures, r.status)
    assert got == FAILURES


def test_one_pass_gives_the_same_counts_and_the_values(spark):
    offenders = offending_values(_relations(spark), SUITE)
    got = {(r.relation, r.check): (r.failures, r.status) for r in results_of(offenders, SUITE).collect()}
    assert got == FAILURES
    assert {(r.check, r.value, r.rows, r.status) for r in offenders.collect()} == {
        ("not_null:id", None, 1, "error"),
        ("unique:id", "a", 2, "error"),
        ("unique:id", "b", 2, "error"),
        ("accepted_values:code", "7", 2, "warn"),
        ("accepted_values:code", "8", 1, "warn"),
        ("expression:fare", "-1.5", 2, "error"),
        ("expression:fare", "-2.0", 1, "error"),
        ("relationships:zone", "9", 2, "error"),
        ("unique_combination:zone,code", "1|1", 2, "error"),
    }


def test_uniqueness_is_checked_on_its_own_column(spark, scratch):
    relations = _relations(spark)
    path = os.path.join(scratch, "trips")
    relations["trips"].write.parquet(path)
    offenders = offending_values(relations | {"trips": spark.read.parquet(path)}, SUITE)
    assert offenders.count() == 9
    assert "ReadSchema: struct<id:string>" in offenders._jdf.queryExecution().executedPlan().toString()


def test_packed_text_is_short_for_keys_and_keeps_every_text(spark):
    key = "00ff" * 8
    texts = [key, key.upper(), key + "\n", key[:31], "", "\x00", "\x01a", "Zoë", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("packed", packed_text(F.col("text")))
    rows = df.select("text", "packed", unpacked_text(F.col("packed")).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({bytes(r.packed) for r in rows if r.packed is not None}) == len(texts) - 1
    assert len(rows[0].packed) == 17
