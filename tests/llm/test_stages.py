"""Every filtering step of the corpus pipeline on rows that real tables also hold."""

from __future__ import annotations

import pytest

from meterline.llm import line_dedup, near_dedup, quality_rules, substring_dedup

STEPS = [quality_rules.keep_good, line_dedup.drop_lines, near_dedup.drop_near_copies, substring_dedup.drop_passages]


@pytest.mark.parametrize("step", STEPS, ids=lambda f: f.__name__)
def test_odd_columns_and_rows(spark, step):
    """The texts are made up: a repeated row, nulls, a blank and one text over 1 MB."""
    words = " ".join(f"w{i % 977}x{i}" for i in range(130_000))
    rows = [(1, words, "a", "b", 1), (2, "one two three", "a", None, 2), (2, "one two three", "a", None, 2), (None, None, None, "c", None), (3, " \n", "", "d", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `content-type` string, `meta.lang` string, row int")
    kept = step(docs)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert (1, "a", "b", 1) in [(r[0], *r[2:]) for r in found] and len(found) <= len(rows)
    assert step(docs.limit(0)).count() == 0
