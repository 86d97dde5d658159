"""Quality rules as a ledger: every rule is evaluated once per document, its result is
one bit beside the measurements, and policies are masks over those bits. A new policy,
or the effect of leaving a rule out, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import read_table

SEPARATORS = " \t\n\u000b\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _rules() -> dict[str, Column]:
    """Each rule's condition for failure. The order fixes the bits; append only."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_short": words < 50,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": 100 * F.col("n_symbols") > 15 * words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "capitals": 100 * F.col("n_capitals") > 40 * chars,
        "word_length": (chars > 15 * words) | (chars < 2 * words),
    }


# Rules that reject a document, by policy version. Published versions don't change.
POLICIES = {
    "base": ("too_short", "repeated_phrases"),
    "2024-1": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "capitals", "word_length"),
}
CURRENT_POLICY = "2024-1"


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(_rules()) if rule in POLICIES[policy])


def _only(text: Column, kind: str) -> Column:
    """How many characters of a kind (the inside of a character class) a text has."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")


def _measure(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` and the measurements of each text; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    core = F.trim(text, F.lit(SEPARATORS))
    words = F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        row.alias("row"),
        words.alias("words"),
        lines.alias("lines"),
        (F.length(text) - _only(text, r"\x20\x09-\x0D")).cast("long").alias("word_chars"),
        _only(text, "#*$%&|<>").alias("n_symbols"),
        _only(text, r"\p{Lu}").alias("n_capitals"),
    )
    # hashes of all three-word windows, sorted, so that equal windows are neighbours
    window = F.zip_with(
        F.arrays_zip("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))),
        F.slice("words", 3, F.greatest(F.size("words"), F.lit(1))),
        lambda pair, third: F.when(third.isNotNull(), F.xxhash64(pair, third)),
    )
    placed = F.transform(window, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    hashed = counted.withColumn("windows", F.sort_array(F.filter(placed, lambda w: w["hash"].isNotNull())))
    same = F.zip_with(
        "windows",
        F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
    )
    repeated = hashed.withColumn("repeated", F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda p: p.isNotNull())))))
    # a window covers three words, or fewer where the next one begins before its end
    covered = F.zip_with(
        "repeated",
        F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(1))),
        lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))),
    )
    return repeated.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
    )


def _failures() -> Column:
    bits = [F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(_rules().values())]
    return sum(bits[1:], bits[0]).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, every measurement and the failure bits of each document."""
    return _measure(docs, F.struct("doc_id")).select("row.doc_id", *MEASURES, _failures().alias("failures"))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger_rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many it alone
    rejects, which is what leaving it out would bring back."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    patterns = ledger_rows.groupBy(failed.alias("failed")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, name in enumerate(_rules()) if name in POLICIES[policy]]
    each = patterns.select(F.explode(F.array(*rules)).alias("r"), "failed", "count")
    return each.groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_by_this"),
    )


def keep_good(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    # a filter on the numbered rows stays above the measurements; pushed below them, it
    # would repeat each one wherever a rule mentions it
    judged = _measure(docs, F.struct("*")).select("row", _failures().alias("failures"), F.monotonically_increasing_id().alias("number"))
    return judged.where(passes(policy) & (F.col("number") >= 0)).select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document."""
    rows = ledger(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures",
    )
