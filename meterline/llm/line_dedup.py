"""Removal of lines, and of runs of lines, that occur earlier in the corpus.

Documents are sequences of lines, and their suffixes are ranked in a suffix array by
prefix doubling: first by ``min_lines`` lines, then by twice as many, until no two
suffixes that go on have the same rank. Suffixes with the same rank after a doubling
are an interval of the array with a common prefix of that length; its first suffix in
document order stays and the runs at the others go. By default one line is a run, so a
repeated line goes whatever lines are next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tables import read_table, stored, text_key

MIN_LINES = 1


def _lines() -> Column:
    """The lines of a text that have a word; a null text has none."""
    return F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _after(names: Column, ahead: int) -> Column:
    """The names from the one ``ahead`` places on."""
    return F.slice(names, ahead + 1, F.greatest(F.size(names), F.lit(1)))


def _joined(names: Column, ahead: int) -> Column:
    """Names of longer runs from each name and the one ``ahead`` places on, if any."""
    return F.zip_with(names, _after(names, ahead), lambda a, b: F.xxhash64(a, b))


def named_suffixes(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Every suffix of every document: ``doc``, ``start``, the lines ``left`` from there,
    a name of the first ``min_lines`` of them, and the name of what follows these."""
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"))
    rows = docs.select(doc.alias("doc"), F.transform(_lines(), lambda line: F.xxhash64(line)).alias("names")).dropDuplicates(["doc"])
    size = 1
    while size * 2 <= min_lines:
        rows, size = rows.withColumn("names", _joined(F.col("names"), size)), size * 2
    if size < min_lines:
        rows = rows.withColumn("names", _joined(F.col("names"), min_lines - size))
    both = F.zip_with("names", _after(F.col("names"), min_lines), lambda a, b: F.struct(a.alias("name"), b.alias("following")))
    found = rows.select("doc", F.size("names").alias("n"), F.posexplode(both).alias("start", "at"))
    return found.select("doc", "start", (F.col("n") - F.col("start")).alias("left"), "at.name", "at.following")


def suffix_array(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The suffixes that share their first ``min_lines`` lines with another: ``doc``,
    ``start``, the lines ``left``, their ``rank`` and how many lines were ``copied``.

    Ordered by rank, suffixes stand next to those that they share most lines with; equal
    ones have equal ranks. A rank gets one more number at each doubling, so that settled
    suffixes keep theirs and only the others are sorted again. ``copied`` is the longest
    run, doubled from ``min_lines``, that starts there and earlier too (0: none). What
    follows a shared run is ranked as well, also where no other suffix starts so."""
    place = F.struct("doc", "start")
    suffixes = stored(named_suffixes(docs, min_lines), "line-suffixes")
    groups = suffixes.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    shared = stored(suffixes.join(groups, "name").withColumn("later", place != F.col("first")).drop("first", "copies"), "line-shared")
    following = shared.where("following is not null").select(
        "doc", (F.col("start") + min_lines).alias("start"), (F.col("left") - min_lines).alias("left"), F.array("following").alias("rank")
    )
    single = following.join(shared, ["doc", "start"], "left_anti").withColumns({"copied": F.lit(0), "tied": F.lit(False)})
    ranks = shared.select(
        "doc",
        "start",
        "left",
        F.array("name").alias("rank"),
        F.when(F.col("later") & (F.col("left") >= min_lines), min_lines).otherwise(0).alias("copied"),
        (F.col("left") > min_lines).alias("tied"),
    )
    ranks = latest = stored(ranks.unionByName(single), "line-ranks")
    size = min_lines
    while not latest.where("tied").isEmpty():
        latest = _doubled(latest.where("tied"), ranks, size)
        ranks, size = ranks.where("not tied").unionByName(latest), size * 2
    return ranks.drop("tied")


def _doubled(tied: DataFrame, ranks: DataFrame, size: int) -> DataFrame:
    """The tied suffixes ranked by their first ``2 * size`` lines, from all ranks by the
    first ``size``. A tied suffix goes on after these, so what follows has a rank."""
    place = F.struct("doc", "start")
    ahead = ranks.select("doc", (F.col("start") - size).alias("start"), F.col("rank").alias("next"))
    pairs = stored(tied.join(ahead, ["doc", "start"]), "line-pairs")
    groups = pairs.groupBy("rank", "next").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    # the ids rise with the sorted rows, over all partitions
    ordered = stored(groups.orderBy("rank", "next").withColumn("number", F.monotonically_increasing_id()), "line-order")
    ranked = pairs.join(ordered, ["rank", "next"]).select(
        "doc",
        "start",
        "left",
        F.concat("rank", F.array("number")).alias("rank"),
        F.when(place != F.col("first"), F.least(F.lit(2 * size), "left")).otherwise(F.col("copied")).alias("copied"),
        ((F.col("copies") > 1) & (F.col("left") > 2 * size)).alias("tied"),
    )
    return stored(ranked, "line-ranks")


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The places of the lines to delete in each document, by its doc_id and text_key."""
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    runs = suffix_array(docs, min_lines).where("copied > 0").withColumn("end", F.col("start") + F.col("copied"))
    # a run counts from where the runs before it end, so that no line is listed twice
    parts = runs.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")
    return parts.groupBy(F.col("doc").alias("key")).agg(F.flatten(F.collect_list(F.expr("sequence(start, end - 1)"))).alias("deleted"))


def _with_deleted(docs: DataFrame, row: Column, min_lines: int) -> DataFrame:
    """Each document's ``row``, its line count, how many go, and the text of the rest."""
    whole = docs.select(
        row.alias("row"), _lines().alias("lines"), F.struct(F.col("doc_id").cast("long"), text_key().alias("text_key")).alias("key")
    )
    deleted = repeated_lines(docs, min_lines)
    joined = whole.join(deleted, whole["key"].eqNullSafe(deleted["key"]), "left").select("row", "lines", "deleted")
    places = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1)).otherwise(F.array().cast("array<int>"))
    left = F.array_except(places, F.coalesce("deleted", F.array().cast("array<int>")))
    return joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("deleted"), F.lit(0)).cast("long").alias("n_removed"),
        F.concat_ws("\n", F.transform(left, lambda at: F.col("lines")[at])).alias("kept"),
    )


def deduplicated(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """doc_id, n_lines, n_removed and the remaining text of every document.

    Lines without a word don't count and aren't returned. Documents without an id come
    first; rows with the same id and text are one document and don't repeat each other."""
    out = _with_deleted(docs, F.struct("doc_id"), min_lines)
    return out.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def drop_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The documents, all columns kept, without repeated runs of lines; ``n_chars``
    (where present) follows the text. A document that loses nothing keeps its text as
    it was; one that loses every line goes."""
    out = _with_deleted(docs, F.struct("*"), min_lines).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    values = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return out.select(*[values.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier copies, and a digest of the rest."""
    out = deduplicated(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
