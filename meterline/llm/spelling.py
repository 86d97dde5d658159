"""Groups of spelling variants: which frequent word a rare one is a slip of.

Words are found to be near, one inserted, deleted or replaced character apart, through
their rotations. A word is closed by a terminator and turned until the edited character
comes last: ``recieve`` gives ``eve$reci``. All words that differ there have a rotation
that begins with the same characters, and the word without that character has those alone.
So near words lie together once the rotations are sorted, and a scan over each such range
finds every word's neighbours. A range holds at most one word for each letter of the
alphabet, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import stored

TERMINATOR = "$"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """doc_id and run: every unbroken run of Latin letters in the texts with at least
    ``min_length`` of them, A to Z in lower case. A null text has none."""
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = F.filter(F.split(lowered, "[^a-zÀ-ÿ]+"), lambda run: F.char_length(run) >= min_length)
    return docs.select("doc_id", F.explode(runs).alias("run"))


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of all words: ``start`` is the rotation without its last character and
    ``edited`` that character, and once more whole, with nothing edited.

    A deletion within a run of equal characters gives the same word at each of them; it
    counts for the first one (``distinct_cut``)."""
    n, word = F.char_length("word"), F.col("word")

    def cut(i: Column) -> Column:
        letter = F.substring(word, i, F.lit(1))
        return F.struct(
            F.concat(F.substring(word, i + 1, n), F.lit(TERMINATOR), F.substring(word, F.lit(1), i - 1)).alias("start"),
            letter.alias("edited"),
            ((i == 1) | (letter != F.substring(word, i - 1, F.lit(1)))).alias("distinct_cut"),
        )

    def whole(i: Column) -> Column:
        return F.struct(
            F.concat(F.substring(word, i, n), F.lit(TERMINATOR), F.substring(word, F.lit(1), i - 1)).alias("start"),
            F.lit("").alias("edited"),
            F.lit(True).alias("distinct_cut"),
        )

    turned = F.concat(F.transform(F.sequence(F.lit(1), n), cut), F.transform(F.sequence(F.lit(1), n + 1), whole))
    return words.select(F.explode(turned).alias("r"), "n").select("r.*", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) that has near words: n_near, their
    number, and best, the one with the largest n (ties: the smallest)."""
    entry = F.struct("n", "edited", "distinct_cut")
    ranges = _rotations(words).groupBy("start").agg(F.collect_list(entry).alias("range")).where(F.size("range") > 1)

    def spelled(e: Column) -> Column:
        return F.concat(F.substring_index("start", TERMINATOR, -1), e["edited"], F.substring_index("start", TERMINATOR, 1))

    def near(a: Column, b: Column) -> Column:
        replaced = (a["edited"] != "") & (b["edited"] != "")
        return (a["edited"] != b["edited"]) & (replaced | (a["distinct_cut"] & b["distinct_cut"]))

    scanned = ranges.select("start", "range", F.explode("range").alias("own"))
    others = F.filter("range", lambda e: near(F.col("own"), e))
    found = scanned.select(
        spelled(F.col("own")).alias("word"),
        F.size(others).alias("near"),
        F.array_min(F.transform(others, lambda e: F.struct((-e["n"]).alias("less"), spelled(e).alias("word")))).alias("best"),
    ).where("near > 0")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.less")).alias("n")).alias("best"))


def spelling_forms(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """Each distinct ``word`` of the occurrences with its count ``n``, its number of near
    words, the form it is probably a slip of, that form's count, and the root at which
    following the forms ends.

    Words of fewer than ``min_length`` characters or ``min_count`` occurrences, null words
    and words with the terminator are left out. A form occurs at least ``dominance`` times as
    often as the word. Counts therefore grow by that factor from form to form, which bounds
    the steps to a root: with the default, six where no word occurs 20 million times."""
    usable = (F.char_length("word") >= min_length) & ~F.contains("word", F.lit(TERMINATOR))
    counted = occurrences.where(usable).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    words = stored(counted, "words")
    best = words.join(near_words(words), "word", "left")
    form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    forms = stored(
        best.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form")), "forms"
    )
    links = forms.where("form is not null").select(F.col("word").alias("_from"), F.col("form.word").alias("_to"))
    out = forms.select("word", "form.word", "n", "n_near", "form.n").toDF("word", "form", "n", "n_near", "form_n")
    out = out.withColumn("root", F.coalesce("form", "word"))
    reach = words.agg(F.max("n")).first()[0] or 0
    steps, count = 0, min_count * dominance
    while count * dominance <= reach:
        steps, count = steps + 1, count * dominance
    for _ in range(steps):
        out = out.join(links, out["root"] == links["_from"], "left").withColumn("root", F.coalesce("_to", "root")).drop("_from", "_to")
    return out.select("word", "form", "root", "n", "n_near", "form_n")
