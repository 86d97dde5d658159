"""How probable each text is to a language model learned from the corpus.

The model predicts a text byte by byte from up to ``ORDER`` bytes before it (prediction by
partial matching). A context that has followed by other bytes only escapes to the next
shorter one, with a probability estimated from the number of different bytes seen there,
and bytes that the longer context has ruled out no longer count. The trie of contexts is a
table of byte strings with their counts. It grows with the corpus and stays distributed:
tasks that hold the same three nearest bytes work out the probability of every string that
occurs. The most frequent strings are sent to all tasks, so that most of a text is scored
where it lies, and the rare rest is looked up by a join.

Beside it stands a plain unigram model of words, for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import texts
from meterline.llm.tables import read_table, stored

ORDER = 5
# Strings and words sent to every task: bounds memory, not results.
FREQUENT_STRINGS, FREQUENT_WORDS = 1 << 20, 1 << 18
# Distinct words that a task counts before it passes them on, and strings worked out at once.
COUNTED, WORKED_OUT = 500_000, 1_000_000

_LOWER = bytes(range(256)).lower()
_START = bytes(ORDER)
_TRAINED = np.uint64(1 << 8 * (ORDER + 1))  # marks strings of training texts
_NEAREST = 0xFFFFFF  # a string's last byte and the two before it


def _words(text: bytes | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, and the end, an empty word."""
    return [*(text or b"").translate(_LOWER).split(), b""]


def _strings(tokens: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts with the ORDER bytes before it, as one number, and the text
    that each belongs to. A word is closed by a space. Long texts come in several parts."""
    parts, owners, size = [], [], 0

    def numbers() -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        codes = data[ORDER:].copy()
        for back in range(1, ORDER + 1):
            codes |= data[ORDER - back : len(data) - back] << np.uint64(8 * back)
        lengths = np.array([len(p) for p in parts])
        inside = np.ones(len(codes), bool)
        for gap in np.cumsum(lengths[:-1]) - ORDER:
            inside[gap : gap + ORDER] = False
        return codes[inside], np.repeat(owners, lengths - ORDER)

    for owner, words in enumerate(tokens):
        text = b" ".join(words) + b" "
        for lo in range(0, len(text), texts.BLOCK_BYTES):
            before = text[lo - ORDER : lo] if lo else _START
            parts.append(before + text[lo : lo + texts.BLOCK_BYTES])
            owners.append(owner)
            size += len(parts[-1])
            if size >= texts.BLOCK_BYTES:
                yield numbers()
                parts, owners, size = [], [], 0
    if parts:
        yield numbers()


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        trained = np.array(batch.column("trained").to_pylist(), bool)
        tokens = [_words(t) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        for codes, owners in _strings(tokens):
            found, n = np.unique(codes | trained[owners] * _TRAINED, return_counts=True)
            marked = found >= _TRAINED
            columns = [(found & (_TRAINED - np.uint64(1))).astype(np.int64), n, np.where(marked, n, 0)]
            yield pa.record_batch(columns, names=["string", "seen", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for trained, found in counts.items():
            n = np.fromiter(found.values(), np.int64, len(found))
            yield pa.record_batch([pa.array(list(found), pa.binary()), n, n * trained], names=["word", "seen", "n"])
            found.clear()

    for batch in batches:
        for text, trained in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("trained").to_pylist(), strict=True):
            counts[trained].update(_words(text))
        if sum(map(len, counts.values())) > COUNTED:
            yield from flush()
    yield from flush()


class _Level:
    """Contexts of one length: their counts by next byte, and for each context its total,
    the number of different next bytes, and how often these follow the next shorter one."""

    def __init__(self, strings: np.ndarray, n: np.ndarray, length: int, shorter: _Level | None):
        self.mask = (1 << 8 * (length + 1)) - 1
        self.strings, inverse = np.unique(strings & self.mask, return_inverse=True)
        self.n = np.bincount(inverse, n, len(self.strings))
        self.contexts, begin = np.unique(self.strings >> 8, return_index=True)
        shadow = shorter.count(self.strings) if shorter else np.zeros(len(self.n))
        self.facts = np.stack([np.add.reduceat(x, begin) if len(begin) else x for x in (self.n, np.ones(len(self.n)), shadow)])

    def count(self, strings: np.ndarray) -> np.ndarray:
        return _find(self.strings, self.n, strings & self.mask)

    def about(self, strings: np.ndarray) -> np.ndarray:
        return np.stack([_find(self.contexts, fact, (strings & self.mask) >> 8) for fact in self.facts])


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, 0 for those that aren't there."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def short_levels(strings: np.ndarray, n: np.ndarray) -> list[_Level]:
    """Contexts of none, one and two bytes, from the counts of all training strings."""
    levels: list[_Level] = []
    for length in range(3):
        levels.append(_Level(strings, n, length, levels[-1] if levels else None))
    return levels


def log_probabilities(strings: np.ndarray, n: np.ndarray, short: list[_Level]) -> np.ndarray:
    """log10 of the probability of each string's last byte after the bytes before it.
    ``strings`` must hold all training strings (n > 0) that share their three nearest bytes
    of context with one of them."""
    levels = list(short)
    for length in range(3, ORDER + 1):
        levels.append(_Level(strings[n > 0], n[n > 0], length, levels[-1]))
    result = np.zeros(len(strings))
    unresolved = np.ones(len(strings), bool)
    hidden = hidden_kinds = np.zeros(len(strings))
    for level in reversed(levels):
        count, (total, kinds, shadow) = level.count(strings), level.about(strings)
        # each different byte gives up half a count to the escape
        weight = total - hidden
        share = np.where(count > 0, count - 0.5, (kinds - hidden_kinds) / 2)
        told = unresolved & (weight > 0)
        result[told] += np.log10(share[told] / weight[told])
        unresolved &= count == 0
        hidden, hidden_kinds = shadow, kinds
    result[unresolved] -= np.log10(256 - hidden_kinds[unresolved])
    return result


def _work_out(short) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Probabilities for strings sorted by their nearest bytes of context."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table: np.ndarray) -> pa.RecordBatch:
            result = log_probabilities(table[0], table[2], short.value)
            return pa.record_batch([table[0], table[1], result], names=["string", "seen", "score"])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.stack([batch.column(c).to_numpy() for c in ("string", "seen", "n")])])
            nearest = held[0] >> 8 & _NEAREST
            whole = int(np.searchsorted(nearest, nearest[-1])) if len(nearest) else 0
            if whole >= WORKED_OUT:
                yield done(held[:, :whole])
                held = held[:, whole:]
        if held.size:
            yield done(held)

    return emit


def _frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows seen most often, at most ``limit`` of them. Counts are grouped by size, about
    sixteen groups for each doubling, and whole groups are taken."""
    size = F.floor(F.log2("seen") * 16).cast("int")
    least, rows = 1 << 30, 0
    for group, n in sorted(counts.groupBy(size).count().collect(), reverse=True):
        rows += n
        if rows > limit:
            break
        least = group
    return counts.where(size >= least)


def _score(strings, words, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of texts as far as frequent strings and words go, and the rare rest."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = strings.value
        log10 = dict(zip(*words.value, strict=True))
        for batch in texts.chunks(batches):
            tokens = [_words(t) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            out = {"n_tokens": [], "n_known": [], "base_score": [], "rare_words": []}
            for row in tokens:
                found = np.array([log10.get(w, np.nan) for w in row])
                rare = np.isnan(found)
                out["n_tokens"].append(len(row))
                out["n_known"].append(int((found > least).sum()))
                out["base_score"].append(float(found[~rare].sum()))
                out["rare_words"].append([row[i] for i in np.flatnonzero(rare)])
            score, rare_strings = np.zeros(len(tokens)), [[] for _ in tokens]
            for codes, owners in _strings(tokens):
                codes = codes.astype(np.int64)
                found = _find(known, values, codes)
                score += np.bincount(owners, found, len(tokens))
                for i in np.flatnonzero(found == 0):  # every probability is below 1
                    rare_strings[owners[i]].append(codes[i])
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            columns |= {
                "n_tokens": pa.array(out["n_tokens"], pa.int64()),
                "n_known": pa.array(out["n_known"], pa.int64()),
                "base_score": pa.array(out["base_score"], pa.float64()),
                "score": pa.array(score),
                "rare_words": pa.array(out["rare_words"], pa.list_(pa.binary())),
                "rare_strings": pa.array(rare_strings, pa.list_(pa.int64())),
            }
            yield pa.record_batch(columns)

    return emit


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row for each document: doc_id, n_tokens (words and the end), n_known (tokens that
    training texts have), train_tokens (tokens of all training texts), base_score (log10
    probability by single words) and score (log10 probability by the language model).

    The model learns from the documents for which ``training`` is true. A null text is an
    empty one and has just the end; repeated documents count and are returned each time."""
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("trained"))

    counted = marked.select("text", "trained").mapInArrow(_count_words, "word binary, seen long, n long")
    words = stored(counted.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n")), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    log10 = F.log10((F.col("n") + 1) / F.lit(float(total + kinds + 1)))
    least = float(np.log10(1 / (total + kinds + 1)) + 1e-9)

    counted = marked.select("text", "trained").mapInArrow(_count_strings, "string long, seen long, n long")
    counts = stored(counted.groupBy("string").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n")), "string-counts")
    # at most 2^24 strings of three bytes exist
    near = counts.where("n > 0").groupBy(F.col("string").bitwiseAND(_NEAREST).alias("string")).agg(F.sum("n").alias("n")).toArrow()
    short = spark.sparkContext.broadcast(short_levels(near["string"].to_numpy(), near["n"].to_numpy()))
    context = F.shiftright("string", 8).bitwiseAND(_NEAREST)
    placed = counts.repartition(context).sortWithinPartitions(context)
    strings = stored(placed.mapInArrow(_work_out(short), "string long, seen long, score double"), "string-scores")

    often = _frequent(strings, FREQUENT_STRINGS).select("string", "score").orderBy("string").toArrow()
    often_words = _frequent(words, FREQUENT_WORDS).select("word", log10.alias("score")).toArrow()
    emit = _score(
        spark.sparkContext.broadcast((often["string"].to_numpy(), often["score"].to_numpy())),
        spark.sparkContext.broadcast((often_words["word"].to_pylist(), often_words["score"].to_pylist())),
        least,
    )
    kept = "n_tokens long, n_known long, base_score double, score double"
    partial = docs.select("doc_id", "text").mapInArrow(
        emit, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kept}, rare_words array<binary>, rare_strings array<long>"
    )
    partial = stored(partial.withColumn("row", F.monotonically_increasing_id()), "partial-scores")

    rare_words = partial.select("row", F.explode("rare_words").alias("word")).join(words, "word")
    rare_words = rare_words.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(log10).alias("more_base"))
    rare_strings = partial.select("row", F.explode("rare_strings").alias("string")).join(strings, "string")
    rare_strings = rare_strings.groupBy("row").agg(F.sum("score").alias("more_score"))
    whole = partial.join(rare_words, "row", "left").join(rare_strings, "row", "left")

    def plus(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return whole.select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"),
        plus("score", "more_score"),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents. One in seven, chosen by a checksum of its id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
