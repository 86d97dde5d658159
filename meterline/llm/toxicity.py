"""Toxicity scores from compression lengths.

Text compresses best with a dictionary of its own kind. Two zstandard dictionaries are
trained: one on ordinary text, and one that adds what sets toxic text apart. Every
window of a document is compressed with both, and the bytes that the second one saves
over a margin become features of a calibrated logistic score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import texts
from meterline.llm.tables import read_table

# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 3000
FOLDS = 5
WINDOW_WORDS = 8
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 1_000
# Length of the byte strings that are compared between the classes, how much more
# often toxic documents must have one, and in which share of them it must occur.
STRING_BYTES, TIMES_MORE, LEAST_SHARE = 5, 4, 0.01
# Saved bytes that don't count, as they also occur by chance.
MARGIN = 2


@dataclass
class Model:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _windows(text: str | None) -> list[bytes]:
    words = (text or "").lower().encode().split()
    return [b" ".join(words[at : at + WINDOW_WORDS]) for at in range(0, len(words), WINDOW_WORDS)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False)


def _featurizer(ordinary: bytes, toxic: bytes) -> Callable[[str | None], tuple[float, ...]]:
    """Features of a whole text: bytes saved per window and in the best windows."""
    # zstandard never matches the last bytes of a dictionary, hence the blanks
    plain, both = _compressor(ordinary), _compressor(ordinary + b" " + toxic + b" " * 8)

    def features(text: str | None) -> tuple[float, ...]:
        saved = np.array([len(plain.compress(w)) - len(both.compress(w)) for w in _windows(text)] or [0])
        over = np.maximum(saved - MARGIN, 0)
        return 1.0, math.sqrt(over.mean()), math.log1p(over.sum()), np.sort(saved)[-3:].mean() / 8

    return features


def _strings(text: str | None) -> set[bytes]:
    words = [b" " + w for w in set((text or "").lower().encode().split())]
    return {w[at : at + STRING_BYTES] for w in words for at in range(len(w) - STRING_BYTES + 1)}


def _distinctive(toxic: list[str], ordinary: list[str]) -> bytes:
    """Words with byte strings that toxic documents have much more often, the most
    frequent ones first, up to TOXIC_BYTES."""
    ours, theirs = Counter(), Counter()
    for text in toxic:
        ours.update(_strings(text))
    for text in ordinary:
        theirs.update(_strings(text))
    least = max(3, LEAST_SHARE * len(toxic))
    strings = {s for s, n in ours.items() if n >= least and n / len(toxic) > TIMES_MORE * theirs[s] / len(ordinary)}
    words: Counter = Counter()
    for text in toxic:
        words.update(w for w in set((text or "").lower().encode().split()) if not strings.isdisjoint(_strings(w.decode())))
    return b" ".join(w for w, _ in words.most_common(TOXIC_BYTES))[:TOXIC_BYTES]


def _ordinary_dictionary(ordinary: list[str]) -> bytes:
    samples = [w for text in ordinary for w in _windows(text)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return b" ".join(samples)[:ORDINARY_BYTES]


def _logistic(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton steps. Each row
    counts as many times as ``counts`` says."""
    weights, penalty = np.zeros(rows.shape[1]), np.diag([1e-6, *[0.05] * (rows.shape[1] - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (counts * (p * (1 - p) + 1e-9))[:, None]).T @ rows + penalty
        weights = weights - np.linalg.solve(curve, rows.T @ (counts * (p - labels)) + penalty @ weights)
    return weights


def fit(rows: Iterable[tuple[str | None, int]], stands_for: tuple[float, float] = (1.0, 1.0)) -> Model:
    """A model from (text, toxic) rows. Without both classes every score is 0.

    ``stands_for`` says how many documents an ordinary and a toxic row stand for, so
    that scores follow the shares of the classes in the corpus, not in the sample."""
    rows = list(rows)
    toxic, ordinary = [t for t, y in rows if y], [t for t, y in rows if not y]
    if not toxic or not ordinary:
        return Model(b"", b"", ())
    plain, extra = _ordinary_dictionary(ordinary), _distinctive(toxic, ordinary)
    features = _featurizer(plain, extra)
    labels = np.array([float(bool(y)) for _, y in rows])
    weights = _logistic(np.array([features(t) for t, _ in rows]), labels, np.where(labels > 0, stands_for[1], stands_for[0]))
    return Model(plain, extra, tuple(weights.tolist()))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is in the fold that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled documents outside the held-out fold. Of each class,
    SAMPLE_DOCUMENTS are taken in the order of a hash of their ids; they stand for all
    of their class."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    found = rows.orderBy("doc_id", "text").limit(4 * SAMPLE_DOCUMENTS).toLocalIterator()
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    ordinary, toxic = (max(1.0, totals.get(y, 0) / SAMPLE_DOCUMENTS) for y in (0, 1))
    return fit(((r.text, r.toxic) for r in found), (ordinary, toxic))


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _featurizer(model.ordinary, model.toxic)
        for batch in texts.chunks(batches):
            if model.weights:
                rows = np.array([features(t.as_py()) for t in batch.column("text")])
                scores = 1 / (1 + np.exp(-np.clip(rows @ np.array(model.weights), -30, 30)))
            else:
                scores = np.zeros(batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return score


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scorer(model), "doc_id long, score double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents from a model that learnt from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    out = scores(docs, train(docs, read_table(spark, folder, "labels")))
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
